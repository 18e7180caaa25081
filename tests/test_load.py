from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from docferry import RunContext, StageFailure, extract_stage, load_stage, run_job
from docferry.errors import CollectionExistsError, StreamingNotSupportedError
from docferry.session import session_settings
from tests.support import (
    assert_rows_equal,
    list_data_files,
    with_failing_task,
    get_collection_path,
    get_physical_plan,
    collect_rows,
)


def load(df, options, **settings):
    df.createOrReplaceTempView("outgoing")
    return run_job(
        df.sparkSession, [load_stage("outgoing", options, **settings)]
    ).stages[0]


def ids(database):
    return sorted(row.id for row in database.read("items").collect())


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_round_trip_preserves_types_and_values(spark, database, file_format):
    row = (
        True,
        date(2021, 5, 6),
        Decimal("1.25"),
        -0.0,
        7,
        2**62,
        "a,b",
        None,
        datetime(2021, 5, 6, 7, 8, 9, 10, UTC),
    )
    columns = "flag boolean, day date, amount decimal(38,18), ratio double, small int, large bigint, text string"
    df = spark.createDataFrame([row], f"{columns}, never void, moment timestamp")
    options = database.options("items", format=file_format)
    load(df, options)
    stored_df = run_job(spark, [extract_stage(options, "stored")]).frame
    assert stored_df.dtypes == df.dtypes
    assert_rows_equal(stored_df, collect_rows(df))


def test_stage_detail_includes_load_metadata_but_not_options(spark, database):
    report = load(
        spark.range(5),
        database.options("items"),
        numPartitions=2,
        partitionBy=["id"],
        params={"try": 2},
    )
    expected = {
        "inputView": "outgoing",
        "saveMode": "overwrite",
        "partitionBy": ["id"],
        "params": {"try": "2"},
    }
    assert report.detail == {**expected, "records": 5}


@pytest.mark.parametrize("mode", ["Append", "ErrorIfExists", "Ignore", "Overwrite"])
def test_every_save_mode_creates_missing_collection(spark, database, mode):
    assert (
        load(spark.range(2), database.options("items"), saveMode=mode).detail["records"]
        == 2
    )
    assert ids(database) == [0, 1]


@pytest.mark.parametrize(
    ("mode", "records", "stored"),
    [
        ("Append", 2, [0, 1, 1, 2]),
        ("Ignore", 0, [0, 1]),
        ("Overwrite", 2, [1, 2]),
        (None, 2, [1, 2]),
    ],
)
def test_save_modes_on_existing_collection(spark, database, mode, records, stored):
    load(spark.range(2), database.options("items"))
    assert (
        load(spark.range(1, 3), database.options("items"), saveMode=mode).detail[
            "records"
        ]
        == records
    )
    assert ids(database) == stored


def test_error_if_exists_fails_on_empty_collection(spark, database):
    load(spark.range(0), database.options("items"))
    with pytest.raises(StageFailure) as exc_info:
        load(spark.range(2), database.options("items"), saveMode="ErrorIfExists")
    assert (
        exc_info.value.reason is CollectionExistsError
        and exc_info.value.detail["saveMode"] == "errorifexists"
    )
    assert ids(database) == []


@pytest.mark.parametrize("mode", ["Append", "Overwrite"])
def test_failed_write_leaves_collection_unchanged(spark, database, mode):
    load(spark.range(2), database.options("items"))
    files_before = list_data_files(database.collection("items"))
    with pytest.raises(StageFailure, match="disk on fire") as exc_info:
        load(
            with_failing_task(spark.range(100)),
            database.options("items"),
            saveMode=mode,
        )
    assert exc_info.value.detail["inputView"] == "outgoing"
    assert list_data_files(
        database.collection("items")
    ) == files_before and database.read("items").columns == ["id"]


def test_failed_first_write_does_not_create_collection(spark, database):
    with pytest.raises(StageFailure):
        load(with_failing_task(spark.range(100)), database.options("items"))
    assert (
        load(
            spark.range(2), database.options("items"), saveMode="ErrorIfExists"
        ).detail["records"]
        == 2
    )


@pytest.mark.parametrize("cache", ["none", "unfilled", "filled"])
def test_view_can_overwrite_its_own_source(spark, database, cache):
    load(spark.range(6), database.options("items"))
    shifted_df = database.read("items").filter("id < 3").selectExpr("id + 1 AS id")
    if cache != "none":
        shifted_df.cache()
    if cache == "filled":
        shifted_df.count()
    result_df = load(shifted_df, database.options("items")).frame
    assert ids(database) == [1, 2, 3]
    assert_rows_equal(result_df, [(1,), (2,), (3,)])
    assert_rows_equal(spark.table("outgoing"), [(1,), (2,), (3,)])


def test_view_can_overwrite_its_own_source_via_path_option(spark, database):
    options = {"path": database.collection("items").path}
    load(spark.range(3), options)
    load(database.read("items").filter("id > 0"), options)
    assert ids(database) == [1, 2]


def test_overwrite_refreshes_cached_view(spark, database):
    options = database.options("items")
    load(spark.range(4), options)
    run_job(spark, [extract_stage(options, "reader", persist=True)])
    load(spark.range(10, 12), options)
    assert_rows_equal(spark.table("reader"), [(10,), (11,)])


def test_overwrite_removes_stale_columns_and_partition_directories(spark, database):
    options = database.options("items")
    load(
        spark.range(4).selectExpr("id", "id % 2 AS side"), options, partitionBy=["side"]
    )
    run_job(spark, [extract_stage(options, "reader", persist=True)])
    load(spark.range(10, 12), options)
    assert_rows_equal(spark.table("reader"), [{"id": 10}, {"id": 11}])
    assert spark.catalog.isCached("reader")
    assert_rows_equal(
        run_job(spark, [extract_stage(options, "reader", persist=True)]).frame,
        [{"id": 10}, {"id": 11}],
    )
    assert not [
        path
        for path in get_collection_path(database.collection("items")).iterdir()
        if path.is_dir()
    ]


@pytest.mark.parametrize(
    ("settings", "files", "folders"),
    [
        ({}, 2, set()),
        ({"numPartitions": 5}, 5, set()),
        ({"partitionBy": ["side"]}, 3, {"side=0", "side=1", "side=2"}),
        ({"numPartitions": 1, "partitionBy": ["side"]}, 1, set()),
    ],
)
def test_partition_settings_control_file_count_and_directories(
    spark, database, settings, files, folders
):
    df = spark.range(0, 60, 1, 2).selectExpr("id % 3 AS side", "id")
    report = load(df, database.options("items"), **settings)
    data_files = list_data_files(database.collection("items"))
    assert (
        len(data_files),
        {name.split("/")[0] for name in data_files if "/" in name},
    ) == (files, folders)
    assert_rows_equal(database.read("items"), collect_rows(df))
    assert (
        "Exchange" not in get_physical_plan(report.frame)
        and report.frame.inputFiles() == []
    )


def test_skewed_partition_is_split_across_write_tasks(spark, database):
    columns = ["if(id % 3 = 0, -1, id % 40) AS day", "sha2(string(id), 256) AS text"]
    df = spark.range(0, 60_000, 1, 8).selectExpr(*columns)
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "300k"}
    ):
        load(df, database.options("items"), partitionBy=["day"])
    assert (
        sum(
            name.startswith("day=-1/")
            for name in list_data_files(database.collection("items"))
        )
        >= 4
    )


def test_partitioned_write_creates_one_file_per_key_without_aqe(spark, database):
    df = spark.range(0, 400, 1, 8).selectExpr("id % 5 AS day", "id")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        load(df, database.options("items"), partitionBy=["day"])
    assert len(list_data_files(database.collection("items"))) == 5


def test_overwrite_drops_incompatible_view_and_preserves_redefined_view(
    spark, database
):
    options = database.options("items")
    load(spark.range(4).selectExpr("id", "id % 2 AS side"), options)
    run_job(
        spark,
        [
            extract_stage(options, "by_side", partitionBy=["side"]),
            extract_stage(options, "reused"),
        ],
    )
    spark.sql("SELECT 'mine' AS owner").createOrReplaceTempView("reused")
    load(spark.range(10, 12), options)
    assert not spark.catalog.tableExists("by_side")
    assert_rows_equal(spark.table("reused"), [("mine",)])


def test_options_are_passed_to_writer(spark, database):
    load(spark.range(1), database.options("items", compression="gzip"))
    assert all(
        name.endswith(".gz.parquet")
        for name in list_data_files(database.collection("items"))
    )


def test_missing_view_fails_with_stage_detail(spark, database):
    with pytest.raises(StageFailure, match="no_such_view") as exc_info:
        run_job(spark, [load_stage("no_such_view", database.options("items"))])
    assert exc_info.value.detail["inputView"] == "no_such_view"


def test_loads_global_temp_view(spark, database):
    spark.range(2).createOrReplaceGlobalTempView("shared_items")
    run_job(spark, [load_stage("global_temp.shared_items", database.options("items"))])
    assert ids(database) == [0, 1]


@pytest.mark.parametrize(
    ("view", "is_streaming"),
    [("ticks", False), ("ticks", True), ("no_such_view", True)],
)
def test_rejects_streaming_input_or_context(spark, database, view, is_streaming):
    spark.readStream.format("rate").load().createOrReplaceTempView("ticks")
    with pytest.raises(
        StageFailure, match="^Load does not support streaming mode.$"
    ) as exc_info:
        run_job(
            spark,
            [load_stage(view, database.options("items"))],
            RunContext(is_streaming=is_streaming),
        )
    assert (
        exc_info.value.reason is StreamingNotSupportedError
        and not database.collection("items").exists()
    )
