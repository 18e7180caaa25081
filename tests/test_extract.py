import json

import pytest
from pyspark import StorageLevel

from docferry import RunContext, StageFailure, extract_stage, run_job
from docferry.errors import (
    InvalidDefinitionError,
    EmptySchemaError,
    StreamingNotSupportedError,
    ViewExistsError,
)
from docferry.jobs.extracting import extract_raw_scalars
from tests.support import assert_rows_equal, get_collection_path, get_physical_plan

FIELD_DEFINITIONS = [
    {"name": "id", "type": "long", "nullable": False, "metadata": {"securityLevel": 3}},
    {"name": "price", "type": "decimal", "precision": 9, "scale": 2},
]


@pytest.fixture
def items(spark, database):
    database.collection("items").write(
        spark.range(0, 90, 1, 3).selectExpr("id", "id % 7 AS `shelf.no`", "'x' AS note")
    )
    return database.options("items")


@pytest.fixture
def schema_uri(tmp_path):
    (tmp_path / "schema.json").write_text(json.dumps(FIELD_DEFINITIONS))
    return str(tmp_path / "schema.json")


def run_extract_stage(spark, options, context=RunContext(), view="items", **settings):
    return run_job(spark, [extract_stage(options, view, **settings)], context).stages[0]


def create_json_collection(database, name, *lines):
    collection_dir = get_collection_path(database.collection(name))
    collection_dir.mkdir(parents=True)
    (collection_dir / "part-0.json").write_text("\n".join(lines))
    return database.options(name, format="json")


@pytest.fixture(params=["missing", "no_files", "no_documents", "only_empty_documents"])
def without_columns(request, database):
    if request.param == "no_files":
        get_collection_path(database.collection("nothing")).mkdir(parents=True)
    if request.param in ("missing", "no_files"):
        return database.options("nothing")
    return create_json_collection(
        database, "nothing", "" if request.param == "no_documents" else "{}"
    )


def test_stage_detail_includes_metrics_and_omits_options(spark, items):
    detail = run_extract_stage(spark, items).detail
    assert detail == {
        "outputView": "items",
        "persist": False,
        "inputFiles": 3,
        "outputColumns": 3,
        "numPartitions": 3,
    }


def test_extract_without_persist_triggers_no_spark_jobs(spark, items):
    spark.sparkContext.setJobGroup("lazy extract", "")
    run_extract_stage(spark, items, partitionBy=["id"])
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("lazy extract") == []


def test_schema_is_merged_across_json_documents(spark, database):
    lines = [
        '{"_id":1,"a":1,"b":{"x":1}}',
        '{"_id":2,"a":"s","b":{"y":[1,2]}}',
        '{"_id":3,"a":1.5,"c":null}',
    ]
    df = run_extract_stage(
        spark, create_json_collection(database, "mixed", *lines)
    ).frame
    assert (
        df.schema.simpleString()
        == "struct<_id:bigint,a:string,b:struct<x:bigint,y:array<bigint>>,c:string>"
    )


def test_options_are_passed_to_reader_as_strings(spark, database):
    options = {
        **create_json_collection(database, "numbers", '{"a":2}', '{"a":2.0}'),
        "primitivesAsString": True,
    }
    assert_rows_equal(run_extract_stage(spark, options).frame, [("2",), ("2.0",)])


def test_raw_scalars_are_preserved_under_mixed_type_parent_field(database):
    nested_json = '{"doc_id": 1, "pid": 7, "cmdLine": {"storage": {"cacheGb": 2.0}}}'
    create_json_collection(
        database,
        "reports",
        nested_json,
        '{"doc_id": 2, "pid": "007", "cmdLine": "none"}',
    )
    scalars_df = extract_raw_scalars(database, "reports").select(
        "doc_id", "pid", "cache_gb", "uptime_sec"
    )
    assert_rows_equal(scalars_df, [(1, "7", "2.0", None), (2, "007", None, None)])


def test_empty_inference_sample_is_not_treated_as_empty_collection(spark, database):
    options = {
        **create_json_collection(database, "tiny", '{"a":1}'),
        "samplingRatio": "0.000001",
    }
    assert_rows_equal(run_extract_stage(spark, options).frame, [(1,)])


def test_source_without_columns_fails_when_no_schema_is_declared(
    spark, without_columns
):
    with pytest.raises(StageFailure) as exc_info:
        run_extract_stage(spark, without_columns, view="never_published")
    message = "Extract has produced 0 columns and no schema has been provided to create an empty dataframe."
    assert (str(exc_info.value), exc_info.value.reason) == (message, EmptySchemaError)
    assert exc_info.value.detail == {
        "outputView": "never_published",
        "persist": False,
        "records": 0,
    }
    assert not spark.catalog.tableExists("never_published")


def test_source_without_columns_falls_back_to_declared_schema(
    spark, without_columns, schema_uri
):
    report = run_extract_stage(
        spark, without_columns, schemaURI=schema_uri, partitionBy=["price"]
    )
    assert report.frame.dtypes == [("id", "bigint"), ("price", "decimal(9,2)")]
    assert (report.frame.schema["id"].nullable, report.frame.schema["id"].metadata) == (
        False,
        {"securityLevel": 3},
    )
    assert (
        report.frame.count()
        == report.detail["records"]
        == report.detail["inputFiles"]
        == 0
    )


def test_missing_collection_is_not_created(spark, database, schema_uri):
    run_extract_stage(spark, database.options("absent"), schemaURI=schema_uri)
    assert not get_collection_path(database.collection("absent")).parent.exists()


def test_empty_collection_with_columns_keeps_source_schema(spark, database, schema_uri):
    database.collection("bare").write(spark.range(0).toDF("own"))
    report = run_extract_stage(spark, database.options("bare"), schemaURI=schema_uri)
    assert report.frame.columns == ["own"] and "records" not in report.detail


def test_corrupt_file_is_not_treated_as_empty_collection(spark, database, schema_uri):
    # Simulate a corrupt file by writing JSON to a collection that is read as Parquet.
    create_json_collection(database, "broken", '{"this is": "no parquet file"}')
    with pytest.raises(StageFailure) as exc_info:
        run_extract_stage(spark, database.options("broken"), schemaURI=schema_uri)
    assert (
        exc_info.value.reason is not EmptySchemaError
        and "records" not in exc_info.value.detail
    )


def test_declared_schema_adds_metadata_without_changing_columns(
    spark, items, schema_uri
):
    df = run_extract_stage(spark, items, schemaURI=schema_uri, numPartitions=2).frame
    assert [(field.name, field.metadata) for field in df.schema] == [
        ("id", {"securityLevel": 3}),
        ("shelf.no", {}),
        ("note", {}),
    ]


def test_field_metadata_is_matched_case_sensitively(spark, database, schema_uri):
    df = run_extract_stage(
        spark,
        create_json_collection(database, "twins", '{"ID":1,"id":2}'),
        schemaURI=schema_uri,
    ).frame
    assert {field.name: field.metadata for field in df.schema} == {
        "ID": {},
        "id": {"securityLevel": 3},
    }


def test_schema_view_can_come_from_upstream_stage(spark, database, items, schema_uri):
    fields_df = spark.sql(
        """SELECT 'shelf.no' AS field_name, 'long' AS field_type, '{"a": [1, 2]}' AS metadata_json"""
    )
    database.collection("fields").write(fields_df)
    stages = [
        extract_stage(database.options("fields"), "fields"),
        extract_stage(items, "items", schemaView="fields", schemaURI=schema_uri),
    ]
    assert [field.metadata for field in run_job(spark, stages).frame.schema] == [
        {},
        {"a": [1, 2]},
        {},
    ]


@pytest.mark.parametrize(
    "query", ["SELECT 1 AS other", "SELECT 'a' AS field_name, 'int' AS field_type"]
)
def test_invalid_schema_view_fails_stage(spark, items, query):
    spark.sql(query).createOrReplaceTempView("fields")
    with pytest.raises(StageFailure) as exc_info:
        run_extract_stage(spark, items, schemaView="fields")
    assert exc_info.value.reason is InvalidDefinitionError


@pytest.mark.parametrize(
    ("settings", "shuffle"),
    [
        ({}, None),
        ({"numPartitions": 5}, "RoundRobinPartitioning(5)"),
        ({"partitionBy": ["shelf.no"]}, "REPARTITION_BY_COL"),
        ({"numPartitions": 5, "partitionBy": ["shelf.no"]}, "REPARTITION_BY_NUM"),
    ],
)
def test_predicate_pushdown_and_column_pruning_apply_with_any_partitioning(
    spark, items, settings, shuffle
):
    plan = get_physical_plan(
        run_extract_stage(spark, items, **settings).frame.filter("id > 80").select("id")
    )
    assert shuffle in plan if shuffle else "Exchange" not in plan
    assert "GreaterThan(id,80)" in plan and "note" not in plan


def test_view_has_requested_partition_count(spark, items):
    report = run_extract_stage(spark, items, numPartitions=32, partitionBy=["shelf.no"])
    assert report.frame.rdd.getNumPartitions() == report.detail["numPartitions"] == 32


def test_unknown_partition_column_fails_with_stage_detail(spark, items):
    with pytest.raises(StageFailure, match="aisle") as exc_info:
        run_extract_stage(spark, items, partitionBy=["aisle"])
    assert exc_info.value.detail["outputView"] == "items"


def test_source_filter_is_pushed_down(spark, items):
    df = run_extract_stage(spark, {**items, "sourceFilter": "id < 2"}).frame
    assert "LessThan(id,2)" in get_physical_plan(df) and df.count() == 2


def test_persisted_view_is_readable_without_source_files(spark, database, items):
    report = run_extract_stage(
        spark, items, RunContext(storage_level=StorageLevel.DISK_ONLY), persist=True
    )
    collection_dir = get_collection_path(database.collection("items"))
    collection_dir.rename(collection_dir.with_name("elsewhere"))
    assert (
        report.detail["records"]
        == len(report.frame.collect())
        == spark.sql("SELECT * FROM items").count()
        == 90
    )
    assert report.frame.storageLevel == StorageLevel.DISK_ONLY


def test_replacing_view_unpersists_previous_dataframe(spark, items):
    previous_df = run_extract_stage(spark, items, persist=True).frame
    run_extract_stage(spark, {**items, "sourceFilter": "id < 2"})
    assert previous_df.storageLevel == StorageLevel.NONE


def test_immutable_view_cannot_be_replaced(spark, items):
    spark.range(1).createOrReplaceTempView("`taken name`")
    with pytest.raises(StageFailure) as exc_info:
        run_extract_stage(
            spark, items, RunContext(immutable_views=True), view="taken name"
        )
    assert (
        exc_info.value.reason is ViewExistsError
        and spark.table("`taken name`").count() == 1
    )


def test_streaming_mode_is_rejected_before_reading_inputs(spark):
    with pytest.raises(
        StageFailure, match="^Extract does not support streaming mode.$"
    ) as exc_info:
        run_extract_stage(
            spark, {}, RunContext(is_streaming=True), schemaView="no_such_view"
        )
    assert (
        exc_info.value.reason is StreamingNotSupportedError
        and exc_info.value.detail["outputView"] == "items"
    )
