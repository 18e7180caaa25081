import os
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from docferry import Database, DocferryError, Partitioning, SaveMode, open_collection
from docferry.errors import SchemaConflictError
from docferry.operators.compaction import compact_files
from docferry.plan_facts import reads_from
from docferry.sources.files import DataFiles
from docferry.sources.folder import FILE_COLUMN, collect_file_paths
from docferry.sources.storage import Storage
from tests.support import (
    assert_rows_equal,
    list_data_files,
    get_collection_path,
    get_physical_plan,
    collect_rows,
)

PARTITION_BY_KEY = Partitioning(columns=("key",))


@pytest.mark.parametrize("file_format", ["parquet", "json"])
@pytest.mark.parametrize(
    ("key_type", "keys"),
    [
        (
            "string",
            [
                None,
                "",
                "~",
                "~~",
                "007",
                "a/b=c",
                "50%",
                "é ",
                "[*]{x}",
                "null",
                "__HIVE_DEFAULT_PARTITION__",
            ],
        ),
        ("boolean", [True, False, None]),
        ("bigint", [1, None]),
        ("date", [None]),
        ("decimal(6,2)", [Decimal("1.50")]),
        (
            "timestamp",
            [
                datetime(2024, 11, 3, 8, 30, 0, 1, UTC),
                datetime(2024, 11, 3, 9, 30, 0, 1, UTC),
            ],
        ),
    ],
)
def test_partition_columns_preserve_values_and_types(
    spark, database, file_format, key_type, keys
):
    df = spark.createDataFrame(
        [(key, i) for i, key in enumerate(keys)], f"key {key_type}, n bigint"
    )
    items = database.collection("items", file_format)
    items.write(df, partitioning=PARTITION_BY_KEY)
    assert dict(items.read().dtypes) == dict(df.dtypes)
    assert_rows_equal(items.read().select("key", "n"), collect_rows(df))
    assert_rows_equal(
        items.read_located(collect_file_paths(items.read_located())).select("key", "n"),
        collect_rows(df),
    )


def test_filter_on_string_partition_column_prunes_partitions(spark, database):
    items = database.collection("items")
    items.write(
        spark.range(4).selectExpr("string(id) AS key", "id"),
        partitioning=PARTITION_BY_KEY,
    )
    (filters,) = [
        line
        for line in get_physical_plan(items.read().filter("key = '2'")).splitlines()
        if "PartitionFilters" in line
    ]
    assert "= 2" in filters


def test_partition_column_names_are_case_insensitive(spark, database):
    items = database.collection("items")
    items.write(spark.sql("SELECT '' AS Key, 1 AS n"), partitioning=PARTITION_BY_KEY)
    assert_rows_equal(items.read(), [{"Key": "", "n": 1}])


def test_empty_partitioned_write_preserves_columns(spark, database):
    items = database.collection("items")
    assert (
        items.write(
            spark.range(0).selectExpr("id AS key", "id"), partitioning=PARTITION_BY_KEY
        )
        == 0
    )
    assert items.read().columns == ["key", "id"] and items.read().count() == 0


def test_append_uses_existing_partitioning(spark, database):
    items = database.collection("items")
    items.write(spark.sql("SELECT 1 AS key, 1 AS n"), partitioning=PARTITION_BY_KEY)
    items.write(
        spark.sql("SELECT 1 AS key, 2 AS n"),
        SaveMode.APPEND,
        Partitioning(columns=("n",)),
    )
    items.write(spark.sql("SELECT 3 AS n"), SaveMode.APPEND)
    assert_rows_equal(items.read(), [(1, 1), (1, 2), (None, 3)])


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_append_supports_new_fields_and_type_widening(spark, database, file_format):
    items = database.collection("items", file_format)
    items.write(
        spark.sql(
            "SELECT 1 AS n, 1.5 AS price, NULL AS later, array(named_struct('a', 1)) AS parts"
        )
    )
    files_before = list_data_files(items)
    parts_expr = "array(named_struct('b', 'y', 'a', 2L)) AS parts"
    widened_query = (
        f"SELECT 5000000000 AS n, 10.25 AS price, 'x' AS later, {parts_expr}, 1 AS new"
    )
    items.write(spark.sql(widened_query), SaveMode.APPEND)
    assert files_before < list_data_files(items)
    assert_rows_equal(
        items.read().filter("n > 0"),
        [
            (1, Decimal("1.50"), None, [{"a": 1, "b": None}], None),
            (5_000_000_000, Decimal("10.25"), "x", [{"a": 2, "b": "y"}], 1),
        ],
    )


@pytest.mark.parametrize("query", ["SELECT 'one' AS n", "SELECT 1 AS N"])
def test_append_rejects_incompatible_schema(spark, database, query):
    items = database.collection("items")
    items.write(spark.sql("SELECT 1 AS n"))
    with pytest.raises(SchemaConflictError):
        items.write(spark.sql(query), SaveMode.APPEND)
    assert_rows_equal(items.read(), [(1,)])


def test_format_change_is_rejected_on_append_but_allowed_on_overwrite(spark, database):
    database.collection("items").write(spark.range(1))
    json_items = database.collection("items", "json")
    with pytest.raises(SchemaConflictError, match="stored as parquet"):
        json_items.write(spark.range(1, 2), SaveMode.APPEND)
    assert_rows_equal(database.read("items"), [(0,)])
    json_items.write(spark.range(1, 2))
    assert_rows_equal(json_items.read(), [(1,)])


def test_csv_append_aligns_columns_by_name(spark, database):
    items = database.collection("items", "csv", header="true")
    for query in ("SELECT 'a1' AS a, 'b1' AS b", "SELECT 'b2' AS b, 'a2' AS a"):
        items.write(spark.sql(query), SaveMode.APPEND)
    with pytest.raises(SchemaConflictError):
        items.write(spark.sql("SELECT 'b3' AS b"), SaveMode.APPEND)
    assert_rows_equal(items.read(), [{"a": "a1", "b": "b1"}, {"a": "a2", "b": "b2"}])


def test_json_append_allows_conflicting_types(spark, database):
    items = database.collection("items", "json")
    for query in ("SELECT 1 AS n", "SELECT 'one' AS n, true AS more"):
        items.write(spark.sql(query), SaveMode.APPEND)
    assert_rows_equal(
        items.read(), [{"more": None, "n": "1"}, {"more": True, "n": "one"}]
    )


def test_empty_append_adds_no_files(spark, database):
    items = database.collection("items")
    items.write(spark.range(3))
    files_before = list_data_files(items)
    assert (
        items.write(spark.range(0), SaveMode.APPEND) == 0
        and list_data_files(items) == files_before
    )


def test_externally_written_collection_supports_schema_merge_and_append(
    spark, database
):
    items = database.collection("items")
    spark.sql("SELECT 1 AS a, DATE '2024-01-01' AS key").write.partitionBy(
        "key"
    ).parquet(items.path)
    spark.sql("SELECT 2 AS b, DATE '2024-01-02' AS key").write.partitionBy("key").mode(
        "append"
    ).parquet(items.path)
    items.write(spark.sql("SELECT 3 AS c, DATE '2024-01-02' AS key"), SaveMode.APPEND)
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    assert_rows_equal(
        items.read(),
        [
            (1, None, first_day, None),
            (None, 2, second_day, None),
            (None, None, second_day, 3),
        ],
    )


def test_collection_path_supports_special_characters(spark, tmp_path):
    items = Database(spark, str(tmp_path / "a b [1] 50%")).collection("odd {name}*")
    items.write(spark.range(0, 4, 1, 2))
    files_to_replace = collect_file_paths(items.read_located().filter("id = 0"))
    assert reads_from(items.read(), items.path)
    items.add(
        items.read_located(files_to_replace).drop(FILE_COLUMN).filter("id != 0"),
        replacing=files_to_replace,
    )
    assert_rows_equal(items.read(), [(1,), (2,), (3,)])


@pytest.mark.parametrize(
    "address",
    [
        {"collection": ".."},
        {"collection": "a/b"},
        {"collection": "_writes"},
        {"database": ".."},
        {"uri": ""},
    ],
)
def test_open_collection_rejects_unsafe_paths(spark, database, address):
    with pytest.raises(DocferryError):
        open_collection(spark, {**database.options("items"), **address})


def test_overwrite_retains_replaced_files_and_cleans_up_staging(spark, database):
    items = database.collection("items")
    items.write(spark.range(3))
    items.write(spark.range(1))
    writes_dir = get_collection_path(items).parent / "_writes" / "items"
    (replaced_dir,) = writes_dir.glob("*.replaced")
    assert spark.read.parquet(str(replaced_dir)).count() == 3 and not list(
        writes_dir.glob("*.staged")
    )


class SimulatedCrash(BaseException):
    """Simulate a process crash by bypassing all ``except Exception`` handlers."""


def interrupt_move(monkeypatch, fail_on_call, error):
    original_move = Storage.move
    call_counter = iter(range(1, 1000))

    def failing_move(storage, source, target):
        if next(call_counter) == fail_on_call:
            raise error
        original_move(storage, source, target)

    monkeypatch.setattr(Storage, "move", failing_move)


def overwrite(items, rows):
    items.write(rows)


def rewrite_files(items, rows):
    items.add(rows, replacing=collect_file_paths(items.read_located()))


# The first move creates the journal; subsequent moves swap the old files out and the new files in.
INTERRUPTIONS = [
    (overwrite, 2),
    (overwrite, 3),
    (rewrite_files, 3),
    (rewrite_files, 4),
    (rewrite_files, 5),
]


@pytest.mark.parametrize(("change", "move_no"), INTERRUPTIONS)
def test_failed_move_rolls_back_commit(spark, database, monkeypatch, change, move_no):
    items = database.collection("items")
    items.write(spark.range(0, 2, 1, 2))
    interrupt_move(monkeypatch, move_no, OSError("no space"))
    with pytest.raises(OSError, match="no space"):
        change(items, spark.range(10, 12, 1, 2))
    assert_rows_equal(items.read(), [(0,), (1,)])


@pytest.mark.parametrize(("change", "move_no"), INTERRUPTIONS)
def test_crash_recovery_completes_pending_commit(
    spark, database, monkeypatch, change, move_no
):
    items = database.collection("items")
    items.write(spark.range(0, 2, 1, 2))
    interrupt_move(monkeypatch, move_no, SimulatedCrash())
    with pytest.raises(SimulatedCrash):
        change(items, spark.range(10, 12, 1, 2))
    os.utime(
        get_collection_path(items).parent / "_writes" / "items" / "pending.json", (0, 0)
    )
    assert_rows_equal(database.read("items"), [(10,), (11,)])


def test_rewrite_fails_if_another_writer_replaced_the_files(spark, database):
    items = database.collection("items")
    items.write(spark.range(2))
    stale_files = collect_file_paths(items.read_located())
    items.write(spark.range(5, 6))
    with pytest.raises(OSError):
        items.add(spark.range(9), replacing=stale_files)
    assert_rows_equal(items.read(), [(5,)])


def test_crash_recovery_rolls_back_if_commit_cannot_complete(
    spark, database, monkeypatch
):
    items = database.collection("items")
    items.write(spark.range(0, 2, 1, 1))
    interrupt_move(monkeypatch, 3, SimulatedCrash())
    with pytest.raises(SimulatedCrash):
        items.add(
            spark.range(9),
            replacing=[*collect_file_paths(items.read_located()), "vanished"],
        )
    os.utime(
        get_collection_path(items).parent / "_writes" / "items" / "pending.json", (0, 0)
    )
    with pytest.raises(OSError, match="vanished"):
        items.read()
    assert_rows_equal(items.read(), [(0,), (1,)])


def test_reader_waits_for_slow_writer_without_triggering_recovery(
    spark, database, monkeypatch
):
    items = database.collection("items")
    original_move = Storage.move
    move_started = threading.Event()
    items.write(spark.range(2))

    def slow_move(storage, source, target):
        if target == items.path:
            move_started.set()
            time.sleep(4)
        original_move(storage, source, target)

    monkeypatch.setattr("docferry.sources.staging.ABANDONED_AFTER_SECONDS", 2.0)
    monkeypatch.setattr(Storage, "move", slow_move)
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(items.write, spark.range(10, 12))
        assert move_started.wait(60)
        assert_rows_equal(items.read(), [(10,), (11,)])
        assert write_future.result() == 2


@pytest.mark.parametrize(
    ("change", "moves_made", "kept"),
    [("append", 1, range(2)), ("rewrite", 1, []), ("overwrite", 0, [])],
)
def test_write_started_just_before_file_listing_is_not_partially_visible(
    spark, database, monkeypatch, change, moves_made, kept
):
    items = database.collection("my items")
    reader = database.collection("my items")
    items.write(spark.range(0, 2, 1, 2))
    write = {
        "append": items.add,
        "rewrite": lambda rows: rewrite_files(items, rows),
        "overwrite": items.write,
    }[change]
    original_move = Storage.move
    original_scan = reader.files.scan
    moved_paths = []
    write_futures = []
    write_paused = threading.Event()
    scan_finished = threading.Event()

    def pausing_move(storage, source, target):
        if target.startswith(items.path):
            if len(moved_paths) == moves_made:
                write_paused.set()
                assert scan_finished.wait(60)
            moved_paths.append(target)
        original_move(storage, source, target)

    def scan_during_write(*args):
        if not write_futures:
            write_futures.append(pool.submit(write, spark.range(10, 13, 1, 3)))
            assert write_paused.wait(60)
        try:
            return original_scan(*args)
        finally:
            scan_finished.set()

    monkeypatch.setattr(Storage, "move", pausing_move)
    monkeypatch.setattr(reader.files, "scan", scan_during_write)
    with ThreadPoolExecutor(1) as pool:
        assert_rows_equal(reader.read(), [(i,) for i in (*kept, 10, 11, 12)])
        write_futures[0].result()


def test_read_tolerates_continuous_appends_but_fails_on_continuous_overwrites(
    spark, database, monkeypatch
):
    items = database.collection("items", "json")
    reader = database.collection("items", "json")
    items.write(spark.range(2))

    def discover_then_write(folder):
        discovered = DataFiles.discover(reader.files, folder)
        items.write(spark.range(10, 12), mode)
        return discovered

    monkeypatch.setattr(reader.files, "discover", discover_then_write)
    mode = SaveMode.APPEND
    assert_rows_equal(reader.read(), [(0,), (1,)])
    mode = SaveMode.OVERWRITE
    with pytest.raises(DocferryError, match="changed during each"):
        reader.read()


@pytest.mark.parametrize("failing_move", [None, 20, 60])
def test_rewrite_of_many_files_is_atomic(spark, database, monkeypatch, failing_move):
    items = database.collection("items")
    items.write(spark.range(0, 40, 1, 40))
    interrupt_move(monkeypatch, failing_move, OSError("no space"))
    if failing_move:
        with pytest.raises(OSError, match="no space"):
            rewrite_files(items, spark.range(100, 140, 1, 40))
    else:
        rewrite_files(items, spark.range(100, 140, 1, 40))
    assert_rows_equal(
        items.read(), [(i + (0 if failing_move else 100),) for i in range(40)]
    )


def test_compaction_merges_small_files_and_skips_large_files(spark, database):
    items = database.collection("items")
    df = spark.range(3000).selectExpr("id", "sha2(string(id), 256) AS text")
    items.write(df.coalesce(1))
    large_files = list_data_files(items)
    items.write(df.filter("id < 6"), SaveMode.APPEND, Partitioning(3))
    rows_before = collect_rows(items.read())
    assert [compact_files(items, target_bytes=100_000) for _ in range(2)] == [3, 0]
    assert large_files < list_data_files(items) and len(list_data_files(items)) == 2
    assert_rows_equal(items.read(), rows_before)


def test_compaction_runs_per_partition(spark, database):
    items = database.collection("items")
    items.write(
        spark.sql("SELECT explode(array('alone', 'a b/c%', '', NULL)) AS key, 1 AS n"),
        partitioning=PARTITION_BY_KEY,
    )
    initial_files = list_data_files(items)
    items.write(
        spark.sql("SELECT explode(array('a b/c%', '', NULL)) AS key, 2 AS n"),
        SaveMode.APPEND,
    )
    rows_before = collect_rows(items.read())
    assert compact_files(items) == 6 and len(list_data_files(items)) == 4
    assert [name.split("/")[0] for name in initial_files & list_data_files(items)] == [
        "key=alone"
    ]
    assert_rows_equal(items.read(), rows_before)


def test_json_lines_are_compacted_as_text_to_preserve_value_types(spark, database):
    for query in ("SELECT 5 AS pid", "SELECT 'x' AS pid"):
        database.collection("items", "json").write(spark.sql(query), SaveMode.APPEND)
    with pytest.raises(DocferryError, match="needs a typed format"):
        compact_files(database.collection("items", "json"))
    text_items = database.collection("items", "text")
    assert compact_files(text_items) == 2
    assert_rows_equal(text_items.read(), [('{"pid":5}',), ('{"pid":"x"}',)])
    assert database.collection("items", "json").read().columns == ["pid"]


def test_partitioned_compaction_is_idempotent(spark, database):
    items = database.collection("items")
    df = spark.range(0, 60_000, 1, 16).selectExpr(
        "least(id % 10, 2) AS key", "id", "sha2(string(id), 256) AS text"
    )
    items.write(df, partitioning=Partitioning(columns=("key",), shuffle=False))
    assert [compact_files(items, target_bytes=2**20) > 0 for _ in range(2)] == [
        True,
        False,
    ]
    assert (
        len(list_data_files(items)) <= 7
        and items.file_sizes().filter("bytes > 1.1 * pow(2, 20)").isEmpty()
    )
    assert_rows_equal(items.read(), collect_rows(df))


def test_read_widens_types_across_externally_written_files(spark, database):
    items = database.collection("items")
    items.write(spark.sql("SELECT 1 AS id"))
    for query in ("SELECT 2 AS id, 1 AS n", "SELECT 3 AS id, 5000000000 AS n"):
        spark.sql(query).write.mode("append").parquet(items.path)
    assert_rows_equal(items.read(), [(1, None), (2, 1), (3, 5_000_000_000)])


def test_replaced_files_are_listed_after_retention_period(spark, database):
    items = database.collection("items")
    for row_count in (1, 2, 3):
        items.write(spark.range(row_count))
    assert items.replaced_before(timedelta(hours=1)) == []
    expired = items.replaced_before(timedelta(seconds=-1))
    assert [spark.read.parquet(folder).count() for folder in expired] in (
        [1, 2],
        [2, 1],
    ) and items.read().count() == 3
