"""Tests for loads that write invalid rows to a quarantine collection."""

import pytest
from pyspark.sql import functions as F

from docferry import Database, LoadWithQuarantine, StageFailure, run_job
from docferry.jobs.converting import ingest_text_feed
from docferry.jobs.schemaless import quarantine_malformed_documents
from docferry.operators.quarantine import mark_rejections
from tests.support import (
    assert_rows_equal,
    with_failing_task,
    collect_rows,
    read_table_rows,
)


def load(database, df, reject_expr):
    mark_rejections(
        df, F.expr(reject_expr), "id", F.lit("odd").alias("reason")
    ).createOrReplaceTempView("marked")
    return run_job(
        database.spark, [LoadWithQuarantine("marked", database.options("items"), "bad")]
    ).stages[0]


@pytest.mark.parametrize(
    ("count", "is_bad", "bad_ids"),
    [(4, "id % 2 = 1", [1, 3]), (2, "true", [0, 1]), (2, "false", []), (0, "true", [])],
)
def test_overwrites_target_and_quarantine_even_with_empty_output(
    spark, database, count, is_bad, bad_ids
):
    load(database, spark.range(10, 14), "id = 10")
    report = load(
        database, spark.range(count).selectExpr("id", "NULL AS never"), is_bad
    )
    valid_rows = [
        {"id": row_id, "never": None}
        for row_id in range(count)
        if row_id not in bad_ids
    ]
    assert report.detail == {
        "inputView": "marked",
        "records": len(valid_rows),
        "quarantined": len(bad_ids),
    }
    assert (report.frame.columns, database.read("bad").columns) == (
        ["id", "never"],
        ["id", "reason"],
    )
    assert_rows_equal(database.read("items"), valid_rows)
    assert_rows_equal(database.read("bad"), [(row_id, "odd") for row_id in bad_ids])


def test_each_row_is_computed_once(spark, database):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    load(database, spark.range(9).mapInArrow(count_rows, "id bigint"), "id < 3")
    assert row_counter.value == 9


def test_failed_load_leaves_target_and_quarantine_unchanged(spark, database):
    load(database, spark.range(2), "id = 1")
    with pytest.raises(StageFailure, match="disk on fire"):
        load(database, with_failing_task(spark.range(5, 50)), "id > 9")
    assert_rows_equal(database.read("items"), [(0,)])
    assert_rows_equal(database.read("bad"), [(1, "odd")])


def test_each_report_is_written_unchanged_to_exactly_one_collection(
    spark, awkward_dir, database
):
    quarantine_malformed_documents(spark, awkward_dir, database.folder)
    combined_df = database.read("reports").unionByName(
        database.read("quarantined_reports").drop("reason")
    )
    assert_rows_equal(combined_df, read_table_rows(awkward_dir, "startup_docs"))


def test_quarantined_lines_preserve_raw_values(spark, awkward_dir, database):
    ingest_text_feed(spark, awkward_dir, database.folder)
    source_df = Database(spark, awkward_dir).read("text_rows").distinct()
    rejected_df = source_df.join(database.read("lines"), "line_id", "left_anti")
    assert_rows_equal(
        database.read("quarantined_lines").drop("bad_columns"),
        collect_rows(rejected_df),
    )
