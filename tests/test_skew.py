"""Hot keys and tables too large to broadcast use separate code paths, which must produce the same results."""

import pytest
from pyspark.sql import functions as F

from docferry.jobs import reconciling, reporting, upserting
from docferry.operators.skew import (
    KeyFilter,
    get_largest_groups,
    find_hot_keys,
    salted_left_join,
)
from docferry.scratch import Workspace
from docferry.session import session_settings
from tests.support import assert_matches_sql, assert_rows_equal, get_physical_plan


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr("docferry.operators.skew.BUSY_KEY_ROWS", 5)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_collected_keys_are_capped_at_task_count(spark):
    assert [
        row.id for row in get_largest_groups(spark.range(100), "id", more_than=10)
    ] == list(range(99, 91, -1))


def test_key_filter_bypasses_join_for_hot_keys(spark):
    df = spark.range(40).selectExpr(
        "CASE WHEN id < 20 THEN id % 2 WHEN id >= 30 THEN id END AS `the.key`"
    )
    counts_df = df.groupBy("`the.key`").count()
    odd_filter = KeyFilter(
        counts_df, "the.key", "count", "`the.key` % 2 <=> 1", Workspace(spark)
    )
    assert_rows_equal(
        odd_filter.inside(df), [(key,) for key in [1] * 10 + [31, 33, 35, 37, 39]]
    )
    assert_rows_equal(
        odd_filter.outside(df),
        [(key,) for key in [0, None] * 10 + [30, 32, 34, 36, 38]],
    )
    assert "Union" in get_physical_plan(
        odd_filter.inside(df)
    ) and "Union" in get_physical_plan(odd_filter.outside(df))


def test_salted_join_distributes_hot_keys_and_matches_each_row_once(spark):
    keys = [1] * 30 + [None] * 30 + [9] * 30 + [2, 8]
    df = spark.createDataFrame(list(enumerate(keys)), "n int, id bigint")
    lookup_df = spark.range(3).selectExpr("id", "-id AS found")
    hot_keys = find_hot_keys(df, "id")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_left_join(
            df, lookup_df, "id", hot_keys, spread_by=F.col("n")
        )
        assert_rows_equal(
            joined_df,
            [(key, n, -key if key in (1, 2) else None) for n, key in enumerate(keys)],
        )
        key_partitions = set(
            joined_df.selectExpr("id", "spark_partition_id()").collect()
        )
    assert hot_keys == {1: 3, None: 3, 9: 3} and all(
        sum(key == row.id for row in key_partitions) > 1 for key in hot_keys
    )


def test_salt_count_scales_with_key_size_relative_to_rows_per_task(spark):
    df = spark.range(8000).selectExpr(
        "CASE WHEN id < 3500 THEN -1 WHEN id < 5000 THEN -2 ELSE id % 30 END AS id"
    )
    assert find_hot_keys(df, "id") == {-1: 4, -2: 2}


def test_reports_for_hot_customer_keys_are_counted_once(spark, sample_dir):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        report_df = reporting.join_collections(spark, sample_dir)
    assert "_salt" in get_physical_plan(report_df)
    assert_matches_sql(
        report_df, reporting.REPORTS_PER_SEGMENT_AND_BUILD_SQL, sample_dir
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (reconciling.list_one_sided_rows, reconciling.UNMATCHED_ROWS_SQL),
        (reconciling.repair_copy, reconciling.REPAIRS_PER_RECORD_SQL),
        (upserting.insert_new_customers, upserting.CUSTOMERS_AFTER_INSERTS_SQL),
        (upserting.merge_into_customers, upserting.MERGED_CUSTOMERS_SQL),
        (upserting.remove_orphaned_records, upserting.RECORDS_WITHOUT_ORPHANS_SQL),
        (upserting.replace_customers, upserting.REPLACED_CUSTOMERS_SQL),
    ],
    ids=["diff", "repair", "insert", "merge", "remove", "replace"],
)
def test_jobs_with_hot_keys_match_reference_sql(spark, awkward_dir, job, sql):
    assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)
