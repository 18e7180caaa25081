"""Jobs that reconcile the source records against a drifted replica and repair the replica."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.frames import union_by_name
from docferry.functions.rendering import row_fingerprint
from docferry.jobs.shared import seed_collection, get_source_and_target
from docferry.operators.compare import diff_counts, diff_keys, diff_rows
from docferry.operators.repair import reload_partitions, sync_rows
from docferry.sources.database import Database

# CTEs that normalize both tables' rows for comparison and count each normalized row per side.
COMPARED_ROWS_SQL = """
    both_sides AS (
        SELECT *, struct_pack(
                   record_id, customer_id, boolean_datum, date_datum, decimal_datum,
                   double_datum := double_datum::VARCHAR, integer_datum, long_datum, string_datum, time_datum,
                   timestamp_datum := date_trunc('millisecond', timestamp_datum), null_datum
               ) AS form
        FROM (
            SELECT 'expected' AS side, * FROM typed_rows
            UNION ALL BY NAME SELECT 'actual' AS side, * FROM altered_rows
        )
    ),
    forms AS (
        SELECT form, count(*) FILTER (side = 'expected') AS expected_copies,
               count(*) FILTER (side = 'actual') AS actual_copies
        FROM both_sides
        GROUP BY form
    )
"""


def fingerprint_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a content hash of each record for comparison with a remote replica."""
    records = Database(spark, data_dir).read("typed_rows")
    return records.select(
        "record_id", row_fingerprint(records.schema).alias("row_hash")
    )


UNMATCHED_ROWS_SQL = f"""
    WITH {COMPARED_ROWS_SQL}
    SELECT both_sides.* EXCLUDE (form)
    FROM both_sides JOIN forms ON both_sides.form IS NOT DISTINCT FROM forms.form
    WHERE expected_copies = 0 OR actual_copies = 0
"""


def list_one_sided_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that exist only in the source or only in the replica."""
    return diff_rows(*_read_expected_and_actual(spark, data_dir))


COUNT_MISMATCHES_SQL = f"""
    WITH {COMPARED_ROWS_SQL}
    SELECT * REPLACE (double_datum::DOUBLE AS double_datum)
    FROM (SELECT form.*, expected_copies, actual_copies FROM forms WHERE expected_copies != actual_copies)
"""


def list_uneven_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose counts differ between source and replica, including duplicates caused by retries."""
    return diff_counts(*_read_expected_and_actual(spark, data_dir))


CHANGED_RECORDS_SQL = f"""
    WITH {COMPARED_ROWS_SQL},
    per_record AS (
        SELECT form.record_id, bool_or(expected_copies > 0) AS was_there, count(*) AS forms,
               count(*) FILTER (actual_copies > 0) AS versions
        FROM forms
        GROUP BY ALL
    ),
    varying AS (
        SELECT form.record_id, field.key
        FROM forms, json_each(to_json(struct_update(form, decimal_datum := form.decimal_datum::VARCHAR))) AS field
        GROUP BY ALL
        HAVING count(DISTINCT field.value::VARCHAR) > 1
    )
    SELECT record_id, CASE WHEN versions = 0 THEN 'lost' WHEN was_there THEN 'changed' ELSE 'added' END AS status,
           versions, CASE WHEN was_there THEN string_agg(key, ',' ORDER BY key) END AS changed_columns
    FROM per_record LEFT JOIN varying USING (record_id)
    WHERE versions = 0 OR NOT was_there OR forms > 1
    GROUP BY record_id, was_there, versions
"""


def explain_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which records are missing, added or changed in the replica, and which columns differ."""
    return diff_keys(*_read_expected_and_actual(spark, data_dir), key="record_id")


REPAIRS_PER_RECORD_SQL = f"""
    WITH {COMPARED_ROWS_SQL}
    SELECT form.record_id, count(*) FILTER (expected_copies > 0 AND actual_copies > 0) AS kept,
           count(*) FILTER (actual_copies = 0) AS inserted, sum(actual_copies)::BIGINT - kept AS removed,
           kept + inserted AS stored_after
    FROM forms
    GROUP BY form.record_id
"""


def repair_copy(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Sync the replica so that it contains each source record exactly once, and return repair counts per record."""
    source, target = get_source_and_target(spark, data_dir, target_dir)
    seed_collection(source, target, "altered_rows")
    replica = target.collection("altered_rows")
    repair_counts = sync_rows(replica, source.read("typed_rows"), "record_id")
    return (
        union_by_name(
            [
                repair_counts,
                replica.read().selectExpr("record_id", "1L AS stored_after"),
            ]
        )
        .groupBy("record_id")
        .agg(*_sum_columns("kept", "inserted", "removed", "stored_after"))
    )


RELOADED_DATES_SQL = f"""
    WITH {COMPARED_ROWS_SQL}
    SELECT form.date_datum, bool_or(expected_copies = 0 OR actual_copies = 0) AS reloaded,
           sum(expected_copies)::BIGINT AS source_records, sum(actual_copies)::BIGINT AS stored_before,
           if(reloaded, source_records, stored_before) AS stored_after
    FROM forms
    GROUP BY form.date_datum
"""


def reload_changed_days(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Refresh a date-partitioned replica, overwriting only the partitions that have drifted."""
    source, target = get_source_and_target(spark, data_dir, target_dir)
    seed_collection(source, target, "altered_rows", partition_by=("date_datum",))
    replica = target.collection("altered_rows")
    partition_stats = reload_partitions(replica, source.read("typed_rows"))
    return (
        union_by_name(
            [
                partition_stats,
                replica.read().selectExpr("date_datum", "1L AS stored_after"),
            ]
        )
        .groupBy("date_datum")
        .agg(
            F.bool_or("reloaded").alias("reloaded"),
            *_sum_columns("source_records", "stored_before", "stored_after"),
        )
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]


def _read_expected_and_actual(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    source = Database(spark, data_dir)
    return source.read("typed_rows"), source.read("altered_rows")
