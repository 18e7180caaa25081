"""Helpers and SQL fragments shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docferry.plans.job import run_job
from docferry.plans.settings import extract_stage, load_stage
from docferry.sources.database import Database

BODY_CHARS_EXPR = "coalesce(sum(length(body)), 0) AS body_chars"

ALL_RECORDS_SQL = "SELECT * FROM typed_rows"

READABLE_REPORTS_SQL = """
    reports AS MATERIALIZED (
        SELECT * FROM startup_docs WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
    )
"""


def get_source_and_target(
    spark: SparkSession, source_dir: str, target_dir: str | None
) -> tuple[Database, Database]:
    """Return a job's source and target databases. The target defaults to a scratch database."""
    return Database(spark, source_dir), (
        Database(spark, target_dir) if target_dir else Database.scratch(spark)
    )


def run_extract_stage(
    database: Database, collection: str, view: str, **options: str
) -> DataFrame:
    """Run a job with a single extract stage and return its output view."""
    return run_job(
        database.spark, [extract_stage(database.options(collection, **options), view)]
    ).frame


def seed_collection(
    source: Database,
    target: Database,
    collection: str,
    partition_by: tuple[str, ...] = (),
) -> dict[str, str]:
    """Seed the target with an exact copy of a collection for a job to modify, and return the copy's options.

    An existing target collection is left unchanged, so a rerun continues from the previous run's state.
    """
    target_options = target.options(collection)
    extract = extract_stage(source.options(collection), "original")
    run_job(
        source.spark,
        [
            extract,
            load_stage(
                "original", target_options, saveMode="Ignore", partitionBy=partition_by
            ),
        ],
    )
    return target_options
