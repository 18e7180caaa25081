"""Jobs built on the load stage: save modes, write parallelism, partition layout and stage output."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.jobs.shared import BODY_CHARS_EXPR, seed_collection, get_source_and_target
from docferry.operators.compare import distinct_rows
from docferry.operators.views import Derive
from docferry.plans.job import run_job
from docferry.plans.settings import extract_stage, load_stage
from docferry.sources.folder import FILE_COLUMN, FolderCollection

ALL_CUSTOMERS_SQL = "SELECT * FROM customer_docs"


def load_view(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load a view of the nested customer documents into a new collection and read it back."""
    return _run_load_stage(spark, data_dir, target_dir, "customer_docs").read()


def load_then_extract(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load a view with every supported type and read it back in the same job. The round trip is lossless."""
    source, target = get_source_and_target(spark, data_dir, target_dir)
    source.read("typed_rows").createOrReplaceTempView("records")
    options = target.options("records")
    stages = [
        load_stage("records", options, name="records"),
        extract_stage(options, "stored_records", name="records"),
    ]
    return run_job(spark, {"stages": stages}).frame


DISTINCT_RECORDS_SQL = "SELECT DISTINCT * FROM typed_rows"


def compact_in_place(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Remove duplicate rows caused by retries and overwrite the collection in place."""
    options = seed_collection(
        *get_source_and_target(spark, data_dir, target_dir), "typed_rows"
    )
    stages = [
        extract_stage(options, "records"),
        Derive("distinct_records", distinct_rows, ("records",)),
        load_stage("distinct_records", options, saveMode="Overwrite", numPartitions=8),
        extract_stage(options, "records"),
    ]
    return run_job(spark, stages).frame


COPIES_AFTER_APPENDS_SQL = """
    SELECT record_id, customer_id, string_datum, timestamp_datum,
           count(*) + count(*) FILTER (timestamp_datum < TIMESTAMPTZ '2024-07-01 00:00:00+00') AS copies
    FROM typed_rows
    GROUP BY ALL
"""


def append_twice(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Append the first half-year, then the full year, and count each row's copies. Appends do not deduplicate."""
    source, target = get_source_and_target(spark, data_dir, target_dir)
    options = target.options("records")
    before_july = "timestamp_datum < TIMESTAMP '2024-07-01 00:00:00Z'"
    stages = [
        extract_stage(source.options("typed_rows"), "records"),
        Derive("early_records", lambda df: df.filter(before_july), ("records",)),
        load_stage("early_records", options, saveMode="Append"),
        load_stage("records", options, saveMode="Append"),
        extract_stage(options, "stored_records"),
    ]
    return (
        run_job(spark, stages)
        .frame.groupBy("record_id", "customer_id", "string_datum", "timestamp_datum")
        .agg(F.count("*").alias("copies"))
    )


CUSTOMERS_AND_UPDATES_SQL = """
    SELECT customer_id, update_id, full_name, balance, tier, address.city AS city, len(tags)::INT AS tag_count
    FROM (SELECT * FROM customer_docs UNION ALL BY NAME SELECT * FROM customer_updates)
"""


def append_new_fields(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Append updates with a different schema to the customers and read both back with a merged schema."""
    source, target = get_source_and_target(spark, data_dir, target_dir)
    options = seed_collection(source, target, "customer_docs")
    stages = [
        extract_stage(source.options("customer_updates"), "updates"),
        load_stage("updates", options, saveMode="Append"),
        extract_stage(options, "customers"),
    ]
    return run_job(spark, stages).frame.selectExpr(
        "customer_id",
        "update_id",
        "full_name",
        "balance",
        "tier",
        "address.city",
        "array_size(tags) AS tag_count",
    )


def load_evenly(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the reports using 32 evenly sized partitions and return each row's output file."""
    loaded_df = _run_load_stage(
        spark, data_dir, target_dir, "startup_docs", numPartitions=32
    ).read_located()
    return loaded_df.selectExpr(
        "doc_id",
        "customer_id",
        "length(body) AS body_length",
        f"{FILE_COLUMN} AS file_name",
    )


def load_by_customer(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the reports with 32 write tasks, co-locating each customer's rows in one file.

    Returns the row count and body size per customer and file.
    """
    return (
        _run_load_stage(
            spark,
            data_dir,
            target_dir,
            "startup_docs",
            numPartitions=32,
            partitionBy=["customer_id"],
        )
        .read_located()
        .groupBy("customer_id", F.col(FILE_COLUMN).alias("file_name"))
        .agg(F.count("*").alias("records"), F.expr(BODY_CHARS_EXPR))
    )


def load_by_date(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the records partitioned by date and return each row with its partition directory."""
    loaded_df = _run_load_stage(
        spark, data_dir, target_dir, "typed_rows", partitionBy=["date_datum"]
    ).read_located()
    return loaded_df.withColumn(
        "folder_name", F.substring_index(FILE_COLUMN, "/", 1)
    ).drop(FILE_COLUMN)


def load_as_side_output(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Append the records to an archive that already contains them and return the input view, not the archive."""
    source, target = get_source_and_target(spark, data_dir, target_dir)
    archive_options = seed_collection(
        source, target, "typed_rows", partition_by=("boolean_datum",)
    )
    stages = [
        extract_stage(source.options("typed_rows"), "records"),
        load_stage(
            "records", archive_options, saveMode="Append", partitionBy=["boolean_datum"]
        ),
    ]
    return run_job(spark, stages).frame


def _run_load_stage(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None,
    table: str,
    **settings: Any,
) -> FolderCollection:
    """Register a table as a temporary view and load it into a new collection."""
    source, target = get_source_and_target(spark, data_dir, target_dir)
    source.read(table).createOrReplaceTempView("outgoing")
    run_job(spark, [load_stage("outgoing", target.options(table), **settings)])
    return target.collection(table)
