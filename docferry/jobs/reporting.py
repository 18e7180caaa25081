"""Reporting jobs that aggregate across multiple collections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.frames import create_local_dataframe, union_by_name
from docferry.functions.sums import combine_partial_sums, split_for_sum
from docferry.functions.variants import get_variant_field, string_of
from docferry.jobs.shared import READABLE_REPORTS_SQL, get_source_and_target
from docferry.operators.key_profile import profile_keys
from docferry.operators.skew import find_hot_keys, salted_left_join
from docferry.operators.views import Derive, union_views
from docferry.plans.job import run_job
from docferry.plans.settings import extract_stage, load_stage
from docferry.sources.database import Database

SEGMENT_MONTH_TOTALS_SQL = """
    SELECT segment, strftime(date_datum, '%Y-%m') AS date_month, count(*) AS records,
           count(DISTINCT typed_rows.customer_id) AS customers, sum(integer_datum)::BIGINT AS integer_total,
           sum(decimal_datum) AS decimal_total
    FROM typed_rows LEFT JOIN customer_docs USING (customer_id)
    GROUP BY ALL
"""


def extract_transform_load(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Extract records and customers, aggregate by segment and month, load the summary and read it back."""
    source, target = get_source_and_target(spark, data_dir, target_dir)
    summary_options = target.options("segment_months")
    stages = [
        extract_stage(source.options("typed_rows"), "records"),
        extract_stage(source.options("customer_docs"), "customers"),
        Derive(
            "segment_months", _total_per_segment_and_month, ("records", "customers")
        ),
        load_stage("segment_months", summary_options),
        extract_stage(summary_options, "stored_segment_months"),
    ]
    return run_job(spark, stages).frame


def _total_per_segment_and_month(records: DataFrame, customers: DataFrame) -> DataFrame:
    decimal_type = records.schema["decimal_datum"].dataType
    whole_part, remainder = split_for_sum(F.col("decimal_datum"), decimal_type)
    # Pre-aggregate to one row per customer and month so that high-volume customers do not skew the join.
    customer_month_totals = records.groupBy(
        "customer_id", F.expr("left(string(date_datum), 7) AS date_month")
    ).agg(
        F.count("*").alias("records"),
        F.sum("integer_datum").alias("integers"),
        F.sum(whole_part).alias("wholes"),
        F.sum(remainder).alias("rests"),
    )
    return (
        customer_month_totals.join(
            customers.select("customer_id", "segment"), "customer_id", "left"
        )
        .groupBy("segment", "date_month")
        .agg(
            F.sum("records").alias("records"),
            F.count("customer_id").alias("customers"),
            F.expr(
                "try_cast(sum(CAST(integers AS decimal(28, 0))) AS bigint) AS integer_total"
            ),
            combine_partial_sums(F.sum("wholes"), F.sum("rests"), decimal_type).alias(
                "decimal_total"
            ),
        )
    )


REPORTS_PER_SEGMENT_AND_BUILD_SQL = f"""
    WITH {READABLE_REPORTS_SQL}
    SELECT CASE WHEN reports.customer_id IS NULL THEN 'none'
                WHEN customer_docs.customer_id IS NULL THEN 'dangling' ELSE 'matched' END AS link,
           segment,
           CASE WHEN json_type(body, '/buildinfo/version') = 'VARCHAR'
                THEN body ->> '/buildinfo/version' END AS build_version,
           count(*) AS documents, count(DISTINCT reports.customer_id) AS customers,
           count(DISTINCT body ->> '/hostname') FILTER (json_type(body, '/hostname') = 'VARCHAR') AS hosts,
           max(stored_at) AS last_stored_at
    FROM reports LEFT JOIN customer_docs ON reports.customer_id = customer_docs.customer_id
    GROUP BY ALL
"""


def join_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the server reports per customer segment and build, including reports with no matching customer."""
    source = Database(spark, data_dir)
    report_options = source.options(
        "startup_docs", documentColumn="body", documentFields="hostname,buildinfo"
    )
    stages = [
        extract_stage(report_options, "reports"),
        extract_stage(source.options("customer_docs"), "customers"),
        extract_stage(source.options("startup_docs"), "report_export"),
        Derive(
            "builds_per_segment",
            _count_per_segment_and_build,
            ("reports", "customers", "report_export"),
        ),
    ]
    return run_job(spark, stages).frame


def _count_per_segment_and_build(
    reports: DataFrame, customers: DataFrame, export: DataFrame
) -> DataFrame:
    # Detect hot keys on the raw export to avoid parsing the documents.
    hot_keys = find_hot_keys(export, "customer_id")
    builds = reports.select(
        "doc_id",
        "customer_id",
        "stored_at",
        string_of(get_variant_field(F.col("buildinfo"), "version")).alias(
            "build_version"
        ),
        string_of(F.col("hostname")).alias("host"),
    )
    customer_segments = customers.selectExpr(
        "customer_id", "segment", "true AS is_known"
    )
    match_status_expr = "CASE WHEN is_known THEN 'matched' WHEN customer_id IS NULL THEN 'none' ELSE 'dangling' END AS link"
    return (
        salted_left_join(
            builds,
            customer_segments,
            "customer_id",
            hot_keys,
            spread_by=F.col("doc_id"),
        )
        .groupBy(F.expr(match_status_expr), "segment", "build_version")
        .agg(
            F.count("*").alias("documents"),
            F.countDistinct("customer_id").alias("customers"),
            F.countDistinct("host").alias("hosts"),
            F.max("stored_at").alias("last_stored_at"),
        )
    )


def summarize_records_per_collection(
    database: Database, names: Sequence[str], schema_uri: str
) -> DataFrame:
    """Union the collections into the ``all_records`` view and summarize each, treating missing ones as empty."""
    spark = database.spark
    views = {name: f"records_{name}" for name in names}
    extract_stages = [
        extract_stage(
            database.options(name), views[name], name=name, schemaURI=schema_uri
        )
        for name in names
    ]
    *extract_results, union_result = run_job(
        spark, [*extract_stages, union_views(views, "collection_name", "all_records")]
    ).stages
    # Add a placeholder row per collection so that empty collections still appear in the summary.
    placeholder_rows = [
        (result.name, result.detail.get("usedFallback", False))
        for result in extract_results
    ]
    return (
        union_by_name(
            [
                union_result.frame,
                create_local_dataframe(
                    spark,
                    placeholder_rows,
                    "collection_name string, used_fallback boolean",
                ),
            ]
        )
        .groupBy("collection_name")
        .agg(
            F.count("record_id").alias("records"),
            F.countDistinct("customer_id").alias("customers"),
            F.min("timestamp_datum").alias("first_at"),
            F.max("timestamp_datum").alias("last_at"),
            F.bool_or("used_fallback").alias("used_fallback"),
        )
    )


def profile_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution and skew of the records' candidate partition keys."""
    candidate_keys = [
        "customer_id",
        "boolean_datum",
        "date_datum",
        "integer_datum",
        "string_datum",
        "record_id",
    ]
    return profile_keys(Database(spark, data_dir).read("typed_rows"), candidate_keys)
