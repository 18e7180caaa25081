"""Jobs built on the extract stage: schema inference, repartitioning, and view registration and caching."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.definition import build_definition, schema_to_entries
from docferry.errors import StageFailure, ViewExistsError
from docferry.frames import create_local_dataframe
from docferry.functions.instants import utc_month
from docferry.functions.variants import (
    variant_as_array,
    get_variant_field,
    variant_to_text,
)
from docferry.jobs.shared import (
    BODY_CHARS_EXPR,
    READABLE_REPORTS_SQL,
    run_extract_stage,
    seed_collection,
    get_source_and_target,
)
from docferry.operators.documents import as_variants, extract_text_paths
from docferry.operators.extract import Extract
from docferry.plans.context import RunContext
from docferry.plans.job import run_job
from docferry.plans.settings import extract_stage, load_stage
from docferry.sources.database import Database

_VIEW_COLUMNS = ("record_id", "boolean_datum", "integer_datum", "string_datum")

ALL_ORDER_LINES_SQL = "SELECT * FROM lineitem"


def extract_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the order lines, the largest typed collection, as a plain scan with no transformations."""
    return run_extract_stage(Database(spark, data_dir), "lineitem", "order_lines")


CUSTOMERS_AS_INFERRED_SQL = """
    SELECT c_acctbal, c_custkey, c_mktsegment, c_name, c_nationkey::BIGINT AS c_nationkey FROM customer
"""


def extract_inferred(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Round-trip a table through JSON with schema inference, which sorts columns and widens integers to 64 bits."""
    source, target = get_source_and_target(spark, data_dir, target_dir)
    json_options = target.options("accounts", format="json", ignoreNullFields="false")
    accounts = run_extract_stage(source, "customer", "accounts")
    fallback_definition = build_definition(
        schema_to_entries(accounts.select(sorted(accounts.columns)).schema)
    )
    stages = [
        load_stage("accounts", json_options),
        Extract(
            "infer", json_options, "inferred_accounts", definition=fallback_definition
        ),
    ]
    return run_job(spark, stages).frame


REPORT_FIELDS_SQL = f"""
    WITH {READABLE_REPORTS_SQL}
    SELECT doc_id, customer_id, body ->> '/hostname' AS hostname, body ->> '/pid' AS pid,
           body ->> '/cmdLine/net/port' AS port, body ->> '/cmdLine/storage/engine' AS engine,
           body ->> '/buildinfo/version' AS build_version, body ->> '/agent.rev' AS agent_rev,
           CASE WHEN json_type(body, '/warnings') = 'ARRAY'
                THEN json_array_length(body, '/warnings')::INT END AS warning_count
    FROM reports
"""


def extract_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all fields of the schemaless server reports into a view and select the main ones."""
    reports = run_extract_stage(
        Database(spark, data_dir), "startup_docs", "reports", documentColumn="body"
    )
    field_names = ["hostname", "pid", "cmdLine", "buildinfo", "agent.rev", "warnings"]
    return as_variants(reports, ["doc_id", "customer_id"], field_names).select(
        "doc_id",
        "customer_id",
        variant_to_text(F.col("hostname")).alias("hostname"),
        variant_to_text(F.col("pid")).alias("pid"),
        get_variant_field(F.col("cmdLine"), "net", "port", as_type="string").alias(
            "port"
        ),
        get_variant_field(
            F.col("cmdLine"), "storage", "engine", as_type="string"
        ).alias("engine"),
        get_variant_field(F.col("buildinfo"), "version", as_type="string").alias(
            "build_version"
        ),
        variant_to_text(F.col("`agent.rev`")).alias("agent_rev"),
        F.array_size(variant_as_array(F.col("warnings"))).alias("warning_count"),
    )


def extract_raw_scalars(database: Database, collection: str) -> DataFrame:
    """Read reports stored as JSON Lines and return the fields with conflicting types as raw strings."""
    options = database.options(collection, format="json", primitivesAsString="true")
    fallback_definition = build_definition([{"name": "doc_id", "type": "string"}])
    reports = run_job(
        database.spark,
        [
            Extract(
                "extract reports",
                options,
                "report_texts",
                definition=fallback_definition,
            )
        ],
    ).frame
    paths = {
        "doc_id": ["doc_id"],
        "pid": ["pid"],
        "uptime_sec": ["uptimeSec"],
        "clean_stop": ["cleanStop"],
        "tls": ["cmdLine", "net", "tls"],
        "cache_gb": ["cmdLine", "storage", "cacheGb"],
    }
    return extract_text_paths(reports, paths).selectExpr(
        "bigint(doc_id) AS doc_id", "* EXCEPT (doc_id)"
    )


TRUE_RECORDS_OF_MARCH_SQL = """
    SELECT record_id, customer_id, date_datum, decimal_datum
    FROM typed_rows
    WHERE date_datum BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' AND boolean_datum
"""


def extract_selected_fields(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Query one month of a date-partitioned collection, pruning the scan to that month and five columns."""
    source, target = get_source_and_target(spark, data_dir, target_dir)
    seed_collection(source, target, "typed_rows", partition_by=("date_datum",))
    return (
        run_extract_stage(target, "typed_rows", "records")
        .filter(
            "date_datum BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' AND boolean_datum"
        )
        .select("record_id", "customer_id", "date_datum", "decimal_datum")
    )


def extract_evenly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reports into 32 evenly sized partitions and return each row's partition ID."""
    stage = extract_stage(
        Database(spark, data_dir).options("startup_docs"), "reports", numPartitions=32
    )
    return run_job(spark, [stage]).frame.selectExpr(
        "doc_id",
        "customer_id",
        "length(body) AS body_length",
        "spark_partition_id() AS partition_no",
    )


def extract_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reports partitioned by customer and return row count and body size per customer and partition."""
    stage = extract_stage(
        Database(spark, data_dir).options("startup_docs"),
        "reports",
        partitionBy=["customer_id"],
    )
    return (
        run_job(spark, [stage])
        .frame.withColumn("partition_no", F.spark_partition_id())
        .groupBy("customer_id", "partition_no")
        .agg(F.count("*").alias("records"), F.expr(BODY_CHARS_EXPR))
    )


def extract_by_customer_and_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the records into 32 partitions by a composite key and count the rows per key and partition."""
    partition_columns = ["customer_id", "date_datum"]
    options = Database(spark, data_dir).options("typed_rows")
    return (
        run_job(
            spark,
            [
                extract_stage(
                    options, "records", numPartitions=32, partitionBy=partition_columns
                )
            ],
        )
        .frame.withColumn("partition_no", F.spark_partition_id())
        .groupBy(*partition_columns, "partition_no")
        .agg(F.count("*").alias("records"))
    )


REPLACED_VIEW_SQL = (
    "SELECT record_id, boolean_datum, integer_datum, string_datum FROM altered_rows"
)


def replace_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a cached view by extracting another collection under the same view name."""
    source = Database(spark, data_dir)
    run_job(
        spark,
        [
            extract_stage(
                source.options("typed_rows"), "current_records", persist=True
            ),
            extract_stage(source.options("altered_rows"), "current_records"),
        ],
    )
    return spark.table("current_records").select(*_VIEW_COLUMNS)


PROTECTED_VIEW_SQL = """
    SELECT record_id, boolean_datum, integer_datum, string_datum, true AS second_refused FROM typed_rows
"""


def protect_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract twice into the same immutable view. The second extract is rejected and the view is unchanged."""
    source = Database(spark, data_dir)
    view_name = f"records_{uuid.uuid4().hex}"
    stages = [
        extract_stage(source.options(name), view_name, name=name)
        for name in ("typed_rows", "altered_rows")
    ]
    overwrite_rejected = False
    try:
        run_job(spark, stages, RunContext(immutable_views=True))
    except StageFailure as exc:
        if exc.reason is not ViewExistsError:
            raise
        overwrite_rejected = exc.stage_name == "altered_rows"
    return spark.table(view_name).select(
        *_VIEW_COLUMNS, F.lit(overwrite_rejected).alias("second_refused")
    )


REPORTS_PER_MONTH_SQL = """
    SELECT strftime(timezone('UTC', stored_at), '%Y-%m') AS stored_month, count(*) AS records,
           count(DISTINCT customer_id) AS customers, coalesce(sum(length(body)), 0)::BIGINT AS body_chars,
           (SELECT count(*) FROM startup_docs) AS stage_records
    FROM startup_docs
    GROUP BY 1
"""


def extract_and_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and cache the reports, then compute monthly counts and body sizes from the cache."""
    stage = extract_stage(
        Database(spark, data_dir).options("startup_docs"),
        "cached_reports",
        persist=True,
    )
    (stage_result,) = run_job(spark, [stage]).stages
    return (
        stage_result.frame.groupBy(utc_month(F.col("stored_at")).alias("stored_month"))
        .agg(
            F.count("*").alias("records"),
            F.countDistinct("customer_id").alias("customers"),
            F.expr(BODY_CHARS_EXPR),
        )
        .withColumn(
            "stage_records", F.lit(stage_result.detail["records"]).cast("bigint")
        )
    )


def profile_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage metrics for a plain, a repartitioned, a cached and an empty extract."""
    source = Database(spark, data_dir)
    fallback_definition = build_definition(
        [{"name": "ticket_id", "type": "long"}, {"name": "subject", "type": "string"}]
    )
    job_result = run_job(
        spark,
        [
            extract_stage(source.options("customer_docs"), "plain"),
            extract_stage(source.options("typed_rows"), "spread", numPartitions=32),
            extract_stage(source.options("text_rows"), "cached", persist=True),
            Extract(
                "extract tickets",
                source.options("support_tickets"),
                "fallback",
                definition=fallback_definition,
            ),
        ],
    )
    metric_keys = (
        "outputView",
        "persist",
        "outputColumns",
        "records",
        "inputFiles",
        "numPartitions",
    )
    return create_local_dataframe(
        spark,
        [[stage.detail.get(key) for key in metric_keys] for stage in job_result.stages],
        "output_view string, persist boolean, output_columns int, records bigint, input_files int, num_partitions int",
    )
