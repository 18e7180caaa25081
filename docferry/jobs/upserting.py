"""Jobs that replace, merge, insert and delete stored documents by customer ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docferry.jobs.shared import seed_collection, get_source_and_target
from docferry.operators.views import Derive
from docferry.plans.job import run_job
from docferry.plans.settings import extract_stage, load_stage
from docferry.sources.database import Database

# Updates are applied in timestamp order, with ties broken by position in the feed.
EDIT_ORDER = ("updated_at", "update_id")

# Reject collection for updates with a null customer ID.
KEYLESS_UPDATES = "updates_without_customer"

REPLACED_CUSTOMERS_SQL = """
    SELECT customer_id, full_name, email, segment, balance, address.city AS city, tier,
           len(tags)::INT AS tag_count, updated_at,
           CASE WHEN update_id IS NULL THEN 'kept'
                WHEN customer_id IN (SELECT customer_id FROM customer_docs) THEN 'replaced'
                ELSE 'inserted' END AS outcome
    FROM (SELECT * FROM customer_docs UNION ALL BY NAME SELECT * FROM customer_updates)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY update_id IS NULL, updated_at DESC NULLS LAST, update_id DESC
    ) = 1
"""


def replace_customers(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert the latest update for each customer, replacing the entire document on a match."""
    return _upsert_customers(
        *get_source_and_target(spark, data_dir, target_dir),
        "replaced",
        onMatch="replace",
    )


MERGED_CUSTOMERS_SQL = """
    WITH edits AS (
        SELECT *, row_number() OVER (
                   PARTITION BY customer_id ORDER BY update_id IS NOT NULL, updated_at NULLS FIRST, update_id
               ) AS edit_no
        FROM (SELECT * FROM customer_docs UNION ALL BY NAME SELECT * FROM customer_updates)
        WHERE customer_id IS NOT NULL
    )
    SELECT customer_id, arg_max(full_name, edit_no) AS full_name, arg_max(email, edit_no) AS email,
           arg_max(segment, edit_no) AS segment, arg_max(balance, edit_no) AS balance,
           arg_max(address, edit_no).city AS city, arg_max(tier, edit_no) AS tier, max(len(tags))::INT AS tag_count,
           arg_max(updated_at, edit_no) AS updated_at,
           CASE count(update_id) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'merged' END AS outcome
    FROM edits
    GROUP BY customer_id
"""


def merge_into_customers(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert customers, setting only the fields present in their updates and preserving the rest."""
    merge_fields = "full_name, email, segment, balance, address, tier, updated_at"
    return _upsert_customers(
        *get_source_and_target(spark, data_dir, target_dir),
        "merged",
        onMatch="merge",
        mergeFields=merge_fields,
    )


CUSTOMERS_AFTER_INSERTS_SQL = """
    SELECT customer_id, full_name, email, segment, balance, tier, updated_at, update_id
    FROM (SELECT * FROM customer_docs UNION ALL BY NAME SELECT * FROM customer_updates)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY update_id NULLS FIRST) = 1
"""


def insert_new_customers(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Insert the first update for each new customer. The load is idempotent and runs twice to simulate a retry."""
    source, target = get_source_and_target(spark, data_dir, target_dir)
    target_options = seed_collection(source, target, "customer_docs")
    insert_options = {
        **target_options,
        "idField": "customer_id",
        "onMatch": "keep",
        "orderBy": "update_id",
    }
    stages = [
        extract_stage(source.options("customer_updates"), "updates"),
        load_stage(
            "updates",
            {**insert_options, "rejectCollection": KEYLESS_UPDATES},
            saveMode="Append",
        ),
    ]
    for _ in range(2):
        run_job(spark, stages)
    columns = (
        "customer_id",
        "full_name",
        "email",
        "segment",
        "balance",
        "tier",
        "updated_at",
        "update_id",
    )
    return target.read("customer_docs").select(*columns)


RECORDS_WITHOUT_ORPHANS_SQL = """
    SELECT * FROM typed_rows WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customer_docs)
"""


def remove_orphaned_records(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Delete records whose customer no longer exists and return the remaining records."""

    def find_orphaned_customer_ids(
        records_df: DataFrame, customers_df: DataFrame
    ) -> DataFrame:
        return (
            records_df.select("customer_id")
            .distinct()
            .join(customers_df, "customer_id", "left_anti")
        )

    source, target = get_source_and_target(spark, data_dir, target_dir)
    target_options = seed_collection(source, target, "typed_rows")
    stages = [
        extract_stage(target_options, "records"),
        extract_stage(source.options("customer_docs"), "customers"),
        Derive("unknown_owners", find_orphaned_customer_ids, ("records", "customers")),
        load_stage(
            "unknown_owners",
            {**target_options, "idField": "customer_id", "onMatch": "remove"},
            saveMode="Append",
        ),
        extract_stage(target_options, "records"),
    ]
    return run_job(spark, stages).frame


def _upsert_customers(
    source: Database, target: Database, matched_outcome: str, **match_options: str
) -> DataFrame:
    """Upsert the updates by customer ID and return each resulting customer with its ``outcome``."""
    spark = source.spark
    target_options = seed_collection(source, target, "customer_docs")
    upsert_options = {
        "idField": "customer_id",
        "orderBy": ",".join(EDIT_ORDER),
        **match_options,
    }
    reporting_options = {"rejectCollection": KEYLESS_UPDATES, "outcomeView": "outcomes"}
    stages = [
        extract_stage(source.options("customer_updates"), "updates"),
        load_stage(
            "updates",
            {**target_options, **upsert_options, **reporting_options},
            saveMode="Append",
        ),
        extract_stage(target_options, "customers"),
    ]
    return (
        run_job(spark, stages)
        .frame.join(spark.table("outcomes"), "customer_id", "left")
        .selectExpr(
            *(
                "customer_id",
                "full_name",
                "email",
                "segment",
                "balance",
                "address.city",
                "tier",
            ),
            "array_size(tags) AS tag_count",
            "updated_at",
            f"CASE matched WHEN true THEN '{matched_outcome}' WHEN false THEN 'inserted' ELSE 'kept' END AS outcome",
        )
    )
