"""Jobs that run against the cluster's external database.

The connector and its options are set in the session config under ``spark.docferry.connection.``, for example
``format``, ``uri`` and ``database``. The extract jobs are read-only, and the load job creates a uniquely named
collection. These jobs raise ``MissingConnectorError`` if the session has no connection configured.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from docferry.plans.job import run_job
from docferry.plans.settings import extract_stage, load_stage
from docferry.sources.database import Database, get_connection_options


def new_connector_collection_options(spark: SparkSession, stem: str) -> dict[str, str]:
    """Return stage options for a new, uniquely named collection accessed through the session's connector."""
    return {
        **get_connection_options(spark),
        "collection": f"{stem}_{uuid.uuid4().hex[:12]}",
    }


def load_through_connector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customers into a new collection through the connector and read them back."""
    options = new_connector_collection_options(spark, "customers")
    stages = [
        extract_stage(Database(spark, data_dir).options("customer_docs"), "customers"),
        load_stage("customers", options, saveMode="Append"),
        extract_stage(options, "connected_customers"),
    ]
    return run_job(spark, stages).frame


ALL_REPORTS_SQL = "SELECT * FROM startup_docs"


def extract_through_connector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all server reports through the connector."""
    return run_job(
        spark, [extract_stage(_reports_connector_options(spark), "connected_reports")]
    ).frame


LAST_QUARTER_REPORTS_SQL = """
    SELECT * FROM startup_docs WHERE stored_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND customer_id IS NOT NULL
"""


def extract_filtered_at_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract reports stored since October 2024 that have a customer ID, using predicate pushdown."""
    predicate = (
        "stored_at >= TIMESTAMP '2024-10-01 00:00:00Z' AND customer_id IS NOT NULL"
    )
    options = {**_reports_connector_options(spark), "sourceFilter": predicate}
    return run_job(spark, [extract_stage(options, "recent_reports")]).frame


def _reports_connector_options(spark: SparkSession) -> dict[str, str]:
    return {"collection": "startup_docs", **get_connection_options(spark)}
