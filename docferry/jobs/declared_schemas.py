"""Jobs that use a declared schema to attach column metadata to a view without changing its structure.

If a required schema definition is missing or invalid, the extract stage is rejected. The job then logs the
reason, loads nothing and returns an empty DataFrame.
"""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.errors import InvalidDefinitionError, InvalidJob, StageFailure
from docferry.frames import create_local_dataframe
from docferry.jobs.shared import get_source_and_target
from docferry.operators.metadata import (
    CATALOGUE_COLUMNS,
    ENTRY_COLUMNS,
    build_column_catalogue,
    mask_columns,
    list_metadata_entries,
)
from docferry.operators.validation import list_declared_columns
from docferry.operators.views import Derive
from docferry.plans.context import RunContext
from docferry.plans.job import run_job
from docferry.plans.settings import extract_stage, load_stage
from docferry.sources.database import Database
from docferry.sources.definitions import make_registry_reader

CLEARANCE_LEVEL = 5

_log = logging.getLogger("docferry")


def validate_schema_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns declared in each stored schema file and flag invalid files."""
    return list_declared_columns(
        Database(spark, data_dir).read("schema_files"), "file_text"
    )


def label_from_schema_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the records using a schema file and return a catalogue of the columns and their metadata."""
    source = Database(spark, data_dir)
    stage = extract_stage(
        source.options("typed_rows"), "records", schemaURI="schemas/typed_rows.json"
    )
    records = _run_if_schema_valid(source, [stage])
    return (
        create_local_dataframe(spark, [], CATALOGUE_COLUMNS)
        if records is None
        else build_column_catalogue(records)
    )


def label_from_schema_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text feed and return its column catalogue. The schema view takes precedence over the schema file."""
    source = Database(spark, data_dir)
    schema_settings = {
        "schemaView": _publish_schema(source, "text_rows"),
        "schemaURI": "schemas/text_rows.json",
    }
    lines = _run_if_schema_valid(
        source, [extract_stage(source.options("text_rows"), "lines", **schema_settings)]
    )
    return (
        create_local_dataframe(spark, [], CATALOGUE_COLUMNS)
        if lines is None
        else build_column_catalogue(lines)
    )


def list_column_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the customers and list their column metadata for a data catalogue."""
    source = Database(spark, data_dir)
    options = source.options("customer_docs")
    schema_uri = "schemas/customer_docs.json"
    stage = extract_stage(options, "customers", schemaURI=schema_uri, numPartitions=32)
    customers = _run_if_schema_valid(source, [stage])
    return (
        create_local_dataframe(spark, [], ENTRY_COLUMNS)
        if customers is None
        else list_metadata_entries(customers)
    )


def load_masked_copy(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish a copy of the customers, masking columns whose metadata classifies them above ``CLEARANCE_LEVEL``."""
    source, target = get_source_and_target(spark, data_dir, target_dir)
    schema_view = _publish_schema(source, "customer_docs")
    target_options = target.options("masked_customers")
    stages = [
        extract_stage(
            source.options("customer_docs"), "customers", schemaView=schema_view
        ),
        Derive(
            "masked_customers",
            lambda df: mask_columns(df, CLEARANCE_LEVEL, keep=["customer_id"]),
            ("customers",),
        ),
        load_stage("masked_customers", target_options),
        extract_stage(target_options, "published_customers"),
    ]
    published_df = _run_if_schema_valid(source, stages)
    if published_df is None:
        published_df = source.read("customer_docs").limit(0)
    return published_df.select(
        "customer_id", "full_name", "email", "segment", "balance", "updated_at"
    )


def _publish_schema(source: Database, schema_name: str) -> str:
    view_name = f"{schema_name}_schema"
    source.read("schema_fields").filter(
        F.col("schema_name") == schema_name
    ).createOrReplaceTempView(view_name)
    return view_name


def _run_if_schema_valid(source: Database, stages: list[Any]) -> DataFrame | None:
    context = RunContext(schema_files=make_registry_reader(source.read("schema_files")))
    try:
        return run_job(source.spark, stages, context).frame
    except InvalidJob as exc:
        if any(error.setting != "schemaURI" for error in exc.faults):
            raise
        _log.warning("%s", exc)
    except StageFailure as exc:
        if exc.reason is not InvalidDefinitionError:
            raise
        _log.warning("Stage %r was refused: %s", exc.stage_name, exc)
    return None
