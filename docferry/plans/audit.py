"""Summary DataFrames for monitoring and auditing stages and their collections."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.errors import EmptySchemaError, MissingConnectorError, StageFailure
from docferry.frames import column, create_local_dataframe, union_by_name
from docferry.operators.load import Load
from docferry.operators.metadata import security_level
from docferry.plans.context import RunContext
from docferry.plans.job import (
    JobSettings,
    StageReport,
    prepare_job,
    run_job,
    run_stages,
)
from docferry.plans.options import LoadOptions
from docferry.plans.settings import extract_stage, load_stage
from docferry.sources.database import Database, open_collection


def probe_extracts(
    spark: SparkSession, options_by_view: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Extract each view without a declared schema, continuing if the inferred schema is empty.

    Returns one row per ``output_view``, with ``refused`` and ``message`` for an empty schema, or otherwise
    ``column_count`` and ``records``. Any other failure is raised.
    """
    results = []
    for view, options in options_by_view.items():
        try:
            df = run_job(spark, [extract_stage(options, view)]).frame
        except StageFailure as failure:
            if failure.reason is not EmptySchemaError:
                raise
            results.append((view, True, failure.message, None, None))
        else:
            results.append((view, False, None, len(df.columns), df.count()))
    schema = "output_view string, refused boolean, message string, column_count int, records bigint"
    return create_local_dataframe(spark, results, schema)


def stage_columns(spark: SparkSession, reports: Iterable[StageReport]) -> DataFrame:
    """Return one row per output column of each stage, with the stage's ``records`` count if available."""
    rows = [
        (
            report.name,
            ordinal,
            f.name,
            f.dataType.simpleString(),
            security_level(f),
            report.detail.get("records"),
        )
        for report in reports
        for ordinal, f in enumerate(report.frame.schema, 1)
    ]
    base_schema = "stage_name string, ordinal int, column_name string, column_type string, security_level bigint"
    return create_local_dataframe(spark, rows, f"{base_schema}, records bigint")


def audit_loads(
    spark: SparkSession, settings: JobSettings, context: RunContext = RunContext()
) -> DataFrame:
    """Run a job and return each load's metrics, with the collection's post-load row count as ``stored_after``."""
    steps = prepare_job(spark, settings, context)
    rows = []
    for (_, stage), report in zip(
        steps, run_stages(spark, steps, context), strict=True
    ):
        if isinstance(stage, Load):
            detail = report.detail
            target = open_collection(
                spark, LoadOptions.split(stage.options).for_collection
            )
            summary = (
                detail["inputView"],
                detail["saveMode"],
                ",".join(detail["partitionBy"]),
                detail["records"],
            )
            rows.append((report.name, *summary, target.read().count()))
    base_schema = (
        "stage_name string, input_view string, save_mode string, partition_by string"
    )
    return create_local_dataframe(
        spark, rows, f"{base_schema}, records bigint, stored_after bigint"
    )


def report_run(
    spark: SparkSession, settings: JobSettings, context: RunContext = RunContext()
) -> DataFrame:
    """Run a job and return one status row per stage instead of raising on a stage failure.

    ``status`` is ``succeeded`` (with the stage's ``records`` count), ``failed`` (with an error ``message``) or
    ``not_run``.
    """
    steps = prepare_job(spark, settings, context)
    results = {}
    try:
        for report in run_stages(spark, steps, context):
            results[report.label] = ("succeeded", report.detail.get("records"), None)
    except StageFailure as failure:
        results[failure.label] = ("failed", None, failure.message)
    rows = [
        (*label, *results.get(label, ("not_run", None, None))) for label, _ in steps
    ]
    label_schema = "stage_index int, stage_type string, stage_name string, stage_id string, description string"
    return create_local_dataframe(
        spark, rows, f"{label_schema}, status string, records bigint, message string"
    )


def probe_address(
    spark: SparkSession, view: str, options: Mapping[str, str]
) -> DataFrame:
    """Round-trip a view through a new collection to determine which backend an address resolves to.

    Returns one row per ``stage_type``, with ``refused`` set if the connector is missing, or otherwise ``served_by``
    (``folder`` or ``connector``) and ``records``. Any other failure is raised.
    """
    results = []
    for stage in (
        load_stage(view, options, saveMode="Append"),
        extract_stage(options, f"probed_{view}"),
    ):
        try:
            (report,) = run_job(spark, [stage]).stages
        except StageFailure as failure:
            if failure.reason is not MissingConnectorError:
                raise
            results.append((stage["type"], True, None, None))
        else:
            backend = "connector" if "connector" in report.detail else "folder"
            record_count = (
                report.detail["records"]
                if "records" in report.detail
                else report.frame.count()
            )
            results.append((stage["type"], False, backend, record_count))
    return create_local_dataframe(
        spark,
        results,
        "stage_type string, refused boolean, served_by string, records bigint",
    )


def collection_sizes(
    database: Database, id_columns: Mapping[str, str], **aggregates: str
) -> DataFrame:
    """Return ``records``, ``distinct_ids``, ``column_count`` and the named SQL aggregates per ``collection_name``."""

    def summarize_collection(name: str) -> DataFrame:
        df = database.read(name)
        return df.select(
            F.lit(name).alias("collection_name"),
            F.count("*").alias("records"),
            F.count_distinct(column(id_columns[name])).alias("distinct_ids"),
            F.lit(len(df.columns)).alias("column_count"),
            *(F.expr(sql).alias(alias) for alias, sql in aggregates.items()),
        )

    return union_by_name(map(summarize_collection, id_columns))
