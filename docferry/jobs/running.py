"""Orchestration jobs: config validation, environment-specific stages and full database copies."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.errors import StageFailure, StreamingNotSupportedError
from docferry.frames import create_local_dataframe, union_by_name
from docferry.jobs.shared import get_source_and_target
from docferry.operators.compare import verify_copy
from docferry.operators.validation import validate_jobs
from docferry.plans.audit import report_run
from docferry.plans.context import RunContext
from docferry.plans.job import run_job
from docferry.plans.settings import extract_stage, load_stage
from docferry.sources.database import Database
from docferry.streaming.loads import read_as_stream


def validate_job_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all invalid settings in the stored job configs without running the jobs."""
    return validate_jobs(Database(spark, data_dir).read("job_configs"), "config_text")


VERIFIED_COPIES_SQL = """
    SELECT collection_name, records AS source_records, records AS copied_records, column_count, true AS is_equal
    FROM (
        SELECT 'startup_docs' AS collection_name, count(*) AS records, 4 AS column_count FROM startup_docs
        UNION ALL SELECT 'customer_docs', count(*), 9 FROM customer_docs
        UNION ALL SELECT 'customer_updates', count(*), 10 FROM customer_updates
        UNION ALL SELECT 'typed_rows', count(*), 12 FROM typed_rows
    )
"""


def copy_database(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Copy four collections to another database in one job and verify each copy row by row."""
    source, target = get_source_and_target(spark, data_dir, target_dir)
    collections = ("startup_docs", "customer_docs", "customer_updates", "typed_rows")
    extracts = [
        extract_stage(source.options(name), f"source_{name}") for name in collections
    ]
    run_job(
        spark,
        extracts
        + [load_stage(f"source_{name}", target.options(name)) for name in collections],
    )

    def verify_collection(name: str) -> DataFrame:
        target_df = target.read(name)
        return verify_copy(spark.table(f"source_{name}"), target_df).selectExpr(
            f"'{name}' AS collection_name",
            "original_records AS source_records",
            "copied_records",
            f"{len(target_df.columns)} AS column_count",
            "is_equal",
        )

    return union_by_name(map(verify_collection, collections))


WRITTEN_PER_ENVIRONMENT_SQL = """
    SELECT run_name, collection_name, list_contains(runs, run_name) AS written,
           CASE WHEN list_contains(runs, run_name) THEN (SELECT count(*) FROM typed_rows) END AS records
    FROM (
        SELECT *, unnest(['production', 'test', 'staging', 'ignoring']) AS run_name
        FROM (VALUES ('live', ['production', 'ignoring']), ('trial', ['test', 'ignoring']),
                     ('shared', ['production', 'test', 'ignoring'])) AS targets(collection_name, runs)
    )
"""


def run_by_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one job in several environments, and report which collections each run wrote."""
    source_options = Database(spark, data_dir).options("typed_rows")
    target_envs = {
        "live": ["production"],
        "trial": ["test"],
        "shared": ["production", "test"],
    }
    run_contexts = {
        name: RunContext(environment=name) for name in ("production", "test", "staging")
    }
    run_contexts["ignoring"] = RunContext(
        environment="staging", ignore_environments=True
    )

    def build_stages(database: Database) -> list[dict[str, Any]]:
        loads = [
            load_stage("records", database.options(name), environments=envs)
            for name, envs in target_envs.items()
        ]
        return [
            extract_stage(
                source_options, "records", environments=["production", "test"]
            ),
            *loads,
        ]

    # Each collection gets one row with a null mark, so empty and missing ones appear too, plus a marked row per record.
    status_rows, marker_dfs = [], []
    for run_name, context in run_contexts.items():
        database = Database.scratch(spark)
        run_job(spark, build_stages(database), context)
        for collection in map(database.collection, target_envs):
            status_rows.append((run_name, collection.name, collection.exists()))
            if collection.exists():
                label_exprs = [
                    f"'{run_name}' AS run_name",
                    f"'{collection.name}' AS collection_name",
                    "true AS written",
                ]
                marker_dfs.append(
                    collection.read().selectExpr(*label_exprs, "1 AS mark")
                )
    status_df = create_local_dataframe(
        spark, status_rows, "run_name string, collection_name string, written boolean"
    )
    return (
        union_by_name([status_df, *marker_dfs])
        .groupBy(*status_df.columns)
        .agg(F.expr("if(written, count(mark), NULL) AS records"))
    )


STREAMING_REFUSALS_SQL = """
    SELECT 'batch' AS run_mode, 'Extract' AS stage_type, false AS refused, NULL AS message, count(*) AS records
    FROM customer_docs
    UNION ALL SELECT 'batch', 'Load', false, NULL, count(*) FROM customer_updates
    UNION ALL SELECT 'streaming', 'Extract', true, 'Extract does not support streaming mode.', NULL
    UNION ALL SELECT 'streaming', 'Load', true, 'Load does not support streaming mode.', NULL
"""


def refuse_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an extract and a load in batch and streaming mode and report the results. Both stages reject streaming."""
    source = Database(spark, data_dir)
    target = Database.scratch(spark)
    collection = source.collection("customer_updates")
    updates_df = collection.read()
    results = []
    for run_mode, df in (
        ("batch", updates_df),
        ("streaming", read_as_stream(collection, updates_df.schema)),
    ):
        df.createOrReplaceTempView(f"{run_mode}_updates")
        extract = extract_stage(
            source.options("customer_docs"), f"{run_mode}_customers"
        )
        for stage in (
            extract,
            load_stage(f"{run_mode}_updates", target.options(run_mode)),
        ):
            try:
                job = run_job(spark, [stage], RunContext(is_streaming=df.isStreaming))
            except StageFailure as failure:
                if failure.reason is not StreamingNotSupportedError:
                    raise
                results.append((run_mode, stage["type"], True, failure.message, None))
            else:
                output_df = job.frame if stage is extract else target.read(run_mode)
                results.append(
                    (run_mode, stage["type"], False, None, output_df.count())
                )
    schema = "run_mode string, stage_type string, refused boolean, message string, records bigint"
    return create_local_dataframe(spark, results, schema)


FAILED_COPY_STAGES_SQL = """
    SELECT stage_index, stage_type, 'copy' AS stage_name, stage_id, description, status,
           CASE status WHEN 'succeeded' THEN records END AS records, 2 * records AS stored_after
    FROM (SELECT count(*) AS records FROM typed_rows), (
        VALUES (0, 'Extract', 'read', 'Read records', 'succeeded'), (1, 'Load', 'write', NULL, 'succeeded'),
               (2, 'Load', NULL, 'Write again', 'succeeded'), (3, 'Load', 'guard', 'Only if new', 'failed'),
               (4, 'Load', 'reset', NULL, 'not_run')
    ) AS stages(stage_index, stage_type, stage_id, description, status)
"""


def report_failed_copy(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Report the status of five identically named stages. The job fails at the fourth because the target exists."""
    source, target = get_source_and_target(spark, data_dir, target_dir)
    target_options = target.options("copied_records")
    stages = [
        extract_stage(
            source.options("typed_rows"),
            "records",
            id="read",
            description="Read records",
            persist=True,
        ),
        load_stage("records", target_options, id="write"),
        load_stage(
            "records", target_options, description="Write again", saveMode="Append"
        ),
        load_stage(
            "records",
            target_options,
            id="guard",
            description="Only if new",
            saveMode="ErrorIfExists",
        ),
        load_stage("records", target_options, id="reset", saveMode="Overwrite"),
    ]
    report_df = report_run(spark, [{**stage, "name": "copy"} for stage in stages]).drop(
        "message"
    )
    return report_df.withColumn(
        "stored_after", F.lit(target.read("copied_records").count()).cast("bigint")
    )
