"""Jobs for schema inference, validation and drift detection on the schemaless server reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.functions.coercion import (
    coerce_boolean,
    coerce_timestamp,
    coerce_integer,
    coerce_string_array,
)
from docferry.functions.instants import utc_month
from docferry.jobs.shared import READABLE_REPORTS_SQL, get_source_and_target
from docferry.operators.documents import document_fields, mark_malformed
from docferry.operators.inference import (
    check_schema_conformance,
    detect_schema_drift,
    infer_merged_schema,
    sample_field_coverage,
)
from docferry.operators.quarantine import LoadWithQuarantine
from docferry.operators.views import Derive
from docferry.plans.job import run_job
from docferry.plans.settings import extract_stage, load_stage
from docferry.sources.database import Database

_TOP_LEVEL_FIELDS_SQL = f"""
    {READABLE_REPORTS_SQL},
    fields AS (
        SELECT stored_at, field.key AS field_name,
               CASE field.type WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer'
                               WHEN 'UBIGINT' THEN 'integer' ELSE lower(field.type) END AS kind
        FROM reports, json_each(body) AS field
    )
"""

MERGED_SCHEMA_SQL = f"""
    WITH RECURSIVE {READABLE_REPORTS_SQL},
    nodes AS (
        SELECT doc_id, field.key AS field_path, field.type, field.value FROM reports, json_each(body) AS field
        UNION ALL
        SELECT doc_id, field_path || '/' || if(nodes.type = 'ARRAY', '[]', field.key), field.type, field.value
        FROM nodes, json_each(nodes.value) AS field
        WHERE nodes.type IN ('ARRAY', 'OBJECT')
    ),
    kinds AS (
        SELECT field_path, count(DISTINCT doc_id) FILTER (type != 'NULL') AS documents,
               list_sort(list(DISTINCT ltrim(type, 'U')) FILTER (type != 'NULL')) AS kinds
        FROM nodes
        GROUP BY field_path
    ),
    paths AS (
        SELECT field_path,
               CASE kinds WHEN ['BIGINT'] THEN 'bigint' WHEN ['DOUBLE'] THEN 'double'
                          WHEN ['BIGINT', 'DOUBLE'] THEN 'double' WHEN ['BOOLEAN'] THEN 'boolean'
                          WHEN ['OBJECT'] THEN 'struct' WHEN ['ARRAY'] THEN 'array' ELSE 'string' END AS field_type,
               documents
        FROM kinds
    )
    SELECT * FROM paths
    WHERE NOT EXISTS (
        SELECT 1 FROM paths AS above
        WHERE above.field_type = 'string' AND starts_with(paths.field_path, above.field_path || '/')
    )
"""


def infer_collection_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the merged schema of all reports and count the reports that populate each field."""
    return infer_merged_schema(Database(spark, data_dir).read("startup_docs"), "body")


def infer_schema_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate top-level field coverage from a 10% random sample of the reports."""
    return sample_field_coverage(
        Database(spark, data_dir).read("startup_docs"), "body", fraction=0.1
    )


CONFORMANCE_SQL = f"""
    WITH {_TOP_LEVEL_FIELDS_SQL},
    declared AS (
        SELECT field_name, first(field_type ORDER BY field_no) AS declared_type, true AS is_declared
        FROM schema_fields
        WHERE schema_name = 'startup_docs' AND field_name IS NOT NULL
        GROUP BY field_name
    ),
    counted AS (
        SELECT field_name, coalesce(is_declared, false) AS is_declared, declared_type, count(kind) AS filled,
               count(*) FILTER (
                   kind = 'boolean' AND declared_type = 'boolean'
                   OR kind = 'integer' AND declared_type IN ('integer', 'long', 'decimal', 'double')
                   OR kind = 'double' AND declared_type IN ('decimal', 'double')
                   OR kind = 'string' AND declared_type IN ('string', 'date', 'time', 'timestamp')
               ) AS matching
        FROM fields FULL JOIN declared USING (field_name)
        GROUP BY ALL
    )
    SELECT field_name, is_declared, declared_type, (SELECT count(*) FROM reports) - filled AS missing,
           matching, filled - matching AS mismatching
    FROM counted
"""


def check_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the reports against their declared schema, which is not enforced on extract."""
    source = Database(spark, data_dir)
    declared_fields_df = source.read("schema_fields").filter(
        "schema_name = 'startup_docs'"
    )
    return check_schema_conformance(
        source.read("startup_docs"), "body", declared_fields_df
    )


MONTHLY_DRIFT_SQL = f"""
    WITH {_TOP_LEVEL_FIELDS_SQL},
    months AS (
        SELECT stored_month, lag(stored_month) OVER (ORDER BY stored_month) AS earlier
        FROM (SELECT DISTINCT strftime(timezone('UTC', stored_at), '%Y-%m') AS stored_month FROM reports)
        QUALIFY earlier IS NOT NULL
    ),
    kinds AS (
        SELECT strftime(timezone('UTC', stored_at), '%Y-%m') AS seen_in, field_name,
               string_agg(DISTINCT kind, ',' ORDER BY kind) AS kinds, count(*) AS documents
        FROM fields
        WHERE kind IS NOT NULL
        GROUP BY ALL
    ),
    was AS (SELECT stored_month, field_name, kinds AS old_kinds FROM months JOIN kinds ON seen_in = earlier),
    became AS (
        SELECT stored_month, field_name, kinds AS new_kinds, documents FROM months JOIN kinds ON seen_in = stored_month
    )
    SELECT stored_month, field_name, old_kinds, new_kinds,
           CASE WHEN old_kinds IS NULL THEN 'added' WHEN new_kinds IS NULL THEN 'removed' ELSE 'retyped' END AS drift,
           coalesce(documents, 0) AS documents
    FROM was FULL JOIN became USING (stored_month, field_name)
    WHERE old_kinds IS DISTINCT FROM new_kinds
"""


def track_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect monthly schema drift in the reports: added fields, removed fields and type changes."""
    reports_df = Database(spark, data_dir).read("startup_docs")
    return detect_schema_drift(
        reports_df.select(utc_month(F.col("stored_at")).alias("stored_month"), "body"),
        "body",
        "stored_month",
    )


NORMALIZED_REPORTS_SQL = rf"""
    WITH {READABLE_REPORTS_SQL},
    picked AS (
        SELECT doc_id, body -> '/startTime' AS started, body -> '/pid' AS pid, body -> '/cleanStop' AS clean,
               body -> '/tags' AS tags, coalesce(body ->> '/startTime/$date', body ->> '/startTime') AS started_text
        FROM reports
    )
    SELECT doc_id,
           timezone('UTC', CASE
               WHEN json_type(started) = 'UBIGINT' AND try_cast(started AS BIGINT) <= 253402300799999
               THEN epoch_ms(try_cast(started AS BIGINT))
               WHEN regexp_full_match(started_text, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{{3}}Z')
               THEN try_strptime(started_text, '%Y-%m-%dT%H:%M:%S.%gZ')
           END) AS started_at,
           CASE WHEN json_type(pid) LIKE '%BIGINT' OR regexp_full_match(pid::VARCHAR, '"\d{{1,18}}"')
                THEN try_cast(pid ->> '$' AS BIGINT) END AS pid,
           CASE WHEN clean::VARCHAR IN ('true', '1') THEN true
                WHEN clean::VARCHAR IN ('false', '0') THEN false END AS clean_stop,
           CASE json_type(tags)
               WHEN 'VARCHAR' THEN [tags ->> '$']
               WHEN 'ARRAY' THEN [
                   json_extract_string(tag, '$') FOR tag IN json_extract(tags, '$[*]') IF json_type(tag) = 'VARCHAR'
               ]
           END AS tags
    FROM picked
"""


def normalize_conflicting_fields(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Coerce each report field whose type changed over time to a single type and load the result into a collection."""
    source, target = get_source_and_target(spark, data_dir, target_dir)
    target_options = target.options("normalized_reports")
    stages = [
        extract_stage(source.options("startup_docs"), "report_export"),
        Derive("normalized_reports", _normalize_field_types, ("report_export",)),
        load_stage("normalized_reports", target_options),
        extract_stage(target_options, "stored_reports"),
    ]
    return run_job(spark, stages).frame


def _normalize_field_types(export: DataFrame) -> DataFrame:
    return document_fields(
        export, "body", ["startTime", "pid", "cleanStop", "tags"]
    ).select(
        "doc_id",
        coerce_timestamp(F.col("startTime")).alias("started_at"),
        coerce_integer(F.col("pid")).alias("pid"),
        coerce_boolean(F.col("cleanStop")).alias("clean_stop"),
        coerce_string_array(F.col("tags")).alias("tags"),
    )


QUARANTINED_REPORTS_SQL = r"""
    SELECT doc_id, customer_id, body,
           CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
                WHEN json_valid(body) THEN 'not_object' ELSE 'malformed' END AS reason
    FROM startup_docs
    WHERE CASE WHEN json_valid(body) THEN json_type(body) != 'OBJECT' ELSE true END
"""


def quarantine_malformed_documents(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Ingest the raw export, loading valid reports into one collection and quarantining the rest.

    Returns the quarantined records. The load stage reports and logs the record count written to each collection.
    """
    source, target = get_source_and_target(spark, data_dir, target_dir)
    stages = [
        extract_stage(source.options("startup_docs"), "report_export"),
        Derive(
            "checked_reports",
            lambda export: mark_malformed(export, "body"),
            ("report_export",),
        ),
        LoadWithQuarantine(
            "checked_reports", target.options("reports"), "quarantined_reports"
        ),
        extract_stage(target.options("quarantined_reports"), "quarantined_reports"),
    ]
    return run_job(spark, stages).frame.select(
        "doc_id", "customer_id", "body", "reason"
    )
