"""Jobs that serialize typed rows to text or JSON and parse text back into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docferry.definition import build_definition, schema_to_entries
from docferry.frames import conform_to_schema, requires_case_sensitivity, union_by_name
from docferry.functions.rendering import row_json
from docferry.jobs.shared import run_extract_stage, get_source_and_target
from docferry.operators.conversion import (
    BAD_COLUMNS,
    RAW_VALUES,
    convert_columns,
    mark_failed,
    stringify_columns,
)
from docferry.operators.extract import Extract
from docferry.operators.quarantine import LoadWithQuarantine
from docferry.operators.type_tags import resolve_type_tags
from docferry.operators.views import Derive
from docferry.plans.job import run_job
from docferry.plans.settings import extract_stage, load_stage
from docferry.scratch import materialize
from docferry.session import CASE_SENSITIVE, session_settings
from docferry.sources.database import Database

_LENIENT_FIELD_OPTIONS = {
    "trim": True,
    "nullable": True,
    "nullableValues": ["", "null"],
}
_BOOLEAN_FIELD_OPTIONS = {
    "trim": False,
    "nullable": False,
    "trueValues": ["true"],
    "falseValues": ["false"],
}

# Data type and parsing rules for each field of the text feed.
FEED_DEFINITION = build_definition(
    [
        {
            **_LENIENT_FIELD_OPTIONS,
            "name": "boolean_datum",
            "type": "boolean",
            **_BOOLEAN_FIELD_OPTIONS,
        },
        {
            **_LENIENT_FIELD_OPTIONS,
            "name": "date_datum",
            "type": "date",
            "formatters": ["yyyy-MM-dd"],
        },
        {
            **_LENIENT_FIELD_OPTIONS,
            "name": "decimal_datum",
            "type": "decimal",
            "precision": 38,
            "scale": 18,
        },
        {**_LENIENT_FIELD_OPTIONS, "name": "double_datum", "type": "double"},
        {**_LENIENT_FIELD_OPTIONS, "name": "integer_datum", "type": "integer"},
        {**_LENIENT_FIELD_OPTIONS, "name": "long_datum", "type": "long"},
        {**_LENIENT_FIELD_OPTIONS, "name": "string_datum", "type": "string"},
        {
            **_LENIENT_FIELD_OPTIONS,
            "name": "time_datum",
            "type": "time",
            "formatters": ["HH:mm:ss"],
        },
        {
            **_LENIENT_FIELD_OPTIONS,
            "name": "timestamp_datum",
            "type": "timestamp",
            "formatters": ["uuuu-MM-dd'T'HH:mm:ss.SSSXXX"],
        },
    ]
)


def stringify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every column of the records to a string, for targets that only accept strings."""
    return stringify_columns(Database(spark, data_dir).read("typed_rows"))


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each record as a JSON document."""
    records = Database(spark, data_dir).read("typed_rows")
    return records.select("record_id", row_json(records.schema).alias("json_text"))


def export_nested_json(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Export the nested customer documents as JSON Lines and return the raw output lines."""
    source, target = get_source_and_target(spark, data_dir, target_dir)
    stages = [
        extract_stage(source.options("customer_docs"), "customers"),
        load_stage("customers", target.options("customers", format="json")),
        extract_stage(target.options("customers", format="text"), "exported_lines"),
    ]
    return run_job(spark, stages).frame.selectExpr(
        "bigint(get_json_object(value, '$.customer_id')) AS customer_id",
        "value AS json_text",
    )


RECORDS_TO_THE_MILLISECOND_SQL = """
    SELECT * REPLACE (date_trunc('millisecond', timestamp_datum) AS timestamp_datum) FROM typed_rows
"""


def store_as_json_and_restore(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Round-trip the records through JSON using their original schema. Only sub-millisecond precision is lost."""
    source, target = get_source_and_target(spark, data_dir, target_dir)
    records = run_extract_stage(source, "typed_rows", "records")
    json_options = target.options("records", format="json")
    stages = [
        load_stage("records", json_options),
        extract_stage(
            {**json_options, "schema": records.schema.toDDL()}, "restored_records"
        ),
    ]
    return run_job(spark, stages).frame


def store_with_type_tags(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the records as type-tagged JSON and read them back, inferring the types from the tags."""
    source, target = get_source_and_target(spark, data_dir, target_dir)
    records = run_extract_stage(source, "typed_rows", "records")
    json_options = target.options(
        "tagged_records", format="json", typeTags="true", ignoreNullFields="false"
    )
    fallback_definition = build_definition(schema_to_entries(records.schema))
    stages = [
        load_stage("records", json_options),
        Extract(
            "extract tagged", json_options, "tagged", definition=fallback_definition
        ),
    ]
    return run_job(spark, stages).frame.select(records.columns)


# Fixed schema for payments, regardless of which fields a given export contains.
_PAYMENT_FIELDS = """
    doc_id bigint, _id string, paidAt timestamp, counter bigint, amount decimal(38,24), rate double, reading string,
    reference string, receipt binary, note string,
    items array<struct<
        sku: string, quantity: bigint, price: decimal(38,2), shipping: struct<carrier: string, sent: timestamp>
    >>
"""


def import_tagged_export(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Import the type-tagged payments export, inferring its schema and quarantining invalid rows."""
    source, target = get_source_and_target(spark, data_dir, target_dir)
    stages = [
        extract_stage(source.options("tagged_docs"), "tagged_export"),
        Derive(
            "payments", lambda df: resolve_type_tags(df, "body"), ("tagged_export",)
        ),
        LoadWithQuarantine(
            "payments", target.options("payments"), "quarantined_payments"
        ),
    ]
    with session_settings(spark, {CASE_SENSITIVE: "true"}):
        loaded_df = run_job(spark, stages).frame
        payments = conform_to_schema(loaded_df, StructType.fromDDL(_PAYMENT_FIELDS))
        # Materialize now: Spark can only scan fields that differ just by case while case sensitivity is enabled.
        payments = (
            materialize(payments)
            if requires_case_sensitivity(loaded_df.schema)
            else payments
        )
    renamed_df = payments.withColumnsRenamed(
        {"_id": "object_id", "paidAt": "paid_at", "receipt": "receipt_hex"}
    )
    return renamed_df.withColumn("receipt_hex", F.lower(F.hex("receipt_hex")))


_CONVERTED_LINES_SQL = r"""
    texts AS (
        SELECT line_id, source_file, boolean_datum,
               nullif(nullif(trim(COLUMNS('^[^b].*_datum$'), ' ' || chr(9) || chr(10) || chr(13)), ''), 'null') AS "\0"
        FROM text_rows
    ),
    attempts AS (
        SELECT texts AS raw,
               CASE boolean_datum WHEN 'true' THEN true WHEN 'false' THEN false END AS boolean_datum,
               if(date_datum SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(date_datum AS DATE), NULL) AS date_datum,
               if(decimal_datum SIMILAR TO '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?',
                  try_cast(decimal_datum AS DECIMAL(38, 18)), NULL) AS decimal_datum,
               if(double_datum SIMILAR TO '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?'
                  AND isfinite(try_cast(double_datum AS DOUBLE)),
                  try_cast(double_datum AS DOUBLE), NULL) AS double_datum,
               if(integer_datum SIMILAR TO '[+-]?\d+', try_cast(integer_datum AS INT), NULL) AS integer_datum,
               if(long_datum SIMILAR TO '[+-]?\d+', try_cast(long_datum AS BIGINT), NULL) AS long_datum,
               string_datum,
               if(time_datum SIMILAR TO '([01]\d|2[0-3]):[0-5]\d:[0-5]\d', time_datum, NULL) AS time_datum,
               if(timestamp_datum SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}(Z|[+-]\d\d:\d\d)',
                  try_cast(timestamp_datum AS TIMESTAMPTZ), NULL) AS timestamp_datum
        FROM texts
    ),
    converted AS (
        SELECT raw.line_id, raw.source_file, * EXCLUDE (raw), concat_ws(',',
                   if(boolean_datum IS NULL, 'boolean_datum', NULL),
                   if(date_datum IS NULL AND raw.date_datum IS NOT NULL, 'date_datum', NULL),
                   if(decimal_datum IS NULL AND raw.decimal_datum IS NOT NULL, 'decimal_datum', NULL),
                   if(double_datum IS NULL AND raw.double_datum IS NOT NULL, 'double_datum', NULL),
                   if(integer_datum IS NULL AND raw.integer_datum IS NOT NULL, 'integer_datum', NULL),
                   if(long_datum IS NULL AND raw.long_datum IS NOT NULL, 'long_datum', NULL),
                   if(time_datum IS NULL AND raw.time_datum IS NOT NULL, 'time_datum', NULL),
                   if(timestamp_datum IS NULL AND raw.timestamp_datum IS NOT NULL, 'timestamp_datum', NULL)
               ) AS bad_columns
        FROM attempts
    )
"""

TYPED_LINES_SQL = (
    f"WITH {_CONVERTED_LINES_SQL} SELECT * EXCLUDE (source_file) FROM converted"
)


def type_text_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text feed into typed columns, keeping every row and listing the columns that failed to parse."""
    lines = Database(spark, data_dir).read("text_rows").drop("source_file")
    return (
        convert_columns(lines, FEED_DEFINITION)
        .drop(RAW_VALUES)
        .withColumn(BAD_COLUMNS, F.array_join(BAD_COLUMNS, ","))
    )


INGESTED_PER_FILE_SQL = f"""
    WITH {_CONVERTED_LINES_SQL}
    SELECT source_file, count(*) FILTER (bad_columns = '') AS loaded,
           count(*) FILTER (bad_columns != '') AS quarantined,
           sum(if(bad_columns = '', 0, len(string_split(bad_columns, ','))))::BIGINT AS errors,
           coalesce(sum(integer_datum) FILTER (bad_columns = ''), 0)::BIGINT AS integer_total
    FROM (SELECT DISTINCT * FROM converted)
    GROUP BY source_file
"""


def ingest_text_feed(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Deduplicate and parse the feed, load valid rows, quarantine invalid rows unparsed, and return per-file totals."""
    source, target = get_source_and_target(spark, data_dir, target_dir)
    stages = [
        extract_stage(source.options("text_rows"), "lines"),
        Derive(
            "converted",
            lambda df: mark_failed(convert_columns(df.distinct(), FEED_DEFINITION)),
            ("lines",),
        ),
        LoadWithQuarantine("converted", target.options("lines"), "quarantined_lines"),
    ]
    run_job(spark, stages)
    loaded_df = target.read("lines").select("source_file", "integer_datum")
    quarantined_df = target.read("quarantined_lines").select(
        "source_file", F.array_size(BAD_COLUMNS).alias("errors")
    )
    return (
        union_by_name([loaded_df, quarantined_df])
        .groupBy("source_file")
        .agg(
            F.expr("count_if(errors IS NULL) AS loaded"),
            F.expr("count(errors) AS quarantined"),
            F.expr("coalesce(sum(errors), 0) AS errors"),
            F.expr("coalesce(sum(integer_datum), 0) AS integer_total"),
        )
    )
