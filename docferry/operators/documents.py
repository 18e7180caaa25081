"""Operators for raw exports, where each row stores its document as a JSON string in a single column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StringType, StructField, StructType

from docferry.errors import DocferryError
from docferry.frames import (
    column,
    with_column_computed_once,
    has_case_collisions,
    rename_columns_by_position,
    quoted,
)
from docferry.functions.rendering import row_json
from docferry.functions.variants import (
    WHITE_SPACE,
    get_variant_field,
    get_variant_kind,
    parse_document,
    parse_failure_reason,
    variant_to_literal_text,
)
from docferry.operators.quarantine import mark_rejections
from docferry.plan_facts import repartition_small_scan
from docferry.scratch import materialize
from docferry.session import CASE_SENSITIVE, session_settings

# Column types for fields with the same scalar JSON type in all documents. All other fields become variants.
_COLUMN_TYPES = {
    ("boolean",): "boolean",
    ("double",): "double",
    ("integer",): "bigint",
    ("string",): "string",
}

_DOCUMENT = "_document"


def get_parsable_rows(export_df: DataFrame, json_col: str) -> DataFrame:
    """Return, unchanged, the rows where ``json_col`` contains exactly one JSON object."""
    return (
        _parsed(export_df, json_col).filter(f"{_DOCUMENT} IS NOT NULL").drop(_DOCUMENT)
    )


def mark_malformed(export_df: DataFrame, json_col: str) -> DataFrame:
    """Mark malformed rows for quarantine, keeping their original values and adding the failure ``reason``."""
    quarantine_cols = [
        *map(column, export_df.columns),
        parse_failure_reason(column(json_col)).alias("reason"),
    ]
    return mark_rejections(
        _parsed(export_df, json_col), F.isnull(_DOCUMENT), *quarantine_cols
    ).drop(_DOCUMENT)


def document_fields(
    export_df: DataFrame, json_col: str, field_names: Sequence[str]
) -> DataFrame:
    """Return the parsable rows with a known set of top-level fields extracted as variant columns."""
    return _with_fields(export_df, json_col, dict.fromkeys(field_names, "variant"))


def expand_documents(export_df: DataFrame, json_col: str) -> tuple[DataFrame, int]:
    """Expand every top-level field into a column, returning the parsable rows and the malformed row count.

    A field with a single scalar type keeps that type. Objects, arrays and mixed-type fields become variants,
    so no values are coerced and arbitrary nested keys cannot inflate the schema.
    """
    agg_exprs = [
        F.collect_set("kind").alias("kinds"),
        F.sum("unreadable").alias("unreadable"),
    ]
    # Collects only one row per output column.
    field_stats = (
        count_field_kinds(export_df, json_col)
        .groupBy("field_name")
        .agg(*agg_exprs)
        .collect()
    )
    field_stats.sort(key=lambda row: row.field_name or "")
    field_types = {
        name: _COLUMN_TYPES.get(tuple(kinds), "variant")
        for name, kinds, _ in field_stats
        if name is not None
    }
    return _with_fields(export_df, json_col, field_types), sum(
        row.unreadable for row in field_stats
    )


def count_field_kinds(
    export_df: DataFrame, json_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``documents`` grouped by the ``by`` columns, top-level ``field_name`` and JSON type (``kind``).

    Within each ``by`` group, ``first_fields`` sums to the document count and ``unreadable`` sums to the
    malformed row count. Rows with no fields are counted under a null ``field_name``.
    """
    parsed_df = _parsed(export_df, json_col).withColumn(
        "_readable", F.expr(f"{_DOCUMENT} IS NOT NULL")
    )
    fields_df = export_df.sparkSession.tvf.variant_explode_outer(
        F.col(_DOCUMENT).outer()
    )
    return (
        parsed_df.select(*map(column, by), _DOCUMENT, "_readable")
        .lateralJoin(fields_df.toDF("_position", "field_name", "_value"))
        .groupBy(
            *map(column, by),
            "field_name",
            get_variant_kind(F.col("_value")).alias("kind"),
        )
        .agg(
            F.expr("count_if(_readable) AS documents"),
            F.expr(
                "count_if(_readable AND coalesce(_position, 0) = 0) AS first_fields"
            ),
            F.expr("count_if(NOT _readable) AS unreadable"),
        )
    )


def as_variants(
    df: DataFrame, passthrough_cols: Sequence[str], field_names: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_cols`` unchanged and ``field_names`` as variants from an extracted view.

    Downstream queries work regardless of the inferred field types, even if a field is missing from every
    document or its name differs from another only by case.
    """
    renamed_df, positional_names = rename_columns_by_position(df)
    return renamed_df.selectExpr(
        *(f"{positional_names[name]} AS {quoted(name)}" for name in passthrough_cols),
        *(
            f"CAST({positional_names.get(name, 'NULL')} AS variant) AS {quoted(name)}"
            for name in field_names
        ),
    )


def extract_text_paths(df: DataFrame, paths: Mapping[str, Sequence[str]]) -> DataFrame:
    """Extract one string column per case-sensitive field path from a view created by Spark's JSON reader.

    The reader keeps a field as a JSON string if it is an object in only some documents, and omits fields that
    appear in none. Both cases are handled here, so the query does not depend on the inferred schema.
    """
    renamed_df, positional_names = rename_columns_by_position(df)
    field_types = {field.name: field.dataType for field in df.schema}
    columns = [
        _extract_nested_text(
            F.expr(positional_names.get(root, "NULL")),
            field_types.get(root, NullType()),
            subpath,
        )
        for root, *subpath in paths.values()
    ]
    extracted_df = renamed_df.select(columns).toDF(*paths)
    if not has_case_collisions(df.columns):
        return extracted_df
    # Scanning columns whose names differ only by case requires a case-sensitive session.
    with session_settings(df.sparkSession, {CASE_SENSITIVE: "true"}):
        return materialize(extracted_df)


def as_json_lines(export_df: DataFrame, json_col: str) -> DataFrame:
    """Serialize each parsable row to a JSON line in ``value``, merging its other columns and document fields.

    The document's JSON is concatenated rather than reserialized, so numbers keep their exact formatting.
    """
    other_cols_json = row_json(
        field for field in export_df.schema if field.name != json_col
    )
    # Valid JSON only allows line breaks between tokens, so replacing them with spaces is safe.
    single_line_json = F.replace(
        F.replace(column(json_col), F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    parts_df = get_parsable_rows(export_df, json_col).select(
        other_cols_json.alias("head"),
        F.ltrim(single_line_json, F.lit(WHITE_SPACE + "{")).alias("tail"),
    )
    return parts_df.selectExpr(
        "concat(left(head, length(head) - 1), if(head = '{}' OR startswith(tail, '}'), '', ','), tail) AS value"
    )


def _extract_nested_text(
    value: Column, data_type: DataType, path: Sequence[str]
) -> Column:
    if not path:
        return value.cast("string")
    if isinstance(data_type, StringType):
        return variant_to_literal_text(
            get_variant_field(F.try_parse_json(value), *path)
        )
    if not isinstance(data_type, StructType) or path[0] not in data_type.names:
        return F.lit(None).cast("string")
    positional_schema = StructType(
        [StructField(f"_{i}", field.dataType) for i, field in enumerate(data_type)]
    )
    nested_value = value.cast(positional_schema).getField(
        f"_{data_type.names.index(path[0])}"
    )
    return _extract_nested_text(nested_value, data_type[path[0]].dataType, path[1:])


def _parsed(export_df: DataFrame, json_col: str) -> DataFrame:
    """Add the parsed document column. The first column other than ``json_col`` identifies the row in errors."""
    row_id = next(
        (column(name) for name in export_df.columns if name != json_col), F.lit(None)
    )
    return with_column_computed_once(
        repartition_small_scan(export_df),
        _DOCUMENT,
        parse_document(column(json_col), row_id),
    )


def _with_fields(
    export_df: DataFrame, json_col: str, field_types: dict[str, str]
) -> DataFrame:
    passthrough_cols = [name for name in export_df.columns if name != json_col]
    if conflicting_names := sorted(field_types.keys() & set(passthrough_cols)):
        raise DocferryError(
            f"Both the export and its documents have a field named {', '.join(conflicting_names)}."
        )
    field_exprs = []
    for name, column_type in field_types.items():
        value_expr = f"try_cast({_DOCUMENT} AS struct<{quoted(name)}: {column_type}>).{quoted(name)}"
        field_exprs.append(
            f"if(is_variant_null({value_expr}), NULL, {value_expr})"
            if column_type == "variant"
            else value_expr
        )
    valid_df = _parsed(export_df, json_col).filter(f"{_DOCUMENT} IS NOT NULL")
    # Disable variable substitution: field names come from the documents and may contain `${...}`.
    with session_settings(
        export_df.sparkSession, {"spark.sql.variable.substitute": "false"}
    ):
        return valid_df.selectExpr(*map(quoted, passthrough_cols), *field_exprs).toDF(
            *passthrough_cols, *field_types
        )
