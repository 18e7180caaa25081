"""Load schema definitions from files, a registry table, or a view with one row per field."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.definition import SchemaDefinition, build_definition
from docferry.errors import InvalidDefinitionError
from docferry.sources.storage import Storage
from docferry.strict_json import decode_or_none

SchemaFileReader = Callable[[SparkSession, str, Mapping[str, str]], str | None]


def read_schema_file(
    spark: SparkSession, uri: str, authentication: Mapping[str, str]
) -> str | None:
    """Read a schema file from any file system Spark can access. Return None if it does not exist."""
    return Storage(spark, uri, authentication).read_text(uri)


def make_registry_reader(registry_df: DataFrame) -> SchemaFileReader:
    """Create a reader that looks up schema files in a table with ``uri`` and ``file_text`` columns."""

    def read_from_registry(
        _spark: SparkSession, uri: str, _authentication: Mapping[str, str]
    ) -> str | None:
        row = registry_df.filter(F.col("uri") == uri).select("file_text").first()
        return row.file_text if row else None

    return read_from_registry


def definition_from_view(fields_df: DataFrame) -> SchemaDefinition:
    """Build a schema definition from a DataFrame with one row per field.

    ``field_name`` and ``field_type`` are required. The optional columns are ``field_no`` (the field order),
    ``is_nullable``, ``num_precision``, ``num_scale`` and ``metadata_json``.
    """
    if missing := {"field_name", "field_type"} - set(fields_df.columns):
        raise InvalidDefinitionError(
            f"the schema view lacks {', '.join(sorted(missing))}"
        )
    ordered_df = (
        fields_df.orderBy("field_no") if "field_no" in fields_df.columns else fields_df
    )
    rows = [row.asDict() for row in ordered_df.collect()]
    return build_definition(
        [
            {
                "name": row["field_name"],
                "type": row["field_type"],
                "nullable": row.get("is_nullable"),
                "precision": row.get("num_precision"),
                "scale": row.get("num_scale"),
                "metadata": decode_or_none(row.get("metadata_json")),
            }
            for row in rows
        ]
    )
