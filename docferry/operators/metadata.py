"""Utilities for applying, listing and masking by column metadata."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from docferry.definition import SchemaDefinition
from docferry.frames import (
    column,
    create_local_dataframe,
    rename_columns_by_position,
    quoted,
)

ENTRY_COLUMNS = (
    "column_name string, meta_key string, element_no int, "
    "boolean_value boolean, text_value string, long_value bigint, double_value double"
)
_LABEL_COLUMNS = "column_name string, ordinal int, column_type string, is_private boolean, security_level bigint"
CATALOGUE_COLUMNS = f"{_LABEL_COLUMNS}, filled bigint"


def label_columns(df: DataFrame, definition: SchemaDefinition) -> DataFrame:
    """Apply each declared field's metadata to the column with exactly the same name. Values are unchanged."""
    metadata_by_name = {field.name: dict(field.metadata) for field in definition}
    if metadata_by_name.keys().isdisjoint(df.columns):
        return df
    renamed_df, aliases = rename_columns_by_position(df)
    return renamed_df.select(
        [
            F.col(aliases[f.name]).alias(
                f.name, metadata=metadata_by_name.get(f.name, f.metadata)
            )
            for f in df.schema
        ]
    )


def is_private(field: StructField) -> bool | None:
    """Return the ``private`` metadata value, or None if it is missing or not a boolean."""
    return value if type(value := field.metadata.get("private")) is bool else None


def security_level(field: StructField) -> int | None:
    """Return the ``securityLevel`` metadata value, or None if it is missing or not an integer."""
    return value if type(value := field.metadata.get("securityLevel")) is int else None


def mask_columns(
    df: DataFrame, clearance: int, keep: Collection[str] = ()
) -> DataFrame:
    """Null out private columns whose security level exceeds ``clearance``. Masked columns are never read."""
    masked_columns = {
        field.name: F.lit(None)
        .cast(field.dataType)
        .alias(field.name, metadata=field.metadata)
        for field in df.schema
        if field.name not in keep
        and is_private(field)
        and (level := security_level(field)) is not None
        if level > clearance
    }
    return df.select([masked_columns.get(name, column(name)) for name in df.columns])


def list_metadata_entries(df: DataFrame) -> DataFrame:
    """Return one row per scalar column metadata value. List elements are indexed from 1; standalone values get 0."""
    entries = [
        (
            field.name,
            key,
            index,
            *(
                item if type(item) is py_type else None
                for py_type in (bool, str, int, float)
            ),
        )
        for field in df.schema
        for key, value in field.metadata.items()
        for index, item in (
            enumerate(value, 1) if isinstance(value, list) else [(0, value)]
        )
        if isinstance(item, bool | str | int | float)
    ]
    return create_local_dataframe(df.sparkSession, entries, ENTRY_COLUMNS)


def build_column_catalogue(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, security labels and non-null count, using a single scan."""
    entries = [
        F.struct(
            F.lit(field.name),
            F.lit(ordinal),
            F.lit(field.dataType.simpleString()),
            F.lit(is_private(field)),
            F.lit(security_level(field)),
            F.count(quoted(field.name)),
        ).cast(f"struct<{CATALOGUE_COLUMNS}>")
        for ordinal, field in enumerate(df.schema, 1)
    ]
    return df.agg(F.array(entries).alias("entries")).select(F.inline("entries"))
