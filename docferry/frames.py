"""Small helpers for building DataFrames whose column names come from data."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType


def quoted(name: str) -> str:
    """Backtick-quote an identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by name, even if the name contains a dot."""
    return F.col(quoted(name))


def columns_to_struct(names: Iterable[str]) -> Column:
    """Combine top-level columns into a struct, which sorts field by field with nulls first."""
    return F.expr(f"struct({', '.join(map(quoted, names))})")


def null_safe_isin(value: Column, values: Sequence[Any]) -> Column:
    """Test membership like ``isin``, except that null matches ``None`` and the result is never null."""
    matches_non_null = value.isin([item for item in values if item is not None])
    return (
        value.isNull() | matches_non_null
        if None in values
        else value.isNotNull() & matches_non_null
    )


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named top-level columns in the given order."""
    return df.selectExpr(*map(quoted, names))


def has_case_collisions(names: Sequence[str]) -> bool:
    """Return whether any names would collide in a case-insensitive session."""
    return len({name.lower() for name in names}) < len(names)


def requires_case_sensitivity(data_type: DataType) -> bool:
    """Return whether any struct, at any depth, has field names that collide when case is ignored."""
    if isinstance(data_type, StructType):
        return has_case_collisions(data_type.names) or any(
            requires_case_sensitivity(field.dataType) for field in data_type
        )
    return isinstance(data_type, ArrayType) and requires_case_sensitivity(
        data_type.elementType
    )


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Recursively select and cast fields to match the target schema. Missing fields and failed casts become null."""

    def conform_value(
        value: Column, source_type: DataType | None, target_type: DataType
    ) -> Column:
        match source_type, target_type:
            case StructType(), StructType():
                field_types = {field.name: field.dataType for field in source_type}
                fields = [
                    conform_value(
                        value[f.name], field_types.get(f.name), f.dataType
                    ).alias(f.name)
                    for f in target_type
                ]
                return F.when(value.isNotNull(), F.struct(fields))
            case ArrayType(), ArrayType():
                return F.transform(
                    value,
                    lambda element: conform_value(
                        element, source_type.elementType, target_type.elementType
                    ),
                )
            case (None | StructType() | ArrayType(), _) | (
                _,
                StructType() | ArrayType(),
            ):
                return F.lit(None).cast(target_type)
        return value.try_cast(target_type)

    column_types = {field.name: field.dataType for field in df.schema}
    return df.select(
        [
            conform_value(column(f.name), column_types.get(f.name), f.dataType).alias(
                f.name
            )
            for f in target_schema
        ]
    )


def rename_columns_by_position(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Rename columns by position and return the DataFrame with a mapping from old to new names.

    Documents may have field names that differ only by case, which most sessions cannot otherwise distinguish.
    """
    name_mapping = {name: f"_{index}" for index, name in enumerate(df.columns)}
    return df.toDF(*name_mapping.values()), name_mapping


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small, possibly empty DataFrame from local rows. Reading it requires no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_dataframe(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with no columns or rows, used to represent a missing collection."""
    return spark.range(0).select().limit(0)


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters and joins do not recompute it.

    Predicate pushdown inlines a regular projection into every pushed condition, which would evaluate
    the expression once per reference. Spark never inlines generator output.
    """
    return df.select("*", F.explode_outer(F.array(value)).alias(name))
