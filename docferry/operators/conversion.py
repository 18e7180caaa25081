"""Conversion between typed and all-string DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.definition import SchemaDefinition, Field
from docferry.errors import DocferryError
from docferry.frames import column, quoted
from docferry.functions import parsing
from docferry.functions.rendering import to_lossless_string
from docferry.functions.variants import WHITE_SPACE
from docferry.operators.quarantine import (
    get_accepted_rows,
    mark_rejections,
    get_rejected_rows,
)

# Columns added by ``convert_columns``.
BAD_COLUMNS = "bad_columns"
RAW_VALUES = "raw_values"


def stringify_columns(df: DataFrame) -> DataFrame:
    """Convert every column to string, keeping the column names."""
    return df.select(
        [to_lossless_string(column(field.name), field.dataType) for field in df.schema]
    ).toDF(*df.columns)


def convert_columns(df: DataFrame, definition: SchemaDefinition) -> DataFrame:
    """Parse string columns into their declared types in a single pass, without shuffling or dropping rows.

    Unparsable and missing values become null. A missing value counts as a failure only if its field is not
    nullable. ``BAD_COLUMNS`` lists each row's failed columns. If there are any, ``RAW_VALUES`` holds the
    row's original strings.
    """
    fields_by_name = {field.name: field for field in definition}
    if missing_cols := sorted(fields_by_name.keys() - set(df.columns)):
        raise DocferryError(
            f"The dataset lacks the declared columns {', '.join(missing_cols)}."
        )
    fields = [fields_by_name[name] for name in df.columns if name in fields_by_name]
    text_cols = {field.name: f"_text{i}" for i, field in enumerate(fields)}

    cleaned_df = df.withColumns(
        {
            RAW_VALUES: F.struct([quoted(name) for name in text_cols]),
            **{text_cols[field.name]: _clean_text(field) for field in fields},
        }
    )
    typed_df = cleaned_df.withColumns(
        {
            f.name: _parse_value(F.col(text_cols[f.name]), f).alias(
                f.name, metadata=dict(f.metadata)
            )
            for f in fields
        }
    )
    failure_conditions = {
        f.name: f"{quoted(f.name)} IS NULL AND NOT ({f.nullable} AND {text_cols[f.name]} IS NULL)"
        for f in fields
    }
    # Concatenate per-column arrays: filtering one array of all names would disable codegen for the projection.
    empty_array = F.expr("CAST(array() AS array<string>)")
    failure_arrays = [
        F.when(F.expr(condition), F.lit([name])).otherwise(empty_array)
        for name, condition in failure_conditions.items()
    ]
    validated_df = typed_df.withColumn(
        BAD_COLUMNS, F.concat(empty_array, *failure_arrays)
    )
    return validated_df.selectExpr(
        *map(quoted, df.columns),
        BAD_COLUMNS,
        f"if(size({BAD_COLUMNS}) > 0, {RAW_VALUES}, NULL) AS {RAW_VALUES}",
    )


def mark_failed(converted_df: DataFrame) -> DataFrame:
    """Mark rows from ``convert_columns`` for quarantine if any value failed conversion."""
    raw_col_names = set(converted_df.schema[RAW_VALUES].dataType.names)
    col_names = [name for name in converted_df.columns if name != RAW_VALUES]
    quarantine_cols = [
        (
            F.col(RAW_VALUES).getField(name).alias(name)
            if name in raw_col_names
            else column(name)
        )
        for name in col_names
    ]
    return mark_rejections(
        converted_df, F.expr(f"size({BAD_COLUMNS}) > 0"), *quarantine_cols
    ).drop(BAD_COLUMNS, RAW_VALUES)


def get_valid_rows(converted_df: DataFrame) -> DataFrame:
    """Return the typed rows from ``convert_columns`` that have no conversion failures."""
    return get_accepted_rows(mark_failed(converted_df))


def get_failed_rows(converted_df: DataFrame) -> DataFrame:
    """Return the rows that failed conversion, with their original strings and the failed column names."""
    return get_rejected_rows(mark_failed(converted_df))


def _clean_text(field: Field) -> Column:
    text = (
        F.btrim(column(field.name), F.lit(WHITE_SPACE))
        if field.trim
        else column(field.name)
    )
    return F.when(~text.isin(*field.null_markers), text) if field.null_markers else text


def _parse_value(text: Column, field: Field) -> Column:
    match field.type:
        case "boolean":
            return parsing.parse_boolean(
                text, field.true_markers or ["true"], field.false_markers or ["false"]
            )
        case "integer" | "long":
            return parsing.parse_integer(text, field.column_type)
        case "double":
            return parsing.parse_double(text)
        case "decimal":
            return parsing.parse_decimal(text, field.column_type)
        case "date":
            return F.coalesce(
                *(
                    parsing.parse_date(text, pattern)
                    for pattern in field.formats or ["yyyy-MM-dd"]
                )
            )
        case "time":
            return F.coalesce(
                *(
                    parsing.parse_time(text, pattern)
                    for pattern in field.formats or ["HH:mm:ss"]
                )
            )
        case "timestamp":
            patterns = field.formats or ["yyyy-MM-dd'T'HH:mm:ss.SSSXXX"]
            return F.coalesce(
                *(
                    parsing.parse_timestamp(text, pattern, field.time_zone)
                    for pattern in patterns
                )
            )
        case _:
            return text
