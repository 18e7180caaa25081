"""Read and write type-tagged JSON (Extended JSON), as produced by document database export tools.

Plain JSON cannot distinguish a 32-bit integer from a 64-bit one, a decimal from a double or a timestamp from a string.
Tagged JSON wraps such values, as in ``{"$numberLong": "7"}``, so their types round-trip without a schema.

Writing is a single projection. Reading validates each document once and materializes it with its values as plain
strings. Spark then aggregates each field's type requirements and casts the field to the narrowest lossless type.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_type

from docferry.errors import DocferryError
from docferry.frames import column, with_column_computed_once, quoted
from docferry.functions.instants import to_utc_timestamp_ntz
from docferry.functions.rendering import to_lossless_string
from docferry.functions.variants import MAX_JSON_PARSER_LIMITS, WHITE_SPACE
from docferry.operators.quarantine import (
    REJECTION,
    get_accepted_rows,
    get_rejected_rows,
)
from docferry.plan_facts import repartition_small_scan
from docferry.scratch import materialize
from docferry.tagged_json import (
    ARRAY_ELEMENT,
    InvalidTagError,
    ValueKind,
    TypeRequirements,
    Path,
    iter_type_requirements,
    tagged_decoder,
)
from docferry.workers import ship_library_with_tasks

_TYPE_REQUIREMENTS_DDL = ", ".join(
    f"{name}: bigint" for name in TypeRequirements._fields
)
_VALIDATION_SCHEMA = f"plain string, reason string, fields array<struct<path: string, {_TYPE_REQUIREMENTS_DDL}>>"

_MAX_DECIMAL_PRECISION = 38

# Spark plans nested types recursively. Anything nested deeper stays a JSON string, with its values preserved verbatim.
_MAX_TYPED_DEPTH = 32


def add_type_tags(df: DataFrame, but: Collection[str] = ()) -> DataFrame:
    """Tag all numeric, date, timestamp and binary values at any depth, skipping the columns listed in ``but``.

    Timestamps are written as epoch milliseconds, or as ISO strings if more precise. TIMESTAMP_NTZ is treated as UTC.
    """
    tagged_columns = [
        column(f.name) if f.name in but else _tag_value(column(f.name), f.dataType)
        for f in df.schema
    ]
    return df.select(tagged_columns).toDF(*df.columns)


def resolve_type_tags(df: DataFrame, text_column: str) -> DataFrame:
    """Replace a column of strict or relaxed tagged JSON with its documents' typed fields, without rounding.

    Tagged and plain numbers are treated alike. A field with no common lossless type keeps each value's original
    text. A row that is not exactly one JSON object, or has a value that is invalid for its tag, is
    marked for quarantine, unchanged and with a ``reason``.
    """
    other_columns = [name for name in df.columns if name != text_column]
    validation_result = F.inline(F.array(_validate_tagged_json(column(text_column))))
    validated_df = repartition_small_scan(df).select(
        F.struct("*").alias("row"), validation_result
    )
    rejected_text = F.when(F.isnotnull("reason"), F.col("row")[text_column])
    staged_df = materialize(
        validated_df.withColumn(
            "row", F.col("row").withField(quoted(text_column), rejected_text)
        )
    )

    agg_exprs = [F.bit_or("kinds"), *map(F.max, TypeRequirements._fields[1:])]
    # Only one row per output field is collected to the driver.
    field_stats = (
        staged_df.select(F.inline("fields")).groupBy("path").agg(*agg_exprs).collect()
    )
    converters = _build_child_converters(
        (),
        _SchemaTree(
            {
                tuple(json.loads(path)): TypeRequirements(*stats)
                for path, *stats in field_stats
            }
        ),
    )
    if conflicting_names := sorted(converters.keys() & {*other_columns, REJECTION}):
        raise DocferryError(
            f"Both the export and its documents have a field named {', '.join(conflicting_names)}."
        )

    rejection = F.when(
        F.isnotnull("reason"), F.col("row").withField("reason", F.col("reason"))
    )
    root_converter = _build_struct_converter(converters)
    parsed = F.from_json(
        "plain", root_converter.as_written, MAX_JSON_PARSER_LIMITS
    ).cast(root_converter.by_position)
    typed_columns = [
        converter.convert(F.col(f"document._{i}"))
        for i, converter in enumerate(converters.values())
    ]
    passthrough = [F.col("row")[name] for name in other_columns]
    text_index = df.columns.index(text_column)
    result_df = with_column_computed_once(staged_df, "document", parsed).select(
        *passthrough[:text_index], *typed_columns, *passthrough[text_index:], rejection
    )
    return result_df.toDF(
        *other_columns[:text_index], *converters, *other_columns[text_index:], REJECTION
    )


def remove_type_tags(df: DataFrame, text_column: str) -> DataFrame:
    """Like ``resolve_type_tags``, but without a quarantine: skip blank lines and raise on any other invalid row."""
    marked_df = resolve_type_tags(df, text_column)
    if invalid_row := get_rejected_rows(marked_df).where("reason != 'empty'").first():
        raise DocferryError(
            f"A tagged document cannot be read ({invalid_row.reason}): {invalid_row[text_column][:200]}"
        )
    return get_accepted_rows(marked_df)


def _tag_value(value: Column, data_type: DataType) -> Column:
    def wrap_in_tag(tag: str, content: Column) -> Column:
        return F.when(value.isNotNull(), F.struct(content.alias(tag)))

    def tag_timestamp(microseconds: Column) -> Column:
        milliseconds = F.struct(
            F.call_function("div", microseconds, F.lit(1000))
            .cast("string")
            .alias("$numberLong")
        )
        iso = F.regexp_replace(
            to_utc_timestamp_ntz(F.timestamp_micros(microseconds)).cast("string"),
            " (.*)",
            "T$1Z",
        )
        encoded = F.when(
            microseconds % 1000 == 0, F.to_variant_object(milliseconds)
        ).otherwise(iso.cast("variant"))
        return wrap_in_tag("$date", encoded)

    match data_type:
        case StructType():
            fields = [
                _tag_value(value.getField(field.name), field.dataType).alias(field.name)
                for field in data_type
            ]
            return F.when(value.isNotNull(), F.struct(fields))
        case ArrayType():
            return F.transform(
                value, lambda element: _tag_value(element, data_type.elementType)
            )
        case MapType():
            return F.transform_values(
                value, lambda _, entry: _tag_value(entry, data_type.valueType)
            )
        case LongType():
            return wrap_in_tag("$numberLong", to_lossless_string(value, data_type))
        case IntegralType():
            return wrap_in_tag("$numberInt", to_lossless_string(value, data_type))
        case DecimalType():
            return wrap_in_tag("$numberDecimal", to_lossless_string(value, data_type))
        case FloatType() | DoubleType():
            return wrap_in_tag(
                "$numberDouble", to_lossless_string(value.cast("double"), DoubleType())
            )
        case TimestampType():
            return tag_timestamp(F.unix_micros(value))
        case TimestampNTZType():
            return tag_timestamp(
                F.timestamp_diff(
                    "MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01'"), value
                )
            )
        case DateType():
            return wrap_in_tag("$date", value.cast("string"))
        case BinaryType():
            single_line_base64 = F.replace(F.base64(value), F.lit("\r\n"))
            return wrap_in_tag(
                "$binary",
                F.struct(
                    single_line_base64.alias("base64"), F.lit("00").alias("subType")
                ),
            )
        case _:
            return value


def _validate_tagged_json(text: Column) -> Column:
    """Return each row's untagged JSON or rejection reason. A batch's type requirements are stored in its first row."""
    ship_library_with_tasks()
    spark_type = StructType.fromDDL(_VALIDATION_SCHEMA)
    arrow_type = to_arrow_type(spark_type)

    def validate_batch(batch: pa.Array) -> pa.Array:
        decoder = tagged_decoder()
        batch_requirements = set()
        results = []
        for raw_json in batch.to_pylist():
            document, reason = _decode_document(raw_json or "", decoder)
            batch_requirements.update(
                () if reason else iter_type_requirements(document)
            )
            results.append(
                {"reason": reason} if reason else {"plain": json.dumps(document)}
            )
        for first_result in results[:1]:
            first_result["fields"] = [
                (json.dumps(path), *requirements)
                for path, requirements in batch_requirements
            ]
        return pa.array(results, arrow_type)

    return F.arrow_udf(validate_batch, spark_type)(text)


def _decode_document(
    text: str, decoder: json.JSONDecoder
) -> tuple[dict | None, str | None]:
    try:
        document = decoder.decode(text)
    except InvalidTagError as error:
        return None, f"bad {error}"
    except json.JSONDecodeError:
        return None, "malformed" if text.strip(WHITE_SPACE) else "empty"
    except RecursionError:
        return None, "too_deep"
    return (document, None) if isinstance(document, dict) else (None, "not_object")


class _SchemaTree:
    """Type requirements and child field names, indexed by field path."""

    def __init__(self, requirements: Mapping[Path, TypeRequirements]):
        self.needs = defaultdict(TypeRequirements, requirements)
        self.names: dict[Path, list[str]] = defaultdict(list)
        for path in requirements:
            if path and path[-1] is not ARRAY_ELEMENT:
                self.names[path[:-1]].append(path[-1])


class _FieldConverter(NamedTuple):
    """A field's parsing schema, with all scalars as strings, and the conversion to its final type.

    The conversion accesses nested fields ``by_position``, since most sessions resolve names case-insensitively.
    """

    as_written: DataType
    by_position: DataType
    convert: Callable[[Column], Column]


def _build_child_converters(
    path: Path, tree: _SchemaTree
) -> dict[str, _FieldConverter]:
    return {
        name: _build_field_converter((*path, name), tree)
        for name in sorted(tree.names[path])
    }


def _build_field_converter(path: Path, tree: _SchemaTree) -> _FieldConverter:
    requirements = tree.needs[path]
    if (
        requirements.kinds == ValueKind.OBJECT
        and tree.names[path]
        and len(path) < _MAX_TYPED_DEPTH
    ):
        return _build_struct_converter(_build_child_converters(path, tree))
    if requirements.kinds == ValueKind.ARRAY and len(path) < _MAX_TYPED_DEPTH:
        raw_type, positional_type, convert = _build_field_converter(
            (*path, ARRAY_ELEMENT), tree
        )
        return _FieldConverter(
            ArrayType(raw_type),
            ArrayType(positional_type),
            lambda values: F.transform(values, convert),
        )
    return _FieldConverter(
        StringType(), StringType(), lambda text: _cast_scalar(text, requirements)
    )


def _build_struct_converter(
    converters: Mapping[str, _FieldConverter],
) -> _FieldConverter:
    by_position = {f"_{i}": entry for i, entry in enumerate(converters.items())}

    def convert(value: Column) -> Column:
        fields = [
            converter.convert(value[position]).alias(name)
            for position, (name, converter) in by_position.items()
        ]
        return F.when(value.isNotNull(), F.struct(fields))

    return _FieldConverter(
        StructType(
            [
                StructField(name, converter.as_written)
                for name, converter in converters.items()
            ]
        ),
        StructType(
            [
                StructField(position, converter.by_position)
                for position, (_, converter) in by_position.items()
            ]
        ),
        convert,
    )


def _cast_scalar(text: Column, requirements: TypeRequirements) -> Column:
    def has_only(*kinds: ValueKind) -> bool:
        return 0 < requirements.kinds == requirements.kinds & sum(kinds)

    max_scale = _MAX_DECIMAL_PRECISION - requirements.whole_digits
    if has_only(ValueKind.INT, ValueKind.LONG):
        return text.cast("int" if has_only(ValueKind.INT) else "bigint")
    if (
        has_only(ValueKind.INT, ValueKind.LONG, ValueKind.DECIMAL)
        and requirements.places <= max_scale
    ):
        # Normalize zeros with an exponent, such as 0E+40, which Spark treats as an overflow.
        normalized = F.regexp_replace(text, "^[-+0.]+[eE].*", "0")
        return normalized.cast(
            DecimalType(
                _MAX_DECIMAL_PRECISION, min(requirements.written_places, max_scale)
            )
        )
    if (
        has_only(ValueKind.INT, ValueKind.LONG, ValueKind.DECIMAL, ValueKind.DOUBLE)
        and not requirements.beyond_double
    ):
        return text.cast("double")
    if has_only(ValueKind.INSTANT):
        return F.coalesce(
            F.timestamp_millis(text.try_cast("bigint")), text.try_cast("timestamp")
        )
    if has_only(ValueKind.BINARY):
        return F.unbase64(text)
    return text.cast(
        {ValueKind.BOOLEAN: "boolean", ValueKind.DATE: "date"}.get(
            requirements.kinds, "string"
        )
    )
