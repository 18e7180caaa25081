"""Values as text, rows as JSON, and content hashes of rows."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    StructField,
    StructType,
    TimestampType,
)

from docferry.frames import column, columns_to_struct
from docferry.functions.instants import to_utc_timestamp_ntz

# The digits of a double are worked on as a whole number of this length.
_DIGITS = 37


def to_lossless_string(value: Column, data_type: DataType) -> Column:
    """Text that reads back to exactly the value, and that no session setting changes."""
    match data_type:
        case TimestampType():
            return to_utc_timestamp_ntz(value).cast("string")
        case DoubleType():
            return F.when(
                _may_print_extra_digits(value), _shortest_round_trip_string(value)
            ).otherwise(value.cast("string"))
        case _:
            # With ANSI mode off, a plain cast would give small decimals an exponent.
            return value.try_cast("string")


def row_json(fields: Iterable[StructField]) -> Column:
    """The given columns as one compact JSON object: nulls left out, timestamps in UTC to the millisecond."""
    fields = list(fields)
    text = F.to_json(
        columns_to_struct(field.name for field in fields), {"timeZone": "UTC"}
    )
    for field in fields:
        if isinstance(field.dataType, DoubleType):
            value = column(field.name)
            key = F.lit(json.dumps(field.name, ensure_ascii=False) + ":")
            suspect = _may_print_extra_digits(value)
            written = F.when(suspect, F.concat(key, value.cast("string"))).otherwise("")
            text = F.replace(
                text,
                written,
                F.when(
                    suspect, F.concat(key, _shortest_round_trip_string(value))
                ).otherwise(""),
            )
    return text


def row_fingerprint(schema: StructType) -> Column:
    """The hexadecimal SHA-512 of a row's JSON with its columns sorted by name. Any tool can recompute it."""
    return F.sha2(row_json(sorted(schema, key=lambda field: field.name)), 512)


def _may_print_extra_digits(value: Column) -> Column:
    """Before version 19, Java prints some very large and very small doubles with needless digits."""
    size = F.abs(value)
    return ~size.between(1e-7, 1e15) & (size > 0) & (size < math.inf)


def _shortest_round_trip_string(value: Column) -> Column:
    """Round to ever more digits until the text reads back, which gives 2.0E23 and not 1.9999999999999998E23."""
    size = F.abs(value)

    def shortest(number: Column) -> Column:
        candidates = [
            F.bround(number.digits, count - _DIGITS) for count in range(2, 18)
        ]
        # A power of two has more room above it than below, so rounding up may read back where rounding off does not.
        candidates.insert(-1, F.ceil(number.digits, 16 - _DIGITS))
        scale = F.concat(F.lit("E"), (number.exponent - _DIGITS + 1).cast("string"))
        texts = F.array(candidates).try_cast("array<string>")
        text = F.get(
            F.filter(texts, lambda one: F.concat(one, scale).cast("double") == size), 0
        )
        mantissa = F.regexp_replace(text, r"^(\d)(\d+?)0*$", "$1.$2")
        return F.concat(
            mantissa,
            F.lit("E"),
            (number.exponent + F.length(text) - _DIGITS).cast("string"),
        )

    return F.concat(
        F.when(value < 0, "-").otherwise(""),
        F.transform(F.array(_digits_and_exponent(size)), shortest)[0],
    )


def _digits_and_exponent(size: Column) -> Column:
    """The leading ``digits`` and the ``exponent``. Where Java gets the last digits wrong, they are computed."""
    high, low = (
        part.cast("bigint").cast("decimal(19,0)")
        for part in (size / 2.0**62, size % 2.0**62)
    )
    whole = (high * 2**62 + low).try_cast("string")
    printed = F.split(F.format_string("%.17e", size), "e")

    def form(digits: Column, exponent: Column) -> Column:
        padded = F.rpad(digits, _DIGITS, "0").cast(f"decimal({_DIGITS},0)")
        return F.struct(padded.alias("digits"), exponent.cast("int").alias("exponent"))

    exact = F.when(size.between(2.0**53, 1e36), form(whole, F.length(whole) - 1))
    return exact.otherwise(form(F.replace(printed[0], F.lit(".")), printed[1]))
