"""Type coercion for document fields affected by schema drift. Unrecognized formats return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docferry.functions.parsing import parse_timestamp, is_full_match
from docferry.functions.variants import (
    variant_as_boolean,
    variant_as_array,
    get_variant_field,
    variant_as_integer,
    string_of,
)

_MAX_EPOCH_MILLIS = 253_402_300_799_999


def coerce_timestamp(value: Column) -> Column:
    """Coerce a millisecond-precision UTC string (optionally under ``$date``) or epoch milliseconds to a timestamp."""
    text = F.coalesce(string_of(value), string_of(get_variant_field(value, "$date")))
    epoch_millis = variant_as_integer(value)
    return F.coalesce(
        parse_timestamp(text, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"),
        F.when(
            epoch_millis.between(0, _MAX_EPOCH_MILLIS), F.timestamp_millis(epoch_millis)
        ),
    )


def coerce_integer(value: Column) -> Column:
    """Coerce an integer or a string of up to 18 digits to a bigint."""
    text = string_of(value)
    return F.coalesce(
        variant_as_integer(value),
        F.when(is_full_match(text, "[0-9]{1,18}"), text.try_cast("bigint")),
    )


def coerce_boolean(value: Column) -> Column:
    """Coerce a boolean or the integers 1 and 0 to a boolean."""
    number = variant_as_integer(value)
    return F.coalesce(variant_as_boolean(value), F.when(number.isin(0, 1), number == 1))


def coerce_string_array(value: Column) -> Column:
    """Coerce an array or a single string to a string array, dropping non-string elements."""
    string_array = F.array_compact(F.transform(variant_as_array(value), string_of))
    string_value = string_of(value)
    return F.coalesce(
        string_array, F.when(string_value.isNotNull(), F.array(string_value))
    )
