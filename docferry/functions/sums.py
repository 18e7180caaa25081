"""Decimal sums that are independent of row order.

Spark has no spare precision when summing a ``decimal(38, s)``: an intermediate overflow invalidates the sum,
even if later rows would bring it back into range. Summing the integer parts separately avoids the overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Digits reserved for growth of the running total, enough for 10^14 rows.
_HEADROOM_DIGITS = 14


def split_for_sum(value: Column, decimal_type: DecimalType) -> tuple[Column, Column]:
    """Split a value into an integer part and a remainder that are each safe to sum. Only large values are split."""
    threshold = 10 ** min(
        max(decimal_type.precision - decimal_type.scale - _HEADROOM_DIGITS, 0), 18
    )
    # Spark's abs() would round a negative value to 34 digits.
    is_large = ~value.between(-threshold, threshold)
    return F.when(is_large, F.floor(value)), F.when(
        is_large, F.pmod(value, F.lit(1))
    ).otherwise(value)


def combine_partial_sums(
    integer_sum: Column, remainder_sum: Column, decimal_type: DecimalType
) -> Column:
    """Combine the two ``split_for_sum`` sums into an exact total. Return null on overflow or with no values."""
    integer_part = F.coalesce(integer_sum, F.lit(0)) + F.floor(remainder_sum)
    fraction = F.pmod(remainder_sum, F.lit(1))
    # Concatenate the parts as strings, because decimal addition would lose the last decimal place.
    needs_borrow = (integer_part < 0) & (fraction > 0)
    integer_digits = F.when(
        needs_borrow, F.concat(F.lit("-"), F.abs(integer_part + 1).cast("string"))
    ).otherwise(integer_part.cast("string"))
    fraction_digits = F.substring_index(
        F.when(needs_borrow, 1 - fraction).otherwise(fraction).try_cast("string"),
        ".",
        -1,
    )
    return F.concat(integer_digits, F.lit("."), fraction_digits).try_cast(decimal_type)
