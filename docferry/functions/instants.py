"""UTC timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the UTC year and month of a timestamp, e.g. ``2024-03``."""
    return F.substring(
        to_utc_timestamp_ntz(timestamp).cast("date").cast("string"), 1, 7
    )


def truncate_to_milliseconds(timestamp: Column) -> Column:
    """Truncate a timestamp to millisecond precision."""
    return F.timestamp_millis(F.unix_millis(timestamp))
