"""Spark session creation and configuration."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ADVISORY_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
CASE_SENSITIVE = "spark.sql.caseSensitive"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Documents may have fields whose names differ only by case.
    CASE_SENSITIVE: "true",
    # Capturing the Python call site of every column expression dominates planning time for wide collections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For each overridden setting: its original value (keyed by None), followed by the value of each active block.
_OVERRIDES: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_OVERRIDES_LOCK = threading.Lock()


def build_session(
    app_name: str = "docferry",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with defaults suited to document collections. Any other session works too."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within a ``with`` block and restore them on exit.

    Overrides are visible to other threads using the session. Overlapping blocks may exit in any order: the most
    recently entered active block takes precedence, and the last to exit restores the original value.
    """
    token, applied_keys = object(), []
    try:
        with _OVERRIDES_LOCK:
            for key, value in settings.items():
                layers = _OVERRIDES.setdefault(
                    (spark, key), {None: spark.conf.get(key, None)}
                )
                layers[token] = value
                applied_keys.append(key)
                spark.conf.set(key, value)
        yield
    finally:
        with _OVERRIDES_LOCK:
            for key in applied_keys:
                layers = _OVERRIDES[spark, key]
                del layers[token]
                *earlier_values, value = layers.values()
                if not earlier_values:
                    del _OVERRIDES[spark, key]
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def is_adaptive(spark: SparkSession) -> bool:
    """Return whether adaptive query execution (AQE) is enabled."""
    return spark.conf.get("spark.sql.adaptive.enabled").lower() == "true"


def is_case_sensitive(spark: SparkSession) -> bool:
    """Return whether the session treats identifiers as case-sensitive."""
    return spark.conf.get(CASE_SENSITIVE).lower() == "true"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
