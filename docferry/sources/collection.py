"""The common collection interface used by the extract and load stages."""

from __future__ import annotations

import enum
import logging
from typing import Protocol

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from docferry.plan_facts import get_observed_metrics
from docferry.sources.partitioning import Partitioning

_log = logging.getLogger("docferry")


class SaveMode(enum.Enum):
    """How a load handles an existing collection. Values match the spelling used in job settings."""

    APPEND = "Append"
    ERROR_IF_EXISTS = "ErrorIfExists"
    IGNORE = "Ignore"
    OVERWRITE = "Overwrite"

    @property
    def spark_name(self) -> str:
        return self.value.lower()


class Collection(Protocol):
    """A named, stored set of documents."""

    def read(self) -> DataFrame:
        """Read all documents. Return a DataFrame with no columns if the collection is missing or has no fields."""

    def write(
        self, df: DataFrame, mode: SaveMode, partitioning: Partitioning
    ) -> int | None:
        """Write a DataFrame and return the number of rows written, or None if the sink does not report it."""


class RowCounter:
    """Counts rows as the ``rows`` DataFrame is written, avoiding a second scan.

    Wrap the DataFrame after its last shuffle. Spark counts a retried task exactly once in the final
    stage, but does not guarantee this for earlier stages.
    """

    def __init__(self, df: DataFrame):
        self._observation = Observation()
        self.rows = df.observe(self._observation, F.expr("count(1) AS records"))

    def total(self, patience_seconds: float) -> int | None:
        """Return the row count, or None if not reported in time. A sink that bypasses the plan never reports it."""
        record_count = get_observed_metrics(self._observation, patience_seconds).get(
            "records"
        )
        if record_count is None:
            _log.warning(
                "A write did not report its number of rows within %s seconds.",
                patience_seconds,
            )
        return record_count
