"""Database collections accessed through any registered Spark data source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from docferry.sources.collection import RowCounter, SaveMode
from docferry.sources.partitioning import Partitioning


class ConnectorCollection:
    """A collection that passes all options through to a Spark connector unchanged.

    The connector interprets them, so connection settings, write settings and pushdown queries need
    no special handling here. Overwrite safety also depends on the connector.
    """

    def __init__(self, spark: SparkSession, connector: str, options: Mapping[str, str]):
        self._spark = spark
        self.connector = connector
        self._options = dict(options)

    def read(self) -> DataFrame:
        return self._spark.read.format(self.connector).options(**self._options).load()

    def write(
        self,
        df: DataFrame,
        mode: SaveMode = SaveMode.OVERWRITE,
        partitioning: Partitioning = Partitioning(),
    ) -> int | None:
        counter = RowCounter(partitioning.for_write(df, partitioning.layout))
        writer = (
            counter.rows.write.format(self.connector)
            .mode(mode.spark_name)
            .options(**self._options)
        )
        if partitioning.layout:
            writer = writer.partitionBy(*partitioning.layout)
        writer.save()
        return counter.total(patience_seconds=5)
