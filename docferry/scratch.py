"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from docferry.errors import DocferryError
from docferry.sources.files import escape_glob
from docferry.sources.storage import Storage


def new_scratch_path(spark: SparkSession) -> str:
    """Name a new folder below the shared one that ``spark.checkpoint.dir`` points to."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise DocferryError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = _get_process_temp_dir().name
    return f"{root.rstrip('/')}/docferry-{uuid.uuid4().hex}"


class Workspace:
    """Manages an operation's scratch tables, each in its own folder. Exiting a ``with`` block deletes them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: list[str] = []
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as a Parquet scratch table and return a DataFrame that reads it.

        The table survives executor loss. Spark also knows its actual size, so a later join
        broadcasts it only if it is below the broadcast threshold, and shuffles it otherwise.
        """
        path = new_scratch_path(self._spark)
        df.write.parquet(path)
        self._tables.append(path)
        table_df = self._spark.read.schema(df.schema).parquet(escape_glob(path))
        self._paths[table_df] = path
        return table_df

    def release(self, table_df: DataFrame) -> None:
        """Delete one of this workspace's tables early."""
        path = self._paths.pop(table_df)
        self._tables.remove(path)
        Storage(self._spark, path).remove(path)

    def remove(self) -> None:
        """Delete all of this workspace's tables, invalidating any DataFrames that read them."""
        while self._tables:
            path = self._tables.pop()
            Storage(self._spark, path).remove(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch table. It is not cleaned up, because the returned DataFrame reads it."""
    return Workspace(df.sparkSession).table(df)


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="docferry-", ignore_cleanup_errors=True)
