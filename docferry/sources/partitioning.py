"""Partitioning of rows across tasks and output directories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from docferry.frames import column
from docferry.session import is_adaptive


@dataclass(frozen=True)
class Partitioning:
    """A stage's ``numPartitions`` and ``partitionBy`` settings.

    ========= ========= =============================== ==================
    count     columns   shuffle                         output directories
    ========= ========= =============================== ==================
    no        no        none                            none
    yes       no        round-robin into ``count``      none
    no        yes       by key, sized by Spark          one per key
    yes       yes       by key into ``count``           none
    ========= ========= =============================== ==================

    Disable ``shuffle`` for partitioned writes of rows that are already clustered by key. With ``ordered_by``, the
    output is range-partitioned on those columns, so later updates to a range touch few files.
    """

    count: int | None = None
    columns: tuple[str, ...] = ()
    shuffle: bool = True
    ordered_by: tuple[str, ...] = ()

    @property
    def layout(self) -> tuple[str, ...]:
        """The columns used for partition directories on write."""
        return self.columns if self.count is None else ()

    def for_view(self, df: DataFrame) -> DataFrame:
        """Repartition so that rows with the same key are in the same partition."""
        keys = [column(name) for name in self.columns]
        if self.count is not None:
            return df.repartition(self.count, *keys)
        return df.repartition(*keys) if keys else df

    def for_write(self, df: DataFrame, partition_columns: tuple[str, ...]) -> DataFrame:
        """Repartition for writing to a collection with the given partition columns.

        A key's rows end up in the same directory regardless of which task writes them, so they can be
        rebalanced: a typical key gets one file, and a skewed key is split across tasks. Splitting requires
        adaptive query execution; without it, every key gets one file.
        """
        keys = [column(name) for name in partition_columns]
        if self.ordered_by:
            keys += map(column, self.ordered_by)
            return df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        if not partition_columns or self.count is not None:
            return self.for_view(df)
        if not self.shuffle:
            return df
        return (
            df.hint("rebalance", *keys)
            if is_adaptive(df.sparkSession)
            else df.repartition(*keys)
        )
