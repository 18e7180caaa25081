"""Utilities for skewed data, where a single key may account for a large share of all rows.

Adaptive query execution detects skewed join partitions by compressed size. It can therefore miss the worst case,
a heavily duplicated row, which compresses to almost nothing. This module detects hot keys by row count instead.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from docferry.frames import (
    column,
    null_safe_isin,
    create_local_dataframe,
    union_by_name,
)
from docferry.scratch import Workspace
from docferry.session import shuffle_partitions

# Hot key threshold: a key with more rows than this is spread across multiple tasks.
BUSY_KEY_ROWS = 100_000


def get_largest_groups(counts_df: DataFrame, size: str, more_than: int) -> list[Row]:
    """Return the top N rows whose ``size`` column exceeds ``more_than``, where N is the shuffle partition count.

    N is sufficient because any key outside the top N has less than one task's share of all rows.
    """
    num_partitions = shuffle_partitions(counts_df.sparkSession)
    return (
        counts_df.filter(f"{size} > {more_than}")
        .orderBy(F.desc(size))
        .take(num_partitions)
    )


def find_hot_keys(df: DataFrame, key: str) -> dict[Any, int]:
    """Map each key value with too many rows for one task, including null, to its number of salt buckets.

    A bucket is sized to one task's share of all rows, so the total bucket count is less than twice the task count.
    """
    rows_per_task = max(
        BUSY_KEY_ROWS, math.ceil(df.count() / shuffle_partitions(df.sparkSession))
    )
    counts_df = df.groupBy(column(key)).agg(F.expr("count(*) AS _size"))
    return {
        row[key]: math.ceil(row["_size"] / rows_per_task)
        for row in get_largest_groups(counts_df, "_size", rows_per_task)
    }


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: Mapping[Any, int],
    spread_by: Column,
) -> DataFrame:
    """Left-join ``df`` to a lookup table in which ``key`` is unique, salting the hot keys.

    ``hot_keys`` maps each hot key to its number of salt buckets. Rows are assigned to a bucket by the hash of
    ``spread_by``, such as a row id, and the lookup row for that key is replicated to every bucket.
    """
    if not hot_keys:
        return df.join(lookup_df, key, "left")
    schema = StructType(
        [
            StructField("_busy", df.schema[key].dataType),
            StructField("_shares", IntegerType()),
        ]
    )
    hot_keys_df = F.broadcast(
        create_local_dataframe(df.sparkSession, hot_keys.items(), schema)
    )
    num_buckets = F.coalesce("_shares", F.lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.join(
            hot_keys_df, column(key).eqNullSafe(F.col("_busy")), "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_busy", "_shares")

    replicated_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        add_salt(df, F.pmod(F.hash(spread_by), num_buckets))
        .join(replicated_df, [key, "_salt"], "left")
        .drop("_salt")
    )


class KeyFilter:
    """A skew-aware filter that includes or excludes rows by membership in a key set.

    Rows with a hot key are filtered map-side and never shuffled. All other rows are joined to the key set,
    which is a table of known size: Spark broadcasts it if it is small, and shuffles otherwise.

    Args:
        counts_df: One row per value of ``key``, whether it is in the set or not.
        size: SQL expression over ``counts_df`` for the row count of a key.
        member_condition: SQL predicate over ``counts_df`` for whether a key is in the set.
    """

    def __init__(
        self,
        counts_df: DataFrame,
        key: str,
        size: str,
        member_condition: str,
        workspace: Workspace,
    ):
        flagged_df = counts_df.selectExpr(
            "*", f"{size} AS _size", f"{member_condition} AS _is_member"
        )
        keys_df = workspace.table(
            flagged_df.filter(f"_is_member OR _size > {BUSY_KEY_ROWS}")
        )
        self._key = key
        self._busy = [
            (row[key], row["_is_member"])
            for row in get_largest_groups(keys_df, "_size", BUSY_KEY_ROWS)
        ]
        self.members = keys_df.filter("_is_member")

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return self._filtered(
            df, "left_semi", [value for value, is_member in self._busy if is_member]
        )

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return self._filtered(
            df, "left_anti", [value for value, is_member in self._busy if not is_member]
        )

    def _filtered(
        self, df: DataFrame, join_type: str, hot_keys_to_keep: list[Any]
    ) -> DataFrame:
        key = column(self._key)
        non_skewed_df = (
            df.filter(~null_safe_isin(key, [value for value, _ in self._busy]))
            if self._busy
            else df
        )
        joined_df = non_skewed_df.join(self.members, self._key, join_type)
        return (
            union_by_name([joined_df, df.filter(null_safe_isin(key, hot_keys_to_keep))])
            if hot_keys_to_keep
            else joined_df
        )
