"""Conversions between flat tables and nested documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docferry.frames import (
    column,
    null_safe_isin,
    quoted,
    columns_to_struct,
    union_by_name,
)
from docferry.operators.skew import BUSY_KEY_ROWS, get_largest_groups
from docferry.plan_facts import repartition_small_scan
from docferry.scratch import materialize
from docferry.session import shuffle_partitions

# Spark's size limit for a single value.
_LARGEST_VALUE_BYTES = 2**31


def flatten(df: DataFrame, array_column: str, position_column: str) -> DataFrame:
    """Explode an array column and flatten all struct fields into top-level columns.

    ``position_column`` holds the 1-based element index. A document with no elements keeps one row, with position 0.
    A nested field keeps its leaf name, or uses its full path if that name is not unique.
    """
    other_columns = [name for name in df.columns if name != array_column]
    exploded_df = df.select(
        *map(column, other_columns),
        F.posexplode_outer(column(array_column)).alias(position_column, array_column),
    )
    exploded_df = exploded_df.withColumn(
        position_column, F.expr(f"coalesce({quoted(position_column)} + 1, 0)")
    )
    paths = list(_leaf_paths(exploded_df.schema, ()))
    name_counts = Counter(path[-1].lower() for path in paths)
    names = [
        path[-1] if name_counts[path[-1].lower()] == 1 else "_".join(path)
        for path in paths
    ]
    return exploded_df.selectExpr(
        *(".".join(map(quoted, path)) for path in paths)
    ).toDF(*names)


def embed_children(
    parent_df: DataFrame,
    parent_key: str,
    child_df: DataFrame,
    child_key: str,
    fields: Sequence[str],
    into: str,
) -> DataFrame:
    """Embed each parent's children as an array sorted by ``fields``, or an empty array if it has none.

    Children are scanned and shuffled once, and orphans are dropped before aggregation.
    An array that exceeds Spark's single-value size limit raises an error. ``embed_in_buckets`` has no such limit.
    """
    child_structs_df = child_df.select(
        column(child_key).alias("_parent"), columns_to_struct(fields).alias("_child")
    )
    keys_df = parent_df.select(column(parent_key).alias("_parent"))
    matched_df = repartition_small_scan(
        child_structs_df.filter("_parent IS NOT NULL"), "_parent"
    ).join(keys_df, "_parent", "left_semi")
    min_bytes = F.count("*") * 8 * (len(fields) + 2)
    error_msg = F.concat(
        F.lit("Too many children for one document, use embed_in_buckets: "),
        F.expr("string(_parent)"),
    )
    child_array = F.when(
        min_bytes < _LARGEST_VALUE_BYTES, F.sort_array(F.collect_list("_child"))
    )
    arrays_df = matched_df.groupBy("_parent").agg(
        child_array.otherwise(F.raise_error(error_msg)).alias("_children")
    )
    joined_df = parent_df.join(
        arrays_df, column(parent_key) == F.col("_parent"), "left"
    )
    return joined_df.selectExpr(
        *map(quoted, parent_df.columns),
        f"coalesce(_children, array()) AS {quoted(into)}",
    )


def embed_in_buckets(
    df: DataFrame,
    owner_key: str,
    id_column: str,
    bucket_size: int,
    into: str,
    busy_owner_rows: int = BUSY_KEY_ROWS,
) -> DataFrame:
    """Group each owner's rows into documents of ``bucket_size`` rows, ordered by the numeric ``id_column``.

    Each owner's rows are deduplicated by id, and null is a valid owner. Documents contain ``owner_key``, a 0-based
    ``bucket_no`` and the array ``into``; only an owner's last bucket may be smaller. Non-skewed owners need a single
    shuffle. Rows of a hot owner key are numbered in slices of the id range, so no single task holds them all.
    """
    records_df = df.select(
        column(owner_key).alias("owner"),
        column(id_column).alias("id"),
        F.struct("*").alias("record"),
    )
    hot_keys = [
        row.owner
        for row in get_largest_groups(
            records_df.groupBy("owner").count(), "count", busy_owner_rows
        )
    ]
    is_hot_key = null_safe_isin(F.col("owner"), hot_keys)
    numbered_dfs = [_add_positions(records_df.filter(~is_hot_key))]
    if hot_keys:
        numbered_dfs.append(
            _add_positions_by_slice(
                records_df.filter(is_hot_key), shuffle_partitions(df.sparkSession)
            )
        )

    bucket_no = F.expr(f"position DIV {bucket_size} AS bucket_no")
    sorted_rows = F.expr(
        "array_sort(collect_list(struct(position, record)), (a, b) -> int(a.position - b.position))"
    )
    buckets_df = union_by_name(
        part_df.groupBy("owner", bucket_no).agg(sorted_rows.record.alias("list"))
        for part_df in numbered_dfs
    )
    return buckets_df.toDF(owner_key, "bucket_no", into)


def _add_positions(df: DataFrame) -> DataFrame:
    """Deduplicate by owner and id and add a 0-based ``position``, processing each owner in a single task."""
    window = Window.partitionBy("owner").orderBy("id")
    return df.withColumns(
        {
            "position": F.dense_rank().over(window).cast("bigint") - 1,
            "is_first_copy": F.rank().over(window) == F.row_number().over(window),
        }
    ).filter("is_first_copy")


def _add_positions_by_slice(df: DataFrame, num_slices: int) -> DataFrame:
    """Like ``_add_positions``, but number rows within quantile slices of the ids, then add each slice's offset."""
    # Materialize so that deduplication runs once and the quantile and slice count queries read only the ids.
    with_sort_key_df = df.withColumn("place", F.expr("nvl(double(id), double('-inf'))"))
    deduped_df = materialize(with_sort_key_df.dropDuplicates(["owner", "id"]))
    quantiles = deduped_df.approxQuantile(
        "place", [i / num_slices for i in range(1, num_slices + 1)], 0.1 / num_slices
    )
    splits = sorted({float("-inf"), 0.0, *quantiles, float("inf")})
    sliced_df = Bucketizer(
        splits=splits, inputCol="place", outputCol="slice_no"
    ).transform(deduped_df)
    # Struct equality is null-safe, so a null owner joins like any other.
    sliced_df = sliced_df.withColumn(
        "slice", F.struct("owner", F.col("slice_no").cast("int").alias("slice_no"))
    )

    running_total = F.sum("count").over(
        Window.partitionBy("slice.owner").orderBy("slice.slice_no")
    )
    offsets_df = (
        sliced_df.groupBy("slice")
        .count()
        .select("slice", (running_total - F.col("count")).alias("start"))
    )
    return (
        sliced_df.withColumn(
            "within", F.row_number().over(Window.partitionBy("slice").orderBy("id"))
        )
        .join(offsets_df, "slice")
        .withColumn("position", F.expr("start + within - 1"))
    )


def _leaf_paths(
    schema: StructType, prefix: tuple[str, ...]
) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _leaf_paths(field.dataType, (*prefix, field.name))
        else:
            yield (*prefix, field.name)
