"""Reconcile a drifted collection with its source, rewriting as little data as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.errors import DocferryError
from docferry.frames import column, null_safe_isin, union_by_name
from docferry.operators.compare import (
    TOTAL_COPIES_EXPR,
    DIGEST,
    ONE_SIDED_CONDITION,
    aggregate_by_digest,
    count_row_copies,
    with_digests,
)
from docferry.operators.skew import KeyFilter
from docferry.scratch import Workspace, materialize
from docferry.sources.folder import FILE_COLUMN, FolderCollection, collect_file_paths


def sync_rows(
    collection: FolderCollection, source_df: DataFrame, key: str
) -> DataFrame:
    """Sync an existing collection so that it contains each distinct source row exactly once.

    Only files containing the ``key`` of an incorrect or duplicate row are rewritten, in one atomic commit.
    Returns the ``kept``, ``inserted`` and ``removed`` row counts per ``key``.
    """
    target_df = collection.read_located()
    counts_df = materialize(
        count_row_copies(source_df, target_df.drop(FILE_COLUMN), by=[key])
    )
    workspace = Workspace(collection.spark)
    mismatch_filter = KeyFilter(
        counts_df,
        DIGEST,
        TOTAL_COPIES_EXPR,
        "expected_copies = 0 OR actual_copies != 1",
        workspace,
    )

    # Deduplicate before the join so that even a hot key appears only once per file.
    key_files_df = target_df.select(column(key), FILE_COLUMN).distinct()
    mismatched_keys_df = mismatch_filter.members.filter("actual_copies > 0").select(
        column(key).alias("_key")
    )
    files = collect_file_paths(
        key_files_df.join(
            mismatched_keys_df, column(key).eqNullSafe(F.col("_key")), "left_semi"
        )
    )

    expected_df, actual_df = with_digests(source_df, collection.read_to_rewrite(files))
    repaired_df = union_by_name(
        [
            mismatch_filter.outside(actual_df),
            aggregate_by_digest(mismatch_filter.inside(expected_df)),
        ]
    )
    collection.add(repaired_df.drop(DIGEST), replacing=files)
    workspace.remove()

    kept_expr = "count_if(expected_copies > 0 AND actual_copies > 0)"
    return counts_df.groupBy(column(key)).agg(
        F.expr(f"{kept_expr} AS kept"),
        F.expr("count_if(actual_copies = 0) AS inserted"),
        F.expr(f"sum(actual_copies) - {kept_expr} AS removed"),
    )


def reload_partitions(collection: FolderCollection, source_df: DataFrame) -> DataFrame:
    """Overwrite only the top-level partitions that differ from the source.

    A partition differs if either side has a row that the other lacks; duplicates alone do not count.
    Returns one row per partition value with a ``reloaded`` flag and the row counts
    ``source_records`` and ``stored_before``.
    """
    partition_columns = collection.shape().layout
    if not partition_columns:
        raise DocferryError(f"Collection {collection.name} is not laid out in folders.")
    partition_key = partition_columns[0]
    target_df = collection.read_located()
    partitions_df = materialize(
        count_row_copies(source_df, target_df.drop(FILE_COLUMN), by=[partition_key])
        .groupBy(column(partition_key))
        .agg(
            F.expr(f"bool_or({ONE_SIDED_CONDITION}) AS reloaded"),
            F.sum("expected_copies").alias("source_records"),
            F.sum("actual_copies").alias("stored_before"),
        )
    )
    # Collect one value per partition. Literals enable partition and row group pruning in both scans.
    is_stale = null_safe_isin(
        column(partition_key),
        [row[0] for row in partitions_df.filter("reloaded").collect()],
    )
    stale_paths = collect_file_paths(
        target_df.filter(is_stale).select(
            F.substring_index(FILE_COLUMN, "/", 1).alias(FILE_COLUMN)
        )
    )
    collection.add(source_df.filter(is_stale), replacing=stale_paths)
    return partitions_df
