"""Insert, upsert and delete documents by key.

Incoming rows are first deduplicated by key using map-side partial aggregation, so a hot key costs no more
than any other. The stored keys are then scanned to find the files with matching keys, and only those
files are rewritten, in one atomic commit. Output files are sorted by key and cover non-overlapping ranges,
so the next batch with a narrow key range also touches only a few files. All loads here are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from docferry.frames import (
    column,
    quoted,
    select_columns,
    columns_to_struct,
    union_by_name,
)
from docferry.operators.compare import DIGEST, aggregate_by_digest, with_digests
from docferry.operators.skew import KeyFilter
from docferry.plan_facts import fits_broadcast
from docferry.scratch import Workspace
from docferry.sources.collection import Collection, SaveMode
from docferry.sources.folder import FILE_COLUMN, FolderCollection, collect_file_paths
from docferry.sources.partitioning import Partitioning


@dataclass(frozen=True)
class UpsertResult:
    """The result of an upsert, delete or rewrite by key.

    Attributes:
        outcomes: Each incoming key and whether it ``matched`` an existing one.
        records: Number of rows written, including unchanged rows copied from rewritten files.
        rewritten_files: Number of existing files that were replaced.
        workspace: The temporary tables backing ``outcomes``. The caller must remove them when finished.
    """

    outcomes: DataFrame
    records: int | None
    rewritten_files: int
    workspace: Workspace


def write_rejects(rejected_df: DataFrame, rejects: Collection) -> int | None:
    """Append rows that cannot be loaded, such as those with a null key. Each distinct row is stored only once."""
    if rejected_df.isEmpty():
        return 0
    incoming_df, existing_df = with_digests(
        rejected_df, rejects.read(), microseconds=True
    )
    return rejects.write(
        aggregate_by_digest(incoming_df)
        .join(existing_df, DIGEST, "left_anti")
        .drop(DIGEST),
        SaveMode.APPEND,
    )


def insert_new(
    collection: Collection, df: DataFrame, key: str, order_by: Sequence[str] = ()
) -> int | None:
    """Append the first row, by ``order_by``, for each key not yet in the collection. No files are rewritten."""
    workspace = Workspace(df.sparkSession)
    new_df = select_columns(
        _filter_new_rows(df, collection.read(), key, workspace), df.columns
    )
    rows_written = collection.write(
        _deduplicate_by_key(new_df, key, "min_by", order_by), SaveMode.APPEND
    )
    workspace.remove()
    return rows_written


def replace_documents(
    collection: FolderCollection,
    updates_df: DataFrame,
    key: str,
    order_by: Sequence[str] = (),
    only_newer: bool = False,
    removal_mark: str | None = None,
) -> UpsertResult:
    """Upsert the latest update for each key, by ``order_by`` with nulls first, replacing the whole document.

    With ``only_newer``, an existing document is replaced only if the update sorts after it. An update with a
    non-null ``removal_mark`` column is a tombstone that deletes the document. That column is not stored.
    """
    workspace = Workspace(collection.spark)
    latest_df = workspace.table(
        _deduplicate_by_key(updates_df, key, "max_by", order_by)
    )
    if removal_mark and not collection.exists():
        collection.write(latest_df.drop(removal_mark).limit(0))
    matches_df = workspace.table(
        _find_matches(collection, latest_df, key, order_by if only_newer else ())
    )
    superseded_df = matches_df.filter("_beaten")
    files = collect_file_paths(superseded_df)
    unchanged_df = _read_files(collection, files, like=latest_df).join(
        superseded_df, key, "left_anti"
    )
    incoming_df = (
        latest_df.join(matches_df.filter("NOT _beaten"), key, "left_anti")
        if only_newer
        else latest_df
    )
    output_df = union_by_name([unchanged_df, incoming_df])
    if removal_mark:
        output_df = output_df.filter(column(removal_mark).isNull()).drop(removal_mark)
    rows_written = collection.add(
        output_df, replacing=files, partitioning=Partitioning(ordered_by=(key,))
    )
    return UpsertResult(
        _build_outcomes(latest_df, matches_df, key), rows_written, len(files), workspace
    )


def merge_documents(
    collection: FolderCollection,
    updates_df: DataFrame,
    key: str,
    order_by: Sequence[str] = (),
    fields: Sequence[str] = (),
) -> UpsertResult:
    """Upsert the latest non-null value per key for each of ``fields`` (default: all). Other fields are unchanged."""
    fields = fields or [name for name in updates_df.columns if name != key]
    sort_key = _sort_key_expr(order_by or [key])
    latest_values = [
        F.expr(f"max_by({name}, if({name} IS NULL, NULL, {sort_key})) AS {name}")
        for name in map(quoted, fields)
    ]
    workspace = Workspace(collection.spark)
    patches_df = workspace.table(
        _drop_null_keys(updates_df, key).groupBy(column(key)).agg(*latest_values)
    )
    matches_df = workspace.table(_find_matches(collection, patches_df, key))
    files = collect_file_paths(matches_df)
    patched_df = (
        _read_files(collection, files, like=patches_df)
        .join(
            patches_df.select(column(key), columns_to_struct(fields).alias("_patch")),
            key,
            "left",
        )
        .withColumns(
            {
                name: F.expr(f"coalesce(_patch.{quoted(name)}, {quoted(name)})")
                for name in fields
            }
        )
        .drop("_patch")
    )
    output_df = union_by_name(
        [patched_df, patches_df.join(matches_df, key, "left_anti")]
    )
    rows_written = collection.add(
        output_df, replacing=files, partitioning=Partitioning(ordered_by=(key,))
    )
    return UpsertResult(
        _build_outcomes(patches_df, matches_df, key),
        rows_written,
        len(files),
        workspace,
    )


def remove_documents(
    collection: FolderCollection, deletes_df: DataFrame, key: str
) -> UpsertResult:
    """Delete every document whose ``key`` appears in ``deletes_df``. The key need not be unique."""
    workspace = Workspace(collection.spark)
    keys_df = workspace.table(
        _drop_null_keys(deletes_df, key).select(column(key)).distinct()
    )
    return rewrite_documents(collection, keys_df, key, None, workspace)


def rewrite_documents(
    collection: FolderCollection,
    keys_df: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame] | None,
    workspace: Workspace,
    then_by: Sequence[str] = (),
) -> UpsertResult:
    """Apply ``transform`` to all documents matching the distinct keys in ``keys_df``, or delete them if it is None.

    Documents with the same key are sorted by ``then_by``, which lets a hot key span multiple files.
    """
    key_files_df = _filter_to_key_range(
        _read_with_file_paths(collection, like=keys_df).select(
            column(key), FILE_COLUMN
        ),
        keys_df,
        key,
    )
    # Deduplicate before the join so that even a hot key appears only once per file.
    matches_df = workspace.table(
        key_files_df.distinct().join(keys_df, key, "left_semi")
    )
    files = collect_file_paths(matches_df)
    existing_df = _read_files(collection, files, like=keys_df)
    counts_df = _count_rows_per_key(existing_df, key).join(
        keys_df.withColumn("_listed", F.lit(True)), key, "left"
    )
    key_filter = KeyFilter(counts_df, key, "_rows", "_listed IS NOT NULL", workspace)
    if transform:
        output_df = workspace.table(
            union_by_name(
                [
                    key_filter.outside(existing_df),
                    transform(key_filter.inside(existing_df)),
                ]
            )
        )
        rows_written = collection.add(
            output_df,
            replacing=files,
            partitioning=Partitioning(ordered_by=(key, *then_by)),
        )
    else:
        rows_written = collection.add(key_filter.outside(existing_df), replacing=files)
    return UpsertResult(
        _build_outcomes(keys_df, matches_df, key), rows_written, len(files), workspace
    )


def _drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    return df.filter(f"{quoted(key)} IS NOT NULL")


def _count_rows_per_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(column(key)).agg(F.expr("count(*) AS _rows"))


def _filter_new_rows(
    df: DataFrame, existing_df: DataFrame, key: str, workspace: Workspace
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``. If either side has few keys, the other is not shuffled."""
    if key not in existing_df.columns:
        return df
    existing_keys_df = existing_df.select(column(key))
    if fits_broadcast(existing_keys_df):
        return df.join(existing_keys_df, key, "left_anti")
    # Spark can broadcast only the right side of an anti-join, so first semi-join the existing keys to the incoming ones.
    keys_df = workspace.table(_count_rows_per_key(_drop_null_keys(df, key), key))
    matches_df = (
        _filter_to_key_range(existing_keys_df, keys_df, key)
        .join(keys_df, key, "left_semi")
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    return KeyFilter(
        keys_df.join(matches_df, key, "left"), key, "_rows", "_known IS NULL", workspace
    ).inside(df)


def _filter_to_key_range(
    existing_df: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Limit a large scan to the incoming key range. If keys increase over time, min/max statistics skip most files."""
    if fits_broadcast(existing_df) or not isinstance(
        keys_df.schema[key].dataType, IntegralType | StringType
    ):
        return existing_df
    min_key, max_key = keys_df.select(F.min(column(key)), F.max(column(key))).first()
    return existing_df.filter(column(key).between(min_key, max_key))


def _sort_key_expr(order_by: Sequence[str]) -> str:
    return f"struct({', '.join(map(quoted, order_by))})"


def _deduplicate_by_key(
    df: DataFrame, key: str, agg_func: str, order_by: Sequence[str]
) -> DataFrame:
    """Keep one row per key, selected by ``agg_func`` over ``order_by``, or an arbitrary row if no order is given."""
    selected_row = F.expr(
        f"{agg_func}({_sort_key_expr(df.columns)}, {_sort_key_expr(order_by or [key])}) AS _row"
    )
    columns = [
        quoted(name) if name == key else f"_row.{quoted(name)}" for name in df.columns
    ]
    return (
        _drop_null_keys(df, key)
        .groupBy(column(key))
        .agg(selected_row)
        .selectExpr(*columns)
    )


def _read_with_file_paths(collection: FolderCollection, like: DataFrame) -> DataFrame:
    """Read the stored documents with their file paths, adding any missing columns of ``like`` as nulls."""
    if not collection.exists():
        collection.write(like.limit(0))
    return union_by_name([collection.read_located(), like.limit(0)])


def _read_files(
    collection: FolderCollection, files: Sequence[str], like: DataFrame
) -> DataFrame:
    return union_by_name([collection.read_to_rewrite(files), like.limit(0)])


def _find_matches(
    collection: FolderCollection,
    changes_df: DataFrame,
    key: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return each existing key that matches a change, its file, and whether the change supersedes it (``_beaten``)."""
    existing_df = _read_with_file_paths(collection, like=changes_df).selectExpr(
        quoted(key), FILE_COLUMN, f"{_sort_key_expr(order_by)} AS _old"
    )
    incoming_df = changes_df.selectExpr(
        quoted(key), f"{_sort_key_expr(order_by)} AS _new"
    )
    superseded_expr = "_new > _old" if order_by else "true"
    return (
        _filter_to_key_range(existing_df, incoming_df, key)
        .join(incoming_df, key)
        .selectExpr(quoted(key), FILE_COLUMN, f"{superseded_expr} AS _beaten")
    )


def _build_outcomes(
    changes_df: DataFrame, matches_df: DataFrame, key: str
) -> DataFrame:
    flagged_dfs = [
        changes_df.selectExpr(quoted(key), "false AS matched"),
        matches_df.selectExpr(quoted(key), "true AS matched"),
    ]
    return (
        union_by_name(flagged_dfs)
        .groupBy(column(key))
        .agg(F.bool_or("matched").alias("matched"))
    )
