"""Compaction of the small files that frequent appends and streaming writes create in a collection."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from posixpath import dirname

from docferry.frames import create_local_dataframe
from docferry.sources.folder import FILE_COLUMN, FolderCollection
from docferry.sources.partitioning import Partitioning

TARGET_FILE_BYTES = 128 * 2**20


def compact_files(
    collection: FolderCollection, target_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Atomically merge files smaller than half the target size, and return the number of files merged.

    Rows are unchanged. Each folder's small files are bin-packed up to the target size, with one writer per bin.
    Larger files and single-file bins are neither read nor rewritten, so the cost scales with the data appended since
    the last compaction, and running it again is a no-op.
    To compact JSON Lines, open the collection with the ``text`` format, which preserves each line verbatim.
    """
    # Safe to collect: one row per file, so no larger than Spark's own file listing.
    bins = _bin_pack_files(
        collection.file_sizes().filter(f"bytes < {target_bytes // 2}").collect(),
        target_bytes,
    )
    bin_by_file = {
        path: bin_index for bin_index, paths in enumerate(bins) for path in paths
    }
    if bin_by_file:
        assignments = create_local_dataframe(
            collection.spark, bin_by_file.items(), f"{FILE_COLUMN} string, _writer int"
        )
        df = collection.read_to_rewrite(list(bin_by_file), located=True).join(
            assignments, FILE_COLUMN, "left"
        )
        compacted = df.repartitionById(len(bins), "_writer").drop(
            FILE_COLUMN, "_writer"
        )
        collection.add(
            compacted, replacing=bin_by_file, partitioning=Partitioning(shuffle=False)
        )
    return len(bin_by_file)


def _bin_pack_files(
    file_sizes: Iterable[tuple[str, int]], target_bytes: int
) -> list[list[str]]:
    """Bin-pack files per folder, dropping single-file bins. Only a folder's last bin can be less than half full."""
    bins: dict[str, list[list[str]]] = defaultdict(list)
    remaining_bytes: dict[str, int] = {}
    for path, size in sorted(file_sizes):
        folder = dirname(path)
        if size > remaining_bytes.get(folder, -1):
            bins[folder].append([])
            remaining_bytes[folder] = target_bytes
        bins[folder][-1].append(path)
        remaining_bytes[folder] -= size
    return [
        paths
        for folder_bins in bins.values()
        for paths in folder_bins
        if len(paths) > 1
    ]
