"""Bulk shuffling of hashed keys, packed into one row per chunk and bucket instead of one row per key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.llm.tasks import Columns, map_batches, text_chunks
from docferry.llm.words import mix_bits

# Approximate number of keys per lookup task. Only the lookup table's keys are held in memory.
_LOOKUPS_PER_BUCKET = 2**23

# Larger than the default, since bigger chunks contain more repeated words and produce fewer rows.
_LOOKUP_CHUNK_BYTES = 2**21

# Row types, in the order a task must process them: (key, value), (key, owner) and (partial sum, owner).
_ENTRIES, _USES, _SUMS = range(3)
_PAIRS_SCHEMA = "bucket int, kind int, first binary, second binary"

# For a chunk of texts: each text's partial sum, the unresolved keys, and the index of each key's text.
PartialSums = tuple[np.ndarray, np.ndarray, np.ndarray]


def build_key_index(keys: np.ndarray, values: np.ndarray) -> pd.Series:
    """Index integer values by hashed key. Values are summed on a hash collision, so each counts as in a join."""
    key_index = pd.Series(values, keys)
    return key_index if key_index.index.is_unique else key_index.groupby(level=0).sum()


def lookup_keys(
    key_index: pd.Series, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the value for each key (zero if missing) and the positions of the missing keys."""
    positions = key_index.index.get_indexer(keys.view("q"))
    values = pd.api.extensions.take(
        key_index.to_numpy(), positions, allow_fill=True, fill_value=0
    )
    return values, np.flatnonzero(positions < 0)


def bucket_count(spark: SparkSession, num_keys: int, keys_per_bucket: int) -> int:
    """Return the number of buckets needed to stay within ``keys_per_bucket`` and use every core."""
    return max(num_keys // keys_per_bucket + 1, spark.sparkContext.defaultParallelism)


def pack_by_bucket(keys: np.ndarray, num_buckets: int, columns: Columns) -> Columns:
    """Return one row per non-empty ``bucket``, with each column's values packed as bytes in input order."""
    bucket_ids = (mix_bits(keys) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    counts = np.bincount(bucket_ids)
    nonempty_buckets = np.flatnonzero(counts)

    def pack_column(values: np.ndarray) -> list[bytes]:
        return [
            segment.tobytes()
            for segment in np.split(values[order], np.cumsum(counts[nonempty_buckets]))[
                :-1
            ]
        ]

    return {
        "bucket": nonempty_buckets,
        **{name: pack_column(values) for name, values in columns.items()},
    }


def unpack_column(
    batches: Iterable[pa.RecordBatch], name: str, dtype: type = np.int64
) -> np.ndarray:
    """Deserialize a packed column from all batches into a single array."""
    return np.frombuffer(
        b"".join(segment.as_buffer() for batch in batches for segment in batch[name]),
        dtype,
    )


def sum_by_owner(
    texts_df: DataFrame,
    partial_sum_fn: Callable[[pa.Array], PartialSums],
    lookup_df: DataFrame,
    num_keys: int,
) -> DataFrame:
    """Aggregate the per-text sums into an exact ``total`` per ``owner``. Owners with a zero total may be omitted.

    ``partial_sum_fn`` computes partial sums for a chunk of ``text``. Its unresolved keys are looked up in ``lookup_df``
    (``key``, ``value``) and added; missing keys contribute zero. ``num_keys`` estimates the key count on both sides.
    """
    num_buckets = bucket_count(texts_df.sparkSession, num_keys, _LOOKUPS_PER_BUCKET)

    def pack_pairs(kind: int, first: np.ndarray, second: np.ndarray) -> Columns:
        packed = pack_by_bucket(first, num_buckets, {"first": first, "second": second})
        return {**packed, "kind": np.full(len(packed["bucket"]), kind)}

    def pack_build_side(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            pack_pairs(_ENTRIES, batch["key"].to_numpy(), batch["value"].to_numpy())
            for batch in batches
        )

    def pack_probe_side(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in text_chunks(batches, _LOOKUP_CHUNK_BYTES):
            sums, keys, text_indices = partial_sum_fn(chunk["text"])
            owners = chunk["owner"].to_numpy()
            yield pack_pairs(_USES, keys, owners[text_indices])
            yield pack_pairs(_SUMS, sums[sums != 0], owners[sums != 0])

    def join_and_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        entries, key_index = [], None
        for batch in batches:
            start, stop = np.searchsorted(
                batch["kind"].to_numpy(), [_USES, _SUMS]
            ).tolist()
            probes, sums = [batch[start:stop]], [batch[stop:]]
            if start:
                entries.append(batch[:start])
            if start < stop:
                if key_index is None:
                    key_index = build_key_index(
                        unpack_column(entries, "first"),
                        unpack_column(entries, "second"),
                    )
                values = lookup_keys(key_index, unpack_column(probes, "first"))[0]
                owners = unpack_column(probes, "second")
                run_starts = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
                run_sums = np.add.reduceat(values, run_starts)
                yield {
                    "owner": owners[run_starts[run_sums != 0]],
                    "part": run_sums[run_sums != 0],
                }
            yield {
                "owner": unpack_column(sums, "second"),
                "part": unpack_column(sums, "first"),
            }

    build_df = map_batches(
        lookup_df.select("key", "value"), pack_build_side, _PAIRS_SCHEMA
    )
    probe_df = map_batches(
        texts_df.select("text", "owner"), pack_probe_side, _PAIRS_SCHEMA
    )
    shuffled_df = (
        build_df.union(probe_df)
        .repartitionById(num_buckets, "bucket")
        .sortWithinPartitions("kind")
    )
    partial_sums_df = map_batches(
        shuffled_df, join_and_sum, "owner bigint, part bigint"
    )
    return partial_sums_df.groupBy("owner").agg(
        F.expr("sum(CAST(part AS decimal(19))) AS total")
    )
