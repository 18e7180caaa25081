"""Join narrow metadata tables to documents, avoiding shuffles of document text where possible."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.scratch import Workspace, materialize

# Broadcast threshold. With a few numeric columns, this many rows make a hash table of tens of megabytes.
BROADCAST_ROWS = 500_000

# Maximum Bloom filter size, in blocks of eight 64-bit words (32 MB total). The false positive rate is at most 1 in 800
# for up to 16 million keys. Beyond that, more rows reach the exact join, but there are never false negatives.
FILTER_BLOCKS = 500_000
_KEYS_PER_BLOCK = 32


def document_key() -> Column:
    """Build a join key that distinguishes documents even with null or duplicate ids. Struct equality is null-safe."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is small enough.

    Larger tables use a shuffle join. Because the input is a plain scan, adaptive execution can split skewed keys.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def join_narrow_table(wide_df: DataFrame, narrow_df: DataFrame, key: str) -> DataFrame:
    """Inner join a wide DataFrame to a narrow, materialized table. ``key`` must have the same type in both.

    Broadcast the narrow table if it is small. Otherwise broadcast a Bloom filter to drop non-matches before the shuffle.
    """
    if (row_count := narrow_df.count()) <= BROADCAST_ROWS:
        return wide_df.join(F.broadcast(narrow_df), key)
    return _split_by_bloom_filter(wide_df, narrow_df, key, row_count)[0].join(
        narrow_df, key
    )


def with_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return documents whose ``document_key`` is in the ``key`` column of ``keys``, preserving all columns."""
    return join_narrow_table(
        _pack_documents(docs), materialize(keys.select("key").distinct()), "key"
    ).select("document.*")


def without_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return documents whose ``document_key`` is not in the materialized table ``keys``.

    As in ``join_narrow_table``, only candidate matches are shuffled.
    """
    packed = _pack_documents(docs)
    keys = keys.select("key")
    if (row_count := keys.count()) <= BROADCAST_ROWS:
        return packed.join(F.broadcast(keys), "key", "left_anti").select("document.*")
    excluded_keys = materialize(keys.distinct().withColumn("is_listed", F.lit(True)))
    candidates, non_candidates = _split_by_bloom_filter(
        packed, excluded_keys, "key", row_count
    )
    # Use an outer join: Spark would push an anti join below the filter and shuffle every document's text.
    false_positives = candidates.join(excluded_keys, "key", "left").filter(
        "is_listed IS NULL"
    )
    return non_candidates.select("document.*").union(
        false_positives.select("document.*")
    )


def binary_labels(labels: DataFrame) -> DataFrame:
    """Return one row per id labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Other labels and null ids are ignored. Conflicting labels resolve to 1.
    """
    typed_labels = labels.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "CAST(label AS int) AS label"
    )
    return (
        typed_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for documents in a materialized ``binary_labels`` table."""
    return join_narrow_table(
        docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text"), labels, "doc_id"
    )


def _pack_documents(docs: DataFrame) -> DataFrame:
    return docs.select(document_key().alias("key"), F.struct("*").alias("document"))


def _split_by_bloom_filter(
    wide_df: DataFrame, narrow_df: DataFrame, key: str, num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``wide_df`` into possible matches and definite non-matches against the keys in ``narrow_df``.

    The filter is a table with one row per block. Each key hashes to a block and sets one bit in each of its words.
    """
    block = F.pmod(
        F.xxhash64(key), F.lit(min(num_keys // _KEYS_PER_BLOCK + 1, FILTER_BLOCKS))
    ).alias("block")
    bit_masks = {
        f"word{n}": F.expr(
            f"shiftleft(1L, int(shiftright(xxhash64(1, {key}), {6 * n}) & 63))"
        )
        for n in range(8)
    }
    bloom_filter = materialize(
        narrow_df.groupBy(block).agg(
            *(F.bit_or(mask).alias(word) for word, mask in bit_masks.items())
        )
    )
    might_match = reduce(
        and_,
        (F.zeroifnull(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items()),
    )
    probed = wide_df.select("*", block).join(F.broadcast(bloom_filter), "block", "left")
    return probed.filter(might_match).select(wide_df.columns), probed.filter(
        ~might_match
    ).select(wide_df.columns)
