"""Filter documents by their similarity to a trusted sample.

Two multinomial models over hashed n-grams are estimated, one from trusted texts and one from the raw corpus. A
document's score is its mean log-likelihood ratio (trusted over raw) per n-gram. Prose scores near zero or above. Text
dominated by n-grams found in the raw corpus but not in the trusted sample scores far below zero.

The n-grams are word unigrams, word bigrams and the two-byte suffix of each word. Suffixes still provide a signal for
words too rare to have been seen before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.llm.signals import COUNT_COLUMNS, surface_counts
from docferry.llm.tasks import (
    Columns,
    expand_struct,
    map_batches,
    text_chunks,
    make_text_udf,
)
from docferry.llm.words import TokenizedTexts, mix_bits


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. Words are case-sensitive and split on ASCII whitespace.

    Attributes:
        min_words: Documents with fewer words fail the base rules.
        max_repeat_percent: Documents with a higher percentage of words in repeated trigrams fail the base rules.
        min_log_ratio: Minimum score to keep a document that passes the base rules.
        buckets: Number of n-gram hash buckets, which determines the model size.
        pseudo_count: Additive smoothing per bucket of the smaller sample, scaled proportionally for the larger. Limits
            the penalty for n-grams that are rare or unseen only because the sample is small.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.5
    buckets: int = 2**18
    pseudo_count: float = 4.0


def evaluate_quality(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Score documents against the ``text`` column of ``trusted``. Neither input is sampled or truncated.

    Returns one row per document: ``doc_id``, the counts from ``signals.surface_counts``, ``base_failed``, ``kept`` and
    the score ``log_ratio``. The score threshold is inclusive.

    Null or empty texts have no words, score 0 and fail the base rules. Ids do not affect scoring and may be null.
    Duplicate rows are counted and scored once per occurrence. If ``trusted`` has no words, every score is 0 and only
    the base rules apply. Empty input produces no rows.
    """
    return docs.select(
        "doc_id", expand_struct(_build_verdict_column(docs, trusted, rules))
    )


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that ``evaluate_quality`` keeps, preserving all columns. No text is shuffled."""
    return docs.filter(_build_verdict_column(docs, trusted, rules)["kept"])


def log_ratios(
    trusted_counts: np.ndarray, raw_counts: np.ndarray, pseudo_count: float
) -> np.ndarray:
    """Compute the log ratio of smoothed trusted to raw probability for each bucket."""
    min_total = min(trusted_counts.sum(), raw_counts.sum())
    trusted_scaled, raw_scaled = (
        counts * (min_total / max(counts.sum(), 1))
        for counts in (trusted_counts, raw_counts)
    )
    return np.log((trusted_scaled + pseudo_count) / (raw_scaled + pseudo_count))


def count_ngrams(texts: DataFrame, n_buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket. Each task emits at most one partial sum per bucket, regardless of input size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(n_buckets, np.int64)
        for chunk in text_chunks(batches):
            counts += np.bincount(
                _hash_ngrams_to_buckets(TokenizedTexts(chunk["text"]), n_buckets)[1],
                minlength=n_buckets,
            )
        yield {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_batches(
        texts.select("text"), count_partition, "bucket int, n bigint"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(n_buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return totals


def _hash_ngrams_to_buckets(
    tokens: TokenizedTexts, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every n-gram."""
    bigram_starts, bigram_hashes = tokens.ngrams(2)
    suffixes = np.ndarray(len(tokens.raw) - 1, "<u2", tokens.raw, strides=1)[
        tokens.ends - 2
    ]
    hashes = np.concatenate([tokens.hashes, bigram_hashes, mix_bits(suffixes)])
    text_indices = np.concatenate(
        [tokens.owners, tokens.owners[bigram_starts], tokens.owners]
    )
    return text_indices, (hashes % np.uint64(n_buckets)).view(np.int64)


def _build_verdict_column(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules
) -> Column:
    weights = log_ratios(
        count_ngrams(trusted, rules.buckets),
        count_ngrams(docs, rules.buckets),
        rules.pseudo_count,
    )

    def evaluate_batch(texts: pa.Array) -> Columns:
        tokens = TokenizedTexts(texts)
        counts = surface_counts(tokens)
        text_indices, bucket_ids = _hash_ngrams_to_buckets(tokens, rules.buckets)
        scores = np.bincount(
            text_indices, weights[bucket_ids], len(texts)
        ) / np.maximum(3 * tokens.counts - 1, 1)
        is_repetitive = (
            100 * counts["n_repeat_words"] > rules.max_repeat_percent * tokens.counts
        )
        failed = (tokens.counts < rules.min_words) | is_repetitive
        return {
            **counts,
            "base_failed": failed,
            "kept": ~failed & (scores >= rules.min_log_ratio),
            "log_ratio": scores,
        }

    return make_text_udf(
        evaluate_batch,
        f"{COUNT_COLUMNS}, base_failed boolean, kept boolean, log_ratio double",
    )("text")
