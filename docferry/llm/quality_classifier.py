"""Interpretable quality scoring using an additive model over surface features of each text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.frames import create_local_dataframe
from docferry.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from docferry.llm.corpus import binary_labels, labelled_texts
from docferry.llm.signals import count_bytes, find_duplicate_pairs, surface_counts
from docferry.llm.stop_words import STOP_WORDS
from docferry.llm.tasks import Columns, expand_struct, make_text_udf
from docferry.llm.words import TokenizedTexts, find_sorted_indices
from docferry.scratch import Workspace

FEATURES = (
    "words",
    "word_length",
    "line_length",
    "symbols",
    "capitals",
    "digits",
    "stops_and_commas",
    "exclamations",
    "stop_words",
    "words_without_letter",
    "reused_words",
    "doubled_words",
    "repeated_runs",
    "repeated_lines",
)

_STOP_HASHES = np.sort(TokenizedTexts(STOP_WORDS).hashes)
_LETTERS = string.ascii_letters.encode() + bytes(range(0x80, 0x100))


def features_of(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``FEATURES`` for each full text. All but the first are averages or ratios, and 0 if there are no words."""
    tokens = TokenizedTexts(texts)
    counts = surface_counts(tokens)
    n_words, n_chars, n_lines = (
        np.maximum(counts[name], 1) for name in ("n_words", "word_chars", "n_lines")
    )
    is_adjacent_duplicate = (tokens.hashes[1:] == tokens.hashes[:-1]) & (
        tokens.owners[1:] == tokens.owners[:-1]
    )
    return {
        "words": tokens.counts.astype(float),
        "word_length": counts["word_chars"] / n_words,
        "line_length": tokens.counts / n_lines,
        "symbols": counts["n_symbols"] / n_chars,
        "capitals": count_bytes(tokens, string.ascii_uppercase.encode()) / n_chars,
        "digits": count_bytes(tokens, string.digits.encode()) / n_chars,
        "stops_and_commas": count_bytes(tokens, b".,;:") / n_words,
        "exclamations": count_bytes(tokens, b"!?") / n_words,
        "stop_words": tokens.per_text(
            find_sorted_indices(_STOP_HASHES, tokens.hashes) < len(_STOP_HASHES)
        )
        / n_words,
        "words_without_letter": tokens.per_text(~tokens.marks(_LETTERS)[tokens.starts])
        / n_words,
        "reused_words": tokens.per_text(
            find_duplicate_pairs(tokens.hashes, tokens.owners)[1]
        )
        / n_words,
        "doubled_words": tokens.per_text(np.flatnonzero(is_adjacent_duplicate))
        / n_words,
        "repeated_runs": counts["n_repeat_words"] / n_words,
        "repeated_lines": counts["n_dup_lines"] / n_lines,
    }


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 100_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a model on the documents that ``labels`` (``doc_id``, ``label``) marks as good (1) or bad (0).

    The model is fitted on at most ``max_rows`` documents, sampled deterministically by id hash before any text is
    read. Features are computed in Spark. Rows with a null label or id are ignored. If no documents are labelled, the
    model scores every text 0.5.
    """
    with Workspace(docs.sparkSession) as workspace:
        features_udf = make_text_udf(
            features_of, ", ".join(f"{name} double" for name in FEATURES)
        )
        sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**52)) / 2**52
        matched_labels = workspace.table(
            binary_labels(labels).join(
                docs.select("doc_id").distinct(), "doc_id", "left_semi"
            )
        )
        sampled_docs = labelled_texts(
            docs,
            matched_labels.filter(
                sample_key < 2 * max_rows / max(matched_labels.count(), 1)
            ),
        )
        examples = workspace.table(
            sampled_docs.select(
                sample_key.alias("draw"), "label", expand_struct(features_udf("text"))
            )
        )
        sample = examples.orderBy(*examples.columns).limit(max_rows).toArrow()
    feature_matrix = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return fit_additive_model(feature_matrix, sample["label"].to_numpy(), boosting)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return each document's ``doc_id`` and ``score``, the probability that it is good. Needs no shuffle.

    The score depends only on the text, which is never truncated. Null is scored as an empty string. Ids may be null
    or duplicated, and identical texts get identical scores. Empty input produces no rows.
    """

    def score_batch(texts: pa.Array) -> Columns:
        features = features_of(texts)
        return {
            "score": model.probabilities(
                np.column_stack([features[name] for name in FEATURES])
            )
        }

    return docs.select(
        "doc_id", expand_struct(make_text_udf(score_batch, "score double")("text"))
    )


def describe_quality_model(spark: SparkSession, model: AdditiveModel) -> DataFrame:
    """Return one row per lookup table cell, with its ``features``, bin upper bounds (``up_to``) and ``log_odds``."""
    rows = [
        (
            [FEATURES[feature] for feature in term.features],
            [
                float(np.append(bin_edges, np.inf)[bin_index])
                for bin_edges, bin_index in zip(term.edges, cell, strict=True)
            ],
            float(log_odds),
        )
        for term in model.terms
        for cell, log_odds in np.ndenumerate(term.table)
    ]
    return create_local_dataframe(
        spark, rows, "features array<string>, up_to array<double>, log_odds double"
    )
