"""Tests for the likelihood-ratio quality rules and the additive quality classifier."""

import math
from collections import Counter

import numpy as np
import pytest

from docferry.frames import create_local_dataframe
from docferry.llm.additive_model import BoostingConfig, fit_additive_model
from docferry.llm.quality_classifier import (
    describe_quality_model,
    score_quality,
    train_quality_model,
)
from docferry.llm.quality_rules import QualityRules, drop_low_quality, evaluate_quality
from docferry.llm.queries import quality_scores, quality_verdicts, read_table
from tests.llm import brute_force
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    prose,
    sample_tables_at_scale,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

# Synthetic prose, with every fifth text corrupted in one of three ways.
JUNK_TEMPLATES = ["{}$$$", "{} |", "{}!!"]
TEXTS = [
    (
        " ".join(map(JUNK_TEMPLATES[seed % 3].format, generate_words(90, seed)))
        if seed % 5 == 0
        else prose(60 + seed, seed)
    )
    for seed in range(300)
]


def create_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, label int")


def test_rules_keep_prose_not_in_trusted_sample(spark):
    trusted = make_numbered_documents(
        spark, [prose(200, f"trusted {seed}") for seed in range(50)]
    )
    filtered = drop_low_quality(
        with_conflicting_columns(make_numbered_documents(spark, TEXTS)), trusted
    )
    assert_rows_equal(
        filtered,
        [
            (doc_id, text, *["mine"] * len(CONFLICTING_COLUMNS))
            for doc_id, text in enumerate(TEXTS)
            if doc_id % 5
        ],
    )


def test_rules_keep_small_corpus_with_much_larger_trusted_sample(spark):
    trusted = make_numbered_documents(
        spark, [prose(5000, f"trusted {seed}") for seed in range(20)]
    )
    assert (
        drop_low_quality(make_numbered_documents(spark, TEXTS[1:3]), trusted).count()
        == 2
    )


def test_score_is_mean_log_likelihood_ratio_per_ngram(spark):
    def extract_ngrams(text):
        words = text.split()
        return [
            *words,
            *brute_force.word_ngrams(words, 2),
            *(("ending", f" {word}"[-2:], "") for word in words),
        ]

    raw = ["aa bb cc", "aa dd dd dd", "ee"]
    trusted = ["aa bb", "bb cc aa"]
    raw_counts, trusted_counts = (
        Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for texts in (raw, trusted)
    )
    ratios = {
        ngram: (trusted_counts[ngram] + 4)
        / (n * trusted_counts.total() / raw_counts.total() + 4)
        for ngram, n in raw_counts.items()
    }
    result = evaluate_quality(
        make_numbered_documents(spark, raw), make_numbered_documents(spark, trusted)
    ).orderBy("doc_id")
    expected = [
        np.mean([math.log(ratios[ngram]) for ngram in extract_ngrams(text)])
        for text in raw
    ]
    assert [row["log_ratio"] for row in collect_rows(result)] == pytest.approx(expected)


def test_edge_case_rows_use_base_rules_when_trusted_sample_has_no_words(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    result = evaluate_quality(
        docs, make_numbered_documents(spark, [None]), QualityRules(min_log_ratio=0.0)
    )
    counts = [
        (doc_id, *brute_force.surface_counts(text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(result, [(*row, not row[-1], 0.0) for row in counts])
    assert evaluate_quality(documents(spark, []), docs).isEmpty()


def test_rules_and_classifier_agree_with_sample_labels(spark):
    data_dir = sample_tables_at_scale(0.01)
    labels = read_table(spark, data_dir, "labels")
    rule_results = (
        quality_verdicts(spark, data_dir)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    assert rule_results.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.98
    scores = quality_scores(spark, data_dir)
    held_out = scores.filter("held_out").join(labels, "doc_id")
    assert held_out.selectExpr("avg(int(predicted = quality))").first()[
        0
    ] > 0.95 and "Exchange" not in get_physical_plan(scores)


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(int)
    baseline_model, pairwise_model = (
        fit_additive_model(features[:3000], labels[:3000], BoostingConfig(pairs=pairs))
        for pairs in (0, 1)
    )
    accuracy = [
        np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])
        for model in (baseline_model, pairwise_model)
    ]
    assert accuracy[0] < 0.6 < 0.95 < accuracy[1] and pairwise_model.terms[
        -1
    ].features == (1, 3)


def test_training_on_bounded_sample_is_independent_of_partitioning(spark):
    labels = create_labels_df(
        spark,
        [
            *((doc_id, int(doc_id % 5 > 0)) for doc_id in range(200)),
            (None, 1),
            (200, None),
        ],
    )
    docs = with_conflicting_columns(make_numbered_documents(spark, TEXTS))
    model, repartitioned_model = (
        train_quality_model(docs.repartition(num_partitions), labels, max_rows=120)
        for num_partitions in (1, 5)
    )
    assert_rows_equal(
        describe_quality_model(spark, model),
        collect_rows(describe_quality_model(spark, repartitioned_model)),
    )
    held_out = (
        score_quality(docs, model)
        .filter("doc_id >= 200")
        .selectExpr("doc_id", "score >= 0.7")
    )
    assert_rows_equal(
        held_out, [(doc_id, doc_id % 5 > 0) for doc_id in range(200, 300)]
    )

    edge_case_scores = collect_rows(
        score_quality(documents(spark, EDGE_CASE_ROWS), model)
    )
    assert len(edge_case_scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row["score"] <= 1 for row in edge_case_scores
    )
    assert (
        len({row["score"] for row in edge_case_scores if row["doc_id"] in (0, 1, 2)})
        == 1
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(0, 1), (1, 0), (1, 1)], 0.75), ([(0, 1), (1, 0)], 0.5)],
)
def test_score_equals_prior_for_identical_texts(spark, labels, score):
    docs = make_numbered_documents(spark, ["same", "same"])
    model = train_quality_model(docs, create_labels_df(spark, labels))
    assert [
        row["score"] for row in collect_rows(score_quality(docs, model))
    ] == pytest.approx([score] * 2)
    assert score_quality(documents(spark, []), model).isEmpty()
