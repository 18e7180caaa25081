import random
import string
from pathlib import Path

import numpy as np
import pytest

from docferry.frames import create_local_dataframe
from docferry.llm import toxicity
from docferry.llm.queries import read_table, toxicity_scores
from docferry.llm.toxicity import SmoothingConfig, score_toxicity, train_toxicity_model
from docferry.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from docferry.session import session_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    make_numbered_documents,
    prose,
    sample_tables_at_scale,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_rows_equal, collect_rows

# Synthetic test data: nonsense words used as placeholders for insults.
INSULTS = ["Grumblewort", "snarf", "zonk,", "blörg"]


def toxic(count, seed):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(INSULTS) if index % 40 == 7 else word
        for index, word in enumerate(generate_words(count, seed))
    )


def train_model(spark, texts, labels, smoothing=SmoothingConfig()):
    labels_df = create_local_dataframe(
        spark, enumerate(labels), "doc_id bigint, label int"
    )
    return train_toxicity_model(
        with_conflicting_columns(make_numbered_documents(spark, texts)),
        labels_df,
        smoothing,
    )


LABELS = [int(seed % 8 == 0) for seed in range(400)] + [1] * 40
TEXTS = [
    (toxic if label else prose)(150, seed) for seed, label in enumerate(LABELS[:400])
]
TEXTS += [
    f"{replace_random_words(toxic(150, 'copied'), 1, seed)} the quokka"
    for seed in range(40)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, TEXTS, LABELS)


def test_classifies_unseen_texts_of_any_length(spark, model):
    cases = {
        make_text(count, f"new {count}"): make_text is toxic
        for make_text in (toxic, prose)
        for count in (10, 100, 30_000)
    }
    cases |= {f"{prose(30, 1)} grumbleworts": True, f"{prose(30, 1)} quokka": False}
    scores_df = score_toxicity(make_numbered_documents(spark, cases), model)
    assert_rows_equal(
        scores_df.selectExpr("doc_id", "score >= 0.5"), enumerate(cases.values())
    )


def test_consecutive_insults_increase_log_ratio(spark, model):
    texts = [
        f"{prose(60, 1)} {suffix}"
        for suffix in (
            "snarf",
            "snarf snarf",
            "snarf snarf zonk blörg",
            "snarf zonk " * 200,
        )
    ]
    scored_rows = collect_rows(
        score_toxicity(make_numbered_documents(spark, texts), model).orderBy("doc_id")
    )
    assert all(row["score"] >= 0.5 for row in scored_rows) and np.all(
        np.diff([row["log_ratio"] for row in scored_rows]) > 0
    )


def test_prior_does_not_outweigh_sparse_insults_in_long_text(spark, model):
    sparse_toxic_text = " ".join(f"{prose(120, seed)} snarf" for seed in range(10))
    [row] = collect_rows(
        score_toxicity(make_numbered_documents(spark, [sparse_toxic_text]), model)
    )
    assert (
        0 < row["log_ratio"] < -model.prior_log_odds / model.smoothing.typical_words
        and row["score"] >= 0.5
    )


def test_learns_shared_stem_from_inflections_seen_once(spark):
    texts = [
        f"{prose(100, seed)} zork{seed}" if seed < 20 else prose(100, seed)
        for seed in range(160)
    ]
    model = train_model(spark, texts, [int(seed < 20) for seed in range(160)])
    scores_df = score_toxicity(
        make_numbered_documents(
            spark, [f"{prose(30, 'new')} {word}" for word in ("zorkish", "zorro")]
        ),
        model,
    )
    assert_rows_equal(
        scores_df.selectExpr("doc_id", "score >= 0.5"), [(0, True), (1, False)]
    )


def test_conditional_probabilities_sum_to_one_for_both_classes(spark):
    vocabulary = "a to the snarf snarfs snarling zonk".split()
    texts = [
        " ".join(random.Random(seed).choices(vocabulary[: 7 if seed < 10 else 3], k=30))
        for seed in range(40)
    ]
    model = train_model(spark, texts, [int(seed < 10) for seed in range(40)])
    terms = {
        row["key"]: (row["ordinary"], row["toxic"]) for row in collect_rows(model.terms)
    }
    for previous_word in ["", "unseen", *vocabulary]:
        bigrams = TokenizedTexts([f"{previous_word} {word}" for word in vocabulary])
        keys, row_indices = toxicity.term_keys(bigrams, model.smoothing.stem_masks)
        seen = [
            tuple(row[row != 0].tolist())
            for row in keys.view("q")[row_indices[bigrams.firsts[1:] - 1]]
        ]
        unseen = {
            (context, *stems[: n + 1])
            for _, context, _, *stems in seen
            for n in range(len(stems))
        }
        term_sums = [
            np.sum([terms.get(key, (0, 0)) for key in symbol_keys], axis=0)
            for symbol_keys in [*seen, *unseen]
        ]
        probabilities = np.exp(np.array(term_sums) * toxicity.TERM_UNIT)
        assert probabilities.min() > 0 and np.allclose(probabilities.sum(axis=0), 1)


def test_toxic_phrases_and_weakly_associated_words_raise_score(spark):
    # Synthetic test data: two placeholder abusive phrases, plus a word that also appears in a third of the non-toxic texts.
    def make_text(seed):
        if seed < 150:
            parts = ["go eat gravel", "you are a dorf", "meh"]
        else:
            parts = ["gravel", "eat", "go", "you are a", "meh" * (seed % 3 == 0)]
        return " ".join(
            f"{prose(60 // len(parts), f'{seed} {part}')} {part}" for part in parts
        )

    model = train_model(
        spark, map(make_text, range(600)), [int(seed < 150) for seed in range(600)]
    )
    suffixes = ["go eat gravel", "you are a dorf", "gravel eat go", "meh", "ba"]
    scores_df = score_toxicity(
        make_numbered_documents(
            spark, [f"{prose(40, 'new')} {suffix}" for suffix in suffixes]
        ),
        model,
    )
    first_phrase, second_phrase, reordered, weak_signal, baseline = collect_rows(
        scores_df.orderBy("doc_id")
    )
    assert (
        min(first_phrase["score"], second_phrase["score"])
        >= 0.5
        > max(reordered["score"], baseline["score"])
    )
    assert 41 * (weak_signal["log_ratio"] - baseline["log_ratio"]) > np.log(2)


def test_large_vocabulary_retains_all_words_and_bigrams(spark):
    rng = random.Random(0)
    vocabulary = [
        "".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(220_000)
    ]
    insults = vocabulary[::2]
    neutral_words = vocabulary[1::2]
    texts = [
        " ".join(rng.sample(words, len(words)))
        for words in [insults, neutral_words] * 12
    ]
    model = train_model(spark, texts, [1, 0] * 12)
    assert score_toxicity(make_numbered_documents(spark, insults), model).where(
        "score >= 0.5"
    ).count() == len(insults)
    assert model.terms.count() > 24 * len(insults)


@pytest.mark.parametrize("broadcast_rows", [0, 200])
def test_scores_are_independent_of_broadcast_limit(
    spark, model, monkeypatch, broadcast_rows
):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (7, toxic(200, "new"))])
    expected = collect_rows(score_toxicity(docs_df, model))
    monkeypatch.setattr(toxicity, "BROADCAST_ROWS", broadcast_rows)
    assert_rows_equal(score_toxicity(docs_df, model), expected)


def test_multiple_passes_preserve_terms_and_clean_up_shuffle_files(
    spark, model, monkeypatch
):
    def list_shuffle_files():
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    monkeypatch.setattr(toxicity, "_ONE_PASS_WORDS", 0, raising=False)
    monkeypatch.setattr(toxicity, "BROADCAST_ROWS", 200)
    texts = [toxic(200, "new"), *[TEXTS[0]] * 4, prose(300, "new"), "snarfing", ""]
    files_before = list_shuffle_files()
    multi_pass_model = train_model(spark, TEXTS, LABELS)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4096"}
    ):
        scores_df = score_toxicity(
            make_numbered_documents(spark, texts), multi_pass_model
        )
    assert list_shuffle_files() <= files_before

    single_pass_terms, multi_pass_terms = (
        m.terms.toPandas().set_index("key").sort_index()
        for m in (model, multi_pass_model)
    )
    assert single_pass_terms.index.equals(multi_pass_terms.index)
    assert np.allclose(
        single_pass_terms[["ordinary", "toxic"]],
        multi_pass_terms[["ordinary", "toxic"]],
        rtol=1e-6,
        atol=100,
    )
    tokenized = TokenizedTexts(texts, NOT_ALPHANUMERIC, lower=True)
    keys, row_indices = toxicity.term_keys(tokenized, model.smoothing.stem_masks)
    term_log_ratios = (
        (multi_pass_terms["toxic"] - multi_pass_terms["ordinary"])
        .reindex(keys.view("q").ravel(), fill_value=0)
        .to_numpy()
    )
    log_ratio_sums = np.bincount(
        tokenized.owners,
        term_log_ratios.reshape(keys.shape).sum(axis=1)[row_indices],
        len(texts),
    )
    expected = log_ratio_sums / np.maximum(tokenized.counts, 1) * toxicity.TERM_UNIT
    assert_rows_equal(
        scores_df.select("doc_id", "log_ratio"), enumerate(expected.tolist())
    )


def test_scores_edge_case_rows_and_uses_prior_for_texts_without_words(spark, model):
    scored_rows = collect_rows(
        score_toxicity(
            with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model
        )
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row["score"] < 0.5 for row in scored_rows
    )
    assert [
        row["score"] for row in scored_rows if row["doc_id"] in (0, 1, 2)
    ] == pytest.approx([91 / 442] * 3)
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("texts", "labels", "score"),
    [([], [], 0.5), (["a", None, "b"], [0, 0, None], 0.25)],
)
def test_falls_back_to_prior_when_training_data_lacks_a_class(
    spark, texts, labels, score
):
    scores_df = score_toxicity(
        make_numbered_documents(spark, ["a", "snarf b"]),
        train_model(spark, texts, labels),
    )
    assert [row["score"] for row in collect_rows(scores_df)] == pytest.approx(
        [score] * 2
    )


def test_precision_and_recall_on_held_out_documents(spark):
    data_dir = sample_tables_at_scale(0.1)
    held_out_df = (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    true_positives, actual_positives, predicted_positives = held_out_df.selectExpr(
        "sum(toxic * predicted)", "sum(toxic)", "sum(predicted)"
    ).first()
    assert (
        true_positives > 0.9 * actual_positives
        and true_positives > 0.95 * predicted_positives
    )
