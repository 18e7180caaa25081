import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from docferry.llm.signals import surface_counts
from docferry.llm.tasks import chunk_slices
from docferry.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, find_sorted_indices
from tests.llm import brute_force

TEXTS = st.lists(
    st.none() | st.text("ab \n\n\t\r\x00A#.é📦", max_size=60) | st.text(max_size=30),
    min_size=1,
)


@settings(max_examples=200)
@given(TEXTS)
def test_tokens_match_reference_and_bigrams_hash_one_to_one(texts):
    column = pa.array(["before", *texts], pa.string())[1:]
    for tokenized, tokenize in (
        (TokenizedTexts(column), brute_force.spaced_words),
        (TokenizedTexts(column, NOT_ALPHANUMERIC, lower=True), brute_force.plain_words),
    ):
        expected = [word for text in texts for word in tokenize(text)]
        assert tokenized.strings(np.arange(len(expected))).to_pylist() == expected
        assert tokenized.counts.tolist() == [len(tokenize(text)) for text in texts]
        bigrams = [
            bigram
            for text in texts
            for bigram in brute_force.word_ngrams(tokenize(text), 2)
        ]
        hashes = tokenized.ngrams(2)[1].tolist()
        assert (
            len(set(bigrams))
            == len(set(hashes))
            == len(set(zip(bigrams, hashes, strict=True)))
        )


@settings(max_examples=300)
@given(TEXTS)
def test_surface_counts_match_reference(texts):
    counts = surface_counts(TokenizedTexts(texts))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    actual = list(zip(*(counts[name].tolist() for name in names), strict=True))
    assert actual == [brute_force.surface_counts(text)[:5] for text in texts]


def test_long_word_hash_depends_on_every_byte_and_position():
    variants = [
        "a" * position + "b" + "a" * (40 - position) for position in range(41)
    ] + ["a" + "\0" * n for n in range(20)]
    assert len(set(TokenizedTexts(variants).hashes)) == len(variants)


def test_find_sorted_indices_returns_array_length_for_missing_hashes():
    sorted_hashes = np.array([3, 2**40], np.uint64)
    query_hashes = np.array([2**40, 0, 3, 2**63 + 3], np.uint64)
    assert find_sorted_indices(sorted_hashes, query_hashes).tolist() == [1, 2, 0, 2]
    assert find_sorted_indices(sorted_hashes[:0], query_hashes).tolist() == [0] * 4


def test_chunks_cover_all_texts_without_splitting_any():
    texts = pa.array(["a" * 4, None, "b" * 50, "c", "d" * 8])
    assert chunk_slices(texts, 10) == [slice(0, 2), slice(2, 4), slice(4, 5)]
    assert chunk_slices(texts[:0]) == []
