"""Surface-level text statistics: length, symbol counts and repetition."""

from __future__ import annotations

import numpy as np

from docferry.llm.words import WHITESPACE, TokenizedTexts, mix_bits

SYMBOLS = b"#*$%&|<>"

# In UTF-8, every character has exactly one byte outside 0x80 to 0xBF.
_WORD_CHARACTERS = bytes(
    code for code in range(256) if code not in WHITESPACE and not 0x80 <= code <= 0xBF
)

COUNT_COLUMNS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def surface_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute the following counts for each text:

    - ``n_words``: words;
    - ``word_chars``: code points in those words;
    - ``n_symbols``: characters that are in ``SYMBOLS``;
    - ``n_lines``: lines containing at least one word;
    - ``n_dup_lines``: such lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """
    total_lines, duplicate_lines = _count_total_and_duplicate_lines(words)
    return {
        "n_words": words.counts,
        "word_chars": count_bytes(words, _WORD_CHARACTERS),
        "n_symbols": count_bytes(words, SYMBOLS),
        "n_lines": total_lines,
        "n_dup_lines": duplicate_lines,
        "n_repeat_words": _count_repeated_words(words, 3),
    }


def count_bytes(words: TokenizedTexts, byte_values: bytes) -> np.ndarray:
    """Count the bytes of each text that are in ``byte_values``, which must not include a newline."""
    return np.add.reduceat(
        words.marks(byte_values), words.bounds[:-1], dtype=np.int32
    ).astype(np.int64)


def find_duplicate_pairs(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs that chain equal hashes within each text, one pair per duplicate occurrence."""
    keys = hashes + mix_bits(text_indices)
    order = np.argsort(keys)
    keys = keys[order]
    matches = np.flatnonzero(keys[1:] == keys[:-1])
    return order[matches], order[matches + 1]


def _count_total_and_duplicate_lines(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray]:
    newlines = np.flatnonzero(np.frombuffer(words.raw, np.uint8) == ord("\n"))
    next_words = np.searchsorted(words.starts, newlines)
    nonblank = np.flatnonzero(np.diff(next_words))
    first_words = next_words[nonblank]
    _, duplicates = find_duplicate_pairs(
        words.hash_spans(newlines[nonblank] + 1, newlines[nonblank + 1]),
        words.owners[first_words],
    )
    return words.per_text(first_words), words.per_text(first_words[duplicates])


def _count_repeated_words(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    ngram_starts, hashes = words.ngrams(ngram_size)
    repeated_starts = ngram_starts[
        np.concatenate(find_duplicate_pairs(hashes, words.owners[ngram_starts]))
    ]
    covered = np.zeros(len(words.starts), bool)
    for offset in range(ngram_size):
        covered[repeated_starts + offset] = True
    return words.per_text(covered)
