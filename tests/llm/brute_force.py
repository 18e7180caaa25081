"""Pure-Python reference implementations that compute the operators' expected results."""

import re
import string
from collections import Counter, defaultdict
from itertools import combinations

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_TO_LOWER)
    )


def word_ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def shingle_set(text):
    words = spaced_words((text or "").translate(_TO_LOWER))
    return set(word_ngrams(words, min(5, len(words)))) if words else set()


def near_duplicate_groups(docs, threshold_pct=75):
    """Cluster documents by Jaccard similarity into (doc_id, n_shingles, component_id, kept). Ids must be unique."""
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in docs}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if right not in groups[left] and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def contamination(docs, benchmark, window=13):
    """Yield each document's n-gram overlap with the benchmark as (doc_id, n_words, n_hit, items, contaminated)."""
    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = plain_words(text)
        for ngram in word_ngrams(words, min(window, len(words))) if words else ():
            items_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, items_by_ngram))
    for doc_id, text in docs:
        words, hit_positions, matched_items = plain_words(text), set(), set()
        for n in ngram_sizes:
            for start, ngram in enumerate(word_ngrams(words, n)):
                if ngram in items_by_ngram:
                    hit_positions.update(range(start, start + n))
                    matched_items |= items_by_ngram[ngram]
        item_ids = sorted(str(item) for item in matched_items - {None})
        yield doc_id, len(words), len(hit_positions), item_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def surface_counts(text):
    """Return text quality metrics: (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    trigrams = word_ngrams(words, 3)
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )
