"""Jaccard similarity of texts: shingling, estimation from bottom-k sketches, and exact verification."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from docferry.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    concat_ranges,
    mix_bits,
)

# Prevents floating-point error from pushing an integer bound just above its true value.
_EPSILON = 1e-6


class TileMember(NamedTuple):
    """A document in a comparison tile, where each probe is compared with every target from a different group."""

    group: int
    is_probe: bool
    is_target: bool
    shingles: np.ndarray


@dataclass(frozen=True)
class SimilarityConfig:
    """Match threshold and candidate search settings for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A document's set is its distinct word n-grams, split on ASCII whitespace with
            A to Z lowercased. A shorter document uses its entire word sequence as its only shingle.
        percent: Minimum Jaccard similarity (intersection over union) for a match, as a percentage.
        sketch_size: The k of the bottom-k sketches. A set of at most k values is its own sketch and is compared exactly.
        margin: Sketches rule out a pair only if they fall short by this many standard deviations. With the defaults,
            the false negative rate is below 1 in 100,000 at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 128
    margin: float = 5.0

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.sketch_size) < 1:
            raise ValueError(
                "percent must be 1 to 100, and shingle_words and sketch_size at least 1"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text. The first k form its sketch."""
        words = TokenizedTexts(texts, lower=True)
        ngram_starts, hashes = words.ngrams(self.shingle_words)
        parts = np.split(
            hashes.view(np.int64), np.searchsorted(ngram_starts, words.firsts[1:-1])
        )
        for short_idx in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        ):
            sequence = words.hashes[
                words.firsts[short_idx] : words.firsts[short_idx + 1]
            ]
            parts[short_idx] = (
                mix_bits(sequence + mix_bits(np.arange(len(sequence))))
                .sum(keepdims=True)
                .view(np.int64)
            )
        return [
            np.concatenate([part[:1], part[1:][part[1:] != part[:-1]]])
            for part in map(np.sort, parts)
        ]

    def least_shared(self, size: Column, min_size: Column, max_size: Column) -> Column:
        """Return a probabilistic lower bound on the sketch overlap with a matching set in the given size range.

        The bound rises and then falls with the other set's size, so its minimum is at one end of the range.
        """

        def lower_bound(other_size: Column) -> Column:
            total = F.greatest(size, other_size, F.lit(1))
            sample_size = F.least(total, F.lit(self.sketch_size))
            std_scale = F.sqrt(
                sample_size * (total - sample_size) / F.greatest(total - 1, F.lit(1))
            )
            return (
                sample_size * self._least_overlap(size + other_size) / total
                - self._leeway * std_scale
                - _EPSILON
            )

        ratio = self.percent / 100
        return F.least(
            lower_bound(F.greatest(min_size, size * ratio)),
            lower_bound(F.least(max_size, size / ratio)),
        )

    def links(self, members: Sequence[TileMember]) -> Iterator[tuple[int, int]]:
        """Yield enough edges to connect all groups in a tile that have matching documents."""
        groups, is_probe, is_target = (
            np.array(field) for field in zip(*(doc[:3] for doc in members), strict=True)
        )
        sizes = np.array([len(doc.shingles) for doc in members])
        starts = counts_to_offsets(sizes)[:-1]
        values, codes = np.unique(
            np.concatenate([doc.shingles for doc in members]), return_inverse=True
        )
        offsets = np.arange(self.sketch_size)
        sketches = np.where(
            offsets < sizes[:, None],
            codes.take(starts[:, None] + offsets, mode="clip"),
            len(values),
        )

        # 1-based rank of each value in the probe's set, or 0 if absent.
        ranks = np.zeros(len(values) + 1, np.int32)
        pending_targets = is_target.copy()
        for probe in np.flatnonzero(is_probe):
            size = sizes[probe]
            probe_codes = codes[starts[probe] : starts[probe] + sizes[probe]]
            pending_targets[probe] = False
            # Earlier probes were compared with this one only if it is also a target.
            unchecked = pending_targets if is_target[probe] else is_target
            similar_size = 100 * np.minimum(sizes, size) >= self.percent * np.maximum(
                sizes, size
            )
            candidates = np.flatnonzero(
                unchecked & similar_size & (groups != groups[probe])
            )
            if not len(candidates):
                continue
            ranks[probe_codes] = np.arange(1, size + 1)
            candidates = candidates[
                self._passes_estimate(
                    ranks[sketches[candidates]], size + sizes[candidates]
                )
            ]
            in_both = (
                ranks[codes[concat_ranges(starts[candidates], sizes[candidates])]] > 0
            )
            overlap = np.add.reduceat(
                in_both, counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matched = np.unique(
                groups[
                    candidates[
                        100 * overlap
                        >= self.percent * (size + sizes[candidates] - overlap)
                    ]
                ]
            )
            ranks[probe_codes] = 0
            yield from ((groups[probe], group) for group in matched)
            groups[np.isin(groups, matched)] = groups[probe]

    def _passes_estimate(
        self, ranks: np.ndarray, combined_sizes: np.ndarray
    ) -> np.ndarray:
        """Check whether enough of each union's k smallest values are in both sets. Each ``ranks`` row is one sketch."""
        in_both = ranks > 0
        rank_in_union = (
            np.arange(1, self.sketch_size + 1) + ranks - in_both.cumsum(axis=1)
        )
        overlap = self._least_overlap(combined_sizes)
        union = combined_sizes - overlap
        sample_size = np.minimum(union, self.sketch_size)
        std_scale = np.sqrt(
            sample_size * (union - sample_size) / np.maximum(union - 1, 1)
        )
        min_shared = sample_size * overlap / union - self._leeway * std_scale - _EPSILON
        return (in_both & (rank_in_union <= self.sketch_size)).sum(axis=1) >= min_shared

    def _least_overlap(
        self, combined_sizes: Column | np.ndarray
    ) -> Column | np.ndarray:
        return combined_sizes * (self.percent / (100 + self.percent))

    @property
    def _leeway(self) -> float:
        """``margin`` times the maximum standard deviation of a single draw from a matching pair's values."""
        probability = max(self.percent / 100, 0.5)
        return self.margin * (probability * (1 - probability)) ** 0.5
