"""Detect license notices anywhere in a text.

Templates are grouped by length. For each group, the text is split into sliding windows with 50% overlap, sized so
that any occurrence of a template fits entirely in one window. MinHash LSH retrieves candidate templates, which are
verified by exact containment: the fraction of the template's shingles present in the window.

Shingles that appear in no template are dropped first. This can only increase a window's similarity to a template,
and leaves nearly all windows with too few shingles to need a signature.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.llm.license_templates import (
    COMMON_TEMPLATES,
    LICENSE_CATEGORIES,
    LicenseTemplate,
)
from docferry.llm.tasks import Columns, expand_struct, make_text_udf
from docferry.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    find_sorted_indices,
    mix_bits,
)

_ROWS_PER_BAND = 2


@dataclass(frozen=True)
class MatchingConfig:
    """Settings for matching windows to templates. Case, punctuation and line breaks are ignored.

    Attributes:
        shingle_words: Number of words per shingle. Templates must have at least this many words.
        percent: Minimum percentage of a template's shingles that the window must contain.
        exact_below: Templates with fewer shingles must match in full, since a single word can change the license.
        miss_probability: Maximum LSH false negative probability, even for the least similar matching window.
            Determines the number of bands.
    """

    shingle_words: int = 3
    percent: int = 80
    exact_below: int = 20
    miss_probability: float = 1e-6

    def needed(self, num_shingles: int) -> int:
        return (
            num_shingles
            if num_shingles < self.exact_below
            else math.ceil(num_shingles * self.percent / 100)
        )

    def bands(self, similarity: float) -> int:
        """Return the minimum number of bands that satisfies ``miss_probability`` at this Jaccard similarity."""
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-(similarity**_ROWS_PER_BAND))
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_TEMPLATES,
    config: MatchingConfig = MatchingConfig(),
) -> DataFrame:
    """Detect license notices in a single scan with no shuffle, returning one row per document.

    The columns are ``doc_id``; ``licenses``, sorted and distinct; ``terms``, the most restrictive category matched, or
    null; and ``matches``, each with its license, terms, containment and word span (zero-based, ``end`` exclusive).
    Overlapping matches resolve to the template with the highest score (matched minus missing shingles), with ties
    broken by license name.

    Null or empty texts have no matches, and long texts are never truncated. Ids are not used for matching, so they may
    be null or duplicated. An empty corpus returns no rows.
    """
    index = _TemplateIndex(templates, config)
    match_schema = "struct<license: string, terms: string, containment: double, start: bigint, end: bigint>"
    scanned = docs.select(
        "doc_id",
        expand_struct(
            make_text_udf(index.scan, f"matches array<{match_schema}>")("text")
        ),
    )
    ranked_terms = F.array_intersect(
        F.lit(list(reversed(LICENSE_CATEGORIES))), "matches.terms"
    )
    licenses = F.sort_array(F.array_distinct("matches.license"))
    return scanned.select(
        "doc_id",
        licenses.alias("licenses"),
        F.get(ranked_terms, 0).alias("terms"),
        "matches",
    )


class _Match(NamedTuple):
    template: LicenseTemplate
    found: int
    missing: int
    positions: np.ndarray


class _TemplateGroup:
    """Templates that share a window length, with their LSH band hashes."""

    def __init__(
        self,
        stride: int,
        members: list[tuple[LicenseTemplate, np.ndarray]],
        config: MatchingConfig,
    ):
        self.stride = stride
        self._members = members
        self._needed = [config.needed(len(shingles)) for _, shingles in members]
        union_sizes = [
            2 * stride + len(shingles) - required
            for (_, shingles), required in zip(members, self._needed, strict=True)
        ]
        num_bands = config.bands(min(np.divide(self._needed, union_sizes)))
        self._seeds = mix_bits(np.arange(num_bands * _ROWS_PER_BAND))
        self._bands = np.stack([self._bands_of(shingles) for _, shingles in members])

    def matches(
        self, text_indices: np.ndarray, positions: np.ndarray, hashes: np.ndarray
    ) -> Iterator[tuple[int, _Match]]:
        """Yield (text index, match) pairs. A window starts at each block of ``stride`` positions and spans two blocks."""
        block_ids = (text_indices << 32) + positions // self.stride
        nonempty_blocks, starts = np.unique(block_ids, return_index=True)
        stops = np.searchsorted(block_ids, nonempty_blocks + 2)
        for window_index in np.flatnonzero(stops - starts >= min(self._needed)):
            window_slice = slice(starts[window_index], stops[window_index])
            for match in self._verified(positions[window_slice], hashes[window_slice]):
                yield text_indices[starts[window_index]], match

    def _verified(self, positions: np.ndarray, hashes: np.ndarray) -> Iterator[_Match]:
        unique_hashes = np.unique(hashes)
        has_band_collision = (self._bands == self._bands_of(unique_hashes)).any(axis=1)
        for template_index in np.flatnonzero(
            has_band_collision & np.less_equal(self._needed, len(unique_hashes))
        ):
            template, shingles = self._members[template_index]
            num_matched = np.count_nonzero(
                np.isin(shingles, unique_hashes, assume_unique=True)
            )
            if num_matched >= self._needed[template_index]:
                yield _Match(
                    template,
                    num_matched,
                    len(shingles) - num_matched,
                    positions[np.isin(hashes, shingles)],
                )

    def _bands_of(self, shingles: np.ndarray) -> np.ndarray:
        signature = mix_bits(shingles[:, None] ^ self._seeds).min(axis=0)
        return signature.reshape(-1, _ROWS_PER_BAND).sum(axis=1)


class _TemplateIndex:
    def __init__(self, templates: Sequence[LicenseTemplate], config: MatchingConfig):
        self._width = config.shingle_words
        template_indices, _, hashes = self._shingles(
            pa.array([template.text for template in templates], pa.string())
        )
        by_stride = defaultdict(list)
        for template_index, template in enumerate(templates):
            shingles = hashes[template_indices == template_index]
            if not len(shingles) or template.terms not in LICENSE_CATEGORIES:
                raise ValueError(
                    f"A template of {template.license} has too few words or unknown terms."
                )
            # A match may be longer than its template by as many words as it is allowed to omit.
            max_length = len(shingles) + len(shingles) - config.needed(len(shingles))
            by_stride[2 ** (max_length - 1).bit_length()].append(
                (template, np.unique(shingles))
            )
        self._known = np.unique(hashes)
        self._groups = [
            _TemplateGroup(stride, members, config)
            for stride, members in by_stride.items()
        ]

    def scan(self, texts: pa.Array) -> Columns:
        text_indices, positions, hashes = self._shingles(texts)
        known_indices = np.flatnonzero(
            find_sorted_indices(self._known, hashes) < len(self._known)
        )
        matches_by_text = defaultdict(list)
        for group in self._groups:
            for text_index, match in group.matches(
                text_indices[known_indices],
                positions[known_indices],
                hashes[known_indices],
            ):
                matches_by_text[text_index].append(match)
        return {
            "matches": [
                self._winners(matches_by_text.get(text_index, ()))
                for text_index in range(len(texts))
            ]
        }

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC, lower=True)
        shingle_starts, hashes = words.ngrams(self._width)
        text_indices = words.owners[shingle_starts]
        return text_indices, shingle_starts - words.firsts[text_indices], hashes

    def _winners(
        self, matches: Sequence[_Match]
    ) -> list[tuple[str, str, float, int, int]]:
        """Greedily select matches by score, keeping those with fewer than half their positions already covered."""
        covered: set[int] = set()
        selected = []
        for template, num_matched, num_missing, positions in sorted(
            matches, key=lambda m: (m.missing - m.found, m.template)
        ):
            position_list = positions.tolist()
            if 2 * len(covered.intersection(position_list)) < len(position_list):
                covered.update(position_list)
                span = position_list[0], position_list[-1] + self._width
                selected.append(
                    (
                        template.license,
                        template.terms,
                        num_matched / (num_matched + num_missing),
                        *span,
                    )
                )
        return sorted(selected, key=lambda match: match[3:])
