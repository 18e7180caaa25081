"""Vectorized tokenization and n-gram hashing, using NumPy arrays over the bytes of an Arrow column.

Words and n-grams are represented as 64-bit hashes, which avoids creating a Python object for each one.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

# Bit masks that select the lowest 0 to 8 bytes of a 64-bit integer.
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, in which every output bit depends on every input bit."""
    values = values.astype(np.uint64, copy=False) + _STEP
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_sorted_indices(sorted_hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_hashes``, or ``len(sorted_hashes)`` if it is not found."""
    mask = np.uint64(2 ** max(16, (16 * len(sorted_hashes)).bit_length()) - 1)
    prefilter = np.zeros(int(mask) + 1, bool)
    prefilter[(sorted_hashes & mask).view(np.int64)] = True
    candidates = np.flatnonzero(prefilter[(values & mask).view(np.int64)])
    positions = np.minimum(
        np.searchsorted(sorted_hashes, values[candidates]), len(sorted_hashes) - 1
    )
    indices = np.full(len(values), len(sorted_hashes))
    indices[candidates] = np.where(
        sorted_hashes[positions] == values[candidates], positions, len(sorted_hashes)
    )
    return indices


class TokenizedTexts:
    """A tokenized text column. A word is a maximal run of non-separator bytes; null texts have no words.

    Attributes:
        raw: All texts concatenated as UTF-8, each preceded by a newline. With ``lower``, A to Z are lowercased.
        bounds: Offset in ``raw`` of each text's leading newline, followed by the end offset of the last text.
        starts, ends: Byte offsets of each word in ``raw``.
        firsts: Number of words before each text, followed by the total word count.
        counts: Word count of each text.
        owners: Index of the text that contains each word.
    """

    def __init__(
        self,
        texts: pa.Array | Iterable[str],
        separators: bytes = WHITESPACE,
        lower: bool = False,
    ):
        column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        empty = pa.scalar(b"", pa.large_binary())
        newline = pa.scalar(b"\n", pa.large_binary())
        lines = pc.binary_join_element_wise(
            empty, column.cast(empty.type), newline, null_handling="replace"
        )
        self.bounds = counts_to_offsets(pc.binary_length(lines).to_numpy())
        raw = b"".join(
            [memoryview(lines.buffers()[2] or b"")[: self.bounds[-1]], b"\n" * 8]
        )
        self.raw = raw.lower() if lower else raw
        is_separator = self.marks(separators + b"\n")
        boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.firsts = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.firsts)
        self.owners = np.repeat(np.arange(len(column)), self.counts)

    def marks(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``raw`` that are in ``byte_values``."""
        return np.frombuffer(
            self.raw.translate(bytes(code in byte_values for code in range(256))), bool
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return self.hash_spans(self.starts, self.ends)

    @cached_property
    def heads(self) -> np.ndarray:
        """The first eight bytes of each word as a little-endian integer, zero-padded for shorter words."""
        return (
            self._eights[self.starts]
            & LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, 8)]
        )

    @property
    def _eights(self) -> np.ndarray:
        return np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=1)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each span of ``raw`` in full, in eight-byte blocks."""
        blocks = self._eights
        lengths = ends - starts
        hashes = mix_bits(
            (blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * _FIRST
        )
        long_spans = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_spans] - 1) // 8
        block_indices = concat_ranges(1, extra_blocks)
        offsets = np.repeat(starts[long_spans], extra_blocks) + 8 * block_indices
        values = (
            blocks[offsets]
            & LOW_BYTE_MASKS[
                np.minimum(np.repeat(ends[long_spans], extra_blocks) - offsets, 8)
            ]
        )
        hashes[long_spans] += np.add.reduceat(
            mix_bits(values + block_indices.view(np.uint64) * _SECOND),
            counts_to_offsets(extra_blocks)[:-1],
        )
        return hashes

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of every n-gram. N-grams never cross text boundaries."""
        count = max(len(self.starts) - n + 1, 0)
        hashes = self.hashes[:count].copy()
        for offset in range(1, n):
            hashes *= _FIRST
            hashes += self.hashes[offset : offset + count]
        start_indices = np.flatnonzero(self.owners[:count] == self.owners[n - 1 :])
        return start_indices, mix_bits(hashes[start_indices])

    def per_text(
        self, selection: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the selected words in each text, or sum their weights if given."""
        return np.bincount(self.owners[selection], weights, len(self.counts))

    def strings(self, selection: np.ndarray) -> pa.Array:
        """Return the selected words as an Arrow string array."""
        lengths = self.ends[selection] - self.starts[selection]
        return string_array(
            np.frombuffer(self.raw, np.uint8)[
                concat_ranges(self.starts[selection], lengths)
            ],
            lengths,
        )


def string_array(data: bytes | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split UTF-8 data into an Arrow array of strings with the given byte lengths."""
    offsets = counts_to_offsets(lengths).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(lengths), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Split values into lists of the given lengths. Hashes are reinterpreted as signed to match Spark's integers."""
    if isinstance(values, np.ndarray):
        values = pa.array(
            values.view(np.int64) if values.dtype == np.uint64 else values
        )
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)
