"""Encode texts as token ids with the ``tokenizers`` library."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from docferry.llm.words import WHITESPACE, TokenizedTexts, list_array, string_array

# Size limit of each worker's token id cache. There is no eviction, as the first words seen are mostly the common ones.
_MEMORY_BYTES = 32 * 2**20

_WORDS_PER_CALL = 512

_PROBE_TEXTS = [
    "It's  a\ttest,\r\nTEST. é ́x ΟΔΟΣ. 12.5?! a.b don't,'s a≠b",
    " …, x…. c-d \n",
    "",
]


class Encoder:
    """Encodes texts without truncating them or adding special tokens.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes each word independently of its context.
    If the probe texts confirm this, ``by_word`` is set: each distinct word is tokenized once and its ids are cached,
    which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._ends_word = np.array(
            [bool(suffix and token and token.endswith(suffix)) for token in tokens]
        )
        # Special tokens must reach the tokenizer intact, so never split on their characters.
        reserved_chars = set(
            "".join(
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._marks = "".join(set(string.punctuation) - reserved_chars).encode()
        can_split = self._ends_word.any() and not any(map(str.isspace, reserved_chars))
        self.by_word = bool(
            can_split
            and self._by_word(pa.array(_PROBE_TEXTS)).equals(
                self._one_by_one(_PROBE_TEXTS)
            )
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text, treating nulls as empty strings."""
        return (
            self._by_word(texts)
            if self.by_word
            else self._one_by_one(texts.fill_null("").to_pylist())
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )

    def _one_by_one(self, texts: list[str]) -> pa.ListArray:
        return pa.array([self._ids(text) for text in texts], pa.list_(pa.int32()))

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        pretokens, text_offsets = self._pieces(TokenizedTexts(texts))
        dict_encoded = pretokens.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _pieces(self, words: TokenizedTexts) -> tuple[pa.Array, np.ndarray]:
        """Split words where punctuation follows a letter. Return the pre-tokens and each text's offset into them."""
        split_points = (
            np.flatnonzero(
                words.marks(string.ascii_letters.encode())[:-1]
                & words.marks(self._marks)[1:]
            )
            + 1
        )
        starts, ends = (
            np.sort(np.concatenate([bounds, split_points]), kind="stable")
            for bounds in (words.starts, words.ends)
        )
        pretokens = string_array(words.raw.translate(None, WHITESPACE), ends - starts)
        return pretokens, np.searchsorted(starts, words.bounds)

    def _recall(self, pretokens: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct pre-tokens, calling the tokenizer on cache misses."""
        input_indices = pc.index_in(self._known, value_set=pretokens)
        cache_hits = input_indices.drop_null().to_numpy()
        is_miss = np.ones(len(pretokens), bool)
        is_miss[cache_hits] = False
        is_alpha = pc.utf8_is_alpha(pretokens).to_numpy(zero_copy_only=False)
        alpha_misses = np.flatnonzero(is_miss & is_alpha)
        other_misses = np.flatnonzero(is_miss & ~is_alpha)

        batches = np.array_split(alpha_misses, len(alpha_misses) // _WORDS_PER_CALL + 1)
        new_ids = [
            self._in_one_call(pretokens.take(batch).to_pylist()) for batch in batches
        ]
        new_ids.append(self._one_by_one(pretokens.take(other_misses).to_pylist()))
        ids = pa.concat_arrays(
            [self._known_ids.filter(input_indices.is_valid()), *new_ids]
        )
        if self._known.nbytes + self._known_ids.nbytes < _MEMORY_BYTES:
            self._known = pa.concat_arrays(
                [
                    self._known,
                    pretokens.take(alpha_misses),
                    pretokens.take(other_misses),
                ]
            )
            self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
            pa.default_memory_pool().release_unused()
        order = np.empty(len(pretokens), np.int64)
        order[np.concatenate([cache_hits, alpha_misses, other_misses])] = np.arange(
            len(pretokens)
        )
        return ids.take(order)

    def _in_one_call(self, words: list[str]) -> pa.ListArray:
        """Encode alphabetic words as a single text and split the ids at end-of-word tokens.

        Fall back to encoding each word separately if any word produces multiple end-of-word tokens.
        """
        ids = self._ids(" ".join(words))
        word_ends = np.flatnonzero(self._ends_word[ids])
        return (
            list_array(ids, np.diff(word_ends, prepend=-1))
            if len(word_ends) == len(words)
            else self._one_by_one(words)
        )
