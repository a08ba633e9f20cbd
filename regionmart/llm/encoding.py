"""Encode text to token ids using a `tokenizers` file, caching the ids of each distinct word."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from regionmart.llm.arrays import lengths_to_offsets, segment_sums
from regionmart.llm.texts import to_binary_array, is_ascii_letter, text_bytes

REMEMBERED_BYTES = 48 << 20
WORDS_PER_CALL = 100

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Covers every kind of word boundary, to check that per-word and whole-text encoding agree.
_PROBE_TEXT = "One,  two's: 34 été.\nNext line\n\n end! (x); y?"

# Lookup table of UTF-8 lead bytes that cannot start a whitespace character.
_STARTS_WORD = np.arange(256) > ord(" ")
_STARTS_WORD[[0xC2, 0xE1, 0xE2, 0xE3]] = False


class WordEncoder:
    """Caching encoder that matches whole-text tokenizer output, without adding special tokens.

    Most words in a corpus repeat, so cache lookups are several times faster than re-encoding. Falls
    back to encoding whole texts if the tokenizer's tokens span word boundaries.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

        words = (
            _split_words(*text_bytes(pa.array([_PROBE_TEXT])))[0]
            .cast(pa.string())
            .to_pylist()
        )
        self._by_word = list(
            chain.from_iterable(map(self._encode, words))
        ) == self._encode(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it."""
        data, text_offsets = text_bytes(texts)
        if self._by_word:
            words, offsets = _split_words(data, text_offsets)
        else:
            words = to_binary_array(data, text_offsets)
            offsets = np.arange(len(text_offsets))
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        token_counts = segment_sums(ids.value_lengths().to_numpy(), offsets)
        return ids.flatten().to_numpy(), lengths_to_offsets(token_counts)

    def _look_up(self, words: pa.Array) -> pa.Array:
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._words, self._ids = self._words.take(hits), self._ids.take(hits)
            word_indices = word_indices[hits]
            hits = np.arange(len(hits))
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        can_batch = _is_word_start(*text_bytes(words.take(misses))) & self._by_word
        batched, unbatched = (
            words.take(misses[mask]).cast(pa.string())
            for mask in (can_batch, ~can_batch)
        )
        misses = np.concatenate([misses[can_batch], misses[~can_batch]])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        self._words = pa.concat_arrays([self._words, words.take(misses)])
        unbatched_ids = pa.array(
            map(self._encode, unbatched.to_pylist()), _TOKEN_IDS_TYPE
        )
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_together(batched), unbatched_ids]
        )
        return self._ids.take(cache_indices)

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated batches, then split the ids by character offset.

        Each word must start at a word boundary so that it is safe to concatenate.
        """
        char_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        texts = words.to_pylist()
        ids = []
        id_offsets = [[0]]
        for start in range(0, len(texts), WORDS_PER_CALL):
            end = start + WORDS_PER_CALL
            encoded = self._tokenizer.encode(
                "".join(texts[start:end]), add_special_tokens=False
            )
            word_ends = char_offsets[start + 1 : end + 1] - char_offsets[start]
            id_offsets.append(
                len(ids)
                + np.searchsorted(
                    [token_start for token_start, _ in encoded.offsets], word_ends
                )
            )
            ids += encoded.ids
        return pa.ListArray.from_arrays(
            np.concatenate(id_offsets), pa.array(ids, pa.uint32())
        )


def _is_word_start(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the strings that start with a space followed by non-whitespace."""
    padded = np.append(data, np.zeros(2, np.uint8))
    starts = offsets[:-1]
    return (
        (np.diff(offsets) > 1)
        & (padded[starts] == ord(" "))
        & _STARTS_WORD[padded[starts + 1]]
    )


def _split_words(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each word's leading space, and between a letter and a comma or period."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = _STARTS_WORD[data[spaces + 1]]
    before_punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_boundary[before_punctuation + 1] = is_ascii_letter(data[before_punctuation])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)
