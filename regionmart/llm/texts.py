"""Vectorised byte, word and shingle operations on text batches, using NumPy over Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from regionmart.llm.arrays import (
    lengths_to_offsets,
    iter_chunk_bounds,
    ranges,
    mix_bits,
)

# Sized so that arrays using eight bytes per byte of text still fit in the CPU cache.
CACHED_BYTES = 1 << 18

_HASH_BASE = 0x9E3779B97F4A7C15


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield batches with at most `max_bytes` of text. An oversized row gets its own batch."""
    for batch in batches:
        for first, last in iter_chunk_bounds(text_bytes(batch[column])[1], max_bytes):
            yield batch.slice(first, last - first)


class PolynomialHasher:
    """Compute polynomial hashes of arbitrary slices of a byte array in a single pass."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def _prefix_sums(self, data: np.ndarray) -> np.ndarray:
        if len(data) > len(self._powers):
            size = max(len(data), CACHED_BYTES)
            self._powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
            self._inverses = np.cumprod(
                np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
            )
        sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(data, self._powers[: len(data)], out=sums[1:])
        return np.cumsum(sums, out=sums)

    def windows(self, data: np.ndarray, length: int) -> np.ndarray:
        """Return the rolling hash of each `length`-byte window. The high bits are best mixed."""
        sums = self._prefix_sums(data)
        hashes = sums[length:] - sums[:-length]
        hashes *= self._inverses[: len(hashes)]
        return hashes

    def stretches(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Hash sorted, non-overlapping slices of `data`, once for each row of `ends`."""
        hashes = np.empty(ends.shape, np.uint64)
        offsets = np.append(starts, len(data))
        for first, last in iter_chunk_bounds(offsets, CACHED_BYTES):
            sums = self._prefix_sums(data[offsets[first] : offsets[last]])
            begin = starts[first:last] - offsets[first]
            end = ends[..., first:last] - offsets[first]
            raw_hashes = (
                (sums[end] - sums[begin])
                * self._inverses[begin]
                * np.uint64(_HASH_BASE)
            )
            hashes[..., first:last] = mix_bits(
                raw_hashes + (end - begin).view(np.uint64)
            )
        return hashes


class Words:
    """The lower-cased words in a batch of texts. The words of text `i` start at `offsets[i]`.

    Texts are split on ASCII whitespace and, unless `keep_punctuation` is set, on punctuation.
    """

    def __init__(
        self, texts: pa.Array, hasher: PolynomialHasher, keep_punctuation: bool = False
    ):
        self._hasher = hasher
        self._data, text_offsets = text_bytes(pc.utf8_lower(texts))
        is_word_byte = (
            ~is_space(self._data) if keep_punctuation else _is_alphanumeric(self._data)
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        self._starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self._ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self._starts, text_offsets)

    def hashes(self) -> np.ndarray:
        return self._hasher.stretches(self._data, self._starts, self._ends)

    def hashes_and_stems(self, stem_bytes: int) -> np.ndarray:
        """Return two rows: the hash of each word and the hash of its first `stem_bytes` bytes.

        Stem hashes are bit-inverted to keep them distinct from word hashes.
        """
        ends = np.stack([self._ends, np.minimum(self._ends, self._starts + stem_bytes)])
        hashes = self._hasher.stretches(self._data, self._starts, ends)
        hashes[1] = ~hashes[1]
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `size`-word shingles and each text's offset into them.

        A text with fewer words produces one shingle, and a text with no words produces none.
        """
        word_counts = np.diff(self.offsets)
        starts = self.offsets[:-1] + np.arange(len(word_counts)) * size
        padded = np.zeros(self.offsets[-1] + (len(word_counts) + 1) * size, np.uint64)
        padded[ranges(starts, word_counts)] = self.hashes()
        hashes = np.zeros(len(padded) - size, np.uint64)
        for step in range(size):
            hashes *= np.uint64(_HASH_BASE)
            hashes += padded[step : step - size]
        shingle_counts = np.maximum(word_counts - size + 1, np.minimum(word_counts, 1))
        return mix_bits(hashes[ranges(starts, shingle_counts)]), lengths_to_offsets(
            shingle_counts
        )


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data - ord("\t") < 5)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - ord("a") < 26


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Flag bytes of ASCII letters, digits and non-ASCII characters outside punctuation ranges."""
    mask = is_ascii_letter(data) | (data - ord("0") < 10) | (data >= 0x80)
    # Exclude U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F.
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero((data[:-1] - 0xE2 < 2) & (data[1:] == 0x80))
    mask[two_byte_starts[:, None] + np.arange(2)] = False
    mask[three_byte_starts[:, None] + np.arange(3)] = False
    return mask
