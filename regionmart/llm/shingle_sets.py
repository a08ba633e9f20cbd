"""MinHash sketches and exact pairwise intersection sizes for sets of shingle hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from regionmart.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    iter_chunk_bounds,
    ranges,
    mix_bits,
)

_BIN_BITS = 7
SKETCH_TOKENS = 1 << _BIN_BITS

_EMPTY_BIN = np.iinfo(np.uint64).max
_COMPARED_BITS = 4
# Items in more sets than this are counted by matrix multiplication; the rest by enumerating pairs.
_FREQUENT_ITEM_THRESHOLD = 32
_COLUMNS_PER_BATCH = 2048
_PAIRS_PER_BATCH = 1 << 20


class ShingleSets(NamedTuple):
    """A ragged array of sets, where set `i` is `items[offsets[i] : offsets[i + 1]]`."""

    items: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> ShingleSets:
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return ShingleSets(self.items[ranges(starts, sizes)], lengths_to_offsets(sizes))

    def where(self, mask: np.ndarray) -> ShingleSets:
        return ShingleSets(self.items[mask], lengths_to_offsets(mask)[self.offsets])

    def distinct(self) -> ShingleSets:
        items = np.concatenate(
            list(map(np.sort, np.split(self.items, self.offsets[1:-1])))
        )
        is_first = np.ones(len(items) + 1, bool)
        is_first[1:-1] = items[1:] != items[:-1]
        is_first[self.offsets] = True
        return ShingleSets(items, self.offsets).where(is_first[:-1])


def compute_minhash_sketches(sets: ShingleSets) -> np.ndarray:
    """Compute one MinHash sketch row per set.

    Two sketches match in a given bin with probability equal to the sets' Jaccard similarity.
    Items are hashed into bins in rounds until no bin is empty (fast similarity sketching), so a
    large set is hashed once rather than once per bin.
    """
    min_hashes = np.full((len(sets.offsets) - 1, SKETCH_TOKENS), _EMPTY_BIN)
    pending = np.flatnonzero(np.diff(sets.offsets))
    next_round = 0
    while pending.size:
        rounds = np.arange(next_round, max(1, 2 * next_round), dtype=np.uint64)
        items, offsets = sets.take(pending)
        hashes = (items | 1) * (mix_bits(rounds + 1) | 1)[:, None]
        bins = (hashes >> (64 - _BIN_BITS)).view(np.int64)
        bins += np.repeat(pending * SKETCH_TOKENS, np.diff(offsets))

        empty_bin_hits = np.flatnonzero((min_hashes == _EMPTY_BIN).take(bins))
        ranks = (
            rounds[empty_bin_hits // len(items)] << 48
            | hashes.take(empty_bin_hits) << _BIN_BITS >> 16
        )
        np.minimum.at(min_hashes.ravel(), bins.take(empty_bin_hits), ranks)
        pending = pending[min_hashes[pending].max(axis=1) == _EMPTY_BIN]
        next_round = next_round + len(rounds)
    return min_hashes.astype(np.uint32)


def pack_bit_planes(sketches: np.ndarray) -> np.ndarray:
    """Pack the low bits of the sketch values into bit planes indexed by (bit, word, sketch)."""
    planes = [np.packbits(sketches >> bit & 1, axis=1) for bit in range(_COMPARED_BITS)]
    return np.stack(planes).view(np.uint64).transpose(0, 2, 1)


def count_agreements(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count matching bins for each pair of sketches packed by `pack_bit_planes`.

    Only the low bits are compared, so this is an upper bound on the count for the full sketches.
    """
    mismatches = left[0, :, :, None] ^ right[0, :, None, :]
    for left_plane, right_plane in zip(left[1:], right[1:]):
        mismatches |= left_plane[:, :, None] ^ right_plane[:, None, :]
    return SKETCH_TOKENS - np.bitwise_count(mismatches).sum(axis=0, dtype=np.int16)


def count_overlaps(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Return the intersection size for each pair of left and right sets."""
    shape = len(left.offsets) - 1, len(right.offsets) - 1
    sort_order = np.argsort(right.items)
    right_items = right.items[sort_order]
    right_ids = parent_indices(right.offsets)[sort_order]
    left_ids = parent_indices(left.offsets)
    starts = np.searchsorted(right_items, left.items)
    match_counts = np.searchsorted(right_items, left.items, "right") - starts
    overlaps = np.zeros(shape)

    rare_counts = np.where(match_counts > _FREQUENT_ITEM_THRESHOLD, 0, match_counts)
    for first, last in iter_chunk_bounds(
        lengths_to_offsets(rare_counts), _PAIRS_PER_BATCH
    ):
        row_offsets = np.repeat(
            left_ids[first:last] * shape[1], rare_counts[first:last]
        )
        columns = right_ids[ranges(starts[first:last], rare_counts[first:last])]
        overlaps += np.bincount(row_offsets + columns, minlength=overlaps.size).reshape(
            shape
        )

    frequent = np.flatnonzero(match_counts > _FREQUENT_ITEM_THRESHOLD)
    _, unique_indices, columns = np.unique(
        starts[frequent], return_index=True, return_inverse=True
    )
    for first in range(0, len(unique_indices), _COLUMNS_PER_BATCH):
        batch = frequent[unique_indices[first : first + _COLUMNS_PER_BATCH]]
        left_matrix, right_matrix = (
            np.zeros((n_sets, len(batch)), np.float32) for n_sets in shape
        )
        in_batch = (first <= columns) & (columns < first + len(batch))
        left_matrix[left_ids[frequent[in_batch]], columns[in_batch] - first] = 1
        right_matrix[
            right_ids[ranges(starts[batch], match_counts[batch])],
            parent_indices(lengths_to_offsets(match_counts[batch])),
        ] = 1
        overlaps += left_matrix @ right_matrix.T
    return overlaps
