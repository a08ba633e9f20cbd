"""NumPy helpers for ragged arrays, stored as a flat values array plus segment offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal on all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def iter_chunk_bounds(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield `(start, end)` segment ranges containing at most `max_size` elements each.

    A segment longer than `max_size` gets its own chunk.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def find(sorted_array: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `values` found in `sorted_array`, and their positions in it."""
    positions = np.searchsorted(sorted_array, values)
    in_bounds = np.flatnonzero(positions < len(sorted_array))
    matches = in_bounds[sorted_array[positions[in_bounds]] == values[in_bounds]]
    return matches, positions[matches]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component.

    `left` and `right` hold the endpoints of the edges.
    """
    roots = np.arange(num_nodes)
    while left.size:
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


class HashSet:
    """Sorted set of 64-bit hashes, with a top-bits prefilter that rejects most non-members."""

    BITS = 20

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._occupied = np.zeros(1 << self.BITS, bool)
        self._occupied[self._slots(self.hashes)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.BITS)).view(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `hashes` in the set, and their positions in `self.hashes`."""
        candidates = np.flatnonzero(self._occupied[self._slots(hashes)])
        matches, positions = find(self.hashes, hashes[candidates])
        return candidates[matches], positions
