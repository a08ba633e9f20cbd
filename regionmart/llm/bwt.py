"""Per-shard Burrows-Wheeler transforms (BWTs), merged by iterative interleave refinement.

Suffixes are only sorted within a shard. The merge uses just the BWTs: it starts from an interleave
sorted by the first symbol and refines it until it is sorted to a given prefix depth. Rows keep
their relative order within a shard, so each refinement only merges sorted runs. Rows that remain
in the same block share a prefix of that depth.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from regionmart.llm.arrays import lengths_to_offsets

END = 0


class Shard(NamedTuple):
    """A shard's BWT (`transform`) and suffix array (`places`)."""

    transform: np.ndarray
    places: np.ndarray


def encode_symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each byte as its value plus one and terminate each string with an `END` sentinel.

    Every sentinel is treated as a distinct symbol when suffixes are compared.
    """
    return np.insert(data.astype(np.uint16) + 1, offsets[1:], END)


def transformed(symbols: np.ndarray) -> Shard:
    """Build the BWT and suffix array of a shard.

    Sorts suffixes by increasingly long prefixes, packing as many ranks as fit into each sort key.
    """
    size = len(symbols)
    sentinels = np.flatnonzero(symbols == END)
    position_bits = size.bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks = symbols.astype(np.uint64) + len(sentinels)
    ranks[sentinels] = np.arange(len(sentinels))
    max_rank, depth = len(sentinels) + 256, 1
    while True:
        rank_bits = max_rank.bit_length()
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            keys <<= rank_bits
            keys[: max(size - i * depth, 0)] |= ranks[i * depth :]
        keys <<= position_bits
        keys |= positions
        keys.sort()
        order = (keys & (1 << position_bits) - 1).view(np.int64)
        keys >>= position_bits
        ranks[order] = sorted_ranks = lengths_to_offsets(keys[1:] != keys[:-1]).view(
            np.uint64
        )
        max_rank = int(sorted_ranks[-1])
        depth = depth * ranks_per_key
        if max_rank == size - 1:
            return Shard(symbols[order - 1], order)


def interleave(bwts: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows sorted by their first `depth` symbols, and LCP bounds for adjacent rows.

    Row indices are global across shards. Each bound is the depth of the last refinement that left
    a row and the next in the same block. It equals `depth` if they share that many symbols, and is
    otherwise at least half the length of their longest common prefix (LCP).
    """
    offsets = lengths_to_offsets([len(bwt) for bwt in bwts])
    # A stable sort of a BWT gives each row's successor: its suffix without the first symbol.
    successors = np.concatenate(
        [np.argsort(bwt, kind="stable") + offset for bwt, offset in zip(bwts, offsets)]
    )
    first_symbols = np.concatenate(bwts)[successors].astype(np.int64)
    sentinels = np.flatnonzero(first_symbols == END)
    first_symbols += len(sentinels)
    first_symbols[sentinels] = np.arange(len(sentinels))

    lcp_bounds = np.zeros(len(first_symbols) - 1, np.int32)
    block_ids = np.empty_like(first_symbols)

    def refine(keys: np.ndarray, prefix_length: int) -> np.ndarray:
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        is_boundary = keys[1:] != keys[:-1]
        block_ids[order] = lengths_to_offsets(is_boundary)
        np.maximum(lcp_bounds, ~is_boundary * np.int32(prefix_length), out=lcp_bounds)
        return order

    # Prefix doubling: `jumps` maps each row to its suffix without the first `prefix_length` symbols.
    prefix_length, jumps, order = 1, successors, refine(first_symbols, 1)
    for bit in bin(depth)[3:]:
        keys = block_ids * len(block_ids) + block_ids[jumps]
        jumps, prefix_length = jumps[jumps], 2 * prefix_length
        if bit == "1":
            keys = keys * (len(sentinels) + 257) + first_symbols[jumps]
            jumps, prefix_length = successors[jumps], prefix_length + 1
        order = refine(keys, prefix_length)
    return order, lcp_bounds


def find_repeated_positions(shards: Sequence[np.ndarray], length: int) -> np.ndarray:
    """Return a mask of the positions, across all shards, that start a repeat of `length` symbols."""
    bwts, suffix_arrays = zip(*map(transformed, shards))
    offsets = lengths_to_offsets([len(shard) for shard in shards])
    order, lcp_bounds = interleave(bwts, length)
    in_interval = np.zeros(len(order), bool)
    in_interval[1:] = lcp_bounds == length
    in_interval[:-1] |= lcp_bounds == length

    is_repeated = np.zeros(len(order), bool)
    row_positions = np.concatenate(
        [sa + offset for sa, offset in zip(suffix_arrays, offsets)]
    )
    is_repeated[row_positions[order[in_interval]]] = True
    return is_repeated
