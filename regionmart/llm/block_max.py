"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index.

Examples are partitioned into blocks, and the index stores each term's maximum weight per block.
This gives an upper bound on the cosine similarity between a query and any example in a block. Each
query scores blocks in descending bound order and stops once the bound is below its k-th best score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from regionmart.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    iter_chunk_bounds,
    ranges,
)

BLOCK_SIZE = 64

# A neighbour's rank is packed into one integer: the cosine, quantised to this unit, in the high
# bits and the inverted example index, which breaks ties, in the low bits.
_COSINE_UNIT = 2.0**-38
_INDEX_BITS = 24
_MAX_INDEX = (1 << _INDEX_BITS) - 1
_CELLS_PER_BATCH = 1 << 20


class SparseVectors(NamedTuple):
    """CSR layout: vector `i` has the terms and positive weights in `offsets[i]:offsets[i + 1]`."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    def __init__(
        self,
        offsets: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        vocab_size: int,
    ):
        """Build the index from `SparseVectors` fields. Term ids must be below `vocab_size`."""
        num_examples = len(offsets) - 1
        example_ids = parent_indices(offsets)
        self._blocks = max(1, -(-num_examples // BLOCK_SIZE))

        # Cluster examples by their highest-weighted term to keep the block bounds tight.
        top_term = np.zeros(num_examples, np.int64)
        top_weight = np.zeros(num_examples)
        np.maximum.at(top_weight, example_ids, weights)
        np.maximum.at(
            top_term, example_ids, terms * (weights == top_weight[example_ids])
        )
        sorted_ids = np.lexsort((top_weight, top_term))
        positions = np.argsort(sorted_ids)[example_ids]
        padded_ids = np.pad(sorted_ids, (0, self._blocks * BLOCK_SIZE - num_examples))
        self._tie_ranks = (_MAX_INDEX - padded_ids).reshape(-1, BLOCK_SIZE)

        posting_keys = terms.astype(np.int64) * self._blocks + positions // BLOCK_SIZE
        order = np.argsort(posting_keys, kind="stable")
        self._starts = lengths_to_offsets(
            np.bincount(posting_keys, minlength=vocab_size * self._blocks)
        )
        self._seats = (positions % BLOCK_SIZE)[order]
        self._weights = weights[order]
        self._maxima = np.zeros((vocab_size, self._blocks))
        np.maximum.at(self._maxima.ravel(), posting_keys, weights)

    def nearest(self, queries: SparseVectors, k: int) -> SparseVectors:
        """Return the indices and cosine similarities of up to `k` nearest examples per query.

        Only examples that share a term with the query are returned. Results are ordered by
        descending similarity, with ties broken by lowest index.
        """
        ranks = np.zeros((len(queries.offsets) - 1, k), np.int64)
        non_empty = np.flatnonzero(np.diff(queries.offsets))
        offsets = np.unique(queries.offsets)
        for start, end in iter_chunk_bounds(
            offsets, _CELLS_PER_BATCH // max(BLOCK_SIZE, self._blocks)
        ):
            entries = slice(offsets[start], offsets[end])
            batch_offsets = offsets[start : end + 1] - offsets[start]
            batch = SparseVectors(
                batch_offsets, queries.terms[entries], queries.weights[entries]
            )
            ranks[non_empty[start:end]] = self._best_ranks(batch, k)[:, ::-1]
        match_ranks = ranks[ranks > 0]
        return SparseVectors(
            lengths_to_offsets((ranks > 0).sum(axis=1)),
            _MAX_INDEX - (match_ranks & _MAX_INDEX),
            (match_ranks >> _INDEX_BITS) * _COSINE_UNIT,
        )

    def _best_ranks(self, queries: SparseVectors, k: int) -> np.ndarray:
        term_bounds = self._maxima[queries.terms] * queries.weights[:, None]
        block_bounds = np.add.reduceat(term_bounds, queries.offsets[:-1])
        top_k = np.zeros((len(block_bounds), k), np.int64)
        active = np.arange(len(block_bounds))
        for next_blocks in np.argsort(-block_bounds, axis=1).T:
            upper_bounds = block_bounds[active, next_blocks[active]]
            thresholds = (top_k[active, 0] >> _INDEX_BITS) * _COSINE_UNIT
            active = active[
                (upper_bounds > 0) & (upper_bounds + _COSINE_UNIT >= thresholds)
            ]
            if not active.size:
                break
            ranks = self._ranks(queries, active, next_blocks[active])
            top_k[active] = np.sort(np.hstack([top_k[active], ranks]))[:, -k:]
        return top_k

    def _ranks(
        self, queries: SparseVectors, query_ids: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Return the packed rank of every example in each selected query's block.

        Examples that share no term with the query get rank 0.
        """
        term_counts = np.diff(queries.offsets)[query_ids]
        entries = ranges(queries.offsets[query_ids], term_counts)
        rows = np.repeat(np.arange(len(query_ids)), term_counts)
        posting_keys = (
            queries.terms[entries].astype(np.int64) * self._blocks + blocks[rows]
        )
        lengths = self._starts[posting_keys + 1] - self._starts[posting_keys]
        postings = ranges(self._starts[posting_keys], lengths)
        cosines = np.bincount(
            np.repeat(rows * BLOCK_SIZE, lengths) + self._seats[postings],
            np.repeat(queries.weights[entries], lengths) * self._weights[postings],
            len(query_ids) * BLOCK_SIZE,
        ).reshape(-1, BLOCK_SIZE)
        quantised = np.rint(cosines / _COSINE_UNIT).astype(np.int64)
        return np.where(
            cosines > 0, quantised << _INDEX_BITS | self._tie_ranks[blocks], 0
        )
