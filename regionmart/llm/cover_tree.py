"""Cover trees over unit vectors, with a dual-tree traversal to find all close pairs.

The covering radius halves at each level, and the centres of sibling nodes are separated by more
than that radius. A centre remains a centre at all lower levels. Points are ordered so that each
node is a contiguous range starting with its centre.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from regionmart.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_offsets,
)

# Pad bounds by more than any rounding error, so a match depends only on the pair's own cosine.
DISTANCE_TOLERANCE = 1e-6


def chord_distance(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors.

    Unlike cosine distance, this is a true metric.
    """
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise vectors in double precision, rescaling first to avoid overflow when squaring."""
    scaled = vectors.astype(float) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class CoverTree(NamedTuple):
    """Array-backed cover tree.

    `radii[level, i]` is the covering radius of the node centred on point `i`, or NaN if that point
    is not a centre at that level.
    """

    points: np.ndarray
    vectors: np.ndarray
    payload: np.ndarray
    radii: np.ndarray

    @staticmethod
    def build(vectors: np.ndarray, payload: np.ndarray, finest: float) -> CoverTree:
        """Build a tree by halving the radius from 2 down to `finest`, then add a leaf per point."""
        points = normalise_vectors(vectors)
        num_points = len(vectors)
        num_levels = 1 + max(0, math.ceil(math.log2(2 / finest)))
        radii = np.full((num_levels + 1, num_points), np.nan)
        offsets = np.array([0, num_points])
        distances = chord_distance(points @ points[0])
        distances[0] = 0
        for level in range(num_levels):
            radius = 2 / 2**level + DISTANCE_TOLERANCE
            centres = np.repeat(offsets[:-1], np.diff(offsets))
            for node in np.flatnonzero(
                np.maximum.reduceat(distances, offsets[:-1]) > radius
            ):
                members = slice(offsets[node], offsets[node + 1])
                centres[members] += _build_greedy_cover(
                    points[members], distances[members], radius
                )
            order = np.lexsort((centres != np.arange(num_points), centres))
            points = points[order]
            vectors = vectors[order]
            payload = payload[order]
            distances = distances[order]
            offsets = run_offsets(centres[order])
            radii[level, offsets[:-1]] = np.maximum.reduceat(distances, offsets[:-1])
        radii[-1] = 0
        return CoverTree(points, vectors, payload, radii)

    def to_bytes(self) -> bytes:
        """Serialise the tree with the raw vectors, which are usually half the size of `points`."""
        stream = io.BytesIO()
        for array in self[1:]:
            np.save(stream, array)
        return stream.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> CoverTree:
        stream = io.BytesIO(data)
        vectors, payload, radii = (np.load(stream) for _ in range(3))
        return CoverTree(normalise_vectors(vectors), vectors, payload, radii)

    def children(self, level: int, parents: Nodes) -> tuple[Nodes, np.ndarray]:
        """Return the children of `parents` at `level`, and each child's parent index."""
        offsets = np.append(
            np.flatnonzero(~np.isnan(self.radii[level])), len(self.points)
        )
        starts, ends = (np.searchsorted(offsets, bounds) for bounds in parents)
        indices = ranges(starts, ends - starts)
        return Nodes(offsets[indices], offsets[indices + 1]), parent_indices(
            lengths_to_offsets(ends - starts)
        )


class Nodes(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray

    def take(self, selection: np.ndarray) -> Nodes:
        return Nodes(self.starts[selection], self.ends[selection])

    def members(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all points in these nodes, and each point's node index."""
        sizes = self.ends - self.starts
        return ranges(self.starts, sizes), parent_indices(lengths_to_offsets(sizes))


def find_close_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[Nodes, Nodes, np.ndarray]]:
    """Yield nodes from both trees, with a mask of the node pairs that match.

    A node pair matches if all its point pairs have a cosine similarity of at least `threshold`.
    Each close point pair belongs to exactly one matching node pair. Node pairs are pruned if their
    covering balls are too far apart, accepted in full if close enough, and expanded otherwise.
    """
    max_distance = chord_distance(threshold)
    left_nodes, right_nodes = (
        Nodes(np.array([0]), np.array([len(tree.points)])) for tree in (left, right)
    )
    is_candidate = np.ones((1, 1), bool)
    for level in range(len(left.radii)):
        (left_nodes, rows), (right_nodes, cols) = left.children(
            level, left_nodes
        ), right.children(level, right_nodes)
        is_candidate = is_candidate[:, cols][rows]
        cosines = left.points[left_nodes.starts] @ right.points[right_nodes.starts].T
        if level == len(left.radii) - 1:
            is_close = is_candidate & (cosines >= threshold)
        else:
            radii = (
                left.radii[level, left_nodes.starts],
                right.radii[level, right_nodes.starts],
            )
            radius_sums = np.add.outer(*radii) + DISTANCE_TOLERANCE
            excess_distance = chord_distance(cosines) - max_distance
            is_close = is_candidate & (excess_distance <= -radius_sums)
            is_candidate &= ~is_close & (excess_distance <= radius_sums)

        rows = is_close.any(axis=1)
        cols = is_close.any(axis=0)
        if rows.any():
            yield left_nodes.take(rows), right_nodes.take(cols), is_close[rows][:, cols]
        rows = is_candidate.any(axis=1)
        cols = is_candidate.any(axis=0)
        left_nodes = left_nodes.take(rows)
        right_nodes = right_nodes.take(cols)
        is_candidate = is_candidate[rows][:, cols]


def _build_greedy_cover(
    points: np.ndarray, distances: np.ndarray, radius: float
) -> np.ndarray:
    """Add centres farthest-first until every point is within `radius` of one.

    Returns the index of each point's nearest centre. `distances` must initially hold the distances
    to the first point, and is updated in place.
    """
    centres = np.zeros(len(points), np.int64)
    while distances[farthest := distances.argmax()] > radius:
        new_distances = chord_distance(points @ points[farthest])
        new_distances[farthest] = 0
        centres[new_distances < distances] = farthest
        np.minimum(distances, new_distances, out=distances)
    return centres
