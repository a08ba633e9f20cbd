"""Connected components by iterative graph contraction.

Each iteration range-partitions the edge list into partitions of bounded size, so even the edges of
a high-degree node are spread across tasks. Each task contracts its local components. A node that
gets different roots in different tasks links those roots, which gives the next, smaller graph.
Roots are chosen by a hash that is reseeded every iteration, so the graph shrinks by a constant
fraction regardless of its ids, and a path of any length needs only O(log n) iterations.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, xxhash64

from regionmart.operators.joins import lookup_join
from regionmart.storage.scratch import checkpoint_to_parquet

EDGES_PER_TASK = 250_000


def connected_components(
    pairs: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `node` and `component` for every node connected to another by the bigint `pairs`.

    Edges are undirected, and self-loops and duplicates are allowed. Each component is identified
    by one of its node ids.
    """
    src_col, dst_col = pairs.columns
    edges = _distinct_edges(pairs, src_col, dst_col)
    levels: list[DataFrame] = []
    while edge_count := edges.count():
        tasks = math.ceil(2 * edge_count / edges_per_task)
        roots = checkpoint_to_parquet(_local_roots(edges, tasks, seed=len(levels)))
        if tasks == 1:
            levels.append(roots.withColumnRenamed("root", "component"))
            break
        min_roots = roots.groupBy("node").agg(F.min("root").alias("component"))
        levels.append(min_roots)
        edges = _distinct_edges(roots.join(min_roots, "node"), "root", "component")

    if not levels:
        return edges.toDF("node", "component")
    components = levels.pop()
    for level in reversed(levels):
        parent_components = components.toDF("component", "merged")
        components = lookup_join(
            level, parent_components, ["component"], "left"
        ).select("node", coalesce("merged", "component").alias("component"))
    return components


def _distinct_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    edges = pairs.where(col(src_col) != col(dst_col)).select(
        least(src_col, dst_col).alias("node"),
        greatest(src_col, dst_col).alias("neighbour"),
    )
    return checkpoint_to_parquet(edges.distinct())


def _local_roots(edges: DataFrame, tasks: int, seed: int) -> DataFrame:
    """Return each node's local root, with one row per partition that contains the node."""
    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    return (
        symmetric_edges.repartitionByRange(tasks, "node", "neighbour")
        .select(
            "*",
            xxhash64(lit(seed), "node").alias("node_rank"),
            xxhash64(lit(seed), "neighbour").alias("neighbour_rank"),
        )
        .mapInArrow(_make_edge_contractor(), "node bigint, root bigint")
    )


def _make_edge_contractor() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the `mapInArrow` function as a closure, so executors don't need this package."""

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_batches = list(batches)
        if not all_batches:
            return
        columns = [
            column.to_numpy() for column in pa.Table.from_batches(all_batches).columns
        ]
        nodes, first_idx, inverse_idx = np.unique(
            np.concatenate(columns[:2]), return_index=True, return_inverse=True
        )
        rank_order = np.argsort(np.concatenate(columns[2:])[first_idx], kind="stable")
        left, right = np.split(np.argsort(rank_order)[inverse_idx], 2)

        parent = np.arange(len(nodes))
        while left.size:
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            roots_differ = parent[left] != parent[right]
            left = parent[left][roots_differ]
            right = parent[right][roots_differ]

        ranked_nodes = nodes[rank_order]
        yield pa.record_batch(
            [ranked_nodes, ranked_nodes[parent]], names=["node", "root"]
        )

    return contract_edges
