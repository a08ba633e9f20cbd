"""Near-duplicate embedding detection by exact dual-tree search over cover trees.

Identical vectors are deduplicated into one node. Each label's nodes are sorted so that similar
vectors tend to be adjacent, then split into size-bounded blocks with one cover tree each. Spark
prunes tree pairs using the covering radii of their roots and distributes the remaining pairs across
tasks, so a label of any size is spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sqrt,
    xxhash64,
    zip_with,
)

from regionmart.llm.arrays import lengths_to_offsets
from regionmart.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    chord_distance,
    find_close_node_pairs,
)
from regionmart.llm.frames import (
    Batches,
    shuffle_partitions,
    materialise,
    with_row_number,
)
from regionmart.llm.links import LINK_SUMMARY_SCHEMA, build_link_summary, with_classes
from regionmart.operators.joins import lookup_join

MAX_VECTORS_PER_TREE = 1536
MAX_VALUES_PER_TREE = 1 << 18

_SIGN_BITS = 8
_GROUP_KEYS = ["label", "dimensions"]
_VECTOR_KEYS = ["hash", "label", "embedding"]


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    max_tree_size: int = MAX_VECTORS_PER_TREE,
) -> DataFrame:
    """Link vectors with the same `label` whose cosine similarity is at least `threshold`.

    Returns one row per input row: `vec_id`, `n_links` (number of other rows directly linked),
    `component_id` (smallest id in the connected component) and `kept` (whether the row has that id).

    Similarity is computed in double precision. A vector is never linked if its label is null, or if
    it is null, empty, all zeros, or contains a null or non-finite value. Vectors of different
    lengths are not compared. Duplicate rows are linked, null ids sort last, extra columns are
    ignored, and empty input produces empty output.
    """
    nodes_df = materialise(_deduplicate_vectors(vectors_df))
    links_df = _traverse(
        _find_candidate_tree_pairs(nodes_df, threshold, max_tree_size),
        _summarise_links,
        threshold,
        LINK_SUMMARY_SCHEMA,
    )
    components_df = with_classes(nodes_df, links_df, tie="node")
    component_id = coalesce("class_id", "vec_id")
    return lookup_join(
        _with_hash_key(vectors_df), components_df, _VECTOR_KEYS, "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def find_similar_pairs(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    max_tree_size: int = MAX_VECTORS_PER_TREE,
) -> DataFrame:
    """Return the pairs `find_near_duplicate_vectors` links, as `vec_id`, `other_id` and `cosine`.

    Identical vectors are represented by their smallest id. A group of near-duplicates produces one
    row per pair.
    """
    nodes_df = materialise(_deduplicate_vectors(vectors_df))
    ids_df = nodes_df.select("node", "first_id")
    tree_pairs_df = _find_candidate_tree_pairs(nodes_df, threshold, max_tree_size)
    return (
        _traverse(
            tree_pairs_df,
            _find_close_pairs,
            threshold,
            "one bigint, other bigint, cosine double",
        )
        .join(ids_df.toDF("one", "a"), "one")
        .join(ids_df.toDF("other", "b"), "other")
        .select(
            least("a", "b").alias("vec_id"),
            greatest("a", "b").alias("other_id"),
            "cosine",
        )
    )


def _with_hash_key(vectors_df: DataFrame) -> DataFrame:
    """Add an embedding hash as the leading key, so sorts rarely compare vectors element-wise."""
    return vectors_df.withColumn("hash", xxhash64("embedding")).select(
        "vec_id", *_VECTOR_KEYS
    )


def _deduplicate_vectors(vectors_df: DataFrame) -> DataFrame:
    is_valid = (
        col("label").isNotNull()
        & forall("embedding", lambda value: F.abs(value) < float("inf"))
        & exists("embedding", lambda value: value != 0)
    )
    return (
        _with_hash_key(vectors_df)
        .where(is_valid)
        .groupBy(*_VECTOR_KEYS)
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumns(
            {"dimensions": size("embedding"), "node": monotonically_increasing_id()}
        )
    )


def _build_trees(
    nodes_df: DataFrame, threshold: float, max_tree_size: int
) -> DataFrame:
    """Return one row per block of each label: root centre, root radius and serialised tree."""
    num_partitions = shuffle_partitions(nodes_df.sparkSession)
    sign_bits = aggregate(
        F.slice("embedding", 1, _SIGN_BITS),
        lit(0),
        lambda acc, x: 2 * acc + (x > 0).cast("int"),
    )
    bucket = sign_bits * num_partitions + pmod(xxhash64("node"), num_partitions)
    block_size = least(
        lit(max_tree_size), ceil(MAX_VALUES_PER_TREE / col("dimensions"))
    )
    blocks_df = with_row_number(
        nodes_df, "position", _GROUP_KEYS, bucket, ["node"]
    ).withColumn("block", floor(col("position") / block_size))

    def build_tree(block: pa.Table) -> pa.Table:
        values = block["embedding"].combine_chunks().flatten().to_numpy()
        payload = np.column_stack(
            [block["node"].to_numpy(), block["copies"].to_numpy()]
        )
        tree = CoverTree.build(
            values.reshape(len(block), -1), payload, chord_distance(threshold) / 4
        )
        row = block.select([*_GROUP_KEYS, "block"]).slice(0, 1)
        fields = {
            "centre": tree.points[0],
            "radius": tree.radii[0, 0],
            "tree": tree.to_bytes(),
        }
        for name, value in fields.items():
            row = row.append_column(name, pa.array([value]))
        return row

    key_schema = blocks_df.select(*_GROUP_KEYS, "block").schema.toDDL()
    return (
        blocks_df.repartition(num_partitions, *_GROUP_KEYS, "block")
        .groupBy(*_GROUP_KEYS, "block")
        .applyInArrow(
            build_tree,
            f"{key_schema}, centre array<double>, radius double, tree binary",
        )
    )


def _find_candidate_tree_pairs(
    nodes_df: DataFrame, threshold: float, max_tree_size: int
) -> DataFrame:
    """Find tree pairs, including self-pairs, whose root bounds allow close points.

    Returns one row for each `tree` in each `pair`.
    """
    if not -1 <= threshold <= 1 - 1e-9:
        raise ValueError("The threshold must be at least -1 and below 1.")
    trees_df = materialise(_build_trees(nodes_df, threshold, max_tree_size))
    roots_df = trees_df.drop("tree")

    squared_diffs = zip_with("centre", "other_centre", lambda x, y: (x - y) ** 2)
    centre_distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return (
        roots_df.withColumn("other", explode(sequence(lit(0), "block")))
        .join(
            roots_df.toDF(*_GROUP_KEYS, "other", "other_centre", "other_radius"),
            [*_GROUP_KEYS, "other"],
        )
        .where(
            centre_distance - col("radius") - col("other_radius")
            <= float(chord_distance(threshold)) + DISTANCE_TOLERANCE
        )
        .select(*_GROUP_KEYS, array_distinct(array("block", "other")).alias("pair"))
        .withColumn("block", explode("pair"))
        .join(trees_df.select(*_GROUP_KEYS, "block", "tree"), [*_GROUP_KEYS, "block"])
    )


def _traverse(
    pairs_df: DataFrame,
    visitor: Callable[[CoverTree, CoverTree, float], Batches],
    threshold: float,
    schema: str,
) -> DataFrame:
    def load_and_visit(batches: Batches) -> Batches:
        trees = [
            CoverTree.from_bytes(blob.as_py())
            for batch in batches
            for blob in batch["tree"]
        ]
        yield from visitor(trees[0], trees[-1], threshold)

    partitioned_df = pairs_df.repartition(
        shuffle_partitions(pairs_df.sparkSession), *_GROUP_KEYS, "pair"
    )
    return partitioned_df.groupBy(*_GROUP_KEYS, "pair").applyInArrow(
        load_and_visit, schema
    )


def _find_close_pairs(left: CoverTree, right: CoverTree, threshold: float) -> Batches:
    for left_nodes, right_nodes, is_close in find_close_node_pairs(
        left, right, threshold
    ):
        (left_idx, rows), (right_idx, cols) = (
            left_nodes.members(),
            right_nodes.members(),
        )
        is_pair = is_close[rows][:, cols] & (
            (left_idx[:, None] < right_idx) | (left is not right)
        )
        cosines = (left.points[left_idx] @ right.points[right_idx].T)[is_pair]
        rows, cols = np.nonzero(is_pair)
        endpoints = left.payload[left_idx[rows], 0], right.payload[right_idx[cols], 0]
        yield pa.record_batch([*endpoints, cosines], ["one", "other", "cosine"])


def _summarise_links(left: CoverTree, right: CoverTree, threshold: float) -> Batches:
    """Compute link counts and connectivity from tree nodes, without enumerating point pairs."""
    is_self_join = left is right
    right_offset = 0 if is_self_join else len(left.points)
    node_ids, copy_counts = (
        left.payload if is_self_join else np.vstack([left.payload, right.payload])
    ).T
    link_counts = -copy_counts * is_self_join
    prefix_sums = lengths_to_offsets(copy_counts)
    edges = [np.empty((2, 0), np.int64)]
    for left_nodes, right_nodes, is_close in find_close_node_pairs(
        left, right, threshold
    ):
        right_nodes = right_nodes._make(bounds + right_offset for bounds in right_nodes)
        # A self-join already yields each pair in both directions.
        reverse_pairs = [] if is_self_join else [(right_nodes, left_nodes, is_close.T)]
        for src, dst, adjacency in [
            (left_nodes, right_nodes, is_close),
            *reverse_pairs,
        ]:
            point_idx, node_idx = src.members()
            link_counts[point_idx] += (
                adjacency @ (prefix_sums[dst.ends] - prefix_sums[dst.starts])
            )[node_idx]
            edges.append(np.stack([point_idx, src.starts[node_idx]]))
        rows, cols = np.nonzero(is_close)
        edges.append(np.stack([left_nodes.starts[rows], right_nodes.starts[cols]]))
    yield build_link_summary(node_ids, link_counts, *np.hstack(edges))
