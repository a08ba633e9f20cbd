"""Compute connected components from per-task link summaries, without building the full edge list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from regionmart.llm.arrays import find_component_roots
from regionmart.llm.frames import materialise
from regionmart.operators.components import connected_components
from regionmart.operators.joins import lookup_join

LINK_SUMMARY_SCHEMA = "node bigint, root bigint, links bigint"


def build_link_summary(
    nodes: np.ndarray, link_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Return each linked node's component root and link count, given edges as indices into `nodes`."""
    roots = find_component_roots(len(nodes), left, right)
    has_links = link_counts > 0
    columns = [
        nodes[has_links],
        nodes[roots[has_links]],
        link_counts[has_links].astype(np.int64),
    ]
    return pa.record_batch(columns, ["node", "root", "links"])


def with_classes(nodes: DataFrame, link_summary: DataFrame, tie: str) -> DataFrame:
    """Add `n_links` and `class_id`, the smallest `first_id` in each node's connected component.

    A node represents `copies` duplicates, which also count as linked to each other. `leads` marks
    the class representative: the node with that smallest id, with ties broken by the `tie` column.
    """
    link_summary = materialise(link_summary)
    link_counts = link_summary.groupBy("node").agg(F.sum("links").alias("links"))
    rank = struct(isnull("first_id"), "first_id", col(tie).alias("tie")).alias("rank")
    members = connected_components(link_summary.select("node", "root")).join(
        nodes.select("node", rank), "node"
    )
    representatives = members.groupBy("component").agg(F.min("rank").alias("leader"))
    classes = lookup_join(members, representatives, ["component"]).select(
        "node", "rank", "leader"
    )
    return nodes.join(link_counts.join(classes, "node"), "node", "left").select(
        *nodes.columns,
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("leader.first_id", "first_id").alias("class_id"),
        col("rank").eqNullSafe(col("leader")).alias("leads"),
    )
