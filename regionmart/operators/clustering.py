"""k-means clustering that is robust to initialisation.

A single k-means run can converge to a poor local optimum, and restarts on the full data are costly.
MLlib first summarises the data as a few dozen weighted centres. Restarts run on that fixed-size
summary, and the best result is then refined on the full data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    rint,
    sqrt,
    struct,
    when,
)

SUMMARY_CENTRES_PER_CLUSTER = 12
SUMMARY_STEPS = 3
NUM_RESTARTS = 200
ITERATIONS_PER_RESTART = 20

# Refinement stops once at most this fraction of the points would be reassigned.
CONVERGENCE_TOLERANCE = 0.005
MAX_ITERATIONS = 300

# Points are compared to this many decimals. Rounding error in the means masks finer differences.
DECIMALS = 9


def k_means(
    points: DataFrame, columns: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Add each point's `cluster` and its `distance` to that cluster's mean.

    `points` is read many times, so it should be materialised. Fewer than `k` clusters are returned
    only if there are fewer than `k` distinct points.
    """
    if points.isEmpty():
        return points.withColumns({"cluster": lit(0), "distance": lit(0.0)})

    scaled_cols = {
        f"_axis_{name}": rint(col(name) * 10.0**DECIMALS) for name in columns
    }
    points, columns = points.withColumns(scaled_cols), list(scaled_cols)
    initial_centres = _select_initial_centres(
        *_build_weighted_summary(points, columns, k, seed),
        k,
        np.random.default_rng(seed),
    )
    centres, means = _refine_centres(points, columns, initial_centres, k)
    squared_distance = get(array(*_squared_distances(columns, means)), "cluster")
    return (
        points.withColumn("cluster", _nearest_centre(columns, centres)["cluster"])
        .withColumn("distance", sqrt(squared_distance) / 10.0**DECIMALS)
        .drop(*scaled_cols)
    )


def _refine_centres(
    points: DataFrame, columns: Sequence[str], centres: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm to convergence and return the assignment centres and cluster means."""
    prev_centres = None
    for _ in range(MAX_ITERATIONS):
        means, reassigned_fraction, farthest = _run_lloyd_iteration(
            points, columns, centres, prev_centres
        )
        if reassigned_fraction <= CONVERGENCE_TOLERANCE:
            return prev_centres, centres
        if len(means) < k and farthest is not None:
            # Reseed an empty cluster with the point farthest from its centre.
            prev_centres = None
            centres = np.vstack([means, farthest])
        else:
            prev_centres = centres if len(means) == len(centres) else None
            centres = means
    raise RuntimeError(f"The clusters didn't settle in {MAX_ITERATIONS} passes.")


def _build_weighted_summary(
    points: DataFrame, columns: Sequence[str], k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    vectors = points.select(array_to_vector(array(*columns)).alias("features"))
    model = KMeans(
        k=k * SUMMARY_CENTRES_PER_CLUSTER, maxIter=SUMMARY_STEPS, seed=seed
    ).fit(vectors)
    centres = np.array(model.clusterCenters())
    weights = np.array(model.summary.clusterSizes[: len(centres)], dtype=float)
    return centres[weights > 0], weights[weights > 0]


def _select_initial_centres(
    summary: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the lowest-cost k-means++ centres for the weighted summary, sorted by coordinate sum."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((summary[:, None] - centres) ** 2).sum(axis=2)

    def fit_once() -> np.ndarray:
        centres, sampling_weights = summary[:0], weights
        while len(centres) < k and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    rng.choice(summary, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(ITERATIONS_PER_RESTART):
            assignments = squared_distances(centres).argmin(axis=1)
            member_weights = (assignments == np.unique(assignments)[:, None]) * weights
            means = member_weights @ summary / member_weights.sum(axis=1, keepdims=True)
            if np.array_equal(means, centres):
                break
            centres = means
        return centres

    candidates = (fit_once() for _ in range(NUM_RESTARTS))
    best_centres = min(
        candidates, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )
    return best_centres[np.argsort(best_centres.sum(axis=1))]


def _run_lloyd_iteration(
    points: DataFrame,
    columns: Sequence[str],
    centres: np.ndarray,
    prev_centres: np.ndarray | None,
) -> tuple[np.ndarray, float, np.ndarray | None]:
    """Return the cluster means, the fraction reassigned since `prev_centres` and the farthest point.

    The farthest point is measured from its own centre, skipping clusters of identical points. It is
    None if every cluster is skipped.
    """
    nearest = _nearest_centre(columns, centres)
    point = array(*columns)
    is_reassigned = lit(True)
    if prev_centres is not None:
        is_reassigned = (
            nearest["cluster"] != _nearest_centre(columns, prev_centres)["cluster"]
        )
    farthest_in_cluster = F.max(struct(nearest["gap"], point))
    clusters = sorted(
        points.groupBy(nearest["cluster"].alias("cluster"))
        .agg(
            count("*").alias("size"),
            count_if(is_reassigned).alias("moved"),
            array(*map(avg, columns)).alias("mean"),
            when(F.min(point) != F.max(point), farthest_in_cluster).alias("worst"),
        )
        .collect()
    )
    farthest = max(
        (cluster.worst for cluster in clusters if cluster.worst), default=None
    )
    return (
        np.array([cluster.mean for cluster in clusters]),
        sum(cluster.moved for cluster in clusters)
        / sum(cluster.size for cluster in clusters),
        np.array(farthest[1]) if farthest else None,
    )


def _squared_distances(columns: Sequence[str], centres: np.ndarray) -> list[Column]:
    def squared_distance(centre: np.ndarray) -> Column:
        deltas = (
            f"(`{name}` - {value!r}D)" for name, value in zip(columns, centre.tolist())
        )
        return expr(" + ".join(f"{delta} * {delta}" for delta in deltas))

    return [squared_distance(centre) for centre in centres]


def _nearest_centre(columns: Sequence[str], centres: np.ndarray) -> Column:
    candidates = (
        struct(squared_distance.alias("gap"), lit(cluster).alias("cluster"))
        for cluster, squared_distance in enumerate(_squared_distances(columns, centres))
    )
    return array_min(array(*candidates))
