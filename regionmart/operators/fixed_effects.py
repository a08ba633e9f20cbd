"""Least squares with period and stratum fixed effects, for any number of strata.

Stratum effects are eliminated in closed form, leaving a linear system with one equation per period
whose entries are sums over strata. Executors compute those sums; only the system itself, whose
size depends on the number of periods rather than rows, is collected and solved on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, size, struct

_SYSTEM_SCHEMA = "period int, other int, overlap double, excess double"


def estimate_period_effects(
    df: DataFrame,
    period_col: str,
    stratum_cols: Sequence[str],
    value: Column,
    sparse: bool = False,
) -> DataFrame:
    """Return the row `count` and the `effect` of each integer period, relative to the earliest.

    The effect is null for periods not connected to the base period through shared strata.

    With sparse strata, that could be nearly all periods. Setting `sparse` excludes single-period
    strata and uses the earliest period of the largest connected component as the base. Ties go to
    the component with the most rows, then to the latest.
    """
    strata = (
        df.groupBy(*stratum_cols, col(period_col).alias("period"))
        .agg(count("*").cast("double").alias("size"), F.sum(value).alias("total"))
        .groupBy(*stratum_cols)
        .agg(collect_list(struct("period", "size", "total")).alias("cells"))
    )
    system = (
        strata.where(size("cells") > int(sparse))
        .select("cells")
        .mapInArrow(_make_system_builder(), _SYSTEM_SCHEMA)
        .groupBy("period", "other")
        .sum("overlap", "excess")
        .toArrow()
    )
    periods, counts, effects = _solve_effects(
        *(column.to_numpy() for column in system.columns), sparse
    )
    estimates = pa.table(
        {
            period_col: pa.array(periods, pa.int32()),
            "count": pa.array(np.rint(counts).astype(np.int64)),
            "effect": pa.array(effects, from_pandas=True),
        }
    )
    return df.sparkSession.createDataFrame(estimates)


def _make_system_builder() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the `mapInArrow` function as a closure, so executors don't need this package."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch["cells"].flatten()
            stratum_idx = np.repeat(
                np.arange(len(batch)), batch["cells"].value_lengths()
            )
            periods, period_idx = np.unique(cells.field("period"), return_inverse=True)
            sizes, totals = np.zeros((2, len(batch), len(periods)))
            sizes[stratum_idx, period_idx], totals[stratum_idx, period_idx] = (
                cells.field("size"),
                cells.field("total"),
            )

            weights = sizes / sizes.sum(axis=1, keepdims=True)
            overlap = sizes.T @ weights
            excess = np.diag(totals.sum(axis=0) - totals.sum(axis=1) @ weights)
            row, column = np.nonzero(overlap)
            yield pa.record_batch(
                [
                    periods[row],
                    periods[column],
                    overlap[row, column],
                    excess[row, column],
                ],
                names=["period", "other", "overlap", "excess"],
            )

    return compute_partial_sums


def _solve_effects(
    period: np.ndarray,
    other_period: np.ndarray,
    overlap: np.ndarray,
    excess: np.ndarray,
    sparse: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    periods, row = np.unique(period, return_inverse=True)
    overlap_matrix = np.zeros((len(periods), len(periods)))
    overlap_matrix[row, np.searchsorted(periods, other_period)] = overlap
    counts = overlap_matrix.sum(axis=1)

    labels = _find_connected_periods(overlap_matrix)
    component_stats = zip(
        np.bincount(labels), np.rint(np.bincount(labels, counts)), range(len(labels))
    )
    is_connected = labels == (max(component_stats, default=[0])[-1] if sparse else 0)
    free_idx = np.flatnonzero(is_connected)[1:]

    effects = np.where(is_connected, 0.0, np.nan)
    coefficients = (np.diag(counts) - overlap_matrix)[np.ix_(free_idx, free_idx)]
    effects[free_idx] = np.linalg.solve(
        coefficients, np.bincount(row, excess, len(periods))[free_idx]
    )
    return periods, counts, effects


def _find_connected_periods(overlap_matrix: np.ndarray) -> np.ndarray:
    """Label each period with the index of the earliest period connected to it by shared strata."""
    labels = np.full(len(overlap_matrix), -1)
    while (labels < 0).any():
        visited = np.arange(len(labels)) == (start_idx := labels.argmin())
        while not np.array_equal(
            reachable := overlap_matrix[visited].any(axis=0), visited
        ):
            visited = reachable
        labels[visited] = start_idx
    return labels
