"""Sample a corpus to match target token shares, using iterative proportional fitting (raking).

Spark aggregates token counts into the cells of a contingency table. Raking then rescales the cells
one dimension at a time until every marginal meets its target, which preserves the corpus's
associations between dimensions. A cell's scale factor is the sampling probability of its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    greatest,
    lit,
    to_json,
    when,
)

from regionmart.llm.frames import uniform, unique_column_name

# Either a weight per value, or an exponent applied to each value's share of the corpus.
Target = Mapping[str, float] | float

MAX_CELLS = 1_000_000
MAX_ITERATIONS = 1000
TOLERANCE = 1e-9
_MAX_SCALE = 1e100


def sample_mixture(
    df: DataFrame,
    targets: Mapping[str, Target],
    share: float,
    seed: int = 0,
    max_cells: int = MAX_CELLS,
) -> DataFrame:
    """Add `probability` and `sampled` columns that select a `share` of the total `tokens`.

    `targets` has one entry per column to balance. With weights, unlisted values keep their share of
    the corpus and listed values split the rest. With an exponent, 1 keeps the corpus distribution
    and 0 makes it uniform. Sampling is without replacement, so a value whose target exceeds its
    available tokens is taken in full and the shortfall is redistributed to the others. If targets
    conflict, the last column takes precedence.

    Only the contingency table is collected and broadcast. More than `max_cells` cells raises a
    ValueError; use `pool_rare_values` to reduce the cardinality of a column such as the host.

    Null is treated as a distinct value, and null or negative token counts as zero. Sampling is
    determined by `seed`, `doc_id` and `tokens`, so duplicate rows get the same result. Existing
    output columns are replaced, and empty input gives empty output. `df` is read twice and never
    shuffled.
    """
    if not targets or not 0 <= share <= 1:
        raise ValueError(
            "Mixing needs at least one target, and a share between 0 and 1."
        )
    cell_col = unique_column_name(df, "cell")
    df = df.drop("probability", "sampled").withColumn(
        cell_col, array(*(col(name).cast("string") for name in targets))
    )
    # Sort the cells so that floating-point sums are reproducible across runs.
    totals = (
        df.groupBy(cell_col).agg(_total_tokens()).withColumn("order", to_json(cell_col))
    )
    cells = totals.limit(max_cells + 1).toArrow().sort_by("order")
    if len(cells) > max_cells:
        raise ValueError(
            f"The values of {', '.join(targets)} make more than {max_cells} cells."
        )

    tokens = cells["tokens"].to_numpy()
    levels = []
    weights = []
    for dimension, target in enumerate(targets.values()):
        values = (
            pc.list_element(cells[cell_col], dimension)
            .combine_chunks()
            .dictionary_encode("encode")
        )
        levels.append(values.indices.to_numpy())
        totals = np.bincount(levels[-1], tokens)
        weights.append(_weights(target, values.dictionary.to_pylist(), totals))

    probabilities = pa.table(
        {cell_col: cells[cell_col], "probability": rake(tokens, levels, weights, share)}
    )
    return (
        df.join(broadcast(df.sparkSession.createDataFrame(probabilities)), cell_col)
        .drop(cell_col)
        .withColumn(
            "sampled", uniform(lit(seed), "doc_id", "tokens") < col("probability")
        )
    )


def pool_rare_values(
    df: DataFrame, column: str, keep: int, replacement: str = "other"
) -> DataFrame:
    """Replace all but the top `keep` values of `column`, by token count, with `replacement`."""
    totals = df.where(col(column).isNotNull()).groupBy(column).agg(_total_tokens())
    top_values = [
        row[column] for row in totals.orderBy(desc("tokens"), column).take(keep)
    ]
    value = col(column)
    return df.withColumn(
        column, when(value.isin(top_values), value).otherwise(replacement)
    )


def _total_tokens() -> Column:
    return F.sum(greatest("tokens", lit(0))).cast("double").alias("tokens")


def rake(
    tokens: np.ndarray,
    levels: Sequence[np.ndarray],
    weights: Sequence[np.ndarray],
    share: float,
) -> np.ndarray:
    """Return each cell's sampling probability. `levels[d]` holds each cell's index into `weights[d]`."""
    is_eligible = np.logical_and.reduce(
        [weight[level] > 0 for level, weight in zip(levels, weights)]
    )
    eligible_tokens = tokens * is_eligible
    budget = min(share * tokens.sum(), eligible_tokens.sum())
    target_marginals = [
        _allocate_capped_budget(
            weight, np.bincount(level, eligible_tokens, len(weight)), budget
        )
        for level, weight in zip(levels, weights)
    ]

    scales = share * is_eligible.astype(float)
    for _ in range(MAX_ITERATIONS):
        error = 0.0
        for level, target in zip(levels, target_marginals):
            marginal = np.bincount(level, tokens * np.minimum(scales, 1), len(target))
            error = max(error, np.abs(marginal - target).max(initial=0))
            factors = np.divide(
                target, marginal, out=np.ones(len(target)), where=marginal > 0
            )
            scales = np.minimum(scales * factors[level], _MAX_SCALE)
        if error <= TOLERANCE * budget:
            break
    return np.minimum(scales, 1)


def _allocate_capped_budget(
    weights: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate `budget` in proportion to `weights`, capping at `available` and redistributing the excess."""
    is_uncapped = available > 0
    allocations = available.astype(float)
    while is_uncapped.any():
        remaining_budget = budget - allocations[~is_uncapped].sum()
        allocations[is_uncapped] = (
            remaining_budget * weights[is_uncapped] / weights[is_uncapped].sum()
        )
        if not (exceeds_cap := allocations > available).any():
            break
        allocations[exceeds_cap] = available[exceeds_cap]
        is_uncapped &= ~exceeds_cap
    return allocations


def _weights(
    target: Target, values: list[str | None], tokens: np.ndarray
) -> np.ndarray:
    if not isinstance(target, Mapping):
        return np.power(tokens, target, out=np.ones(len(tokens)), where=tokens > 0)
    if any(not 0 <= weight < np.inf for weight in target.values()):
        raise ValueError("Target weights must be finite and not negative.")
    weights = np.array([target.get(value, np.nan) for value in values], float)
    is_listed = ~np.isnan(weights)
    total_weight = weights[is_listed & (tokens > 0)].sum()
    listed_tokens = tokens[is_listed].sum()
    return np.where(
        is_listed,
        weights * (listed_tokens / total_weight if total_weight else 1),
        np.where(tokens, tokens, 1),
    )
