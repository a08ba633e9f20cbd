"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, log2, when

BANDS_PER_DOUBLING = 8


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute `count` and interpolated quantiles of a positive column, grouped by non-null `keys`.

    Spark's `percentile` holds all distinct values of a group in one task's memory. Instead, this
    counts the values and buckets them into narrow log-scale bands. Cumulative band counts identify
    the few bands that contain a target rank, and only those are sorted.
    """
    value_counts = (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("copies"))
        .withColumn("band", floor(log2(value_col) * BANDS_PER_DOUBLING))
    )
    window = Window.partitionBy(*keys)
    bands = (
        value_counts.groupBy(*keys, "band")
        .agg(F.sum("copies").alias("in_band"))
        .withColumn("count", F.sum("in_band").over(window))
        .withColumn(
            "below_band", F.sum("in_band").over(window.orderBy("band")) - col("in_band")
        )
    )

    target_ranks = {name: q * (col("count") - 1) for name, q in quantiles.items()}
    has_target_rank = lit(False)
    for rank in target_ranks.values():
        has_target_rank |= _contains_rank(floor(rank), "below_band", "in_band")
        has_target_rank |= _contains_rank(ceil(rank), "below_band", "in_band")

    cumulative_count = F.sum("copies").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    ranked = value_counts.join(
        bands.where(has_target_rank), [*keys, "band"]
    ).withColumn("below", col("below_band") + cumulative_count - col("copies"))

    def get_value_at(rank: Column) -> Column:
        return F.max(
            when(_contains_rank(rank, "below", "copies"), col(value_col).cast("double"))
        )

    def interpolate(rank: Column) -> Column:
        lower = get_value_at(floor(rank))
        upper = get_value_at(ceil(rank))
        return lower + (rank - floor(rank)) * (upper - lower)

    return ranked.groupBy(*keys, "count").agg(
        *(interpolate(rank).alias(name) for name, rank in target_ranks.items())
    )


def _contains_rank(rank: Column, offset_col: str, size_col: str) -> Column:
    """Check whether the 0-based `rank` is in the range [offset, offset + size)."""
    return (col(offset_col) <= rank) & (rank < col(offset_col) + col(size_col))
