"""Skew-tolerant lookup joins and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    year,
)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup that was aggregated by the join key, allowing for skewed keys.

    Spark broadcasts the lookup if it is small enough. Otherwise it can split a skewed key across
    tasks, but only if both sides are shuffled for the join itself. An aggregate on the same key
    would reuse its existing partitioning, so it is rebalanced first.
    """
    return df.join(lookup.hint("rebalance"), list(on), how)


def as_of_join(
    df: DataFrame,
    as_of: Column,
    readings: DataFrame,
    date_col: str,
    series_keys: Sequence[str],
) -> DataFrame:
    """Join each row to the latest reading of each series on or before `as_of`; nulls if none.

    `readings` must have a small, fixed number of series and one row per series and date. Its size
    is then bounded by the date range, so it is broadcast and `df` isn't shuffled. Each reading is
    exploded over the years in which it is valid, which allows a hash join on the year.
    """
    next_date = lead(date_col).over(Window.partitionBy(*series_keys).orderBy(date_col))
    intervals = readings.withColumn(
        "_last_day", coalesce(date_sub(next_date, 1), lit(date.max))
    ).withColumn("_year", explode(sequence(year(date_col), year("_last_day"))))
    is_current = (year(as_of) == col("_year")) & as_of.between(
        col(date_col), col("_last_day")
    )
    return df.join(broadcast(intervals), is_current, "left").drop("_year", "_last_day")
