"""Window functions for monthly time series, based on calendar months rather than row offsets.

Input rows must be unique by series and `date_id`. A series then has at most one row per calendar
month, so window size doesn't grow with data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    first,
    lead,
    sequence,
    sort_array,
    when,
)

from regionmart.functions.periods import month_number_to_date_id, month_number

MONTH = "month_number"
BY_REGION = ("region",)


def with_month_number(df: DataFrame) -> DataFrame:
    """Add the month number column that this module's windows are ordered by."""
    return df.withColumn(MONTH, month_number())


def month_ordered_window(keys: Sequence[str] = BY_REGION) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(MONTH)


def month_range_window(
    start: int, end: int, keys: Sequence[str] = BY_REGION
) -> WindowSpec:
    """Return a window over calendar month offsets `start` to `end`; negative is earlier."""
    return month_ordered_window(keys).rangeBetween(start, end)


def value_at_month_offset(
    value: Column | str, offset: int, keys: Sequence[str] = BY_REGION
) -> Column:
    """Return `value` exactly `offset` calendar months away, or null if that month is missing."""
    if abs(offset) == 1:
        # An adjacent month can only be in the adjacent row, and `lead` is cheaper than a frame.
        window = month_ordered_window(keys)
        is_adjacent = lead(MONTH, offset).over(window) == col(MONTH) + offset
        return when(is_adjacent, lead(value, offset).over(window))
    return first(value).over(month_range_window(offset, offset, keys))


def neighbours(
    value_col: str, start: int, end: int, keys: Sequence[str] = BY_REGION
) -> Column:
    """Return sorted non-null values `start` to `end` months away, excluding the current row."""
    window = month_ordered_window(keys)

    def get_value_in_range(row_offset: int) -> Column:
        month_offset = lead(MONTH, row_offset).over(window) - col(MONTH)
        return when(
            month_offset.between(start, end), lead(value_col, row_offset).over(window)
        )

    values = [
        get_value_in_range(row_offset)
        for row_offset in range(start, end + 1)
        if row_offset
    ]
    return sort_array(array_compact(array(*values)))


def build_month_spine(df: DataFrame) -> DataFrame:
    """Return one `date_id` per month, from the earliest to the latest in `df`."""
    bounds = df.agg(
        F.min(month_number()).alias("first"), F.max(month_number()).alias("last")
    )
    months = bounds.select(explode(sequence("first", "last")).alias(MONTH))
    return months.select(month_number_to_date_id(MONTH).alias("date_id"))
