"""Monthly rent time series: changes, gap filling, seasonality, smoothing and a national index."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    lag,
    lead,
    lit,
    log,
    map_filter,
    map_from_entries,
    map_values,
    percentile,
    row_number,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from regionmart.functions.numeric import percent_change
from regionmart.functions.periods import month_number_to_date_id, month_of_year
from regionmart.jobs import job
from regionmart.models.rent_series import INDEX, read_monthly_index
from regionmart.operators.series import (
    MONTH,
    month_ordered_window,
    value_at_month_offset,
    month_range_window,
)

NATIONAL_INDEX_BASE = 1000.0


def with_change_metrics(monthly: DataFrame) -> DataFrame:
    """Add year-over-year and month-over-month changes and the 12-month rolling mean."""
    index = col(INDEX)
    lagged = monthly.withColumns(
        {
            "year_ago": value_at_month_offset(index, -12),
            "month_ago": value_at_month_offset(index, -1),
            "avg_12m": avg(index).over(month_range_window(-11, 0)),
        }
    )
    return lagged.select(
        *monthly.columns,
        percent_change(col("year_ago"), index).alias("yoy_change_pct"),
        percent_change(col("month_ago"), index).alias("mom_change_pct"),
        "avg_12m",
    )


def fill_gaps(monthly: DataFrame) -> DataFrame:
    """Fill each region's missing months by linear interpolation."""
    window = month_ordered_window()
    index = col(INDEX)
    offset = col("step")
    intervals = monthly.withColumns(
        {
            "span": coalesce(lead(MONTH).over(window) - col(MONTH), lit(1)),
            "rise": lead(index).over(window) - index,
        }
    )
    interpolated = index + col("rise") * (offset / col("span"))
    return intervals.withColumn(
        "step", explode(sequence(lit(0), col("span") - 1))
    ).select(
        "region",
        month_number_to_date_id(col(MONTH) + offset).alias("date_id"),
        when(offset > 0, interpolated).otherwise(index).alias(INDEX),
        (offset > 0).alias("is_filled"),
    )


def adjust_seasonally(monthly: DataFrame) -> DataFrame:
    """Apply classical multiplicative decomposition: centred 12-month trend, median seasonal ratios.

    Every window is partitioned by region, so all of them share a single shuffle.
    """
    window = month_ordered_window()
    is_contiguous = lead(MONTH, 6).over(window) - lag(MONTH, 6).over(window) == 12
    endpoint_sum = lag(INDEX, 6).over(window) + lead(INDEX, 6).over(window)
    trend = when(
        is_contiguous,
        endpoint_sum / 24 + F.sum(INDEX).over(window.rowsBetween(-5, 5)) / 12,
    )

    season_window = month_ordered_window(["region", "month"])
    full_season_window = season_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    factors = monthly.withColumns(
        {"trend": trend, "month": month_of_year()}
    ).withColumns(
        {
            "raw_factor": percentile(col(INDEX) / col("trend"), 0.5).over(
                full_season_window
            ),
            "year_in_series": row_number().over(season_window),
        }
    )
    deduped_factor = when(col("year_in_series") == 1, col("raw_factor"))
    region_window = Window.partitionBy("region")
    mean_factor = when(
        count(deduped_factor).over(region_window) == 12,
        avg(deduped_factor).over(region_window),
    )
    return factors.withColumn(
        "seasonal_factor", col("raw_factor") / mean_factor
    ).select(
        "region",
        "date_id",
        "trend",
        "seasonal_factor",
        (col(INDEX) / col("seasonal_factor")).alias("adjusted_index"),
    )


def apply_holt_smoothing(
    monthly: DataFrame, level_weight: float = 0.5, trend_weight: float = 0.1
) -> DataFrame:
    """Apply Holt's linear smoothing, accounting for gaps between observed months.

    The recurrence cannot be expressed as a window function. Rows are sorted by region and month,
    and each task scans its partition, keeping only the previous level and trend as state.
    """

    def smooth_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = trend = 0.0
        for batch in batches:
            estimates = []
            for months, value in zip(batch["months"].tolist(), batch["value"].tolist()):
                if months is None:
                    forecast, level, trend = None, value, 0.0
                else:
                    forecast = level + months * trend
                    previous_level = level
                    level = level_weight * value + (1 - level_weight) * forecast
                    trend = (
                        trend_weight * (level - previous_level) / months
                        + (1 - trend_weight) * trend
                    )
                estimates.append((forecast, level, trend))
            smoothed = [pa.array(column, pa.float64()) for column in zip(*estimates)]
            yield pa.record_batch(
                [batch["region"], batch["date_id"], *smoothed],
                names=["region", "date_id", "expected_index", "level", "trend"],
            )

    months_elapsed = col(MONTH) - lag(MONTH).over(month_ordered_window())
    return (
        monthly.withColumn("months", months_elapsed)
        .sortWithinPartitions("region", MONTH)
        .select("region", "date_id", "months", col(INDEX).alias("value"))
        .mapInArrow(
            smooth_partition,
            "region string, date_id int, expected_index double, level double, trend double",
        )
    )


def build_chain_linked_index(monthly: DataFrame) -> DataFrame:
    """Build a chain-linked national index from the regions present in consecutive months."""
    link = struct(count("growth").alias("regions"), avg("growth").alias("growth"))
    links = (
        monthly.withColumn("growth", log(col(INDEX) / value_at_month_offset(INDEX, -1)))
        .groupBy(MONTH)
        .agg(link.alias("link"))
    )
    # Only one row per calendar month remains, so the links can be chained in a single small map.
    calendar = links.agg(
        sequence(F.min(MONTH), F.max(MONTH)).alias("months"),
        map_from_entries(sort_array(collect_list(struct(MONTH, "link")))).alias(
            "links"
        ),
    ).select(explode("months").alias(MONTH), "links")
    current_link = try_element_at("links", MONTH)
    links_to_date = map_values(
        map_filter("links", lambda month, _: month <= col(MONTH))
    )
    cumulative_log_growth = aggregate(
        array_compact(links_to_date["growth"]), lit(0.0), lambda acc, x: acc + x
    )
    return calendar.select(
        month_number_to_date_id(MONTH).alias("date_id"),
        zeroifnull(current_link["regions"]).alias("matched_regions"),
        exp(zeroifnull(current_link["growth"])).alias("link"),
        (NATIONAL_INDEX_BASE * exp(cumulative_log_growth)).alias("national_index"),
    )


@job
def rental_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rent index changes per region and month; the published change is a single figure.

    Changes use exact calendar offsets and are null when the comparison month is missing.
    """
    return with_change_metrics(read_monthly_index(spark, data_dir)).drop(MONTH)


@job
def rental_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly rent series for every region.

    Missing months are interpolated and flagged; nothing is extrapolated beyond the observed range.
    """
    return fill_gaps(read_monthly_index(spark, data_dir))


@job
def rental_seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's trend, seasonal factors and seasonally adjusted index.

    Seasonal factors are null unless the region has a trend value for all 12 calendar months.
    """
    return adjust_seasonally(read_monthly_index(spark, data_dir))


@job
def rental_trend_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's smoothed level and monthly trend, without look-ahead."""
    return apply_holt_smoothing(read_monthly_index(spark, data_dir))


@job
def national_rental_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a national rent index that doesn't shift when regions enter or leave the data.

    It starts at 1000 and moves by the geometric mean change of the regions present in both months.
    """
    return build_chain_linked_index(read_monthly_index(spark, data_dir))
