"""Forecast each region's rent index.

A single region has too little history to train on, so one pooled model is fitted on all regions.
Features use only data available as of each month.
"""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    avg,
    col,
    exp,
    expr,
    lag,
    lead,
    log,
    map_from_entries,
    row_number,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from regionmart.functions.numeric import array_median
from regionmart.functions.periods import month_of_year, shift_date_id
from regionmart.jobs import job
from regionmart.learning.linear import clip, fit_least_squares, indicator
from regionmart.models.rent_series import INDEX, read_monthly_index
from regionmart.operators.columns import explode_literals
from regionmart.operators.series import MONTH, month_ordered_window, neighbours
from regionmart.storage.scratch import checkpoint_to_parquet

HORIZON_MONTHS = 6

# Larger short-term log changes are treated as data errors, such as a missing decimal point.
MAX_PLAUSIBLE_LOG_CHANGE = math.log(1.25)

# Row lags bounding the spans whose mean growth indicates a region's position in its cycle.
GROWTH_SPAN_BOUNDARIES = (0, 3, 6, 9, 12, 18, 24, 36)

DEFAULT_FORECAST_ORIGIN = 202412
MIN_HISTORY_MONTHS = 24


def _with_growth_history(monthly: DataFrame) -> DataFrame:
    """Add `drift` (mean monthly log growth to date) and the running `totals` at each span boundary.

    A span's growth is the difference of two running totals, which avoids re-summing window frames.
    """
    window = month_ordered_window()
    log_change = log(col(INDEX) / lag(INDEX).over(window))
    changes = monthly.withColumns(
        {"move": log_change, "months": col(MONTH) - lag(MONTH).over(window)}
    )

    def cumulative_sum(name: str) -> Column:
        valid_value = when(
            F.abs("move") < MAX_PLAUSIBLE_LOG_CHANGE, col(name)
        ).otherwise(0)
        return (
            F.sum(valid_value)
            .over(window.rowsBetween(Window.unboundedPreceding, 0))
            .alias(name)
        )

    lagged_totals = [
        lag("total", offset).over(window) for offset in GROWTH_SPAN_BOUNDARIES[1:]
    ]
    return changes.withColumn(
        "total", struct(cumulative_sum("move"), cumulative_sum("months"))
    ).select(
        *monthly.columns,
        zeroifnull(try_divide("total.move", "total.months")).alias("drift"),
        array("total", *lagged_totals).alias("totals"),
    )


def _cyclical_growth() -> Column:
    """Return each span's mean monthly growth minus drift, or zero if it predates the series."""

    def mean_growth(end_idx: int, start_idx: int) -> Column:
        return expr(
            f"try_divide(totals[{end_idx}].move - zeroifnull(totals[{start_idx}].move), "
            f"totals[{end_idx}].months - zeroifnull(totals[{start_idx}].months))"
        )

    spans = pairwise(range(len(GROWTH_SPAN_BOUNDARIES)))
    return array(
        *(zeroifnull(mean_growth(*span) - col("drift")) for span in spans)
    ).alias("cycle")


def _growth_features() -> list[Column]:
    return [
        col("drift"),
        *(col("cycle")[span] for span in range(len(GROWTH_SPAN_BOUNDARIES) - 1)),
    ]


def _build_forecast_examples(monthly: DataFrame, origin: int) -> DataFrame:
    """Build a row per region, horizon and start month (`origin` and the same month in prior years).

    The label, `surprise`, is log growth in excess of drift and is only set for prior years.
    `seasonal` is its mean over the years preceding each row.
    """
    window = month_ordered_window()
    index = col(INDEX)
    horizons = range(1, HORIZON_MONTHS + 1)
    future_values = [
        lead(struct(MONTH, INDEX), offset).over(window) for offset in horizons
    ]
    rolling_median = array_median(sort_array(array_append("recent", index)))
    level = when(
        F.abs(log(index / rolling_median)) < MAX_PLAUSIBLE_LOG_CHANGE, index
    ).otherwise(rolling_median)
    origin_rows = (
        _with_growth_history(monthly)
        .withColumns(
            {"recent": neighbours(INDEX, -4, 0), "later": array(*future_values)}
        )
        .where((month_of_year() == origin % 100) & (col("date_id") <= origin))
        .withColumns(
            {"level": level, "later": map_from_entries(array_compact("later"))}
        )
        .select("*", _cyclical_growth())
    )

    horizon = col("horizon")
    excess_growth = log(col("actual_index") / col("level")) - horizon * col("drift")
    is_valid_label = (col("date_id") < origin) & (
        F.abs(excess_growth) < MAX_PLAUSIBLE_LOG_CHANGE
    )
    prior_years_window = month_ordered_window(["region", "horizon"]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        origin_rows.withColumn("horizon", explode_literals(horizons))
        .withColumn("actual_index", try_element_at("later", col(MONTH) + horizon))
        .withColumn("surprise", when(is_valid_label, excess_growth))
        .withColumn("seasonal", zeroifnull(avg("surprise").over(prior_years_window)))
        .drop("recent", "later", "totals")
    )


def forecast_rents(
    monthly: DataFrame, origin: int = DEFAULT_FORECAST_ORIGIN
) -> DataFrame:
    """Forecast the months after `origin` (a `date_id`) for regions with enough history up to it.

    The baseline extrapolates each region's drift. A regression trained on the same month in prior
    years adds cyclical and seasonal adjustments.
    """
    with_history = monthly.withColumn(
        "history", row_number().over(month_ordered_window())
    )
    examples = _build_forecast_examples(with_history, origin)
    eligible_examples = checkpoint_to_parquet(
        examples.where(col("history") >= MIN_HISTORY_MONTHS)
    )

    horizon = col("horizon")
    features = array(
        col("seasonal"),
        *(indicator(horizon == months) for months in range(1, HORIZON_MONTHS + 1)),
        *(
            feature * horizon**power
            for feature in _growth_features()
            for power in (1, 2)
        ),
    )
    eligible_examples = eligible_examples.withColumn("features", features)
    training_set = eligible_examples.where("surprise IS NOT NULL")
    predicted_excess = fit_least_squares(training_set, col("features"), col("surprise"))
    log_change = clip(
        horizon * col("drift") + predicted_excess,
        HORIZON_MONTHS * MAX_PLAUSIBLE_LOG_CHANGE,
    )
    return eligible_examples.where(col("date_id") == origin).select(
        "region",
        shift_date_id("date_id", horizon).alias("date_id"),
        horizon,
        "actual_index",
        (col("level") * exp(log_change)).alias("forecast_index"),
    )


@job
def rental_forecast(
    spark: SparkSession, data_dir: str, origin: int = DEFAULT_FORECAST_ORIGIN
) -> DataFrame:
    """Return six months of rent forecasts per region, alongside the actual values.

    Training uses only months up to `origin`. A region needs data for that month and at least 24
    months of history.
    """
    return forecast_rents(read_monthly_index(spark, data_dir), origin)
