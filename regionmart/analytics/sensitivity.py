"""Sensitivity of listing volumes and asking prices to changes in the one-year mortgage rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    isnotnull,
    log,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from regionmart.functions.numeric import percent_change
from regionmart.jobs import job
from regionmart.models.affordability import DEFAULT_RULES
from regionmart.models.star import fact_listings, fact_mortgage
from regionmart.operators.columns import explode_literals, single_row, union_by_name
from regionmart.operators.series import MONTH, value_at_month_offset, with_month_number

# Maps each response variable to its source column in the listings fact table.
MEASURES = {"volume": "num_listings", "price": "avg_asking_price"}

MIN_POINTS = 3
MAX_LAG_MONTHS = 12

# Differences within this tolerance are treated as floating-point error.
_VARIATION_TOLERANCE = 1e-12


def compute_rate_changes(mortgage: DataFrame) -> DataFrame:
    """Return the monthly change in the benchmark rate (one row per month, safe to broadcast)."""
    change = col("rate_pct") - value_at_month_offset("rate_pct", -1, ["series", "term"])
    return (
        with_month_number(mortgage.where(DEFAULT_RULES.is_benchmark()))
        .select(MONTH, F.round(change, 6).alias("rate_change"))
        .where("rate_change IS NOT NULL")
    )


def _with_previous_month(listings: DataFrame) -> DataFrame:
    return with_month_number(listings).withColumns(
        {
            f"{measure}_before": value_at_month_offset(column, -1)
            for measure, column in MEASURES.items()
        }
    )


def _has_variation(min_col: Column | str, max_col: Column | str) -> Column:
    return F.max(max_col) - F.min(min_col) > _VARIATION_TOLERANCE


def compute_regional_sensitivity(listings: DataFrame, mortgage: DataFrame) -> DataFrame:
    """Regress each measure's monthly percentage change on the rate change, per region."""
    monthly_changes = _with_previous_month(listings).withColumns(
        {
            measure: percent_change(col(f"{measure}_before"), col(column))
            for measure, column in MEASURES.items()
        }
    )

    def build_regression_aggs(measure: str) -> list[Column]:
        predictor = when(isnotnull(measure), col("rate_change"))
        response = when(isnotnull("rate_change"), col(measure))
        can_fit = (count(predictor) >= MIN_POINTS) & _has_variation(
            predictor, predictor
        )
        has_corr = can_fit & _has_variation(response, response)
        covariance = covar_pop(predictor, response)
        slope = when(has_corr, covariance / var_pop(predictor)).when(can_fit, 0.0)
        correlation = when(
            has_corr, covariance / sqrt(var_pop(predictor) * var_pop(response))
        )
        return [
            count(predictor).alias(f"{measure}_steps"),
            slope.alias(f"{measure}_slope"),
            correlation.alias(f"{measure}_corr"),
        ]

    return (
        monthly_changes.join(broadcast(compute_rate_changes(mortgage)), MONTH, "left")
        .groupBy("region")
        .agg(
            *(
                column
                for measure in MEASURES
                for column in build_regression_aggs(measure)
            )
        )
    )


def compute_lagged_sensitivity(
    listings: DataFrame, mortgage: DataFrame, max_lag: int = MAX_LAG_MONTHS
) -> DataFrame:
    """Regress log changes on lagged rate changes per measure and lag, pooling all regions.

    The rate change is the same for every region, so regions are pre-aggregated to monthly summary
    statistics before the join with the lagged rates.
    """
    log_changes = _with_previous_month(listings).withColumns(
        {
            measure: log(col(column) / col(f"{measure}_before"))
            for measure, column in MEASURES.items()
        }
    )
    monthly_stats = (
        log_changes.unpivot(MONTH, list(MEASURES), "measure", "y")
        .where("y IS NOT NULL")
        .groupBy("measure", MONTH)
        .agg(
            count("*").alias("n"),
            avg("y").alias("y"),
            var_pop("y").alias("spread"),
            F.min("y").alias("low"),
            F.max("y").alias("high"),
        )
    )
    lags = explode_literals(range(max_lag + 1))
    lagged_rate_changes = (
        compute_rate_changes(mortgage)
        .withColumn("lag_months", lags)
        .withColumn(MONTH, col(MONTH) + col("lag_months"))
    )
    measure_lag_spine = (
        single_row(listings.sparkSession)
        .withColumn("measure", explode_literals(MEASURES))
        .withColumn("lag_months", lags)
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("n") * value) / F.sum("n")

    x, y = col("rate_change"), col("y")
    covariance = weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y)
    x_variance = weighted_mean(x * x) - weighted_mean(x) * weighted_mean(x)
    y_variance = weighted_mean(col("spread") + y * y) - weighted_mean(
        y
    ) * weighted_mean(y)
    can_fit = (
        (F.sum("n") >= MIN_POINTS)
        & _has_variation(x, x)
        & _has_variation("low", "high")
    )
    return (
        union_by_name(
            [
                monthly_stats.join(broadcast(lagged_rate_changes), MONTH),
                measure_lag_spine,
            ]
        )
        .groupBy("measure", "lag_months")
        .agg(
            zeroifnull(F.sum("n")).alias("pairs"),
            when(can_fit, try_divide(covariance, x_variance)).alias("slope"),
            when(can_fit, try_divide(covariance, sqrt(x_variance * y_variance))).alias(
                "correlation"
            ),
        )
    )


@job
def rate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the same-month rate sensitivity of listing volume and prices for each region.

    Slopes are the percentage change per rate point and require at least three monthly changes.
    """
    return compute_regional_sensitivity(
        fact_listings(spark, data_dir), fact_mortgage(spark, data_dir)
    )


@job
def rate_sensitivity_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lagged response of listings to rate changes, pooled across regions.

    Returns one row per measure (volume and price) for each lag from 0 to 12 months.
    """
    return compute_lagged_sensitivity(
        fact_listings(spark, data_dir), fact_mortgage(spark, data_dir)
    )
