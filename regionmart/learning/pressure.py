"""Early warnings of high supply pressure, from one logistic model for all regions.

Annual growth follows slow cycles, so its recent trend is predictive of future growth. Features use
only data available as of each month.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    lag,
    last,
    when,
    zeroifnull,
)

from regionmart.analytics.rents import with_change_metrics
from regionmart.functions.periods import shift_date_id, year_of
from regionmart.jobs import job
from regionmart.learning.linear import fit_probability, indicator
from regionmart.models.affordability import DEFAULT_RULES
from regionmart.models.rent_series import read_monthly_index
from regionmart.operators.series import month_ordered_window, value_at_month_offset
from regionmart.storage.scratch import checkpoint_to_parquet

DEFAULT_YEAR = 2024
LEAD_MONTHS = 6

# Annual changes outside this range are treated as data errors, such as a missing decimal point.
PLAUSIBLE_CHANGE_PCT = (-50, 100)

# Row lags at which annual growth is sampled; the differences between samples become features.
FEATURE_LAG_MONTHS = (0, 1, 2, 3, 6, 9, 12, 18)


def _build_examples(monthly: DataFrame, threshold_pct: float) -> DataFrame:
    """Each month that has an annual change, with its `features` and its `outcome`, if known."""
    window = month_ordered_window()
    yoy_change = col("yoy_change_pct")
    expanding_window = window.rowsBetween(Window.unboundedPreceding, 0)
    valid_change = when(yoy_change.between(*PLAUSIBLE_CHANGE_PCT), yoy_change)
    labelled = (
        with_change_metrics(monthly)
        .where(yoy_change.isNotNull())
        .withColumns(
            {
                "growth": zeroifnull(
                    last(valid_change, ignorenulls=True).over(expanding_window)
                ),
                "outcome": F.round(value_at_month_offset(yoy_change, LEAD_MONTHS), 6)
                > threshold_pct,
                # The target month's year-over-year base is already known, so there is no leakage.
                "base_slipped": value_at_month_offset(yoy_change, LEAD_MONTHS - 12)
                > PLAUSIBLE_CHANGE_PCT[1],
            }
        )
    )
    lagged_growth = [
        coalesce(lag("growth", offset).over(window), "growth")
        for offset in FEATURE_LAG_MONTHS
    ]
    features = array(
        "growth",
        indicator(col("base_slipped")),
        *(later - earlier for later, earlier in pairwise(lagged_growth)),
    )
    return labelled.select("region", "date_id", "outcome", features.alias("features"))


def predict_pressure_warnings(
    monthly: DataFrame,
    year: int = DEFAULT_YEAR,
    threshold_pct: float = DEFAULT_RULES.high_change_pct,
) -> DataFrame:
    """Predict the probability that annual growth exceeds the threshold six months ahead.

    Each month of `year` is scored. Training uses only months whose outcome was known before the year
    began.
    """
    examples = checkpoint_to_parquet(
        _build_examples(monthly, threshold_pct).where(year_of() <= year)
    )
    is_training = isnotnull("outcome") & (
        year_of(shift_date_id("date_id", LEAD_MONTHS)) < year
    )
    probability = fit_probability(
        examples.where(is_training), col("features"), col("outcome")
    )
    return examples.where(year_of() == year).select(
        "region", "date_id", "outcome", probability.alias("probability")
    )


@job
def pressure_early_warning(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Predict each region's probability of high-pressure rent growth in six months."""
    return predict_pressure_warnings(read_monthly_index(spark, data_dir), year)
