"""Asking-price models: mix-adjusted and repeat-listing indexes, and per-listing valuations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    exp,
    lit,
    log,
    log1p,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from regionmart.functions.numeric import positive_or_null
from regionmart.functions.periods import date_id_of, day_of
from regionmart.jobs import job
from regionmart.learning.linear import clip, fit_least_squares, indicator
from regionmart.models.sightings import (
    SIGHTING_ORDER,
    counted_sightings,
    standardise_regions,
    read_sightings,
)
from regionmart.operators.components import connected_components
from regionmart.operators.fixed_effects import estimate_period_effects
from regionmart.operators.joins import lookup_join
from regionmart.storage.scratch import checkpoint_to_parquet

STRATUM = ("region", "property_type", "bedrooms")

DEFAULT_VALUATION_START = date(2024, 7, 1)
PROPERTY_TYPES = ("house", "townhouse", "apartment", "unit", "lifestyle")
PLAUSIBLE_BEDROOMS = (0, 20)
TYPICAL_AREA_SQM = 130
HISTORY_YEARS = 6

# A price this far from its region's level, as a log ratio, is treated as a data entry error.
LOG_PRICE_OUTLIER_THRESHOLD = math.log(5)

# Prior weight, in listings, for shrinking a region's level towards the national level.
REGION_PRIOR_LISTINGS = 0.5


def price_index(sightings: DataFrame) -> DataFrame:
    """Build a monthly price index controlling for region, type and bedrooms (first month = 100)."""
    prices = counted_sightings(sightings, "property_type", "bedrooms", "asking_price")
    return _build_stratified_index(prices.where("asking_price > 0"), STRATUM)


def build_repeat_listing_index(sightings: DataFrame) -> DataFrame:
    """Build a monthly price index from the initial asking prices of homes listed more than once.

    Each home (a connected component of relistings) is its own stratum, so it is only compared with
    itself and needs prices in at least two months. The index is 100 in the first month of the
    largest set of months connected by such homes, and null in months outside that set.
    """
    homes = connected_components(sightings.select("listing_id", "relisted_from"))
    first_prices = (
        sightings.where("asking_price > 0")
        .groupBy("listing_id")
        .agg(F.min(struct(*SIGHTING_ORDER, "asking_price")).alias("first"))
        .select(
            "listing_id",
            date_id_of("first.seen_at").alias("date_id"),
            "first.asking_price",
        )
    )
    relisted = first_prices.join(homes.toDF("listing_id", "home"), "listing_id")
    return _build_stratified_index(relisted, ["home"], sparse=True)


def _build_stratified_index(
    prices: DataFrame, stratum_cols: Sequence[str], sparse: bool = False
) -> DataFrame:
    effects = estimate_period_effects(
        prices, "date_id", stratum_cols, log("asking_price"), sparse
    )
    return effects.selectExpr(
        "date_id", "count AS prices", "100 * exp(effect) AS price_index"
    )


def _home_features(start: date) -> Column:
    """Build type, bedroom and area features, missing-value indicators and a time trend up to `start`."""
    log_bedrooms = when(col("bedrooms").between(*PLAUSIBLE_BEDROOMS), log1p("bedrooms"))
    log_area = clip(log(positive_or_null("floor_area_sqm") / TYPICAL_AREA_SQM), 3)
    years_before = datediff(lit(start), day_of("seen_at")) / 365.25
    return array(
        *(indicator(col("property_type") == name) for name in PROPERTY_TYPES),
        zeroifnull(log_bedrooms),
        zeroifnull(log_area),
        indicator(log_bedrooms.isNull()),
        indicator(log_area.isNull()),
        # Interaction terms give one size measure more weight when the other is missing.
        indicator(log_area.isNull()) * zeroifnull(log_bedrooms),
        indicator(log_bedrooms.isNull()) * zeroifnull(log_area),
        indicator(log_area.isNull() & log_bedrooms.isNull()),
        *(clip(years_before - year - 0.5, 0.5) for year in range(HISTORY_YEARS)),
    )


def _with_region_level(
    listings: DataFrame, examples: DataFrame, value: Column
) -> DataFrame:
    """Add `level`, the region's median `value`, shrunk towards zero for regions with few examples."""
    weight = count("*") / (count("*") + REGION_PRIOR_LISTINGS)
    median = percentile_approx(value, 0.5, 1_000)
    levels = examples.groupBy("region").agg((weight * median).alias("level"))
    return lookup_join(listings, levels, ["region"], "left").fillna({"level": 0.0})


def predict_listing_prices(
    sightings: DataFrame, start: date = DEFAULT_VALUATION_START
) -> DataFrame:
    """Predict prices for listings first seen on or after `start`, training on earlier listings.

    Log price is modelled as a region level plus a linear function of the home's features. There are
    too many regions to one-hot encode, so the two parts are backfitted: estimate initial levels, fit
    the regression on their residuals, then re-estimate the levels net of the regression.
    """
    listing_struct = struct(
        *SIGHTING_ORDER,
        "region",
        "property_type",
        "bedrooms",
        "floor_area_sqm",
        "asking_price",
    )
    listings = checkpoint_to_parquet(
        standardise_regions(sightings)
        .groupBy("listing_id")
        .agg(F.min(listing_struct).alias("first"))
        .select("listing_id", "first.*")
    ).withColumn("features", _home_features(start))
    is_before_start = day_of("seen_at") < lit(start)
    examples = listings.where(is_before_start & (col("asking_price") > 0))
    national_level = examples.agg(avg(log("asking_price"))).first()[0] or 0.0
    log_price = log("asking_price") - national_level

    residual = log_price - col("level")
    inliers = _with_region_level(examples, examples, log_price).where(
        F.abs(residual) < LOG_PRICE_OUTLIER_THRESHOLD
    )
    home_effect = fit_least_squares(inliers, col("features"), residual)
    return _with_region_level(
        listings.where(~is_before_start), examples, log_price - home_effect
    ).select(
        "listing_id",
        "region",
        positive_or_null("asking_price").alias("actual_price"),
        exp(national_level + col("level") + home_effect).alias("predicted_price"),
    )


@job
def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly asking-price index adjusted for changes in the property and region mix.

    Log prices are fitted as a month effect plus an effect for each region, type and bedroom count.
    """
    return price_index(read_sightings(spark, data_dir))


@job
def repeat_listing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly asking-price index from relisted homes, without using property attributes."""
    return build_repeat_listing_index(read_sightings(spark, data_dir))


@job
def asking_price_model(
    spark: SparkSession, data_dir: str, start: date = DEFAULT_VALUATION_START
) -> DataFrame:
    """Predict a price for each recent listing, including those with no asking price.

    The model trains only on listings first seen before `start` and scores those from `start` onwards.
    """
    return predict_listing_prices(read_sightings(spark, data_dir), start)
