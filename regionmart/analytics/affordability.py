"""Affordability and supply pressure reports: rollups, rankings, streaks and weekly metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    max_by,
    quarter,
    row_number,
    when,
    zeroifnull,
)

from regionmart.analytics.rents import with_change_metrics
from regionmart.functions.numeric import ratio
from regionmart.functions.periods import day_of, year_of
from regionmart.jobs import job
from regionmart.models.affordability import DEFAULT_RULES, MART, MartRules, read_models
from regionmart.models.rent_series import read_monthly_index
from regionmart.models.sightings import (
    get_latest_per_week,
    standardise_regions,
    read_sightings,
)
from regionmart.models.staging import STAGED_CONSENTS, STAGED_RATES
from regionmart.models.star import get_benchmark_rates, fact_mortgage
from regionmart.operators.columns import single_row, union_by_name
from regionmart.operators.joins import as_of_join
from regionmart.operators.series import (
    BY_REGION,
    MONTH,
    month_ordered_window,
    value_at_month_offset,
    with_month_number,
)
from regionmart.operators.subtotals import compute_subtotals
from regionmart.storage.scratch import checkpoint_to_parquet
from regionmart.vocabulary import HIGH_PRESSURE, LOW_PRESSURE, MODERATE_PRESSURE

ROLLUP_GRAINS = {
    "region_quarter": ("region", "year", "quarter"),
    "region_year": ("region", "year"),
    "region": ("region",),
    "year": ("year",),
    "total": (),
}
BAND_COUNT_COLUMNS = {
    "high_rows": HIGH_PRESSURE,
    "moderate_rows": MODERATE_PRESSURE,
    "low_rows": LOW_PRESSURE,
}
MEAN_COLUMNS = {
    "avg_rental_index": "rental_price_index",
    "avg_affordability": "affordability_index",
}

# Difference in `date_id` between the same month in consecutive years.
DATE_ID_YEAR_OFFSET = 100


def build_affordability_rollup(mart: DataFrame) -> DataFrame:
    """Compute band counts and means at each of `ROLLUP_GRAINS`, excluding null periods."""
    quarterly = (
        mart.where("period IS NOT NULL")
        .groupBy("region", "year", quarter("period").alias("quarter"))
        .agg(
            count("*").alias("mart_rows"),
            *(
                count_if(col("supply_pressure") == band).alias(name)
                for name, band in BAND_COUNT_COLUMNS.items()
            ),
            *(
                F.sum(column).alias(f"{name}_sum")
                for name, column in MEAN_COLUMNS.items()
            ),
            *(
                count(column).alias(f"{name}_count")
                for name, column in MEAN_COLUMNS.items()
            ),
        )
    )
    # Add a placeholder row so the grand total is emitted even when the mart is empty.
    totals = compute_subtotals(
        union_by_name([quarterly, single_row(mart.sparkSession)]),
        ROLLUP_GRAINS,
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("mart_rows", *BAND_COUNT_COLUMNS)
        ),
        *(
            ratio(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
            for name in MEAN_COLUMNS
        ),
    )
    return totals.where("mart_rows > 0 OR grain = 'total'")


def rank_regions(monthly: DataFrame, rates: DataFrame, places: int = 10) -> DataFrame:
    """Return each month's top regions by index, with their overall rank a year earlier.

    Avoids a full sort per month: each task selects its top N before the shuffle, and the
    prior-year rank is computed by counting the regions ranked at or above the given region.
    Every broadcast table has at most `places` rows per month.
    """
    scored = checkpoint_to_parquet(
        monthly.join(broadcast(rates.where("one_year_rate > 0")), "date_id").select(
            "date_id",
            "region",
            F.round("rental_price_index", 6).alias("score"),
            (col("rental_price_index") / col("one_year_rate")).alias(
                "affordability_index"
            ),
        )
    )
    rank_window = Window.partitionBy("date_id").orderBy(desc("score"), "region")
    top_regions = checkpoint_to_parquet(
        scored.withColumn("place", row_number().over(rank_window)).where(
            col("place") <= places
        )
    )
    prior_year_keys = top_regions.select(
        (col("date_id") - DATE_ID_YEAR_OFFSET).alias("date_id"), "region"
    )
    prior_year_scores = scored.join(
        broadcast(prior_year_keys), ["date_id", "region"]
    ).selectExpr("date_id", "region AS leader", "score AS leader_score")
    prior_year_ranks = (
        scored.join(broadcast(prior_year_scores), "date_id")
        .where("score > leader_score OR (score = leader_score AND region <= leader)")
        .groupBy("date_id", "leader")
        .count()
        .select(
            (col("date_id") + DATE_ID_YEAR_OFFSET).alias("date_id"),
            col("leader").alias("region"),
            col("count").alias("place_year_before"),
        )
    )
    region_counts = scored.groupBy("date_id").agg(count("*").alias("regions_ranked"))
    return (
        top_regions.join(broadcast(region_counts), "date_id")
        .join(broadcast(prior_year_ranks), ["date_id", "region"], "left")
        .select(
            "date_id",
            "place",
            "region",
            "affordability_index",
            "regions_ranked",
            "place_year_before",
        )
    )


def find_longest_band_streaks(
    monthly: DataFrame, consents: DataFrame, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Return every maximal run of consecutive months that a region spends in one pressure band."""
    band = rules.pressure(F.round("yoy_change_pct", 6), col("all_dwellings"))
    # The month number derives from `date_id`, so recompute it instead of shuffling it.
    by_region = with_month_number(monthly.drop(MONTH).repartition(*BY_REGION))
    # Staged consents are safe to broadcast: one row per year, for at most 99 years.
    banded = (
        with_change_metrics(by_region)
        .where("yoy_change_pct IS NOT NULL")
        .join(broadcast(consents), year_of() == col("consent_year"), "left")
        .select(
            "region", "date_id", MONTH, "yoy_change_pct", band.alias("supply_pressure")
        )
        .withColumns(
            {
                "last_pressure": value_at_month_offset("supply_pressure", -1),
                "next_pressure": value_at_month_offset("supply_pressure", 1),
            }
        )
    )
    is_streak_start = ~col("supply_pressure").eqNullSafe(col("last_pressure"))
    start_date_id = F.max(when(is_streak_start, col("date_id"))).over(
        month_ordered_window()
    )
    return (
        banded.withColumn("start_date_id", start_date_id)
        .groupBy("region", "start_date_id")
        .agg(
            F.max("date_id").alias("end_date_id"),
            count("*").cast("int").alias("months"),
            F.max("supply_pressure").alias("supply_pressure"),
            F.max("yoy_change_pct").alias("peak_change_pct"),
            max_by("next_pressure", "date_id").alias("next_pressure"),
        )
    )


def compute_weekly_price_to_rate(
    sightings: DataFrame, rates: DataFrame, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Average asking price / benchmark rate as of the sighting date, per week and region."""
    daily_rates = (
        rates.where(
            rules.is_benchmark() & isnotnull("rate_date") & (col("rate_pct") > 0)
        )
        .groupBy("series", "term", "rate_date")
        .agg(avg("rate_pct").alias("current_rate"))
    )
    weekly_sightings = get_latest_per_week(
        standardise_regions(sightings), "region", "asking_price"
    )
    priced = weekly_sightings.where("asking_price > 0")
    return (
        as_of_join(
            priced, day_of("seen_at"), daily_rates, "rate_date", ["series", "term"]
        )
        .groupBy("week_start", "region")
        .agg(
            count("*").alias("priced_listings"),
            avg("asking_price").alias("avg_asking_price"),
            avg("current_rate").alias("avg_current_rate"),
            avg(col("asking_price") / col("current_rate")).alias("affordability_index"),
        )
    )


@job
def affordability_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the mart by region, year and quarter, with subtotals.

    Means at every grain are computed over the mart's rows, never as an average of averages.
    """
    return build_affordability_rollup(read_models(spark, data_dir)[MART])


@job
def affordability_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's top ten regions by affordability index, with their prior-year ranks."""
    rates = get_benchmark_rates(fact_mortgage(spark, data_dir))
    return rank_regions(read_monthly_index(spark, data_dir), rates)


@job
def pressure_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long regions stay in a pressure band, based on each month's annual rent growth.

    Each row is a streak of consecutive months in one band; a missing month ends the streak.
    """
    return find_longest_band_streaks(
        read_monthly_index(spark, data_dir), STAGED_CONSENTS.read(spark, data_dir)
    )


@job
def weekly_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly asking prices with the one-year rate in effect at each sighting.

    Each listing is counted once per week, using its latest sighting. Future rates are never used.
    """
    return compute_weekly_price_to_rate(
        read_sightings(spark, data_dir), STAGED_RATES.read(spark, data_dir)
    )
