"""The regional market mart: supply, borrowing costs and demand per region and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, when

from regionmart.analytics.rents import with_change_metrics
from regionmart.functions.periods import year_of
from regionmart.jobs import job
from regionmart.models import star
from regionmart.models.affordability import DEFAULT_RULES, affordability_index
from regionmart.models.rent_series import INDEX, READING_KEY, read_monthly_index
from regionmart.models.sightings import counted_sightings, read_sightings
from regionmart.models.staging import STAGED_CONSENTS, STAGED_RENTS
from regionmart.operators.joins import lookup_join
from regionmart.quality.listings import match_regions
from regionmart.storage.scratch import checkpoint_to_parquet
from regionmart.storage.warehouse import Layer, Warehouse


def build_corrected_listing_facts(sightings: DataFrame, rents: DataFrame) -> DataFrame:
    """Build listing facts, correcting region names one edit away from exactly one rent region."""
    monthly_sightings = checkpoint_to_parquet(
        counted_sightings(sightings, *star.LISTING_FACT_INPUTS)
    )
    fuzzy_matches = match_regions(monthly_sightings, rents).where("match_kind = 'near'")
    corrected = lookup_join(
        monthly_sightings,
        fuzzy_matches.select("region", "rental_region"),
        ["region"],
        "left",
    )
    return star.summarise_listings(
        corrected.withColumn("region", coalesce("rental_region", "region"))
    )


def build_regional_market(
    monthly: DataFrame, listings: DataFrame, mortgage: DataFrame, consents: DataFrame
) -> DataFrame:
    """Build the mart with one row per region and month that has rents or listings.

    `listings` should already be materialised. The pressure band is based on each month's
    year-over-year rent growth, and is null when that growth is unknown.
    """
    rents = with_change_metrics(monthly.where("region != ''"))
    rate = col("one_year_rate")
    yoy_change = col("yoy_change_pct")
    pressure = DEFAULT_RULES.pressure(F.round(yoy_change, 6), col("all_dwellings"))
    # Rates have one row per month and consents one per year, so both are safe to broadcast.
    return (
        star.with_supply(listings, star.build_supply_facts(consents))
        .join(rents, list(READING_KEY), "full")
        .join(broadcast(star.get_benchmark_rates(mortgage)), "date_id", "left")
        .join(broadcast(consents), year_of() == col("consent_year"), "left")
        .select(
            *READING_KEY,
            INDEX,
            yoy_change.alias("rent_change_pct"),
            "num_listings",
            "avg_asking_price",
            "days_on_market",
            rate,
            affordability_index(col(INDEX), rate).alias("rent_affordability"),
            affordability_index(col("avg_asking_price"), rate).alias(
                "price_affordability"
            ),
            "supply_gap",
            when(yoy_change.isNotNull(), pressure).alias("supply_pressure"),
        )
    )


@job
def mart_regional_market(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build, store and return the mart that joins rents, listings, rates and consents."""
    listings = build_corrected_listing_facts(
        read_sightings(spark, data_dir), STAGED_RENTS.read(spark, data_dir)
    )
    market = build_regional_market(
        read_monthly_index(spark, data_dir),
        checkpoint_to_parquet(listings),
        star.fact_mortgage(spark, data_dir),
        STAGED_CONSENTS.read(spark, data_dir),
    )
    return Warehouse(spark, location).store(Layer.MARTS, "mart_regional_market", market)
