"""Star schema: a month dimension, the supply, mortgage and listing facts, and their mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, ceil, col, count, datediff, when

from regionmart.functions.numeric import positive_or_null
from regionmart.functions.periods import date_id_of, day_of, year_of
from regionmart.jobs import job
from regionmart.models.affordability import (
    DEFAULT_RULES,
    MartRules,
    affordability_index,
)
from regionmart.models.sightings import (
    counted_sightings,
    get_monthly_sightings,
    read_sightings,
)
from regionmart.models.staging import STAGED_CONSENTS, STAGED_RATES
from regionmart.operators.columns import union_by_name
from regionmart.operators.series import build_month_spine
from regionmart.storage.scratch import checkpoint_to_parquet
from regionmart.storage.warehouse import Layer, Warehouse
from regionmart.vocabulary import DWELLING_TYPES

LISTING_MART = "mart_listing_affordability"
LISTING_FACT_SCHEMA = (
    "date_id int, region string, avg_asking_price double, num_listings bigint, "
    "days_on_market double"
)
LISTING_MART_SCHEMA = (
    "date_id int, region string, avg_asking_price double, one_year_rate double, "
    "consents_issued double, affordability_index double, supply_gap double"
)

# The sighting columns that the listings fact is computed from, besides region and time.
LISTING_FACT_INPUTS = ("asking_price", "listed_on")


def build_supply_facts(consents: DataFrame) -> DataFrame:
    """Unpivot staged consents by dwelling type, dated to January of each year.

    Floor area and value cover all types, so they are set only on the `all_dwellings` row.
    """
    is_total = col("dwelling_type") == "all_dwellings"
    return consents.unpivot(
        ["consent_year", "floor_area_000sqm", "value_million_nzd"],
        [*DWELLING_TYPES, "all_dwellings"],
        "dwelling_type",
        "consents_issued",
    ).select(
        (col("consent_year") * 100 + 1).alias("date_id"),
        "dwelling_type",
        "consents_issued",
        when(is_total, col("floor_area_000sqm")).alias("floor_area"),
        when(is_total, col("value_million_nzd")).alias("value"),
    )


def build_mortgage_facts(rates: DataFrame) -> DataFrame:
    """Average staged rates per month, term and series. Missing months are not forward-filled."""
    return (
        rates.where(
            "rate_date IS NOT NULL AND rate_pct IS NOT NULL AND series IS NOT NULL"
        )
        .groupBy(date_id_of("rate_date").alias("date_id"), "term", "series")
        .agg(avg("rate_pct").alias("rate_pct"), count("*").alias("readings"))
    )


def listing_measures(
    seen_at: Column, asking_price: Column, listed_on: Column
) -> list[Column]:
    """Return the listings fact's aggregate expressions, for one sighting per listing and month."""
    days_on_market = datediff(day_of(seen_at), listed_on)
    return [
        avg(positive_or_null(asking_price)).alias("avg_asking_price"),
        count(seen_at).alias("num_listings"),
        avg(when(days_on_market >= 0, days_on_market)).alias("days_on_market"),
    ]


def summarise_listings(latest_sightings: DataFrame) -> DataFrame:
    measures = listing_measures(col("seen_at"), col("asking_price"), col("listed_on"))
    return latest_sightings.groupBy("date_id", "region").agg(*measures)


def build_listing_facts(sightings: DataFrame) -> DataFrame:
    """Compute listing count, mean asking price and mean days on market per month and region."""
    return summarise_listings(counted_sightings(sightings, *LISTING_FACT_INPUTS))


def build_time_dimension(*facts: DataFrame) -> DataFrame:
    """Return one row per month from the earliest to the latest `date_id` in the facts."""
    month = col("date_id") % 100
    return build_month_spine(
        union_by_name(fact.select("date_id") for fact in facts)
    ).select(
        "date_id",
        year_of().alias("year"),
        month.alias("month"),
        ceil(month / 3).cast("int").alias("quarter"),
    )


def get_benchmark_rates(
    mortgage: DataFrame, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Return each month's `one_year_rate`. At most one row per month, so safe to broadcast."""
    return mortgage.where(rules.is_benchmark()).selectExpr(
        "date_id", "rate_pct AS one_year_rate"
    )


def with_supply(listings: DataFrame, supply: DataFrame) -> DataFrame:
    """Allocate annual national consents evenly across months, then to regions by listing share.

    `listings` is read twice, so it should be materialised. Both lookups are safe to broadcast, as
    they have at most one row per month or year.
    """
    monthly_totals = listings.groupBy("date_id").agg(
        F.sum("num_listings").alias("all_listings")
    )
    yearly_consents = supply.where("dwelling_type = 'all_dwellings'").select(
        year_of().alias("year"), col("consents_issued").alias("yearly_consents")
    )
    return (
        listings.join(broadcast(monthly_totals), "date_id")
        .join(broadcast(yearly_consents), year_of() == col("year"), "left")
        .withColumn("listing_share", col("num_listings") / col("all_listings"))
        .withColumn(
            "consents_issued", col("listing_share") * (col("yearly_consents") / 12)
        )
        .withColumn("supply_gap", col("consents_issued") - col("num_listings"))
    )


def listing_affordability(
    listings: DataFrame, mortgage: DataFrame, supply: DataFrame
) -> DataFrame:
    """Build the listing-price mart from the three facts, at the grain of the listings fact."""
    price = col("avg_asking_price")
    rate = col("one_year_rate")
    return (
        with_supply(listings, supply)
        .join(broadcast(get_benchmark_rates(mortgage)), "date_id", "left")
        .select(
            "date_id",
            "region",
            price,
            rate,
            "consents_issued",
            affordability_index(price, rate).alias("affordability_index"),
            "supply_gap",
        )
    )


@job
def fact_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly consents in long format, by dwelling type."""
    return build_supply_facts(STAGED_CONSENTS.read(spark, data_dir))


@job
def fact_mortgage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rate per month, term and series."""
    return build_mortgage_facts(STAGED_RATES.read(spark, data_dir))


@job
def fact_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly sightings to region and month, counting each listing once per month.

    Region, price and days on market come from the listing's latest sighting in the month.
    Non-positive prices and negative days are excluded from the means.
    """
    return build_listing_facts(read_sightings(spark, data_dir))


@job
def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the month dimension spanning the three facts.

    Listing months are taken directly from the sightings to avoid a shuffle.
    """
    listing_months = get_monthly_sightings(read_sightings(spark, data_dir))
    supply = fact_supply(spark, data_dir)
    mortgage = fact_mortgage(spark, data_dir)
    return build_time_dimension(supply, mortgage, listing_months)


@job
def supply_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute allocated consents minus active listings per region and month.

    Consents are national and yearly, so each month's twelfth is allocated by listing share.
    """
    listings = fact_listings(spark, data_dir).select(
        "date_id", "region", "num_listings"
    )
    return with_supply(
        checkpoint_to_parquet(listings), fact_supply(spark, data_dir)
    ).select(*listings.columns, "listing_share", "consents_issued", "supply_gap")


@job
def mart_listing_affordability(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the listing-price mart, overwrite the stored table and return it.

    Each row of the listings fact gets its price divided by the one-year rate, and its supply gap.
    """
    listings = checkpoint_to_parquet(fact_listings(spark, data_dir))
    mortgage = fact_mortgage(spark, data_dir)
    supply = fact_supply(spark, data_dir)
    mart = listing_affordability(listings, mortgage, supply)
    return Warehouse(spark, location).store(Layer.MARTS, LISTING_MART, mart)
