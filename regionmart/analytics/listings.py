"""Listing inventory reports: flows, prices, time on market and relistings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lag,
    least,
    lit,
    percentile_approx,
    product,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    year,
)

from regionmart.functions.numeric import positive_or_null
from regionmart.functions.periods import (
    date_id_of,
    day_of,
    shift_date_id,
    week_start,
    year_of,
)
from regionmart.jobs import job
from regionmart.models.sightings import (
    SIGHTING_ORDER,
    counted_sightings,
    standardise_regions,
    get_monthly_sightings,
    read_sightings,
)
from regionmart.operators.columns import duplicate_rows_if
from regionmart.operators.components import EDGES_PER_TASK, connected_components
from regionmart.operators.joins import lookup_join
from regionmart.operators.latest import latest
from regionmart.operators.quantiles import exact_quantiles
from regionmart.operators.series import (
    MONTH,
    month_ordered_window,
    value_at_month_offset,
    with_month_number,
)
from regionmart.operators.subtotals import compute_subtotals
from regionmart.storage.scratch import checkpoint_to_parquet

QUARTILES = {"lower_quartile": 0.25, "median_price": 0.5, "upper_quartile": 0.75}
PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
ACTIVE_LISTING_GRAINS = {
    "region_year": ("region", "year"),
    "region": ("region",),
    "year": ("year",),
    "total": (),
}

# A listing missing from at most this many of the latest weekly extracts may still be for sale.
GRACE_WEEKS = 2

# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000

# A sketch retains 2^14 hashes: exact up to that many listings, with about 0.8% error above that.
SKETCH_BITS = 14


def _property_type_or_unknown() -> Column:
    return coalesce("property_type", lit("unknown")).alias("property_type")


def compute_inventory_flows(sightings: DataFrame) -> DataFrame:
    """Count new, continuing, returning and departed listings and price cuts by month and region."""
    listing_key = ["listing_id"]
    region = col("region")
    price = positive_or_null("asking_price")
    transitions = with_month_number(
        counted_sightings(sightings, "asking_price")
    ).select(
        "date_id",
        "region",
        lag(MONTH).over(month_ordered_window(listing_key)).isNull().alias("is_new"),
        region.eqNullSafe(value_at_month_offset(region, -1, listing_key)).alias(
            "continues"
        ),
        region.eqNullSafe(value_at_month_offset(region, 1, listing_key)).alias("stays"),
        (price < value_at_month_offset(price, -1, listing_key)).alias("is_cheaper"),
    )
    status_conditions = {
        "new_listings": "is_new",
        "continuing_listings": "continues",
        "returning_listings": "NOT (is_new OR continues)",
    }
    # Emit a second row for each listing that leaves, counted as a departure in the next month.
    flow_events = transitions.withColumn("has_left", duplicate_rows_if(~col("stays")))

    def count_active(condition: str) -> Column:
        return expr(f"count_if(NOT has_left AND {condition})")

    max_date_id = get_monthly_sightings(sightings).agg(F.max("date_id")).scalar()
    return (
        flow_events.groupBy(
            shift_date_id("date_id", col("has_left").cast("int")).alias("date_id"),
            "region",
        )
        .agg(
            *(
                count_active(condition).alias(name)
                for name, condition in status_conditions.items()
            ),
            count_if("has_left").alias("departed_listings"),
            count_active("continues AND is_cheaper").alias("price_cuts"),
        )
        .where(col("date_id") <= max_date_id)
    )


def compute_price_quartiles(sightings: DataFrame) -> DataFrame:
    """Compute exact price quartiles by region and year, using one price per listing and month."""
    prices = (
        counted_sightings(sightings, "asking_price")
        .where("asking_price > 0")
        .withColumn("year", year_of())
    )
    quartiles = exact_quantiles(prices, ["region", "year"], "asking_price", QUARTILES)
    return quartiles.withColumnRenamed("count", "prices")


def compute_survival_curves(sightings: DataFrame) -> DataFrame:
    """Compute a Kaplan-Meier survival curve over weeks on market for each property type."""
    cutoff_week = week_start(sightings.agg(F.max("seen_at")).scalar())
    listings = (
        sightings.groupBy("listing_id")
        .agg(
            F.min("seen_at").alias("first_seen"),
            F.max(struct(*SIGHTING_ORDER, "property_type")).alias("last"),
        )
        .select("first_seen", "last.*")
    )
    last_seen_week = week_start("seen_at")
    is_censored = datediff(cutoff_week, last_seen_week) <= 7 * GRACE_WEEKS
    weeks = (datediff(last_seen_week, week_start("first_seen")) / 7 + 1).cast("int")
    durations = listings.groupBy(_property_type_or_unknown(), weeks.alias("weeks")).agg(
        count_if(~is_censored).alias("ended"), count_if(is_censored).alias("still_open")
    )
    type_window = Window.partitionBy("property_type")
    at_risk = F.sum(col("ended") + col("still_open")).over(
        type_window.orderBy(desc("weeks"))
    )
    survival = product(1 - col("ended") / col("at_risk")).over(
        type_window.orderBy("weeks")
    )
    return durations.withColumn("at_risk", at_risk).select(
        "property_type",
        "weeks",
        "at_risk",
        "ended",
        "still_open",
        survival.alias("survival"),
    )


def chain_listings(
    sightings: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each listing with the size and date range of its relisting chain."""
    edges = sightings.select("listing_id", "relisted_from")
    components = connected_components(edges, edges_per_task)
    date_ranges = sightings.groupBy("listing_id").agg(
        day_of(F.min("seen_at")).alias("first_seen"),
        day_of(F.max("seen_at")).alias("last_seen"),
    )
    components = components.toDF("listing_id", "component")
    listings = checkpoint_to_parquet(date_ranges.join(components, "listing_id", "left"))
    linked = listings.where("component IS NOT NULL")
    chains = linked.groupBy("component").agg(
        F.min("listing_id").alias("chain_id"),
        count("*").alias("chain_listings"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    # Most listings are unlinked, so they form singleton chains and skip both shuffles.
    singletons = listings.where("component IS NULL").selectExpr(
        "listing_id",
        "listing_id AS chain_id",
        "1L AS chain_listings",
        "first_seen",
        "last_seen",
    )
    chained = lookup_join(
        linked.select("listing_id", "component"), chains, ["component"]
    )
    return singletons.unionByName(chained.drop("component")).withColumn(
        "chain_days", datediff("last_seen", "first_seen")
    )


def build_home_facts(sightings: DataFrame) -> DataFrame:
    """Compute home counts and mean days on market (by listing and by home) per month and region.

    A home is a relisting chain, deduplicated to its latest counted sighting per month. Its days on
    market start at that listing's date or the chain's first sighting, whichever is earlier.
    """
    chains = chain_listings(sightings).select("listing_id", "chain_id", "first_seen")
    monthly_sightings = counted_sightings(sightings, "listed_on", "relisted_from").join(
        chains, "listing_id"
    )
    seen_on = day_of("seen_at")

    def mean_days_since(start_date: Column) -> Column:
        return avg(when(col("listed_on") <= seen_on, datediff(seen_on, start_date)))

    return (
        latest(monthly_sightings, ["chain_id", "date_id"], SIGHTING_ORDER)
        .groupBy("date_id", "region")
        .agg(
            count("*").alias("homes"),
            count("relisted_from").alias("relisted_homes"),
            mean_days_since(col("listed_on")).alias("listing_days"),
            mean_days_since(least("listed_on", "first_seen")).alias("home_days"),
        )
    )


def estimate_active_listings(sightings: DataFrame) -> DataFrame:
    """Estimate distinct listing counts at each of `ACTIVE_LISTING_GRAINS`.

    Builds one mergeable theta sketch per region and year. A sketch retains the smallest hashes, so
    duplicates and row order do not affect the estimate.
    """
    sketches = (
        standardise_regions(sightings)
        .groupBy("region", year(day_of("seen_at")).alias("year"))
        .agg(theta_sketch_agg("listing_id", SKETCH_BITS).alias("sketch"))
    )
    listing_count = theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS))
    return compute_subtotals(
        sketches, ACTIVE_LISTING_GRAINS, listing_count.alias("listings")
    )


def estimate_percentiles(sightings: DataFrame) -> DataFrame:
    """Estimate price percentiles per month and property type from distinct priced sightings."""
    priced = (
        sightings.where("asking_price > 0")
        .withColumn("date_id", date_id_of("seen_at"))
        .select("sighting_id", "date_id", _property_type_or_unknown(), "asking_price")
        .distinct()
    )
    percentiles = percentile_approx(
        "asking_price", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        priced.groupBy("date_id", "property_type")
        .agg(count("*").alias("prices"), percentiles.alias("spread"))
        .withColumns({name: col("spread")[i] for i, name in enumerate(PERCENTILES)})
        .drop("spread")
    )


@job
def listing_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly inflows and outflows of each region's listing inventory.

    Listings are classified as new, continuing in the same region, returning or departed.
    """
    return compute_inventory_flows(read_sightings(spark, data_dir))


@job
def asking_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and quartile asking prices, which are robust to data entry errors.

    Results are exact, per region and year, and use each listing's latest price in each month.
    """
    return compute_price_quartiles(read_sightings(spark, data_dir))


@job
def time_on_market_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time on market, accounting for listings that are still open.

    Returns a Kaplan-Meier curve per property type. Listings seen in the last three weeks of the
    data are treated as still open (right-censored).
    """
    return compute_survival_curves(read_sightings(spark, data_dir))


@job
def relisting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link relistings into chains so that a new listing id doesn't reset days on market.

    Returns one row per listing. A chain can be any length and is identified by its smallest
    observed listing id.
    """
    return chain_listings(read_sightings(spark, data_dir))


@job
def homes_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count homes for sale by region and month, with days on market measured across relistings."""
    return build_home_facts(read_sightings(spark, data_dir))


@job
def approx_active_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct listings by region and year, with subtotals; monthly counts aren't additive.

    Counts are exact up to 16,384 listings, and typically within 1% above that.
    """
    return estimate_active_listings(read_sightings(spark, data_dir))


@job
def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate national asking price percentiles by month and property type.

    Each percentile is an observed price within 0.1% of the target rank.
    """
    return estimate_percentiles(read_sightings(spark, data_dir))
