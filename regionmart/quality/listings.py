"""Checks on the listings feed: row-level expectations, missing pages and unmatched region names."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from regionmart.functions.numeric import positive_or_null, ratio
from regionmart.functions.periods import date_id_of, week_start
from regionmart.jobs import job
from regionmart.models.sightings import standardise_regions, read_sightings
from regionmart.models.staging import STAGED_RENTS
from regionmart.operators.columns import union_by_name
from regionmart.operators.spelling import find_one_edit_matches
from regionmart.sources.listing_api import LOADED, parse_responses
from regionmart.sources.tables import read_table
from regionmart.storage.scratch import checkpoint_to_parquet

# Maps each rule to its SQL failure condition. A row passes if the condition evaluates to null.
ROW_RULES = {
    "region_present": "region IS NULL OR trim(region) = ''",
    "price_positive": "asking_price <= 0",
    "price_when_asking": "price_method = 'asking' AND asking_price IS NULL",
    "bedrooms_in_range": "bedrooms NOT BETWEEN 0 AND 20",
    "listed_before_seen": "listed_on > CAST(seen_at AS DATE)",
}
ONCE_PER_WEEK = "once_per_week"

# Aggregating this many sightings uses about 270 MB of memory per task.
SIGHTINGS_PER_TASK = 1_000_000


def validate_sightings(sightings: DataFrame) -> DataFrame:
    """Count the distinct sightings checked and failed, per month and rule.

    Only the first sighting per listing and week passes `once_per_week`, so its failure count is the
    total minus those first sightings. They are found with a salted two-stage aggregation, so one
    listing's rows need not all go to a single task.

    Nearly every sighting forms its own group and is far larger in task memory than in the
    compressed shuffle data that Spark uses to size tasks. The rows are therefore counted and
    repartitioned into one partition per `SIGHTINGS_PER_TASK` rows before grouping.
    """
    parallelism = sightings.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(sightings.count() / SIGHTINGS_PER_TASK))
    dated = sightings.withColumns(
        {"date_id": date_id_of("seen_at"), "week": week_start("seen_at")}
    )
    failure_flags = (
        expr(condition).alias(rule) for rule, condition in ROW_RULES.items()
    )
    flagged = dated.select("sighting_id", "date_id", *failure_flags)
    deduplicated = flagged.repartition(num_partitions, "sighting_id").distinct()
    salted = dated.withColumn(
        "part", pmod(xxhash64("sighting_id"), lit(num_partitions))
    )
    candidates = _get_first_sightings(
        salted, ["listing_id", "week", "part"], num_partitions
    )
    first_sightings = _get_first_sightings(
        candidates, ["listing_id", "week"], num_partitions
    )
    monthly_counts = (
        union_by_name([deduplicated, first_sightings.select("date_id", "listing_id")])
        .groupBy("date_id")
        .agg(
            count("sighting_id").alias("checked"),
            *(count_if(rule).alias(rule) for rule in ROW_RULES),
            (count("sighting_id") - count("listing_id")).alias(ONCE_PER_WEEK),
        )
    )
    return monthly_counts.unpivot(
        ["date_id", "checked"], [*ROW_RULES, ONCE_PER_WEEK], "rule_name", "failed"
    ).selectExpr(
        "date_id", "rule_name", "checked", "failed", "failed / checked AS failed_share"
    )


def _get_first_sightings(
    df: DataFrame, keys: list[str], num_partitions: int
) -> DataFrame:
    """Return each key's minimum `sighting_id` and its `date_id`, using `num_partitions` tasks."""
    repartitioned = df.select(*keys, "sighting_id", "date_id").repartition(
        num_partitions, *keys
    )
    return repartitioned.groupBy(*keys).agg(
        F.min("sighting_id").alias("sighting_id"),
        min_by("date_id", "sighting_id").alias("date_id"),
    )


def check_pull_completeness(responses: DataFrame) -> DataFrame:
    """Compare received listings with API-reported totals for each week from first to last pull.

    Pages are numbered from 1, so gaps before the last loaded page can be counted. `missing_pages`
    also includes the minimum number of pages needed for any other expected entries. A pull
    `is_complete` if it has pages and none are missing. With no pages, `missing_pages` is null.
    """
    is_loaded = col("outcome") == LOADED
    is_first_row = zeroifnull("entry_idx") == 0
    page = when(is_loaded, positive_or_null("page"))
    expected = F.max(when(is_loaded, col("total")))
    received = count_distinct("listing_id")
    missing_entries = expected.cast("double") - count_distinct(page, "entry_idx")
    page_size = zeroifnull(F.max("entry_idx")) + 1
    missing_pages = greatest(
        F.max(page) - count_distinct(page), ceil(missing_entries / page_size)
    )
    pulls = checkpoint_to_parquet(
        parse_responses(responses.distinct())
        .groupBy(week_start("fetched_at").alias("pull_week"))
        .agg(
            count_if(is_first_row).alias("responses"),
            count_if(is_first_row & ~is_loaded).alias("failed_responses"),
            count_distinct(page).alias("loaded_pages"),
            when(count(page) > 0, missing_pages).alias("missing_pages"),
            expected.alias("announced_listings"),
            received.alias("received_listings"),
            ratio(received, expected).alias("coverage"),
        )
    )
    weeks = pulls.selectExpr(
        "explode(sequence(min(pull_week), max(pull_week), INTERVAL 7 DAYS))"
    )
    return (
        weeks.toDF("pull_week")
        .join(pulls, "pull_week", "left")
        .fillna(
            0, ["responses", "failed_responses", "loaded_pages", "received_listings"]
        )
        .withColumn("is_complete", col("missing_pages").eqNullSafe(0))
    )


def match_regions(sightings: DataFrame, rents: DataFrame) -> DataFrame:
    """Match each listing region name to a rent region, either exactly or within one edit."""
    listing_regions = (
        standardise_regions(sightings).select("region", "sighting_id").distinct()
    )
    rent_regions = rents.where("region != ''").select("region")
    regions = checkpoint_to_parquet(
        union_by_name([listing_regions, rent_regions])
        .groupBy("region")
        .agg(
            count("sighting_id").alias("sightings"),
            bool_or(isnull("sighting_id")).alias("is_known"),
        )
    )
    is_known = col("is_known")
    candidate_count = zeroifnull("candidates")
    fuzzy_matches = find_one_edit_matches(
        regions.where(~is_known).select("region"),
        regions.where(is_known).select("region"),
    )
    match_kind = (
        when(is_known, "exact")
        .when(candidate_count == 0, "none")
        .when(candidate_count == 1, "near")
        .otherwise("ambiguous")
    )
    return (
        regions.where("sightings > 0")
        .join(fuzzy_matches, col("region") == col("name"), "left")
        .select(
            "region",
            "sightings",
            match_kind.alias("match_kind"),
            when(is_known, col("region"))
            .otherwise(col("nearest"))
            .alias("rental_region"),
            when(is_known, 1).otherwise(candidate_count).alias("candidates"),
        )
    )


@job
def listing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly failure counts for each expectation on the listings feed.

    A redelivered sighting counts once, and one sighting can fail several rules.
    """
    return validate_sightings(read_sightings(spark, data_dir))


@job
def listing_pull_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incomplete or missing weekly pulls, which can make listings appear to be delisted."""
    return check_pull_completeness(read_table(spark, data_dir, "listing_responses"))


@job
def region_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map listing region names to rent index regions, tolerating one typo.

    `match_kind` is 'exact', 'near' (one candidate), 'ambiguous' (several candidates) or 'none'.
    """
    return match_regions(
        read_sightings(spark, data_dir), STAGED_RENTS.read(spark, data_dir)
    )
