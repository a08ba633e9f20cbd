"""Transformations of the weekly listing sightings, shared by fact tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim

from regionmart.functions.periods import date_id_of, week_start
from regionmart.functions.text import normalise_region
from regionmart.operators.latest import latest
from regionmart.sources.tables import read_table

# Chronological sort key for a listing's sightings. Redelivered rows are exact duplicates.
SIGHTING_ORDER = ("seen_at", "sighting_id")


def read_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_snapshots")


def standardise_regions(sightings: DataFrame) -> DataFrame:
    """Drop sightings with a null or blank region and normalise the region names."""
    return _drop_blank_regions(sightings).withColumn("region", normalise_region())


def get_monthly_sightings(sightings: DataFrame, *columns: str) -> DataFrame:
    """Select the keys, `date_id`, normalised region and `columns` of sightings with a region."""
    return _select_with_date_id(standardise_regions(sightings), *columns)


def counted_sightings(sightings: DataFrame, *columns: str) -> DataFrame:
    """Return the latest sighting per listing and month, ignoring those without a region."""
    monthly = _select_with_date_id(_drop_blank_regions(sightings), *columns)
    latest_per_month = latest(monthly, ["listing_id", "date_id"], SIGHTING_ORDER)
    return latest_per_month.withColumn("region", normalise_region())


def get_latest_per_week(sightings: DataFrame, *columns: str) -> DataFrame:
    """Return the latest sighting per listing and `week_start`."""
    weekly = sightings.select(
        "listing_id",
        week_start("seen_at").alias("week_start"),
        *SIGHTING_ORDER,
        *columns,
    )
    return latest(weekly, ["listing_id", "week_start"], SIGHTING_ORDER)


def _drop_blank_regions(sightings: DataFrame) -> DataFrame:
    return sightings.where(trim("region") != "")


def _select_with_date_id(sightings: DataFrame, *columns: str) -> DataFrame:
    return sightings.select(
        "listing_id",
        date_id_of("seen_at").alias("date_id"),
        *SIGHTING_ORDER,
        "region",
        *columns,
    )
