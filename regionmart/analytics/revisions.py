"""Rent revision statistics across releases, showing when a month's reading becomes reliable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lag, when

from regionmart.functions.numeric import percent_change
from regionmart.functions.periods import first_day, month_start, calendar_months_between
from regionmart.jobs import job
from regionmart.models.rent_series import (
    INDEX,
    READING_KEY,
    UPDATE_ORDER,
    get_valid_readings,
)
from regionmart.operators.latest import latest
from regionmart.sources.tables import read_table

# Larger changes are treated as data entry errors or their corrections, not as revisions.
ENTRY_ERROR_THRESHOLD_PCT = 25


def build_revision_profile(updates: DataFrame) -> DataFrame:
    """Summarise release-to-release changes by the age of the reading in months.

    Updates are deduplicated to the latest per reading and release, so each window partition has
    one row per release month.
    """
    readings = (
        get_valid_readings(updates, UPDATE_ORDER)
        .where(col(INDEX) > 0)
        .select(
            *READING_KEY,
            month_start("release_month").alias("release"),
            *UPDATE_ORDER,
            INDEX,
        )
    )
    previous_index = lag(INDEX).over(
        Window.partitionBy(*READING_KEY).orderBy("release")
    )
    change_pct = percent_change(col("before"), col(INDEX))
    revision_pct = when(F.abs(change_pct) <= ENTRY_ERROR_THRESHOLD_PCT, change_pct)
    return (
        latest(readings, [*READING_KEY, "release"], UPDATE_ORDER)
        .withColumn("before", previous_index)
        .where("before IS NOT NULL")
        .groupBy(calendar_months_between(first_day(), "release").alias("age_months"))
        .agg(
            count("*").alias("restated"),
            count_if(revision_pct != 0).alias("revised"),
            count_if(revision_pct.isNull()).alias("slips"),
            avg(revision_pct).alias("mean_change_pct"),
            avg(F.abs(revision_pct)).alias("mean_size_pct"),
        )
    )


@job
def rental_revision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency, magnitude and direction of rent revisions by reading age."""
    return build_revision_profile(read_table(spark, data_dir, "rental_updates"))
