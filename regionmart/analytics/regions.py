"""Reports comparing rents and listings by region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, first, isnull, when

from regionmart.analytics.rents import with_change_metrics
from regionmart.jobs import job
from regionmart.models.rent_series import read_monthly_index
from regionmart.models.star import fact_listings
from regionmart.operators.latest import latest
from regionmart.operators.series import month_ordered_window


def build_scorecard(monthly: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the latest monthly rent and listing metrics for every region that has either."""
    rents = with_change_metrics(monthly.where("region != ''")).selectExpr(
        "region", "date_id AS rental_date_id", "rental_price_index", "yoy_change_pct"
    )
    listing_metrics = listings.selectExpr(
        "region", "date_id AS listings_date_id", "num_listings", "avg_asking_price"
    )
    coverage = (
        when(isnull("listings_date_id"), "rental_only")
        .when(isnull("rental_date_id"), "listings_only")
        .otherwise("both")
    )
    return (
        latest(rents, ["region"], ["rental_date_id"])
        .join(
            latest(listing_metrics, ["region"], ["listings_date_id"]), "region", "full"
        )
        .select(
            "region",
            coverage.alias("coverage"),
            *rents.columns[1:],
            *listing_metrics.columns[1:],
        )
    )


def compare_price_and_rent_indexes(
    monthly: DataFrame, listings: DataFrame
) -> DataFrame:
    """Compare asking prices and rents, rebased to 100 in each region's first month with both."""

    def get_base_value(column: str) -> Column:
        return first(column).over(month_ordered_window())

    def rebase(column: str) -> Column:
        return 100 * (col(column) / get_base_value(column))

    return (
        listings.where("avg_asking_price IS NOT NULL")
        .join(monthly, ["region", "date_id"])
        .select(
            "region",
            "date_id",
            get_base_value("date_id").alias("base_date_id"),
            rebase("avg_asking_price").alias("price_index"),
            rebase("rental_price_index").alias("rent_index"),
        )
        .withColumn("price_to_rent", 100 * col("price_index") / col("rent_index"))
    )


@job
def region_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per region with its latest rent and listing metrics."""
    return build_scorecard(
        read_monthly_index(spark, data_dir), fact_listings(spark, data_dir)
    )


@job
def price_to_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare asking price growth with rent growth in each region.

    Both series are rebased to 100 in the first month in which the region has both.
    """
    return compare_price_and_rent_indexes(
        read_monthly_index(spark, data_dir), fact_listings(spark, data_dir)
    )
