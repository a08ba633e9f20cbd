"""Market segmentation: cluster regions with similar rent growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, sort_array, when

from regionmart.analytics.rents import with_change_metrics
from regionmart.functions.numeric import array_median
from regionmart.functions.periods import year_of
from regionmart.jobs import job
from regionmart.models.rent_series import read_monthly_index
from regionmart.operators.clustering import k_means
from regionmart.storage.scratch import checkpoint_to_parquet

DEFAULT_PROFILE_YEARS = range(2020, 2025)


def cluster_regions(
    monthly: DataFrame,
    years: Sequence[int] = DEFAULT_PROFILE_YEARS,
    num_clusters: int = 4,
) -> DataFrame:
    """Cluster regions by median annual growth in each of `years`, dropping those missing any year."""
    year_by_feature = {f"growth_{year}": year for year in years}

    def median_growth(year: int) -> Column:
        changes = collect_list(when(year_of() == year, col("yoy_change_pct")))
        return array_median(sort_array(changes))

    profiles = checkpoint_to_parquet(
        with_change_metrics(monthly)
        .groupBy("region")
        .agg(
            *(median_growth(year).alias(name) for name, year in year_by_feature.items())
        )
        .dropna()
    )
    return k_means(profiles, list(year_by_feature), num_clusters).select(
        "region",
        (sum(map(col, year_by_feature)) / len(year_by_feature)).alias(
            "mean_growth_pct"
        ),
        col("cluster").alias("segment"),
        "distance",
    )


@job
def region_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regions into four market segments by rent growth."""
    return cluster_regions(read_monthly_index(spark, data_dir))
