"""Tests that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import lit

from regionmart.analytics import listings
from regionmart.quality.profile import (
    PROFILED_TABLES,
    approx_raw_profile,
    profile_columns,
)
from tests.support import assert_same_rows, query, get_sample_dir


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir) -> str:
    return get_sample_dir("sf0.1") if request.param == "sample" else odd_dir


def near(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_listing_estimates_are_within_tolerance_at_every_grain(
    spark, data_dir
):
    exact_result = query(
        data_dir,
        """
        SELECT region, year(seen_at) AS year, count(DISTINCT listing_id)
        FROM located_sightings GROUP BY CUBE (region, year)
        """,
        using=["located_sightings"],
    )
    estimates = listings.approx_active_listings(spark, data_dir).collect()
    assert {(row.region, row.year): row.listings for row in estimates} == {
        (region, year): near(count) for region, year, count in exact_result.fetchall()
    }
    for row in estimates:
        grouping_columns = tuple(
            name for name in ("region", "year") if row[name] is not None
        )
        assert grouping_columns == listings.ACTIVE_LISTING_GRAINS[row.grain]


def test_duplicate_sightings_do_not_change_high_cardinality_estimate(spark):
    sightings_df = spark.range(100_000).selectExpr(
        "id AS listing_id", "'North' AS region", "TIMESTAMP_NTZ '2024-01-01' AS seen_at"
    )
    assert_same_rows(
        listings.estimate_active_listings(
            sightings_df.union(sightings_df).repartition(3)
        ),
        listings.estimate_active_listings(sightings_df),
    )


def test_percentiles_are_observed_prices_within_one_percent_rank_error(spark, data_dir):
    exact_result = query(
        data_dir,
        """
        SELECT (date_id, coalesce(property_type, 'unknown')), list_sort(list(asking_price))
        FROM sightings WHERE asking_price > 0 GROUP BY ALL
        """,
        using=["sightings"],
    )
    prices_by_group = dict(exact_result.fetchall())
    for row in listings.approx_price_percentiles(spark, data_dir).collect():
        prices = prices_by_group.pop((row.date_id, row.property_type))
        assert row.prices == len(prices)
        for name, quantile in listings.PERCENTILES.items():
            lower_rank = bisect_left(prices, row[name])
            upper_rank = bisect_right(prices, row[name])
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.01) * len(prices) + 1
            assert upper_rank >= (quantile - 0.01) * len(prices) - 1
    assert not prices_by_group


def test_column_profiles_are_exact_except_for_distinct_count(spark, data_dir):
    expected = {}
    for table in PROFILED_TABLES:
        for column, values in query(data_dir, f"FROM {table}").fetchnumpy().items():
            non_nulls = [value for value in values.tolist() if value is not None]
            max_length = max(
                (len(value) for value in non_nulls if isinstance(value, str)),
                default=None,
            )
            null_count = len(values) - len(non_nulls)
            expected[table, column] = (
                len(values),
                null_count,
                max_length,
                near(len(set(non_nulls))),
            )
    assert {
        row[:2]: row[2:] for row in approx_raw_profile(spark, data_dir).collect()
    } == expected


def test_profiles_empty_table(spark):
    empty_df = spark.range(0).withColumn("text", lit("a"))
    assert_same_rows(
        profile_columns(empty_df), [("id", 0, 0, None, 0), ("text", 0, 0, None, 0)]
    )
