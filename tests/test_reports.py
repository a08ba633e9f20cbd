"""Tests for the reports, using small inputs with hand-calculated expected results."""

from __future__ import annotations

import json

import pytest

from regionmart.analytics import (
    affordability,
    listings,
    market,
    rents,
    repayments,
    sensitivity,
)
from regionmart.analytics.revisions import build_revision_profile
from regionmart.operators.series import with_month_number
from regionmart.quality.listings import match_regions, check_pull_completeness
from regionmart.quality.rents import find_month_gaps, find_outliers
from regionmart.vocabulary import BENCHMARK_SERIES, BENCHMARK_TERM
from tests.builders import day, make_response, make_sighting, update
from tests.support import assert_same_rows, frame


def date_id(months_from_2023: int) -> int:
    return 202301 + months_from_2023 // 12 * 100 + months_from_2023 % 12


@pytest.fixture
def monthly(spark):
    """Return a factory for regional index series from January 2023; `None` omits a month."""

    def build(**values_by_region: list):
        rows = [
            (region, date_id(month), value)
            for region, values in values_by_region.items()
            for month, value in enumerate(values)
            if value is not None
        ]
        return with_month_number(
            frame(spark, "region string, date_id int, rental_price_index double", rows)
        )

    return build


@pytest.fixture
def mortgage(spark):
    def build(rates: dict[int, float]):
        rows = [
            (month, BENCHMARK_TERM, BENCHMARK_SERIES, rate)
            for month, rate in rates.items()
        ]
        return frame(
            spark, "date_id int, term string, series string, rate_pct double", rows
        )

    return build


@pytest.fixture
def facts(spark):
    schema = "region string, date_id int, num_listings bigint, avg_asking_price double"
    return lambda *rows: frame(spark, schema, [("A", *row) for row in rows])


@pytest.fixture
def sightings(spark):
    return lambda *rows: frame(spark, "listing_snapshots", rows)


def test_gaps_are_detected_and_linearly_interpolated(monthly):
    series_df = monthly(A=[None, 100, None, None, 130])
    assert_same_rows(
        find_month_gaps(series_df), [("A", day("2023-03-01"), day("2023-04-01"), 2)]
    )
    assert_same_rows(
        rents.fill_gaps(series_df).drop("region", "date_id"),
        [(100.0, False), (110.0, True), (120.0, True), (130.0, False)],
    )


def test_outlier_detection_flags_decimal_error_but_not_adjacent_months(monthly):
    outliers_df = find_outliers(
        monthly(A=[100, 101, 1020, 103, 104], B=[100, 100, 125, 100])
    )
    assert_same_rows(outliers_df, [("A", 202303, 1020.0, 102.0, 10.0, 4)])


def test_seasonal_adjustment_flattens_purely_seasonal_series(monthly):
    adjusted_df = rents.adjust_seasonally(monthly(A=[90, 110, 95, 105] * 6))
    assert [row.adjusted_index for row in adjusted_df.collect()] == pytest.approx(
        [100] * 24
    )


def test_holt_smoothing_handles_missing_months(monthly):
    assert_same_rows(
        rents.apply_holt_smoothing(monthly(A=[100, 120, None, 132])).drop("region"),
        [
            (202301, None, 100.0, 0.0),
            (202302, 100.0, 110.0, 1.0),
            (202304, 112.0, 122.0, 1.5),
        ],
    )


def test_adding_a_region_does_not_shift_chain_linked_index(monthly):
    national_df = rents.build_chain_linked_index(
        monthly(A=[100, 110, 110], B=[None, 5_000, 20_000])
    )
    assert_same_rows(
        national_df,
        [(202301, 0, 1.0, 1000.0), (202302, 1, 1.1, 1100.0), (202303, 2, 2.0, 2200.0)],
    )


def test_top_region_reports_prior_year_rank_among_all_regions(spark, monthly):
    gap = [None] * 11
    series_df = monthly(A=[30, *gap, 10], B=[30, *gap, 20], C=[10, *gap, 40])
    rates_df = frame(
        spark, "date_id int, one_year_rate double", [(202301, 5), (202401, 4)]
    )
    assert_same_rows(
        affordability.rank_regions(series_df, rates_df, places=1),
        [(202301, 1, "A", 6.0, 3, None), (202401, 1, "C", 10.0, 3, 3)],
    )


def test_sensitivity_is_regression_slope_of_pct_change_on_rate_change(facts, mortgage):
    facts_df = facts(
        (202301, 100, 9), (202302, 90, 9), (202303, 72, 9), (202304, 72, 9)
    )
    rates_df = mortgage({202301: 3, 202302: 4, 202303: 6, 202304: 6})
    assert_same_rows(
        sensitivity.compute_regional_sensitivity(facts_df, rates_df),
        [("A", 3, -10.0, -1.0, 3, 0.0, None)],
    )


def test_repayments_match_amortisation_table_and_effects_sum_to_total_change(
    facts, mortgage
):
    prices_df = facts((202301, 1, 125_000), (202401, 1, 250_000))
    rates_df = mortgage({202301: 5, 202401: 6})
    previous, current = sorted(
        repayments.compute_repayments(prices_df, rates_df).collect()
    )
    assert round(previous.monthly_repayment, 2) == 536.82
    assert round(current.monthly_repayment, 2) == 1199.10
    change = current.monthly_repayment - previous.monthly_repayment
    assert current.price_effect + current.rate_effect == pytest.approx(change)


def test_inventory_flows_track_new_listing_price_cut_delisting_and_return(sightings):
    flows_df = listings.compute_inventory_flows(
        sightings(
            make_sighting(1, 1, "2024-01-01", 500),
            make_sighting(2, 1, "2024-02-05", 450),
            make_sighting(3, 1, "2024-04-01", 400),
        )
    )
    assert_same_rows(
        flows_df.drop("region"),
        [
            (202401, 1, 0, 0, 0, 0),
            (202402, 0, 1, 0, 0, 1),
            (202403, 0, 0, 0, 1, 0),
            (202404, 0, 0, 1, 0, 0),
        ],
    )


def test_survival_curves_treat_active_listings_as_right_censored(sightings):
    snapshots = [
        (1, "01-01"),
        (2, "01-01"),
        (2, "01-15"),
        (3, "03-04"),
        (4, "01-01"),
        (4, "02-19"),
    ]
    rows = (
        make_sighting(n, listing_id, f"2024-{month_day}")
        for n, (listing_id, month_day) in enumerate(snapshots)
    )
    assert_same_rows(
        listings.compute_survival_curves(sightings(*rows)).drop("property_type"),
        [(1, 4, 1, 1, 0.75), (3, 2, 1, 0, 0.375), (8, 1, 0, 1, 0.375)],
    )


def test_relisted_home_is_deduplicated_and_keeps_days_on_market(sightings):
    homes_df = listings.build_home_facts(
        sightings(
            make_sighting(1, 1, "2024-01-01", listed_on=day("2024-01-01")),
            make_sighting(
                2, 2, "2024-01-29", listed_on=day("2024-01-27"), relisted_from=1
            ),
        )
    )
    assert_same_rows(homes_df, [(202401, "NORTH", 1, 1, 2.0, 28.0)])


def test_misspelt_region_is_corrected_only_if_match_is_unambiguous(spark, sightings):
    names = ["North", "Nort", "Sorth", "West"]
    df = sightings(
        *(
            make_sighting(n, n, "2024-01-01", region=name)
            for n, name in enumerate(names)
        )
    )
    regions_df = frame(spark, "region string", [("NORTH",), ("SOUTH",)])
    assert_same_rows(
        match_regions(df, regions_df).select("region", "match_kind"),
        [
            ("NORTH", "exact"),
            ("NORT", "near"),
            ("SORTH", "ambiguous"),
            ("WEST", "none"),
        ],
    )
    assert_same_rows(
        market.build_corrected_listing_facts(df, regions_df).select(
            "region", "num_listings"
        ),
        [("NORTH", 2), ("SORTH", 1), ("WEST", 1)],
    )


def test_pull_is_incomplete_when_some_or_all_pages_are_missing(spark):
    def make_pull(day_of_june: int, *page_numbers: int) -> list[tuple]:
        pages = (
            {"page": n, "total": 3, "listings": [{"listing_id": n}]}
            for n in page_numbers
        )
        bodies = map(json.dumps, pages)
        fetch_date = f"2025-06-{day_of_june:02}"
        return [
            make_response(10 * day_of_june + n, body, fetch_date)
            for n, body in enumerate(bodies)
        ]

    errors = [
        make_response(1, None, "2025-06-02"),
        make_response(2, "", "2025-06-16", status=503),
    ]
    pages = [
        *make_pull(2, 1, 3, 3),
        *errors,
        *make_pull(23, 1, 2),
        *make_pull(30, 1, 2, 3),
    ]
    assert_same_rows(
        check_pull_completeness(frame(spark, "listing_responses", pages)),
        [
            (day("2025-06-02"), 4, 1, 2, 1, 3, 2, 2 / 3, False),
            (day("2025-06-09"), 0, 0, 0, None, None, 0, None, False),
            (day("2025-06-16"), 1, 1, 0, None, None, 0, None, False),
            (day("2025-06-23"), 2, 0, 2, 1, 3, 2, 2 / 3, False),
            (day("2025-06-30"), 3, 0, 3, 0, 3, 3, 1.0, True),
        ],
    )


def test_revision_profile_distinguishes_revisions_from_unchanged_values_and_decimal_errors(
    spark,
):
    updates = [
        update(month, "2026-01-01", f"2025-0{month}-01", "North", "2025-06-30", index)
        for month, index in {6: 1000, 7: 990, 8: 990, 9: 9900}.items()
    ]
    assert_same_rows(
        build_revision_profile(frame(spark, "rental_updates", updates)),
        [(1, 1, 1, 0, -1.0, 1.0), (2, 1, 0, 0, 0.0, 0.0), (3, 1, 0, 1, None, None)],
    )
