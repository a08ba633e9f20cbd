"""End-to-end job tests on small datasets with hand-calculated expected results."""

from __future__ import annotations

import math
import re
from itertools import count
from random import Random
from unittest import mock

import pytest

from regionmart.analytics.listings import chain_listings
from regionmart.jobs import all_jobs
from regionmart.operators import components
from regionmart.vocabulary import (
    CONSENTS,
    RATES,
    RENTS,
    SPECIAL_SERIES,
    STANDARD_SERIES,
    WEIGHTED_SERIES,
)
from tests.builders import (
    CONSENT_HEADER,
    make_consent_sheet,
    consents,
    day,
    make_landed_file,
    rate,
    make_rate_sheets,
    make_rent_row,
    make_rent_sheet,
    sheet,
    make_sighting,
)
from tests.support import assert_same_rows, create_data_dir, frame, get_physical_plan

JANUARY = "2024-01-31"
FEBRUARY = "2024-02-29"
MARCH = "2024-03-31"
HIGH = "High Pressure"
MODERATE = "Moderate Pressure"
LOW = "Low Pressure"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given rows, leaving other input tables empty."""
    data_dirs = (tmp_path / str(run_id) for run_id in count())
    return lambda job_name, **tables: all_jobs()[job_name](
        spark, create_data_dir(next(data_dirs), **tables)
    )


def test_not_null_failures_identifies_row_for_each_null(run):
    failures_df = run(
        "not_null_failures",
        raw_rental_index=[
            make_rent_row("north", "soon", ".."),
            make_rent_row("", JANUARY, ".."),
            make_rent_row("x", None, 1),
        ],
        raw_mortgage_rates=[
            rate(JANUARY, 5),
            rate(JANUARY, "n/a"),
            rate("?", 5, series=None),
        ],
        raw_building_consents=[consents(2024, ".."), consents(2023, 5)],
    )
    north_failures = [("period", "NORTH", None), ("rental_price_index", "NORTH", None)]
    blank_region_failure = ("rental_price_index", "", day(JANUARY))
    assert_same_rows(
        failures_df,
        [
            ("stg_building_consents", "all_dwellings", "2024", day("2024-01-01")),
            ("stg_mortgage_rates", "rate_pct", "1 year", day(JANUARY)),
            ("stg_mortgage_rates", "rate_date", "1 year", None),
            ("stg_mortgage_rates", "series", "1 year", None),
            *(
                ("stg_rental_index", *row)
                for row in [*north_failures, blank_region_failure]
            ),
            *(
                ("mart_affordability", *row)
                for row in [*north_failures, blank_region_failure, blank_region_failure]
            ),
        ],
    )


def test_unique_failures_distinguishes_exact_duplicates_from_conflicts(run):
    rents = [
        make_rent_row(" north", "2024-01-15", 100),
        make_rent_row("North", JANUARY, 110),
    ]
    failures_df = run(
        "unique_failures",
        raw_rental_index=[
            *rents,
            make_rent_row("North", FEBRUARY, 1),
            *[make_rent_row("North", "soon", 1)] * 2,
        ],
        raw_mortgage_rates=[rate(JANUARY, 5), rate(JANUARY, 5, series=None)] * 2,
        raw_building_consents=[
            consents(2024, ".."),
            consents("2024.0", ".."),
            consents(2023, 1),
        ],
    )
    assert_same_rows(
        failures_df,
        [
            ("rental", "NORTH", 202401, 2, 2, 100.0, 110.0),
            ("rates", f"{SPECIAL_SERIES}/1 year", 202401, 2, 1, 5.0, 5.0),
            ("consents", "national", 202401, 2, 0, None, None),
        ],
    )


def test_accepted_values_failures_uses_exact_match_and_counts_rows_and_files(run):
    terms = [" 1 year", " 1 year", "1 YEAR", None, "1 year"]
    cells = [["Date", "X", "Floating"], [JANUARY, "1", "2"], [FEBRUARY, "3"]]
    failures_df = run(
        "accepted_values_failures",
        raw_mortgage_rates=[
            *(rate(JANUARY, 5, term) for term in terms),
            rate(None, 5, series="other"),
        ],
        workbook_files=[
            make_landed_file(1, RATES),
            make_landed_file(2, RATES),
            make_landed_file(3, RENTS),
        ],
        sheet_rows=sheet(1, "Data", cells)
        + sheet(2, "Data", cells[:2])
        + sheet(3, "Data", cells),
    )
    assert_same_rows(
        failures_df,
        [
            ("loaded", "term", " 1 year", 2, None),
            ("loaded", "term", "1 YEAR", 1, None),
            ("loaded", "series", "other", 1, None),
            ("landed", "term", "X", 3, 2),
        ],
    )


def test_rental_trends_changes_require_exact_calendar_offsets(run):
    readings = [
        ("2023-01-15", 90),
        ("2023-01-31", 110),
        ("2023-03-31", 130),
        ("2023-12-31", 0),
    ]
    rents = [
        make_rent_row("North", *reading)
        for reading in [*readings, (JANUARY, 160), (FEBRUARY, 40)]
    ]
    assert_same_rows(
        run("rental_trends", raw_rental_index=rents),
        [
            ("NORTH", 202301, 100.0, None, None, 100.0),
            ("NORTH", 202303, 130.0, None, None, 115.0),
            ("NORTH", 202401, 160.0, 60.0, None, 145.0),
            ("NORTH", 202402, 40.0, None, -75.0, 110.0),
        ],
    )


def test_dim_time_spans_all_three_fact_tables_without_gaps(run):
    months_df = run(
        "dim_time",
        raw_mortgage_rates=[rate("2023-11-30", 5), rate("2020-01-31", "n/a")],
        raw_building_consents=[consents(2024, 1)],
        listing_snapshots=[
            make_sighting(1, 1, "2024-04-01"),
            make_sighting(2, 2, "2025-01-01", region=" "),
        ],
    )
    first_quarter = [(202400 + month, 2024, month, 1) for month in (1, 2, 3)]
    assert_same_rows(
        months_df,
        [
            (202311, 2023, 11, 4),
            (202312, 2023, 12, 4),
            *first_quarter,
            (202404, 2024, 4, 2),
        ],
    )


def test_fact_supply_populates_area_and_value_only_on_total_row(run):
    rows = [("2024", "10", "..", "3", "4", "99", "1.5", "7"), consents("2024.0", 1)]
    assert_same_rows(
        run("fact_supply", raw_building_consents=[*rows, consents(2000, 5)]),
        [
            (202401, "houses", 11, None, None),
            (202401, "apartments", None, None, None),
            (202401, "retirement_units", 3, None, None),
            (202401, "townhouses", 4, None, None),
            (202401, "all_dwellings", 100, 1.5, 7.0),
        ],
    )


def test_fact_mortgage_counts_duplicates_and_zeros_but_excludes_invalid_rows(run):
    valid_rates = [
        *[rate(JANUARY, 6)] * 2,
        rate("2024-01-01", 0),
        rate(MARCH, -1, series="x"),
    ]
    invalid_rates = [
        rate(FEBRUARY, ".."),
        rate(FEBRUARY, 5, series=None),
        rate(FEBRUARY, 5, "9 years"),
    ]
    assert_same_rows(
        run("fact_mortgage", raw_mortgage_rates=valid_rates + invalid_rates),
        [(202401, "1 year", SPECIAL_SERIES, 4.0, 3), (202403, "1 year", "x", -1.0, 1)],
    )


def test_supply_gap_allocates_monthly_consents_by_listing_share(run):
    snapshots = [make_sighting(n, n, "2024-01-01") for n in range(4)]
    snapshots += [
        make_sighting(4, 3, "2024-01-08", region="South"),
        make_sighting(5, 5, "2025-01-06"),
    ]
    assert_same_rows(
        run(
            "supply_gap",
            listing_snapshots=snapshots,
            raw_building_consents=[consents(2024, 24)],
        ),
        [
            (202401, "NORTH", 3, 0.75, 1.5, -1.5),
            (202401, "SOUTH", 1, 0.25, 0.5, -0.5),
            (202501, "NORTH", 1, 1.0, None, None),
        ],
    )


def test_join_coverage_reports_fan_out_and_unmatched_months(run):
    rents = [
        make_rent_row("A", JANUARY, 1),
        make_rent_row("a", JANUARY, ".."),
        make_rent_row("B", JANUARY, 1),
    ]
    coverage_df = run(
        "mart_join_coverage",
        raw_rental_index=[
            *rents,
            make_rent_row("A", "2025-01-31", 1),
            make_rent_row("A", "soon", 1),
        ],
        raw_mortgage_rates=[
            rate(JANUARY, 5),
            rate(JANUARY, ".."),
            rate(JANUARY, 5, "2 years"),
        ],
        raw_building_consents=[consents(2024, "..")],
    )
    assert_same_rows(
        coverage_df,
        [
            (202401, 3, 2, 2, True, 6, 2),
            (202501, 1, 1, 0, False, 1, 0),
            (0, 1, 1, 0, False, 1, 0),
        ],
    )


def test_source_freshness_applies_four_and_nine_month_thresholds(run):
    files = [
        make_landed_file(1, CONSENTS, "2025-09-01"),
        make_landed_file(2, CONSENTS, "2025-12-01"),
        make_landed_file(3, RENTS, "2025-04-01"),
        make_landed_file(4, RATES),
        make_landed_file(5, CONSENTS, "2025-08-01", folder_id=2),
    ]
    sheet_rows = [
        row for file_id in (1, 3, 5) for row in make_consent_sheet(file_id, {})
    ]
    sheet_rows += make_rate_sheets(4, {"2025-03-31": "5", "2025-12-31": None})
    assert_same_rows(
        run("source_freshness", workbook_files=files, sheet_rows=sheet_rows),
        [
            (1, CONSENTS, 2, 1, day("2025-09-01"), 4, "fresh"),
            (1, RENTS, 1, 0, day("2025-04-01"), 9, "late"),
            (1, RATES, 1, 0, day("2025-03-01"), 10, "stale"),
            (2, CONSENTS, 1, 0, day("2025-08-01"), 5, "late"),
            (2, RENTS, 0, 0, None, None, "missing"),
            (2, RATES, 0, 0, None, None, "missing"),
        ],
    )


def test_listing_validation_handles_multiple_failures_and_weeks_spanning_months(run):
    invalid_row = make_sighting(
        1, 1, "2024-02-01", 0, region="  ", bedrooms=21, listed_on=day("2024-02-02")
    )
    unpriced_row = make_sighting(
        2, 1, "2024-01-29", None, price_method="asking", bedrooms=20
    )
    valid_row = make_sighting(
        3, 2, "2024-01-29", None, price_method="auction", listed_on=day("2024-01-29")
    )
    january_failures = {"price_when_asking", "once_per_week"}
    february_failures = {
        "region_present",
        "price_positive",
        "bedrooms_in_range",
        "listed_before_seen",
    }
    rules = january_failures | february_failures
    assert_same_rows(
        run(
            "listing_validation",
            listing_snapshots=[invalid_row, invalid_row, unpriced_row, valid_row],
        ),
        [
            (202401, rule, 2, *((1, 0.5) if rule in january_failures else (0, 0.0)))
            for rule in rules
        ]
        + [
            (202402, rule, 1, *((0, 0.0) if rule in january_failures else (1, 1.0)))
            for rule in rules
        ],
    )


RATE_WORKBOOK_TABLES = {
    "workbook_files": [
        make_landed_file(1, RATES, name="hb21-monthly.xlsx"),
        make_landed_file(2, RATES, name="hb20-monthly.xlsx"),
        make_landed_file(3, RATES, name="hb30-monthly.xlsx"),
        make_landed_file(4, RATES, name="old hb21.xlsx"),
    ],
    "sheet_rows": [
        *sheet(
            1, "Data", [["Date", "1 year", "5 years", "X"], [JANUARY, "7", "5.9", "1"]]
        ),
        *sheet(1, "Data", [["2024-01-15", "5"], [FEBRUARY, "n/a", "6"]], first_row=2),
        *make_rate_sheets(2, {JANUARY: "6.7"}),
        *make_rate_sheets(3, {JANUARY: "5.8"}),
        *make_rate_sheets(4, {JANUARY: "99"}),
    ],
}


def test_rate_series_profile_includes_non_numeric_rates(run):
    single_reading_profile = (1, day(JANUARY), day(JANUARY), ["1 year"], 0)
    assert_same_rows(
        run("rate_series_profile", **RATE_WORKBOOK_TABLES),
        [
            (
                1,
                SPECIAL_SERIES,
                6,
                day("2024-01-15"),
                day(FEBRUARY),
                ["1 year", "5 years", "X"],
                1,
            ),
            (1, STANDARD_SERIES, *single_reading_profile),
            (1, WEIGHTED_SERIES, *single_reading_profile),
        ],
    )


def test_rate_term_curve_is_inverted_when_five_year_rate_is_below_one_year(run):
    curves_df = run("rate_term_curve", **RATE_WORKBOOK_TABLES).select(
        "series", "date_id", "floating", "year_1", "years_5", "term_spread", "inverted"
    )
    assert_same_rows(
        curves_df,
        [
            (SPECIAL_SERIES, 202401, None, 6.0, 5.9, -0.1, True),
            (SPECIAL_SERIES, 202402, None, None, 6.0, None, None),
            (STANDARD_SERIES, 202401, None, 6.7, None, None, None),
            (WEIGHTED_SERIES, 202401, None, 5.8, None, None, None),
        ],
    )


def test_rate_series_spreads_are_null_when_either_series_is_missing(run):
    assert_same_rows(
        run("rate_series_spreads", **RATE_WORKBOOK_TABLES),
        [
            (1, 202401, "1 year", 6.0, 6.7, 5.8, 0.7, -0.2),
            (1, 202401, "5 years", 5.9, None, None, None, None),
            (1, 202402, "5 years", 6.0, None, None, None, None),
        ],
    )


CONSENT_WORKBOOK_TABLES = {
    "workbook_files": [make_landed_file(1, CONSENTS)],
    "sheet_rows": sheet(
        1,
        "Table 1",
        [
            CONSENT_HEADER,
            ["2023", None, "10000", "0", "..", "5000", "20000"],
            ["2024", None, "19000", "4000", "400", "..", "39000"],
            ["Month"],
            ["2024", "Jan", "1000", None, None, None, "1000"],
        ],
        first_row=6,
    ),
}


def test_dwelling_mix_growth_requires_positive_prior_year_count(run):
    assert_same_rows(
        run("dwelling_mix", **CONSENT_WORKBOOK_TABLES).drop("folder_id"),
        [
            (2023, "houses", 10_000, 50.0, None),
            (2023, "apartments", 0, 0.0, None),
            (2023, "retirement_units", None, None, None),
            (2023, "townhouses", 5000, 25.0, None),
            (2024, "houses", 20_000, 50.0, 100.0),
            (2024, "apartments", 4000, 10.0, None),
            (2024, "retirement_units", 400, 1.0, None),
            (2024, "townhouses", None, None, None),
        ],
    )


def test_consent_reconciliation_flags_pressure_threshold_crossed_by_adding_monthly_row(
    run,
):
    assert_same_rows(
        run("consent_reconciliation", **CONSENT_WORKBOOK_TABLES),
        [
            (1, 2023, 1, 20_000, 5000, 20_000, 0, False),
            (1, 2024, 2, 39_000, 15_600, 40_000, 1000, True),
        ],
    )


def test_rental_release_diff_compares_with_previous_non_empty_release(run):
    releases = {1: "2025-07-01", 2: "2025-08-01", 3: "2025-09-01", 4: "2025-09-01"}
    changes_df = run(
        "rental_release_diff",
        workbook_files=[
            make_landed_file(file_id, RENTS, release)
            for file_id, release in releases.items()
        ],
        sheet_rows=[
            *make_rent_sheet(
                1, [JANUARY, FEBRUARY], ["North", "1", "10", "20"], ["South", "1", "5"]
            ),
            *make_rent_sheet(2, [JANUARY], ["North", "1", ".."]),
            *make_rent_sheet(3, [JANUARY], ["North", "1", "999"]),
            *make_rent_sheet(
                4, [JANUARY, FEBRUARY, MARCH], [" north", "2", "10", "21", "30"]
            ),
        ],
    )
    september = day("2025-09-01")
    july = day("2025-07-01")
    assert_same_rows(
        changes_df,
        [
            (1, september, "NORTH", 202402, july, "revised", 20.0, 21.0),
            (1, september, "NORTH", 202403, july, "added", None, 30.0),
            (1, september, "SOUTH", 202401, july, "dropped", 5.0, None),
        ],
    )


def test_rate_sensitivity_detects_volume_response_at_one_month_lag(run):
    rates = [
        rate(f"2024-0{month}-28", pct)
        for month, pct in {1: 3, 2: 4, 3: 4, 4: 6}.items()
    ]
    volumes = {2: 8, 3: 4, 4: 4, 5: 1}
    snapshots = [
        make_sighting(10 * month + n, n, f"2024-0{month}-05")
        for month, volume in volumes.items()
        for n in range(volume)
    ]
    lags_df = run(
        "rate_sensitivity_lags", raw_mortgage_rates=rates, listing_snapshots=snapshots
    )
    pair_counts = [2, 3, 2, 1] + [0] * 9
    measures = ("volume", "price")
    expected = {
        (measure, lag): (pair_counts[lag], None, None)
        for measure in measures
        for lag in range(13)
    }
    expected["volume", 1] = (3, -math.log(2), -1.0)
    assert_same_rows(lags_df, [key + values for key, values in expected.items()])


MARKET_TABLES = {
    "raw_rental_index": [
        make_rent_row("North", "2023-02-28", 100),
        make_rent_row("North", JANUARY, 100),
        make_rent_row("North", FEBRUARY, 125),
        make_rent_row("Coast", JANUARY, 50),
    ],
    "listing_snapshots": [
        make_sighting(1, 1, "2024-01-08", 400, listed_on=day("2024-01-01")),
        make_sighting(2, 1, "2024-02-05", 600),
        make_sighting(3, 1, "2024-03-04", None),
        make_sighting(4, 2, "2024-02-05", 200, region="Nort"),
    ],
    "raw_mortgage_rates": [rate(FEBRUARY, 5)],
    "raw_building_consents": [consents(2024, 120)],
}


def test_region_scorecard_uses_latest_month_per_source(run):
    assert_same_rows(
        run("region_scorecard", **MARKET_TABLES),
        [
            ("NORTH", "both", 202402, 125.0, 25.0, 202403, 1, None),
            ("COAST", "rental_only", 202401, 50.0, None, None, None, None),
            ("NORT", "listings_only", None, None, None, 202402, 1, 200.0),
        ],
    )


def test_prices_and_rents_are_indexed_to_their_first_common_month(run):
    assert_same_rows(
        run("price_to_rent", **MARKET_TABLES),
        [
            ("NORTH", 202401, 202401, 100.0, 100.0, 100.0),
            ("NORTH", 202402, 202401, 150.0, 125.0, 120.0),
        ],
    )


def test_mart_regional_market_joins_all_sources_and_corrects_misspelled_region(run):
    assert_same_rows(
        run("mart_regional_market", **MARKET_TABLES),
        [
            ("COAST", 202401, 50.0, *[None] * 9),
            ("NORTH", 202302, 100.0, *[None] * 9),
            ("NORTH", 202401, 100.0, None, 1, 400.0, 7.0, None, None, None, 9.0, None),
            ("NORTH", 202402, 125.0, 25.0, 2, 400.0, None, 5.0, 25.0, 80.0, 8.0, HIGH),
            ("NORTH", 202403, None, None, 1, None, None, None, None, None, 9.0, None),
        ],
    )


def test_affordability_rollup_averages_rows_instead_of_group_means(run):
    rents = [
        make_rent_row("A", JANUARY, 10, "6"),
        make_rent_row("A", "2024-04-30", 40, "3"),
        make_rent_row("A", "soon", 1),
    ]
    rollup_df = run(
        "affordability_rollup",
        raw_rental_index=[*rents, make_rent_row("B", "2023-12-31", 100)],
        raw_mortgage_rates=[rate(JANUARY, 5), rate(JANUARY, 2)],
        raw_building_consents=[consents(2024, 1)],
    )
    region_a_metrics = (3, 2, 1, 0, 20.0, 3.5)
    region_b_metrics = (1, 0, 0, 1, 100.0, None)
    assert_same_rows(
        rollup_df,
        [
            ("region_quarter", "A", 2024, 1, 2, 2, 0, 0, 10.0, 3.5),
            ("region_quarter", "A", 2024, 2, 1, 0, 1, 0, 40.0, None),
            ("region_quarter", "B", 2023, 4, *region_b_metrics),
            ("region_year", "A", 2024, None, *region_a_metrics),
            ("region_year", "B", 2023, None, *region_b_metrics),
            ("region", "A", None, None, *region_a_metrics),
            ("region", "B", None, None, *region_b_metrics),
            ("year", None, 2024, None, *region_a_metrics),
            ("year", None, 2023, None, *region_b_metrics),
            ("total", None, None, None, 4, 2, 1, 1, 40.0, 3.5),
        ],
    )


RENT_GROWTH_TABLES = {
    "raw_rental_index": [
        make_rent_row("North", f"{year}-0{month}-28", index, change="4")
        for month, index_2024 in {1: 106, 2: 108, 3: 105, 5: 103, 6: 102}.items()
        for year, index in ((2023, 100), (2024, index_2024))
    ],
    "raw_building_consents": [consents(2024, 39_999)],
}


def test_pressure_spells_end_on_band_change_or_missing_month(run):
    assert_same_rows(
        run("pressure_spells", **RENT_GROWTH_TABLES).drop("region"),
        [
            (202401, 202402, 2, HIGH, 8.0, MODERATE),
            (202403, 202403, 1, MODERATE, 5.0, None),
            (202405, 202405, 1, MODERATE, 3.0, LOW),
            (202406, 202406, 1, LOW, 2.0, None),
        ],
    )


def test_pressure_spells_average_duplicate_readings_and_skip_invalid_rows(run):
    rents = [
        make_rent_row("North", "2023-01-31", 100),
        *[make_rent_row("North", JANUARY, 100)] * 2,
        make_rent_row(" north ", "2024-01-01", 118),
        make_rent_row("North", JANUARY, 0),
        make_rent_row("North", JANUARY, None),
        make_rent_row("North", None, 500),
        make_rent_row(None, "2023-01-31", 100),
        make_rent_row(None, JANUARY, 500),
    ]
    assert_same_rows(
        run("pressure_spells", raw_rental_index=rents),
        [("NORTH", 202401, 202401, 1, MODERATE, 6.0, None)],
    )
    assert run("pressure_spells").collect() == []


def test_pressure_spells_shuffle_only_required_columns_by_region(run):
    plan = get_physical_plan(run("pressure_spells", **RENT_GROWTH_TABLES))
    (shuffle_input,) = re.findall(
        r"Input (.*)\nArguments: hashpartitioning\(region#\d+, \d+\)", plan
    )
    assert re.findall(r"(\w+)#", shuffle_input) == [
        "region",
        "date_id",
        "rental_price_index",
    ]


def test_annual_change_audit_counts_months_misclassified_by_published_change(run):
    audit_df = run("annual_change_audit", **RENT_GROWTH_TABLES)
    assert_same_rows(audit_df, [("NORTH", 5, 3, 2.0, 202406, 2.0)])


def test_weekly_affordability_joins_rates_as_of_snapshot_date(run):
    snapshots = [
        make_sighting(1, 1, "2024-01-01", 900),
        make_sighting(2, 1, "2024-01-29", 999),
        make_sighting(3, 1, "2024-01-30", 400),
        make_sighting(4, 2, "2024-01-31", 1000),
        make_sighting(5, 3, "2024-01-29", 700),
        make_sighting(6, 3, "2024-02-01", 0),
    ]
    rates = [
        rate("2024-01-10", 4),
        rate("2024-01-20", 0),
        rate(JANUARY, 4),
        rate(JANUARY, 6),
    ]
    assert_same_rows(
        run(
            "weekly_affordability",
            listing_snapshots=snapshots,
            raw_mortgage_rates=rates,
        ),
        [
            (day("2024-01-01"), "NORTH", 1, 900.0, None, None),
            (day("2024-01-29"), "NORTH", 2, 700.0, 4.5, 150.0),
        ],
    )


def test_quartiles_are_interpolated_over_one_price_per_listing_and_month(run):
    prices = {
        "01-01": 7,
        "01-08": 100,
        "02-05": 200,
        "03-04": 200,
        "04-01": 1000,
        "05-06": 0,
    }
    snapshots = [
        make_sighting(n, 1, f"2024-{month_day}", price)
        for n, (month_day, price) in enumerate(prices.items())
    ]
    assert_same_rows(
        run(
            "asking_price_quartiles",
            listing_snapshots=[*snapshots * 2, make_sighting(9, 1, "2025-01-06")],
        ),
        [
            ("NORTH", 2024, 4, 175.0, 200.0, 400.0),
            ("NORTH", 2025, 1, 500.0, 500.0, 500.0),
        ],
    )


def test_chain_listings_resolves_long_chains_over_multiple_passes(spark):
    listing_ids = Random(0).sample(range(10**9), 300)
    chains = [listing_ids[:200], listing_ids[200:299], listing_ids[299:]]
    snapshots = [
        make_sighting(listing_id, listing_id, "2024-01-01", relisted_from=previous_id)
        for chain in chains
        for previous_id, listing_id in zip([None, *chain], chain)
    ]
    with mock.patch.object(
        components, "_local_roots", wraps=components._local_roots
    ) as local_roots_spy:
        chained_df = chain_listings(
            frame(spark, "listing_snapshots", snapshots), edges_per_task=40
        )
    assert local_roots_spy.call_count >= 3
    assert_same_rows(
        chained_df.select("listing_id", "chain_id", "chain_listings"),
        [
            (listing_id, min(chain), len(chain))
            for chain in chains
            for listing_id in chain
        ],
    )
