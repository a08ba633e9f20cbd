"""Tests for spreadsheet text parsing, calendar arithmetic and rounding."""

from __future__ import annotations

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

from regionmart.functions import numeric, periods, text
from tests.support import frame

INVALID_NUMBERS = [
    "1,204.5",
    "12d",
    "1f",
    "NaN",
    "inf",
    "0x1p3",
    "",
    ".",
    "1 2",
    "\u00a01",
    "１",
    None,
]


@pytest.fixture
def assert_maps(spark):
    """Return a helper asserting that an expression over `value` maps each input to its expected output."""

    def assert_mapping(
        expression: Column, expected: dict, data_type: str = "string"
    ) -> None:
        input_df = frame(spark, f"value {data_type}", [(value,) for value in expected])
        assert dict(input_df.select("value", expression).collect()) == expected

    return assert_mapping


def test_as_number_parses_only_finite_decimals(assert_maps):
    valid_cases = {
        "12": 12.0,
        " -1.5\t": -1.5,
        "+.5": 0.5,
        "7.": 7.0,
        "1E3\n": 1000.0,
        "1e-400": 0.0,
    }
    assert_maps(
        text.as_number("value"),
        valid_cases | dict.fromkeys([*INVALID_NUMBERS, "1e400"]),
    )


def test_as_whole_number_rounds_half_away_from_zero_without_precision_loss(assert_maps):
    max_long = 2**63 - 1
    valid_cases = {
        "2021.0": 2021,
        "4.5": 5,
        "-4.5": -5,
        "1e3": 1000,
        "0.49999999999999999999": 0,
    }
    edge_cases = {
        str(max_long): max_long,
        f"{max_long}.5": None,
        "1e999999999": None,
        "1e-999999999": 0,
    }
    assert_maps(
        text.as_whole_number("value"),
        valid_cases | edge_cases | dict.fromkeys(INVALID_NUMBERS),
    )


def test_as_date_parses_only_valid_full_iso_dates(assert_maps):
    valid_inputs = [
        "2024-02-29",
        "\t2024-02-29\n",
        "2024-02-29 00:00:00",
        "2024-02-29Tnoon",
    ]
    invalid_inputs = [
        "2023-02-29",
        "2024",
        "2024-2-9",
        "45322",
        "2024-02-29x",
        "0000-01-01",
        "",
        None,
    ]
    expected = dict.fromkeys(valid_inputs, date(2024, 2, 29)) | dict.fromkeys(
        invalid_inputs
    )
    assert_maps(text.as_date("value"), expected)


def test_as_number_does_not_truncate_long_input(assert_maps):
    padding = " " * 200_000
    assert_maps(
        text.as_number("value"), {f"{padding}1{padding}": 1.0, f"1{padding}x": None}
    )


def test_normalise_region_trims_only_ascii_spaces(assert_maps):
    expected = {
        " ōtā bay ": "ŌTĀ BAY",
        "a\t": "A\t",
        "\u00a0a": "\u00a0A",
        "  ": "",
        None: None,
    }
    assert_maps(text.normalise_region("value"), expected)


def test_normalised_header_lowercases_and_normalises_whitespace(assert_maps):
    expected = {
        "\u00a0All \n dwellings\t": "all_dwellings",
        "Floor area(2)": "floor_area(2)",
    }
    assert_maps(text.normalised_header("value"), expected)


def test_quoted_text_round_trips_as_sql_literal(assert_maps):
    unescaped = "it's a \\n path\\"
    assert_maps(expr(text.quoted(unescaped)), {"any": unescaped})


def test_weeks_start_on_monday_regardless_of_time_zone(assert_maps):
    expected = {
        datetime(2024, 3, 10, 23, 59, 59): date(2024, 3, 4),
        datetime(2024, 3, 11): date(2024, 3, 11),
        datetime(2025, 1, 1): date(2024, 12, 30),
    }
    assert_maps(periods.week_start("value"), expected, "timestamp_ntz")


def test_shift_date_id_crosses_year_boundaries(assert_maps):
    expected = {-13: 202212, -1: 202312, 0: 202401, 11: 202412, 12: 202501}
    assert_maps(periods.shift_date_id(lit(202401), col("value")), expected, "int")


def test_month_from_name_matches_first_three_letters(assert_maps):
    expected = {
        "Sept": 9,
        "JANUARY": 1,
        "dec": 12,
        "Ju": None,
        "Total": None,
        None: None,
    }
    assert_maps(periods.month_from_name(col("value")), expected)


def test_ratio_is_null_unless_denominator_is_positive(assert_maps):
    expected = {4.0: 0.25, 0.0: None, -4.0: None, None: None}
    assert_maps(numeric.ratio(lit(1), col("value")), expected, "double")
    assert_maps(numeric.rounded_ratio(lit(1), col("value"), 2), expected, "double")


def test_rounded_ratio_matches_decimal_arithmetic(spark):
    pairs = [
        (Decimal(tenths) / 10, Decimal(rate))
        for tenths in (*range(11_000, 11_400), *range(-40, 0))
        for rate in ("5.6", "4", "2.4", "6.25", "7.19")
    ]
    input_df = frame(
        spark, "cost double, rate double", [map(float, pair) for pair in pairs]
    )
    rounded_df = input_df.select(numeric.rounded_ratio(col("cost"), col("rate"), 2))
    expected = [
        (cost / rate).quantize(Decimal("0.01"), ROUND_HALF_UP) for cost, rate in pairs
    ]
    assert [row[0] for row in rounded_df.collect()] == list(map(float, expected))


def test_median_of_odd_even_and_empty_arrays(spark):
    input_df = frame(
        spark, "values array<double>", [([1, 2, 9],), ([1, 2, 4, 9],), ([],)]
    )
    medians_df = input_df.select(numeric.array_median(col("values")))
    assert [row[0] for row in medians_df.collect()] == [2, 3, None]
