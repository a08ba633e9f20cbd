"""Tests that expectations learnt from historical loads pass a typical load and detect drift."""

from __future__ import annotations

from random import Random

import pytest

from regionmart.quality.expectations import expectation_suggestions, latest_load_check
from tests.builders import day, make_rent_row
from tests.support import create_data_dir, get_sample_dir


def load(
    month: int, size: int = 200, scale: float = 1, unnamed: int = 2, marks: int = 1
) -> list:
    rng = Random(month)
    return [
        make_rent_row(
            None if n < unnamed else f"Region {n}",
            f"2024-{month:02}-28",
            ".." if n < marks else scale * rng.gauss(1000, 50),
        )
        for n in range(size + rng.randrange(5))
    ]


@pytest.mark.parametrize(
    ("change", "failing"),
    [
        ({}, set()),
        ({"size": 100}, {"* row_count"}),
        (
            {"unnamed": 40, "marks": 40},
            {"region null_rate", "rental_price_index unreadable_rate"},
        ),
        (
            {"scale": 10},
            {f"rental_price_index {metric}" for metric in ("p05", "median", "p95")},
        ),
    ],
)
def test_latest_load_fails_only_on_drifted_metrics(spark, tmp_path, change, failing):
    rows = [row for month in range(1, 12) for row in load(month)] + load(12, **change)
    results = latest_load_check(
        spark, create_data_dir(tmp_path, raw_rental_index=rows)
    ).collect()
    assert len(results) == 14
    assert {
        f"{row.column_name} {row.metric}" for row in results if not row.passed
    } == failing


def failures(results) -> dict[str, float]:
    return {
        f"{row.column_name} {row.metric}": row.value
        for row in results
        if not row.passed
    }


def test_load_with_unparseable_dates_fails(spark, tmp_path):
    invalid_rows = [
        make_rent_row(f"Region {n}", "28/12/2024" if n else None, 1000)
        for n in range(200)
    ]
    data_dir = create_data_dir(
        tmp_path, raw_rental_index=sum(map(load, range(1, 12)), invalid_rows)
    )
    assert failures(latest_load_check(spark, data_dir).collect()) == {
        "period undated_rows": 200
    }
    assert failures(latest_load_check(spark, data_dir, stray_rows=200).collect()) == {}


def test_mistyped_dates_are_reported_and_do_not_mask_latest_load(spark, tmp_path):
    misdated_rows = [
        make_rent_row("Region 1", period, 1000)
        for period in ("2204-12-28", "2025-12-28")
    ]
    rows = sum(map(load, range(1, 12)), load(12, scale=10) + misdated_rows)
    results = latest_load_check(
        spark, create_data_dir(tmp_path, raw_rental_index=rows)
    ).collect()
    assert {row.load for row in results} == {day("2024-12-01")}
    assert failures(results)["period later_rows"] == 2
    assert "rental_price_index median" in failures(results)


def test_bounds_are_learnt_from_all_loads_and_follow_trend(spark, tmp_path):
    periods = [f"{2020 + month // 12}-{month % 12 + 1:02}-28" for month in range(40)]
    rows = [
        make_rent_row("North", period, 100 * 1.05**month)
        for month, period in enumerate(periods)
    ]
    data_dir = create_data_dir(
        tmp_path, raw_rental_index=rows + [make_rent_row("North", "soon", 1)] * 40
    )
    suggestions = {
        row[1:3]: row for row in expectation_suggestions(spark, data_dir).collect()
    }
    median = suggestions["rental_price_index", "median"]
    assert (median.loads_learnt_from, median.backtest_pass_rate) == (40, 1)
    assert median.typical_value == pytest.approx(100 * 1.05**38)
    assert suggestions["period", "undated_rows"].upper_bound == 40 + 1 + 4


def test_suggested_bounds_have_high_backtest_pass_rate(spark):
    suggestions = expectation_suggestions(spark, get_sample_dir("sf0.01")).toPandas()
    assert suggestions.table_name.nunique() == 3
    assert suggestions.typical_value.between(
        suggestions.lower_bound, suggestions.upper_bound
    ).all()
    assert suggestions.backtest_pass_rate.mean() > 0.9
