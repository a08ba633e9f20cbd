"""Tests for selecting which landed workbook to ingest."""

from __future__ import annotations

from pyspark.sql.functions import array, explode, format_string

from regionmart.ingest import releases
from regionmart.plans.backfill import monthly_dates
from regionmart.vocabulary import CONSENTS, RATES, RENTS
from tests.builders import day, make_landed_file
from tests.support import assert_same_rows, create_data_dir, frame


def test_selects_latest_release_within_two_to_nine_month_lookback(spark, tmp_path):
    files = [
        make_landed_file(1, RENTS, "2025-12-01"),
        make_landed_file(2, RENTS, "2025-10-01", landed="2025-12-02"),
        make_landed_file(3, RENTS, "2025-10-20", landed="2025-12-01"),
        make_landed_file(4, CONSENTS, "2025-04-01"),
        make_landed_file(5, CONSENTS, "2025-04-01"),
        make_landed_file(6, RENTS, "2025-03-31", folder_id=2),
        make_landed_file(7, CONSENTS, None, folder_id=2),
    ]
    selected_df = releases.latest_release(
        spark, create_data_dir(tmp_path, workbook_files=files)
    )
    assert_same_rows(
        selected_df.drop("release_month"),
        [
            (1, RENTS, 2, 3, "October 2025", 2),
            (1, CONSENTS, 5, 9, "April 2025", 8),
            (2, RENTS, None, None, None, 8),
            (2, CONSENTS, None, None, None, 8),
        ],
    )


def test_exact_rate_file_name_takes_precedence_over_partial_match(spark):
    files = [
        make_landed_file(1, RATES, name="hb21-monthly.xlsx", landed="2020-01-02"),
        make_landed_file(2, RATES, name="hb21-monthly.xlsx", landed="2020-01-01"),
        make_landed_file(3, RATES, name="a new hb21.xlsx"),
        make_landed_file(4, RATES, name="hb20 (1).xlsx"),
        make_landed_file(5, RATES, name="copy of hb20.xlsx"),
        make_landed_file(6, RATES, name="hb30-monthly.XLSX"),
        make_landed_file(7, RENTS, name="hb30-monthly.xlsx"),
    ]
    selected_df = releases.choose_rate_files(frame(spark, "workbook_files", files))
    assert_same_rows(
        selected_df.select("match_kind", "file_id"),
        [("exact", 1), ("similar", 5), ("missing", None)],
    )


def test_month_keys_match_published_formats_and_round_trip(spark):
    df = frame(
        spark, "month date", [(day(f"2025-{month:02}-01"),) for month in range(1, 13)]
    )
    keys_df = df.withColumn(
        "key", explode(array(*releases.month_keys("month").values()))
    )
    assert_same_rows(
        keys_df.where("month = DATE '2025-09-01'").select("key"),
        zip(["september-2025", "September-2025", "September 2025", "Sept-2025"]),
    )
    parsed_month = releases.month_in_name(format_string("rents-for-%s.xlsx", "key"))
    assert_same_rows(keys_df.select(parsed_month), keys_df.select("month"))


def test_monthly_run_dates_are_clamped_to_month_end():
    expected = ["2023-12-31", "2024-01-31", "2024-02-29"]
    assert monthly_dates(day("2023-12-31"), day("2024-03-30")) == list(
        map(day, expected)
    )
