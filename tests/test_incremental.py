"""Tests for incremental jobs: selective partition rewrites, replays and failure recovery."""

from __future__ import annotations

from random import Random

import pytest

from regionmart.models.staging import STAGING_MODELS
from regionmart.plans import landing, listings, rent_updates
from regionmart.plans.backfill import RentBackfill, release_backfill
from regionmart.sources.listing_api import get_accepted_listings, parse_responses
from regionmart.sources.tables import read_table
from regionmart.storage.table import Table
from regionmart.vocabulary import RENTS
from tests.builders import (
    day,
    make_landed_file,
    moment,
    make_rent_row,
    make_response,
    sheet,
    make_sighting,
    update,
)
from tests.support import (
    add_table_file,
    assert_matches_spec,
    assert_same_rows,
    create_data_dir,
    get_file_mtimes,
    frame,
    query,
    stopping,
)


def test_rent_merge_is_order_independent_and_idempotent(
    spark, warehouse, odd_rows, odd_dir
):
    updates = odd_rows["rental_updates"]
    shuffled = Random(0).sample(updates, len(updates))
    batches = [
        frame(spark, "rental_updates", shuffled[offset::3]) for offset in range(3)
    ]
    series = rent_updates.RentSeries(warehouse)
    series.rebuild(read_table(spark, odd_dir, "raw_rental_index"))
    for batch_df in [*batches, batches[0]]:
        series.merge(batch_df)

    assert_matches_spec(
        series.readings.read().drop("landed_at"), "rental_upsert", odd_dir
    )
    invalid_updates_sql = "SELECT update_id FROM rental_updates EXCEPT SELECT update_id FROM usable_updates"
    assert_same_rows(
        series.quarantine.read().select("update_id"),
        query(odd_dir, invalid_updates_sql, using=["usable_updates"]).fetchall(),
    )


def test_batches_contain_each_update_once_regardless_of_arrival_time(spark):
    arrival_times = [
        "0001-01-01",
        "1582-10-10",
        "2025-10-01 08:00",
        "2025-10-01 23:59",
        "9999-12-31",
    ]
    updates = [
        update(n, landed_at, "2025-07-01", None, None, None)
        for n, landed_at in enumerate(arrival_times)
    ]
    batches = rent_updates.split_into_arrival_batches(
        frame(spark, "rental_updates", updates), 2
    )
    assert [[row.update_id for row in batch_df.collect()] for batch_df in batches] == [
        [0, 1],
        [2, 3, 4],
    ]


def test_single_batch_is_unfiltered_and_omitted_without_arrivals(spark):
    updates = [update(1, "2025-10-01", "2025-07-01", None, None, None)] * 2
    updates_df = frame(spark, "rental_updates", updates)
    (batch_df,) = rent_updates.split_into_arrival_batches(updates_df, 1)
    assert batch_df.sameSemantics(updates_df)
    for rows in ([], [{"update_id": 1}]):
        assert (
            rent_updates.split_into_arrival_batches(
                frame(spark, "rental_updates", rows), 1
            )
            == []
        )


def test_interrupted_refresh_can_be_rerun_and_rewrites_only_affected_months(
    spark, warehouse, odd_dir
):
    rents_df, rates_df, consents_df = (
        model.read(spark, odd_dir) for model in STAGING_MODELS
    )
    updates_df = read_table(spark, odd_dir, "rental_updates")
    mart = rent_updates.RefreshableMart(warehouse, rates_df, consents_df)
    mart.rebuild(rents_df)
    original_mtimes = get_file_mtimes(f"{mart.table.path}/date_id=202301")

    with stopping(Table, "replace_partitions"):
        mart.refresh(updates_df)
    mart.refresh(updates_df)
    refreshed_mtimes = get_file_mtimes(mart.table.path)
    mart.refresh(updates_df.where("release_month = DATE '2025-07-01'"))

    assert get_file_mtimes(mart.table.path) == refreshed_mtimes
    assert_matches_spec(mart.read(), "mart_incremental_refresh", odd_dir)
    assert (
        original_mtimes
        and get_file_mtimes(f"{mart.table.path}/date_id=202301") == original_mtimes
    )


@pytest.mark.parametrize(
    "job", [rent_updates.rental_upsert, rent_updates.mart_incremental_refresh]
)
def test_persistent_table_updates_incrementally_unless_rebuild_is_requested(
    spark, warehouse, tmp_path, job
):
    def run_and_collect_indexes(**options) -> dict:
        result_df = job(
            spark, data_dir, warehouse.location, since=day("2025-11-01"), **options
        )
        return dict(result_df.select("region", "rental_price_index").collect())

    def add_update(update_id: int, landed_at: str, region: str) -> None:
        row = update(
            update_id, landed_at, "2025-07-01", region, "2025-06-30", update_id
        )
        add_table_file(data_dir, "rental_updates", [row])

    data_dir = create_data_dir(
        tmp_path / "data", raw_rental_index=[make_rent_row("A", "2025-06-30", 1)]
    )
    add_update(2, "2025-10-01", "B")
    assert run_and_collect_indexes() == {"A": 1, "B": 2}

    add_table_file(data_dir, "raw_rental_index", [make_rent_row("C", "2025-06-30", 3)])
    add_update(4, "2025-10-31 23:59", "D")
    add_update(5, "2025-11-01", "A")
    assert run_and_collect_indexes() == {"A": 5, "B": 2}
    assert run_and_collect_indexes(rebuild=True) == {"A": 5, "B": 2, "C": 3, "D": 4}


def test_revision_history_ignores_unchanged_values_and_late_older_releases(spark):
    arrivals = [("08", 100), ("09", 100), ("08", 50), ("09", 110), ("10", 100)]
    updates = [
        update(n, f"2025-12-0{n}", f"2025-{release}-01", "North", "2025-06-30", index)
        for n, (release, index) in enumerate(arrivals, 1)
    ]
    history_df = rent_updates.build_revision_history(
        frame(spark, "rental_updates", updates)
    )
    assert_same_rows(
        history_df.selectExpr(
            "version", "rental_price_index", "day(valid_from)", "day(valid_to)"
        ),
        [(1, 100.0, 1, 4), (2, 110.0, 4, 5), (3, 100.0, 5, None)],
    )


def test_revision_history_matches_spec_when_split_across_tasks(spark, odd_dir):
    updates_df = read_table(spark, odd_dir, "rental_updates")
    history_df = rent_updates.build_revision_history(updates_df, rows_per_task=2)
    assert_matches_spec(history_df, "rental_revision_history", odd_dir)


def test_fetched_listings_are_upserted_unless_older_than_stored(spark, warehouse):
    weekly = listings.WeeklyListings(warehouse)
    seen_at_by_id = {1: "2025-06-09", 2: "2025-06-17", 3: "2025-06-18"}
    sightings = [make_sighting(n, n, seen_at) for n, seen_at in seen_at_by_id.items()]
    weekly.rebuild(frame(spark, "listing_snapshots", sightings))
    original_mtimes = get_file_mtimes(f"{weekly.table.path}/week_start=2025-06-09")

    response = make_response(
        1, [{"listing_id": n} for n in (2, 3, 4)], fetched="2025-06-17"
    )
    for _ in range(2):
        weekly.merge(
            get_accepted_listings(
                parse_responses(frame(spark, "listing_responses", [response]))
            )
        )
    assert_same_rows(
        weekly.read().select("listing_id", "asking_price", "outcome"),
        [
            (1, 500, "kept"),
            (2, None, "updated"),
            (3, 500, "kept"),
            (4, None, "inserted"),
        ],
    )
    assert (
        original_mtimes
        and get_file_mtimes(f"{weekly.table.path}/week_start=2025-06-09")
        == original_mtimes
    )


def test_month_closes_at_start_of_fourth_day_of_next_month(spark):
    sightings = [
        make_sighting(
            1,
            1,
            "2024-01-29",
            region="On time",
            received_at=moment("2024-02-03 23:59:59"),
        ),
        make_sighting(2, 2, "2024-01-22", region="Left"),
        make_sighting(
            3, 2, "2024-01-29", region="Joined", received_at=moment("2024-02-04")
        ),
    ]
    comparison_df = listings.compare_closed_and_final_facts(
        frame(spark, "listing_snapshots", sightings)
    )
    assert_same_rows(
        listings.find_restatements(comparison_df).select("region", "change_kind"),
        [("LEFT", "delete"), ("JOINED", "insert")],
    )


def test_restated_facts_match_full_recompute(spark, warehouse, odd_dir):
    listings.late_listing_restatement(spark, odd_dir, warehouse.location)
    assert_matches_spec(
        listings.get_closed_fact_table(warehouse).read(), "fact_listings", odd_dir
    )


def test_later_landing_overwrites_only_matching_extract(spark, warehouse):
    archive = landing.get_archive_table(warehouse)
    rows = [
        row
        for file_id in (1, 2, 3, 5)
        for row in sheet(file_id, "Sheet", [["a"]] * file_id)
    ]

    def land_files(*files: tuple) -> None:
        file_rows = [
            make_landed_file(n, RENTS, landed=landed_at, folder_id=folder_id)
            for n, folder_id, landed_at in files
        ]
        landing.land_downloads(
            archive,
            frame(spark, "workbook_files", file_rows),
            frame(spark, "sheet_rows", rows),
        )

    land_files(
        (1, 1, "2025-12-01 09:00"),
        (2, 1, "2025-12-02 09:00"),
        (3, 2, "2025-12-02 09:00"),
    )
    first_day_path = f"{archive.path}/source={RENTS}/load_date=2025-12-01"
    original_mtimes = get_file_mtimes(first_day_path)
    land_files((4, 1, "2025-12-02 10:00"), (5, 2, "2025-12-02 08:00"))
    assert_same_rows(
        landing.summarise_archive(archive).select("file_id", "row_count"),
        [(1, 1), (4, 0), (3, 3)],
    )
    assert original_mtimes and get_file_mtimes(first_day_path) == original_mtimes


def test_restarted_backfill_processes_only_missing_dates(spark, warehouse, odd_dir):
    release_backfill(spark, odd_dir, warehouse.location, last_run=day("2025-11-15"))
    completed_path = f"{RentBackfill(warehouse).rows.path}/run_date=2025-11-15"
    original_mtimes = get_file_mtimes(completed_path)

    with stopping(Table, "read_partitions"):
        release_backfill(spark, odd_dir, warehouse.location)
    release_backfill(spark, odd_dir, warehouse.location, day("2026-01-15"), rerun=True)

    runs_df = release_backfill(spark, odd_dir, warehouse.location)
    assert_matches_spec(runs_df, "release_backfill", odd_dir)
    assert original_mtimes and get_file_mtimes(completed_path) == original_mtimes
