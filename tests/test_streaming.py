"""The streams end with their batch result, whatever the arrival order, batches and restarts."""

from __future__ import annotations

import re
from functools import partial
from random import Random
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from regionmart.sources.tables import read_table, stream_table
from regionmart.streaming import listings, rents
from regionmart.vocabulary import RENTS
from tests.builders import (
    day,
    make_landed_file,
    moment,
    make_rent_sheet,
    make_response,
    make_sighting,
    update,
)
from tests.support import (
    Stop,
    add_table_file,
    assert_matches_spec,
    assert_same_rows,
    create_data_dir,
    get_file_mtimes,
    frame,
    simulate_cache_loss,
    written_plans,
)

STREAMS_CACHING_NEW_ROWS = [
    (listings.stream_listing_ingest, listings.ListingIngest, "listing_responses"),
    (listings.stream_listing_spells, listings.ListingSpells, "listing_snapshots"),
    (rents.stream_rental_quality, rents.RentQuality, "rental_updates"),
]
STREAMS = [
    *STREAMS_CACHING_NEW_ROWS,
    (listings.stream_fact_listings, listings.ListingFacts, "listing_snapshots"),
    (listings.stream_weekly_listings, listings.WeeklyFigures, "listing_snapshots"),
    (rents.stream_release_ingest, rents.ReleaseIngest, "workbook_files"),
    (rents.stream_affordability, rents.LiveAffordability, "rental_updates"),
]


def process_batches(stream, table: str, *batches: list) -> None:
    for batch_id, rows in enumerate(batches):
        stream.process(
            stream.prepare(frame(stream.warehouse.spark, table, rows)), batch_id
        )


@pytest.mark.parametrize(("job", "stream", "table"), STREAMS)
def test_shuffled_arrivals_and_a_restart_change_nothing(
    spark, warehouse, tmp_path, odd_rows, job, stream, table
):
    arrivals = Random(0).sample(odd_rows[table], len(odd_rows[table]))
    data_dir = create_data_dir(tmp_path / "data", **odd_rows | {table: arrivals[0::3]})
    job(spark, data_dir, warehouse.location)

    def stop_before_commit(self, batch, batch_id, process=stream.process) -> None:
        process(self, batch, batch_id)
        raise Stop

    add_table_file(data_dir, table, arrivals[1::3])
    with (
        mock.patch.object(stream, "process", stop_before_commit),
        pytest.raises(StreamingQueryException, match="Stop"),
    ):
        job(spark, data_dir, warehouse.location)

    add_table_file(data_dir, table, arrivals[2::3])
    assert_matches_spec(
        job(spark, data_dir, warehouse.location), job.__name__, data_dir
    )


@pytest.mark.parametrize(("job", "stream", "table"), STREAMS_CACHING_NEW_ROWS)
def test_a_replay_survives_losing_its_cache_between_writes(
    spark, warehouse, odd_rows, odd_dir, job, stream, table
):
    def in_turn(_, *actions) -> list:
        return [action() for action in actions]

    running = stream(warehouse)
    with simulate_cache_loss(), mock.patch(
        f"{stream.__module__}.run_together", in_turn
    ):
        for batch_id in (0, 1, 1):
            batch = frame(spark, table, odd_rows[table][batch_id::2])
            running.process(running.prepare(batch), batch_id)
    assert_matches_spec(running.result(), job.__name__, odd_dir)


def test_a_running_stream_keeps_the_fact_current(spark, warehouse, tmp_path):
    data_dir = create_data_dir(
        tmp_path / "data", listing_snapshots=[make_sighting(1, 1, "2024-01-01")]
    )
    facts = listings.ListingFacts(warehouse)
    running = facts.start(stream_table(spark, data_dir, "listing_snapshots"))
    try:
        running.processAllAvailable()
        assert_same_rows(
            facts.result().select("region", "num_listings"), [("NORTH", 1)]
        )
        add_table_file(
            data_dir,
            "listing_snapshots",
            [make_sighting(2, 1, "2024-01-08", region="South")],
        )
        running.processAllAvailable()
        assert_same_rows(
            facts.result().select("region", "num_listings"), [("SOUTH", 1)]
        )
    finally:
        running.stop()


def test_the_first_batch_of_the_fact_is_stored_without_being_cached(warehouse):
    facts = listings.ListingFacts(warehouse)
    twice = [make_sighting(1, 1, "2024-01-01")] * 2
    undated = make_sighting(2, 2, "2024-01-01", seen_at=None)
    unlocated = make_sighting(3, 3, "2024-02-01", region=None)
    with written_plans() as plans:
        process_batches(facts, "listing_snapshots", [*twice, undated, unlocated])
    assert [path for path, plan in plans if "InMemoryTableScan" in plan] == []
    assert_same_rows(
        facts.result().select("date_id", "num_listings"), [(202401, 1), (None, 0)]
    )


def test_a_backlog_is_logged_with_one_shuffle_and_only_keys_are_shuffled_by_listing(
    warehouse,
):
    weekly = listings.WeeklyFigures(warehouse)
    with written_plans() as plans:
        process_batches(
            weekly,
            "listing_snapshots",
            [make_sighting(n, n, f"2024-0{n}-15") for n in (1, 2, 3)],
        )
    (_, log), (_, figures) = plans
    assert len(re.findall(r"\) Exchange\n", log)) == 1
    shuffled = re.findall(r"\) Exchange\nInput (.*)", figures)
    (by_listing,) = (columns for columns in shuffled if "listing_id" in columns)
    assert set(re.findall(r"(\w+)#", by_listing)) == {
        "week_start",
        "region",
        "listing_id",
        "count",
    }


@pytest.mark.parametrize("earlier_batches", [[], [[]]])
def test_weekly_figures_of_copies_nulls_and_listings_seen_twice(
    warehouse, earlier_batches
):
    weekly = listings.WeeklyFigures(warehouse)
    rows = [
        make_sighting(1, 1, "2024-01-29", 300),
        make_sighting(2, 1, "2024-02-01", None, received_at=moment("2024-02-09")),
        make_sighting(3, 2, "2024-01-30", 0, received_at=None),
        # An id that is used again with other values is no copy.
        make_sighting(3, 3, "2024-01-30", 700),
        make_sighting(4, None, "2024-01-30"),
        make_sighting(5, 1, "2024-01-30", None, region="South"),
        make_sighting(6, 1, "2024-01-30", region=None),
        make_sighting(7, None, "2024-01-30", seen_at=None),
    ]
    process_batches(weekly, "listing_snapshots", *earlier_batches, rows * 2, rows[:2])
    assert_same_rows(
        weekly.result(),
        [
            (day("2024-01-29"), "NORTH", 5, 3, 300, 700, 1),
            (day("2024-01-29"), "SOUTH", 1, 1, None, None, 0),
            (None, "NORTH", 1, 0, 500, 500, 0),
        ],
    )


def test_a_late_sighting_joins_two_spells(warehouse):
    spells = listings.ListingSpells(warehouse)
    first = make_sighting(1, 1, "2024-01-01", None)
    last = make_sighting(3, 1, "2024-02-20", 300)
    beyond = make_sighting(4, 1, "2024-03-16 00:00:01", 0)
    between = make_sighting(2, 1, "2024-01-26", 400)
    process_batches(
        spells, "listing_snapshots", [first, last, beyond], [], [between, last]
    )
    assert_same_rows(
        spells.result(),
        [
            (1, first["seen_at"], last["seen_at"], 3, 400, 300),
            (1, beyond["seen_at"], beyond["seen_at"], 1, None, None),
        ],
    )


def test_a_redelivered_page_is_stored_and_quarantined_once(warehouse):
    ingest = listings.ListingIngest(warehouse)
    page = make_response(1, [{"listing_id": 5}, {}])
    process_batches(
        ingest,
        "listing_responses",
        [page, page],
        [page, make_response(2, None, status=503)],
    )
    assert_same_rows(ingest.listings.read().select("listing_id"), [(5,)])
    reasons = ingest.quarantine.read().select("reason")
    assert_same_rows(reasons, [("no_listing_id",), ("http_error",)])


def test_a_redelivered_failing_update_is_quarantined_once(warehouse):
    quality = rents.RentQuality(warehouse)
    failing = update(1, "2025-10-01", "2025-07-01", "North", "2025-02-30", 1000)
    process_batches(quality, "rental_updates", [failing, failing], [failing])
    assert_same_rows(
        quality.quarantine.read().select("update_id", "reason"), [(1, "bad_period")]
    )
    assert_same_rows(quality.result().select("delivered_rows", "unique_rows"), [(3, 1)])


def test_only_a_newer_usable_release_replaces_a_folders_rows(
    spark, warehouse, tmp_path
):
    values = {1: "100", 2: "200", 3: "300", 4: "..", 5: "500", 6: "600"}
    sheets = [
        make_rent_sheet(n, ["2025-06-30"], ["North", "1", value])
        for n, value in values.items()
    ]
    data_dir = create_data_dir(
        tmp_path / "data",
        sheet_rows=sum(sheets, []),
        workbook_files=[
            make_landed_file(1, RENTS, "2025-08-01"),
            make_landed_file(2, RENTS, folder_id=2),
        ],
    )
    read_sheets = partial(read_table, spark, data_dir, "sheet_rows")
    ingest = rents.ReleaseIngest(warehouse, read_sheets, folders_per_range=1)
    ingest.catch_up(stream_table(spark, data_dir, "workbook_files"))
    other_folder = get_file_mtimes(f"{ingest.rents.path}/bucket=2")

    for releases in ({3: "2025-09-01"}, {4: "2025-10-01", 5: None, 6: "2025-07-01"}):
        landed = [
            make_landed_file(n, RENTS, release) for n, release in releases.items()
        ]
        add_table_file(data_dir, "workbook_files", landed)
        held = ingest.catch_up(stream_table(spark, data_dir, "workbook_files"))
    assert_same_rows(
        held.select("folder_id", "file_id", "row_count"), [(1, 3, 1), (2, 2, 1)]
    )
    assert_same_rows(
        ingest.unusable.read().select("file_id", "reason"),
        [(4, "no_readings"), (5, "undated")],
    )
    assert (
        other_folder
        and get_file_mtimes(f"{ingest.rents.path}/bucket=2") == other_folder
    )


def test_a_losing_release_rewrites_no_rent_file(spark, warehouse):
    sheets = sum(
        (make_rent_sheet(n, ["2025-06-30"], ["North", "1", "100"]) for n in (1, 2)), []
    )
    ingest = rents.ReleaseIngest(warehouse, partial(frame, spark, "sheet_rows", sheets))
    process_batches(
        ingest, "workbook_files", [make_landed_file(1, RENTS, "2025-09-01")]
    )
    before = get_file_mtimes(warehouse.folder("raw"))
    process_batches(
        ingest,
        "workbook_files",
        [],
        [make_landed_file(2, RENTS, "2025-08-01", landed="2026-01-01")],
    )
    assert before and get_file_mtimes(warehouse.folder("raw")) == before


def test_an_old_sighting_rewrites_only_the_months_of_its_own_spell(warehouse):
    spells = listings.ListingSpells(warehouse)
    monthly = [
        make_sighting(month, month % 4, f"2024-{month:02}-25") for month in range(1, 13)
    ]
    process_batches(spells, "listing_snapshots", monthly)
    before = get_file_mtimes(spells.spells.path)
    late = make_sighting(99, 2, "2024-03-01")
    process_batches(spells, "listing_snapshots", [], [late])

    changed = before.items() ^ get_file_mtimes(spells.spells.path).items()
    assert {name.partition("/")[0] for name, _ in changed} == {
        "last_month=202402",
        "last_month=202403",
    }
    lengthened = (
        spells.result().where("sightings > 1").select("first_seen", "last_seen")
    )
    assert_same_rows(lengthened, [(monthly[1]["seen_at"], late["seen_at"])])
    assert spells.result().count() == 12
