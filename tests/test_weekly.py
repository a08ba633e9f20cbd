"""Tests for the weekly job's metrics, partition rewrites and restarts on a small dataset."""

from __future__ import annotations

from pathlib import Path

import pytest

from regionmart.errors import MissingRelationError
from regionmart.models import star
from regionmart.plans import weekly
from regionmart.plans.builds import star_schema_build
from regionmart.plans.weekly import WeeklyStar, weekly_run
from regionmart.storage.table import Table
from regionmart.storage.warehouse import Layer
from tests.builders import consents, day, rate, make_response, make_sighting
from tests.support import (
    assert_same_rows,
    create_data_dir,
    get_file_mtimes,
    frame,
    stopping,
)


def entry(
    listing_id: int | None, region: str | None, price: int | None = None, **extra_fields
) -> dict:
    return {
        "listing_id": listing_id,
        "region": region,
        "price": {"amount": price},
    } | extra_fields


PAGES = [
    # Listing 2 moves out of East at its snapshot timestamp; listing 3's last entry has a null price.
    make_response(
        1, [entry(2, " north", 800, listed_on="2025-06-06"), entry(3, "West", 1)]
    ),
    make_response(
        2,
        [
            entry(3, "South", 100),
            entry(3, "South"),
            entry(None, "South"),
            entry(1, None),
        ],
    ),
    make_response(3, [entry(1, "North", 1)], fetched="2025-06-02"),
    make_response(4, None, status=503),
    *[make_response(5, [entry(1, "North", 700)], fetched="2025-08-04")] * 2,
]
EXPECTED_MART = [
    (202505, "NORTH", 1, None, 500.0, None, 30.0, None, 29.0),
    (202506, "NORTH", 2, 9.0, 700.0, 5.0, 20.0, 140.0, 18.0),
    (202506, "SOUTH", 1, None, None, 5.0, 10.0, None, 9.0),
    (202508, "NORTH", 1, None, 700.0, None, 30.0, None, 29.0),
]


@pytest.fixture
def data_dir(tmp_path: Path) -> str:
    return create_data_dir(
        tmp_path / "data",
        listing_snapshots=[
            make_sighting(11, 1, "2025-05-26"),
            make_sighting(12, 1, "2025-06-09", 600, listed_on=day("2025-06-01")),
            make_sighting(13, 2, "2025-06-16", region="East"),
        ],
        raw_mortgage_rates=[rate("2025-06-30", 5)],
        raw_building_consents=[consents(2025, 360)],
    )


@pytest.fixture
def schema(spark, warehouse, data_dir) -> WeeklyStar:
    weekly_run(spark, data_dir, warehouse.location)
    return WeeklyStar(warehouse)


def load(schema: WeeklyStar, pages: list[tuple]) -> None:
    schema.load(frame(schema.spark, "listing_responses", pages))


def test_batches_rewrite_only_affected_partitions_and_replay_is_noop(schema, warehouse):
    def get_may_partition_mtimes() -> list[dict]:
        tables = schema.counted, schema.facts, schema.mart
        return [get_file_mtimes(f"{table.path}/date_id=202505") for table in tables]

    mtimes_before = get_may_partition_mtimes()
    load(schema, PAGES[1:])
    load(schema, PAGES[:2])
    assert_same_rows(schema.read(), EXPECTED_MART)
    assert all(mtimes_before) and get_may_partition_mtimes() == mtimes_before

    assert_same_rows(
        schema.quarantine.read().select("response_id", "entry_idx", "reason"),
        [(2, 2, "no_listing_id"), (4, None, "http_error")],
    )
    checks = warehouse.read(Layer.AUDIT, "star_key_checks").where(
        "last_date_id = 202508"
    )
    assert_same_rows(
        checks.select("table_name", "row_count", "orphan_rows", "repeated_keys"),
        [
            ("dim_time", 8, 0, 0),
            ("fact_listings", 4, 0, 0),
            (star.LISTING_MART, 4, 0, 0),
        ],
    )

    mtimes_before_replay = get_file_mtimes(warehouse.location)
    load(schema, PAGES)
    assert get_file_mtimes(warehouse.location) == mtimes_before_replay


def test_repeatedly_interrupted_batch_does_not_lose_or_duplicate_rows(schema):
    for failure_point in (
        (Table, "_empty"),
        (star, "listing_affordability"),
        (weekly, "check_star_keys"),
    ):
        with stopping(*failure_point):
            load(schema, PAGES)
    load(schema, PAGES)
    assert_same_rows(schema.read(), EXPECTED_MART)
    tables = schema.pulled, schema.quarantine, schema.ledger
    assert [table.read().count() for table in tables] == [7, 2, 5]


def test_loaded_pages_are_reapplied_after_another_job_rebuilds_star_schema(
    spark, schema, data_dir
):
    load(schema, PAGES)
    star_schema_build(spark, data_dir, schema.warehouse.location)
    with pytest.raises(MissingRelationError):
        load(schema, PAGES)
    assert_same_rows(
        weekly_run(spark, data_dir, schema.warehouse.location), EXPECTED_MART
    )
