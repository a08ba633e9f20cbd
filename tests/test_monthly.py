"""Tests for the monthly job and its stages: reruns, restarts and unavailable sources."""

from __future__ import annotations

import pytest

from regionmart.errors import MissingRelationError
from regionmart.ingest.registry import SOURCES
from regionmart.plans.ingest import (
    IngestRun,
    ingest_mortgage_rates,
    ingest_rental_index,
)
from regionmart.plans.monthly import MonthlyJob, Stage
from regionmart.plans.raw_load import create_raw_tables, load_raw_table
from regionmart.storage.table import Table
from regionmart.storage.warehouse import Layer, Warehouse
from regionmart.vocabulary import CONSENTS, RATES, RENTS
from tests.builders import (
    make_consent_sheet,
    day,
    make_landed_file,
    make_rate_sheets,
    make_rent_sheet,
    sheet,
)
from tests.support import (
    add_table_file,
    assert_same_rows,
    create_data_dir,
    frame,
    stopping,
)

JANUARY = "2024-01-31"
EXPECTED_MART = [
    (1, 1300.0, 200.0, "High Pressure"),
    (2, 900.0, None, "Moderate Pressure"),
]


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    """Folder 1 has all sources, folder 2 only rents and folder 3 only rates without definitions."""
    unmapped_rates = [
        ["Date", "X"],
        ["2024-03-31", "1"],
        [JANUARY, "2"],
        ["2024-02-29", "3"],
    ]
    return create_data_dir(
        tmp_path / "data",
        workbook_files=[
            make_landed_file(1, CONSENTS),
            make_landed_file(2, RENTS),
            make_landed_file(3, RATES, name="hb21-monthly.xlsx"),
            make_landed_file(4, RENTS, "2025-04-01", folder_id=2),
            make_landed_file(5, RATES, name="hb21-monthly.xlsx", folder_id=3),
        ],
        sheet_rows=[
            *make_consent_sheet(1, {2024: 30_000}),
            *make_rent_sheet(2, [JANUARY], ["North", "6", "1300"]),
            *make_rate_sheets(3, {JANUARY: "6.5", "2024-02-29": "n/a"}),
            *make_rent_sheet(4, [JANUARY], ["North", "6", "900"]),
            *sheet(5, "Data", unmapped_rates),
        ],
    )


def land_newer_rents(data_dir: str) -> None:
    add_table_file(
        data_dir, "workbook_files", [make_landed_file(6, RENTS, "2025-11-01")]
    )
    add_table_file(
        data_dir, "sheet_rows", make_rent_sheet(6, [JANUARY], ["North", "1", "650"])
    )


def get_mart_df(job: MonthlyJob):
    return job.result(Stage.TRANSFORM).select(
        "folder_id", "rental_price_index", "affordability_index", "supply_pressure"
    )


def test_each_stage_can_rerun_from_persisted_state(spark, data_dir, warehouse):
    for attempt, stage in enumerate(stage for stage in Stage for _ in range(2)):
        # A new warehouse name starts with an empty catalog, simulating a new session.
        job = MonthlyJob(
            Warehouse(spark, warehouse.location, f"attempt_{attempt}"), data_dir
        )
        job.run(stage)
    assert_same_rows(get_mart_df(job), EXPECTED_MART)

    checks_df = job.result(Stage.TEST)
    assert checks_df.count() == 3 * 17
    assert_same_rows(
        checks_df.where("NOT passed"),
        [(1, "stg_mortgage_rates", "rate_pct", "not_null", 1, False)],
    )
    assert_same_rows(
        job.result(Stage.INGEST).groupBy("status").count(),
        [("found", 5), ("skipped", 10)],
    )


def test_next_run_overwrites_loaded_folders_and_preserves_skipped_ones(
    data_dir, warehouse
):
    MonthlyJob(warehouse, data_dir).run()
    land_newer_rents(data_dir)
    next_job = MonthlyJob(warehouse, data_dir, day("2026-02-15"))
    next_job.run()

    assert_same_rows(
        get_mart_df(next_job), [(1, 650.0, 100.0, "Low Pressure"), EXPECTED_MART[1]]
    )
    summary_df = next_job.result(Stage.LOAD).where("table_name = 'HUD_RENTAL_INDEX'")
    assert_same_rows(
        summary_df.drop("table_name"),
        [(1, "loaded", 1, 3), (2, "skipped", 1, 0), (3, "skipped", 0, 1)],
    )


def test_load_fails_after_interrupted_ingest(data_dir, warehouse):
    job = MonthlyJob(warehouse, data_dir)
    job.run(Stage.INGEST)
    with stopping(Table, "replace_partitions"):
        job.run(Stage.INGEST)
    with pytest.raises(MissingRelationError, match="must finish"):
        job.run(Stage.LOAD)

    job.run()
    assert_same_rows(get_mart_df(job), EXPECTED_MART)


def test_rerun_overwrites_only_the_extract_for_its_run_date(spark, data_dir, warehouse):
    yesterday = day("2026-01-14")
    today = day("2026-01-15")
    for run_date in (yesterday, today):
        ingest_rental_index(spark, data_dir, warehouse.location, run_date)
    land_newer_rents(data_dir)
    ingest_rental_index(spark, data_dir, warehouse.location, today)
    assert_same_rows(
        warehouse.read(Layer.LAKE, "extracts").select("run_date", "file_id").distinct(),
        [(yesterday, 2), (yesterday, 4), (today, 6), (today, 4)],
    )


def test_rates_are_sorted_by_date_and_unmapped_codes_are_reported(
    spark, data_dir, warehouse
):
    rows = ingest_mortgage_rates(spark, data_dir, warehouse.location).collect()
    assert [row.rate_pct for row in rows] == ["6.5", "n/a", "2", "3", "1"]
    layouts_df = IngestRun(warehouse).rate_layouts()
    assert_same_rows(layouts_df.select("file_id", "raw_codes"), [(3, []), (5, ["X"])])


def test_load_requires_target_table_and_matches_columns_by_name(spark, warehouse):
    df = frame(spark, "term string, extra int, folder_id bigint", [("1 year", 0, 1)])
    with pytest.raises(MissingRelationError, match="MORTGAGE_RATES"):
        load_raw_table(warehouse, SOURCES[RATES], df, df.select("folder_id"))

    create_raw_tables(warehouse)
    load_raw_table(warehouse, SOURCES[RATES], df, df.select("folder_id"))
    (loaded_row,) = warehouse.read(Layer.RAW, "MORTGAGE_RATES").collect()
    null_columns = dict.fromkeys(["DATE", "RATE_PCT", "SERIES"])
    assert loaded_row.asDict() == {"FOLDER_ID": 1, "TERM": "1 year", **null_columns}
