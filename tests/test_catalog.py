"""Tests for the catalog and audit layer of a persistent warehouse."""

from __future__ import annotations

from pathlib import Path

import pytest

from regionmart.errors import MissingRelationError
from regionmart.models.affordability import MART
from regionmart.models.staging import STAGING_MODELS
from regionmart.plans.builds import build_layers
from regionmart.plans.catalog import (
    build_data_dictionary,
    publish_models,
    warehouse_catalog,
)
from regionmart.plans.ingest import IngestRun
from regionmart.plans.listings import listings_merge
from regionmart.plans.raw_load import (
    LOAD_OUTCOMES,
    create_raw_tables,
    load_audit,
    load_run,
)
from regionmart.plans.rent_updates import mart_incremental_refresh, rental_upsert
from regionmart.specifications import render_specification
from regionmart.storage.table import Table
from regionmart.storage.warehouse import Layer
from regionmart.streaming.listings import stream_fact_listings
from regionmart.vocabulary import RATES, RENTS
from tests.builders import (
    make_landed_file,
    make_rate_sheets,
    make_rent_row,
    make_rent_sheet,
    make_response,
    make_sighting,
    update,
)
from tests.support import (
    add_table_file,
    assert_same_rows,
    create_data_dir,
    get_file_mtimes,
    query,
    query_expected_rows,
    written_plans,
)

# Maps each incrementally updated table to the job whose SQL specification defines it.
WRITER_JOB_BY_TABLE = {
    "rental_series": "rental_upsert",
    "mart_affordability_current": "mart_incremental_refresh",
    "weekly_listings": "listings_merge",
    "fact_listings_current": "stream_fact_listings",
}


@pytest.fixture
def two_folders(tmp_path: Path) -> str:
    """Two landing folders: both have a rent file (one without sheets), one has rates, neither has consents."""
    files = [make_landed_file(n, RENTS, folder_id=n) for n in (1, 2)]
    files.append(make_landed_file(3, RATES, name="hb21-monthly.xlsx"))
    sheets = make_rent_sheet(1, ["2024-01-31"], ["North", "6", "1300"])
    sheets += make_rate_sheets(3, {"2024-01-31": "7", "2024-02-29": "6"})
    return create_data_dir(tmp_path / "data", workbook_files=files, sheet_rows=sheets)


def test_mart_is_queryable_by_name_after_each_refresh(spark, warehouse, tmp_path):
    data_dir = create_data_dir(
        tmp_path / "data", raw_rental_index=[make_rent_row("North", "2025-05-31", 100)]
    )
    sql = (
        f"SELECT date_id, rental_price_index FROM {warehouse.name}_marts.{MART}_current"
    )
    mart_incremental_refresh(spark, data_dir, warehouse.location)
    assert_same_rows(spark.sql(sql), [(202505, 100.0)])

    updates = [
        update(n, "2025-09-01", "2025-07-01", "North", f"2025-0{n}-28", n)
        for n in (5, 6)
    ]
    add_table_file(data_dir, "rental_updates", updates)
    mart_incremental_refresh(spark, data_dir, warehouse.location)
    assert_same_rows(spark.sql(sql), [(202505, 5.0), (202506, 6.0)])


def test_streaming_table_is_queryable_by_name_after_each_batch(
    spark, warehouse, tmp_path
):
    data_dir = create_data_dir(tmp_path / "data")
    for count in (1, 2):
        add_table_file(
            data_dir, "listing_snapshots", [make_sighting(count, count, "2024-01-01")]
        )
        stream_fact_listings(spark, data_dir, warehouse.location)
        fact_table = f"{warehouse.name}_marts.fact_listings_current"
        assert_same_rows(
            spark.sql(f"SELECT num_listings FROM {fact_table}"), [(count,)]
        )


def test_all_staging_and_mart_columns_have_descriptions(spark, warehouse, empty_dir):
    build_layers(warehouse, empty_dir)
    relations = [(Layer.STAGING, model.name) for model in STAGING_MODELS] + [
        (Layer.MARTS, MART)
    ]
    for relation in relations:
        columns = spark.catalog.listColumns(warehouse.relation(*relation))
        assert [column.name for column in columns if not column.description] == []
    assert (
        columns[0].description
        == "The region's name in upper case, without outer spaces."
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_data_dictionary_counts_match_model_specs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for relation in (
        *(model.name for model in STAGING_MODELS),
        MART,
        *WRITER_JOB_BY_TABLE,
    ):
        spec_result = query(
            data_dir, render_specification(WRITER_JOB_BY_TABLE.get(relation, relation))
        )
        columns, rows = [
            column[0] for column in spec_result.description
        ], spec_result.fetchall()
        relation_type = "view" if relation.startswith("stg_") else "table"
        expected += [
            (
                relation,
                name,
                relation_type,
                len(rows),
                sum(row[index] is None for row in rows),
            )
            for index, name in enumerate(columns)
            if name != "outcome"
        ]
    entries = warehouse_catalog(spark, data_dir).collect()
    assert_same_rows([(*entry[:3], *entry[-2:]) for entry in entries], expected)
    for entry in entries:
        assert entry.description.strip()
        assert (entry.column_name, entry.data_type) in spark.table(
            entry.qualified_name
        ).dtypes


def test_published_models_reuse_mart_and_cached_updates_and_match_specs(
    warehouse, odd_dir
):
    with written_plans() as plans:
        publish_models(warehouse, odd_dir)

    def get_first_plan(path_suffix: str) -> str:
        return next(plan for path, plan in plans if path.endswith(path_suffix))

    assert "Join" not in get_first_plan("mart_affordability_current")
    assert "InMemoryTableScan" in get_first_plan("rental_series.staged/rows")
    for relation, job in WRITER_JOB_BY_TABLE.items():
        columns, expected = query_expected_rows(job, odd_dir)
        assert_same_rows(
            warehouse.read(Layer.MARTS, relation).select(columns), expected
        )


def test_data_dictionary_reads_catalog_metadata_without_spark_jobs(
    spark, warehouse, empty_dir
):
    build_layers(warehouse, empty_dir)
    relations = [(Layer.STAGING, model.name) for model in STAGING_MODELS] + [
        (Layer.MARTS, MART)
    ]
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", warehouse.name)
    try:
        dictionary_df = build_data_dictionary(warehouse, relations)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    assert_same_rows(
        dictionary_df.select("relation", "column_name", "data_type", "description"),
        [
            (name, column.name, column.dataType, column.description)
            for layer, name in relations
            for column in spark.catalog.listColumns(warehouse.relation(layer, name))
        ],
    )
    assert sc.statusTracker().getJobIdsForGroup(warehouse.name) == []


def test_published_tables_reflect_updates_and_preserve_descriptions(
    spark, warehouse, tmp_path
):
    data_dir = create_data_dir(tmp_path / "data")
    before = warehouse_catalog(spark, data_dir, warehouse.location).collect()
    region_entries = {
        entry.relation: entry for entry in before if entry.column_name == "region"
    }
    assert "upper case" in region_entries["rental_series"].description
    assert "as the listing spells it" in region_entries["weekly_listings"].description

    rent_update = update(1, "2025-09-01", "2025-07-01", "North", "2025-07-31", 100)
    add_table_file(data_dir, "rental_updates", [rent_update])
    add_table_file(data_dir, "listing_snapshots", [make_sighting(1, 1, "2024-01-01")])
    add_table_file(
        data_dir, "listing_responses", [make_response(1, [{"listing_id": 2}])]
    )
    rental_upsert(spark, data_dir, warehouse.location, rebuild=True)
    for incremental_job in (
        mart_incremental_refresh,
        listings_merge,
        stream_fact_listings,
    ):
        incremental_job(spark, data_dir, warehouse.location)
    for entry in map(region_entries.get, WRITER_JOB_BY_TABLE):
        published_df = spark.table(entry.qualified_name)
        assert published_df.count() == 1
        assert published_df.schema["region"].metadata["comment"] == entry.description

    after = warehouse_catalog(spark, data_dir, warehouse.location).collect()
    assert_same_rows([entry[:6] for entry in after], [entry[:6] for entry in before])
    assert all(
        entry.row_count == (entry.relation in WRITER_JOB_BY_TABLE) for entry in after
    )


def test_failed_load_is_audited_and_does_not_block_other_loads(
    spark, warehouse, two_folders
):
    run = IngestRun(warehouse).land(two_folders)
    create_raw_tables(warehouse)
    spark.sql(f"DROP TABLE {warehouse.relation(Layer.RAW, 'MORTGAGE_RATES')}")
    with pytest.raises(MissingRelationError):
        load_run(run)

    (failed_load,) = (
        warehouse.read(Layer.AUDIT, LOAD_OUTCOMES).where("status = 'failed'").collect()
    )
    assert (
        failed_load.table_name == "MORTGAGE_RATES"
        and "must be created" in failed_load.error
    )
    assert not warehouse.has(Layer.RAW, "MORTGAGE_RATES")
    assert warehouse.read(Layer.RAW, "HUD_RENTAL_INDEX").count() == 1

    first_run_mtimes = get_file_mtimes(warehouse.path(Layer.AUDIT, LOAD_OUTCOMES))
    create_raw_tables(warehouse)
    load_run(run)
    second_run_df = warehouse.read(Layer.AUDIT, LOAD_OUTCOMES).where("run_no = 2")
    assert_same_rows(
        second_run_df.select("status"), [("loaded",), ("loaded",), ("skipped",)]
    )
    assert (
        first_run_mtimes.items()
        < get_file_mtimes(warehouse.path(Layer.AUDIT, LOAD_OUTCOMES)).items()
    )


def test_failure_drill_audit_matches_hand_computed_rows(spark, two_folders):
    audit_df = load_audit(spark, two_folders)
    assert_same_rows(
        audit_df.withColumn("error", audit_df["error"].isNotNull()),
        [
            (1, "BUILDING_CONSENTS", "skipped", 0, 2, 0, False, 2, 1),
            (1, "HUD_RENTAL_INDEX", "failed", 2, 0, 0, True, 2, 1),
            (1, "MORTGAGE_RATES", "loaded", 1, 1, 2, False, 2, 1),
            (2, "BUILDING_CONSENTS", "skipped", 0, 2, 0, False, 2, 2),
            (2, "HUD_RENTAL_INDEX", "loaded", 2, 0, 1, False, 2, 2),
            (2, "MORTGAGE_RATES", "loaded", 1, 1, 2, False, 2, 2),
        ],
    )


def test_table_write_error_is_audited_as_failed(spark, two_folders, monkeypatch):
    def fail_rates_write(table, df, original_replace=Table.replace):
        if table.path.endswith("mortgage_rates"):
            raise PermissionError
        original_replace(table, df)

    monkeypatch.setattr(Table, "replace", fail_rates_write)
    attempted_df = load_audit(spark, two_folders, drill=False).where(
        "status != 'skipped'"
    )
    assert_same_rows(
        attempted_df.select("table_name", "status", "error"),
        [
            ("HUD_RENTAL_INDEX", "loaded", None),
            ("MORTGAGE_RATES", "failed", "PermissionError: "),
        ],
    )
