"""Tests for ingesting binary workbook uploads. The corrupt workbooks are synthetic."""

from __future__ import annotations

import tracemalloc
from datetime import date, datetime, timedelta
from random import Random

import pytest

from regionmart.plans.monthly import monthly_run
from regionmart.plans.uploads import (
    QUARANTINE,
    ingest_uploaded_workbooks,
    workbook_decode,
)
from regionmart.plans.workbook_import import import_workbooks
from regionmart.sources import xlsx
from regionmart.sources.workbooks import to_sheet_rows, decode_uploads, to_typed_cells
from regionmart.storage.warehouse import Layer
from regionmart.vocabulary import CONSENTS, RATES, RENTS
from tests.builders import CONSENT_HEADER, workbook, workbook_from_xml
from tests.support import assert_same_rows, create_data_dir, frame

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)

CONSENT_WORKBOOK = workbook(
    {"Table 1": [[]] * 6 + [CONSENT_HEADER, [2024, None, 4, 3, 2, 1, 33_600]]}
)
RENT_WORKBOOK = workbook(
    {
        "HUD RPI": [[]] * 9
        + [[None, "Annual Change", JANUARY, FEBRUARY], ["North", 6, 1300, 1310]]
    }
)
RATE_WORKBOOK = workbook(
    {
        "Data": [["Rates"], ["Date", "R.1Y"], [JANUARY, 6.5]],
        "Series Definitions": [["Series Id", "Series"], ["R.1Y", "1 year"]],
    }
)


def build_upload_rows(*contents: tuple[str, bytes | None]) -> list[tuple]:
    return [
        (upload_id, source, "upload.xlsx", datetime(2025, 1, 1), content)
        for upload_id, (source, content) in enumerate(contents)
    ]


def test_workbook_round_trip_preserves_cell_values(spark, tmp_path):
    rng = Random(0)

    def make_random_cell() -> object:
        text = "".join(rng.choices(" a<&>\"'Ō🏠\n", k=rng.randint(1, 9)))
        day = date(1950, 1, 1) + timedelta(rng.randrange(40_000))
        return rng.choice((None, text, day, rng.uniform(-1e9, 1e9), 1e-7, "12"))

    sheets = {
        name: [[make_random_cell() for _ in range(9)] for _ in range(30)]
        for name in ("B & A", "Ō")
    }
    expected = [
        (upload_id, pos, row_idx, col_idx, name)
        + tuple(
            cell if isinstance(cell, cell_type) else None
            for cell_type in (str, float, date)
        )
        for upload_id in (0, 1)
        for pos, (name, rows) in enumerate(sheets.items())
        for row_idx, row in enumerate(rows)
        for col_idx, cell in enumerate(row)
        if cell is not None
    ]
    upload_rows = build_upload_rows(
        (RENTS, workbook(sheets)), ("other", workbook(sheets))
    )
    data_dir = create_data_dir(tmp_path, workbook_uploads=upload_rows)
    assert_same_rows(workbook_decode(spark, data_dir), expected)


@pytest.mark.parametrize("custom_dates", [False, True])
def test_cells_are_decoded_by_type_and_number_format(spark, custom_dates):
    shared_strings = (
        "<si><r><t>Two </t></r><r><rPr/><t>runs</t></r><rPh><t>hint</t></rPh></si>"
    )
    row_xml = (
        '<row r="7"><c r="C7" t="s"><v>0</v></c><c s="1"><v>1.75</v></c>'
        '<c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c><c s="1"/>'
        '<c><f>1+1</f><v>2</v></c><c t="str"><f>A1</f><v>result</v></c>'
        '<c r="AA7" s="2"><v>31</v></c><c s="3"><v>31</v></c></row>'
    )
    content = workbook_from_xml({"Sheet": row_xml}, shared_strings, from_1904=True)
    uploads_df = frame(spark, "workbook_uploads", build_upload_rows((RENTS, content)))
    decoded = decode_uploads(uploads_df, custom_dates)
    assert_same_rows(
        to_typed_cells(decoded).drop("upload_id", "sheet_pos", "sheet"),
        [
            (6, 2, "Two runs", None, None),
            (6, 3, None, None, date(1904, 1, 2)),
            (6, 7, None, 2.0, None),
            (6, 8, "result", None, None),
            (
                (6, 26, None, None, date(1904, 2, 1))
                if custom_dates
                else (6, 26, None, 31.0, None)
            ),
            (6, 27, None, 31.0, None),
        ],
    )


def test_unreadable_uploads_are_quarantined_and_produce_no_cells(
    spark, warehouse, tmp_path
):
    partially_corrupt = workbook_from_xml(
        {"Good": "<row><c><v>1</v></c></row>", "Bad": "<row><c>"}
    )
    contents = [None, b"<html>Not found</html>", RENT_WORKBOOK[:-40], partially_corrupt]
    invalid_uploads = build_upload_rows(*((RENTS, content) for content in contents))
    data_dir = create_data_dir(tmp_path / "data", workbook_uploads=invalid_uploads)
    assert workbook_decode(spark, data_dir, warehouse.location).isEmpty()
    assert_same_rows(
        warehouse.read(Layer.AUDIT, "unreadable_uploads").drop("source"),
        enumerate(
            ["no_content", "not_a_workbook", "damaged_workbook", "damaged_workbook"]
        ),
    )


def test_read_rows_does_not_raise_on_corrupt_workbooks():
    rng = Random(0)
    for _ in range(5_000):
        content = bytearray(RATE_WORKBOOK)
        content[rng.randrange(len(content))] = rng.choice((0, 12, 14, 255))
        assert list(xlsx.read_rows(bytes(content)))


def test_sparse_rows_use_bounded_memory_and_are_densified_in_spark(spark):
    row_template = '<row><c r="XFD{0}"><v>{0}</v></c><c r="B{0}"><v>0</v></c></row>'
    content = workbook_from_xml(
        {"Far right": "".join(map(row_template.format, range(1, 501)))}
    )
    tracemalloc.start()
    try:
        assert sum(1 for _ in xlsx.read_rows(content)) == 500
        assert tracemalloc.get_traced_memory()[1] < 2**21
    finally:
        tracemalloc.stop()

    decoded = decode_uploads(
        frame(spark, "workbook_uploads", build_upload_rows((RENTS, content)))
    )
    (last_row,) = to_sheet_rows(decoded).where("row_idx = 499").collect()
    assert last_row.cells == [None, "0", *[None] * (xlsx.MAX_COLUMNS - 3), "500"]


def test_small_uploads_are_decoded_across_multiple_partitions(spark):
    uploads_df = frame(
        spark, "workbook_uploads", build_upload_rows(*[(RENTS, RENT_WORKBOOK)] * 40)
    ).coalesce(1)
    partition_ids = (
        decode_uploads(uploads_df).selectExpr("spark_partition_id()").collect()
    )
    assert len(set(partition_ids)) > 4


def test_upload_ingest_cleans_by_source_and_is_idempotent(spark, warehouse, tmp_path):
    upload_rows = build_upload_rows(
        (CONSENTS, CONSENT_WORKBOOK),
        (RENTS, RENT_WORKBOOK),
        (RATES, RATE_WORKBOOK),
        (RENTS, RATE_WORKBOOK),
        (RENTS, b"PK"),
        ("other", None),
    )
    data_dir = create_data_dir(tmp_path / "data", workbook_uploads=upload_rows)
    ingest_uploaded_workbooks(spark, data_dir, warehouse.location)
    assert_same_rows(
        ingest_uploaded_workbooks(spark, data_dir, warehouse.location),
        [
            (0, CONSENTS, "loaded", 1, None, None),
            (1, RENTS, "loaded", 2, JANUARY, FEBRUARY),
            (2, RATES, "loaded", 1, JANUARY, JANUARY),
            (3, RENTS, "empty", 0, None, None),
            (4, RENTS, "unreadable", 0, None, None),
            (5, "other", "unknown_source", 0, None, None),
        ],
    )
    assert warehouse.read(Layer.RAW, f"uploaded_{RENTS}").count() == 2
    assert_same_rows(
        warehouse.read(Layer.AUDIT, QUARANTINE).select("upload_id"), [(4,), (5,)]
    )


def test_mart_is_built_from_imported_download_directory(spark, warehouse, tmp_path):
    downloads = {
        f"{CONSENTS}/consents-september-2025.xlsx": workbook(
            {"Contents": [["Withdrawn"]]}
        ),
        f"saved/{CONSENTS}_20251201.xlsx": CONSENT_WORKBOOK,
        "saved/hb20-monthly.xlsx": RATE_WORKBOOK,
        "saved/budget.xlsx": RATE_WORKBOOK,
        f"{RENTS}/Rents for Sept-2025.xlsx": RENT_WORKBOOK,
        f"{RENTS}/Rents for Aug-2025.xlsx": b"<html>Not found</html>",
        f"{RATES}/hb21-monthly (1).xlsx": RATE_WORKBOOK,
    }
    for name, content in downloads.items():
        path = tmp_path / "downloads" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)

    imported = import_workbooks(spark, str(tmp_path / "downloads"), warehouse.location)
    assert_same_rows(
        imported.groupBy("source").count(), [(CONSENTS, 2), (RENTS, 2), (RATES, 2)]
    )
    assert_same_rows(
        imported.where("reason IS NOT NULL").select("file_name", "release_month"),
        [("Rents for Aug-2025.xlsx", date(2025, 8, 1))],
    )
    mart = monthly_run(spark, warehouse.folder(Layer.LAKE), warehouse.location)
    assert_same_rows(
        mart.select("region", "period", "affordability_index", "supply_pressure"),
        [
            ("NORTH", JANUARY, 200.0, "High Pressure"),
            ("NORTH", FEBRUARY, None, "High Pressure"),
        ],
    )
