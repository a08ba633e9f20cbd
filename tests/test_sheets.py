"""Tests for cleaning consent, rent and rate sheets against hand-written expected rows."""

from __future__ import annotations

import pytest

from regionmart.ingest import consents, rates, recovery, rents
from regionmart.ingest.grid import ROWS_PER_CHUNK
from regionmart.quality.workbooks import find_header_drift, profile_sheets
from regionmart.vocabulary import CONSENTS, RATES, RENTS
from tests.builders import (
    CONSENT_HEADER,
    make_consent_sheet,
    day,
    make_landed_file,
    make_rent_sheet,
    sheet,
)
from tests.support import assert_same_rows, create_data_dir, frame

JANUARY, FEBRUARY = "2024-01-31", "2024-02-29"
LARGE_ROW_OFFSET = 3 * ROWS_PER_CHUNK


@pytest.fixture
def landed(spark):
    """Return a factory for the cleaning functions' inputs: sheet rows and distinct file IDs."""

    def make_input_dfs(*sheets: list) -> tuple:
        rows = frame(spark, "sheet_rows", sum(sheets, []))
        return rows, rows.select("file_id").distinct()

    return make_input_dfs


def test_clean_consents_maps_columns_by_header_and_drops_footnotes_and_invalid_rows(
    landed,
):
    rows = [
        [None, "Value", " ALL\n dwellings", None, "Houses", "houses", "Extra"],
        [None, "Year ended May"],
        [None, "2023.0", "40,100", None, "..", "9", "9"],
        [None, None, "7", None, "7"],
        [None, "2024 R", "7"],
        [None, "(1) Year ended May"],
    ]
    cleaned = consents.clean_consents(*landed(sheet(1, "Table 1", rows, first_row=6)))
    assert_same_rows(
        cleaned.select("row_idx", "period", "houses", "all_dwellings", "value"),
        [(7, "Year ended May", None, None, None), (8, "2023.0", "..", "40,100", None)],
    )


def test_monthly_consents_forward_fill_year_within_block(landed):
    top = [
        CONSENT_HEADER,
        ["2020", "May"],
        ["Month "],
        [None, "Oct", "0"],
        ["2023", "Nov", "1"],
    ]
    bottom = [
        [None, " DECEMBER", "2"],
        ["2024", "Jan", ".."],
        ["Change"],
        ["2024", "Feb", "0"],
    ]
    monthly = consents.extract_monthly_consents(
        *landed(
            sheet(1, "Table 1", top, 6), sheet(1, "Table 1", bottom, LARGE_ROW_OFFSET)
        )
    )
    assert_same_rows(
        monthly.select("date_id", "houses"), [(202311, 1), (202312, 2), (202401, None)]
    )


def test_melt_rents_unpivots_numeric_values_in_date_columns(landed):
    rows = make_rent_sheet(
        1,
        [f"{JANUARY} 00:00:00", FEBRUARY, "Count"],
        [" north", "2.5", "1000", "1010.5", "12"],
        ["South", None, "..", JANUARY],
        ["East", "n/a", None, "1e3"],
        ["NaN", "1", "5", "5"],
        [None, "1", "5", "5"],
    )
    assert_same_rows(
        rents.melt_rents(*landed(rows)),
        [
            (1, 10, 2, " north", "2.5", day(JANUARY), 1000.0),
            (1, 10, 3, " north", "2.5", day(FEBRUARY), 1010.5),
            (1, 12, 3, "East", "n/a", day(FEBRUARY), 1000.0),
        ],
    )


def test_rate_layouts_prefer_data_sheet_and_first_date_row(landed):
    sheet_rows, _ = landed(
        sheet(1, "Notes", [["Date"]]),
        sheet(
            1,
            "Data",
            [["Last update"], ["Da", "te"], [None, " DATE\t"], ["Date"]],
            4,
            pos=1,
        ),
        sheet(2, "Second", [["Date"]], pos=1),
        sheet(2, "Zeroth", [["Dates"]]),
        sheet(3, "Data", [["date"]], LARGE_ROW_OFFSET),
    )
    assert_same_rows(
        rates.rate_layouts(sheet_rows).select(
            "file_id", "sheet", "header_row", "header_found"
        ),
        [
            (1, "Data", 6, True),
            (2, "Zeroth", 4, False),
            (3, "Data", LARGE_ROW_OFFSET, True),
        ],
    )


def test_body_rows_are_counted_for_any_header_position(spark, tmp_path):
    header_rows = (0, 62, 63, 64, 199)
    data_dir = create_data_dir(
        tmp_path,
        workbook_files=[
            make_landed_file(header_row, RATES) for header_row in header_rows
        ],
        sheet_rows=[
            (
                header,
                "Data",
                0,
                row,
                ["Date" if row == header else "x" if row % 5 else None],
            )
            for header in header_rows
            for row in range(200)
        ],
    )
    assert_same_rows(
        rates.rate_sheet_layout(spark, data_dir).select("header_row", "body_rows"),
        [
            (header, sum(row % 5 > 0 for row in range(header + 1, 200)))
            for header in header_rows
        ],
    )


def test_melt_rates_uses_per_file_labels_and_falls_back_to_series_ids(landed):
    data = [
        ["Date", "A", " A", None],
        [JANUARY, "6.5", "n/a", "7"],
        ["45322", "1"],
        [FEBRUARY],
    ]
    definitions = [
        ["Series", "Series Id"],
        ["Floating", "A"],
        [" 1 year ", "A "],
        [None, "A"],
    ]
    melted = rates.melt_rates(
        *landed(
            sheet(1, "Data", data),
            sheet(1, "Series Definitions", definitions, pos=1),
            sheet(2, "Data", [["Period", "A"], [JANUARY, "5", "4"]], first_row=4),
        )
    )
    assert_same_rows(
        melted.select("file_id", "term", "rate_pct"),
        [
            (1, "1 year", "6.5"),
            (1, " A", "n/a"),
            (1, "Unnamed: 3", "7"),
            (2, "A", "5"),
            (2, "Unnamed: 2", "4"),
        ],
    )


def test_profile_sheets_excludes_blank_rows_and_columns(landed):
    sheet_rows, _ = landed(
        sheet(1, "Filled", [[None, ""], [], [None, None, None, "b"]]),
        sheet(1, "Filled", [[None, "c", None, "NaN"], [None, "d"]], LARGE_ROW_OFFSET),
        sheet(1, "Blank", [[None]]),
    )
    assert_same_rows(
        profile_sheets(sheet_rows),
        [(1, "Filled", 5, 4, 2, 5, ["", "b", "c"]), (1, "Blank", 1, 0, 0, 0, [])],
    )


def test_find_header_drift_reports_each_drift_type(landed):
    drifted_header = [*CONSENT_HEADER[:-1], "Total value", "HOUSES"]
    findings = find_header_drift(
        *landed(
            make_consent_sheet(1, {2024: 1}),
            sheet(2, "Table 1", [drifted_header, ["2024"]], 6),
            sheet(3, "Table1", [CONSENT_HEADER], 6),
        )
    )
    assert_same_rows(
        findings,
        [
            (2, "value", "missing", 0),
            (2, "total_value", "unexpected", 1),
            (2, "houses", "repeated", 2),
            (3, "Table 1", "missing_sheet", 0),
        ],
    )


def test_recovery_returns_original_values_after_layout_drift(spark, tmp_path):
    def alter_layout(
        rows: list[tuple], name: str | None = None, row_offset: int = 0, **renames: str
    ) -> list:
        return [
            (
                file_id,
                name or old_name,
                pos,
                row_idx + row_offset,
                [renames.get(c, c) for c in cells],
            )
            for file_id, old_name, pos, row_idx, cells in rows
        ]

    def make_rent_rows(file_id: int) -> list:
        return make_rent_sheet(
            file_id, ["2023-12-31", JANUARY, FEBRUARY], ["North", "3", None, "990"]
        )

    sheets = [
        make_consent_sheet(1, {2024: 10}),
        alter_layout(make_consent_sheet(2, {2024: 10}), "Dwellings", row_offset=-2),
        alter_layout(
            make_consent_sheet(3, {2024: 10}),
            Houses="Stand-alone houses",
            Value="Total value",
        ),
        make_rent_rows(4),
        alter_layout(
            make_rent_rows(5), row_offset=3, **{"Annual Change": "Yearly growth (%)"}
        ),
        sheet(6, "Notes", [["Houses and apartments gained in value and floor area"]]),
    ]
    files = [
        make_landed_file(n, RENTS if n in (4, 5) else CONSENTS) for n in range(1, 7)
    ]
    data_dir = create_data_dir(
        tmp_path, workbook_files=files, sheet_rows=sum(sheets, [])
    )
    assert_same_rows(
        recovery.sheet_layout_recovery(spark, data_dir).selectExpr(
            "file_id",
            "coalesce(problem, changes)",
            "row_idx",
            "period",
            "concat_ws(' ', houses, all_dwellings, value, annual_change, rental_price_index)",
        ),
        [
            (2, "sheet_renamed,header_moved", 5, "2024", "4 10 7"),
            (3, "columns_retitled", 7, "2024", "4 10 7"),
            (5, "header_moved,columns_retitled", 13, JANUARY, "3 990.0"),
            (6, "no_table_found", None, None, ""),
        ],
    )


def test_recovery_finds_rates_and_definitions_missed_by_layout_detection(spark):
    def make_rate_workbook(
        file_id: int, name: str, pos: int, header_row: int, label="Series"
    ) -> list:
        data = [["Series Id", "R.6M", "R.1Y", "R.2Y"], [JANUARY, None, "6.5"]]
        definitions = [[label, "Series Id"], ["1 year", "R.1Y"]]
        return [
            *sheet(file_id, "Cover", [["Date", JANUARY]], pos=1 - pos),
            *sheet(file_id, name, data, header_row, pos),
            *sheet(file_id, "Series Definitions", definitions, pos=2),
        ]

    workbooks = [
        make_rate_workbook(1, "Data", 1, 4),
        make_rate_workbook(2, "Monthly", 0, 4),
        make_rate_workbook(3, "Monthly", 1, 4),
        make_rate_workbook(4, "Data", 1, 8),
        make_rate_workbook(5, "Data", 1, 4, label="Description"),
    ]
    recovered = recovery.recover(
        frame(spark, "sheet_rows", sum(workbooks, [])),
        frame(
            spark, "workbook_files", [make_landed_file(n, RATES) for n in range(1, 6)]
        ),
    )
    assert_same_rows(
        recovered.select("file_id", "changes", "row_idx", "period", "term", "rate_pct"),
        [
            (3, "sheet_renamed", 5, JANUARY, "1 year", "6.5"),
            (4, "header_moved", 9, JANUARY, "1 year", "6.5"),
            (5, "columns_retitled", 5, JANUARY, "1 year", "6.5"),
        ],
    )


def test_recovery_detects_narrow_tables_from_body_rows_and_reports_unreadable_files(
    spark,
):
    cover = [["Published", "2024-03-15"], ["By", "the ministry"]]
    workbooks = [
        sheet(
            1,
            "Rents",
            [[None, "Annual Change", JANUARY, FEBRUARY], ["N", "3", "10", "11"]],
            9,
        ),
        sheet(2, "Rents", [[None, "Annual Change", JANUARY], ["N", "3", "20"]], 9),
        sheet(3, "Rents", cover)
        + sheet(3, "Rents", [["Region", JANUARY], ["N", "30"]], 12),
        make_rent_sheet(4, [JANUARY], ["N", "3", "40"]),
        sheet(5, "Rents", cover),
        sheet(
            6,
            "Rents",
            [[None, "Annual Change", JANUARY, FEBRUARY], ["N", "..", ".."]],
            9,
        ),
        sheet(8, "Data", [["Date", "A"], [JANUARY, "6.5"]]),
    ]
    files = [make_landed_file(n, RATES if n == 8 else RENTS) for n in range(1, 9)]
    recovered = recovery.recover(
        frame(spark, "sheet_rows", sum(workbooks, [])),
        frame(spark, "workbook_files", files),
    )
    assert_same_rows(
        recovered.select("file_id", "problem", "period", "rental_price_index"),
        [
            (1, None, JANUARY, 10.0),
            (1, None, FEBRUARY, 11.0),
            (2, None, JANUARY, 20.0),
            (3, None, JANUARY, 30.0),
            (5, "no_table_found", None, None),
            (6, "no_readable_rows", None, None),
            (7, "no_table_found", None, None),
        ],
    )
