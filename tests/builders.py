"""Test data builders for input rows and small workbooks. All data is synthetic."""

from __future__ import annotations

import io
import json
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from xml.sax.saxutils import escape, quoteattr

from regionmart.vocabulary import RATES, SPECIAL_SERIES

CONSENT_HEADER = [
    None,
    None,
    "Houses",
    "Apartments",
    "Retirement village units",
    "Townhouses, flats, and units",
    "All dwellings",
    "Floor area(2)(3)",
    "Value",
]

day = date.fromisoformat
moment = datetime.fromisoformat


def make_landed_file(
    file_id: int,
    source: str,
    release_month: str | None = "2025-10-01",
    landed: str = "2025-12-01",
    folder_id: int = 1,
    name: str = "release.xlsx",
) -> dict:
    return {
        "file_id": file_id,
        "folder_id": folder_id,
        "source": source,
        "file_name": name,
        "release_month": (
            day(release_month) if release_month and source != RATES else None
        ),
        "landed_at": moment(landed),
    }


def sheet(
    file_id: int, name: str, rows: Sequence, first_row: int = 0, pos: int = 0
) -> list[tuple]:
    return [
        (file_id, name, pos, row_idx, cells)
        for row_idx, cells in enumerate(rows, first_row)
    ]


def make_consent_sheet(
    file_id: int, dwellings_by_year: Mapping[int, int]
) -> list[tuple]:
    """Build a consents sheet with the given dwelling total for each year."""
    year_rows = [
        [str(year), None, "4", "3", "2", "1", str(total), "5.5", "7"]
        for year, total in dwellings_by_year.items()
    ]
    return sheet(file_id, "Table 1", [CONSENT_HEADER, *year_rows], first_row=6)


def make_rent_sheet(
    file_id: int, periods: Sequence[str], *region_rows: Sequence
) -> list[tuple]:
    """A rent sheet whose rows are a region, its annual change and a value per period."""
    return sheet(
        file_id,
        "HUD RPI",
        [[None, "Annual Change", *periods], *region_rows],
        first_row=9,
    )


def make_rate_sheets(file_id: int, one_year_rates: Mapping[str, str]) -> list[tuple]:
    """Build a rate data sheet with one series ID and a definitions sheet mapping it to '1 year'."""
    data = [["Date", "R.1Y"], *map(list, one_year_rates.items())]
    definitions = [["Series Id", "Series"], ["R.1Y", "1 year"]]
    return sheet(file_id, "Data", data) + sheet(
        file_id, "Series Definitions", definitions, pos=1
    )


def make_rent_row(
    region: str | None, period: str | None, index: object, change: str | None = "1"
) -> tuple:
    return region, change, period, None if index is None else str(index)


def rate(
    rate_date: str | None, rate_pct: object, term: str = "1 year", series=SPECIAL_SERIES
) -> tuple:
    return rate_date, term, str(rate_pct), series


def consents(period: object, all_dwellings: object) -> dict:
    return {"period": str(period), "houses": "1", "all_dwellings": str(all_dwellings)}


def update(update_id: int, landed: str, release_month: str, *rent_fields) -> tuple:
    """Build a rental update row, passing `rent_fields` to `make_rent_row`."""
    return update_id, moment(landed), day(release_month), *make_rent_row(*rent_fields)


def make_sighting(
    sighting_id: int,
    listing_id: int,
    seen_at: str,
    price: int | None = 500,
    **overrides,
) -> dict:
    return {
        "sighting_id": sighting_id,
        "listing_id": listing_id,
        "seen_at": moment(seen_at),
        "received_at": moment(seen_at),
        "region": "North",
        "asking_price": price,
    } | overrides


def make_response(
    response_id: int, body: list | str | None, fetched="2025-06-16", status=200
) -> tuple:
    """Build an API response row from a list of listings or a raw response body."""
    text = json.dumps({"page": 1, "listings": body}) if isinstance(body, list) else body
    return response_id, moment(fetched), status, text


def workbook(sheets: Mapping[str, Sequence[Sequence]]) -> bytes:
    """Build XLSX bytes from rows of text, numbers and dates."""

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        if isinstance(value, date):
            return (
                f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
            )
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_num: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{chr(ord('A') + col)}{row_num}", value)
            for col, value in enumerate(values)
        )
        return f'<row r="{row_num}">{"".join(cells)}</row>'

    return workbook_from_xml(
        {
            name: "".join(
                render_row(row_num, values) for row_num, values in enumerate(rows, 1)
            )
            for name, rows in sheets.items()
        }
    )


def workbook_from_xml(
    sheets: Mapping[str, str], shared_strings: str = "", from_1904=False
) -> bytes:
    """Build XLSX bytes from each sheet's row XML. Worksheet files are numbered in reverse order.

    Style 1 is a built-in date format, 2 a custom date format and 3 a custom number format.
    """
    parts = {
        f"worksheets/sheet{len(sheets) - pos}.xml": name
        for pos, name in enumerate(sheets)
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="{part}"/>' for part, name in parts.items()
    )
    part_types = dict.fromkeys(parts, "worksheet") | {
        "styles.xml": "styles",
        "sst.xml": "sharedStrings",
    }
    rels_xml = "".join(
        f'<Relationship Id="{part}" Type="urn:test/{part_type}" Target="{part}"/>'
        for part, part_type in part_types.items()
    )
    styles_xml = "".join(
        f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 164, 165)
    )
    files = {
        "workbook.xml": (
            '<workbook xmlns="urn:test" xmlns:r="urn:links">'
            f'<workbookPr date1904="{int(from_1904)}"/><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "_rels/workbook.xml.rels": f'<Relationships xmlns="urn:links">{rels_xml}</Relationships>',
        "sst.xml": f'<sst xmlns="urn:test">{shared_strings}</sst>',
        "styles.xml": (
            '<styleSheet xmlns="urn:test"><numFmts><numFmt numFmtId="164" formatCode="mmm-yy"/>'
            '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>'
            f"<cellXfs>{styles_xml}</cellXfs></styleSheet>"
        ),
    }
    for part, name in parts.items():
        sheet_data_xml = f"<sheetData>{sheets[name]}</sheetData>"
        files[part] = f'<worksheet xmlns="urn:test">{sheet_data_xml}</worksheet>'

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for part, text in files.items():
            archive.writestr(f"xl/{part}", text)
    return buffer.getvalue()
