"""Parse the cells of an XLSX workbook, which Spark has no reader for. Runs on executors.

Elements are matched by local name, because the namespaces differ between variants of the format.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from typing import IO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

TEXT, NUMBER, DATE = "text", "number", "date"

# The built-in date format IDs, the epochs of Excel's two date systems, and the maximum number
# of columns in a sheet.
DATE_FORMATS = range(14, 23)
EPOCH_1900 = date(1899, 12, 30)
EPOCH_1904 = date(1904, 1, 1)
MAX_COLUMNS = 16_384

# Quoted text, bracketed colours or locales, and escaped characters in a number format.
_FORMAT_LITERALS = r'"[^"]*"|\[[^]]*\]|\\.'

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_rows(content: bytes | None, custom_dates: bool = False) -> Iterator[dict]:
    """Yield a record of each sheet row's non-empty cells, and a `problem` record if parsing fails.

    With `custom_dates`, custom number formats containing a day or year also count as date formats.
    """
    if not (content or b"").startswith(b"PK"):
        yield {"problem": "not_a_workbook" if content else "no_content"}
        return
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            yield from _Workbook(archive, custom_dates).rows()
    except _CORRUPT_FILE_ERRORS:
        yield {"problem": "damaged_workbook"}


class _Workbook:
    def __init__(self, archive: zipfile.ZipFile, custom_dates: bool):
        self.archive = archive
        self.book = self._part("workbook.xml")
        self.links = [rel.attrib for rel in self._part("_rels/workbook.xml.rels")]
        self.strings = [
            _extract_text(item) for item in self._linked("sharedStrings", "{*}si")
        ]
        date_formats = {
            *DATE_FORMATS,
            *(self._custom_date_formats() if custom_dates else ()),
        }
        self.date_styles = {
            str(style_idx)
            for style_idx, style in enumerate(
                self._linked("styles", "{*}cellXfs/{*}xf")
            )
            if int(style.get("numFmtId", 0)) in date_formats
        }
        date1904_flags = {
            props.get("date1904") for props in self.book.iterfind("{*}workbookPr")
        }
        self.epoch = EPOCH_1904 if date1904_flags & {"1", "true"} else EPOCH_1900

    def rows(self) -> Iterator[dict]:
        targets = {rel["Id"]: rel["Target"] for rel in self.links}
        for sheet_pos, sheet in enumerate(self.book.iterfind("{*}sheets/{*}sheet")):
            attributes = {
                _strip_namespace(name): value for name, value in sheet.items()
            }
            row_number = 0
            for row in self._sheet_rows(targets[attributes["id"]]):
                row_number = int(
                    row.get("r") or _row_of_first_cell(row) or row_number + 1
                )
                if values := self._values(row):
                    columns, kinds, texts = zip(*sorted(values.values()))
                    yield {
                        "sheet": attributes["name"],
                        "sheet_pos": sheet_pos,
                        "row_idx": _check_bounds(row_number - 1, 2**31),
                        "columns": columns,
                        "kinds": kinds,
                        "texts": texts,
                    }

    def _values(self, row: Element) -> dict[int, tuple[int, str, str]]:
        values, col_idx = {}, -1
        for cell in row:
            cell_ref = cell.get("r")
            col_idx = _parse_column_index(cell_ref) if cell_ref else col_idx + 1
            kind, text = self._value(cell)
            if text:
                values[col_idx] = (col_idx, kind, text)
        return values

    def _value(self, cell: Element) -> tuple[str | None, str | None]:
        """Return the cell's kind and text; both are None for booleans, errors and invalid dates."""
        namespace = cell.tag.removesuffix("c")
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(namespace + "v")
        if cell_type == "inlineStr":
            return TEXT, "".join(map(_extract_text, cell.findall(namespace + "is")))
        if not raw_value or cell_type in ("b", "e"):
            return None, None
        if cell_type == "s":
            return TEXT, self.strings[int(raw_value)]
        if cell_type != "n":
            return (DATE if cell_type == "d" else TEXT), raw_value
        if cell.get("s", "0") not in self.date_styles:
            return NUMBER, raw_value
        try:
            return (
                DATE,
                (self.epoch + timedelta(days=math.floor(float(raw_value)))).isoformat(),
            )
        except (OverflowError, ValueError):
            return None, None

    def _custom_date_formats(self) -> Iterator[int]:
        for num_format in self._linked("styles", "{*}numFmts/{*}numFmt"):
            if re.search(
                "[dDyY]", re.sub(_FORMAT_LITERALS, "", num_format.attrib["formatCode"])
            ):
                yield int(num_format.attrib["numFmtId"])

    def _sheet_rows(self, target: str) -> Iterator[Element]:
        """Yield a sheet's rows incrementally, since its full XML tree can be very large."""
        with self._open(target) as stream:
            for _, element in ElementTree.iterparse(stream):
                if (
                    element.tag.endswith("row")
                    and _strip_namespace(element.tag) == "row"
                ):
                    yield element
                    element.clear()

    def _part(self, target: str) -> Element:
        with self._open(target) as stream:
            return ElementTree.parse(stream).getroot()

    def _open(self, target: str) -> IO[bytes]:
        return self.archive.open(
            posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
        )

    def _linked(self, rel_type: str, xpath: str) -> Iterator[Element]:
        for rel in self.links:
            if rel.get("Type", "").endswith(rel_type):
                yield from self._part(rel["Target"]).iterfind(xpath)


def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]


def _extract_text(item: Element) -> str:
    """Concatenate plain text and rich text runs, skipping any phonetic hints."""
    return "".join(
        (
            (child.text or "")
            if _strip_namespace(child.tag) == "t"
            else _extract_text(child)
        )
        for child in item
        if _strip_namespace(child.tag) in ("t", "r")
    )


def _row_of_first_cell(row: Element) -> str:
    return "".join(filter(str.isdigit, row[0].get("r", ""))) if len(row) else ""


def _parse_column_index(cell_ref: str) -> int:
    col_number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        col_number = col_number * 26 + ord(letter) - ord("A") + 1
    return _check_bounds(col_number - 1, MAX_COLUMNS)


def _check_bounds(place: int, size: int) -> int:
    if not 0 <= place < size:
        raise ValueError(f"{place} is outside the sheet")
    return place
