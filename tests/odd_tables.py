"""Generate small synthetic test tables with far more data quality issues than real data.

Keys and timestamps have low cardinality so that ties, duplicates and conflicts are common.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from random import Random

from regionmart.ingest.grid import ROWS_PER_CHUNK
from regionmart.vocabulary import CONSENTS, RATES, RENTS, SERIES_LABELS, TERMS
from tests import builders

INVALID_NUMBERS = (
    "1,204.5",
    "1187d",
    "NaN",
    "inf",
    "1e400",
    "",
    "..",
    "0x10",
    "１２",
    None,
)
EDGE_CASE_NUMBERS = (
    "0",
    "-3",
    " 1012.5\t",
    "1e3",
    "+990.",
    ".5",
    "2.5",
    "12000",
    *INVALID_NUMBERS,
)
EDGE_CASE_DATES = (
    "2024-02-30",
    "45322",
    "2024",
    "2024-1-5",
    "31/01/2024",
    "2024-01-31x",
    "",
    None,
)
REGIONS = ("North", "South", "Ōtā Bay", "Straße")
MALFORMED_REGIONS = (
    " north ",
    "NORTH\t",
    "\u00a0South",
    "Sorth",
    "Nort",
    "Ōtā Bays",
    "",
    "  ",
    None,
)
RATE_FILE_NAMES = (
    "hb21-monthly.xlsx",
    "hb21-monthly.xlsx",
    "hb20 (1).xlsx",
    "hb30 and hb20.xlsx",
    "HB30-monthly.xlsx",
)


class EdgeCaseTableGenerator:
    def __init__(self, seed: int = 1):
        self.random = Random(seed)

    def all(self) -> dict[str, list]:
        files = list(self._files())
        return {
            "workbook_files": files,
            "sheet_rows": [row for file in files for row in self._sheets(file)],
            "raw_building_consents": self._with_copies(self._consents()),
            "raw_mortgage_rates": self._with_copies(self._rates()),
            "raw_rental_index": self._with_copies(self._rents()),
            "rental_updates": self._with_copies(self._updates()),
            "listing_snapshots": self._with_copies(self._sightings()),
            "listing_responses": self._with_copies(self._responses()),
        }

    def _mostly(
        self, default: object, edge_cases: Sequence, edge_case_rate: float = 0.15
    ):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def _number(
        self, low: float, high: float, edge_case_rate: float = 0.15
    ) -> str | None:
        return self._mostly(
            f"{self.random.uniform(low, high):.1f}", EDGE_CASE_NUMBERS, edge_case_rate
        )

    def _date(self, months_from_2022: int, edge_case_rate: float = 0.1) -> str | None:
        year, month = divmod(2022 * 12 + months_from_2022, 12)
        iso_date = f"{year}-{month + 1:02}-{self.random.choice((1, 28)):02}"
        formatted = self._mostly(
            iso_date, (f" {iso_date}\n", f"{iso_date} 00:00:00", f"{iso_date}T12")
        )
        return self._mostly(formatted, EDGE_CASE_DATES, edge_case_rate)

    def _region(self) -> str | None:
        return self._mostly(self.random.choice(REGIONS), MALFORMED_REGIONS, 0.25)

    def _with_copies(self, rows: Iterator) -> list:
        rows = list(rows)
        rows += self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def _files(self) -> Iterator[dict]:
        release_dates = (
            "2025-03-01",
            "2025-04-01",
            "2025-09-01",
            "2025-09-20",
            "2025-12-01",
            None,
        )
        landing_times = (
            "2025-06-15 23:00",
            "2025-10-31 08:00",
            "2025-10-31 09:00",
            "2026-01-20",
        )
        sources = (
            CONSENTS,
            CONSENTS,
            RENTS,
            RENTS,
            RENTS,
            RATES,
            RATES,
            RATES,
            "other",
        )
        for file_id in range(70):
            yield builders.make_landed_file(
                file_id,
                *map(self.random.choice, (sources, release_dates, landing_times)),
                folder_id=min(self.random.randrange(9), self.random.randrange(9)),
                name=self.random.choice(RATE_FILE_NAMES),
            )

    def _sheets(self, file: dict) -> Iterator[tuple]:
        sheets = {
            CONSENTS: self._consent_sheets,
            RENTS: self._rent_sheets,
        }.get(
            self._mostly(file["source"], (CONSENTS, RENTS), 0.05), self._rate_sheets
        )()
        if self.random.random() < 0.05:
            return
        for pos, (name, row_idx, rows) in enumerate(sheets):
            name = self._mostly(name, (name.lower(), f"{name} "), 0.1)
            left_padding = [None] * self._mostly(0, (1, 3), 0.3)
            for cells in rows:
                cells = self._mostly(cells, (cells[:-2], [None] * 4, []), 0.05)
                yield file["file_id"], name, pos, row_idx, left_padding + cells
                row_idx += self._mostly(1, (2, ROWS_PER_CHUNK), 0.1)

    def _consent_sheets(self) -> list[tuple]:
        def make_row(period: str | None, month: str | None = None) -> list:
            return [period, month, *(self._number(9_000, 30_000) for _ in range(8))]

        variants = (" ALL\u00a0 dwellings\n", "Houses", "Flats", "", None)
        header = [
            self._mostly(title, variants, 0.1)
            for title in [*builders.CONSENT_HEADER, None]
        ]
        years = [
            make_row(year)
            for year in ("2000", "2021", "2022.0", "2023", "2024 R", "2024")
        ]
        months = [
            make_row(None, "Oct"),
            make_row("2023", " NOV "),
            make_row(None, "Sept"),
            make_row("2024", "January"),
        ]
        body = [
            ["Year ended"],
            *years,
            [" Month"],
            *months,
            make_row(None, "Ja"),
            ["Change"],
            *months,
        ]
        return [("Table 1", 6, [header, *body, ["(1) Month figures are provisional"]])]

    def _rent_sheets(self) -> list[tuple]:
        change_header = self._mostly(" Annual Change\u2003", ("annual change", None))
        periods = [self._date(self.random.randrange(22, 27)) for _ in range(5)]
        rows = [
            [
                region,
                self._number(0, 8),
                *(self._number(1000, 1000.3) for _ in range(6)),
            ]
            for region in ("NaN", "NaNa", "Nan", *(self._region() for _ in range(5)))
        ]
        return [
            (
                "HUD RPI",
                9,
                [
                    [self._mostly(None, periods), change_header, *periods, "Count"],
                    *rows,
                ],
            )
        ]

    def _rate_sheets(self) -> list[tuple]:
        codes = [self._mostly(code, (" B", "A", None)) for code in "ABCD"]
        header = [self._mostly("Date", (" DATE\u00a0", "Dates", None), 0.4), *codes]
        rows = [
            [
                self._date(self.random.randrange(22, 27)),
                *(self._number(4, 8) for _ in range(5)),
            ]
            for _ in range(7)
        ]
        labels = [["1 year", "A "], ["5 years", "B"], [" Floating", "C"], [None, "D"]]
        labels.append(self._mostly(["Other", None], (["2 years", "B"],), 0.3))
        return [
            (
                "Data",
                self.random.choice((0, 3, 3, 5)),
                [["Last updated"], header, *rows],
            ),
            ("Series Definitions", 0, [["Series", "Series Id", "Series"], *labels]),
        ]

    def _consents(self) -> Iterator[tuple]:
        for period in (
            "2000",
            "2000.5",
            "2022.0",
            "2023",
            "2024",
            "2024",
            "2100",
            "Month",
            None,
        ):
            yield period, *(self._number(9_000, 30_000) for _ in range(7))

    def _rates(self) -> Iterator[tuple]:
        for _ in range(110):
            yield (
                self._date(self.random.randrange(3, 36)),
                self._mostly("1 year", (*TERMS, " 1 year", "1 YEAR", None), 0.25),
                self._number(2, 8),
                self._mostly(
                    next(iter(SERIES_LABELS)), (*SERIES_LABELS, "other", None), 0.25
                ),
            )

    def _rents(self) -> Iterator[tuple]:
        for month in range(36):
            index_level = 1000 + 4 * month
            for region in REGIONS[:2]:
                yield region, "5.5", self._date(month, 0), self._number(
                    index_level, index_level + 40, 0
                )
            for _ in range(6):
                region = self._region()
                annual_change = self._number(0, 8)
                yield region, annual_change, self._date(month), self._number(
                    990, index_level
                )

    def _updates(self) -> Iterator[tuple]:
        for update_id in range(200):
            yield builders.update(
                update_id,
                f"2025-10-0{self.random.randint(1, 4)} 0{self.random.randint(1, 2)}:00",
                f"2025-0{self.random.randint(7, 9)}-01",
                self._region(),
                self._date(self.random.randrange(34, 38)),
                self._number(1100, 1100.2),
                self._number(0, 8),
            )

    def _sightings(self) -> Iterator[dict]:
        for sighting_id in self.random.sample(range(10_000), 500):
            listing_id = self._mostly(self.random.randrange(60), (0,), 0.2)
            day_offset = 3 * listing_id + 5 * self.random.randrange(25)
            seen_at = datetime(2023, 9, 4) + timedelta(day_offset)
            yield builders.make_sighting(
                sighting_id,
                listing_id,
                str(seen_at + timedelta(seconds=self._mostly(0, (-1, 1)))),
                self._mostly(
                    self.random.randrange(40, 50) * 10_000, (0, -1, 10**12, None), 0.3
                ),
                received_at=seen_at + timedelta(self._mostly(0, (3, 7, 8, 45), 0.4)),
                region=self._mostly(
                    REGIONS[listing_id % 4], (*REGIONS, *MALFORMED_REGIONS), 0.25
                ),
                property_type=self.random.choice(("house", "unit", "unknown", None)),
                bedrooms=self._mostly(3, (-1, 20, 99, None)),
                floor_area_sqm=self._mostly(120, (0, -5, None)),
                price_method=self._mostly("asking", ("Asking", "auction", None)),
                listed_on=self._mostly(
                    seen_at.date() - timedelta(sighting_id % 9 - 1), (None,)
                ),
                relisted_from=self._mostly(None, range(70), 0.05),
            )

    def _responses(self) -> Iterator[tuple]:
        def make_listing() -> object:
            amount = self._mostly(450_000, ("on request", 1.5, 2**63))
            price = {"method": "asking", "amount": amount}
            listing = {
                "listing_id": self._mostly(
                    self.random.randrange(50, 65), ("7", 7.5, None)
                ),
                "region": self._mostly(self._region(), (5, ["North"])),
                "bedrooms": self._mostly(3, ("3+", "3", 2**31, True, {"min": 3})),
                "price": self._mostly(price, (9, [price], None)),
                "listed_on": self._mostly(self._date(25), (20240101,)),
                "headline": 'A "quiet"\nstreet \\ 🏠',
                "agent": {"listing_id": 1},
            }
            return self._mostly(listing, (None, 5, "text", [], {}), 0.05)

        truncated_json = '{"listings": [{"listing_id": 1}'
        malformed_bodies = (
            truncated_json,
            '{"listings": {}}',
            "[]",
            "<html>",
            "",
            None,
        )
        for response_id in range(30):
            page = {
                "page": self._mostly(
                    self.random.randint(1, 12), (0, "2", {"of": 9}, None)
                ),
                "total": self._mostly(40, (41, "many", [40])),
                "listings": [make_listing() for _ in range(self.random.randrange(9))],
            }
            yield builders.make_response(
                response_id,
                self._mostly(json.dumps(page), malformed_bodies, 0.2),
                str(datetime(2024, 4, 1) + timedelta(self.random.randrange(15))),
                self._mostly(200, (404, None)),
            )
