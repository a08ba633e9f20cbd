"""Registry of workbook sources. The ingest, upload and load jobs pick up any source added here."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from regionmart.ingest import consents, rates, rents
from regionmart.ingest.grid import TableLocation, filter_by_files
from regionmart.ingest.releases import (
    DEFAULT_RUN_DATE,
    choose_rate_files,
    choose_releases,
)
from regionmart.operators.columns import to_nullable_schema
from regionmart.sources.tables import SCHEMAS, read_table
from regionmart.vocabulary import CONSENTS, RATES, RENTS

Cleaner = Callable[[DataFrame, DataFrame, TableLocation], DataFrame]


@dataclass(frozen=True)
class Source:
    """A workbook source, defined by its table location, cleaner and raw table schema.

    A run reads one dated release or, if `by_series` is set, one named file per series.
    """

    name: str
    place: TableLocation
    cleaner: Cleaner
    raw_columns: str
    by_series: bool = False

    @property
    def target(self) -> str:
        """The name of the raw warehouse table that this source is loaded into."""
        return self.name.upper()

    @property
    def target_schema(self) -> StructType:
        fields = to_nullable_schema(f"folder_id bigint, {self.raw_columns}")
        return StructType(
            [StructField(field.name.upper(), field.dataType) for field in fields]
        )

    @property
    def choice_columns(self) -> list[str]:
        return (
            ["folder_id", "series", "file_id"]
            if self.by_series
            else ["folder_id", "file_id"]
        )

    def choose(self, files: DataFrame, run_date: date) -> DataFrame:
        """Select the input files for each folder's run; `file_id` is null if one is unavailable."""
        if self.by_series:
            return choose_rate_files(files).select(*self.choice_columns)
        return choose_releases(files, run_date, [self.name]).select(
            *self.choice_columns
        )

    def clean(self, sheet_rows: DataFrame, files: DataFrame) -> DataFrame:
        return self.cleaner(sheet_rows, files, self.place)

    def read(
        self, spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
    ) -> DataFrame:
        """Return the cleaned rows that a run would ingest for each folder, without writing them."""
        selected_files = self.choose(
            read_table(spark, data_dir, "workbook_files"), run_date
        )
        return self.clean(
            filter_by_files(read_table(spark, data_dir, "sheet_rows"), selected_files),
            selected_files,
        )


SOURCES = {
    source.name: source
    for source in (
        Source(
            CONSENTS,
            consents.TABLE_LOCATION,
            consents.clean_consents,
            SCHEMAS["raw_building_consents"],
        ),
        Source(RENTS, rents.PLACE, rents.melt_rents, SCHEMAS["raw_rental_index"]),
        Source(
            RATES,
            rates.PLACE,
            rates.melt_rates,
            SCHEMAS["raw_mortgage_rates"],
            by_series=True,
        ),
    )
}
