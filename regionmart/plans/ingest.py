"""Ingest stage: select each folder's workbooks, copy them to the lake, and clean the extracts.

A run is recorded in three tables, all partitioned by source and run date, so that a rerun
overwrites only that date's partitions:

- `audit.file_choices` has a row for every expected file, found or not.
- `lake.extracts` holds the sheet rows of the files that were found.
- `audit.rate_layouts` records each rate workbook's detected layout and undefined codes.

A state marker under `audit/ingest_state` records whether all three writes completed.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, when

from regionmart.ingest import rates
from regionmart.ingest.registry import SOURCES, Source
from regionmart.ingest.releases import DEFAULT_RUN_DATE
from regionmart.jobs import job
from regionmart.operators.columns import union_by_name
from regionmart.sources.tables import SCHEMAS, read_table
from regionmart.storage.files import join_path, read_text, write_text
from regionmart.storage.table import Partition, Table
from regionmart.storage.warehouse import Layer, Warehouse
from regionmart.vocabulary import CONSENTS, RATES, RENTS

logger = logging.getLogger(__name__)

SELECTED_FILE_COLUMNS = "folder_id bigint, series string, file_id bigint"
STARTED, LANDED = "started", "landed"


class IngestRun:
    """An ingest run for a set of sources and one run date, recorded in a warehouse."""

    def __init__(
        self,
        warehouse: Warehouse,
        run_date: date = DEFAULT_RUN_DATE,
        sources: Iterable[str] = tuple(SOURCES),
    ):
        self.warehouse = warehouse
        self.run_date = run_date
        self.sources = [SOURCES[name] for name in sources]
        self._choices = self._table(
            Layer.AUDIT, "file_choices", f"{SELECTED_FILE_COLUMNS}, status string"
        )
        self._extracts = self._table(Layer.LAKE, "extracts", SCHEMAS["sheet_rows"])
        self._rate_layouts = self._table(
            Layer.AUDIT,
            "rate_layouts",
            f"{SELECTED_FILE_COLUMNS}, {rates.LAYOUT_COLUMNS}",
        )

    def land(self, data_dir: str) -> IngestRun:
        """Select each folder's files and copy them to the lake, in one pass over all sheets."""
        spark = self.warehouse.spark
        files = read_table(spark, data_dir, "workbook_files")
        choices = union_by_name(
            source.choose(files, self.run_date).withColumn("source", lit(source.name))
            for source in self.sources
        ).withColumn("status", when(isnull("file_id"), "skipped").otherwise("found"))
        self._note_state(STARTED)
        self._save(self._choices, choices, self.sources)

        # Deduplicate so that a file shared by two series is copied once.
        selected_files = self.all_choices().select("file_id", "source").distinct()
        extracts = read_table(spark, data_dir, "sheet_rows").join(
            selected_files, "file_id"
        )
        self._save(self._extracts, extracts, self.sources)

        if (source := SOURCES[RATES]) in self.sources:
            extract = self._load(self._extracts, source)
            layouts = rates.detect_labelled_layouts(
                extract, self.found(source), source.place
            )
            self._save(self._rate_layouts, layouts, [source])
        self._note_state(LANDED)
        if logger.isEnabledFor(logging.INFO):
            self._report()
        return self

    def has_landed(self, source: Source) -> bool:
        return read_text(self.warehouse.spark, self._state_path(source)) == LANDED

    def all_choices(self) -> DataFrame:
        """Return every file that the run expected, with `status` 'found' or 'skipped'."""
        return self._choices.read_partitions(self._partitions(self.sources))

    def choices(self, source: Source) -> DataFrame:
        return self._load(self._choices, source)

    def found(self, source: Source) -> DataFrame:
        return (
            self.choices(source)
            .where("status = 'found'")
            .select(*source.choice_columns)
        )

    def rate_layouts(self) -> DataFrame:
        """Return the sheet, header, terms and undefined `raw_codes` of each selected rate file."""
        return self._load(self._rate_layouts, SOURCES[RATES])

    def rows(self, source: Source) -> DataFrame:
        """Return the cleaned rows of a source's landed extracts."""
        if source.name == RATES:
            return rates.melt_rate_cells(self.dated_rate_rows(), source.choice_columns)
        return source.clean(self._load(self._extracts, source), self.found(source))

    def dated_rate_rows(self) -> DataFrame:
        return rates.extract_dated_rows(
            self._load(self._extracts, SOURCES[RATES]), self.rate_layouts()
        )

    def _note_state(self, state: str) -> None:
        for source in self.sources:
            write_text(self.warehouse.spark, self._state_path(source), state)

    def _state_path(self, source: Source) -> str:
        state_dir = self.warehouse.path(Layer.AUDIT, "ingest_state")
        return join_path(state_dir, f"{source.name}_{self.run_date}")

    def _report(self) -> None:
        counts = self.all_choices().groupBy("source", "status").count()
        for source, status, count in sorted(counts.collect()):
            logger.info("%s: %d %s", source, count, status)
        if (
            raw_code_file_count := self.rate_layouts()
            .where("size(raw_codes) > 0")
            .count()
        ):
            logger.warning(
                "%d rate files keep raw codes for lack of definitions",
                raw_code_file_count,
            )

    def _partitions(self, sources: list[Source]) -> list[Partition]:
        return [(source.name, self.run_date) for source in sources]

    def _table(self, layer: Layer, name: str, columns: str) -> Table:
        schema = f"{columns}, source string, run_date date"
        return self.warehouse.table(
            layer, name, schema, ["source", "run_date"], clustered=False
        )

    def _save(self, table: Table, df: DataFrame, sources: list[Source]) -> None:
        partitions = self._partitions(sources)
        if len(partitions) == 1:
            table.replace_partition(partitions[0], df)
        else:
            table.empty_partitions(partitions)
            table.replace_partitions(df.withColumn("run_date", lit(self.run_date)))

    def _load(self, table: Table, source: Source) -> DataFrame:
        return table.read_partitions(self._partitions([source])).drop(
            *table.partition_by
        )


@job
def ingest_building_consents(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Land each folder's latest consents release and return it in the raw table's schema.

    The release must be dated two to nine months before the run date. If its sheet is missing, there
    is no fallback to an older release.
    """
    run = IngestRun(Warehouse(spark, location), run_date, [CONSENTS]).land(data_dir)
    return run.rows(SOURCES[CONSENTS])


@job
def ingest_rental_index(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Land each folder's latest rent release and return its raw rows in long format.

    The release must be dated two to nine months before the run date. Each row is one numeric cell,
    with its position on the sheet.
    """
    run = IngestRun(Warehouse(spark, location), run_date, [RENTS]).land(data_dir)
    return run.rows(SOURCES[RENTS])


@job
def ingest_mortgage_rates(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Land each folder's three rate workbooks and return them unpivoted, each series in date order.

    Each row is one non-empty cell of a dated row. A missing file doesn't affect the other series.
    """
    run = IngestRun(Warehouse(spark, location), run_date, [RATES]).land(data_dir)
    # Sort before unpivoting: there are far fewer wide rows, and unpivoting preserves their order.
    sorted_rows = run.dated_rate_rows().orderBy(
        "folder_id", "series", "date", "row_idx"
    )
    return rates.melt_rate_cells(sorted_rows, SOURCES[RATES].choice_columns)
