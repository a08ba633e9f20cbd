"""Load stage: fully refresh the three raw tables from an ingest run."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, bool_or, count, inline, lit, struct

from regionmart.errors import MissingRelationError
from regionmart.ingest.registry import SOURCES, Source
from regionmart.ingest.releases import DEFAULT_RUN_DATE
from regionmart.jobs import job
from regionmart.operators.columns import single_row, union_by_name
from regionmart.operators.joins import lookup_join
from regionmart.plans.ingest import IngestRun
from regionmart.storage.parallel import run_together
from regionmart.storage.table import Table
from regionmart.storage.warehouse import Layer, Warehouse
from regionmart.vocabulary import RENTS

LOAD_OUTCOMES = "table_loads"
LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"

_OUTCOME_COLUMNS = (
    "run_no int, table_name string, status string, folders_attempted bigint, "
    "folders_skipped bigint, rows_loaded bigint, error string, tables_attempted int, "
    "tables_loaded int, run_date date"
)


class LoadOutcome(NamedTuple):
    """The result of loading one raw table in one run."""

    table_name: str
    status: str
    folders_attempted: int
    folders_skipped: int
    rows_loaded: int = 0
    error: Exception | None = None


def _get_target_table(warehouse: Warehouse, source: Source) -> Table:
    return warehouse.table(
        Layer.RAW, source.target, source.target_schema, published=False
    )


def _get_audit_table(warehouse: Warehouse) -> Table:
    return warehouse.table(Layer.AUDIT, LOAD_OUTCOMES, _OUTCOME_COLUMNS, ["run_no"])


def create_raw_tables(
    warehouse: Warehouse, sources: Iterable[str] = tuple(SOURCES)
) -> None:
    """Create and register the sources' raw tables if missing. Existing data is preserved."""
    for source in (SOURCES[name] for name in sources):
        if not warehouse.has(Layer.RAW, source.target):
            table = _get_target_table(warehouse, source)
            table.create()
            warehouse.attach(Layer.RAW, source.target, table.path, table.schema)


def load_raw_table(
    warehouse: Warehouse, source: Source, df: DataFrame, folders: DataFrame
) -> None:
    """Overwrite the rows for `folders` in the source's raw table with `df`, keeping other folders.

    Columns are matched by name, and missing ones are null. The table must already be registered.
    """
    if not warehouse.has(Layer.RAW, source.target):
        raise MissingRelationError(
            f"Raw table {source.target} must be created before a load."
        )
    table = _get_target_table(warehouse, source)
    table.recover()
    existing = table.read()
    other_folders = existing.select("folder_id").distinct().exceptAll(folders)
    if not existing.inputFiles() or other_folders.isEmpty():
        table.replace(df)
    else:
        table.replace_keeping(
            lookup_join(existing, other_folders, ["folder_id"], "left_semi"), df
        )
    warehouse.spark.catalog.refreshTable(warehouse.relation(Layer.RAW, source.target))


def load_run(run: IngestRun) -> None:
    """Call `attempt_loads` and raise the first failure once all outcomes have been recorded."""
    for outcome in attempt_loads(run):
        if outcome.status == FAILED:
            raise outcome.error


def attempt_loads(run: IngestRun) -> list[LoadOutcome]:
    """Load each source of a run into its raw table, for the folders in which a file was found.

    One table's failure neither stops nor rolls back the other loads. The outcomes are appended to
    the audit table under the next run number.
    """
    # After an incomplete ingest, folders whose sheets weren't copied yet would lose their rows.
    if not all(map(run.has_landed, run.sources)):
        raise MissingRelationError(
            f"The ingest of {run.run_date} must finish before its load."
        )
    tasks = (partial(_attempt_load, run, source) for source in run.sources)
    outcomes = run_together(run.warehouse.spark, *tasks)
    _record_outcomes(run, outcomes)
    return outcomes


def _attempt_load(run: IngestRun, source: Source) -> LoadOutcome:
    file_counts = (
        run.choices(source).groupBy("folder_id").agg(count("file_id").alias("files"))
    )
    attempted, skipped = file_counts.selectExpr(
        "count_if(files > 0)", "count_if(files = 0)"
    ).first()
    if not attempted:
        return LoadOutcome(source.target, SKIPPED, attempted, skipped)
    try:
        folders_to_load = run.found(source).select("folder_id")
        load_raw_table(run.warehouse, source, run.rows(source), folders_to_load)
        row_count = run.warehouse.read(Layer.RAW, source.target).count()
    except Exception as error:
        return LoadOutcome(source.target, FAILED, attempted, skipped, error=error)
    return LoadOutcome(source.target, LOADED, attempted, skipped, row_count)


def _record_outcomes(run: IngestRun, outcomes: list[LoadOutcome]) -> None:
    run_summary = {
        "tables_attempted": sum(outcome.status != SKIPPED for outcome in outcomes),
        "tables_loaded": sum(outcome.status == LOADED for outcome in outcomes),
        "run_date": run.run_date,
    }

    def to_struct(outcome: LoadOutcome) -> Column:
        error_message = (
            outcome.error and f"{type(outcome.error).__name__}: {outcome.error}"
        )
        values = outcome._asdict() | run_summary | {"error": error_message}
        return struct(*(lit(value).alias(name) for name, value in values.items()))

    audit_table = _get_audit_table(run.warehouse)
    run_no = 1 + max((int(number) for (number,) in audit_table.partitions()), default=0)
    rows = single_row(run.warehouse.spark).select(
        inline(array(*map(to_struct, outcomes)))
    )
    audit_table.replace_partition((run_no,), rows)


def summarise_loads(run: IngestRun) -> DataFrame:
    """Return the load status and current row count per folder and raw table."""

    def get_summary_inputs(source: Source) -> DataFrame:
        expected_files = run.choices(source).selectExpr(
            "folder_id", "status = 'found' AS is_found"
        )
        raw_rows = run.warehouse.read(Layer.RAW, source.target).selectExpr(
            "folder_id", "1 AS row"
        )
        return union_by_name([expected_files, raw_rows]).withColumn(
            "table_name", lit(source.target)
        )

    table_stats = (
        union_by_name(map(get_summary_inputs, run.sources))
        .groupBy("folder_id", "table_name")
        .agg(bool_or("is_found").alias("is_loaded"), count("row").alias("row_count"))
        .where("is_loaded IS NOT NULL")
    )
    return table_stats.selectExpr(
        "folder_id",
        "table_name",
        "if(is_loaded, 'loaded', 'skipped') AS status",
        "row_count",
        "int(count_if(is_loaded) OVER (PARTITION BY folder_id)) AS tables_loaded",
    )


@job
def raw_full_refresh(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    repeat: bool = True,
) -> DataFrame:
    """Ingest all sources, refresh the raw tables and return a load summary.

    With `repeat`, the load runs twice so that the counts show it overwrites rather than appends.
    """
    warehouse = Warehouse(spark, location)
    create_raw_tables(warehouse)
    run = IngestRun(warehouse, run_date).land(data_dir)
    load_run(run)
    if repeat:
        load_run(run)
    return summarise_loads(run)


@job
def load_audit(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    drill: bool = True,
) -> DataFrame:
    """Ingest and load all sources, and return the warehouse's full load audit log.

    A table is 'loaded', 'failed' with a reason, or 'skipped' if no folder has a file for it. With
    `drill`, an extra load runs before the rent table is created, to show how a failure is recorded.
    """
    warehouse = Warehouse(spark, location)
    run = IngestRun(warehouse, run_date).land(data_dir)
    if drill:
        create_raw_tables(warehouse, [name for name in SOURCES if name != RENTS])
        attempt_loads(run)
    create_raw_tables(warehouse)
    attempt_loads(run)
    return _get_audit_table(warehouse).read().drop("run_date")
