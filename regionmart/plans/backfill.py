"""Point-in-time backfill of monthly rent ingests, using only the files landed by each run date."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, when

from regionmart.functions.periods import day_of, month_start, calendar_months_between
from regionmart.ingest.grid import filter_by_files
from regionmart.ingest.releases import DEFAULT_RUN_DATE, ReleaseWindow
from regionmart.ingest.rents import MELTED_COLUMNS, melt_rents
from regionmart.jobs import job
from regionmart.operators.columns import explode_literals, union_by_name
from regionmart.operators.latest import latest
from regionmart.sources.tables import read_table
from regionmart.storage.warehouse import Layer, Warehouse
from regionmart.vocabulary import RENTS

DEFAULT_FIRST_RUN = date(2025, 6, 15)
RUN_KEY = ("folder_id", "run_date")


def monthly_dates(start: date, end: date) -> list[date]:
    """Return monthly dates from `start` through `end`, clamping the day in shorter months."""

    def get_date_in_month(month_index: int) -> date:
        year = month_index // 12
        month = month_index % 12 + 1
        return date(year, month, min(start.day, monthrange(year, month)[1]))

    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [day for day in map(get_date_in_month, months) if day <= end]


def get_releases_as_of(
    files: DataFrame, run_dates: Sequence[date], window: ReleaseWindow = ReleaseWindow()
) -> DataFrame:
    """Return the latest eligible rent file for each folder as of each run date."""
    candidates = (
        files.where(col("source") == RENTS)
        .withColumn("run_date", explode_literals(run_dates))
        .where(day_of("landed_at") <= col("run_date"))
        .where(window.admits("release_month", "run_date"))
        .select(
            *RUN_KEY,
            month_start("release_month").alias("month"),
            "landed_at",
            "file_id",
        )
    )
    releases = latest(candidates, RUN_KEY, ["month", "landed_at", "file_id"])
    return releases.select(*RUN_KEY, "file_id")


class RentBackfill:
    """Rent rows partitioned by run date, and a ledger that records only fully written runs."""

    def __init__(self, warehouse: Warehouse):
        run_ddl = "folder_id bigint, run_date date, file_id bigint"
        make_table = partial(
            warehouse.table, partition_by=["run_date"], clustered=False
        )
        self.rows = make_table(
            Layer.RAW, "rental_index_by_run", f"{run_ddl}, {MELTED_COLUMNS}"
        )
        self.ledger = make_table(
            Layer.AUDIT, "rental_runs", f"{run_ddl}, row_count bigint, last_period date"
        )

    def missing(self, run_dates: Sequence[date]) -> list[date]:
        completed_dates = {
            run_date for (run_date,) in self.ledger.partitions_of(self.ledger.read())
        }
        return [run_date for run_date in run_dates if run_date not in completed_dates]

    def replay(
        self, files: DataFrame, sheet_rows: DataFrame, run_dates: Sequence[date]
    ) -> None:
        """Overwrite only the partitions for `run_dates`, in one pass over the sheets."""
        if not run_dates:
            return
        partitions = [(run_date,) for run_date in run_dates]
        self.ledger.empty_partitions(partitions)
        self.rows.empty_partitions(partitions)
        releases = get_releases_as_of(files, run_dates)
        self.rows.replace_partitions(
            melt_rents(filter_by_files(sheet_rows, releases), releases)
        )
        self.ledger.replace_partitions(
            union_by_name([releases, self.rows.read_partitions(partitions)])
            .groupBy(*releases.columns)
            .agg(
                count("period").alias("row_count"), F.max("period").alias("last_period")
            )
        )

    def runs(self) -> DataFrame:
        """Return the ledger with `is_new`, false if the previous month's run used the same file."""
        window = Window.partitionBy("folder_id").orderBy("run_date")
        is_consecutive = (
            calendar_months_between(lag("run_date").over(window), "run_date") == 1
        )
        prev_file_id = when(is_consecutive, lag("file_id").over(window))
        return self.ledger.read().withColumn(
            "is_new", ~prev_file_id.eqNullSafe(col("file_id"))
        )


@job
def release_backfill(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    first_run: date = DEFAULT_FIRST_RUN,
    last_run: date = DEFAULT_RUN_DATE,
    rerun: bool = False,
) -> DataFrame:
    """Backfill the missing monthly runs, or all of them with `rerun`, and list the runs in range.

    Each run uses only the rent files that had landed by its date, so later files never change it.
    """
    backfill = RentBackfill(Warehouse(spark, location))
    run_dates = monthly_dates(first_run, last_run)
    backfill.replay(
        read_table(spark, data_dir, "workbook_files"),
        read_table(spark, data_dir, "sheet_rows"),
        run_dates if rerun else backfill.missing(run_dates),
    )
    return backfill.runs().where(col("run_date").isin(run_dates))
