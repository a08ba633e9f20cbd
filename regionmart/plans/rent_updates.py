"""Upsert rent releases into stored tables, keeping the latest regardless of arrival order."""

from __future__ import annotations

import math
from contextlib import nullcontext
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, struct, unix_date

from regionmart.functions.periods import date_id_of, day_of
from regionmart.jobs import job
from regionmart.models.affordability import MART_SCHEMA, affordability
from regionmart.models.rent_series import (
    INDEX,
    READING_KEY,
    UPDATE_COLUMNS,
    UPDATE_ORDER,
    rent_reject_reason,
    get_valid_readings,
)
from regionmart.models.staging import STAGING_MODELS
from regionmart.operators.columns import with_columns_no_pushdown
from regionmart.operators.latest import (
    latest,
    filter_newer_records,
    swap_groups,
    upsert,
)
from regionmart.operators.running import (
    ROWS_PER_TASK,
    split_into_blocks,
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from regionmart.sources.tables import SCHEMAS, filter_landed_since, read_table
from regionmart.storage.parallel import run_together
from regionmart.storage.scratch import cached, checkpoint_to_parquet
from regionmart.storage.warehouse import Layer, Warehouse


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each region and month."""
    return latest(get_valid_readings(updates, UPDATE_ORDER), READING_KEY, UPDATE_ORDER)


class RentSeries:
    """A table with one reading per region and month, partitioned by month.

    Each reading tracks its source update, which makes merges idempotent and independent of
    batch order.
    """

    # Readings from the raw table have no update metadata, so they are ordered by their values.
    ORDER = (*UPDATE_ORDER, "period", "rental_price_index", "annual_change_pct")

    def __init__(self, warehouse: Warehouse):
        self.readings = warehouse.table(
            Layer.MARTS,
            "rental_series",
            "region string, date_id int, period date, rental_price_index double, "
            f"annual_change_pct double, {UPDATE_COLUMNS}",
            ["date_id"],
        )
        self.quarantine = warehouse.table(
            Layer.AUDIT,
            "unusable_rental_updates",
            f"{SCHEMAS['rental_updates']}, reason string",
            ["release_month"],
        )

    def rebuild(self, raw_rents: DataFrame) -> None:
        """Rebuild the series from the raw rent table."""
        value_columns = self.ORDER[len(UPDATE_ORDER) :]
        self.readings.replace(
            latest(get_valid_readings(raw_rents), READING_KEY, value_columns)
        )

    def merge(self, updates: DataFrame, offered: DataFrame | None = None) -> None:
        """Upsert a batch of updates into the affected month partitions and quarantine invalid ones.

        Pass a precomputed `get_latest_updates(updates)` as `offered` to reuse it.
        """
        valid = (
            get_valid_readings(updates, UPDATE_ORDER) if offered is None else offered
        )
        invalid = with_columns_no_pushdown(updates, reason=rent_reject_reason()).where(
            "reason IS NOT NULL"
        )
        upsert_latest = partial(upsert, keys=READING_KEY, order=self.ORDER)
        upsert_by_id = partial(upsert, keys=["update_id"], order=[])
        run_together(
            updates.sparkSession,
            partial(self.readings.merge, valid, upsert_latest),
            partial(self.quarantine.merge, invalid, upsert_by_id),
        )


class RefreshableMart:
    """The affordability mart, partitioned by month so that updates rewrite only affected months."""

    def __init__(self, warehouse: Warehouse, rates: DataFrame, consents: DataFrame):
        self.rates, self.consents = rates, consents
        self.table = warehouse.table(
            Layer.MARTS,
            "mart_affordability_current",
            f"{MART_SCHEMA}, {UPDATE_COLUMNS}, date_id int",
            ["date_id"],
        )

    def rebuild(self, rents: DataFrame, built: DataFrame | None = None) -> None:
        """Rebuild the table from the staged rent rows, or from the precomputed mart `built`."""
        mart = (
            affordability(rents, self.rates, self.consents) if built is None else built
        )
        self.table.replace(mart.withColumn("date_id", date_id_of("period")))

    def refresh(self, updates: DataFrame, offered: DataFrame | None = None) -> None:
        """Replace the rows of each region and month with a newer update, leaving others unchanged.

        Pass a precomputed `get_latest_updates(updates)` as `offered` to reuse it.
        """
        self.table.recover()
        cache_context = (
            cached(get_latest_updates(updates))
            if offered is None
            else nullcontext(offered)
        )
        with cache_context as offered:
            existing = self.table.read_partitions(self.table.partitions_of(offered))
            applied = existing.where("update_id IS NOT NULL")
            newer_updates = checkpoint_to_parquet(
                filter_newer_records(offered, applied, READING_KEY, UPDATE_ORDER)
            )
        if months := self.table.partitions_of(newer_updates):
            passthrough_columns = (*UPDATE_ORDER, "date_id")
            rows = affordability(
                newer_updates, self.rates, self.consents, carry=passthrough_columns
            )
            self.table.merge(
                rows,
                partial(swap_groups, keys=newer_updates.select(*READING_KEY)),
                months,
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("release_month", "landed_at", "date_id")


def split_into_arrival_batches(
    df: DataFrame, batches: int, arrived: str = "landed_at"
) -> list[DataFrame]:
    """Split `df` by `arrived` date into consecutive batches with similar numbers of days."""
    arrival_day = unix_date(day_of(arrived))
    if batches == 1:
        return [] if df.where(arrival_day.isNotNull()).isEmpty() else [df]
    days = sorted(row[0] for row in df.select(arrival_day).distinct().collect())
    batch_size = max(math.ceil(len(days) / batches), 1)
    return [
        df.where(arrival_day.between(batch[0], batch[-1]))
        for batch in batched(days, batch_size)
    ]


def updated_series(
    warehouse: Warehouse,
    data_dir: str,
    since: date | None = None,
    rebuild: bool = False,
    batches: int = 1,
    offered: DataFrame | None = None,
) -> RentSeries:
    """Merge the updates in `data_dir` into the rent series, building it first if needed.

    Pass their `get_latest_updates` result as `offered` to avoid parsing the valid updates again.
    """
    series = RentSeries(warehouse)
    if rebuild or not series.readings.is_built():
        series.rebuild(read_table(warehouse.spark, data_dir, "raw_rental_index"))
        since = None
    updates = filter_landed_since(
        read_table(warehouse.spark, data_dir, "rental_updates"), since
    )
    for batch in split_into_arrival_batches(updates, batches):
        series.merge(batch, offered)
    return series


def refresh_mart(
    warehouse: Warehouse,
    data_dir: str,
    since: date | None = None,
    rebuild: bool = False,
    built: DataFrame | None = None,
    offered: DataFrame | None = None,
) -> RefreshableMart:
    """Apply the updates in `data_dir` to the current mart, building it first if needed.

    To avoid recomputation, pass the mart built from the directory's raw tables as `built`, and the
    `get_latest_updates` result for its updates as `offered`.
    """
    rents, rates, consents = (
        model.read(warehouse.spark, data_dir) for model in STAGING_MODELS
    )
    mart = RefreshableMart(warehouse, rates, consents)
    if rebuild or not mart.table.is_built():
        mart.rebuild(rents, built)
        since = None
    updates = filter_landed_since(
        read_table(warehouse.spark, data_dir, "rental_updates"), since
    )
    mart.refresh(updates, offered)
    return mart


def build_revision_history(
    updates: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Build the SCD Type 2 history of each reading: every value with its validity interval.

    If a skewed key has too many updates for one task, the histories are scanned in time blocks.
    """
    valid = get_valid_readings(updates, UPDATE_ORDER).select(
        *READING_KEY, *UPDATE_ORDER, INDEX
    )
    landed_micros = expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '2000-01-01', landed_at)"
    )
    valid, block = split_into_blocks(valid, READING_KEY, landed_micros, rows_per_task)
    deduplicated = latest(
        valid, [*READING_KEY, "landed_at"], ["release_month", "update_id"]
    )

    previous_latest = max_before(struct("release_month", "landed_at", INDEX))
    supersedes = col("release_month") >= col("holder.release_month")
    changes = (
        with_running_aggregates(
            deduplicated, READING_KEY, "landed_at", block, holder=previous_latest
        )
        .where(isnull("holder") | (supersedes & (col(INDEX) != col("holder")[INDEX])))
        .drop("holder", "update_id")
    )
    versions = with_running_aggregates(
        changes,
        READING_KEY,
        "landed_at",
        block,
        earlier=sum_before(lit(1)),
        valid_to=min_after(col("landed_at")),
    )
    return versions.select(
        *READING_KEY,
        (col("earlier") + 1).cast("int").alias("version"),
        INDEX,
        "release_month",
        col("landed_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


@job
def rental_upsert(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    since: date | None = None,
    rebuild: bool = False,
    batches: int = 2,
) -> DataFrame:
    """Upsert later releases into the monthly rent series in arrival order, and return the series.

    The series is first built from the raw table if it doesn't exist or `rebuild` is set.
    Otherwise, `since` optionally limits the merge to updates landed on or after that date.
    """
    series = updated_series(
        Warehouse(spark, location), data_dir, since, rebuild, batches
    )
    return series.readings.read().drop("landed_at")


@job
def rental_revision_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store all versions of each rent reading, so that past reports can be reproduced."""
    history = build_revision_history(read_table(spark, data_dir, "rental_updates"))
    return Warehouse(spark, location).store(
        Layer.MARTS, "rental_revision_history", history
    )


@job
def mart_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    since: date | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Incrementally refresh the month partitions affected by later releases, and return the mart.

    The mart is first built from the raw tables if it doesn't exist or `rebuild` is set.
    Otherwise, `since` optionally limits the refresh to updates landed on or after that date.
    """
    return refresh_mart(Warehouse(spark, location), data_dir, since, rebuild).read()
