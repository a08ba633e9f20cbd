"""Streaming jobs for rent releases: file ingestion, mart upserts and data quality checks."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    when,
)

from regionmart.functions.periods import day_of, year_of
from regionmart.ingest.grid import filter_by_files
from regionmart.ingest.rents import MELTED_COLUMNS, files_with_readings, melt_rents
from regionmart.jobs import job
from regionmart.models.affordability import DEFAULT_RULES, affordability_index
from regionmart.models.rent_series import (
    BAD_INDEX,
    BAD_PERIOD,
    NULL_REJECT_REASONS,
    READING_KEY,
    UPDATE_COLUMNS,
    UPDATE_ORDER,
    rent_reject_reason,
    get_valid_readings,
)
from regionmart.models.staging import STAGED_CONSENTS
from regionmart.models.star import get_benchmark_rates, fact_mortgage
from regionmart.operators.columns import union_by_name
from regionmart.operators.latest import (
    latest,
    filter_newer_records,
    swap_groups,
    upsert,
)
from regionmart.sources.tables import SCHEMAS, read_table, stream_table
from regionmart.storage.parallel import run_together
from regionmart.storage.scratch import cached, checkpoint_to_parquet
from regionmart.storage.table import compact_partitions
from regionmart.storage.warehouse import Layer, Warehouse
from regionmart.streaming.deliveries import DeliveryLog
from regionmart.streaming.job import StreamJob
from regionmart.vocabulary import RENTS

# Folders are bucketed by ID range so that a small batch rewrites only a few partitions.
FOLDERS_PER_RANGE = 16
FOLDER_BUCKETS = 4_096

RELEASE_ORDER = ("release_month", "landed_at", "file_id")


class ReleaseIngest(StreamJob):
    """Stores the rows of each folder's latest valid rent release and records rejected files.

    `read_sheet_rows` is called for every batch to pick up the sheets of newly landed files.
    """

    name = "release_ingest"

    def __init__(
        self,
        warehouse: Warehouse,
        read_sheet_rows: Callable[[], DataFrame],
        folders_per_range: int = FOLDERS_PER_RANGE,
        num_buckets: int = FOLDER_BUCKETS,
    ):
        super().__init__(warehouse)
        self.read_sheet_rows = read_sheet_rows
        self.bucket = expr(
            f"int(pmod(folder_id DIV {folders_per_range}, {num_buckets}))"
        )
        release_schema = "folder_id bigint, release_month date, landed_at timestamp_ntz, file_id bigint"
        self.rents = warehouse.table(
            Layer.RAW,
            "rental_index_live",
            f"{release_schema}, {MELTED_COLUMNS}, bucket int",
            ["bucket"],
        )
        self.unusable = warehouse.table(
            Layer.AUDIT,
            "unusable_rent_files",
            f"{release_schema}, reason string, batch_id bigint",
            ["batch_id"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        rent_files = stream_df.where(col("source") == RENTS)
        return rent_files.select(
            "folder_id", *RELEASE_ORDER, self.bucket.alias("bucket")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Filtering on the file ID range lets the scan skip the sheets of older files.
        min_file_id, max_file_id = batch_df.agg(
            F.min("file_id"), F.max("file_id")
        ).first()
        sheet_rows = self.read_sheet_rows().where(
            col("file_id").between(min_file_id, max_file_id)
        )
        readable_files = files_with_readings(
            filter_by_files(sheet_rows, batch_df), batch_df.select("file_id")
        )
        flagged_files = batch_df.join(
            readable_files.selectExpr("*", "true AS is_readable"), "file_id", "left"
        )
        reason = (
            when(isnull("release_month"), "undated")
            .when(isnull("is_readable"), "no_readings")
            .alias("reason")
        )
        with cached(flagged_files.select(*batch_df.columns, reason)) as files:
            rejected_files = compact_partitions(files.where("reason IS NOT NULL"))
            run_together(
                batch_df.sparkSession,
                partial(
                    self._load, files.where("reason IS NULL").drop("reason"), sheet_rows
                ),
                partial(self.unusable.replace_partition, (batch_id,), rejected_files),
            )

    def _load(self, valid_files: DataFrame, sheet_rows: DataFrame) -> None:
        """Unpivot files newer than their folder's stored release and rewrite only their buckets."""
        self.rents.recover()
        latest_files = latest(valid_files, ["folder_id"], RELEASE_ORDER)
        existing_df = self.rents.read_partitions(self.rents.partitions_of(valid_files))
        # Checkpoint so that the result stays stable while its source table is rewritten.
        newer_files = checkpoint_to_parquet(
            filter_newer_records(
                latest_files, existing_df, ["folder_id"], RELEASE_ORDER
            )
        )
        if buckets := self.rents.partitions_of(newer_files):
            melted_df = melt_rents(
                filter_by_files(sheet_rows, newer_files), newer_files
            )
            self.rents.merge(
                melted_df,
                partial(swap_groups, keys=newer_files.select("folder_id")),
                buckets,
            )

    def result(self) -> DataFrame:
        return (
            self.rents.read()
            .groupBy("folder_id", "file_id", "release_month")
            .agg(
                count("*").alias("row_count"),
                count_distinct("region").alias("regions"),
                F.max("period").alias("last_period"),
            )
        )


class LiveAffordability(StreamJob):
    """Upserts the latest update per region and month, with its index and pressure band."""

    name = "affordability"

    def __init__(
        self, warehouse: Warehouse, mortgage_df: DataFrame, consents_df: DataFrame
    ):
        super().__init__(warehouse)
        self.rates = get_benchmark_rates(mortgage_df)
        self.consents = consents_df
        self.table = warehouse.table(
            Layer.MARTS,
            "affordability_live",
            f"region string, date_id int, {UPDATE_COLUMNS}, rental_price_index double, "
            "rental_annual_change_pct double, one_year_special_rate double, "
            "affordability_index double, supply_pressure string",
            ["date_id"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_valid_readings(stream_df, UPDATE_ORDER)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        annual_change = col("annual_change_pct")
        rate = col("one_year_rate")
        # One rate per month and one row of consents per year: both are safe to broadcast.
        enriched_df = (
            batch_df.join(broadcast(self.rates), "date_id", "left")
            .join(broadcast(self.consents), year_of() == col("consent_year"), "left")
            .withColumns(
                {
                    "rental_annual_change_pct": annual_change,
                    "one_year_special_rate": rate,
                    "affordability_index": affordability_index(
                        col("rental_price_index"), rate
                    ),
                    "supply_pressure": DEFAULT_RULES.pressure(
                        annual_change, col("all_dwellings")
                    ),
                }
            )
        )
        self.table.merge(
            enriched_df, partial(upsert, keys=READING_KEY, order=UPDATE_ORDER)
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("release_month", "landed_at")


class RentQuality(StreamJob):
    """Counts incoming updates by validation result and quarantines each invalid update once."""

    name = "rental_quality"
    KEY = ("release_month", "landing_date")
    VERDICTS = ("missing_value", "bad_period", "bad_index", "usable_rows")
    COUNTS = ("delivered_rows", "unique_rows", *VERDICTS)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.updates = DeliveryLog(
            warehouse,
            "rental_update_log",
            "update_id bigint, release_month date",
            id_column="update_id",
            period="release_month",
        )
        counts_schema = ", ".join(f"{name} bigint" for name in self.COUNTS)
        self.counts = warehouse.table(
            Layer.AUDIT,
            "rental_quality_counts",
            f"release_month date, landing_date date, {counts_schema}, batch_id bigint",
            ["batch_id"],
        )
        self.quarantine = warehouse.table(
            Layer.AUDIT,
            "failing_rental_updates",
            f"{SCHEMAS['rental_updates']}, reason string, batch_id bigint",
            ["batch_id"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("landing_date", day_of("landed_at"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        reason = col("reason")
        with cached(
            self.updates.unseen(batch_df, batch_id).withColumn(
                "reason", rent_reject_reason()
            )
        ) as deduped_df:
            counts_df = (
                union_by_name(
                    [
                        batch_df.select(*self.KEY),
                        deduped_df.select(*self.KEY, "update_id", "reason"),
                    ]
                )
                .groupBy(*self.KEY)
                .agg(
                    count_if(isnull("update_id")).alias("delivered_rows"),
                    count("update_id").alias("unique_rows"),
                    count_if(reason.isin(*NULL_REJECT_REASONS)).alias("missing_value"),
                    count_if(reason == BAD_PERIOD).alias("bad_period"),
                    count_if(reason == BAD_INDEX).alias("bad_index"),
                    (count("update_id") - count(reason)).alias("usable_rows"),
                )
            )
            rejected_df = compact_partitions(deduped_df.where(reason.isNotNull()))
            run_together(
                batch_df.sparkSession,
                partial(self.updates.record, deduped_df, batch_id),
                partial(self.counts.replace_partition, (batch_id,), counts_df),
                partial(self.quarantine.replace_partition, (batch_id,), rejected_df),
            )

    def result(self) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in self.COUNTS)
        return self.counts.read().groupBy(*self.KEY).agg(*totals)


@job
def stream_release_ingest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Ingest newly landed rent files and summarise the current release of each folder.

    Late-arriving older releases and files without readings do not replace the stored release.
    """
    read_sheet_rows = partial(read_table, spark, data_dir, "sheet_rows")
    stream_df = stream_table(spark, data_dir, "workbook_files")
    return ReleaseIngest(Warehouse(spark, location), read_sheet_rows).catch_up(
        stream_df
    )


@job
def stream_affordability(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally update affordability and supply pressure from new rent updates.

    The latest release per region and month is kept, regardless of arrival order.
    """
    mortgage_df = fact_mortgage(spark, data_dir)
    consents_df = STAGED_CONSENTS.read(spark, data_dir)
    stream_df = stream_table(spark, data_dir, "rental_updates")
    return LiveAffordability(
        Warehouse(spark, location), mortgage_df, consents_df
    ).catch_up(stream_df)


@job
def stream_rental_quality(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Validate new rent updates and return counts by release month and landing date."""
    stream_df = stream_table(spark, data_dir, "rental_updates")
    return RentQuality(Warehouse(spark, location)).catch_up(stream_df)
