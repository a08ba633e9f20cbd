"""Streaming jobs for the listings feed: API ingestion, monthly facts, weekly metrics and spells."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from regionmart.functions.numeric import positive_or_null
from regionmart.functions.periods import date_id_of, day_of, week_start
from regionmart.jobs import job
from regionmart.models.sightings import (
    SIGHTING_ORDER,
    standardise_regions,
    get_monthly_sightings,
)
from regionmart.models.star import (
    LISTING_FACT_INPUTS,
    LISTING_FACT_SCHEMA,
    summarise_listings,
)
from regionmart.operators.columns import union_by_name
from regionmart.operators.latest import upsert
from regionmart.sources import listing_api
from regionmart.sources.tables import stream_table
from regionmart.storage.parallel import run_together
from regionmart.storage.scratch import cached, checkpoint_to_parquet
from regionmart.storage.table import compact_partitions
from regionmart.storage.warehouse import Layer, Warehouse
from regionmart.streaming.deliveries import DeliveryLog
from regionmart.streaming.job import StreamJob

LATE_AFTER_DAYS = 7
SPELL_GAP_DAYS = 25


def _spell_gap() -> Column:
    return expr(f"INTERVAL {SPELL_GAP_DAYS} DAYS")


class ListingIngest(StreamJob):
    """Appends each API page's listings exactly once and records its outcome in a ledger."""

    name = "listing_ingest"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.listings = warehouse.table(
            Layer.RAW,
            "streamed_listings",
            f"{listing_api.LISTING_SCHEMA}, batch_id bigint",
            ["batch_id"],
        )
        self.quarantine = warehouse.table(
            Layer.AUDIT,
            "streamed_listing_quarantine",
            f"{listing_api.REJECT_SCHEMA}, batch_id bigint",
            ["batch_id"],
        )
        self.ledger = DeliveryLog(
            warehouse,
            "response_ledger",
            "response_id bigint, pull_week date, outcome string, rejected_entries bigint",
            id_column="response_id",
            period="pull_week",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("pull_week", week_start("fetched_at"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            listing_api.parse_responses(self.ledger.unseen(batch_df, batch_id))
        ) as entries_df:
            is_missing_id = col("reason") == listing_api.NO_LISTING_ID
            outcomes_df = entries_df.groupBy(
                "response_id", week_start("fetched_at").alias("pull_week"), "outcome"
            ).agg(count_if(is_missing_id).alias("rejected_entries"))
            accepted_df = listing_api.get_accepted_listings(entries_df)
            rejected_df = compact_partitions(listing_api.rejected_entries(entries_df))
            run_together(
                batch_df.sparkSession,
                partial(self.listings.replace_partition, (batch_id,), accepted_df),
                partial(self.quarantine.replace_partition, (batch_id,), rejected_df),
                partial(self.ledger.record, outcomes_df, batch_id),
            )

    def result(self) -> DataFrame:
        row_counts_df = self.listings.read().groupBy("response_id").count()
        return (
            self.ledger.table.read()
            .join(row_counts_df, "response_id", "left")
            .select(
                "response_id",
                "pull_week",
                "outcome",
                zeroifnull("count").alias("stored_rows"),
                "rejected_entries",
            )
        )


class ListingFacts(StreamJob):
    """Upserts each listing's latest sighting per month and recomputes facts for affected months."""

    name = "fact_listings"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.counted = warehouse.table(
            Layer.STAGING,
            "counted_sightings",
            "listing_id bigint, date_id int, seen_at timestamp_ntz, sighting_id bigint, "
            "region string, asking_price bigint, listed_on date",
            ["date_id"],
        )
        self.facts = warehouse.table(
            Layer.MARTS, "fact_listings_current", LISTING_FACT_SCHEMA, ["date_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_monthly_sightings(stream_df, *LISTING_FACT_INPUTS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_latest = partial(
            upsert, keys=["listing_id", "date_id"], order=SIGHTING_ORDER
        )
        if self.counted.exists():
            with cached(batch_df):
                months = self.counted.partitions_of(batch_df)
                self.counted.merge(batch_df, upsert_latest, months)
        else:
            # Scan the first batch only once: its months are exactly the new table's partitions.
            self.counted.merge(batch_df, upsert_latest)
            months = self.counted.partitions()
        self.facts.replace_partitions(
            summarise_listings(self.counted.read_partitions(months))
        )

    def result(self) -> DataFrame:
        return self.facts.read()


class WeeklyFigures(StreamJob):
    """Logs deduplicated sightings and recomputes weekly metrics for months with new rows."""

    name = "weekly_listings"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.sightings = DeliveryLog(
            warehouse,
            "weekly_sighting_log",
            "sighting_id bigint, listing_id bigint, week_start date, region string, price bigint, "
            "is_late boolean, date_id int",
            id_column="sighting_id",
            period="date_id",
        )
        self.figures = warehouse.table(
            Layer.MARTS,
            "weekly_listing_figures",
            "week_start date, region string, sightings bigint, active_listings bigint, "
            "min_price bigint, max_price bigint, late_sightings bigint, date_id int",
            ["date_id"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return standardise_regions(stream_df).select(
            "sighting_id",
            "listing_id",
            week_start("seen_at").alias("week_start"),
            "region",
            positive_or_null("asking_price").alias("price"),
            expr(f"received_at > seen_at + INTERVAL {LATE_AFTER_DAYS} DAYS").alias(
                "is_late"
            ),
            date_id_of(week_start("seen_at")).alias("date_id"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        delivery_log = self.sightings
        delivery_log.accept(batch_df, batch_id)
        sightings_df = delivery_log.table.read_partitions(
            delivery_log.periods_added_to(batch_id)
        )
        self.figures.replace_partitions(self._recount(sightings_df))

    def result(self) -> DataFrame:
        return self.figures.read().drop("date_id")

    def _recount(self, sightings_df: DataFrame) -> DataFrame:
        """Aggregate sighting metrics by week and region.

        Active listings are total sightings minus repeats and those with a null listing ID. A
        distinct count would shuffle every metric by listing. This approach shuffles only the keys
        and their counts, and passes only groups with excess sightings to the final aggregation.
        """
        listing_count = isnotnull("listing_id").cast("int")
        excess_counts_df = (
            sightings_df.groupBy("week_start", "region", "listing_id")
            .agg((count("*") - listing_count).alias("surplus"))
            .where("surplus > 0")
        )
        sighting_count = count_if(isnull("surplus"))
        return (
            union_by_name([sightings_df, excess_counts_df])
            .groupBy("week_start", "region")
            .agg(
                sighting_count.alias("sightings"),
                (sighting_count - zeroifnull(F.sum("surplus"))).alias(
                    "active_listings"
                ),
                F.min("price").alias("min_price"),
                F.max("price").alias("max_price"),
                count_if("is_late").alias("late_sightings"),
            )
            .withColumn("date_id", date_id_of("week_start"))
        )


class ListingSpells(StreamJob):
    """Incrementally sessionizes sightings into spells (continuous periods on the market).

    New sightings can extend a spell or merge several. Merging needs only the spells' aggregates,
    so historical sightings are never reprocessed. Spells are partitioned by end month, and a batch
    rewrites only the affected partitions. Each spell stores the ID of the last batch that updated
    it to prevent double counting on replay.
    """

    name = "listing_spells"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.sightings = DeliveryLog(
            warehouse,
            "spell_sighting_log",
            "sighting_id bigint, date_id int",
            id_column="sighting_id",
            period="date_id",
        )
        price_type = (
            "struct<seen_at timestamp_ntz, sighting_id bigint, asking_price bigint>"
        )
        self.spells = warehouse.table(
            Layer.MARTS,
            "listing_spells",
            "listing_id bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, "
            f"sightings bigint, first_priced {price_type}, last_priced {price_type}, batch_id bigint, "
            "last_month int",
            ["last_month"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "listing_id",
            *SIGHTING_ORDER,
            "asking_price",
            date_id_of("seen_at").alias("date_id"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self.sightings.unseen(batch_df, batch_id)) as new_sightings_df:
            run_together(
                batch_df.sparkSession,
                partial(self.sightings.record, new_sightings_df, batch_id),
                partial(self._fold_in, new_sightings_df, batch_id),
            )

    def result(self) -> DataFrame:
        return self.spells.read().selectExpr(
            "listing_id",
            "first_seen",
            "last_seen",
            "sightings",
            "first_priced.asking_price AS first_price",
            "last_priced.asking_price AS last_price",
        )

    def _fold_in(self, sightings_df: DataFrame, batch_id: int) -> None:
        self.spells.recover()
        intervals_df = self._pieces(sightings_df)
        if not self.spells.exists():
            self.spells.replace_partitions(
                self._join_up(batch_id, self.spells.read(), intervals_df)
            )
            return

        affected_df = checkpoint_to_parquet(
            self._spells_in_reach(sightings_df, intervals_df)
        )
        merged_df = checkpoint_to_parquet(
            self._join_up(batch_id, affected_df, intervals_df)
        )

        def replace_spells(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            unchanged_df = existing_df.join(
                affected_df, ["listing_id", "first_seen"], "left_anti"
            )
            return union_by_name([unchanged_df, incoming_df])

        self.spells.merge(
            merged_df,
            replace_spells,
            self.spells.partitions_of(union_by_name([affected_df, merged_df])),
        )

    def _spells_in_reach(
        self, sightings_df: DataFrame, intervals_df: DataFrame
    ) -> DataFrame:
        """Return existing spells within `SPELL_GAP_DAYS` of a new interval for the same listing."""
        min_end_month, max_start_time, *listing_id_bounds = sightings_df.agg(
            date_id_of(F.min("seen_at") - _spell_gap()),
            (F.max("seen_at") + _spell_gap()).cast("string"),
            F.min("listing_id"),
            F.max("listing_id"),
        ).first()
        partitions = self.spells.partitions() if min_end_month else []
        months = [(month,) for (month,) in partitions if int(month) >= min_end_month]
        padded_intervals_df = intervals_df.select(
            col("listing_id").alias("sighted"),
            (col("first_seen") - _spell_gap()).alias("from"),
            (col("last_seen") + _spell_gap()).alias("to"),
        )
        overlap_condition = (
            "listing_id = sighted AND last_seen >= `from` AND first_seen <= `to`"
        )
        # Both range filters are pushed down so the scan can skip files of later listings.
        return (
            self.spells.read_partitions(months)
            .where(col("first_seen") <= lit(max_start_time).cast("timestamp_ntz"))
            .where(col("listing_id").between(*listing_id_bounds))
            .join(padded_intervals_df, expr(overlap_condition), "left_semi")
        )

    def _pieces(self, sightings_df: DataFrame) -> DataFrame:
        """Pre-aggregate sightings into one interval per listing and time bucket.

        This bounds the rows per listing. Buckets are too short to contain a gap that ends a spell.
        """
        time_bucket = floor(unix_date(day_of("seen_at")) / SPELL_GAP_DAYS)
        priced_sighting = when(
            col("asking_price") > 0, struct(*SIGHTING_ORDER, "asking_price")
        )
        return sightings_df.groupBy("listing_id", time_bucket.alias("slot")).agg(
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            count("*").alias("added"),
            F.min(priced_sighting).alias("first_priced"),
            F.max(priced_sighting).alias("last_priced"),
        )

    def _join_up(
        self, batch_id: int, existing_df: DataFrame, intervals_df: DataFrame
    ) -> DataFrame:
        window = Window.partitionBy("listing_id").orderBy("first_seen", "last_seen")
        max_previous_end = F.max("last_seen").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_new_spell = col("first_seen") > max_previous_end + _spell_gap()
        added_count = when(~F.max("batch_id").eqNullSafe(batch_id), F.sum("added"))
        return (
            union_by_name([existing_df, intervals_df])
            .withColumn("follows_break", starts_new_spell)
            .withColumn("spell", count_if("follows_break").over(window))
            .groupBy("listing_id", "spell")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                (zeroifnull(F.sum("sightings")) + zeroifnull(added_count)).alias(
                    "sightings"
                ),
                F.min("first_priced").alias("first_priced"),
                F.max("last_priced").alias("last_priced"),
                F.max(coalesce("batch_id", lit(batch_id))).alias("batch_id"),
                date_id_of(F.max("last_seen")).alias("last_month"),
            )
        )


@job
def stream_listing_ingest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Ingest new API pages and return the ledger of their outcomes.

    The outcome is 'loaded', 'http_error' or 'bad_body'. Redelivered pages are deduplicated.
    """
    stream_df = stream_table(spark, data_dir, "listing_responses")
    return ListingIngest(Warehouse(spark, location)).catch_up(stream_df)


@job
def stream_fact_listings(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update the region-month listings fact table, recomputing months that receive late data."""
    stream_df = stream_table(spark, data_dir, "listing_snapshots")
    return ListingFacts(Warehouse(spark, location)).catch_up(stream_df)


@job
def stream_weekly_listings(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update each region's weekly volume, price range and late sighting count.

    Sightings received more than a week after being fetched are flagged as late but still included.
    """
    stream_df = stream_table(spark, data_dir, "listing_snapshots")
    return WeeklyFigures(Warehouse(spark, location)).catch_up(stream_df)


@job
def stream_listing_spells(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update each listing's spells (continuous periods on the market).

    A gap of more than 25 days ends a spell, and a late-arriving sighting can merge two spells.
    """
    stream_df = stream_table(spark, data_dir, "listing_snapshots")
    return ListingSpells(Warehouse(spark, location)).catch_up(stream_df)
