"""Load API pages, merge them into the weekly listing table, and restate closed months."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    expr,
    lit,
    struct,
    when,
)

from regionmart.functions.periods import day_of, month_start, week_start
from regionmart.jobs import job
from regionmart.models.sightings import (
    SIGHTING_ORDER,
    get_latest_per_week,
    get_monthly_sightings,
    read_sightings,
)
from regionmart.models.star import (
    LISTING_FACT_INPUTS,
    LISTING_FACT_SCHEMA,
    listing_measures,
)
from regionmart.operators.columns import duplicate_rows_if, union_by_name
from regionmart.sources.listing_api import (
    get_accepted_listings,
    parse_responses,
    rejected_entries,
)
from regionmart.sources.tables import read_table
from regionmart.storage.parallel import run_together
from regionmart.storage.scratch import cached
from regionmart.storage.table import Table
from regionmart.storage.warehouse import Layer, Warehouse

# A month's facts are closed once this many days of the next month have passed.
CLOSING_DAYS = 3

FACT_KEY = ["date_id", "region"]


def load_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Parse the responses and overwrite the raw listings table and its quarantine table."""
    with cached(parse_responses(responses.distinct())) as entries:
        listings, _ = run_together(
            warehouse.spark,
            partial(
                warehouse.store, Layer.RAW, "listings", get_accepted_listings(entries)
            ),
            partial(
                warehouse.quarantine, "listing_quarantine", rejected_entries(entries)
            ),
        )
    return listings


class WeeklyListings:
    """A table with one row per listing and week, partitioned by week.

    `outcome` records a row's origin: 'kept' from the snapshots, or 'inserted' or 'updated' by an
    API fetch. Rows track their source API entry, which makes merging idempotent.
    """

    KEY = ("listing_id", "week_start")
    ORDER = ("seen_at", "response_id", "entry_idx")
    VALUES = ("region", "property_type", "asking_price", "listed_on")

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(
            Layer.MARTS,
            "weekly_listings",
            "listing_id bigint, week_start date, seen_at timestamp_ntz, region string, "
            "property_type string, asking_price bigint, listed_on date, outcome string, "
            "response_id bigint, entry_idx int",
            ["week_start"],
        )

    def rebuild(self, sightings: DataFrame) -> None:
        """Rebuild the table from the snapshots."""
        weekly = get_latest_per_week(sightings, *self.VALUES)
        self.table.replace(weekly.withColumn("outcome", lit("kept")))

    def merge(self, listings: DataFrame) -> None:
        """Upsert fetched listings by listing and week, unless the existing row was seen later."""
        incoming = listings.withColumns(
            {"seen_at": col("fetched_at"), "week_start": week_start("fetched_at")}
        )
        self.table.merge(
            incoming.select(*self.KEY, *self.ORDER, *self.VALUES), self._combine
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("response_id", "entry_idx")

    def _combine(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        # Nulls sort first, so ties favour API rows over snapshots, and existing rows over replays.
        aggregated = (
            union_by_name([existing, incoming])
            .groupBy(*self.KEY)
            .agg(
                F.max(struct(*self.ORDER, "outcome", *self.VALUES)).alias("winner"),
                when(count("outcome") > 0, "updated")
                .otherwise("inserted")
                .alias("effect"),
            )
        )
        latest_rows = aggregated.select(*self.KEY, "winner.*", "effect")
        return latest_rows.withColumn("outcome", coalesce("outcome", "effect"))


def merged_weeks(
    warehouse: Warehouse, data_dir: str, rebuild: bool = False
) -> WeeklyListings:
    """Merge the API pages in `data_dir` into the weekly table, building it first if needed."""
    spark = warehouse.spark
    weekly = WeeklyListings(warehouse)
    tasks = [
        partial(
            load_responses, warehouse, read_table(spark, data_dir, "listing_responses")
        )
    ]
    if rebuild or not weekly.table.is_built():
        tasks.append(partial(weekly.rebuild, read_sightings(spark, data_dir)))
    fetched_listings, *_ = run_together(spark, *tasks)
    weekly.merge(fetched_listings)
    return weekly


def compare_closed_and_final_facts(sightings: DataFrame) -> DataFrame:
    """Return the on-time (`closed`) and `final` facts per month and region, with a `differs` flag.

    A single aggregation finds the latest on-time and latest overall sighting per listing and month.
    `differs` is true wherever those are different sightings, even if the measures are equal.
    """
    deadline = date_add(add_months(month_start("seen_at"), 1), CLOSING_DAYS)
    flagged_sightings = sightings.withColumn(
        "on_time", day_of("received_at") < deadline
    )
    sighting = struct(*SIGHTING_ORDER, "region", *LISTING_FACT_INPUTS)
    listings = (
        get_monthly_sightings(flagged_sightings, *LISTING_FACT_INPUTS, "on_time")
        .groupBy("listing_id", "date_id")
        .agg(
            F.max(when(col("on_time"), sighting)).alias("closed"),
            F.max(sighting).alias("final"),
        )
        .withColumn(
            "differs", expr("closed.sighting_id IS DISTINCT FROM final.sighting_id")
        )
    )
    # If a late sighting changes a listing's region, emit a row for both the old and new regions.
    region_changed = col("closed.region") != col("final.region")
    by_region = listings.withColumn(
        "is_former", duplicate_rows_if(region_changed)
    ).withColumn("region", expr("if(is_former, closed.region, final.region)"))

    def build_measures(version: str) -> Column:
        matched = when(col(f"{version}.region") == col("region"), col(version))
        measures = listing_measures(
            *(matched[name] for name in ("seen_at", *LISTING_FACT_INPUTS))
        )
        return struct(*measures).alias(version)

    return by_region.groupBy(*FACT_KEY).agg(
        build_measures("closed"),
        build_measures("final"),
        bool_or("differs").alias("differs"),
    )


def find_restatements(comparison: DataFrame) -> DataFrame:
    """Return the fact rows to insert, update or delete, with their measures before and after."""
    change_kind = (
        when(col("closed.num_listings") == 0, "insert")
        .when(col("final.num_listings") == 0, "delete")
        .otherwise("update")
    )
    changed = comparison.where("differs")
    return changed.select(
        *FACT_KEY, change_kind.alias("change_kind"), "closed", "final"
    )


def get_closed_fact_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        Layer.MARTS, "fact_listings_closed", LISTING_FACT_SCHEMA, ["date_id"]
    )


def apply_restatements(fact_table: Table, changes: DataFrame) -> None:
    """Rewrite the month partitions that have restated rows."""

    def apply_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        upserts = incoming.where("change_kind != 'delete'").select(*FACT_KEY, "final.*")
        return existing.join(incoming, FACT_KEY, "left_anti").unionByName(upserts)

    fact_table.merge(changes, apply_changes)


@job
def ingest_listings(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load API pages into the raw listings table, quarantining invalid pages and entries.

    Each row is one entry with an integer id on a valid page. Redelivered pages are deduplicated.
    """
    responses = read_table(spark, data_dir, "listing_responses")
    return load_responses(Warehouse(spark, location), responses)


@job
def listings_merge(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Merge newly fetched listings into the weekly listing table and return it.

    The table is first built from the snapshots if it doesn't exist or `rebuild` is set.
    """
    return merged_weeks(Warehouse(spark, location), data_dir, rebuild).read()


@job
def late_listing_restatement(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the facts as of month close, restate them for late sightings, and return the changes.

    A month closes three days after its end. There is one row per region and month in which
    late-arriving data changes which sightings are aggregated.
    """
    warehouse = Warehouse(spark, location)
    fact_table = get_closed_fact_table(warehouse)
    with cached(
        compare_closed_and_final_facts(read_sightings(spark, data_dir))
    ) as comparison:
        closed_facts = comparison.select(*FACT_KEY, "closed.*").where(
            "num_listings > 0"
        )
        _, changes = run_together(
            spark,
            partial(fact_table.replace, closed_facts),
            partial(
                warehouse.store,
                Layer.AUDIT,
                "listing_restatements",
                find_restatements(comparison),
            ),
        )
    apply_restatements(fact_table, changes)
    return changes.selectExpr(
        *FACT_KEY,
        "change_kind",
        "closed.num_listings AS closed_listings",
        "final.num_listings AS final_listings",
        "closed.avg_asking_price AS closed_avg_price",
        "final.avg_asking_price AS final_avg_price",
    )
