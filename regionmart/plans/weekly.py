"""Weekly job that loads listings API pages into the star schema and validates the result.

A batch overwrites only the affected week partitions of the raw table and month partitions of the
fact table and mart. Every step is idempotent, and pages are recorded in the ledger last, so an
interrupted batch can be retried and a redelivered page is parsed only once.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from regionmart.errors import MissingRelationError
from regionmart.functions.periods import week_start
from regionmart.jobs import job
from regionmart.models import star
from regionmart.models.sightings import get_monthly_sightings, read_sightings
from regionmart.operators.columns import union_by_name
from regionmart.operators.latest import latest, swap_groups, upsert
from regionmart.plans.builds import check_star_keys
from regionmart.plans.listings import FACT_KEY
from regionmart.plans.rent_updates import split_into_arrival_batches
from regionmart.sources import listing_api
from regionmart.sources.tables import read_table
from regionmart.storage import files
from regionmart.storage.parallel import run_together
from regionmart.storage.scratch import checkpoint_to_parquet
from regionmart.storage.table import Table
from regionmart.storage.warehouse import Layer, Warehouse

COUNTED_KEY = ("listing_id", "date_id")
# Nulls sort lowest, so an API entry takes precedence over a snapshot with the same timestamp.
COUNTED_ORDER = ("seen_at", "response_id", "entry_idx", "sighting_id")

# Empty file marking a completed build. A full overwrite of the fact table or mart removes it.
_BUILD_MARKER = "_BY_MONTH"


class WeeklyStar:
    """The star schema, with its listings fact and mart partitioned by month for weekly updates."""

    def __init__(self, warehouse: Warehouse):
        def weekly_table(layer: Layer, name: str, schema: str) -> Table:
            return warehouse.table(
                layer, name, f"{schema}, pull_week date", ["pull_week"]
            )

        monthly_table = partial(
            warehouse.table, partition_by=["date_id"], published=False
        )
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.pulled = weekly_table(
            Layer.RAW, "pulled_listings", listing_api.LISTING_SCHEMA
        )
        self.quarantine = weekly_table(
            Layer.AUDIT, "pull_quarantine", listing_api.REJECT_SCHEMA
        )
        self.ledger = weekly_table(
            Layer.AUDIT, "pulled_pages", "response_id bigint, outcome string"
        )
        self.counted = monthly_table(
            Layer.STAGING,
            "star_sightings",
            "listing_id bigint, date_id int, seen_at timestamp_ntz, response_id bigint, "
            "entry_idx int, sighting_id bigint, region string, asking_price bigint, listed_on date",
        )
        self.facts = monthly_table(
            Layer.MARTS, "fact_listings", star.LISTING_FACT_SCHEMA
        )
        self.mart = monthly_table(
            Layer.MARTS, star.LISTING_MART, star.LISTING_MART_SCHEMA
        )
        self._marks = [
            files.join_path(table.path, _BUILD_MARKER)
            for table in (self.facts, self.mart)
        ]

    def is_built(self) -> bool:
        has_markers = all(files.exists(self.spark, marker) for marker in self._marks)
        return has_markers and self.counted.is_built()

    def rebuild(
        self, snapshots: DataFrame, mortgage: DataFrame, supply: DataFrame
    ) -> None:
        """Rebuild the schema from snapshots, the mortgage and supply facts and all loaded pages."""
        self.pulled.recover()
        snapshot_sightings = get_monthly_sightings(snapshots, *star.LISTING_FACT_INPUTS)
        sightings = union_by_name(
            [snapshot_sightings, _to_sightings(self.pulled.read())]
        )
        run_together(
            self.spark,
            partial(
                self.counted.replace, latest(sightings, COUNTED_KEY, COUNTED_ORDER)
            ),
            partial(self.warehouse.store, Layer.MARTS, "fact_mortgage", mortgage),
            partial(self.warehouse.store, Layer.MARTS, "fact_supply", supply),
        )
        self.facts.replace(star.summarise_listings(self.counted.read()))
        self.mart.replace(
            star.listing_affordability(self.facts.read(), *self._national_facts())
        )
        self._publish_and_check()
        for marker in self._marks:
            files.write_text(self.spark, marker, "")

    def load(self, responses: DataFrame) -> None:
        """Load a batch of API pages, skipping those already recorded in the ledger."""
        if not self.is_built():
            raise MissingRelationError(
                "The star schema must be built before pages are loaded."
            )
        entries = checkpoint_to_parquet(
            listing_api.parse_responses(self._unseen(responses).distinct())
        )
        pages = _with_pull_week(entries.where(zeroifnull("entry_idx") == 0))
        if not (weeks := self.ledger.partitions_of(pages)):
            return
        accepted = _with_pull_week(listing_api.get_accepted_listings(entries))
        rejected = _with_pull_week(listing_api.rejected_entries(entries))
        replace_pages = partial(swap_groups, keys=pages.select("response_id"))
        run_together(
            self.spark,
            partial(self.pulled.merge, accepted, replace_pages, weeks),
            partial(self.quarantine.merge, rejected, replace_pages),
            partial(self._recount, _to_sightings(accepted)),
        )
        self._publish_and_check()
        self.ledger.merge(pages, replace_pages, weeks)

    def read(self) -> DataFrame:
        """Return the stored mart joined to its underlying listing facts."""
        facts = self.facts.read().select(*FACT_KEY, "num_listings", "days_on_market")
        return facts.join(self.mart.read(), FACT_KEY)

    def _unseen(self, responses: DataFrame) -> DataFrame:
        self.ledger.recover()
        if not self.ledger.exists():
            return responses
        processed = self.ledger.read_partitions(
            self.ledger.partitions_of(_with_pull_week(responses))
        )
        return responses.join(processed, "response_id", "left_anti")

    def _recount(self, sightings: DataFrame) -> None:
        """Recompute affected months in full, as one listing changes every region's monthly share."""
        if not (months := self.counted.partitions_of(sightings)):
            return
        upsert_latest = partial(upsert, keys=COUNTED_KEY, order=COUNTED_ORDER)
        self.counted.merge(sightings, upsert_latest, months)
        self.facts.replace_partitions(
            star.summarise_listings(self.counted.read_partitions(months))
        )
        facts = self.facts.read_partitions(months)
        self.mart.replace_partitions(
            star.listing_affordability(facts, *self._national_facts())
        )

    def _national_facts(self) -> list[DataFrame]:
        return [
            self.warehouse.read(Layer.MARTS, name)
            for name in ("fact_mortgage", "fact_supply")
        ]

    def _publish_and_check(self) -> None:
        dim_time = star.build_time_dimension(self.facts.read(), *self._national_facts())
        run_together(
            self.spark,
            partial(self.warehouse.store, Layer.MARTS, "dim_time", dim_time),
            partial(self.warehouse.publish, Layer.MARTS, "fact_listings", self.facts),
            partial(self.warehouse.publish, Layer.MARTS, star.LISTING_MART, self.mart),
        )
        check_star_keys(self.warehouse)


def _with_pull_week(df: DataFrame) -> DataFrame:
    return df.withColumn("pull_week", week_start("fetched_at"))


def _to_sightings(listings: DataFrame) -> DataFrame:
    sightings = listings.selectExpr(
        "*", "fetched_at AS seen_at", "bigint(NULL) AS sighting_id"
    )
    return get_monthly_sightings(
        sightings, "response_id", "entry_idx", *star.LISTING_FACT_INPUTS
    )


@job
def weekly_run(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    rebuild: bool = False,
    batches: int = 2,
) -> DataFrame:
    """Load new API pages into the star schema, check its keys and return the listing-price mart.

    Each page entry is treated as a sighting, and only the latest per listing and month is counted.
    The schema is first built from the snapshots if it does not exist or `rebuild` is set.
    """
    star_schema = WeeklyStar(Warehouse(spark, location))
    if rebuild or not star_schema.is_built():
        mortgage = star.fact_mortgage(spark, data_dir)
        supply = star.fact_supply(spark, data_dir)
        star_schema.rebuild(read_sightings(spark, data_dir), mortgage, supply)
    responses = read_table(spark, data_dir, "listing_responses")
    for batch in split_into_arrival_batches(responses, batches, arrived="fetched_at"):
        star_schema.load(batch)
    return star_schema.read()
