"""Publish the warehouse models to the catalog and build a data dictionary from its metadata."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from regionmart.descriptions import MODEL_COLUMNS
from regionmart.jobs import job
from regionmart.models.affordability import MART
from regionmart.models.staging import STAGING_MODELS
from regionmart.operators.columns import union_by_name
from regionmart.plans.builds import build_layers
from regionmart.plans.listings import merged_weeks
from regionmart.plans.rent_updates import (
    RefreshableMart,
    get_latest_updates,
    refresh_mart,
    updated_series,
)
from regionmart.sources.tables import read_table, stream_table
from regionmart.storage.parallel import run_together
from regionmart.storage.scratch import cached
from regionmart.storage.warehouse import Layer, Warehouse
from regionmart.streaming.listings import ListingFacts

Relation = tuple[Layer, str]


def publish_models(warehouse: Warehouse, data_dir: str) -> list[Relation]:
    """Refresh the batch, incremental and streaming models, and register each in the catalog.

    The current mart starts as a copy of the batch mart and gets the same updates as the series.
    """
    spark = warehouse.spark
    listing_facts = ListingFacts(warehouse)

    def build_and_refresh(updates: DataFrame) -> RefreshableMart:
        build_layers(warehouse, data_dir)
        base_mart = warehouse.read(Layer.MARTS, MART)
        return refresh_mart(warehouse, data_dir, built=base_mart, offered=updates)

    with cached(
        get_latest_updates(read_table(spark, data_dir, "rental_updates"))
    ) as updates:
        series, mart, weekly_listings, _ = run_together(
            spark,
            partial(updated_series, warehouse, data_dir, offered=updates),
            partial(build_and_refresh, updates),
            partial(merged_weeks, warehouse, data_dir),
            partial(
                listing_facts.catch_up,
                stream_table(spark, data_dir, "listing_snapshots"),
            ),
        )
    # A table with no new data wasn't written, so it may not be registered in this catalog yet.
    updated_tables = {
        "rental_series": series.readings,
        "mart_affordability_current": mart.table,
        "weekly_listings": weekly_listings.table,
        "fact_listings_current": listing_facts.facts,
    }
    for name, table in updated_tables.items():
        warehouse.publish(Layer.MARTS, name, table)
    views = [(Layer.STAGING, model.name) for model in STAGING_MODELS]
    return views + [(Layer.MARTS, name) for name in (MART, *updated_tables)]


def build_data_dictionary(
    warehouse: Warehouse, relations: Iterable[Relation]
) -> DataFrame:
    """Return one row per public column of each relation, scanning each relation once."""
    catalog = warehouse.spark.catalog

    def describe_columns(layer: Layer, name: str) -> DataFrame:
        qualified_name = warehouse.relation(layer, name)
        kind = (
            "view" if catalog.getTable(qualified_name).tableType == "VIEW" else "table"
        )
        # The schema has the catalog's types and comments; `listColumns` would run Spark jobs.
        df = warehouse.spark.table(qualified_name)
        column_entries = (
            struct(
                lit(name).alias("relation"),
                lit(field.name).alias("column_name"),
                lit(kind).alias("kind"),
                lit(field.dataType.simpleString()).alias("data_type"),
                lit(qualified_name).alias("qualified_name"),
                lit(field.metadata.get("comment")).alias("description"),
                count("*").alias("row_count"),
                (count("*") - count(field.name)).alias("null_count"),
            )
            for field in df.schema
            if field.name in MODEL_COLUMNS[name]
        )
        column_stats = df.agg(array(*column_entries).alias("columns"))
        return column_stats.select(inline("columns"))

    return union_by_name(describe_columns(*relation) for relation in relations)


@job
def warehouse_catalog(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update and publish the staging views and the main tables, and return their data dictionary.

    Each column is listed with its type and description from the catalog, its relation's qualified
    name, and the row and null counts from querying that name.
    """
    warehouse = Warehouse(spark, location)
    return build_data_dictionary(warehouse, publish_models(warehouse, data_dir))
