"""Jobs that build the warehouse layers and the star schema from already loaded raw tables."""

from __future__ import annotations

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
    lit,
    zeroifnull,
)

from regionmart.errors import KeyViolationError
from regionmart.jobs import job
from regionmart.models import star
from regionmart.models.affordability import MART, affordability, store_mart
from regionmart.models.staging import STAGING_MODELS
from regionmart.operators.columns import explode_literals, single_row, union_by_name
from regionmart.storage.parallel import run_together
from regionmart.storage.warehouse import Layer, Warehouse

STAR_KEYS = {
    "dim_time": ("date_id",),
    "fact_supply": ("date_id", "dwelling_type"),
    "fact_mortgage": ("date_id", "term", "series"),
    "fact_listings": ("date_id", "region"),
    star.LISTING_MART: ("date_id", "region"),
}


def build_layers(warehouse: Warehouse, data_dir: str) -> None:
    """Register the raw tables, publish the staging views over them and write the mart."""
    staging_dfs = [
        model.publish_over_folder(warehouse, data_dir) for model in STAGING_MODELS
    ]
    store_mart(warehouse, affordability(*staging_dfs))


def build_layer_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the type and size of every relation that `build_layers` publishes."""

    def describe_relation(layer: Layer, name: str) -> DataFrame:
        df = warehouse.read(layer, name)
        catalog_entry = warehouse.spark.catalog.getTable(
            warehouse.relation(layer, name)
        )
        is_view = catalog_entry.tableType == "VIEW"
        return (
            df.groupBy(*df.columns)
            .count()
            .agg(
                lit(name).alias("relation"),
                lit(layer.name).alias("layer"),
                lit("view" if is_view else "table").alias("kind"),
                zeroifnull(F.sum("count")).alias("row_count"),
                count("*").alias("distinct_rows"),
                lit(len(df.columns)).alias("column_count"),
            )
        )

    return union_by_name(
        [
            *(
                describe_relation(Layer.RAW, model.raw_table)
                for model in STAGING_MODELS
            ),
            *(describe_relation(Layer.STAGING, model.name) for model in STAGING_MODELS),
            describe_relation(Layer.MARTS, MART),
        ]
    )


def build_star(warehouse: Warehouse, data_dir: str) -> None:
    """Write the three fact tables, then build the time dimension and the mart from them."""
    spark = warehouse.spark

    def write_in_parallel(**tables: DataFrame) -> list[DataFrame]:
        writes = (
            partial(warehouse.store, Layer.MARTS, *table) for table in tables.items()
        )
        return run_together(spark, *writes)

    facts = write_in_parallel(
        fact_listings=star.fact_listings(spark, data_dir),
        fact_mortgage=star.fact_mortgage(spark, data_dir),
        fact_supply=star.fact_supply(spark, data_dir),
    )
    write_in_parallel(
        dim_time=star.build_time_dimension(*facts),
        **{star.LISTING_MART: star.listing_affordability(*facts)},
    )


def check_star_keys(warehouse: Warehouse) -> DataFrame:
    """Write each star table's size and key violation counts, and raise on any violation."""
    months = (
        warehouse.read(Layer.MARTS, "dim_time")
        .selectExpr("date_id AS known_month")
        .distinct()
    )

    def count_rows_per_key(name: str) -> DataFrame:
        key_counts = warehouse.read(Layer.MARTS, name).groupBy(*STAR_KEYS[name]).count()
        return key_counts.select(lit(name).alias("table_name"), "date_id", "count")

    table_names = single_row(warehouse.spark).select(
        explode_literals(STAR_KEYS).alias("table_name")
    )
    # The dimension has one row per month, so it is safe to broadcast.
    report = (
        union_by_name([*map(count_rows_per_key, STAR_KEYS), table_names])
        .join(broadcast(months), col("date_id") == col("known_month"), "left")
        .groupBy("table_name")
        .agg(
            zeroifnull(F.sum("count")).alias("row_count"),
            count_distinct("date_id").alias("month_count"),
            F.min("date_id").alias("first_date_id"),
            F.max("date_id").alias("last_date_id"),
            F.sum(expr("if(known_month IS NULL, zeroifnull(count), 0)")).alias(
                "orphan_rows"
            ),
            count_if(col("count") > 1).alias("repeated_keys"),
        )
    )
    stored_report = warehouse.store(Layer.AUDIT, "star_key_checks", report)
    if violation := stored_report.where("orphan_rows > 0 OR repeated_keys > 0").first():
        raise KeyViolationError(f"Key check failed: {violation.asDict()}")
    return stored_report


@job
def warehouse_build(
    spark: SparkSession, data_dir: str, location: str | None = None, repeat: bool = True
) -> DataFrame:
    """Build the raw, staging and mart layers and return an inventory of their relations.

    With `repeat` the build runs twice, so the counts show that it is idempotent.
    """
    warehouse = Warehouse(spark, location)
    build_layers(warehouse, data_dir)
    if repeat:
        build_layers(warehouse, data_dir)
    return build_layer_inventory(warehouse)


@job
def star_schema_build(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build and write the star schema, and return its key checks with one row per table.

    The job fails on duplicate keys or on months missing from the time dimension.
    """
    warehouse = Warehouse(spark, location)
    build_star(warehouse, data_dir)
    return check_star_keys(warehouse)
