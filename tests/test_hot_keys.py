"""Tests that work stays distributed across tasks when the data is skewed by a hot key."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from regionmart.ingest.grid import ROWS_PER_CHUNK
from regionmart.ingest.rents import melt_rents
from regionmart.operators import running
from regionmart.operators.joins import lookup_join
from regionmart.quality import listings
from regionmart.storage.warehouse import Layer
from regionmart.streaming.deliveries import DeliveryLog
from tests.support import assert_same_rows, get_physical_plan

ROW_COUNT = 160_000

# Lower the size thresholds so that Spark treats the small test data like cluster-scale data.
SKEW_TEST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture(autouse=True)
def as_if_large(spark) -> Iterator[None]:
    for setting, value in SKEW_TEST_CONF.items():
        spark.conf.set(setting, value)
    yield
    for setting in SKEW_TEST_CONF:
        spark.conf.unset(setting)


@pytest.fixture
def crowded(spark) -> DataFrame:
    return spark.range(0, ROW_COUNT, numPartitions=8).withColumn(
        "key", expr("if(id < 50, id, 0)")
    )


def assert_no_partition_skew(df: DataFrame, expected_count: int = ROW_COUNT) -> None:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    assert len(partition_ids) == expected_count
    assert (
        max(partition_ids.value_counts().field("counts").to_pylist())
        < expected_count / 2
    )


def test_lookup_join_splits_hot_key_without_broadcast(crowded):
    joined_df = lookup_join(crowded, crowded.groupBy("key").count(), ["key"])
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_no_partition_skew(joined_df)


def test_large_sheet_is_melted_by_multiple_tasks(spark):
    sheet_rows_df = spark.range(9, 10 + 12 * ROWS_PER_CHUNK).selectExpr(
        "1L AS file_id",
        "'HUD RPI' AS sheet",
        "int(id) AS row_idx",
        "if(id = 9, array(NULL, '2024-01-31'), array('North', string(id))) AS cells",
    )
    melted_df = melt_rents(sheet_rows_df, spark.range(1, 2).toDF("file_id"))
    assert_no_partition_skew(melted_df, 12 * ROWS_PER_CHUNK)


def test_running_aggregates_split_hot_key_burst_across_tasks(crowded):
    burst_df = crowded.withColumn("moment", expr("if(id < 100, -id * 1000000000, id)"))
    df, block = running.split_into_blocks(burst_df, ["key"], col("moment"), limit=5_000)
    preceding_count = running.sum_before(lit(1))
    assert_no_partition_skew(
        running.with_running_aggregates(
            df, ["key"], "moment", block, earlier=preceding_count
        )
    )


def test_skewed_partition_is_written_by_multiple_tasks(warehouse, crowded):
    table = warehouse.table(Layer.RAW, "crowded", crowded.schema, ["key"])
    table.replace(crowded)
    assert len(table.read_partitions([(0,)]).inputFiles()) > 2
    assert len(table.read_partitions([(1,)]).inputFiles()) == 1


def test_skewed_backlog_period_is_logged_by_multiple_tasks(warehouse, crowded):
    log = DeliveryLog(
        warehouse, "crowded", "id bigint, key bigint", id_column="id", period="key"
    )
    log.accept(crowded.union(crowded), 0)
    assert log.table.read().count() == ROW_COUNT
    assert len(log.table.read_partitions([(0,)]).inputFiles()) > 2
    assert len(log.table.read_partitions([(1,)]).inputFiles()) == 1


@pytest.mark.parametrize("count", [20_000, 40_000])
def test_validation_parallelism_scales_with_sighting_count(spark, monkeypatch, count):
    monkeypatch.setattr(listings, "SIGHTINGS_PER_TASK", 2_000, raising=False)
    # Listing 0 has all but 49 sightings, in a week spanning two months. Its lowest ID is in February.
    sightings_df = spark.range(count).selectExpr(
        "id AS sighting_id",
        "if(id < 50, id, 0) AS listing_id",
        "to_timestamp_ntz(if(id % 2 = 0, '2024-02-01', '2024-01-29')) AS seen_at",
        "'North' AS region",
        "'asking' AS price_method",
        "id AS asking_price",
        "3 AS bedrooms",
        "DATE '2024-01-01' AS listed_on",
    )
    report_df = listings.validate_sightings(sightings_df.union(sightings_df))

    id_shuffle_pattern = r"hashpartitioning\((?:sighting|listing)_id#.*, (\d+)\), (\w+)"
    partition_counts, shuffle_origins = zip(
        *re.findall(id_shuffle_pattern, get_physical_plan(report_df))
    )
    assert min(map(int, partition_counts)) >= 2 * count / 2_000
    # AQE coalesces the partitions of any other kind of shuffle.
    assert set(shuffle_origins) == {"REPARTITION_BY_NUM"}

    rows_per_month = count // 2
    assert_same_rows(
        [row[:4] for row in report_df.collect() if row.failed],
        [
            (202401, "once_per_week", rows_per_month, rows_per_month - 25),
            (202402, "once_per_week", rows_per_month, rows_per_month - 25),
            (202402, "price_positive", rows_per_month, 1),
        ],
    )
