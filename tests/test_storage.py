"""Tests for table storage, the warehouse and the shared checkpoint directory."""

from __future__ import annotations

from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from regionmart.errors import MissingRelationError
from regionmart.operators.latest import upsert
from regionmart.storage.parallel import run_together
from regionmart.storage.scratch import checkpoint_to_parquet, get_checkpoint_folder
from regionmart.storage.table import Table
from regionmart.storage.warehouse import NAME_SETTING, Layer, Warehouse
from tests.support import Stop, assert_same_rows, get_file_mtimes, frame, stopping

SCHEMA = "key string, version int, month int"
STORED_ROWS = [("a", 1, 1), ("b", 1, 1), ("c", 1, 2), ("d", 1, None)]

newest = partial(upsert, keys=["key"], order=["version"])


@pytest.fixture
def rows(spark):
    return lambda *records: frame(spark, SCHEMA, records)


@pytest.fixture
def table(warehouse, rows) -> Table:
    table = warehouse.table(Layer.MARTS, "example", SCHEMA, ["month"])
    table.replace(rows(*STORED_ROWS))
    return table


def test_unwritten_table_reads_as_empty(warehouse):
    df = warehouse.table(Layer.RAW, "unwritten", SCHEMA, ["month"]).read()
    assert (df.columns, df.collect()) == (["key", "version", "month"], [])


def test_replace_overwrites_all_existing_rows(table, rows):
    table.replace(rows(("e", 1, 3)))
    assert_same_rows(table.read(), [("e", 1, 3)])


def test_replace_partitions_preserves_other_partitions(table, rows):
    table.replace_partitions(rows(("e", 1, 1)))
    table.replace_partition((2,), rows())
    assert_same_rows(table.read(), [("e", 1, 1), ("d", 1, None)])


def test_merge_rewrites_only_affected_partitions(table, rows):
    mtimes_before = get_file_mtimes(f"{table.path}/month=2")
    table.merge(rows(("a", 2, 1), ("d", 2, None), ("e", 1, 3)), newest)
    assert_same_rows(
        table.read(), [("a", 2, 1), *STORED_ROWS[1:3], ("d", 2, None), ("e", 1, 3)]
    )
    assert mtimes_before and get_file_mtimes(f"{table.path}/month=2") == mtimes_before


def test_merge_empties_partition_when_all_its_rows_move(table, rows):
    table.merge(rows(("c", 2, 3)), newest, [(2,), (3,)])
    assert_same_rows(table.read().where("key = 'c'"), [("c", 2, 3)])


def test_merge_interrupted_during_overwrite_loses_no_rows(table, rows):
    with stopping(Table, "replace_partitions"):
        table.merge(rows(("a", 2, 1)), newest)
    table.empty_partitions([(1,)])

    table.merge(rows(("a", 2, 1)), newest)
    assert_same_rows(table.read(), [("a", 2, 1), *STORED_ROWS[1:]])


def test_replace_discards_interrupted_merge(table, rows):
    with stopping(Table, "replace_partitions"):
        table.merge(rows(("a", 2, 1)), newest)
    table.replace(rows(("e", 1, 3)))
    table.recover()
    assert_same_rows(table.read(), [("e", 1, 3)])


def test_replace_keeping_stages_only_retained_rows_and_recovers_them_after_failure(
    warehouse, rows
):
    table = warehouse.table(Layer.RAW, "example", SCHEMA)
    table.replace(rows(*STORED_ROWS))
    failing_df = rows(("e", 1, 3)).withColumn("key", raise_error("stopped"))
    with pytest.raises(Exception, match="stopped"):
        table.replace_keeping(table.read().where("key = 'a'"), failing_df)

    table.recover()
    table.replace_keeping(table.read().where("key = 'a'"), rows(("e", 1, 3)))
    table.recover()
    assert_same_rows(table.read(), [STORED_ROWS[0], ("e", 1, 3)])
    assert table.spark.read.parquet(f"{table.path}.staged/rows").count() == 1


def test_store_registers_table_in_catalog_and_allows_schema_changes(spark, tmp_path):
    spark.conf.set(NAME_SETTING, "housing")
    try:
        warehouse = Warehouse(spark, str(tmp_path / "it's here"))
        temp_warehouse = Warehouse(spark)
    finally:
        spark.conf.unset(NAME_SETTING)
    assert temp_warehouse.name != "housing"

    warehouse.store(Layer.MARTS, "example", spark.range(5), "It's an example.")
    assert (
        spark.catalog.getTable("housing_marts.example").description
        == "It's an example."
    )
    warehouse.store(Layer.MARTS, "example", spark.range(1).selectExpr("'new' AS text"))
    assert_same_rows(spark.sql("SELECT text FROM housing_marts.example"), [("new",)])


def test_table_is_readable_without_catalog_entry(spark, warehouse):
    warehouse.store(Layer.MARTS, "example", spark.range(2))
    reopened = Warehouse(spark, warehouse.location, name="never_published")
    assert reopened.read(Layer.MARTS, "example").count() == 2
    with pytest.raises(MissingRelationError, match="marts.absent"):
        reopened.read(Layer.MARTS, "absent")


def test_warehouse_rejects_directory_with_unrelated_contents(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    with pytest.raises(FileExistsError, match="isn't a warehouse"):
        Warehouse(spark, str(tmp_path))


def test_checkpoints_use_configured_checkpoint_dir(spark):
    checkpoint_files = checkpoint_to_parquet(spark.range(3)).inputFiles()
    assert checkpoint_files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in checkpoint_files
    )


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_parallel_action_error_is_raised_after_other_actions_finish(spark):
    def fail() -> None:
        raise Stop

    counts = []
    with pytest.raises(Stop):
        run_together(spark, fail, lambda: counts.append(spark.range(3).count()))
    assert counts == [3]
