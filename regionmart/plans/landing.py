"""Archive downloaded extracts, partitioned by source and load date."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    concat_ws,
    count,
    count_distinct,
    date_format,
    zeroifnull,
)

from regionmart.functions.periods import day_of
from regionmart.ingest.releases import RELEASED_SOURCES
from regionmart.jobs import job
from regionmart.operators.latest import latest, replace_groups
from regionmart.sources.tables import SCHEMAS, filter_landed_since, read_table
from regionmart.storage.table import Table
from regionmart.storage.warehouse import Layer, Warehouse

EXTRACT_KEY = ("folder_id", "source", "load_date")
LANDING_ORDER = ("landed_at", "file_id")


def get_archive_table(warehouse: Warehouse) -> Table:
    """Return the sheet row archive. An empty extract is stored as one row with a null sheet."""
    schema = (
        f"folder_id bigint, landed_at timestamp_ntz, {SCHEMAS['sheet_rows']}, "
        "source string, load_date date"
    )
    return warehouse.table(Layer.LAKE, "downloads", schema, ["source", "load_date"])


def downloads(files: DataFrame) -> DataFrame:
    """Return the downloaded files with their `load_date`, excluding manually saved files."""
    return files.where(col("source").isin(*RELEASED_SOURCES)).select(
        "folder_id", "source", day_of("landed_at").alias("load_date"), *LANDING_ORDER
    )


def land_downloads(archive: Table, files: DataFrame, sheet_rows: DataFrame) -> None:
    """Upsert downloads into the archive, keeping the latest per folder, source and load date."""
    latest_files = latest(downloads(files), EXTRACT_KEY, LANDING_ORDER)
    empty_files = latest_files.join(
        sheet_rows.select("file_id").distinct(), "file_id", "left_anti"
    )
    incoming = sheet_rows.join(latest_files, "file_id").unionByName(
        empty_files, allowMissingColumns=True
    )
    if not archive.exists():
        archive.replace_partitions(incoming)
        return
    merge_fn = partial(
        replace_groups, keys=EXTRACT_KEY, version=LANDING_ORDER, offered=latest_files
    )
    archive.merge(incoming, merge_fn, archive.partitions_of(latest_files))


def summarise_archive(archive: Table) -> DataFrame:
    """Return one row per archived extract, with its name and its sheet, row and cell counts."""
    extract_name = concat_ws("_", "source", date_format("load_date", "yyyyMMdd"))
    return (
        archive.read()
        .withColumn("filled", array_size(array_compact("cells")))
        .groupBy(*EXTRACT_KEY, "file_id")
        .agg(
            count_distinct("sheet").alias("sheet_count"),
            count("row_idx").alias("row_count"),
            zeroifnull(F.sum("filled")).alias("cell_count"),
        )
        .withColumn("extract_name", extract_name)
        .select(
            *EXTRACT_KEY,
            "extract_name",
            "file_id",
            "sheet_count",
            "row_count",
            "cell_count",
        )
    )


@job
def land_raw_extracts(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    since: date | None = None,
    repeat: bool = True,
) -> DataFrame:
    """Archive all downloads, or those landed `since` a date, and return an archive summary.

    With `repeat`, the latest day is landed again so that the counts demonstrate idempotency.
    """
    files = filter_landed_since(read_table(spark, data_dir, "workbook_files"), since)
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    archive = get_archive_table(Warehouse(spark, location))
    land_downloads(archive, files, sheet_rows)
    if repeat:
        latest_load_date = downloads(files).agg(F.max("load_date")).first()[0]
        land_downloads(
            archive, filter_landed_since(files, latest_load_date), sheet_rows
        )
    return summarise_archive(archive)
