"""Import a folder of downloaded workbooks into the two input tables of the monthly job.

Workbooks are stored at `<root>/<source>/<name>.xlsx`, or at `<root>/<number>/<source>/<name>.xlsx`
when there are several independent runs. The file name identifies the release month or rate series.
Saved extracts, named `<source>_<yyyyMMdd>.xlsx`, and rate workbooks may be in any folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    split_part,
    try_to_date,
    when,
    zeroifnull,
)

from regionmart.functions.periods import month_start
from regionmart.ingest.registry import SOURCES
from regionmart.ingest.releases import (
    RATE_FILE_STEMS,
    RELEASED_SOURCES,
    ReleaseWindow,
    month_in_name,
)
from regionmart.jobs import job
from regionmart.sources.tables import SCHEMAS, table_path
from regionmart.sources.workbooks import (
    to_sheet_rows,
    decode_uploads,
    unreadable_uploads,
)
from regionmart.storage.scratch import checkpoint_to_parquet
from regionmart.storage.table import Table
from regionmart.storage.warehouse import Layer, Warehouse
from regionmart.vocabulary import RATES

EXTRACT_NAME_PATTERN = rf"^({'|'.join(RELEASED_SOURCES)})_(\d{{8}})\.xlsx$"


def _infer_source(folder: Column, file_name: Column) -> Column:
    return (
        when(folder.isin(*SOURCES), folder)
        .when(
            file_name.rlike(EXTRACT_NAME_PATTERN),
            regexp_extract(file_name, EXTRACT_NAME_PATTERN, 1),
        )
        .when(file_name.rlike("|".join(RATE_FILE_STEMS.values())), RATES)
    )


def _infer_release_month(file_name: Column) -> Column:
    """Parse the release month. Extracts omit it, so assume the latest possible when saved."""
    saved_on = try_to_date(
        regexp_extract(file_name, EXTRACT_NAME_PATTERN, 2), "yyyyMMdd"
    )
    latest_release = month_start(add_months(saved_on, -ReleaseWindow().first_lag))
    return coalesce(month_in_name(file_name), latest_release)


def read_workbook_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read the `content` and path metadata of every workbook with a known source under `root`.

    File IDs are non-deterministic, so the result must be materialised before it is reused.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.xlsx"
    )

    def path_segment(from_end: int) -> Column:
        return split_part("path", lit("/"), lit(-from_end))

    file_name = path_segment(1)
    source = _infer_source(path_segment(2), file_name)
    workbooks = reader.load(root).where(source.isNotNull())
    return workbooks.select(
        monotonically_increasing_id().alias("file_id"),
        zeroifnull(path_segment(3).try_cast("bigint")).alias("folder_id"),
        source.alias("source"),
        file_name.alias("file_name"),
        when(source.isin(*RELEASED_SOURCES), _infer_release_month(file_name)).alias(
            "release_month"
        ),
        col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        "content",
    )


@job
def import_workbooks(spark: SparkSession, data_dir: str, location: str) -> DataFrame:
    """Import a folder of XLSX files into the warehouse's `lake`, a data folder for `monthly_run`.

    Overwrites any previous import. Returns one row per file; unreadable files have a `reason`
    and produce no sheet rows.
    """
    workbooks = checkpoint_to_parquet(read_workbook_folder(spark, data_dir))
    uploads = workbooks.withColumnRenamed("file_id", "upload_id")
    decoded = checkpoint_to_parquet(decode_uploads(uploads, custom_dates=True))

    lake_dir = Warehouse(spark, location).folder(Layer.LAKE)
    # Write the file list last so that it never references sheets that have not been written yet.
    for name, df in {
        "sheet_rows": to_sheet_rows(decoded),
        "workbook_files": workbooks,
    }.items():
        Table(spark, table_path(lake_dir, name), SCHEMAS[name]).replace(df)

    read_errors = unreadable_uploads(decoded).selectExpr(
        "upload_id AS file_id", "reason"
    )
    return workbooks.drop("content").join(read_errors, "file_id", "left")
