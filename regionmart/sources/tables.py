"""Schemas and batch and streaming readers for the input tables.

A data folder holds one `<table>.parquet` per table, either a single file or a folder of files.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from regionmart.errors import MissingRelationError
from regionmart.storage import files

SCHEMAS = {
    "workbook_files": (
        "file_id bigint, folder_id bigint, source string, file_name string, release_month date, "
        "landed_at timestamp_ntz"
    ),
    "sheet_rows": "file_id bigint, sheet string, sheet_pos int, row_idx int, cells array<string>",
    "workbook_uploads": (
        "upload_id bigint, source string, file_name string, uploaded_at timestamp_ntz, "
        "content binary"
    ),
    "raw_building_consents": (
        "period string, houses string, apartments string, retirement_units string, "
        "townhouses string, all_dwellings string, floor_area string, value string"
    ),
    "raw_mortgage_rates": "date string, term string, rate_pct string, series string",
    "raw_rental_index": (
        "region string, annual_change string, period string, rental_price_index string"
    ),
    "rental_updates": (
        "update_id bigint, landed_at timestamp_ntz, release_month date, region string, "
        "annual_change string, period string, rental_price_index string"
    ),
    "listing_snapshots": (
        "sighting_id bigint, listing_id bigint, seen_at timestamp_ntz, received_at timestamp_ntz, "
        "region string, property_type string, bedrooms int, floor_area_sqm int, "
        "price_method string, asking_price bigint, listed_on date, relisted_from bigint, "
        "headline string"
    ),
    "listing_responses": (
        "response_id bigint, fetched_at timestamp_ntz, http_status int, body string"
    ),
}

# A backlog is processed in micro-batches of about this size.
BYTES_PER_MICRO_BATCH = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    return files.join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingRelationError(f"Table {name} isn't at {path}.") from error
        raise


def require_columns(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise if the table is missing any declared columns, which would otherwise be read as null."""
    expected = read_table(spark, data_dir, name).columns
    actual = {
        column.lower()
        for column in spark.read.parquet(table_path(data_dir, name)).columns
    }
    if missing := [column for column in expected if column not in actual]:
        raise MissingRelationError(f"Table {name} lacks {', '.join(missing)}.")


def filter_landed_since(df: DataFrame, start_date: date | None) -> DataFrame:
    """Return the rows that landed on or after `start_date`, or all rows if it is None."""
    return df.where(f"landed_at >= TIMESTAMP_NTZ '{start_date}'") if start_date else df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_MICRO_BATCH,
) -> DataFrame:
    """Read the table as a stream that picks up new files as they arrive."""
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The file source only accepts folders and globs, so match a single file with a glob.
        path = files.join_path(data_dir, f"{{{name}}}.parquet")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # By default Spark skips files a week older than the newest; raise the limit to keep late files.
    return reader.option("maxFileAge", "36500d").parquet(path)
