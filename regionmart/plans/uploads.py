"""Ingest workbooks uploaded as binary content."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import DateType

from regionmart.ingest.registry import SOURCES, Source
from regionmart.jobs import job
from regionmart.operators.columns import union_by_name
from regionmart.sources.tables import read_table
from regionmart.sources.workbooks import (
    to_sheet_rows,
    decode_uploads,
    to_typed_cells,
    unreadable_uploads,
)
from regionmart.storage.parallel import run_together
from regionmart.storage.warehouse import Layer, Warehouse

QUARANTINE = "upload_quarantine"
UNKNOWN_SOURCE = "unknown_source"


def _decode_and_store(warehouse: Warehouse, uploads: DataFrame) -> DataFrame:
    """Decode the uploads and store the result for downstream reuse, as decoding is expensive."""
    return warehouse.store(Layer.LAKE, "decoded_uploads", decode_uploads(uploads))


def ingest_uploads(warehouse: Warehouse, uploads: DataFrame) -> DataFrame:
    """Decode and clean the uploads into one raw table per source, and summarise each upload."""
    is_known_source = col("source").isin(*SOURCES)
    decoded = _decode_and_store(warehouse, uploads.where(is_known_source))

    def load_source(source: Source) -> DataFrame:
        matches_source = col("source") == source.name
        files = uploads.where(matches_source).selectExpr("upload_id AS file_id")
        cleaned = source.clean(to_sheet_rows(decoded.where(matches_source)), files)
        stored = warehouse.store(
            Layer.RAW,
            f"uploaded_{source.name}",
            cleaned.withColumnRenamed("file_id", "upload_id"),
        )
        date_columns = [
            field.name
            for field in stored.schema
            if isinstance(field.dataType, DateType)
        ]
        return stored.selectExpr(
            "upload_id", "row_idx", *(f"{name} AS day" for name in date_columns[:1])
        )

    unknown = uploads.where(~is_known_source).withColumn("reason", lit(UNKNOWN_SOURCE))
    rejected = union_by_name(
        [unknown.select("upload_id", "source", "reason"), unreadable_uploads(decoded)]
    )
    quarantined, *loaded = run_together(
        warehouse.spark,
        partial(warehouse.quarantine, QUARANTINE, rejected),
        *(partial(load_source, source) for source in SOURCES.values()),
    )
    status = (
        when(F.max("reason") == UNKNOWN_SOURCE, UNKNOWN_SOURCE)
        .when(count("reason") > 0, "unreadable")
        .when(count("row_idx") == 0, "empty")
        .otherwise("loaded")
    )
    all_uploads = uploads.select(
        "upload_id", "source", lit(None).cast("date").alias("day")
    )
    return (
        union_by_name([all_uploads, quarantined, *loaded])
        .groupBy("upload_id")
        .agg(
            F.max("source").alias("source"),
            status.alias("status"),
            count("row_idx").alias("row_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


@job
def workbook_decode(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the typed cells of every readable upload and quarantine the others with a reason.

    Each row is one text, numeric or date cell. Formula cells yield their cached result.
    """
    warehouse = Warehouse(spark, location)
    decoded = _decode_and_store(
        warehouse, read_table(spark, data_dir, "workbook_uploads")
    )
    warehouse.quarantine("unreadable_uploads", unreadable_uploads(decoded))
    return to_typed_cells(decoded)


@job
def ingest_uploaded_workbooks(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load all uploads into raw tables, overwriting any previous load, and summarise each upload.

    An upload's status is 'unknown_source', 'unreadable', 'empty' or 'loaded'.
    """
    uploads = read_table(spark, data_dir, "workbook_uploads")
    return ingest_uploads(Warehouse(spark, location), uploads)
