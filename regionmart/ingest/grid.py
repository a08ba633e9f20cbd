"""Extract tables from landed sheets, which are stored as one array of string cells per row.

Every sheet parser works in two steps. First, each sheet is aggregated to its *layout*: the header
cells and `key_col`, the leftmost column with a value below the header. The layout is then joined
back to the sheet's rows. The join key includes the file and the row chunk (`stretch`), which avoids
skew by spreading very long sheets across tasks. A typical sheet needs only one copy of its layout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    get,
    lit,
    nullif,
    transform,
    when,
)

from regionmart.sources.tables import read_table

ROWS_PER_CHUNK = 16_384


@dataclass(frozen=True)
class TableLocation:
    """Location of a table in a workbook: the sheet name and 0-based header row index."""

    sheet: str
    header_row: int


def landed(
    spark: SparkSession, data_dir: str, source: str
) -> tuple[DataFrame, DataFrame]:
    """Return the sheet rows and `file_id` values of all landed files for a source."""
    files = read_table(spark, data_dir, "workbook_files").where(col("source") == source)
    return filter_by_files(
        read_table(spark, data_dir, "sheet_rows"), files
    ), files.select("file_id")


def filter_by_files(sheet_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Filter rows to the given files, since parsers detect a layout for every input file."""
    return sheet_rows.join(files.select("file_id"), "file_id", "left_semi")


def cell(col_idx: Column | str) -> Column:
    """Return the cell at a 0-based column index, or null if out of bounds."""
    return get("cells", col_idx)


def position(cells: Column | str, text: Column | str) -> Column:
    """Return the 0-based index of the first cell equal to `text`, or null if not found."""
    return nullif(array_position(cells, text), lit(0)).cast("int") - 1


def first_non_null_value() -> Column:
    """Return the row's first non-null cell, which is nearly always in the first two columns."""
    non_null_values = array_except("cells", array(lit(None).cast("string")))
    return coalesce(get("cells", 0), get("cells", 1), get(non_null_values, 0))


def first_non_null_index() -> Column:
    """Return the column index of the row's first non-null cell, or null for a blank row."""
    fallback_idx = array_position("cells", first_non_null_value()).cast("int") - 1
    return when(get("cells", 0).isNotNull(), 0).otherwise(fallback_idx)


def stretch() -> Column:
    return floor(col("row_idx") / ROWS_PER_CHUNK)


def filter_by_sheet(sheet_rows: DataFrame, location: TableLocation) -> DataFrame:
    return sheet_rows.where(col("sheet") == location.sheet).select(
        "file_id", "row_idx", "cells"
    )


def filter_below_header(sheet_rows: DataFrame, location: TableLocation) -> DataFrame:
    return filter_by_sheet(sheet_rows, location).where(
        col("row_idx") > location.header_row
    )


def detect_layouts(sheet_rows: DataFrame, location: TableLocation) -> DataFrame:
    """Return `header`, `key_col` and `stretches` for each file with rows in the given sheet."""
    row_idx = col("row_idx")
    row_metadata = filter_by_sheet(sheet_rows, location).select(
        "file_id",
        when(row_idx == location.header_row, col("cells")).alias("header"),
        when(row_idx > location.header_row, first_non_null_index()).alias("key_col"),
        stretch().alias("stretch"),
    )
    return row_metadata.groupBy("file_id").agg(
        F.max("header").alias("header"),
        F.min("key_col").alias("key_col"),
        collect_set("stretch").alias("stretches"),
    )


def clean_non_key_headers(clean_fn) -> Column:
    """Apply `clean_fn` to a layout's headers, setting the key column's header to null."""
    return transform(
        "header",
        lambda text, col_idx: when(~col_idx.eqNullSafe(col("key_col")), clean_fn(text)),
    )


def with_layout(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join sheet rows to their layouts, using all common columns as join keys.

    Both sides grow with the archive, so a sort-merge join is hinted. Otherwise Spark would
    broadcast highly compressible sheet rows and unpivot them in the few tasks holding the layouts.
    """
    rows = rows.withColumn("stretch", stretch())
    layouts = layouts.withColumn("stretch", explode("stretches")).drop("stretches")
    join_keys = [name for name in rows.columns if name in layouts.columns]
    return rows.join(layouts.hint("merge"), join_keys)
