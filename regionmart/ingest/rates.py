"""Unpivot mortgage rate workbooks, which have one row per month and one column per series code.

The data sheet and its header row vary between workbooks, so both are detected. A second sheet in
each workbook maps series codes to terms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    get,
    isnull,
    lit,
    lower,
    max_by,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from regionmart.functions.text import as_date, stripped
from regionmart.ingest import grid
from regionmart.jobs import job
from regionmart.operators.columns import duplicate_rows_if, with_columns_no_pushdown
from regionmart.vocabulary import RATES

# The preferred sheet, and the fallback header row used when none is detected.
PLACE = grid.TableLocation(sheet="Data", header_row=4)
DATE_HEADER = "date"

DEFINITIONS_LOCATION = grid.TableLocation(sheet="Series Definitions", header_row=0)
CODE_HEADER = "Series Id"
LABEL_HEADER = "Series"
DEFINITION_PARTITIONS = 16

UNNAMED_PREFIX = "Unnamed: "

LAYOUT_COLUMNS = (
    "sheet string, header_row int, header_found boolean, key_col int, stretches array<bigint>, "
    "terms array<string>, raw_codes array<string>"
)


def has_date_header(cells: str) -> Column:
    """Check whether a row contains the "date" cell that identifies a header."""
    return exists(cells, lambda text: lower(stripped(text)).eqNullSafe(DATE_HEADER))


def _summarise_row_groups(
    sheet_rows: DataFrame, place: grid.TableLocation
) -> DataFrame:
    """Aggregate each sheet's rows by chunk and first non-null column.

    The few possible header rows are also emitted individually as `candidate`. Including it in the
    grouping key keeps all aggregates numeric, so the single pass over all rows needs no sort.
    """
    contains_date_text = lower(concat_ws("", "cells")).contains(DATE_HEADER)
    is_header_candidate = contains_date_text | (col("row_idx") == place.header_row)
    return (
        sheet_rows.withColumn("is_copy", duplicate_rows_if(is_header_candidate))
        .groupBy(
            "file_id",
            "sheet",
            grid.stretch().alias("stretch"),
            grid.first_non_null_index().alias("col_idx"),
            when(col("is_copy"), struct("row_idx", "cells")).alias("candidate"),
        )
        .agg(F.min("sheet_pos").alias("sheet_pos"), F.max("row_idx").alias("last_row"))
    )


def rate_layouts(sheet_rows: DataFrame, place: grid.TableLocation = PLACE) -> DataFrame:
    """Detect each file's data sheet layout, including `sheet`, `header_row` and `header_found`.

    Uses the preferred sheet, falling back to the first. The header is the first row with a "date"
    cell. Its position is only known after aggregation, so the last row starting in each column is
    tracked in the same pass, which allows `key_col` to be derived without a second scan.
    """
    header = when(
        ~col("assumed") | (col("candidate.row_idx") == place.header_row),
        struct("assumed", "candidate.row_idx", "candidate.cells"),
    )
    row_start = when(isnull("candidate"), struct("col_idx", "last_row"))
    sheet_summaries = (
        _summarise_row_groups(sheet_rows, place)
        .withColumn("assumed", ~has_date_header("candidate.cells"))
        .groupBy("file_id", "sheet")
        .agg(
            F.min("sheet_pos").alias("sheet_pos"),
            F.min(header).alias("header"),
            collect_list(row_start).alias("starts"),
            collect_set("stretch").alias("stretches"),
        )
    )
    header_row = coalesce("header.row_idx", lit(place.header_row))
    body_row_starts = F.filter("starts", lambda start: start["last_row"] > header_row)
    layout = struct(
        (col("sheet") != place.sheet).alias("is_fallback"),
        "sheet_pos",
        "sheet",
        header_row.alias("header_row"),
        col("header.assumed").eqNullSafe(False).alias("header_found"),
        col("header.cells").alias("header"),
        array_min(body_row_starts["col_idx"]).alias("key_col"),
        "stretches",
    )
    selected_layouts = sheet_summaries.groupBy("file_id").agg(
        F.min(layout).alias("layout")
    )
    return selected_layouts.select("file_id", "layout.*").drop(
        "is_fallback", "sheet_pos"
    )


def extract_series_definitions(sheet_rows: DataFrame) -> DataFrame:
    """Return the `label` per file and series `code`, keeping the last of any duplicates.

    The sheet is scanned once. Long sheets span partitions, so the header is replicated to each.
    """
    is_header = col("row_idx") == DEFINITIONS_LOCATION.header_row
    positions = array(
        *(grid.position("cells", header) for header in (CODE_HEADER, LABEL_HEADER))
    )
    row_partition = array((grid.stretch() % DEFINITION_PARTITIONS).cast("int"))
    partitions = when(is_header, lit(list(range(DEFINITION_PARTITIONS)))).otherwise(
        row_partition
    )
    code, label = (grid.cell(get("columns", idx)) for idx in (0, 1))
    return (
        grid.filter_by_sheet(sheet_rows, DEFINITIONS_LOCATION)
        .where(col("row_idx") >= DEFINITIONS_LOCATION.header_row)
        .withColumns(
            {
                "columns": when(is_header, positions),
                "cells": when(~is_header, col("cells")),
            }
        )
        .withColumn("part", explode(partitions))
        .withColumn(
            "columns", F.max("columns").over(Window.partitionBy("file_id", "part"))
        )
        .where(code.isNotNull() & label.isNotNull())
        .select(
            "file_id",
            "row_idx",
            stripped(code).alias("code"),
            stripped(label).alias("label"),
        )
        .groupBy("file_id", "code")
        .agg(
            max_by("label", "row_idx").alias("label"), count("*").alias("times_defined")
        )
    )


def detect_labelled_layouts(
    sheet_rows: DataFrame, files: DataFrame, place: grid.TableLocation = PLACE
) -> DataFrame:
    """Return the given files' layouts with per-column `terms` and unlabelled `raw_codes`.

    Codes are looked up once per header cell, not once per rate.
    """
    layouts = rate_layouts(sheet_rows, place).join(files, "file_id")
    passthrough_cols = [name for name in layouts.columns if name != "header"]
    headers = layouts.select(
        *passthrough_cols, posexplode_outer("header").alias("col_idx", "code")
    )
    term = struct("col_idx", coalesce("label", "code").alias("term"))
    is_unlabelled = isnull("label") & (col("col_idx") > col("key_col"))
    return (
        headers.join(
            extract_series_definitions(sheet_rows), ["file_id", "code"], "left"
        )
        .groupBy(*passthrough_cols)
        .agg(
            sort_array(collect_list(term))["term"].alias("terms"),
            sort_array(collect_set(when(is_unlabelled, col("code")))).alias(
                "raw_codes"
            ),
        )
    )


def extract_dated_rows(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return data sheet body rows that start with a `date`, joined to their file's layout."""
    rows = sheet_rows.select("file_id", "sheet", "row_idx", "cells")
    dated_rows = (
        with_columns_no_pushdown(
            rows.withColumn("date", grid.first_non_null_value()), date=as_date("date")
        )
        .where("date IS NOT NULL")
        .withColumn("key_col", grid.first_non_null_index())
    )
    return grid.with_layout(dated_rows, layouts).where("row_idx > header_row")


def melt_rate_cells(
    dated_rows: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per non-null rate cell, labelled with its column's term.

    Expects the output of `extract_dated_rows` called with labelled layouts.
    """
    fallback_term = concat(lit(UNNAMED_PREFIX), col("col_idx").cast("string"))
    term = coalesce(get("terms", "col_idx"), fallback_term)
    return (
        dated_rows.select("*", posexplode("cells").alias("col_idx", "rate_pct"))
        .where("col_idx > key_col AND rate_pct IS NOT NULL")
        .select(
            *passthrough_cols,
            "row_idx",
            "col_idx",
            "date",
            term.alias("term"),
            "rate_pct",
        )
    )


def melt_rates(
    sheet_rows: DataFrame, files: DataFrame, place: grid.TableLocation = PLACE
) -> DataFrame:
    """Unpivot the dated rows of the given files' data sheets to one row per non-null rate cell.

    `rate_pct` remains a string, and `term` falls back to the series code if it has no definition.
    The columns of `files` are passed through.
    """
    layouts = detect_labelled_layouts(sheet_rows, files, place)
    return melt_rate_cells(extract_dated_rows(sheet_rows, layouts), files.columns)


def extract_rate_dates(sheet_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return `file_id` and `date` for rows with a rate, avoiding the cost of the term lookup."""
    file_rows = grid.filter_by_files(sheet_rows, files)
    rows_with_rate = file_rows.where(size(array_compact("cells")) > 1)
    return extract_dated_rows(rows_with_rate, rate_layouts(file_rows)).select(
        "file_id", "date"
    )


@job
def rate_sheet_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data sheet, header row and non-empty body row count of every rate workbook."""
    sheet_rows, _ = grid.landed(spark, data_dir, RATES)
    layouts = rate_layouts(sheet_rows).drop("header")
    # Pack non-empty row flags into bitmasks so the layout join shuffles only one bit per row.
    row_bit = when(
        grid.first_non_null_index().isNotNull(), expr("shiftleft(1L, row_idx & 63)")
    )
    bitmasks = sheet_rows.groupBy(
        "file_id", "sheet", expr("row_idx & -64").alias("row_idx")
    ).agg(bit_or(row_bit).alias("filled"))
    body_row_count = expr(
        "if(above < 64, bit_count(shiftrightunsigned(filled, int(above))), 0)"
    )
    return (
        grid.with_layout(bitmasks, layouts)
        .withColumn("above", expr("greatest(header_row + 1L - row_idx, 0)"))
        .groupBy("file_id", "sheet", "header_row", "header_found")
        .agg(zeroifnull(F.sum(body_row_count)).alias("body_rows"))
    )


@job
def series_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rate workbook's lookup table from series codes to terms."""
    sheet_rows, _ = grid.landed(spark, data_dir, RATES)
    return extract_series_definitions(sheet_rows)


@job
def rate_sheet_melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot every landed rate workbook to long format, mapping series codes to terms."""
    return melt_rates(*grid.landed(spark, data_dir, RATES))
