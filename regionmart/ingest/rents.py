"""Unpivot the rent-index sheet, which has a row per region and a column per month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, posexplode

from regionmart.functions.text import as_number, date_sql, number_sql, stripped
from regionmart.ingest import grid
from regionmart.jobs import job
from regionmart.operators.columns import to_nullable_schema, with_columns_no_pushdown
from regionmart.vocabulary import RENTS

PLACE = grid.TableLocation(sheet="HUD RPI", header_row=9)
ANNUAL_CHANGE_HEADER = "Annual Change"

# Placeholder that spreadsheet exports write for a missing region.
MISSING_REGION_SENTINEL = "NaN"

MELTED_COLUMNS = (
    "row_idx int, col_idx int, region string, annual_change string, period date, "
    "rental_price_index double"
)


def extract_region_rows(
    sheet_rows: DataFrame, files: DataFrame, place: grid.TableLocation = PLACE
) -> DataFrame:
    """Return the given files' sheet rows that have a `region`, with `periods` parsed from the header."""
    layout = (
        grid.detect_layouts(sheet_rows, place)
        .withColumn("header", grid.clean_non_key_headers(stripped))
        .withColumns(
            {
                "change_col": grid.position("header", ANNUAL_CHANGE_HEADER),
                "periods": expr(f"transform(header, text -> {date_sql('text')})"),
            }
        )
        .drop("header")
        .join(files, "file_id")
    )
    region_rows = (
        grid.filter_below_header(sheet_rows, place)
        .withColumns(
            {
                "region": grid.first_non_null_value(),
                "key_col": grid.first_non_null_index(),
            }
        )
        .where(~col("region").startswith(MISSING_REGION_SENTINEL))
    )
    return grid.with_layout(region_rows, layout).withColumn(
        "annual_change", grid.cell("change_col")
    )


def melt_rent_cells(
    region_rows: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Unpivot the output of `extract_region_rows` to one row per numeric cell in a date column."""
    cells = (
        region_rows.select("*", posexplode("cells").alias("col_idx", "text"))
        .withColumn("period", get("periods", "col_idx"))
        .where("period IS NOT NULL")
    )
    return (
        with_columns_no_pushdown(cells, rental_price_index=as_number("text"))
        .where("rental_price_index IS NOT NULL")
        .select(*passthrough_cols, *to_nullable_schema(MELTED_COLUMNS).names)
    )


def melt_rents(
    sheet_rows: DataFrame, files: DataFrame, place: grid.TableLocation = PLACE
) -> DataFrame:
    """Unpivot the given files' rent sheets to one row per numeric cell in a date column.

    `region` and `annual_change` stay as raw strings, and a region's annual change is repeated for
    each of its months. The columns of `files` are passed through.
    """
    return melt_rent_cells(extract_region_rows(sheet_rows, files, place), files.columns)


def files_with_readings(sheet_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return the `files` that would yield rows when unpivoted. Each row's scan stops at its first value."""
    is_valid_cell = (
        f"cell.periods IS NOT NULL AND {number_sql('cell.cells')} IS NOT NULL"
    )
    region_rows = extract_region_rows(sheet_rows, files)
    valid_rows = region_rows.where(
        f"exists(arrays_zip(cells, periods), cell -> {is_valid_cell})"
    )
    return valid_rows.select(*files.columns).distinct()


@job
def rental_sheet_melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rent index values of every archived release in long format."""
    return melt_rents(*grid.landed(spark, data_dir, RENTS))
