"""Clean the building consents sheet, which stacks annual, monthly and percentage blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from regionmart.functions.periods import month_from_name
from regionmart.functions.text import (
    as_number,
    as_whole_number,
    normalised_header,
    stripped,
)
from regionmart.ingest import grid
from regionmart.jobs import job
from regionmart.operators.running import max_before, min_before, with_running_aggregates
from regionmart.vocabulary import CONSENTS, FIRST_YEAR, LAST_YEAR

TABLE_LOCATION = grid.TableLocation(sheet="Table 1", header_row=6)

# Maps each raw table column to its normalised header in the source sheet.
HEADERS = {
    "houses": "houses",
    "apartments": "apartments",
    "retirement_units": "retirement_village_units",
    "townhouses": "townhouses,_flats,_and_units",
    "all_dwellings": "all_dwellings",
    "floor_area": "floor_area(2)(3)",
    "value": "value",
}

# Block titles that are loaded along with the numeric periods.
RETAINED_TITLE_PATTERN = "Month|ended"
MONTH_BLOCK_TITLE = "Month"


def detect_consent_layouts(
    sheet_rows: DataFrame, place: grid.TableLocation = TABLE_LOCATION
) -> DataFrame:
    """Detect each consents sheet's layout and normalise `header`, excluding the period column."""
    return grid.detect_layouts(sheet_rows, place).withColumn(
        "header", grid.clean_non_key_headers(normalised_header)
    )


def _column_positions(
    sheet_rows: DataFrame, files: DataFrame, place: grid.TableLocation
) -> DataFrame:
    positions = {
        f"{name}_col": grid.position("header", header)
        for name, header in HEADERS.items()
    }
    layouts = (
        detect_consent_layouts(sheet_rows, place).withColumns(positions).drop("header")
    )
    return layouts.join(files, "file_id")


def clean_consents(
    sheet_rows: DataFrame, files: DataFrame, place: grid.TableLocation = TABLE_LOCATION
) -> DataFrame:
    """Extract the raw table columns, as strings, from the given files' consents sheets.

    Footnotes and rows without a valid period are dropped. Columns are matched by header, so their
    order doesn't matter and missing columns are null. The columns of `files` are passed through.
    """
    period = col("period")
    is_period = as_number("period").isNotNull() | period.rlike(RETAINED_TITLE_PATTERN)
    is_valid_row = is_period & ~period.startswith("(")
    rows = (
        grid.filter_below_header(sheet_rows, place)
        .withColumns(
            {
                "period": grid.first_non_null_value(),
                "key_col": grid.first_non_null_index(),
            }
        )
        .where(is_valid_row)
    )
    return grid.with_layout(rows, _column_positions(sheet_rows, files, place)).select(
        *files.columns,
        "row_idx",
        "period",
        *(grid.cell(f"{name}_col").alias(name) for name in HEADERS),
    )


def extract_monthly_consents(
    sheet_rows: DataFrame, files: DataFrame, place: grid.TableLocation = TABLE_LOCATION
) -> DataFrame:
    """Extract monthly house and total dwelling counts from each sheet's first monthly block.

    The year only appears when it changes, so it is forward-filled. The block ends at the next
    title row, which is any row with a non-numeric period.
    """
    rows = grid.with_layout(
        grid.filter_below_header(sheet_rows, place),
        _column_positions(sheet_rows, files, place),
    ).select(
        *files.columns,
        "row_idx",
        grid.cell("key_col").alias("period"),
        month_from_name(stripped(grid.cell(col("key_col") + 1))).alias("month"),
        grid.cell("houses_col").alias("houses"),
        grid.cell("all_dwellings_col").alias("all_dwellings"),
    )
    row_idx = col("row_idx")
    has_period = col("period").isNotNull()
    indexed_year = struct(row_idx, as_whole_number("period").alias("year"))
    flagged_rows = rows.where(has_period | col("month").isNotNull()).withColumns(
        {
            "is_title": has_period & as_number("period").isNull(),
            "opens_block": stripped("period") == MONTH_BLOCK_TITLE,
            "period": when(has_period, indexed_year),
        }
    )
    annotated_rows = with_running_aggregates(
        flagged_rows,
        files.columns,
        "row_idx",
        grid.stretch(),
        title_row=max_before(when(col("is_title"), row_idx)),
        block_row=min_before(when(col("opens_block"), row_idx)),
        period_above=max_before(col("period")),
    )
    year = coalesce("period", "period_above")["year"]
    in_month_block = ~col("is_title") & (col("title_row") == col("block_row"))
    return annotated_rows.where(
        in_month_block & col("month").isNotNull() & year.between(FIRST_YEAR, LAST_YEAR)
    ).select(
        *files.columns,
        "row_idx",
        (year * 100 + col("month")).cast("int").alias("date_id"),
        as_whole_number("houses").alias("houses"),
        as_whole_number("all_dwellings").alias("all_dwellings"),
    )


@job
def consent_sheet_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned consents rows for every release in the archive."""
    return clean_consents(*grid.landed(spark, data_dir, CONSENTS))


@job
def consent_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly consents for every release, most of which the annual cleaning step drops."""
    return extract_monthly_consents(*grid.landed(spark, data_dir, CONSENTS))
