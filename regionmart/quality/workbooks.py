"""Data quality reports for landed workbooks: profiling, header drift and freshness."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from regionmart.functions.periods import month_start, calendar_months_between
from regionmart.ingest import consents, grid
from regionmart.ingest.rates import extract_rate_dates
from regionmart.ingest.registry import SOURCES
from regionmart.ingest.releases import DEFAULT_RUN_DATE
from regionmart.jobs import job
from regionmart.operators.columns import explode_literals, union_by_name
from regionmart.sources.tables import read_table
from regionmart.vocabulary import CONSENTS, RATES, TERMS

PREVIEW_ROWS = 3

# Publishers usually lag by up to four months; a run looks back at most nine months for a release.
FRESH_MONTHS = 4
LATE_MONTHS = 9


def profile_sheets(sheet_rows_df: DataFrame) -> DataFrame:
    """Count each sheet's non-empty rows, columns and cells, and build a preview.

    The preview holds the first value from each of the first non-empty rows. Rows are pre-aggregated
    by row bucket to bound the size of the arrays collected for it.
    """
    rows_df = sheet_rows_df.select(
        "file_id",
        "sheet",
        grid.stretch().alias("stretch"),
        struct("row_idx", grid.first_non_null_value().alias("text")).alias("opening"),
        expr(
            "array_compact(transform(cells, (text, i) -> if(text IS NULL, NULL, i)))"
        ).alias("filled"),
    )
    is_non_empty = size("filled") > 0

    def take_preview_rows(candidates: Column) -> Column:
        return F.slice(sort_array(candidates), 1, PREVIEW_ROWS)

    def collect_column_indices(indices_col: str) -> Column:
        return array_distinct(flatten(collect_set(indices_col)))

    bucket_stats_df = rows_df.groupBy("file_id", "sheet", "stretch").agg(
        count("*").alias("stored_rows"),
        count_if(is_non_empty).alias("filled_rows"),
        F.sum(size("filled")).alias("filled_cells"),
        collect_column_indices("filled").alias("filled"),
        take_preview_rows(collect_list(when(is_non_empty, col("opening")))).alias(
            "openings"
        ),
    )
    return bucket_stats_df.groupBy("file_id", "sheet").agg(
        F.sum("stored_rows").alias("stored_rows"),
        F.sum("filled_rows").alias("filled_rows"),
        size(collect_column_indices("filled")).cast("bigint").alias("filled_columns"),
        F.sum("filled_cells").alias("filled_cells"),
        take_preview_rows(flatten(collect_list("openings")))["text"].alias("preview"),
    )


def find_header_drift(sheet_rows_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the missing, duplicate and unexpected headers in the given consents files."""
    expected_headers = list(consents.HEADERS.values())
    layouts_df = consents.detect_consent_layouts(sheet_rows_df).select(
        "file_id", coalesce(array_compact("header"), array()).alias("found")
    )
    has_sheet = isnotnull("found")
    headers_to_check = when(
        has_sheet, array_union(lit(expected_headers), "found")
    ).otherwise(lit([consents.TABLE_LOCATION.sheet]))
    occurrences = size(F.filter("found", lambda text: text == col("header")))
    finding = (
        when(~has_sheet, "missing_sheet")
        .when(~col("header").isin(expected_headers), "unexpected")
        .when(col("occurrences") == 0, "missing")
        .when(col("occurrences") > 1, "repeated")
    )
    return (
        files_df.join(layouts_df, "file_id", "left")
        .withColumn("header", explode(headers_to_check))
        .withColumn("occurrences", when(has_sheet, occurrences).otherwise(0))
        .select(*files_df.columns, "header", finding.alias("finding"), "occurrences")
        .where("finding IS NOT NULL")
    )


def check_freshness(
    files_df: DataFrame, sheet_rows_df: DataFrame, run_date: date
) -> DataFrame:
    """Return the latest readable month and its lag behind `run_date`, per folder and source."""
    is_rates = col("source") == RATES
    rate_dates_df = extract_rate_dates(
        sheet_rows_df, files_df.where(is_rates).select("file_id")
    )
    file_stats_df = (
        union_by_name([sheet_rows_df.select("file_id"), rate_dates_df])
        .groupBy("file_id")
        .agg(F.max("date").alias("last_rate_date"), lit(True).alias("is_read"))
    )
    matches_source = col("source") == col("wanted")
    latest_date = when(is_rates, col("last_rate_date")).otherwise(col("release_month"))
    source_stats_df = (
        files_df.join(file_stats_df, "file_id", "left")
        .withColumn("wanted", explode_literals(SOURCES))
        .groupBy("folder_id", "wanted")
        .agg(
            count_if(matches_source).alias("file_count"),
            count_if(matches_source & isnull("is_read")).alias("unread_files"),
            month_start(
                F.max(when(matches_source & col("is_read"), latest_date))
            ).alias("newest_month"),
        )
    )
    lag_months = calendar_months_between("newest_month", lit(run_date))
    status = (
        when(isnull("newest_month"), "missing")
        .when(lag_months <= FRESH_MONTHS, "fresh")
        .when(lag_months <= LATE_MONTHS, "late")
        .otherwise("stale")
    )
    return source_stats_df.withColumnRenamed("wanted", "source").withColumns(
        {"lag_months": lag_months, "status": status}
    )


@job
def sheet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed sheet's dimensions, excluding blank rows and columns, with a preview."""
    return profile_sheets(read_table(spark, data_dir, "sheet_rows"))


@job
def rate_series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ingested rate series: size, date range, terms and rows staging would drop."""
    return (
        SOURCES[RATES]
        .read(spark, data_dir)
        .groupBy("folder_id", "series")
        .agg(
            count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            # A series comes from one sheet, so this set is bounded by the sheet's column count.
            sort_array(collect_set("term")).alias("terms"),
            count_if(~col("term").isin(*TERMS)).alias("unlisted_rows"),
        )
    )


@job
def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sheet or header changes in consents releases that could make columns load as null."""
    return find_header_drift(*grid.landed(spark, data_dir, CONSENTS))


@job
def source_freshness(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Classify each folder's sources as fresh, late, stale or missing as of the run date.

    Data is fresh up to four months behind, late up to nine and stale beyond that. Files without any
    sheet rows don't count towards freshness.
    """
    files_df = read_table(spark, data_dir, "workbook_files")
    return check_freshness(
        files_df, read_table(spark, data_dir, "sheet_rows"), run_date
    )
