"""Select the landed workbooks that a run reads. Each folder is a separate run.

Consents and rents are published monthly with a lag of several months, so a run searches a lookback
window of release months. Rate workbooks are saved manually, and only the file name identifies the
series.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    concat,
    create_map,
    date_format,
    explode,
    expr,
    isnull,
    lit,
    lower,
    make_date,
    regexp_extract,
    replace,
    struct,
    when,
)

from regionmart.functions.periods import (
    day_of,
    month_from_name,
    month_start,
    calendar_months_between,
)
from regionmart.jobs import job
from regionmart.operators.columns import explode_literals
from regionmart.sources.tables import read_table
from regionmart.vocabulary import (
    CONSENTS,
    RATES,
    RENTS,
    SPECIAL_SERIES,
    STANDARD_SERIES,
    WEIGHTED_SERIES,
)

# The default run date is fixed so that results never depend on the system clock.
DEFAULT_RUN_DATE = date(2026, 1, 15)

# Sources published as dated releases.
RELEASED_SOURCES = (CONSENTS, RENTS)

# A rate series' workbook is published as `<stem>-monthly.xlsx`.
RATE_FILE_STEMS = {
    SPECIAL_SERIES: "hb21",
    STANDARD_SERIES: "hb20",
    WEIGHTED_SERIES: "hb30",
}


@dataclass(frozen=True)
class ReleaseWindow:
    """A lookback window of `attempts` release months, starting `first_lag` months before the run."""

    first_lag: int = 2
    attempts: int = 8

    @property
    def lags(self) -> range:
        return range(self.first_lag, self.first_lag + self.attempts)

    def admits(self, release_month: Column | str, run_date: Column | str) -> Column:
        return calendar_months_between(release_month, run_date).between(
            self.lags[0], self.lags[-1]
        )


def choose_releases(
    files: DataFrame,
    run_date: date,
    sources: Sequence[str] = RELEASED_SOURCES,
    window: ReleaseWindow = ReleaseWindow(),
) -> DataFrame:
    """Select the latest release in the window per folder and source, or nulls if there is none.

    Ties within a month are broken by the latest `landed_at`, then the highest `file_id`.
    """
    is_candidate = (col("source") == col("wanted")) & window.admits(
        "release_month", lit(run_date)
    )
    sort_key = struct(
        month_start("release_month").alias("release_month"), "landed_at", "file_id"
    )
    return (
        files.withColumn("wanted", explode_literals(sources))
        .groupBy("folder_id", "wanted")
        .agg(F.max(when(is_candidate, sort_key)).alias("best"))
        .select(
            "folder_id",
            col("wanted").alias("source"),
            "best.file_id",
            "best.release_month",
        )
    )


def choose_rate_files(files: DataFrame) -> DataFrame:
    """Select one workbook per folder and rate series, preferring the exact published file name.

    Otherwise use the lexicographically first name that contains the stem and ends in `.xlsx`. Ties
    on name are broken by the latest `landed_at`, then the highest `file_id`.
    """
    stems = create_map(
        *(lit(text) for pair in RATE_FILE_STEMS.items() for text in pair)
    )
    file_name = col("file_name")
    stem = col("stem")
    is_candidate = (
        (col("source") == RATES)
        & file_name.contains(stem)
        & file_name.endswith(".xlsx")
    )
    is_exact = file_name == concat(stem, lit("-monthly.xlsx"))
    sort_key = struct(
        (~is_exact).alias("renamed"),
        file_name,
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - landed_at").alias("age"),
        bitwise_not("file_id").alias("reversed_id"),
        "file_id",
    )
    best_matches = (
        files.select("*", explode(stems).alias("series", "stem"))
        .groupBy("folder_id", "series")
        .agg(F.min(when(is_candidate, sort_key)).alias("best"))
    )
    match_kind = (
        when(isnull("best"), "missing")
        .when(col("best.renamed"), "similar")
        .otherwise("exact")
    )
    return best_matches.select(
        "folder_id",
        "series",
        match_kind.alias("match_kind"),
        "best.file_id",
        "best.file_name",
    )


def month_keys(date_col: Column | str) -> dict[str, Column]:
    """Return a date's month in each format that publishers use in release names."""
    title = date_format(date_col, "MMMM-yyyy")
    return {
        "slug": lower(title),
        "title": title,
        "label": date_format(date_col, "MMMM yyyy"),
        "short_key": replace(
            date_format(date_col, "MMM-yyyy"), lit("Sep"), lit("Sept")
        ),
    }


def month_in_name(file_name: Column) -> Column:
    """Parse the month from a file name, written as `2025-09` or in a `month_keys` format."""

    def extract_group(pattern: str, group: int) -> Column:
        return regexp_extract(file_name, pattern, group)

    numeric_pattern = r"(?<!\d)([12]\d{3})-(0[1-9]|1[0-2])(?!\d)"
    month_name_pattern = r"([A-Za-z]++)[-_ ]([12]\d{3})(?!\d)"
    year_month_pairs = (
        (
            extract_group(numeric_pattern, 1),
            extract_group(numeric_pattern, 2).try_cast("int"),
        ),
        (
            extract_group(month_name_pattern, 2),
            month_from_name(extract_group(month_name_pattern, 1)),
        ),
    )
    return coalesce(
        *(
            make_date(year.try_cast("int"), month, lit(1))
            for year, month in year_month_pairs
        )
    )


@job
def latest_release(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    window: ReleaseWindow = ReleaseWindow(),
) -> DataFrame:
    """Find each folder's latest consents and rent releases, with their lag and attempt count.

    Publication lags, so releases two to nine months before the run date are checked, newest first.
    """
    files = read_table(spark, data_dir, "workbook_files")
    lag = calendar_months_between("release_month", lit(run_date))
    return choose_releases(files, run_date, window=window).withColumns(
        {
            "lag_months": lag,
            "release_label": month_keys("release_month")["label"],
            "attempts": coalesce(lag - window.first_lag + 1, lit(window.attempts)),
        }
    )


@job
def release_candidates(
    spark: SparkSession, data_dir: str, window: ReleaseWindow = ReleaseWindow()
) -> DataFrame:
    """List candidate release months and their availability as of each folder's last landing date."""

    def collect_release_months(source: str) -> Column:
        return collect_set(when(col("source") == source, month_start("release_month")))

    folders = (
        read_table(spark, data_dir, "workbook_files")
        .groupBy("folder_id")
        .agg(
            day_of(F.max("landed_at")).alias("run_date"),
            collect_release_months(CONSENTS).alias("consent_months"),
            collect_release_months(RENTS).alias("rent_months"),
        )
    )
    candidates = folders.withColumn(
        "lag_months", explode_literals(window.lags)
    ).withColumn("target_date", add_months("run_date", -col("lag_months")))
    return candidates.select(
        "folder_id",
        "lag_months",
        "run_date",
        "target_date",
        *(key.alias(name) for name, key in month_keys("target_date").items()),
        array_contains("consent_months", month_start("target_date")).alias(
            "has_consents"
        ),
        array_contains("rent_months", month_start("target_date")).alias("has_rental"),
    )


@job
def rate_file_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workbook selected for each folder and rate series, and how it was matched."""
    return choose_rate_files(read_table(spark, data_dir, "workbook_files"))
