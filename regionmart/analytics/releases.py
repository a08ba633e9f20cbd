"""Per-folder reports from source workbooks: rate curves and spreads, supply mix and revisions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    first,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from regionmart.functions.numeric import percent_change, ratio
from regionmart.functions.periods import date_id_of, month_start
from regionmart.functions.text import normalise_region
from regionmart.ingest.registry import SOURCES
from regionmart.ingest.rents import (
    files_with_readings,
    extract_region_rows,
    melt_rent_cells,
)
from regionmart.jobs import job
from regionmart.models.staging import STAGED_CONSENTS, STAGED_RATES
from regionmart.operators.latest import latest
from regionmart.sources.tables import read_table
from regionmart.vocabulary import (
    CONSENTS,
    DWELLING_TYPES,
    RATES,
    RENTS,
    SPECIAL_SERIES,
    STANDARD_SERIES,
    TERMS,
    WEIGHTED_SERIES,
)

TERM_COLUMNS = dict(
    zip(
        TERMS,
        (
            "floating",
            "months_6",
            "year_1",
            "months_18",
            "years_2",
            "years_3",
            "years_4",
            "years_5",
        ),
    )
)
SERIES_COLUMNS = {
    SPECIAL_SERIES: "special_rate",
    STANDARD_SERIES: "standard_rate",
    WEIGHTED_SERIES: "weighted_rate",
}


def _load_staged_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and stage each folder's ingested rates, dropping non-numeric values."""
    ingested = (
        SOURCES[RATES].read(spark, data_dir).withColumn("date_id", date_id_of("date"))
    )
    passthrough_columns = ["folder_id", "series", "date_id", "term"]
    staged = STAGED_RATES.parse_once(ingested, ["rate_pct"], passthrough_columns)
    return staged.where("rate_pct IS NOT NULL")


def _pivot_mean_rates(pivot_column: str, aliases: Mapping[str, str]) -> list[Column]:
    """Pivot mean rates using conditional aggregation: one shuffle, where `pivot` needs two."""
    return [
        avg(when(col(pivot_column) == value, col("rate_pct"))).alias(name)
        for value, name in aliases.items()
    ]


def _spread(rate_column: str, base_column: str) -> Column:
    return F.round(col(rate_column) - col(base_column), 6)


def compare_releases(files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return the readings added, dropped or revised between consecutive rent releases.

    Releases are paired first, and each file is unpivoted once per pair it belongs to. A single
    aggregation then collects the old and new values, which avoids joining the readings.
    """
    rent_files = files.where(
        (col("source") == RENTS) & isnotnull("release_month")
    ).select(
        "folder_id", month_start("release_month").alias("month"), "landed_at", "file_id"
    )
    releases = latest(
        rent_files, ["folder_id", "month"], ["landed_at", "file_id"]
    ).drop("landed_at")
    valid_releases = files_with_readings(sheet_rows, releases)

    def build_diff_side(
        is_new: bool, previous_column: str, release_column: str
    ) -> Column:
        return struct(
            lit(is_new).alias("is_new"),
            col(previous_column).alias("previous_month"),
            col(release_column).alias("release_month"),
        )

    release_window = Window.partitionBy("folder_id").orderBy("month")
    diff_sides = (
        valid_releases.withColumn("last", lag("month").over(release_window))
        .withColumn("next", lead("month").over(release_window))
        .select(
            "folder_id",
            "file_id",
            inline(
                array(
                    build_diff_side(True, "last", "month"),
                    build_diff_side(False, "month", "next"),
                )
            ),
        )
        .where("previous_month IS NOT NULL AND release_month IS NOT NULL")
    )

    def mean_index(is_new: bool) -> Column:
        return F.round(avg(when(col("is_new") == is_new, col("rental_price_index"))), 6)

    region_rows = extract_region_rows(sheet_rows, diff_sides).withColumn(
        "region", normalise_region()
    )
    paired = (
        melt_rent_cells(region_rows, diff_sides.columns)
        .withColumn("date_id", date_id_of("period"))
        .groupBy("folder_id", "release_month", "region", "date_id", "previous_month")
        .agg(
            mean_index(is_new=False).alias("old_index"),
            mean_index(is_new=True).alias("new_index"),
        )
    )
    change_kind = (
        when(isnull("old_index"), "added")
        .when(isnull("new_index"), "dropped")
        .otherwise("revised")
    )
    return paired.where("old_index IS DISTINCT FROM new_index").select(
        *paired.columns[:-2], change_kind.alias("change_kind"), "old_index", "new_index"
    )


@job
def rate_term_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly rates by term and flag inverted curves (five-year rate below one-year rate)."""
    return (
        _load_staged_rates(spark, data_dir)
        .groupBy("folder_id", "series", "date_id")
        .agg(*_pivot_mean_rates("term", TERM_COLUMNS))
        .withColumn("term_spread", _spread("years_5", "year_1"))
        .withColumn("inverted", col("term_spread") < 0)
    )


@job
def rate_series_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the three rate series and compute the discount offered and the premium paid."""
    return (
        _load_staged_rates(spark, data_dir)
        .groupBy("folder_id", "date_id", "term")
        .agg(*_pivot_mean_rates("series", SERIES_COLUMNS))
        .withColumn("special_discount", _spread("standard_rate", "special_rate"))
        .withColumn("paid_over_special", _spread("weighted_rate", "special_rate"))
    )


@job
def dwelling_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dwelling type's share of annual consents and its annual growth, per folder."""
    annual_consents = STAGED_CONSENTS.apply(
        SOURCES[CONSENTS].read(spark, data_dir), ["folder_id"]
    )
    by_type = annual_consents.unpivot(
        ["folder_id", "consent_year", "all_dwellings"],
        list(DWELLING_TYPES),
        "dwelling_type",
        "consents_issued",
    )
    issued = col("consents_issued")
    year_window = Window.partitionBy("folder_id", "dwelling_type").orderBy(
        "consent_year"
    )
    return by_type.withColumn(
        "before", first(issued).over(year_window.rangeBetween(-1, -1))
    ).select(
        "folder_id",
        "consent_year",
        "dwelling_type",
        issued,
        (100 * ratio(issued, col("all_dwellings"))).alias("share_pct"),
        percent_change(col("before"), issued).alias("growth_pct"),
    )


@job
def rental_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive rent releases within each folder.

    Each row is a reading that was 'added', 'dropped' or 'revised' since the previous release.
    """
    return compare_releases(
        read_table(spark, data_dir, "workbook_files"),
        read_table(spark, data_dir, "sheet_rows"),
    )
