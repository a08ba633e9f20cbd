"""Data quality checks for the rent index: invalid rows, join coverage, gaps and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lag,
    lit,
    max_by,
    size,
    when,
    zeroifnull,
)

from regionmart.errors import ReconciliationError
from regionmart.functions.numeric import array_median, percent_change
from regionmart.functions.periods import (
    month_number_to_date_id,
    date_id_of,
    first_day,
    year_of,
)
from regionmart.functions.text import as_number
from regionmart.jobs import job
from regionmart.models.affordability import DEFAULT_RULES, MartRules
from regionmart.models.rent_series import (
    INDEX,
    NULL_REJECT_REASONS,
    READING_KEY,
    rent_reject_reason,
    read_monthly_index,
    get_valid_readings,
)
from regionmart.models.staging import STAGED_CONSENTS, STAGED_RENTS, STAGING_MODELS
from regionmart.operators.columns import union_by_name, with_columns_no_pushdown
from regionmart.operators.series import (
    MONTH,
    month_ordered_window,
    value_at_month_offset,
    neighbours,
    with_month_number,
)
from regionmart.sources.tables import read_table
from regionmart.storage.warehouse import Warehouse

NEIGHBOUR_MONTHS = 3
MIN_NEIGHBOURS = 3
EXPECTED_RATIO_RANGE = (0.8, 1.25)


def find_invalid_rows(raw_df: DataFrame) -> DataFrame:
    """Return raw rent rows that staging drops or loads with bad values, with the first `reason`."""
    bad_change = isnotnull("annual_change") & as_number("annual_change").isNull()
    return (
        with_columns_no_pushdown(
            raw_df,
            reason=coalesce(rent_reject_reason(), when(bad_change, "bad_change")),
        )
        .where("reason IS NOT NULL")
        .withColumn("reaches_staging", ~col("reason").isin(*NULL_REJECT_REASONS))
    )


def reconcile_row_counts(
    raw_df: DataFrame, staged_df: DataFrame, quarantine_df: DataFrame
) -> dict[str, int]:
    """Return the raw, staged and dropped row counts, raising unless raw = staged + dropped."""
    datasets = {
        "raw": raw_df,
        "staged": staged_df,
        "dropped": quarantine_df.where("NOT reaches_staging"),
    }
    tagged_df = union_by_name(
        df.select(lit(name).alias("part")) for name, df in datasets.items()
    )
    count_exprs = [count_if(col("part") == name).alias(name) for name in datasets]
    counts = tagged_df.agg(*count_exprs).first().asDict()
    if counts["raw"] != counts["staged"] + counts["dropped"]:
        raise ReconciliationError(f"Rent rows don't add up: {counts}")
    return counts


def compute_join_coverage(
    rents_df: DataFrame, rates_df: DataFrame, consents_df: DataFrame
) -> DataFrame:
    """Compute the mart's monthly join coverage of staged rent rows; undated rows get `date_id` 0.

    The mart's row count is derived from the counts on each side, without materialising the mart.
    Both lookups have one row per month or year, and are therefore safe to broadcast.
    """
    monthly_rents_df = rents_df.groupBy(
        zeroifnull(date_id_of("period")).alias("date_id")
    ).agg(
        count("*").alias("rental_rows"),
        count_distinct("region").alias("regions"),
        count("rental_price_index").alias("valued_rows"),
    )
    monthly_rates_df = (
        rates_df.where(DEFAULT_RULES.is_benchmark())
        .groupBy(date_id_of("rate_date").alias("date_id"))
        .agg(
            count("*").alias("rate_rows"),
            count_if(col("rate_pct") > 0).alias("usable_rates"),
        )
    )
    return (
        monthly_rents_df.join(broadcast(monthly_rates_df), "date_id", "left")
        .join(broadcast(consents_df), year_of() == col("consent_year"), "left")
        .select(
            "date_id",
            "rental_rows",
            "regions",
            zeroifnull("rate_rows").alias("rate_rows"),
            isnotnull("consent_year").alias("has_consents"),
            (col("rental_rows") * coalesce("rate_rows", lit(1))).alias("mart_rows"),
            (col("valued_rows") * zeroifnull("usable_rates")).alias("indexed_rows"),
        )
    )


def find_month_gaps(monthly_df: DataFrame) -> DataFrame:
    """Return the ranges of missing months between each region's consecutive readings."""
    previous_month = col("previous")
    return (
        monthly_df.withColumn("previous", lag(MONTH).over(month_ordered_window()))
        .where(col(MONTH) - previous_month > 1)
        .select(
            "region",
            first_day(month_number_to_date_id(previous_month + 1)).alias("gap_start"),
            first_day(month_number_to_date_id(col(MONTH) - 1)).alias("gap_end"),
            (col(MONTH) - previous_month - 1).alias("missing_months"),
        )
    )


def find_outliers(monthly_df: DataFrame) -> DataFrame:
    """Return the months whose index is far from the median of the neighbouring months."""
    neighbour_values = neighbours(
        "rental_price_index", -NEIGHBOUR_MONTHS, NEIGHBOUR_MONTHS
    )
    ratios_df = (
        with_columns_no_pushdown(
            monthly_df.withColumn("around", neighbour_values), around=col("around")
        )
        .where(size("around") >= MIN_NEIGHBOURS)
        .withColumn("expected_index", array_median(col("around")))
        .withColumn("ratio", col("rental_price_index") / col("expected_index"))
    )
    # Rounding is slow, so it is only evaluated when the unrounded ratio is out of range.
    is_outlier = ~col("ratio").between(*EXPECTED_RATIO_RANGE) & ~F.round(
        "ratio", 9
    ).between(*EXPECTED_RATIO_RANGE)
    return ratios_df.where(is_outlier).select(
        "region",
        "date_id",
        "rental_price_index",
        "expected_index",
        "ratio",
        size("around").alias("neighbours"),
    )


def compare_annual_changes(
    raw_df: DataFrame, consents_df: DataFrame, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Per region, the published annual change against each month's change on the year before.

    Only months that have both are compared. A month is `misbanded` if the two give different bands.
    """
    monthly_df = with_month_number(
        get_valid_readings(raw_df)
        .where(col(INDEX) > 0)
        .groupBy(*READING_KEY)
        .agg(avg(INDEX).alias(INDEX), F.max("annual_change_pct").alias("published"))
    )
    published = col("published")
    computed = col("own")
    dwellings = col("all_dwellings")
    is_band_mismatch = rules.pressure(published, dwellings) != rules.pressure(
        computed, dwellings
    )
    # Safe to broadcast: staged consents have one row per year, for at most 99 years.
    return (
        monthly_df.withColumn("year_ago", value_at_month_offset(INDEX, -12))
        .where("year_ago IS NOT NULL AND published IS NOT NULL")
        .withColumn("own", F.round(percent_change(col("year_ago"), col(INDEX)), 6))
        .join(broadcast(consents_df), year_of() == col("consent_year"), "left")
        .groupBy("region")
        .agg(
            count("*").alias("months_compared"),
            count_if(is_band_mismatch).alias("months_misbanded"),
            avg(F.abs(published - computed)).alias("mean_gap_pct"),
            F.max("date_id").alias("last_date_id"),
            max_by(published - computed, "date_id").alias("last_gap_pct"),
        )
    )


@job
def rental_quarantine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine invalid raw rent rows with their reasons, and reconcile the row counts."""
    raw_df = read_table(spark, data_dir, "raw_rental_index")
    quarantine_df = Warehouse(spark, location).quarantine(
        "rental_quarantine", find_invalid_rows(raw_df)
    )
    reconcile_row_counts(raw_df, STAGED_RENTS.apply(raw_df), quarantine_df)
    return quarantine_df


@job
def mart_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mart's join coverage by month, showing missing rates or consents and fan-out."""
    return compute_join_coverage(
        *(model.read(spark, data_dir) for model in STAGING_MODELS)
    )


@job
def rental_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ranges of missing months within each region's rent series."""
    return find_month_gaps(read_monthly_index(spark, data_dir))


@job
def rental_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outliers in the rent readings, such as misplaced decimal points.

    A month is flagged above 1.25 or below 0.8 times the median of the three months on either side.
    """
    return find_outliers(read_monthly_index(spark, data_dir))


@job
def annual_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a region's one published annual change puts its months in the wrong band."""
    raw_df = read_table(spark, data_dir, "raw_rental_index")
    return compare_annual_changes(raw_df, STAGED_CONSENTS.read(spark, data_dir))
