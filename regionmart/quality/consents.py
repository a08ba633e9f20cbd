"""Reconcile staged yearly consent totals against the published figures."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, zeroifnull

from regionmart.functions.text import as_whole_number
from regionmart.ingest.registry import SOURCES
from regionmart.ingest.releases import DEFAULT_RUN_DATE
from regionmart.jobs import job
from regionmart.models.affordability import DEFAULT_RULES, MartRules
from regionmart.models.staging import STAGED_CONSENTS
from regionmart.vocabulary import CONSENTS, DWELLING_TYPES


def reconcile_consents(
    ingested: DataFrame, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Compare published dwelling totals with the by-type and staged sums, per folder and year.

    The yearly block comes first on the sheet, so a year's first row holds the published total. The
    year also labels rows in the month and percentage blocks, which staging includes in its sum.
    """
    parsed = STAGED_CONSENTS.parse_once(
        ingested,
        ["consent_year"],
        ["folder_id", "row_idx", *DWELLING_TYPES, "all_dwellings"],
    )

    def parse_count(name: str) -> Column:
        # Cast to decimal so that summing extreme values does not overflow.
        return as_whole_number(name).cast("decimal(20, 0)")

    total = parse_count("all_dwellings")
    type_total = sum(zeroifnull(parse_count(name)) for name in DWELLING_TYPES)
    yearly_totals = parsed.groupBy("folder_id", "consent_year").agg(
        count("*").alias("summed_rows"),
        min_by(total, "row_idx").alias("published"),
        min_by(type_total, "row_idx").alias("by_type"),
        F.sum(total).alias("staged"),
    )
    published = col("published")
    staged = col("staged")
    threshold = rules.scarce_consents
    return yearly_totals.select(
        "folder_id",
        "consent_year",
        "summed_rows",
        published.try_cast("bigint").alias("published_dwellings"),
        (published - col("by_type")).try_cast("bigint").alias("untyped_dwellings"),
        staged.try_cast("bigint").alias("staged_dwellings"),
        (staged - published).try_cast("bigint").alias("overstated_by"),
        ((published < threshold) != (staged < threshold)).alias("crosses_threshold"),
    )


@job
def consent_reconciliation(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare staged and published yearly consents, flagging differences that may change a band."""
    return reconcile_consents(SOURCES[CONSENTS].read(spark, data_dir, run_date))
