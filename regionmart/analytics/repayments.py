"""Monthly mortgage repayments on each region's average asking price.

The affordability index divides price by rate, so it falls when rates rise. A repayment rises with
both, and its change can be decomposed into a price effect and a rate effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expm1, log1p, struct, when

from regionmart.jobs import job
from regionmart.models.star import get_benchmark_rates, fact_listings, fact_mortgage
from regionmart.operators.series import value_at_month_offset, with_month_number

DEFAULT_DEPOSIT_SHARE = 0.2
DEFAULT_LOAN_YEARS = 30


def instalment(rate_pct: Column, loan_years: int) -> Column:
    """Return the fixed monthly payment per unit of principal; null unless the rate is positive."""
    monthly_rate = rate_pct / 1200
    annuity_denominator = -expm1(-12 * loan_years * log1p(monthly_rate))
    return when(monthly_rate > 0, monthly_rate / annuity_denominator)


def compute_repayments(
    listings: DataFrame,
    mortgage: DataFrame,
    deposit_share: float = DEFAULT_DEPOSIT_SHARE,
    loan_years: int = DEFAULT_LOAN_YEARS,
) -> DataFrame:
    """Compute repayments per region and month, with year-over-year price and rate effects.

    Each factor's change is weighted by the mean of the other's current and prior-year values, so
    the two effects sum to the total change.
    """
    # There is one benchmark rate per month, so it is safe to broadcast.
    rates = broadcast(get_benchmark_rates(mortgage).where("one_year_rate > 0"))
    loan_terms = struct(
        (col("avg_asking_price") * (1 - deposit_share)).alias("loan"),
        instalment(col("one_year_rate"), loan_years).alias("instalment"),
    )
    return (
        with_month_number(
            listings.where("avg_asking_price IS NOT NULL").join(rates, "date_id")
        )
        .withColumn("now", loan_terms)
        .withColumn("before", value_at_month_offset("now", -12))
        .selectExpr(
            "date_id",
            "region",
            "avg_asking_price",
            "one_year_rate",
            "now.loan * now.instalment AS monthly_repayment",
            "(now.loan - before.loan) * (now.instalment + before.instalment) / 2 AS price_effect",
            "(now.instalment - before.instalment) * (now.loan + before.loan) / 2 AS rate_effect",
        )
    )


@job
def mortgage_repayments(
    spark: SparkSession,
    data_dir: str,
    deposit_share: float = DEFAULT_DEPOSIT_SHARE,
    loan_years: int = DEFAULT_LOAN_YEARS,
) -> DataFrame:
    """Compute monthly repayments on each region's average price and decompose the annual change."""
    return compute_repayments(
        fact_listings(spark, data_dir),
        fact_mortgage(spark, data_dir),
        deposit_share,
        loan_years,
    )
