"""Affordability mart: regional rents joined to the one-year mortgage rate and annual consents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, col, month, when, year

from regionmart.functions.numeric import rounded_ratio
from regionmart.functions.periods import date_id_of
from regionmart.jobs import job
from regionmart.models.staging import STAGING_MODELS
from regionmart.operators.columns import explode_literals
from regionmart.storage.warehouse import Layer, Warehouse
from regionmart.vocabulary import (
    BENCHMARK_SERIES,
    BENCHMARK_TERM,
    HIGH_PRESSURE,
    LOW_PRESSURE,
    MODERATE_PRESSURE,
)

MART = "mart_affordability"
MART_DESCRIPTION = (
    "One row per rent reading and one-year special rate of its month, with the year's consents. "
    "affordability_index is the rent index divided by that rate."
)
MART_SCHEMA = (
    "region string, period date, year int, month int, rental_price_index double, "
    "rental_annual_change_pct double, one_year_special_rate double, affordability_index double, "
    "annual_consents_all_dwellings bigint, annual_consents_houses bigint, "
    "annual_consents_apartments bigint, annual_consents_townhouses bigint, supply_pressure string"
)
CONSENT_COLUMNS = ("all_dwellings", "houses", "apartments", "townhouses")


@dataclass(frozen=True)
class MartRules:
    """Benchmark rate selection and supply pressure thresholds."""

    term: str = BENCHMARK_TERM
    series: str = BENCHMARK_SERIES
    high_change_pct: float = 5
    moderate_change_pct: float = 2
    scarce_consents: int = 40_000

    def is_benchmark(self) -> Column:
        return (col("term") == self.term) & (col("series") == self.series)

    def pressure(self, change_pct: Column, all_dwellings: Column) -> Column:
        """Classify supply pressure from rent growth and consents. Nulls never raise the band."""
        is_high = (change_pct > self.high_change_pct) & (
            all_dwellings < self.scarce_consents
        )
        return (
            when(is_high, HIGH_PRESSURE)
            .when(change_pct > self.moderate_change_pct, MODERATE_PRESSURE)
            .otherwise(LOW_PRESSURE)
        )


DEFAULT_RULES = MartRules()


def affordability_index(cost: Column, rate_pct: Column) -> Column:
    """Divide a rent index or price by the rate, to 2 decimals; null unless the rate is positive."""
    return rounded_ratio(cost, rate_pct, 2)


def affordability(
    rents: DataFrame,
    rates: DataFrame,
    consents: DataFrame,
    scope: Sequence[str] = (),
    carry: Sequence[str] = (),
    rules: MartRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the mart from the three staging models, with one row per rent row and matching rate.

    Every rent row is kept, and fans out if its month has several rates. `scope` lists extra join
    keys, which all three inputs must have. `carry` lists extra rent columns to pass through.
    """
    join_keys = [*scope, "rent_month"]
    monthly_rates = rates.where(rules.is_benchmark()).select(
        *scope, date_id_of("rate_date").alias("rent_month"), "rate_pct"
    )
    monthly_consents = consents.withColumn(
        "month", explode_literals(range(1, 13))
    ).select(
        *scope,
        (col("consent_year") * 100 + col("month")).alias("rent_month"),
        *CONSENT_COLUMNS,
    )
    rents = rents.withColumn("rent_month", date_id_of("period"))
    if scope:
        # Both lookups grow with the number of scopes. Join them first to shuffle rents only once.
        joined = rents.join(
            monthly_rates.join(monthly_consents, join_keys, "full"), join_keys, "left"
        )
    else:
        # Staged consents span at most 99 years, so they are safe to broadcast. Rates may contain
        # duplicates, so Spark picks that join strategy from their size.
        joined = rents.join(monthly_rates, join_keys, "left").join(
            broadcast(monthly_consents), join_keys, "left"
        )

    rent_index = col("rental_price_index")
    change_pct = col("annual_change_pct")
    rate = col("rate_pct")
    return joined.select(
        *scope,
        "region",
        "period",
        year("period").alias("year"),
        month("period").alias("month"),
        rent_index,
        change_pct.alias("rental_annual_change_pct"),
        rate.alias("one_year_special_rate"),
        affordability_index(rent_index, rate).alias("affordability_index"),
        *(col(name).alias(f"annual_consents_{name}") for name in CONSENT_COLUMNS),
        rules.pressure(change_pct, col("all_dwellings")).alias("supply_pressure"),
        *carry,
    )


def read_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the staging models and mart for `data_dir`, keyed by name, without writing them."""
    staged = {model.name: model.read(spark, data_dir) for model in STAGING_MODELS}
    return {**staged, MART: affordability(*staged.values())}


def store_mart(warehouse: Warehouse, mart: DataFrame) -> DataFrame:
    return warehouse.store(Layer.MARTS, MART, mart, MART_DESCRIPTION)


def sort_mart(stored_mart: DataFrame) -> DataFrame:
    """Sort a stored mart by region and period, nulls last.

    The file row index breaks ties, so that a skewed region and month is still sorted in parallel.
    """
    return stored_mart.orderBy(
        asc_nulls_last("region"), asc_nulls_last("period"), col("_metadata.row_index")
    )


@job
def mart_affordability(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild and overwrite the mart from the raw tables; return it sorted by region and period.

    Each staged rent reading is joined to its month's one-year special rate and its year's consents.
    Pressure is high if rents rise over 5% a year while under 40,000 dwellings are consented, and
    moderate if they rise over 2%.
    """
    mart = read_models(spark, data_dir)[MART]
    return sort_mart(store_mart(Warehouse(spark, location), mart))
