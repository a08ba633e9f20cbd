"""Monthly rent index series, and validation of updates from later releases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, isnull, when

from regionmart.functions.periods import date_id_of
from regionmart.functions.text import as_date, as_number
from regionmart.models.staging import STAGED_RENTS
from regionmart.operators.series import with_month_number
from regionmart.sources.tables import read_table

READING_KEY = ("region", "date_id")
INDEX = "rental_price_index"

# When a reading has several updates, the latest by these columns takes precedence.
UPDATE_ORDER = ("release_month", "landed_at", "update_id")
UPDATE_COLUMNS = "release_month date, landed_at timestamp_ntz, update_id bigint"

NULL_REJECT_REASONS = ("null_region", "null_period", "null_index")
BAD_PERIOD, BAD_INDEX = "bad_period", "bad_index"


def rent_reject_reason() -> Column:
    """Return the first reject reason for a raw rent row, or null if the row is valid."""
    null_region, null_period, null_index = NULL_REJECT_REASONS
    return (
        when(isnull("region"), null_region)
        .when(isnull("period"), null_period)
        .when(isnull("rental_price_index"), null_index)
        .when(as_date("period").isNull(), BAD_PERIOD)
        .when(as_number("rental_price_index").isNull(), BAD_INDEX)
    )


def get_valid_readings(
    raw_rents: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the staged rows with a non-null period and index, adding `date_id`."""
    return (
        STAGED_RENTS.parse_once(raw_rents, list(STAGED_RENTS.columns), passthrough_cols)
        .where("period IS NOT NULL AND rental_price_index IS NOT NULL")
        .withColumn("date_id", date_id_of("period"))
    )


def compute_monthly_index(raw_rents: DataFrame) -> DataFrame:
    """Average the positive staged index values per region and month."""
    readings = STAGED_RENTS.parse_once(
        raw_rents, ["region", "period", "rental_price_index"]
    )
    return with_month_number(
        readings.where("period IS NOT NULL AND rental_price_index > 0")
        .groupBy("region", date_id_of("period").alias("date_id"))
        .agg(avg("rental_price_index").alias("rental_price_index"))
    )


def read_monthly_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_monthly_index(read_table(spark, data_dir, "raw_rental_index"))
