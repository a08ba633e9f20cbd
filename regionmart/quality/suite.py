"""Data quality tests for the staging models and the mart, with detailed failure reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    when,
)

from regionmart.functions.periods import date_id_of
from regionmart.functions.text import as_whole_number
from regionmart.ingest.rates import rate_sheet_melt
from regionmart.jobs import job
from regionmart.models.affordability import MART, read_models
from regionmart.models.rent_series import INDEX
from regionmart.models.staging import STAGED_CONSENTS, STAGED_RATES, STAGED_RENTS
from regionmart.operators.columns import union_by_name
from regionmart.quality.checks import AcceptedValues, NotNull, Suite, Unique, run_suite
from regionmart.sources.tables import read_table
from regionmart.vocabulary import PRESSURE_BANDS, SERIES_LABELS, TERMS

ACCEPTED_TERMS_TEST = AcceptedValues("term", TERMS)
ACCEPTED_SERIES_TEST = AcceptedValues("series", tuple(SERIES_LABELS))
READING_NOT_NULL_TESTS = (
    NotNull("region"),
    NotNull("period"),
    NotNull("rental_price_index"),
)

WAREHOUSE_SUITE: Suite = {
    STAGED_CONSENTS.name: (
        NotNull("consent_year"),
        Unique("consent_year"),
        NotNull("all_dwellings"),
        NotNull("houses"),
    ),
    STAGED_RENTS.name: READING_NOT_NULL_TESTS,
    STAGED_RATES.name: (
        NotNull("rate_date"),
        NotNull("rate_pct"),
        NotNull("term"),
        ACCEPTED_TERMS_TEST,
        NotNull("series"),
        ACCEPTED_SERIES_TEST,
    ),
    MART: (*READING_NOT_NULL_TESTS, AcceptedValues("supply_pressure", PRESSURE_BANDS)),
}

# SQL expressions for the subject and date used to trace a model's row back to its source.
ROW_LABELS = {
    STAGED_CONSENTS.name: ("string(consent_year)", "make_date(consent_year, 1, 1)"),
    STAGED_RENTS.name: ("region", "period"),
    STAGED_RATES.name: ("term", "rate_date"),
    MART: ("region", "period"),
}


@job
def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every declared test and return all results, including passes.

    Nulls are counted per row; duplicate and unaccepted values are counted once per distinct value.
    """
    return run_suite(read_models(spark, data_dir), WAREHOUSE_SUITE)


@job
def not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each model row and column that fails a not-null test."""

    def find_nulls(model_name: str, df: DataFrame) -> DataFrame:
        tests = [
            test for test in WAREHOUSE_SUITE[model_name] if isinstance(test, NotNull)
        ]
        null_columns = array(*(when(test.is_suspect(), test.column) for test in tests))
        subject, row_date = map(expr, ROW_LABELS[model_name])
        return df.select(
            lit(model_name).alias("model"),
            explode(null_columns).alias("column_name"),
            subject.alias("subject"),
            row_date.alias("row_date"),
        ).where("column_name IS NOT NULL")

    return union_by_name(
        find_nulls(*model) for model in read_models(spark, data_dir).items()
    )


@job
def unique_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys. One distinct value means exact duplicates; more mean a conflict.

    Consents are checked before aggregation, because summing would hide a duplicate year.
    """

    def select_readings(
        dataset: str, df: DataFrame, subject: Column, date_id: Column, value: Column
    ):
        return df.select(
            lit(dataset).alias("dataset"),
            subject.alias("subject"),
            date_id.alias("date_id"),
            value.cast("double").alias("value"),
        ).where("subject IS NOT NULL AND date_id IS NOT NULL")

    rents_df = STAGED_RENTS.parse_once(
        read_table(spark, data_dir, STAGED_RENTS.raw_table), ["region", "period", INDEX]
    )
    consents_df = STAGED_CONSENTS.parse_once(
        read_table(spark, data_dir, STAGED_CONSENTS.raw_table),
        ["consent_year"],
        ["all_dwellings"],
    )
    datasets = [
        select_readings(
            "rental", rents_df, col("region"), date_id_of("period"), col(INDEX)
        ),
        select_readings(
            "rates",
            STAGED_RATES.read(spark, data_dir),
            concat("series", lit("/"), "term"),
            date_id_of("rate_date"),
            col("rate_pct"),
        ),
        select_readings(
            "consents",
            consents_df,
            lit("national"),
            col("consent_year") * 100 + 1,
            as_whole_number("all_dwellings"),
        ),
    ]
    return (
        union_by_name(datasets)
        .groupBy("dataset", "subject", "date_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where("row_count > 1")
    )


@job
def accepted_values_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown terms and series in loaded and landed rates, which staging drops silently."""

    def find_invalid_values(
        dataset: str, df: DataFrame, test: AcceptedValues, file_count: Column
    ) -> DataFrame:
        return test.failing_values(df, file_count.alias("file_count")).select(
            lit(dataset).alias("dataset"),
            lit(test.column).alias("column_name"),
            col("value").alias("bad_value"),
            "row_count",
            "file_count",
        )

    loaded_df = read_table(spark, data_dir, "raw_mortgage_rates")
    null_file_count = lit(None).cast("bigint")
    landed_df = rate_sheet_melt(spark, data_dir)
    return union_by_name(
        [
            find_invalid_values(
                "loaded", loaded_df, ACCEPTED_TERMS_TEST, null_file_count
            ),
            find_invalid_values(
                "loaded", loaded_df, ACCEPTED_SERIES_TEST, null_file_count
            ),
            find_invalid_values(
                "landed", landed_df, ACCEPTED_TERMS_TEST, count_distinct("file_id")
            ),
        ]
    )
