"""Declarative data quality tests that count and list failures without failing the job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from regionmart.operators.columns import explode_literals, single_row, union_by_name


@dataclass(frozen=True)
class DataTest:
    """Base class for a data quality test on a single column.

    `is_suspect` selects the candidate rows. They are grouped by value, and `failures` converts
    each value's row count into a failure count.
    """

    column: str
    name: ClassVar[str]

    def is_suspect(self) -> Column:
        raise NotImplementedError

    def failures(self, row_count: Column) -> Column:
        raise NotImplementedError

    def failing_values(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Return each failing `value` with its `row_count` and any additional aggregates."""
        value_counts = (
            df.where(self.is_suspect())
            .groupBy(col(self.column).alias("value"))
            .agg(count("*").alias("row_count"), *aggregates)
        )
        return value_counts.where(self.failures(col("row_count")) > 0)


@dataclass(frozen=True)
class NotNull(DataTest):
    """Count one failure per row with a null value."""

    name: ClassVar[str] = "not_null"

    def is_suspect(self) -> Column:
        return isnull(self.column)

    def failures(self, row_count: Column) -> Column:
        return row_count


@dataclass(frozen=True)
class Unique(DataTest):
    """Count one failure per duplicated value, ignoring nulls."""

    name: ClassVar[str] = "unique"

    def is_suspect(self) -> Column:
        return isnotnull(self.column)

    def failures(self, row_count: Column) -> Column:
        return (row_count > 1).cast("bigint")


@dataclass(frozen=True)
class AcceptedValues(DataTest):
    """Count one failure per distinct value not in `values`, ignoring nulls."""

    values: Sequence[str]
    name: ClassVar[str] = "accepted_values"

    def is_suspect(self) -> Column:
        return ~col(self.column).isin(*self.values)

    def failures(self, row_count: Column) -> Column:
        return lit(1)


Suite = Mapping[str, Sequence[DataTest]]


def run_suite(
    models: Mapping[str, DataFrame], suite: Suite, scopes: DataFrame | None = None
) -> DataFrame:
    """Return one row per test with `failures` and `passed`, scanning each model once.

    If `scopes` is given, run the suite once per scope row, on the model rows matching its columns.
    """
    tests = [
        (model, test) for model, model_tests in suite.items() for test in model_tests
    ]
    if scopes is None:
        scopes = single_row(next(iter(models.values())).sparkSession)
    scope_cols = scopes.columns

    def get_suspect_rows(model: str) -> DataFrame:
        tests_by_id = {
            test_id: test for test_id, (name, test) in enumerate(tests) if name == model
        }
        test_structs = [
            struct(
                lit(test_id).alias("test"),
                test.is_suspect().alias("is_suspect"),
                when(test.is_suspect(), col(test.column).cast("string")).alias("value"),
            )
            for test_id, test in tests_by_id.items()
        ]
        df = models[model].where(
            reduce(or_, (test.is_suspect() for test in tests_by_id.values()))
        )
        return df.select(*scope_cols, inline(array(*test_structs))).where("is_suspect")

    failures = coalesce(
        *(
            when(col("test") == test_id, test.failures(col("count")))
            for test_id, (_, test) in enumerate(tests)
        )
    )
    failures_by_value = (
        union_by_name(map(get_suspect_rows, suite))
        .groupBy(*scope_cols, "test", "value")
        .count()
        .select(*scope_cols, "test", failures.alias("failures"))
    )
    all_tests = scopes.withColumn("test", explode_literals(range(len(tests))))
    totals = (
        union_by_name([failures_by_value, all_tests])
        .groupBy(*scope_cols, "test")
        .agg(zeroifnull(F.sum("failures")).alias("failures"))
    )

    def get_label(labels: Sequence[str]) -> Column:
        return get(lit(list(labels)), "test")

    return totals.select(
        *scope_cols,
        get_label([model for model, _ in tests]).alias("model"),
        get_label([test.column for _, test in tests]).alias("column_name"),
        get_label([test.name for _, test in tests]).alias("test_name"),
        "failures",
        (col("failures") == 0).alias("passed"),
    )
