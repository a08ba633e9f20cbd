"""Helpers to align, add and union columns by name."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct, when
from pyspark.sql.types import StructType


def to_nullable_schema(schema: StructType | str) -> StructType:
    """Convert a `StructType` or DDL string to a schema with every column nullable."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast the schema's columns from `df`, matching names case-insensitively.

    Missing columns are filled with nulls, and extra columns are dropped.
    """
    source_columns = {name.lower(): f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({source_columns.get(field.name.lower(), 'NULL')} AS {field.dataType.simpleString()}) "
            f"AS `{field.name}`"
            for field in to_nullable_schema(schema)
        )
    )


def single_row(spark: SparkSession) -> DataFrame:
    """Return one row with no columns, for selecting literals or adding a null row to a union."""
    return spark.range(0, 1, numPartitions=1).select()


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return conform_to_schema(single_row(spark).limit(0), schema)


def explode_literals(values: Iterable) -> Column:
    """Explode a small set of literals into one row per value."""
    return explode(array(*map(lit, values)))


def duplicate_rows_if(condition: Column) -> Column:
    """Duplicate the rows that match `condition`; the column is true only on the added copy."""
    return explode(when(condition, lit([False, True])).otherwise(lit([False])))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates; missing columns become null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown on expensive expressions.

    The optimizer inlines a projected expression into each filter that uses it. Generator output
    is never inlined, so wrapping the expressions in a generator evaluates them once per row.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, inline(array(values)))
