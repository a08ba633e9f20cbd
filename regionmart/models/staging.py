"""Staging models that parse raw strings into typed columns. Unparseable values become null.

A model is declared once, as SQL expressions, and serves both as a DataFrame transformation and as
a catalog view. Rows are filtered on their raw values, so a value that fails to parse stays
visible to the data tests.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from regionmart.functions.text import (
    date_sql,
    number_sql,
    quoted,
    normalise_region_sql,
    whole_number_sql,
)
from regionmart.jobs import job
from regionmart.operators.columns import to_nullable_schema, with_columns_no_pushdown
from regionmart.sources.tables import SCHEMAS, read_table, require_columns, table_path
from regionmart.storage.warehouse import Layer, Warehouse
from regionmart.vocabulary import (
    CONSENTS,
    DWELLING_TYPES,
    FIRST_YEAR,
    LAST_YEAR,
    RATES,
    RENTS,
    SERIES_LABELS,
    TERMS,
)


@dataclass(frozen=True)
class StagingModel:
    """Filter raw rows by `keep` and select `columns`, grouping by them to aggregate any `totals`.

    `passthrough_cols` are kept unchanged and act as extra grouping keys when aggregating.
    """

    name: str
    description: str
    source: str
    raw_table: str
    keep: str
    columns: Mapping[str, str]
    totals: Mapping[str, str] = field(default_factory=dict)

    def apply(self, raw: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
        raw_cols = to_nullable_schema(SCHEMAS[self.raw_table]).names
        filtered = raw.selectExpr(
            *passthrough_cols, *(f"string({name}) AS {name}" for name in raw_cols)
        ).where(self.keep)
        if self.totals:
            grouped = filtered.groupBy(
                *passthrough_cols, *map(expr, _alias_expressions(self.columns))
            )
            return grouped.agg(*map(expr, _alias_expressions(self.totals)))
        return filtered.selectExpr(*passthrough_cols, *_alias_expressions(self.columns))

    def parse_once(
        self,
        raw: DataFrame,
        columns: Sequence[str],
        passthrough_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Parse `columns` of the filtered, unaggregated rows, so later filters don't reparse."""
        parsed_cols = {name: expr(self.columns[name]) for name in columns}
        return with_columns_no_pushdown(raw.where(self.keep), **parsed_cols).select(
            *passthrough_cols, *columns
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the raw table from `data_dir` and apply the model."""
        return self.apply(read_table(spark, data_dir, self.raw_table))

    def publish(
        self, warehouse: Warehouse, raw_name: str, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Publish the model as a staging view over a raw table of the warehouse."""
        select_list = ", ".join(
            [
                *passthrough_cols,
                *_alias_expressions(self.columns),
                *_alias_expressions(self.totals),
            ]
        )
        raw_relation = warehouse.relation(Layer.RAW, raw_name)
        query = f"SELECT {select_list} FROM {raw_relation} WHERE {self.keep}"
        if self.totals:
            query += " GROUP BY ALL"
        view_cols = [*passthrough_cols, *self.columns, *self.totals]
        return warehouse.publish_view(
            Layer.STAGING, self.name, view_cols, query, self.description
        )

    def publish_over_folder(self, warehouse: Warehouse, data_dir: str) -> DataFrame:
        """Register the raw table from `data_dir` in the warehouse and publish the view over it."""
        require_columns(warehouse.spark, data_dir, self.raw_table)
        path = table_path(data_dir, self.raw_table)
        schema = SCHEMAS[self.raw_table]
        warehouse.attach(Layer.RAW, self.raw_table, path, schema)
        return self.publish(warehouse, self.raw_table)


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def _integer_sum_sql(column: str) -> str:
    # Sum as a decimal so that BIGINT overflow returns null instead of failing the job.
    return (
        f"try_cast(sum(CAST({whole_number_sql(column)} AS DECIMAL(20, 0))) AS BIGINT)"
    )


def _series_label_sql() -> str:
    cases = " ".join(
        f"WHEN {quoted(series)} THEN {quoted(label)}"
        for series, label in SERIES_LABELS.items()
    )
    return f"CASE series {cases} ELSE series END"


STAGED_CONSENTS = StagingModel(
    name="stg_building_consents",
    description="Dwellings consented nationally, by type. One row per year.",
    source=CONSENTS,
    raw_table="raw_building_consents",
    keep=f"{whole_number_sql('period')} BETWEEN {FIRST_YEAR} AND {LAST_YEAR}",
    columns={"consent_year": f"try_cast({whole_number_sql('period')} AS INT)"},
    totals={
        **{name: _integer_sum_sql(name) for name in (*DWELLING_TYPES, "all_dwellings")},
        "floor_area_000sqm": f"sum({number_sql('floor_area')})",
        "value_million_nzd": f"sum({number_sql('value')})",
    },
)

STAGED_RENTS = StagingModel(
    name="stg_rental_index",
    description="Rent index readings by region and month. Repeated readings are kept.",
    source=RENTS,
    raw_table="raw_rental_index",
    keep="region IS NOT NULL AND period IS NOT NULL AND rental_price_index IS NOT NULL",
    columns={
        "region": normalise_region_sql("region"),
        "period": date_sql("period"),
        "rental_price_index": number_sql("rental_price_index"),
        "annual_change_pct": number_sql("annual_change"),
    },
)

STAGED_RATES = StagingModel(
    name="stg_mortgage_rates",
    description="Mortgage rates in percent a year, by date, standard term and series.",
    source=RATES,
    raw_table="raw_mortgage_rates",
    keep=f"date IS NOT NULL AND rate_pct IS NOT NULL AND term IN ({', '.join(map(quoted, TERMS))})",
    columns={
        "rate_date": date_sql("date"),
        "term": "term",
        "rate_pct": number_sql("rate_pct"),
        "series": "series",
        "series_label": _series_label_sql(),
    },
)

STAGING_MODELS = (STAGED_RENTS, STAGED_RATES, STAGED_CONSENTS)


@job
def stg_building_consents(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish yearly consent totals. All rows for a year are summed, including duplicates."""
    return STAGED_CONSENTS.publish_over_folder(Warehouse(spark, location), data_dir)


@job
def stg_rental_index(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the rent index with normalised region names and parsed dates and numbers.

    Rows without a region, period or index are dropped. Unparseable values become null.
    """
    return STAGED_RENTS.publish_over_folder(Warehouse(spark, location), data_dir)


@job
def stg_mortgage_rates(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish typed rates for the eight standard terms, with a label for each series.

    Terms must match exactly, so whitespace-padded ones are dropped. Unparseable values become null.
    """
    return STAGED_RATES.publish_over_folder(Warehouse(spark, location), data_dir)
