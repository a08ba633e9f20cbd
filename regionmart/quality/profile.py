"""Column-level profiling with a single scan per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField

from regionmart.jobs import job
from regionmart.operators.columns import union_by_name
from regionmart.sources.tables import read_table

PROFILED_TABLES = (
    "raw_rental_index",
    "raw_mortgage_rates",
    "raw_building_consents",
    "listing_snapshots",
)

# 2^14 HyperLogLog (HLL) registers: 16 KB per column, for a standard error of 0.8%.
SKETCH_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's exact row and null counts, max length and approximate distinct count."""

    def profile_field(field: StructField) -> Column:
        value = col(field.name)
        is_string = isinstance(field.dataType, StringType)
        # Hash the values first, since HLL sketches support few types and ignore empty strings.
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(value)).alias("null_count"),
            (F.max(length(value)) if is_string else lit(None).cast("int")).alias(
                "max_length"
            ),
            hll_sketch_estimate(sketch).alias("distinct_values"),
        )

    profiles = df.agg(array(*map(profile_field, df.schema)).alias("profiles"))
    return profiles.select(inline("profiles"))


@job
def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw tables, as stored."""

    def profile_table(name: str) -> DataFrame:
        profiles = profile_columns(read_table(spark, data_dir, name))
        return profiles.select(lit(name).alias("table_name"), "*")

    return union_by_name(map(profile_table, PROFILED_TABLES))
