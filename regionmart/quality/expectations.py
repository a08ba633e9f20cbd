"""Data tests learnt from past loads: bounds on volumes, null rates, parse errors and value ranges."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    every,
    expr,
    format_string,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    percentile,
    percentile_approx,
    rint,
    sort_array,
    sqrt,
    struct,
    when,
)

from regionmart.functions.numeric import array_median, ratio
from regionmart.functions.text import as_date, as_number, date_sql
from regionmart.ingest.releases import DEFAULT_RUN_DATE
from regionmart.jobs import job
from regionmart.operators.columns import union_by_name, with_columns_no_pushdown
from regionmart.sources.tables import read_table
from regionmart.storage.scratch import checkpoint_to_parquet

# A metric's baseline is the median of this many loads, which tracks trends but resists one outlier.
BASELINE_LOADS = 3

# A date with less than this fraction of a feed's typical row count is treated as a typo, not a load.
UNASSIGNED_ROW_TOLERANCE = 0.05

# Distance from the baseline to each bound, in standard deviations.
MAX_DEVIATIONS = 4.0

# Minimum margin as a fraction of the baseline, however stable the metric has been.
MIN_RELATIVE_MARGIN = 0.1

# Converts median absolute deviation (MAD) to standard deviation for normally distributed data.
MAD_TO_STDDEV = 1.4826

# Check ranges with percentiles, since a few mistyped values would make min and max meaningless.
PERCENTILES = {"p05": 0.05, "median": 0.5, "p95": 0.95}

TEST_KEY = ["table_name", "column_name", "metric"]
WHOLE_ROW = "*"


@dataclass(frozen=True)
class Feed:
    """A monitored table, its load date column and SQL expression, and the columns to profile."""

    table: str
    dated_by: str
    load: str
    numbers: Sequence[str]
    dates: Sequence[str] = ()
    others: Sequence[str] = ()


_RENT_NUMERIC_COLUMNS = ("rental_price_index", "annual_change")
FEEDS = (
    # Raw rent rows have no load timestamp, so each month of readings is treated as a load.
    Feed(
        "raw_rental_index",
        "period",
        f"trunc({date_sql('period')}, 'month')",
        numbers=_RENT_NUMERIC_COLUMNS,
        others=("region",),
    ),
    Feed(
        "rental_updates",
        "release_month",
        "release_month",
        numbers=_RENT_NUMERIC_COLUMNS,
        dates=("period",),
        others=("region",),
    ),
    Feed(
        "listing_snapshots",
        "seen_at",
        "trunc(CAST(seen_at AS DATE), 'week')",
        numbers=("asking_price", "bedrooms", "floor_area_sqm"),
        others=("region", "property_type", "price_method", "listed_on"),
    ),
)


def compute_load_metrics(df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per load, column and metric, with its `value` and the load's `row_count`.

    Rows with a missing or unparseable date are grouped under a null `load`.
    """
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}
    typed_cols = {
        name: as_number(name) if name in string_cols else col(name)
        for name in feed.numbers
    }
    typed_cols |= {name: as_date(name) for name in feed.dates}

    row_count = count("*")
    metrics = {(WHOLE_ROW, "row_count"): row_count}
    for name in (*feed.numbers, *feed.dates, *feed.others):
        metrics[name, "null_rate"] = (row_count - count(name)) / row_count
        if name in string_cols and name in typed_cols:
            metrics[name, "unreadable_rate"] = (
                count(name) - count(f"typed_{name}")
            ) / row_count
    for name in feed.numbers:
        percentiles = percentile_approx(
            f"typed_{name}", list(PERCENTILES.values()), 1_000
        )
        metrics |= {
            (name, metric): percentiles[i] for i, metric in enumerate(PERCENTILES)
        }

    metric_structs = (
        struct(
            lit(name).alias("column_name"),
            lit(metric).alias("metric"),
            value.cast("double").alias("value"),
        )
        for (name, metric), value in metrics.items()
    )
    return (
        with_columns_no_pushdown(df, load=expr(feed.load))
        .withColumns({f"typed_{name}": value for name, value in typed_cols.items()})
        .groupBy("load")
        .agg(row_count.alias("row_count"), array(*metric_structs).alias("measures"))
        .withColumns({"table_name": lit(feed.table), "dated_by": lit(feed.dated_by)})
        .select("table_name", "dated_by", "load", "row_count", inline("measures"))
    )


def get_feed_states(metrics: DataFrame, run_date: date) -> DataFrame:
    """Return one row per feed with its `newest` load as of the run date and unassigned row counts.

    `undated_rows` have no load date. `later_rows` are dated after `newest`, e.g. by a mistyped year.
    """
    feed_window = Window.partitionBy("table_name")
    load = col("load")
    row_count = col("row_count")
    eligible_count = when(load <= lit(run_date), row_count)
    typical_count = percentile(eligible_count, 0.5, row_count).over(feed_window)
    return (
        metrics.where("metric = 'row_count'")
        .withColumn(
            "is_load", eligible_count >= UNASSIGNED_ROW_TOLERANCE * typical_count
        )
        .withColumn("newest", F.max(when(col("is_load"), load)).over(feed_window))
        .withColumn("is_past", (load <= col("newest")).eqNullSafe(True))
        .groupBy("table_name", "dated_by", "newest")
        .agg(
            count_if("is_past").cast("int").alias("loads"),
            F.sum(expr("if(load IS NULL, row_count, 0)")).alias("undated_rows"),
            F.sum(expr("if(load IS NULL OR is_past, 0, row_count)")).alias(
                "later_rows"
            ),
        )
    )


def _get_unassigned_counts(states: DataFrame) -> DataFrame:
    renamed = states.withColumnsRenamed({"dated_by": "column_name", "newest": "load"})
    id_cols = ["table_name", "column_name", "load", "loads"]
    counts = renamed.unpivot(id_cols, ["undated_rows", "later_rows"], "metric", "value")
    return counts.withColumn("value", col("value").cast("double"))


def _margin() -> Column:
    """Return the allowed deviation from `centre`, based on `usual_step` and the load's row count."""
    baseline = col("centre")
    row_count = col("row_count")
    # Even a stable feed has sampling noise, which matters more for smaller loads.
    standard_error = coalesce(
        when(_is_rate(), sqrt((baseline * (1 - baseline) + 1 / row_count) / row_count)),
        when(col("metric") == "row_count", sqrt(baseline)),
    )
    return greatest(
        MAX_DEVIATIONS * MAD_TO_STDDEV * col("usual_step") * _step_scale(baseline),
        MAX_DEVIATIONS * standard_error,
        MIN_RELATIVE_MARGIN * F.abs(baseline),
        # Integer values, such as bedroom counts, cannot change by less than one.
        when(~_is_rate() & col("is_whole"), 1.0),
    )


def _step_scale(baseline: Column) -> Column:
    """Return 1 for rates, else the baseline's magnitude, so past deviations stay comparable."""
    return when(_is_rate(), 1.0).otherwise(F.abs(baseline))


def _compute_rolling_bounds(metrics: DataFrame) -> DataFrame:
    """Compute bounds from each load and its history, with the following load's `next_value`.

    Bounds are centred on the current baseline. Their width reflects how far past loads deviated
    from the preceding baseline.
    """
    window = Window.partitionBy(*TEST_KEY).orderBy("load")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    value = col("value")
    centre = col("centre")
    margin = col("margin")
    rolling_median = array_median(sort_array("latest"))
    deviation = ratio(F.abs(value - col("expected")), _step_scale(col("expected")))
    return (
        metrics.where("value IS NOT NULL")
        .withColumn(
            "latest",
            collect_list(value).over(window.rowsBetween(1 - BASELINE_LOADS, 0)),
        )
        .withColumns(
            {"centre": rolling_median, "expected": lag(rolling_median).over(window)}
        )
        .withColumns(
            {
                "usual_step": percentile_approx(deviation, 0.5, 1_000).over(
                    cumulative_window
                ),
                "is_whole": every(value == rint(value)).over(cumulative_window),
                "lowest": F.min(value).over(cumulative_window),
                "next_value": lead(value).over(window),
            }
        )
        .withColumn("margin", _margin())
        .withColumns(
            {
                "lower_bound": greatest(centre - margin, when(col("lowest") >= 0, 0.0)),
                "upper_bound": least(centre + margin, when(_is_rate(), 1.0)),
            }
        )
    )


def _format_expectation(lower: Column, upper: Column) -> Column:
    return format_string(
        "%s(%s) between %.7g and %.7g", "metric", "column_name", lower, upper
    )


def suggest_unassigned_bounds(states: DataFrame) -> DataFrame:
    """Suggest bounds on unassigned row counts, allowing for a typical increase in the next load."""
    avg_per_load = col("value") / greatest("loads", lit(1))
    lower = lit(0.0)
    upper = col("value") + avg_per_load + MAX_DEVIATIONS * sqrt(avg_per_load)
    return _get_unassigned_counts(states).select(
        *TEST_KEY,
        _format_expectation(lower, upper).alias("proposed_test"),
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        col("value").alias("typical_value"),
        col("load").alias("last_load"),
        col("loads").alias("loads_learnt_from"),
        lit(0).alias("loads_backtested"),
    )


def suggest_bounds(metrics: DataFrame) -> DataFrame:
    """Suggest bounds on each metric for the next load and backtest the rule on past loads.

    Each past load is tested against bounds learnt from the loads before it, so the pass rate
    indicates how often a test would alert. Each window partition holds one row per load.
    """

    def get_latest(value: Column | str) -> Column:
        return max_by(value, "load")

    lower = get_latest("lower_bound")
    upper = get_latest("upper_bound")
    num_tested = count("next_value")
    return (
        _compute_rolling_bounds(metrics)
        .groupBy(*TEST_KEY)
        .agg(
            _format_expectation(lower, upper).alias("proposed_test"),
            lower.alias("lower_bound"),
            upper.alias("upper_bound"),
            get_latest("centre").alias("typical_value"),
            F.max("load").alias("last_load"),
            count("*").cast("int").alias("loads_learnt_from"),
            num_tested.alias("loads_backtested"),
            ratio(count_if(_within_bounds("next_value")), num_tested).alias(
                "backtest_pass_rate"
            ),
        )
    )


def check_loads(metrics: DataFrame, bounds: DataFrame) -> DataFrame:
    """Check new load metrics against suggested bounds, which are fixed-size and safe to broadcast."""
    limits = bounds.select(*TEST_KEY, "lower_bound", "upper_bound")
    return metrics.join(broadcast(limits), TEST_KEY).withColumn(
        "passed", _within_bounds("value").eqNullSafe(True)
    )


def _is_rate() -> Column:
    return col("metric").endswith("_rate")


def _within_bounds(col_name: str) -> Column:
    return col(col_name).between(col("lower_bound"), col("upper_bound"))


def _compute_feed_metrics(
    spark: SparkSession, data_dir: str, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return all load metrics with their feed's `newest` load, and the `get_feed_states` result."""
    feed_metrics = (
        compute_load_metrics(read_table(spark, data_dir, feed.table), feed)
        for feed in FEEDS
    )
    metrics = checkpoint_to_parquet(union_by_name(feed_metrics))
    states = get_feed_states(metrics, run_date)
    return (
        metrics.join(broadcast(states.select("table_name", "newest")), "table_name"),
        states,
    )


@job
def expectation_suggestions(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Suggest data tests for the next load of the rent index, its updates and the listings.

    Each row gives bounds for one metric of one column, learnt from all loads up to the run date,
    along with the rule's backtest pass rate on those loads.
    """
    metrics, states = _compute_feed_metrics(spark, data_dir, run_date)
    return union_by_name(
        [
            suggest_bounds(metrics.where("load <= newest")),
            suggest_unassigned_bounds(states),
        ]
    )


@job
def latest_load_check(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    stray_rows: int = 0,
) -> DataFrame:
    """Check each feed's latest load as of the run date against bounds learnt from earlier loads.

    Rows with no parseable date and rows dated after that load may still belong to it. Each category
    has its own test, which fails if its row count exceeds `stray_rows`.
    """
    metrics, states = _compute_feed_metrics(spark, data_dir, run_date)
    bounds = suggest_bounds(metrics.where("load < newest"))
    latest_metrics = metrics.where("load = newest").select(*TEST_KEY, "load", "value")
    unassigned_checks = (
        _get_unassigned_counts(states)
        .drop("loads")
        .withColumns({"lower_bound": lit(0.0), "upper_bound": lit(float(stray_rows))})
        .withColumn("passed", _within_bounds("value"))
    )
    return union_by_name([check_loads(latest_metrics, bounds), unassigned_checks])
