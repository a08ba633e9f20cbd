"""Running aggregates over groups that may be too large for one task."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    least,
    lit,
    xxhash64,
    zeroifnull,
)

from regionmart.storage.scratch import checkpoint_to_parquet

# Maximum group size that a single task sorts and scans.
ROWS_PER_TASK = 200_000

# Every task receives all block boundaries, so cap the block count and let blocks grow instead.
MAX_BLOCKS = 20_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the preceding (or following) rows of a group."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    ahead: bool = False


def max_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def min_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def min_after(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least, ahead=True)


def sum_before(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def split_into_blocks(
    df: DataFrame, keys: Sequence[str], position: Column, limit: int = ROWS_PER_TASK
) -> tuple[DataFrame, Column | None]:
    """Return the DataFrame and `block` column to pass to `with_running_aggregates`.

    The block is `None` unless a group exceeds `limit` rows. Block boundaries are quantiles of the
    numeric `position`, so blocks stay balanced even when positions are skewed.
    """
    group_sizes = df.groupBy(xxhash64(*keys)).count()
    max_group_size, total_rows = group_sizes.agg(
        zeroifnull(F.max("count")), F.sum("count")
    ).first()
    if max_group_size <= limit:
        return df, None
    num_blocks = min(math.ceil(total_rows / limit), MAX_BLOCKS)
    discretizer = QuantileDiscretizer(
        numBuckets=num_blocks,
        relativeError=0.25 / num_blocks,
        inputCol="position",
        outputCol="block",
    )
    positioned_df = checkpoint_to_parquet(
        df.withColumn("position", position.cast("double"))
    )
    return discretizer.fit(positioned_df).transform(positioned_df).drop(
        "position"
    ), col("block")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column | None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each group of non-null `keys`, excluding the current row.

    `order` must be unique within a group, and `block` must be non-decreasing in `order`. Blocks
    are scanned in parallel, and only one partial aggregate per block goes through the group-level
    window. Without `block`, each group is scanned by a single task.
    """
    if block is None:
        return df.withColumns(
            {
                name: spec.combine(_scan(spec, spec.value, keys, order), lit(None))
                for name, spec in aggregates.items()
            }
        )

    block_keys = [*keys, "_block"]
    blocked_df = df.withColumn("_block", block)
    block_totals = blocked_df.groupBy(*block_keys).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    prefix_totals = block_totals.select(
        *block_keys,
        *(
            _scan(spec, col(name), keys, "_block").alias(f"_carried_{name}")
            for name, spec in aggregates.items()
        ),
    )
    combined = {
        name: spec.combine(
            _scan(spec, spec.value, block_keys, order), col(f"_carried_{name}")
        )
        for name, spec in aggregates.items()
    }
    return (
        blocked_df.join(prefix_totals, block_keys)
        .withColumns(combined)
        .select(*df.columns, *aggregates)
    )


def _scan(
    spec: RunningAggregate, value: Column, keys: Sequence[str], order: str
) -> Column:
    return spec.aggregate(value).over(_preceding_rows_window(keys, order, spec.ahead))


def _preceding_rows_window(
    keys: Sequence[str], order: str, descending: bool
) -> WindowSpec:
    # Reverse the sort to look ahead: a growing frame takes linear time, a shrinking one doesn't.
    sort_order = desc(order) if descending else asc(order)
    return (
        Window.partitionBy(*keys)
        .orderBy(sort_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
