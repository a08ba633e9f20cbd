"""Sharding by weighted rendezvous hashing. Only built-in functions are used.

Every shard draws a number for a record's key, and the best draw wins. A shard's draw doesn't depend
on the other shards, so adding one, or changing its weight, moves records only into or out of it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    log,
    shiftright,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from regionmart.llm.frames import shuffle_partitions, uniform, with_row_number

BUCKETS_PER_TASK = 8


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The key's shard: `i` with a chance in proportion to `weights[i]`. A weight of 0 drains one.

    Keys are hashed as text, so widening their type moves nothing. All null keys share a shard.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Shard weights must be finite and not negative, and one must be positive."
        )

    def draw(weight: Column, shard: Column) -> Column:
        score = try_divide(log(uniform(key.cast("string"), shard)), weight)
        return struct(score.alias("score"), shard.alias("shard"))

    return array_max(transform(lit([float(weight) for weight in weights]), draw))[
        "shard"
    ]


def assign_shards(
    rows: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    ties: Sequence[str] = (),
) -> DataFrame:
    """`rows` with their `shard` and their `slot` in it, which counts from 0 without gaps.

    Slots follow a hash of the key and the `ties` columns. That shuffles each shard reproducibly,
    and spreads the rows of a frequent or null key over many tasks. Repeated rows each get a slot,
    columns named `shard` or `slot` are replaced, and no rows give no rows.
    """
    buckets = BUCKETS_PER_TASK * shuffle_partitions(rows.sparkSession)
    sharded = rows.withColumn("shard", shard_of(col(key), weights))
    bits = math.ceil(buckets * max(weights) / sum(weights)).bit_length()
    order = xxhash64(col(key).cast("string"), *ties)
    return with_row_number(
        sharded, "slot", ["shard"], shiftright(order, 64 - bits), [order, key, *ties]
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new folder with one subfolder per shard, whose files in name order follow `slot`."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
