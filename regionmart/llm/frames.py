"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from regionmart.llm.arrays import run_offsets
from regionmart.storage.scratch import checkpoint_to_parquet

Built = TypeVar("Built")
Batches = Iterator[pa.RecordBatch]

DOC_KEY_TYPE = "struct<doc_id bigint, text_key bigint>"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


def text_key() -> Column:
    """Return a hash of the text, used to distinguish rows with a duplicate or null `doc_id`."""
    return xxhash64(text_or_empty()).alias("text_key")


def doc_key() -> Column:
    """Return a struct of `doc_id` and `text_key` for use as a null-safe join key."""
    # Match the stored type so that joins need no cast and can preserve partitioning.
    return struct("doc_id", text_key()).cast(DOC_KEY_TYPE)


def keep_documents(
    docs_df: DataFrame, selected_df: DataFrame, once: bool = False
) -> DataFrame:
    """Semi-join `docs_df` with `selected_df` on `doc_id` and `text_key`.

    If `once` is true, also deduplicate the result on that key.
    """
    key_col = unique_column_name(docs_df, "key")
    duplicate_col = unique_column_name(docs_df, "repeat")
    keys_df = selected_df.select(
        struct("doc_id", "text_key").cast(DOC_KEY_TYPE).alias(key_col)
    )
    matched_df = docs_df.withColumn(key_col, doc_key()).join(
        keys_df, key_col, "left_semi"
    )
    if once:
        tiebreaker = struct(
            *(f"`{name}`" for name in docs_df.columns if name != "text")
        )
        window = Window.partitionBy(key_col).orderBy(to_json(tiebreaker))
        matched_df = matched_df.withColumn(
            duplicate_col, row_number().over(window) > 1
        ).where(~col(duplicate_col))
    return matched_df.drop(key_col, duplicate_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in (0, 1) that is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(2**52)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage and clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return checkpoint_to_parquet(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def with_row_number(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add a zero-based row number within each group, ordered by `bucket` and then `order`.

    Rows are sorted per bucket, so no task has to sort a whole group, and offset by the row count
    of the preceding buckets. Group keys and buckets must not be null. `df` is read twice.
    """
    bucket_col = unique_column_name(df, "bucket")
    offset_col = unique_column_name(df, "bucket_start")
    bucketed_df = df.withColumn(bucket_col, bucket)
    cumulative_window = Window.partitionBy(*group_cols).orderBy(bucket_col)
    offsets_df = (
        bucketed_df.groupBy(*group_cols, bucket_col)
        .agg(count("*").alias(offset_col))
        .withColumn(
            offset_col, F.sum(offset_col).over(cumulative_window) - col(offset_col)
        )
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy(*group_cols, bucket_col).orderBy(*order))
        - 1
    )
    other_cols = [
        f"`{column}`" for column in df.columns if column.lower() != output_col
    ]
    return bucketed_df.join(offsets_df, [*group_cols, bucket_col]).select(
        *other_cols, (col(offset_col) + index_in_bucket).alias(output_col)
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Batches], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` over batches sorted by numeric keys, never splitting a group across batches.

    Many small groups can share a batch, whereas `applyInArrow` would send them one at a time. The
    caller is responsible for bounding group size.
    """

    def rebatch_by_group(batches: Batches) -> Batches:
        pending: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch]) if pending else batch
            last_group_start = run_offsets(*(batch[key].to_numpy() for key in keys))[-2]
            if last_group_start:
                yield batch.slice(0, last_group_start)
            pending = [batch.slice(last_group_start)]
        yield from pending

    # An explicit partition count stops AQE from coalescing small but expensive partitions.
    partitioned_df = df.repartition(shuffle_partitions(df.sparkSession), *keys)
    return partitioned_df.sortWithinPartitions(*keys).mapInArrow(
        lambda batches: func(rebatch_by_group(batches)), schema
    )


def once_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Broadcast `args` and return a getter that caches `factory(*args)` per Python worker.

    The arguments must be plain values of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create
