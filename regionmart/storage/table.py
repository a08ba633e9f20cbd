"""Parquet-backed tables with an explicit schema and idempotent overwrite and merge operations."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from regionmart.operators.columns import (
    conform_to_schema,
    empty_frame,
    to_nullable_schema,
)
from regionmart.storage import files

logger = logging.getLogger(__name__)

Partition = tuple
Combine = Callable[[DataFrame, DataFrame], DataFrame]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance low-volume output, such as rejected rows, to avoid writing many small files."""
    return df.hint("rebalance")


class Table:
    """A single-writer Parquet table with idempotent writes.

    Partition columns hold integers, dates or simple strings, with cardinality bounded by the
    calendar or a bucket count. A partition is identified by the tuple of those values.

    Rows are shuffled by the partition columns before writing to produce fewer, larger files. Pass
    `clustered=False` to skip the shuffle when each write targets only a few partitions.
    `on_write` is called with the table after each write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        clustered: bool = True,
        on_write: Callable[[Table], None] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = to_nullable_schema(schema)
        self.partition_by = list(partition_by)
        self.clustered = clustered
        self.on_write = on_write
        self._staged_rows = files.join_path(f"{path}.staged", "rows")
        self._staged_note = files.join_path(f"{path}.staged", "pending")

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def is_built(self) -> bool:
        """Return whether the last `replace` completed, based on Spark's `_SUCCESS` marker."""
        return files.exists(self.spark, files.join_path(self.path, "_SUCCESS"))

    def create(self) -> None:
        """Create the table directory if it is missing, preserving any existing data."""
        files.make_folder(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all current rows, or return an empty DataFrame if the table was never written."""
        return self._scan([self.path] if self.exists() else [])

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        return self._scan(
            [files.join_path(self.path, name) for name in self._stored(partitions)]
        )

    def partitions(self, **filters: object) -> list[Partition]:
        """List partitions matching `filters`, as tuples of strings parsed from directory names."""
        pattern = self._folder(
            [filters.get(column, "*") for column in self.partition_by]
        )
        return [
            tuple(segment.partition("=")[2] for segment in name.split("/"))
            for name in files.glob_children(self.spark, self.path, pattern)
        ]

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in `df`."""
        return [
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        ]

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`. Columns are matched by name; missing ones become null."""
        if self._pending() is not None:
            files.write_text(self.spark, self._staged_note, "")
        self._write(df, "", "static")

    def replace_partitions(self, df: DataFrame, shuffle: bool = True) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._write(df, "", "dynamic", shuffle)

    def replace_partition(self, partition: Partition, df: DataFrame) -> None:
        """Overwrite the given partition or partition prefix, even if `df` is empty."""
        self._write(df, self._folder(partition), "static")

    def empty_partitions(self, partitions: Iterable[Partition]) -> None:
        """Truncate the given partitions."""
        self._empty(self._stored(partitions))

    def merge(
        self,
        incoming_df: DataFrame,
        merge_fn: Combine,
        partitions: Iterable[Partition] | None = None,
    ) -> None:
        """Overwrite the affected partitions with `merge_fn(existing_df, incoming_df)`.

        `merge_fn` receives existing rows from those partitions only. They default to the
        partitions in `incoming_df`; pass `partitions` if they are already known to avoid a scan.
        """
        self.recover()
        if partitions is None:
            partitions = self.partitions_of(incoming_df) if self.exists() else []
        affected_dirs = self._stored(partitions)
        merged_df = merge_fn(
            self._scan([files.join_path(self.path, name) for name in affected_dirs]),
            incoming_df,
        )
        if affected_dirs:
            self._stage(merged_df, affected_dirs)
            self.recover()
        else:
            self.replace_partitions(merged_df)

    def replace_keeping(self, retained_df: DataFrame, df: DataFrame) -> None:
        """Overwrite the table with the union of `df` and the existing rows in `retained_df`.

        Only `retained_df` is staged, since `df` can be recomputed if the write is interrupted.
        """
        self._stage(retained_df, [])
        self._write(
            self._staged().read().unionByName(conform_to_schema(df, self.schema)),
            "",
            "static",
        )
        files.write_text(self.spark, self._staged_note, "")

    def recover(self) -> None:
        """Commit any rows left staged by an unfinished `merge` or `replace_keeping`."""
        stale_dirs = self._pending()
        if stale_dirs is not None:
            self.replace_partitions(self._staged().read(), shuffle=False)
            self._empty(stale_dirs)
            files.write_text(self.spark, self._staged_note, "")

    def _stage(self, df: DataFrame, replaced_dirs: list[str]) -> None:
        """Stage `df` next to the table, with a manifest of the `replaced_dirs` it leaves empty.

        Overwrites aren't atomic, so an interrupted one could lose existing rows that can't be
        recomputed, whereas copying staged data is safe to retry. The staged data uses the table's
        partitioning, so its directories show which partitions have rows and the copy needs no shuffle.
        """
        self._staged().replace(df)
        staged_dirs = (
            map(self._folder, self._staged().partitions())
            if self.partition_by
            else replaced_dirs
        )
        stale_dirs = sorted(set(replaced_dirs).difference(staged_dirs))
        files.write_text(self.spark, self._staged_note, json.dumps(stale_dirs))

    def _staged(self) -> Table:
        return Table(
            self.spark,
            self._staged_rows,
            self.schema,
            self.partition_by,
            self.clustered,
        )

    def _pending(self) -> list[str] | None:
        """Return the staging manifest, or None if it is missing, blank or partially written."""
        manifest = files.read_text(self.spark, self._staged_note) or ""
        return json.loads(manifest) if manifest.endswith("]") else None

    def _folder(self, partition: Partition) -> str:
        return "/".join(
            f"{column}={_NULL_PARTITION if value is None else value}"
            for column, value in zip(self.partition_by, partition)
        )

    def _stored(self, partitions: Iterable[Partition]) -> list[str]:
        partition_dirs = sorted({self._folder(partition) for partition in partitions})
        return files.list_existing_children(self.spark, self.path, partition_dirs)

    def _empty(self, partition_dirs: Iterable[str]) -> None:
        for partition_dir in partition_dirs:
            self._write(empty_frame(self.spark, self.schema), partition_dir, "static")

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(
            *(f"`{name}`" for name in self.schema.names)
        )

    def _write(
        self,
        df: DataFrame,
        partition_dir: str,
        overwrite_mode: str,
        shuffle: bool = True,
    ) -> None:
        """Write `df` under `partition_dir`, whose path encodes the static partition values."""
        logger.info("Writing %s", files.join_path(self.path, partition_dir))
        depth = partition_dir.count("=")
        static_cols = self.partition_by[:depth]
        dynamic_cols = self.partition_by[depth:]
        df = conform_to_schema(df, self.schema).drop(*static_cols)
        if dynamic_cols and self.clustered and shuffle:
            # Unlike a plain repartition, rebalance splits a skewed partition across tasks.
            df = df.hint("rebalance", *dynamic_cols)
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*dynamic_cols).parquet(
            files.join_path(self.path, partition_dir)
        )
        if self.on_write:
            self.on_write(self)
