"""Deduplication of redelivered rows across micro-batches, regardless of how late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from regionmart.storage.table import Partition
from regionmart.storage.warehouse import Layer, Warehouse


class DeliveryLog:
    """A deduplication log with one row per accepted ID, partitioned by `period` and batch ID.

    A redelivered row has the same values, and therefore the same period, as the original. Each
    batch only needs to look up IDs in its own periods instead of scanning the full history.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, columns: str, id_column: str, period: str
    ):
        self.id_column, self.period = id_column, period
        self.table = warehouse.table(
            Layer.AUDIT,
            name,
            f"{columns}, batch_id bigint",
            [period, "batch_id"],
            published=False,
        )

    def accept(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a batch and log its new rows, for streams that don't need them returned.

        The first batch contains the backlog and needs no anti join. A single sort both deduplicates
        it and clusters it by period, which avoids a second shuffle on write.
        """
        is_first_batch = not self.table.exists()
        self.record(
            self.unseen(batch_df, batch_id, sort=is_first_batch),
            batch_id,
            shuffle=not is_first_batch,
        )

    def unseen(
        self, batch_df: DataFrame, batch_id: int, sort: bool = False
    ) -> DataFrame:
        """Return distinct rows whose IDs no earlier batch logged. A replay returns the same rows."""
        deduped_df = self._sorted_distinct(batch_df) if sort else batch_df.distinct()
        if not self.table.exists():
            return deduped_df
        periods = batch_df.select(self.period).distinct().collect()
        logged_df = self.table.read_partitions(periods).where(
            col("batch_id") < batch_id
        )
        return deduped_df.join(logged_df, self.id_column, "left_anti")

    def record(self, df: DataFrame, batch_id: int, shuffle: bool = True) -> None:
        self.table.replace_partitions(df.withColumn("batch_id", lit(batch_id)), shuffle)

    def periods_added_to(self, batch_id: int) -> list[Partition]:
        """Return the periods in which the given batch logged rows."""
        return [(period,) for period, _ in self.table.partitions(batch_id=batch_id)]

    def _sorted_distinct(self, df: DataFrame) -> DataFrame:
        """Return distinct rows sorted by period and ID. Range partitioning splits skewed periods."""
        sort_cols = [
            self.period,
            self.id_column,
            *df.drop(self.period, self.id_column).columns,
        ]
        # Unlike `distinct`, this builds no hash tables and reuses the sort the write already needs.
        row_number = F.row_number().over(
            Window.partitionBy(*sort_cols).orderBy(self.id_column)
        )
        ranked_df = df.repartitionByRange(*sort_cols).withColumn("_copy", row_number)
        return ranked_df.where("_copy = 1").drop("_copy")
