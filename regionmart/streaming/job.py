"""Base class for streaming jobs.

These jobs accept arbitrarily late data, so no watermark could bound Spark's state store. State is
kept in partitioned tables instead, and each micro-batch reads only the partitions it affects.
Spark replays an interrupted batch on restart, so every write must be idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from regionmart.storage.warehouse import Warehouse


class StreamJob(ABC):
    """Incrementally updates warehouse tables from an input stream."""

    name: ClassVar[str]

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply stateless transformations before `foreachBatch`, while the scan can still be pruned."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one prepared micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output from the current state of its tables."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the stream with one of Spark's triggers, such as `processingTime`."""
        writer = (
            self.prepare(stream_df)
            .writeStream.queryName(f"{self.warehouse.name}_{self.name}")
            .option("checkpointLocation", self.warehouse.checkpoint_path(self.name))
            .foreachBatch(self.process)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all new data with the `availableNow` trigger, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()
