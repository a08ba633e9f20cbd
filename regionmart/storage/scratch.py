"""Working space that outlives any executor: the shared folder named in `spark.checkpoint.dir`."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from regionmart.storage import files


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="regionmart-")).as_uri())
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty checkpoint subdirectory that is deleted when the application exits."""
    scratch_dir = files.join_path(
        get_checkpoint_folder(spark), f"regionmart-{uuid.uuid4().hex}"
    )
    files.make_temporary_folder(spark, scratch_dir)
    return scratch_dir


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in a scratch directory and read them back to truncate their lineage.

    Parquet enables column pruning downstream and lets Spark plan joins from the actual data size
    rather than an estimate.
    """
    spark = rows.sparkSession
    path = files.join_path(create_scratch_folder(spark), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
