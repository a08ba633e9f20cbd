"""Decode uploaded workbook bytes into sheet rows and typed cells."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, posexplode, when
from pyspark.sql.pandas.types import to_arrow_schema

from regionmart.functions.text import as_date, as_number
from regionmart.operators.columns import to_nullable_schema, with_columns_no_pushdown
from regionmart.sources import xlsx

DECODED_SCHEMA = (
    "upload_id bigint, source string, problem string, sheet string, sheet_pos int, row_idx int, "
    "columns array<int>, kinds array<string>, texts array<string>"
)

# Flush a batch at this estimated size. Each cell counts as its text length plus a fixed overhead.
BATCH_WEIGHT = 4 << 20
CELL_WEIGHT = 64

# Pickle the parser module by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def decode_uploads(uploads_df: DataFrame, custom_dates: bool = False) -> DataFrame:
    """Decode each upload into one row per non-empty sheet row, plus a `problem` row on failure.

    `columns`, `kinds` and `texts` list only the non-empty cells, with dates as yyyy-MM-dd.
    A number is a date if it has a built-in date format or, with `custom_dates`, any date format.
    Rows are streamed rather than buffered per workbook, so a corrupt upload may emit partial rows.
    The functions below filter those out; persist the result before passing it to them.
    """
    schema = to_nullable_schema(DECODED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    read_rows = partial(xlsx.read_rows, custom_dates=custom_dates)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, estimated_size = [], 0
        for batch in batches:
            for upload in batch.to_pylist():
                for row in read_rows(upload.pop("content")):
                    rows.append(row | upload)
                    estimated_size += sum(
                        CELL_WEIGHT + len(text) for text in row.get("texts", [""])
                    )
                    if estimated_size >= BATCH_WEIGHT:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, estimated_size = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # Decoding costs far more than a shuffle, so repartition the uploads evenly first. Without an
    # explicit count, AQE would coalesce the partitions because the compressed data is small.
    num_partitions = int(
        uploads_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned_df = uploads_df.select("upload_id", "source", "content").repartition(
        num_partitions, "upload_id"
    )
    return repartitioned_df.mapInArrow(decode_batches, schema)


def unreadable_uploads(decoded_df: DataFrame) -> DataFrame:
    unreadable_df = decoded_df.where("problem IS NOT NULL")
    return unreadable_df.selectExpr("upload_id", "source", "problem AS reason")


def _drop_unreadable_uploads(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.join(unreadable_uploads(decoded_df), "upload_id", "left_anti")


def to_sheet_rows(decoded_df: DataFrame) -> DataFrame:
    """Convert decoded uploads to the `sheet_rows` schema, using `upload_id` as `file_id`."""
    padding_expr = (
        "array_repeat(string(NULL), columns[i] - coalesce(get(columns, i - 1) + 1, 0))"
    )
    cells_expr = (
        f"flatten(transform(texts, (text, i) -> array_append({padding_expr}, text)))"
    )
    return _drop_unreadable_uploads(decoded_df).selectExpr(
        "upload_id AS file_id",
        "sheet",
        "sheet_pos",
        "row_idx",
        f"explode(array({cells_expr})) AS cells",
    )


def to_typed_cells(decoded_df: DataFrame) -> DataFrame:
    """Return one row per cell, with its value in the column that matches its type."""
    cell_type = get("kinds", "place")
    value_columns = {
        "text_value": when(cell_type == xlsx.TEXT, col("text")),
        "number_value": when(cell_type == xlsx.NUMBER, as_number("text")),
        "date_value": when(cell_type == xlsx.DATE, as_date("text")),
    }
    cells_df = _drop_unreadable_uploads(decoded_df).select(
        "*", posexplode("texts").alias("place", "text")
    )
    return (
        with_columns_no_pushdown(cells_df, **value_columns)
        .withColumn("col_idx", get("columns", "place"))
        .dropna(how="all", subset=list(value_columns))
        .select("upload_id", "sheet_pos", "row_idx", "col_idx", "sheet", *value_columns)
    )
