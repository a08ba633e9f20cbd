"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from regionmart.operators.columns import to_nullable_schema
from regionmart.sources.tables import SCHEMAS, table_path
from regionmart.specifications import render_specification


class Stop(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(owner: type, method: str) -> Iterator[None]:
    """Patch a method to raise `Stop` and assert that it interrupts the enclosed job."""
    with mock.patch.object(owner, method, side_effect=Stop), pytest.raises(Stop):
        yield


def simulate_cache_loss() -> AbstractContextManager:
    """Disable `persist` to simulate losing cached blocks to executor failures."""
    return mock.patch("pyspark.sql.classic.dataframe.DataFrame.persist")


def get_sample_dir(name: str) -> str:
    if not (root_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(root_dir) / name)


def build_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(to_nullable_schema(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame, where `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        build_arrow_table(schema, rows), to_nullable_schema(SCHEMAS.get(schema, schema))
    )


def add_table_file(
    data_dir: Path | str, table: str, rows: Iterable[Sequence | dict] | pa.Table
) -> None:
    """Append rows to a table in the data directory as a new Parquet file."""
    table_dir = Path(table_path(data_dir, table))
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else build_arrow_table(table, rows)
    file_name = f"part-{len(list(table_dir.iterdir())):03}.parquet"
    # Spark skips hidden files, so a running stream never sees a partially written file.
    pq.write_table(arrow_table, table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def create_data_dir(data_dir: Path, **tables: Iterable[Sequence | dict]) -> str:
    """Create a data directory with the given rows per table, leaving the other tables empty."""
    for table in SCHEMAS:
        add_table_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def query(
    data_dir: str, sql: str, using: Sequence[str] = ()
) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB with a view for each input table and each specification in `using`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(table_path(data_dir, table))
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{pattern}')")
    for name in using:
        connection.execute(f"CREATE VIEW {name} AS {render_specification(name)}")
    return connection.execute(sql)


def query_expected_rows(spec_name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    result = query(data_dir, render_specification(spec_name))
    return [column[0] for column in result.description], result.fetchall()


def assert_matches_spec(rows: DataFrame, spec_name: str, data_dir: str) -> None:
    columns, expected = query_expected_rows(spec_name, data_dir)
    assert rows.columns == columns
    assert_same_rows(rows, expected)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = _collect_sorted_rows(actual)
    expected = _collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but {len(expected)} expected"


def get_physical_plan(rows: DataFrame) -> str:
    sql_utils = rows.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(rows._jdf.queryExecution(), "formatted")


@contextmanager
def written_plans() -> Iterator[list[tuple[str, str]]]:
    """Capture the path and physical plan of each Parquet write in the block, in start order."""
    plans = []

    def capture_and_write(writer, path, original_write=DataFrameWriter.parquet) -> None:
        plans.append((path.rstrip("/"), get_physical_plan(writer._df)))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


def get_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Return the modification time of each Parquet file under a directory, to detect rewrites."""
    root = Path(str(directory).removeprefix("file:"))
    files = (path for path in root.rglob("*.parquet") if path.is_file())
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in files}


def _collect_sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
