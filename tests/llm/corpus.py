"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from regionmart.llm.tables import SCHEMAS
from tests.support import frame

SYLLABLES = "ba ce di fo gu ha ké li mo nü pa re si to vu wa".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "x",
    "Ünï 日本語のテキスト 🙂🙂 é İß hard space \x00nul",
    "  two  spaces,\n\nblank lines... and 12.5% it's\t",
]


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for idx in rng.sample(range(len(tokens)), num_edits):
        tokens[idx] = f"edit{seed}"
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from tuples, filling omitted trailing columns with nulls."""
    return frame(spark, SCHEMAS["documents"], rows).repartition(partitions)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses internally."""
    return df.withColumns({name: lit("clash") for name in column_names.split()})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def find_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component, using union-find."""
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def run_duckdb_query(query: str, data_dir: Path | str) -> list[tuple]:
    """Run a SQL query in DuckDB with a view registered for each corpus table in `data_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        if (path := Path(data_dir, f"{table}.parquet")).exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{pattern}')")
    return connection.execute(query).fetchall()
