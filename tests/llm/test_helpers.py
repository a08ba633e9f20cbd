"""Tests for the shared operator helpers and the CLI."""

from __future__ import annotations

import re
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import col, floor

from regionmart.llm.__main__ import main
from regionmart.llm.arrays import find_component_roots, iter_chunk_bounds, run_offsets
from regionmart.llm.frames import map_groups, with_row_number
from regionmart.llm.licenses import scan_licenses
from regionmart.llm.texts import CACHED_BYTES, PolynomialHasher, Words
from tests.llm.corpus import find_components, words
from tests.support import assert_same_rows, get_sample_dir

TEXTS = st.lists(st.text("aAbé日 \n.,—«、\0", max_size=14), max_size=6)


def to_first_occurrence_indices(values) -> list[int]:
    """Map each value to the index of its first occurrence, to compare only equality patterns."""
    first_indices: dict = {}
    return [first_indices.setdefault(value, idx) for idx, value in enumerate(values)]


@pytest.mark.parametrize(
    ("keep_punctuation", "word"), [(True, r"[^ \n]+"), (False, r"\w+")]
)
@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 3))
def test_shingle_hashes_are_equal_iff_words_are_equal(
    keep_punctuation, word, texts, size
):
    tokenised = [re.findall(word, text.lower()) for text in texts]
    counts = [max(len(tokens) - size + 1, bool(tokens)) for tokens in tokenised]
    expected = [
        tuple(tokens[i : i + size])
        for tokens, count in zip(tokenised, counts)
        for i in range(count)
    ]
    parsed_words = Words(
        pa.array(["skipped", *texts]).slice(1), PolynomialHasher(), keep_punctuation
    )
    hashes, offsets = parsed_words.shingles(size)
    assert np.diff(offsets).tolist() == counts and to_first_occurrence_indices(
        hashes
    ) == to_first_occurrence_indices(expected)


def test_word_hashes_are_position_independent_in_long_text():
    long_word = "x" * (CACHED_BYTES + 5)
    tokens = [long_word, *words(1, 150_000), long_word, f"{long_word}y"]
    assert to_first_occurrence_indices(
        Words(pa.array([" ".join(tokens)]), PolynomialHasher()).hashes()
    ) == to_first_occurrence_indices(tokens)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_component_root_is_smallest_node(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert find_component_roots(30, left, right).tolist() == find_components(30, edges)


def test_chunks_respect_size_limit_unless_single_list_exceeds_it():
    assert list(iter_chunk_bounds(np.array([0, 2, 4, 20, 20, 23]), 5)) == [
        (0, 2),
        (2, 3),
        (3, 5),
    ]


def test_row_numbers_are_contiguous_across_buckets(spark):
    df = spark.range(100).withColumn("half", col("id") % 2)
    numbered_df = with_row_number(df, "place", ["half"], floor(col("id") / 7), ["id"])
    assert_same_rows(numbered_df, [(i, i % 2, i // 2) for i in range(100)])


def test_map_groups_does_not_split_groups_across_batches(spark):
    def compute_group_sizes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"size": np.diff(run_offsets(batch["key"].to_numpy()))}
            )

    df = spark.range(200_000).selectExpr("if(id < 25000, -1, id DIV 1000) AS key")
    assert_same_rows(
        map_groups(df, ["key"], compute_group_sizes, "size bigint"),
        [(25_000,), *[(1000,)] * 175],
    )


def test_tokenisation_tolerates_invalid_utf8(spark):
    # Synthetic text containing an invalid UTF-8 sequence.
    docs = spark.sql(
        "SELECT 1L AS doc_id, concat(string(X'C2'), ' all rights reserved') AS text"
    )
    assert scan_licenses(docs).first().licenses == ["All-Rights-Reserved"]


def test_pickled_task_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        lambda: len(Words(pa.array(["a b"]), PolynomialHasher()).hashes())
    )
    script = "print(pickle.load(sys.stdin.buffer)(), 'regionmart' in sys.modules)"
    command = [sys.executable, "-c", f"import pickle, sys; {script}"]
    assert (
        subprocess.check_output(command, input=pickled_task, cwd=tmp_path)
        == b"2 False\n"
    )


def test_cli_writes_query_result(spark, tmp_path):
    main(
        [
            "license_scan",
            "--data",
            get_sample_dir("sf0.001"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 200
