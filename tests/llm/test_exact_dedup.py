from __future__ import annotations

import hashlib
import re

import pytest

from regionmart.llm.exact_dedup import (
    _assign_runs,
    _compute_range_bounds,
    _with_sort_key,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from regionmart.llm.queries import exact_dedup
from regionmart.llm.statements import EXACT_DEDUP_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_sample_dir


def expected(rows: list[tuple]) -> list[tuple]:
    ids_by_text: dict[str, list] = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(
            doc_id
        )
    result = []
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        result += [
            (member_id, ids[0], len(ids), rank == 0, digest)
            for rank, member_id in enumerate(ids)
        ]
    return result


def test_normalisation_only_collapses_ascii_whitespace(spark):
    rows = [
        (5, "a b"),
        (3, "a \t\n b"),
        (4, "a\vb"),
        (1, " a b"),
        (2, "A b"),
        (0, "a b"),
    ]
    result_df = find_exact_duplicates(documents(spark, rows)).drop(
        "text_sha256", "text_key"
    )
    singletons = [(doc_id, doc_id, 1, True) for doc_id in range(3)]
    assert_same_rows(
        result_df, [(3, 3, 3, True), (4, 3, 3, False), (5, 3, 3, False), *singletons]
    )


@pytest.mark.parametrize("ranges", [1, 7, 500])
def test_duplicate_groups_are_independent_of_range_boundaries(spark, ranges):
    long_text = generate_text(1, 60_000)
    prefix = generate_text(2, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " ",
        long_text.replace(" ", "\n"),
        *["hot copy"] * 150,
    ]
    texts += [f"{prefix} {i % 90}" for i in range(140)]
    rows = [
        *enumerate(texts),
        (None, "x"),
        *[(None, "no id")] * 2,
        *[(-4, "hot  copy")] * 3,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "content key range run kept keep_id"
    )
    assert_same_rows(
        find_exact_duplicates(docs, ranges).drop("text_key"), expected(rows)
    )


def test_skewed_key_is_split_across_ranges(spark):
    rows = [(i, "same" if i % 3 == 0 else f"same {i}") for i in range(3000)]
    docs = documents(spark, rows).select("doc_id", "text")
    range_sizes = (
        _assign_runs(_with_sort_key(docs), _compute_range_bounds(docs, 30))
        .groupBy("range")
        .count()
        .collect()
    )
    assert max(row["count"] for row in range_sizes) < 300


def test_keeps_one_full_row_per_duplicate_group(spark):
    rows = [
        (1, "a", "en"),
        (1, "a", "de"),
        (2, "a"),
        (1, "b"),
        (None, "c"),
        (None, "c"),
        (3, None),
    ]
    deduped_df = drop_exact_duplicates(
        with_conflicting_columns(documents(spark, rows), "key repeat text_key")
    )
    expected_rows = [(1, "a", "de"), (1, "b", None), (None, "c", None), (3, None, None)]
    assert_same_rows(
        deduped_df.select("doc_id", "text", "lang", "key"),
        [(*row, "clash") for row in expected_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.01")
    assert_same_rows(
        exact_dedup(spark, data_dir), run_duckdb_query(EXACT_DEDUP_SQL, data_dir)
    )
