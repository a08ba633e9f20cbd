from __future__ import annotations

import math
import zlib
from unittest import mock

import numpy as np
import pytest

from regionmart.llm.arrays import lengths_to_offsets
from regionmart.llm.block_max import BLOCK_SIZE, BlockMaxIndex, SparseVectors
from regionmart.llm.queries import toxicity, load_training_examples
from regionmart.llm.tables import SCHEMAS, read_corpus_table
from regionmart.llm.toxicity import (
    drop_toxic_documents,
    sample_labelled_examples,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, get_physical_plan, get_sample_dir

EXAMPLE_SCHEMA = "doc_id bigint, text string, toxic int"


def to_sparse(dense: np.ndarray) -> SparseVectors:
    is_positive = dense > 0
    return SparseVectors(
        lengths_to_offsets(is_positive.sum(axis=1)),
        np.nonzero(dense)[1],
        dense[is_positive],
    )


def random_vectors(seed: int, count: int, dim: int = 40) -> np.ndarray:
    rng = np.random.default_rng(seed)
    dense = rng.integers(1, 3, (count, dim)) * (rng.random((count, dim)) < 0.06)
    return dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)


def examples(spark):
    """Build labelled examples; every fifth contains a synthetic toxic term (`zorgle` or `quux`)."""
    toxic_terms = {0: "zorgle", 5: "quux"}
    rows = [
        (i, f"{generate_text(i, 30)} {toxic_terms.get(i % 10, '')}", int(i % 5 == 0))
        for i in range(300)
    ]
    return frame(spark, EXAMPLE_SCHEMA, rows)


def test_block_max_index_matches_full_scan_and_prunes_most_blocks():
    vectors = random_vectors(1, 3000)
    queries = random_vectors(2, 200)
    index = BlockMaxIndex(*to_sparse(vectors), 40)
    with mock.patch.object(index, "_ranks", wraps=index._ranks) as ranks_spy:
        offsets, neighbour_ids, similarities = index.nearest(to_sparse(queries), 7)
    for query, result_slice in zip(queries, map(slice, offsets, offsets[1:])):
        exact_scores = np.round(vectors @ query, 10)
        expected_ids = [
            i for i in np.argsort(-exact_scores, kind="stable")[:7] if exact_scores[i]
        ]
        assert neighbour_ids[result_slice].tolist() == expected_ids
        assert similarities[result_slice] == pytest.approx(exact_scores[expected_ids])
    assert (
        sum(len(call.args[1]) for call in ranks_spy.call_args_list)
        < 200 * 3000 / BLOCK_SIZE / 2
    )


def test_scores_reflect_nearest_neighbour_labels(spark):
    toxic_texts = [
        "Zorgle!",
        "you zorgles",
        f"{generate_text(1, 100_000)} quux",
        "zorgle quux quux",
    ]
    rows = [
        *enumerate([*toxic_texts, generate_text(900, 40), *EDGE_CASE_TEXTS]),
        (None, "zorgle"),
        (0, "Zorgle!"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "score toxic terms counts evidence"
    )
    scored_df = score_toxicity(docs, examples(spark))
    rows_by_id = collect_by_id(scored_df)
    assert scored_df.count() == len(rows)
    assert {doc_id for doc_id, row in rows_by_id.items() if row.predicted} == {
        0,
        1,
        2,
        3,
        None,
    }
    assert all(0 < row.score < 1 for row in rows_by_id.values())
    assert (
        rows_by_id[0].score
        == rows_by_id[None].score
        > rows_by_id[1].score
        > rows_by_id[4].score
    )

    assert [(e.doc_id % 10, e.toxic) for e in rows_by_id[0].evidence] == [(0, 1)] * 10
    assert rows_by_id[4].evidence == rows_by_id[5].evidence == []
    # Document frequencies over 14 rows: 4 for `zorgle`, 5 for its stem, 2 for `quux` and its stem.
    zorgle_idf, stem_idf, quux_idf = (
        1 + math.log(15 / (1 + doc_freq)) for doc_freq in (4, 5, 2)
    )
    quux_norm = (1 + math.log(2)) * quux_idf * math.sqrt(2)
    assert rows_by_id[3].evidence[0].similarity == pytest.approx(
        quux_norm / math.hypot(zorgle_idf, stem_idf, quux_norm)
    )


def test_drops_toxic_documents_without_shuffle(spark):
    clean_rows = [
        *enumerate([generate_text(900, 100_000), *EDGE_CASE_TEXTS]),
        (None, "ba"),
        (None, "ba"),
        (20, "ba"),
    ]
    toxic_rows = [
        (20, "Zorgle!"),
        (None, "you zorgles"),
        (21, f"{generate_text(1, 100_000)} quux"),
    ]
    docs = frame(spark, "doc_id bigint, text string", clean_rows + toxic_rows)
    filtered_df = drop_toxic_documents(
        with_conflicting_columns(docs, "Evidence score"), examples(spark)
    )
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert_same_rows(filtered_df, [(*row, "clash", "clash") for row in clean_rows])


def test_benign_words_in_toxic_near_duplicates_are_not_flagged(spark):
    near_duplicates = [
        (500 + i, f"ba daffodil ba zorgle {generate_text(i, 3)}", 1) for i in range(30)
    ]
    training_df = examples(spark).union(
        frame(spark, EXAMPLE_SCHEMA, [*near_duplicates, (600, "unlabelled", None)])
    )
    scored_df = score_toxicity(
        documents(spark, [(1, "a daffodil"), (2, "a zorgle")]), training_df
    )
    assert_same_rows(scored_df.select("doc_id", "predicted"), [(1, 0), (2, 1)])


def test_empty_training_set_predicts_non_toxic_and_empty_input_returns_no_rows(spark):
    (row,) = score_toxicity(
        documents(spark, [(1, "zorgle")]), frame(spark, EXAMPLE_SCHEMA, [])
    ).collect()
    assert (row.score, row.predicted) == (pytest.approx(0.01), 0)
    assert score_toxicity(documents(spark, []), examples(spark)).collect() == []


def test_sampled_examples_are_labelled_deduplicated_and_capped(spark):
    docs = documents(
        spark, [(1, "a"), (2, "a"), (3, None), (4, "d"), (5, "e"), (None, "f")]
    )
    label_rows = [
        (1, 0, 0),
        (2, 0, 1),
        (3, 0, 0),
        (3, 0, 0),
        (4, 0, None),
        (None, 0, 1),
        (5, 0, 7),
    ]
    labels = frame(spark, SCHEMAS["labels"], label_rows)
    assert_same_rows(sample_labelled_examples(docs, labels), [("a", 1, 1), ("", 3, 0)])
    assert sample_labelled_examples(docs, labels, max_examples=1).count() == 1


def test_held_out_set_is_excluded_from_training_and_predicted_accurately(spark):
    data_dir = get_sample_dir("sf0.1")
    labels = read_corpus_table(spark, data_dir, "labels")
    rows = toxicity(spark, data_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert (
        collect_by_id(load_training_examples(spark, data_dir))
        .keys()
        .isdisjoint(r.doc_id for r in held_out)
    )

    y_true, y_pred, scores = np.array(
        [(r.toxic, r.predicted, r.score) for r in held_out]
    ).T
    assert (y_true @ y_pred) / y_true.sum() >= 0.88
    assert (y_true @ y_pred) / y_pred.sum() >= 0.9
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.02)
