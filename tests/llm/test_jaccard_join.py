from __future__ import annotations

from collections import Counter
from itertools import chain, combinations
from unittest import mock

import numpy as np
import pytest

from regionmart.llm import jaccard_join as join_module
from regionmart.llm.arrays import lengths_to_offsets, mix_bits
from regionmart.llm.jaccard_join import RecallPlan, drop_near_duplicates, jaccard_join
from regionmart.llm.queries import ngram_jaccard_join
from regionmart.llm.shingle_sets import (
    ShingleSets,
    count_overlaps,
    compute_minhash_sketches,
)
from regionmart.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_components,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_sample_dir


def shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_jaccard_join(
    texts: list[str | None], shingle_size: int = 5, threshold: float = 0.8
) -> list[tuple]:
    shingle_sets = [
        (doc_id, doc_shingles)
        for doc_id, text in enumerate(texts)
        if (doc_shingles := shingles(text, shingle_size))
    ]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(shingle_sets, 2)
        if (overlap := len(left & right)) / (len(left) + len(right) - overlap)
        >= threshold
    ]
    degrees = Counter(chain(*edges))
    components = find_components(len(texts), edges)
    return [
        (i, components[i], degrees[i], components[i] == i) for i in range(len(texts))
    ]


def run_jaccard_join(spark, texts: list[str | None], **join_options):
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "doc node bucket kept class_id size"
    )
    return jaccard_join(docs, **join_options).drop("text_key")


def to_sets(arrays: list) -> ShingleSets:
    return ShingleSets(
        mix_bits(np.concatenate(arrays).astype(np.uint64)),
        lengths_to_offsets([*map(len, arrays)]),
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    texts = ["a b c d", "a b c d e", "A b  c d\ne f", "a b c x", "a b c d"]
    assert_same_rows(
        run_jaccard_join(spark, texts, shingle_words=1),
        [
            (0, 0, 2, True),
            (1, 0, 3, False),
            (2, 0, 1, False),
            (3, 3, 0, True),
            (4, 0, 2, False),
        ],
    )


def test_join_matches_brute_force_on_skewed_and_edge_case_texts(spark, monkeypatch):
    monkeypatch.setattr(join_module, "_PLANNED_DEPTH", 2)
    frequent_text = generate_text(1, 200)
    shared_prefix = generate_text(2, 25)
    long_text = generate_text(3, 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        long_text,
        replace_words(long_text, 1, 100),
        *[frequent_text] * 20,
        "la " * 500,
        "la " * 9,
    ]
    texts += [replace_words(frequent_text, seed, 1 + seed % 4) for seed in range(120)]
    texts += [f"{shared_prefix} {generate_text(seed, 60)}" for seed in range(10, 130)]
    result_df = run_jaccard_join(
        spark, texts, recall=0.99999, small_bucket=12, block_sets=50
    )
    assert_same_rows(result_df, brute_force_jaccard_join(texts))


def test_large_near_duplicate_cluster_is_compared_once_across_runs(spark):
    texts = [replace_words(generate_text(1, 400), seed, 1) for seed in range(600)]
    with mock.patch.object(
        join_module, "_tiles", wraps=join_module._tiles
    ) as tiles_spy:
        result_df = run_jaccard_join(spark, texts, small_bucket=100, block_sets=200)
    assert_same_rows(
        result_df, [(doc_id, 0, 599, doc_id == 0) for doc_id in range(600)]
    )
    assert tiles_spy.call_args.args[0].count() < 3 * 600


def test_meets_target_recall_for_pairs_at_threshold(spark):
    pairs = [
        [f"w{pair_idx}x{word_idx}" for word_idx in range(44)]
        for pair_idx in range(1500)
    ]
    texts = [" ".join(words[:length]) for words in pairs for length in (36, 44)]
    duplicates = run_jaccard_join(spark, texts, recall=0.9).where("NOT kept").collect()
    assert all(row.class_id == row.doc_id - 1 for row in duplicates)
    assert len(duplicates) >= 0.9 * len(pairs)


def test_run_count_increases_with_depth_and_recall():
    run_counts = [
        RecallPlan(0.8, recall).runs(depth)
        for recall in (0.9, 0.9999)
        for depth in (2, 6)
    ]
    assert run_counts == sorted(set(run_counts))
    assert RecallPlan(1.0, 0.999).runs(9) == 1


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_minhash_sketches_estimate_jaccard_similarity(size):
    starts = np.arange(200) * 10 * size
    arrays = [
        np.arange(start, start + length)
        for start in starts
        for length in (size, size * 0.8)
    ]
    sketches = compute_minhash_sketches(to_sets(arrays))
    match_rates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert (
        match_rates.mean() == pytest.approx(0.8, abs=0.01) and match_rates.std() < 0.04
    )


def test_count_overlaps_handles_rare_and_frequent_items():
    rng = np.random.default_rng(0)
    arrays = [
        np.unique(rng.integers(0, 3000, size) ** 2 // 2000)
        for size in range(0, 6000, 60)
    ]
    expected = [
        [len(np.intersect1d(left, right)) for right in arrays] for left in arrays[::9]
    ]
    assert count_overlaps(to_sets(arrays[::9]), to_sets(arrays)).tolist() == expected


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    rows = [
        (None, text_a),
        (7, replace_words(text_a, 1, 1)),
        *[(7, replace_words(text_a, 2, 1))] * 2,
        (3, None),
        (4, None),
    ]
    rows += [(None, text_b), (None, replace_words(text_b, 1, 1))]
    deduped_rows = drop_near_duplicates(documents(spark, rows)).collect()
    assert Counter(row.doc_id for row in deduped_rows) == {7: 1, None: 1, 3: 1, 4: 1}


def test_empty_input_returns_no_rows(spark):
    assert run_jaccard_join(spark, []).collect() == []


def test_join_matches_brute_force_on_sample_data(spark):
    docs = (
        read_corpus_table(spark, get_sample_dir("sf0.01"), "documents")
        .orderBy("doc_id")
        .collect()
    )
    expected = brute_force_jaccard_join([row.text for row in docs])
    assert_same_rows(ngram_jaccard_join(spark, get_sample_dir("sf0.01")), expected)
