from __future__ import annotations

import random

import numpy as np
import pytest

from regionmart.llm.mixing import sample_mixture, pool_rare_values, rake
from regionmart.llm.queries import MIX_SHARE, MIX_TARGETS, source_mixing
from regionmart.llm.topics import with_topics
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, frame, get_sample_dir

ROW_SCHEMA = "doc_id bigint, source string, lang string, topic string, tokens bigint"


def get_sampled_totals(
    rows: list, column: str, weight_col: str = "probability"
) -> dict:
    totals = dict.fromkeys((row[column] for row in rows), 0.0)
    for row in rows:
        totals[row[column]] += max(row.tokens or 0, 0) * row[weight_col]
    return totals


def get_sampling_probabilities(spark, tokens: dict, target, share: float) -> dict:
    df = frame(
        spark,
        ROW_SCHEMA,
        [(1, source, None, None, count) for source, count in tokens.items()],
    )
    mixed_df = sample_mixture(df, {"source": target}, share)
    return {row.source: row.probability for row in mixed_df.collect()}


def test_rake_matches_both_marginals_and_preserves_odds_ratio():
    tokens = np.array([400.0, 100, 100, 100])
    levels = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])
    probabilities = rake(tokens, levels, [np.ones(2), np.ones(2)], share=0.3)
    assert tokens * probabilities == pytest.approx([70, 35, 35, 70])


def test_mixture_matches_three_marginals_and_is_deterministic(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(30_000):
        source = rng.choice(["web"] * 4 + ["books", "code"])
        lang = rng.choice(
            ["en", "de"] if source == "books" else ["en", "en", "en", "de"]
        )
        rows.append((doc_id, source, lang, rng.choice("aab"), rng.randint(1, 100)))
    targets = {
        "source": {"web": 0.5, "books": 0.3, "code": 0.2},
        "lang": {"en": 0.6, "de": 0.4},
        "topic": {"a": 0.5, "b": 0.5},
    }
    mixed_rows = sample_mixture(
        frame(spark, ROW_SCHEMA, rows), targets, share=0.3
    ).collect()
    token_budget = 0.3 * sum(row[-1] for row in rows)
    for column, shares in targets.items():
        expected = {value: share * token_budget for value, share in shares.items()}
        assert get_sampled_totals(mixed_rows, column) == pytest.approx(
            expected, rel=1e-6
        )
        assert get_sampled_totals(mixed_rows, column, "sampled") == pytest.approx(
            expected, rel=0.07
        )
    reordered_df = sample_mixture(
        frame(spark, ROW_SCHEMA, rows[::-1]).repartition(5), targets, share=0.3
    )
    assert sorted(reordered_df.collect()) == sorted(mixed_rows)


def test_small_source_shortfall_is_redistributed(spark):
    actual = get_sampling_probabilities(
        spark, {"a": 10, "b": 490, "c": 500}, {"a": 2, "b": 1, "c": 0}, share=0.255
    )
    assert actual == pytest.approx({"a": 1, "b": 0.5, "c": 0})


def test_untargeted_sources_keep_their_share_and_missing_sources_are_ignored(spark):
    actual = get_sampling_probabilities(
        spark, {"a": 600, "b": 200, None: 200}, {"a": 1, "b": 1, "gone": 5}, share=0.3
    )
    assert actual == pytest.approx({"a": 0.2, "b": 0.6, None: 0.3})


def test_high_cardinality_source_column_meets_every_target(spark):
    actual = get_sampling_probabilities(
        spark, {f"host {n}": n for n in range(1000, 3001)}, 0.0, share=0.25
    )
    assert actual == pytest.approx({f"host {n}": 500 / n for n in range(1000, 3001)})


def test_exceeding_max_cells_raises_unless_rare_values_are_pooled(spark):
    tokens = {"a": 700, "b": 100, "c": 100, None: 100}
    df = frame(
        spark,
        ROW_SCHEMA,
        [(1, source, None, None, count) for source, count in tokens.items()],
    )
    with pytest.raises(ValueError, match="more than 3 cells"):
        sample_mixture(df, {"source": 0.0}, share=0.42, max_cells=3)
    mixed_df = sample_mixture(
        pool_rare_values(df, "source", keep=1), {"source": 0.0}, 0.42, max_cells=3
    )
    assert_same_rows(
        mixed_df.select("source", "probability"), [("a", 0.3), *[("other", 0.7)] * 3]
    )


def test_mixture_handles_edge_case_rows_and_empty_input(spark):
    rows = [(None,) * 5, (1, "a", None, None, -5), (3, "b", "en", "t", 0)]
    rows += [(2, "a", "en", "t", 10)] * 2
    conflicting_df = with_conflicting_columns(
        frame(spark, ROW_SCHEMA, rows), "probability sampled cell"
    )
    mixed_rows = sample_mixture(conflicting_df, MIX_TARGETS, share=1).collect()
    assert [(row.cell, row.probability, row.sampled) for row in mixed_rows] == [
        ("clash", 1, True)
    ] * 5
    assert (
        sample_mixture(frame(spark, ROW_SCHEMA, []), MIX_TARGETS, 0.5).collect() == []
    )


def test_assigns_topic_with_most_keyword_matches(spark):
    keywords = {"pets": "cat dog", "farm": "cow dog"}
    texts = [
        None,
        "",
        "Cow, cow and a cat.",
        "dog",
        "cats",
        generate_text(1, 100_000) + " COW",
    ]
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "topic tokens profile"
    )
    assert_same_rows(
        with_topics(docs, keywords).select("doc_id", "topic", "tokens"),
        zip(
            range(6),
            "general general farm pets general farm".split(),
            [0, 0, 5, 1, 1, 100_001],
        ),
    )


def test_source_mixing_matches_smoothed_shares_on_sample_data(spark):
    rows = (
        source_mixing(spark, get_sample_dir("sf0.01"))
        .selectExpr("*", "1 AS all")
        .collect()
    )
    for column, exponent in MIX_TARGETS.items():
        corpus_totals = get_sampled_totals(rows, column, "all")
        scale = (
            MIX_SHARE
            * sum(corpus_totals.values())
            / sum(count**exponent for count in corpus_totals.values())
        )
        expected = {
            value: scale * count**exponent for value, count in corpus_totals.items()
        }
        assert get_sampled_totals(rows, column) == pytest.approx(expected, rel=1e-5)
