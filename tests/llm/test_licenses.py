from __future__ import annotations

import re

import pytest

from regionmart.llm.license_templates import TEMPLATES
from regionmart.llm.licenses import (
    FRAGMENT_SHINGLES,
    NUM_HASHES,
    MAX_SPAN_RATIO,
    WINDOW_SHINGLES,
    max_rows_per_band,
    scan_licenses,
)
from regionmart.llm.queries import license_scan
from regionmart.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, get_sample_dir

TEMPLATE_TEXTS = [(name, text) for name, texts in TEMPLATES.items() for text in texts]


def shingles(text: str) -> list[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def brute_force_license_matches(text: str) -> list[tuple[str, float]]:
    """Find license matches by comparing every template with every sliding window of the text."""
    doc_shingles, matches = shingles(text), []
    for name, template in TEMPLATE_TEXTS:
        template_shingles, window_size = set(shingles(template)), MAX_SPAN_RATIO * len(
            shingles(template)
        )
        starts = (
            start
            for start, shingle in enumerate(doc_shingles)
            if shingle in template_shingles
        )
        max_overlap = max(
            (
                len(template_shingles & set(doc_shingles[start : start + window_size]))
                for start in starts
            ),
            default=0,
        )
        if max_overlap / len(template_shingles) >= 0.8:
            matches.append((name, max_overlap / len(template_shingles)))
    return matches


def test_scan_matches_hand_computed_results(spark):
    templates = {
        "short": ["Keep out, please."],
        "long": ["one two three four five six seven"],
    }
    rows = [
        (1, "We say: “KEEP\nout—please”! Keep out please."),
        (2, "zero one two three four five six"),
        (3, "one two three four five"),
        (
            4,
            "one two three four " + generate_text(1, 30) + " three four five six seven",
        ),
        (5, "keep"),
        (6, "out please"),
        *[(None, "keep out please")] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows, partitions=1), "licenses matches"
    )
    results = scan_licenses(docs, templates).collect()
    assert_same_rows(
        [(row.doc_id, row.licenses, [*map(tuple, row.matches)]) for row in results],
        [
            (1, ["short"], [("short", 1.0, 2, 5)]),
            (2, ["long"], [("long", 0.8, 1, 7)]),
            *((doc_id, [], []) for doc_id in (3, 4, 5, 6)),
            *[(None, ["short"], [("short", 1.0, 0, 3)])] * 2,
        ],
    )


def test_scan_matches_brute_force_for_exact_and_edited_templates_at_any_offset(spark):
    notices = [
        replace_words(text, seed, seed % 3 * len(text) // 150)
        for seed in range(6)
        for _, text in TEMPLATE_TEXTS
    ]
    texts = [
        f"{generate_text(i, i % 23)} {notice} {generate_text(-i, i % 5)}"
        for i, notice in enumerate(notices)
    ]
    results_by_id = collect_by_id(scan_licenses(documents(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        assert [
            match[:2] for match in results_by_id[doc_id].matches
        ] == brute_force_license_matches(text)
    assert [results_by_id[i].licenses for i in range(len(TEMPLATE_TEXTS))] == [
        [name] for name, _ in TEMPLATE_TEXTS
    ]


def test_detects_notice_at_end_of_long_text_and_none_in_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"CC BY-SA 4.0 {generate_text(1, 200_000)} All rights reserved.",
    ]
    results_by_id = collect_by_id(scan_licenses(documents(spark, enumerate(texts))))
    expected = [[]] * len(EDGE_CASE_TEXTS) + [["All-Rights-Reserved", "CC-BY-SA-4.0"]]
    assert [results_by_id[i].licenses for i in range(len(texts))] == expected


def test_lsh_bands_use_max_rows_that_meet_target_recall():
    assert (
        max_rows_per_band(1, 0.8, 0.9999),
        max_rows_per_band(FRAGMENT_SHINGLES, 0.8, 0.9999),
    ) == (1, 2)
    assert 1 - (1 - 1 / WINDOW_SHINGLES) ** NUM_HASHES > 0.9999
    with pytest.raises(ValueError, match="recall"):
        max_rows_per_band(1, 0.8, 1 - 1e-12)


def test_rejects_template_shorter_than_shingle_size(spark):
    with pytest.raises(ValueError, match="words"):
        scan_licenses(documents(spark, []), {"brief": ["MIT License"]})


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_detects_notices_in_sample_data_without_shuffle(spark):
    result_df = license_scan(spark, get_sample_dir("sf0.01"))
    docs = read_corpus_table(spark, get_sample_dir("sf0.01"), "documents")
    expected_df = docs.where(
        "text RLIKE '(?i)licensed? |License[.]|rights reserved'"
    ).select("doc_id")
    assert_same_rows(
        result_df.where("size(licenses) > 0").select("doc_id"), expected_df
    )
    assert expected_df.count() and "Exchange" not in get_physical_plan(result_df)
