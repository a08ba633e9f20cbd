from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regionmart.llm.bwt import (
    interleave,
    find_repeated_positions,
    encode_symbols,
    transformed,
)
from regionmart.llm.queries import suffix_dedup
from regionmart.llm.repeated_spans import remove_repeated_spans
from regionmart.llm.tables import read_corpus_table
from regionmart.llm.texts import text_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_sample_dir

STRINGS = st.lists(st.text("ab", max_size=20), min_size=1, max_size=3)
SHARDS = st.lists(STRINGS, min_size=1, max_size=4)


def brute_force_remove_spans(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple], bytes]]:
    """Return each text's removed spans and remaining bytes by counting every sliding window."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        c[i : i + length] for c in contents for i in range(len(c) - length + 1)
    )
    results = []
    for content in contents:
        mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if counts[content[start : start + length]] > 1:
                mask[start : start + length] = b"x" * length
        remaining = bytes(
            byte for byte, is_repeated in zip(content, mask) if not is_repeated
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", mask)], remaining)
        )
    return results


def to_symbols(strings: list[str]) -> np.ndarray:
    return encode_symbols(*text_bytes(pa.array(strings)))


def test_bwt_matches_known_example():
    shard = transformed(to_symbols(["banana"]))
    assert (
        "".join(chr(symbol - 1) if symbol else "$" for symbol in shard.transform)
        == "annb$aa"
    )


@settings(deadline=None, database=None)
@given(SHARDS, st.integers(1, 12))
def test_bwt_merge_sorts_suffixes_and_bounds_common_prefix_lengths(shards, depth):
    bwt_shards = [transformed(to_symbols(strings)) for strings in shards]
    suffixes = [
        "$".join(strings)[position:].partition("$")[0][:depth]
        for strings, shard in zip(shards, bwt_shards)
        for position in shard.places
    ]
    order, lcp_bounds = interleave([shard.transform for shard in bwt_shards], depth)
    merged = [suffixes[row] for row in order]
    assert merged == sorted(suffixes)
    for pair, bound in zip(zip(merged, merged[1:]), lcp_bounds):
        lcp = len(os.path.commonprefix(pair))
        assert lcp / 2 <= bound <= lcp and (bound == depth) == (lcp == depth)


@settings(deadline=None, database=None)
@given(SHARDS, st.integers(1, 8))
def test_repeated_positions_match_brute_force(shards, length):
    strings = [string for shard in shards for string in shard]
    windows = [
        string[i : i + length] for string in strings for i in range(len(string) + 1)
    ]
    expected = [
        len(window) == length and windows.count(window) > 1 for window in windows
    ]
    assert (
        find_repeated_positions(
            [to_symbols(shard) for shard in shards], length
        ).tolist()
        == expected
    )


def test_removed_spans_match_known_examples(spark):
    rows = [
        (1, "xxABCDyy"),
        (2, "ABCDzABC"),
        (3, "12121"),
        (4, "1212"),
        (5, "uv"),
        (6, "wxuvwx"),
    ]
    rows += [(None, "aaaaa!"), (7, None), *[(8, "same row")] * 2]
    docs = with_conflicting_columns(
        documents(spark, rows), "owner content spans kept start end"
    )
    actual = remove_repeated_spans(docs, 4).collect()
    assert_same_rows(
        [
            (row.doc_id, row.n_bytes, [*map(tuple, row.spans)], row.kept)
            for row in actual
        ],
        [
            (1, 8, [(2, 6)], b"xxyy"),
            (2, 8, [(0, 4)], b"zABC"),
            (3, 5, [(0, 4)], b"1"),
            (4, 4, [(0, 4)], b""),
            (5, 2, [], b"uv"),
            (6, 6, [], b"wxuvwx"),
            (None, 6, [(0, 5)], b"!"),
            (7, 0, [], b""),
            *[(8, 8, [(0, 8)], b"")] * 2,
        ],
    )


@pytest.mark.parametrize(
    ("length", "merge_bytes"), [(400, 2**20), (400, 2000), (41, 100), (1, 9)]
)
def test_span_removal_matches_brute_force_on_edge_cases_and_frequent_passages(
    spark, length, merge_bytes
):
    passage = generate_text(1, 90)
    long_text = generate_text(2, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_words(long_text[120_000:130_000], 1, 15),
    ]
    texts += ["z" * 150_000, "ab" * 201, "cd" * 200 + "c"]
    texts += [
        f"{generate_text(seed, seed % 9)}{passage}{generate_text(-seed, 30)}"
        for seed in range(10, 70)
    ]
    texts += [
        f"{affix}{generate_text(3, 99)[:size]}{affix}"
        for size in (370, 380, 390)
        for affix in "éèü"
    ]
    texts.append(f"{generate_text(4, 80)} and again {generate_text(4, 80)}")
    rows_by_id = collect_by_id(
        remove_repeated_spans(documents(spark, enumerate(texts)), length, merge_bytes)
    )
    actual = [
        ([tuple(s) for s in rows_by_id[i].spans], rows_by_id[i].kept)
        for i in range(len(texts))
    ]
    assert actual == brute_force_remove_spans(texts, length)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_suffix_dedup_matches_brute_force_on_sample_data(spark):
    docs = read_corpus_table(spark, get_sample_dir("sf0.001"), "documents").collect()
    expected = [
        (
            doc.doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc, (spans, remaining) in zip(
            docs, brute_force_remove_spans([doc.text for doc in docs], 400)
        )
        for size in [len(doc.text.encode())]
    ]
    assert_same_rows(suffix_dedup(spark, get_sample_dir("sf0.001")), expected)
