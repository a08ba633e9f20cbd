from __future__ import annotations

import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from regionmart.llm.queries import COUNTING_VOCABULARY, token_counts
from regionmart.llm.tables import read_corpus_table, tokenizer_file
from regionmart.llm.token_counts import (
    PRE_TOKEN_BYTES,
    VocabularyTrie,
    count_tokens,
    read_vocabulary,
    count_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, get_sample_dir

PIECES = {
    " ": -3.0,
    "a": -3.0,
    "b": -3.0,
    "ab": -2.0,
    " a": -2.5,
    "bab": -9.0,
    "é": -4.0,
}


def brute_force_segmentation(
    text: str, vocabulary: dict[str, float]
) -> tuple[float, int]:
    """Return the cost and token count of the best segmentation, found by exhaustive search."""
    if not text:
        return 0.0, 0
    char_bytes = len(text[0].encode())
    steps = [(1, char_bytes * (10 - min(vocabulary.values(), default=0)), char_bytes)]
    steps += [
        (len(p), -score, 1) for p, score in vocabulary.items() if text.startswith(p)
    ]
    candidates = (
        (cost, count, brute_force_segmentation(text[end:], vocabulary))
        for end, cost, count in steps
    )
    return min((cost + rest[0], count + rest[1]) for cost, count, rest in candidates)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=8), max_size=12),
    st.dictionaries(
        st.text("abc", min_size=1, max_size=4), st.integers(-9, -1), max_size=10
    ),
)
def test_piece_counts_with_shared_prefixes_match_brute_force(pre_tokens, vocabulary):
    counts = count_pieces(pa.array(pre_tokens, pa.string()), VocabularyTrie(vocabulary))
    assert counts.tolist() == [
        brute_force_segmentation(text, vocabulary)[1] for text in pre_tokens
    ]


def test_token_counts_match_known_examples(spark):
    rows = [
        (1, "ab"),
        (2, "abab  b"),
        (3, "é日"),
        (4, None),
        (5, ""),
        (None, "a"),
        (1, "ab"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "n_tokens n_bytes")
    assert_same_rows(
        count_tokens(docs, PIECES),
        [
            *[(1, 2, 1, 2)] * 2,
            (2, 7, 2, 6),
            (3, 5, 1, 5),
            (4, 0, 0, 0),
            (5, 0, 0, 0),
            (None, 1, 1, 1),
        ],
    )


def test_long_word_is_fully_counted_and_split_at_character_boundaries(spark):
    num_chars = 5 * PRE_TOKEN_BYTES
    (row,) = count_tokens(documents(spark, [(1, "é" * num_chars)]), PIECES).collect()
    assert (row.n_pre_tokens, row.n_tokens) == (11, num_chars + 1)


def test_token_counts_match_unigram_tokenizer_on_full_texts(spark):
    vocabulary = read_vocabulary(tokenizer_file(COUNTING_VOCABULARY))
    fallback = [("<unk>", 0.0), *((f"<0x{byte:02X}>", 0.0) for byte in range(256))]
    reference = Tokenizer(
        models.Unigram([*fallback, *vocabulary.items()], 0, byte_fallback=True)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 50) for seed in range(20)),
        generate_text(99, 40_000),
    ]
    rows_by_id = collect_by_id(
        count_tokens(documents(spark, enumerate(texts)), vocabulary)
    )
    expected = [len(reference.encode(" " + text).ids) if text else 0 for text in texts]
    assert [rows_by_id[doc_id].n_tokens for doc_id in range(len(texts))] == expected


def test_sample_data_counts_approximate_sentencepiece_without_shuffle(spark):
    data_dir = get_sample_dir("sf0.001")
    model = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(COUNTING_VOCABULARY)
    )
    docs = read_corpus_table(spark, data_dir, "documents").collect()
    counts_df = token_counts(spark, data_dir)
    expected_total = sum(len(model.encode(row.text)) for row in docs)
    assert sum(row.n_tokens for row in counts_df.collect()) == pytest.approx(
        expected_total, rel=0.05
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), PIECES).collect() == []


def test_tokenizer_file_requires_directory_argument_or_env_var(monkeypatch):
    assert tokenizer_file("v.json", "folder") == os.path.join("folder", "v.json")
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        tokenizer_file("v.json")
