from __future__ import annotations

import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from regionmart.llm import encoding
from regionmart.llm.encoding import WordEncoder
from regionmart.llm.packing import (
    PieceBuffer,
    balance_steps,
    pack_documents,
    build_training_sequences,
)
from regionmart.llm.queries import PACKING_TOKENIZER, packing
from regionmart.llm.tables import read_corpus_table, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_sample_dir

END = 2
TEXT_FRAGMENTS = [
    *" \n\t.,'sAé1́  　Σ",
    " the",
    "<|endoftext|>",
    "日本",
    "\x1c",
    "\x85",
]


@cache
def tokenizer(name: str = PACKING_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


@cache
def encoder(name: str) -> WordEncoder:
    return WordEncoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))


def encode_with_eos(text: str | None) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, END]


def assert_same_encoding(
    word_encoder: WordEncoder, reference: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = word_encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def group_rows(rows: list, key: str, order: str) -> dict:
    rows = sorted(rows, key=lambda row: (row[key] is None, row[key], row[order]))
    return {value: list(group) for value, group in groupby(rows, lambda row: row[key])}


def windows(lengths: list[int], tiers: list[int]) -> list[tuple]:
    buffer = PieceBuffer(tiers)
    for doc_id, length in enumerate(lengths):
        buffer.add(doc_id, bytes(4 * length))
    return [
        (tier, [(p.doc_id, p.length) for p in pieces])
        for tier, pieces in buffer.windows(0)
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=5
    )
)
def test_cached_word_encoding_matches_tokenizer(name, texts):
    assert_same_encoding(encoder(name), tokenizer(name), texts)


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_BYTES", 100)
    for seed in range(3):
        assert_same_encoding(
            encoder(PACKING_TOKENIZER), tokenizer(), [generate_text(seed, 400)]
        )


def test_preserves_tokens_spanning_word_boundaries():
    reference = Tokenizer(models.BPE({"e": 0, " ": 1, ",": 2, "e,": 3}, [("e", ",")]))
    assert_same_encoding(
        WordEncoder(reference.to_str()), reference, ["e, e", "", " e,"]
    )


def test_long_windows_are_filled_from_shorter_tiers_without_splitting():
    assert windows([20, 11, 5, 7, 1, 3, 1], [4, 8, 16]) == [
        (16, [(0, 16)]),
        (16, [(1, 11), (2, 5)]),
        (8, [(3, 7), (6, 1)]),
        (4, [(0, 4)]),
        (4, [(5, 3), (4, 1)]),
    ]


def test_prefers_exact_two_piece_fit_over_partial_single_piece_fit():
    assert windows([9, 6, 4, 3], [16])[0] == (16, [(0, 9), (2, 4), (3, 3)])


def test_window_is_promoted_to_next_tier_when_no_piece_fits():
    assert windows([3, 3, 2], [4, 8]) == [(8, [(1, 3), (0, 3), (2, 2)])]


def test_document_is_split_when_no_piece_fits_largest_tier():
    assert windows([6, 5], [4, 8]) == [(8, [(0, 6), (1, 2)]), (4, [(1, 3)])]


def test_edge_case_documents_round_trip_through_balanced_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(seed, seed % 70) for seed in range(300)),
    ]
    texts += [generate_text(seed, seed % 20) for seed in range(900)]
    rows = [*enumerate(texts), (None, "no id")]
    docs = with_conflicting_columns(documents(spark, rows), "ids tier start step")
    packed_df = pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), END, [32, 64, 256]
    )
    balanced_df = balance_steps(
        with_conflicting_columns(packed_df, "cost rank bucket"), step_tokens=1024
    )
    sequences = {
        row.sequence_id: row
        for row in build_training_sequences(balanced_df, pad_id=7).collect()
    }

    def read_token_ids(piece) -> list[int]:
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        return ids[piece.offset : piece.offset + piece.length].tolist()

    pieces_by_doc = group_rows(balanced_df.collect(), "doc_id", "start")
    assert {
        doc_id: sum(map(read_token_ids, pieces), [])
        for doc_id, pieces in pieces_by_doc.items()
    } == {doc_id: encode_with_eos(text) for doc_id, text in rows}
    padded = [row for row in sequences.values() if sum(row.piece_lengths) < row.tier]
    assert len(padded) <= 3 and all(row.ids.endswith(b"\7\0\0\0") for row in padded)
    assert all(len(row.ids) == 4 * row.tier for row in sequences.values())

    sequences_by_tier = group_rows(list(sequences.values()), "tier", "step")
    assert list(sequences_by_tier) == [32, 64, 256]
    for tier, tier_sequences in sequences_by_tier.items():
        steps = group_rows(tier_sequences, "step", "sequence_id")
        assert list(steps) == list(range(len(steps)))
        assert all(len(step) == 1024 // tier for step in list(steps.values())[:-1])
        costs = [
            [np.square(row.piece_lengths).sum() for row in step]
            for step in steps.values()
        ]
        assert all(
            max(prev) <= min(curr) + 0.02 * tier**2
            for prev, curr in zip(costs, costs[1:])
        )


def test_packing_preserves_duplicate_rows_and_handles_empty_input(spark):
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER)
    pieces = pack_documents(
        documents(spark, [(1, "a b")] * 4), tokenizer_path, END
    ).collect()
    assert Counter((row.doc_id, row.length) for row in pieces) == {(1, 3): 4}
    assert (
        balance_steps(
            pack_documents(documents(spark, []), tokenizer_path, END)
        ).collect()
        == []
    )


def test_packs_sample_data_with_minimal_padding(spark):
    rows = packing(spark, get_sample_dir("sf0.001")).collect()
    pieces_by_doc = group_rows(rows, "doc_id", "start")
    for doc in read_corpus_table(
        spark, get_sample_dir("sf0.001"), "documents"
    ).collect():
        ids, pieces = np.array(encode_with_eos(doc.text), "<u4"), pieces_by_doc.pop(
            doc.doc_id
        )
        assert [0, *accumulate(p.length for p in pieces)] == [
            *(p.start for p in pieces),
            len(ids),
        ]
        assert all(
            p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length]) for p in pieces
        )
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    assert not pieces_by_doc

    padded_count = 0
    for pieces in group_rows(rows, "sequence_id", "offset").values():
        *offsets, length = [0, *accumulate(p.length for p in pieces)]
        assert (
            offsets == [p.offset for p in pieces] and length <= pieces[0].tier <= 4096
        )
        padded_count += length < pieces[0].tier
    assert padded_count <= 1
