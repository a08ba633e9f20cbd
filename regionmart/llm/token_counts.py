"""Count tokens under a unigram vocabulary, using Viterbi segmentation over a shared trie.

Each task splits a batch of texts into pre-tokens and inserts the distinct ones into a trie, level
by level. A node's forward score is the score of the best segmentation of its prefix into vocabulary
pieces. It is computed once, however many pre-tokens share the prefix, and each terminal node stores
the number of pieces on its best path. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from regionmart.llm.arrays import find, lengths_to_offsets, ranges, segment_sums
from regionmart.llm.frames import Batches, once_per_worker, valid_utf8_text
from regionmart.llm.texts import to_binary_array, rebatch_by_bytes, text_bytes

BYTES_PER_TRIE = 8 << 20
PRE_TOKEN_BYTES = 4096

# A path's cost packs its negated score (in these units) into the high bits and its piece count into
# the low bits. The minimum-cost path thus has the best score, with ties broken by fewest pieces.
_SCORE_UNIT = 2.0**-20
_COUNT_BITS = 16
_NO_PIECE = 1 << 61
_FALLBACK_PENALTY = 10.0


def read_vocabulary(model_file: str) -> dict[str, float]:
    """Read the pieces of a SentencePiece model and their log probabilities.

    A BPE model stores merge ranks instead, which are converted to probabilities using Zipf's law.
    The resulting token counts only approximate those of the original model.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id).replace("▁", " "): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_token_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    zipf_weights = 1 / np.arange(1, len(scores) + 1)
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return dict(zip(ranked_pieces, np.log(zipf_weights / zipf_weights.sum()).tolist()))


def count_tokens(docs: DataFrame, vocabulary: Mapping[str, float]) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_pre_tokens` and `n_tokens` for each input row.

    `n_tokens` is the length of the text's most likely segmentation under `vocabulary`, with ties
    broken by fewest tokens. Out-of-vocabulary characters fall back to one token per byte. The text
    is prefixed with a space, and each pre-token is a word plus its leading spaces. Pre-tokens
    longer than `PRE_TOKEN_BYTES` are split.

    Null and empty texts have no tokens. IDs may be null or duplicated, other columns are ignored,
    and empty input gives empty output.
    """
    get_trie = once_per_worker(docs.sparkSession, VocabularyTrie, dict(vocabulary))

    def count_batch_tokens(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, BYTES_PER_TRIE):
            data, text_offsets = text_bytes(batch["text"])
            pre_tokens, offsets = _pre_tokenize(data, text_offsets)
            encoded = pre_tokens.dictionary_encode()
            counts = count_pieces(encoded.dictionary, get_trie())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": np.diff(text_offsets),
                    "n_pre_tokens": np.diff(offsets),
                    "n_tokens": segment_sums(
                        counts[encoded.indices.to_numpy()], offsets
                    ),
                }
            )

    return docs.select(col("doc_id").cast("bigint"), valid_utf8_text()).mapInArrow(
        count_batch_tokens,
        "doc_id bigint, n_bytes bigint, n_pre_tokens bigint, n_tokens bigint",
    )


class VocabularyTrie:
    """A byte-level trie of the vocabulary. State 0 is the root; edge `i` leads to state `i + 1`."""

    def __init__(self, vocabulary: Mapping[str, float]):
        scores = {piece.encode(): score for piece, score in vocabulary.items()}
        prefixes = {piece[:end] for piece in scores for end in range(1, len(piece) + 1)}
        sorted_prefixes = [
            b"",
            *sorted(prefixes, key=lambda prefix: (len(prefix), prefix)),
        ]
        states = {prefix: state for state, prefix in enumerate(sorted_prefixes)}
        self.edges = np.array(
            [states[path[:-1]] << 8 | path[-1] for path in sorted_prefixes[1:]],
            np.int64,
        )
        self.costs = np.array(
            [
                _encode_cost(scores[p]) if p in scores else _NO_PIECE
                for p in sorted_prefixes
            ]
        )
        self.fallback = _encode_cost(
            min(scores.values(), default=0.0) - _FALLBACK_PENALTY
        )


def count_pieces(pre_tokens: pa.Array, trie: VocabularyTrie) -> np.ndarray:
    """Count the pieces in the best segmentation of each pre-token."""
    data, offsets = text_bytes(pre_tokens)
    lengths = np.diff(offsets)
    counts = np.zeros(len(lengths), np.int64)
    active = np.flatnonzero(lengths)
    nodes = np.zeros(len(active), np.int64)

    # Track partial piece matches at each node: their vocabulary state and cost up to their start.
    forward_costs = match_nodes = states = costs = np.zeros(1, np.int64)
    depth = 0
    while active.size:
        edges, nodes = np.unique(
            nodes << 8 | data[offsets[active] + depth], return_inverse=True
        )
        parents, edge_bytes = edges >> 8, edges & 0xFF
        level_nodes = np.arange(len(edges))

        match_counts = np.bincount(match_nodes)
        parent_matches = ranges(
            lengths_to_offsets(match_counts)[parents], match_counts[parents]
        )
        children = np.repeat(level_nodes, match_counts[parents])
        matched, edge_ids = find(
            trie.edges, states[parent_matches] << 8 | edge_bytes[children]
        )
        children = children[matched]
        states = edge_ids + 1
        costs = costs[parent_matches[matched]]

        forward_costs = forward_costs[parents] + trie.fallback
        np.minimum.at(forward_costs, children, costs + trie.costs[states])

        match_nodes = np.concatenate([children, level_nodes])
        node_order = np.argsort(match_nodes, kind="stable")
        states = np.concatenate([states, np.zeros_like(level_nodes)])[node_order]
        costs = np.concatenate([costs, forward_costs])[node_order]

        depth += 1
        is_terminal = lengths[active] == depth
        counts[active[is_terminal]] = forward_costs[nodes[is_terminal]] % (
            1 << _COUNT_BITS
        )
        active = active[~is_terminal]
        nodes = nodes[~is_terminal]
    return counts


def _encode_cost(score: float) -> int:
    return (round(-score / _SCORE_UNIT) << _COUNT_BITS) + 1


def _pre_tokenize(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens of all texts and each text's offset into them."""
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
    offsets = offsets + lengths_to_offsets(is_nonempty)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    for i in np.flatnonzero(np.diff(boundaries) > PRE_TOKEN_BYTES):
        splits = np.arange(
            boundaries[i] + PRE_TOKEN_BYTES, boundaries[i + 1], PRE_TOKEN_BYTES
        )
        while (is_continuation_byte := data[splits] >> 6 == 0b10).any():
            splits -= is_continuation_byte
        is_boundary[splits] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
