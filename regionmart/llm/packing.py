"""Hierarchical packing of documents into training sequences of several context sizes.

Each document goes to the smallest tier that fits it, so short documents avoid the attention cost of
a long context. Tiers are packed longest first, and the gap in each window is filled from shorter
tiers. Each task packs its own partition, so no tokens are shuffled. Sequences of similar cost from
all tasks are then grouped into training steps, to avoid straggler devices within a step.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    lit,
    pmod,
    rpad,
    shiftleft,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from regionmart.llm.encoding import WordEncoder
from regionmart.llm.frames import (
    Batches,
    once_per_worker,
    valid_utf8_text,
    shuffle_partitions,
    materialise,
    with_row_number,
)
from regionmart.llm.texts import rebatch_by_bytes
from regionmart.operators.columns import to_nullable_schema

TIERS = (512, 1024, 2048, 4096)
TOKENS_PER_STEP = 1 << 16

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, tier int"
)
ID_BYTES = 4

BYTES_PER_ROUND = 4 << 20
# Tokens left in the buffer after each round, so a range of piece lengths is available to fill gaps.
RESERVE_TOKENS = 1 << 20
COST_LEVELS = 64
_MAX_PAIR_ATTEMPTS = 32


def pack_documents(
    docs: DataFrame, tokenizer_file: str, eos_id: int, tiers: Sequence[int] = TIERS
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and pack its pieces into sequences.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`, `ids`
    (little-endian uint32), `doc_tokens`, `sequence_id`, `offset` and `tier`. Every sequence fills
    its tier exactly, except the last in each task. A document is split only if it exceeds the
    longest tier, or if whole documents cannot fill a window of any tier.

    A null or empty text encodes to just `eos_id`. Duplicate rows are each packed, ids may be null,
    other columns are ignored, and empty input gives empty output. The layout depends on input row
    order, so materialise the result before shuffling it, as `balance_steps` does.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1:
        raise ValueError("Packing needs at least one tier, and tiers must be positive.")
    tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = once_per_worker(docs.sparkSession, WordEncoder, tokenizer)
    schema = to_arrow_schema(to_nullable_schema(PIECES_SCHEMA))

    def pack_batches(batches: Batches) -> Batches:
        buffer = PieceBuffer(tiers)
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for batch in rebatch_by_bytes(batches, BYTES_PER_ROUND):
            ids, offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            doc_offsets = (offsets + np.arange(len(offsets))).tolist()
            for doc_id, start, end in zip(
                batch["doc_id"].to_pylist(), doc_offsets, doc_offsets[1:]
            ):
                buffer.add(doc_id, ids[start:end].tobytes())
            yield from _iter_piece_batches(
                buffer.windows(RESERVE_TOKENS), sequence_ids, schema
            )
        yield from _iter_piece_batches(buffer.windows(0), sequence_ids, schema)

    return docs.select(col("doc_id").cast("bigint"), valid_utf8_text()).mapInArrow(
        pack_batches, PIECES_SCHEMA
    )


def balance_steps(pieces: DataFrame, step_tokens: int = TOKENS_PER_STEP) -> DataFrame:
    """Add each sequence's training `step` to the packed `pieces`, numbered from 0 within each tier.

    A step holds enough sequences of one tier to fill `step_tokens`; only a tier's last step may have
    fewer. Its sequences have similar attention cost, defined as the sum of squared piece lengths.
    """
    pieces = materialise(pieces.drop("step"))
    cost = F.sum(col("length") * col("length")) / col("tier") / col("tier")
    sequences = materialise(
        pieces.groupBy("tier", "sequence_id")
        .agg(cost.alias("cost"))
        .withColumn("level", floor(col("cost") * COST_LEVELS))
    )

    # Salt skewed cost levels, such as the one holding all single-piece windows.
    # There are few levels and tiers, so their table is safe to broadcast.
    sequences_per_task = max(
        1.0, sequences.count() / shuffle_partitions(pieces.sparkSession)
    )
    num_salts = ceil(F.count("*") / sequences_per_task).alias("parts")
    levels = broadcast(sequences.groupBy("tier", "level").agg(num_salts))
    bucket = shiftleft("level", 32) + pmod(xxhash64("sequence_id"), col("parts"))
    ranked = with_row_number(
        sequences.join(levels, ["tier", "level"]),
        "rank",
        ["tier"],
        bucket,
        ["cost", "sequence_id"],
    )
    sequences_per_step = greatest(floor(step_tokens / col("tier")), lit(1))
    steps = ranked.select(
        "sequence_id", floor(col("rank") / sequences_per_step).alias("step")
    )
    return pieces.join(steps, "sequence_id").select(*pieces.columns, "step")


def build_training_sequences(balanced_pieces: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per sequence: `tier`, `step`, `sequence_id`, padded `ids` and `piece_lengths`."""
    pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    sequences = balanced_pieces.groupBy("tier", "step", "sequence_id").agg(
        pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences.withColumns(
        {
            "ids": rpad(ids, col("tier") * ID_BYTES, padding),
            "piece_lengths": col("pieces.length"),
        }
    ).drop("pieces")


class Piece(NamedTuple):
    length: int
    arrival: int
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    def part(self, offset: int, length: int) -> Piece:
        ids = self.ids[offset * ID_BYTES : (offset + length) * ID_BYTES]
        return self._replace(
            length=len(ids) // ID_BYTES, start=self.start + offset, ids=ids
        )


class PieceBuffer:
    """A buffer of pieces not yet packed into a window, sorted by length and therefore by tier."""

    def __init__(self, tiers: Sequence[int]):
        self._tiers = tiers
        self._pieces: list[Piece] = []
        self._tokens = self._arrivals = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        num_tokens = len(ids) // ID_BYTES
        max_length = self._tiers[-1]
        self._tokens += num_tokens
        self._arrivals += 1
        full_doc = Piece(num_tokens, self._arrivals, doc_id, 0, num_tokens, ids)
        for start in range(0, num_tokens, max_length):
            insort(self._pieces, full_doc.part(start, max_length))

    def windows(self, reserve_tokens: int) -> Iterator[tuple[int, list[Piece]]]:
        """Yield (tier, window) pairs, longest first, until about `reserve_tokens` tokens remain."""
        while self._tokens > (reserve_tokens and max(reserve_tokens, self._tiers[-1])):
            window = [self._pieces.pop()]
            tier, *longer_tiers = self._tiers[
                bisect_left(self._tiers, window[0].length) :
            ]
            gap = tier - window[0].length
            while gap and self._pieces:
                # If no piece fits, prefer moving up a tier to splitting a document.
                if (
                    longer_tiers
                    and not self._up_to(gap)
                    and self._tokens >= longer_tiers[0]
                ):
                    gap += longer_tiers[0] - tier
                    tier = longer_tiers.pop(0)
                window.append(self._filler(gap))
                gap -= window[-1].length
            self._tokens -= tier - gap
            yield tier, window

    def _filler(self, gap: int) -> Piece:
        """Pop a piece that fills `gap` exactly, alone or as one of a pair, or else the longest that fits.

        If no piece fits, split the shortest one.
        """
        num_fitting = self._up_to(gap)
        if not num_fitting:
            piece = self._pieces[0]
            self._pieces[0] = piece.part(gap, piece.length - gap)
            return piece.part(0, gap)
        if self._pieces[num_fitting - 1].length < gap:
            for piece_idx in range(self._up_to(gap // 2), num_fitting)[
                :_MAX_PAIR_ATTEMPTS
            ]:
                remaining_gap = gap - self._pieces[piece_idx].length
                if self._up_to(remaining_gap) > self._up_to(remaining_gap - 1):
                    return self._pieces.pop(piece_idx)
        return self._pieces.pop(num_fitting - 1)

    def _up_to(self, max_length: int) -> int:
        return bisect_left(self._pieces, (max_length + 1,))


def _iter_piece_batches(
    windows: Iterable[tuple[int, list[Piece]]],
    sequence_ids: Iterator[int],
    schema: pa.Schema,
) -> Batches:
    rows = []
    for (tier, window), sequence_id in zip(windows, sequence_ids):
        offset = 0
        for length, _, doc_id, start, doc_tokens, ids in window:
            rows.append(
                (doc_id, start, length, ids, doc_tokens, sequence_id, offset, tier)
            )
            offset += length
    if rows:
        yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)
