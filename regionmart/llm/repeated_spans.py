"""Remove long repeated byte strings by merging per-shard Burrows-Wheeler transforms (BWTs).

A corpus-wide BWT would have to be merged in a single task. Instead, sliding windows of the minimum
repeat length are first partitioned by anchor: their minimizer, or smallest k-gram hash. Identical
windows have the same anchor, so no repeat is split across two merges. Adjacent windows with the
same anchor are shuffled as one segment. Duplicate segments are shuffled only once, and a segment
with a unique anchor is not shuffled at all.

Each task distributes its segments round-robin into shards, computes their BWTs, and merges them to
find the repeated intervals (see `bwt`). A skewed anchor with too many segments for one merge, such
as that of a very common passage, is repartitioned using longer k-grams.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    sort_array,
    struct,
    substring,
    zip_with,
)

from regionmart.llm.arrays import lengths_to_offsets, iter_chunk_bounds, run_offsets
from regionmart.llm.bwt import find_repeated_positions, encode_symbols
from regionmart.llm.frames import (
    Batches,
    doc_key,
    map_groups,
    materialise,
    text_or_empty,
)
from regionmart.llm.texts import PolynomialHasher, rebatch_by_bytes, text_bytes
from regionmart.operators.columns import union_by_name
from regionmart.operators.joins import lookup_join

MAX_LENGTH = 100_000
SHARD_BYTES = 30_000
MERGE_BYTES = 1 << 20

# The second k-gram size is the window length minus this margin; the last is the full window.
_NARROW_MARGIN = 16
_WINDOWS_PER_BATCH = 1 << 17


def remove_repeated_spans(
    docs: DataFrame, min_length: int = 400, merge_bytes: int = MERGE_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal removed `spans` as `start:end`
    byte ranges, and the `kept` bytes, which may end mid-character. All occurrences are removed,
    including overlapping ones and those within one document. Matches never cross documents.

    Null text is treated as empty, and duplicate rows count as repeats. IDs may be null, other
    columns are ignored, and empty input gives empty output. `merge_bytes` limits the text per
    anchor in a merge and does not affect the result.
    """
    if not 0 < min_length <= MAX_LENGTH:
        raise ValueError(f"The length of a repeat must be between 1 and {MAX_LENGTH}.")
    texts = docs.select(
        doc_key().alias("owner"), text_or_empty().cast("binary").alias("content")
    )
    min_k = math.ceil(min_length / 2)
    kgram_sizes = sorted({min_k, max(min_k, min_length - _NARROW_MARGIN), min_length})
    spans = materialise(
        _merge_overlapping_spans(
            _find_repeated_spans(texts, min_length, kgram_sizes, merge_bytes)
        )
    )

    with_spans = texts.join(spans, "owner", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    retained_parts = zip_with(
        array_prepend("spans.end", 0),
        array_append("spans.start", length("content")),
        lambda start, end: substring("content", start + 1, end - start).cast("string"),
    )
    return with_spans.select(
        "owner.doc_id",
        length("content").cast("bigint").alias("n_bytes"),
        "spans",
        array_join(retained_parts, "").cast("binary").alias("kept"),
    )


def _find_repeated_spans(
    texts: DataFrame, min_length: int, kgram_sizes: Sequence[int], merge_bytes: int
) -> DataFrame:
    """Return `owner`, `start` and `end` for spans that together cover the repeats in `content`."""
    segments = materialise(_build_segments(texts, min_length, kgram_sizes[0]))
    digests_differ = [
        F.min(field) < F.max(field) for field in ("digest.high", "digest.low")
    ]
    # Identical segments are repeats in full. Differing or periodic segments need a BWT merge.
    anchor_stats = segments.groupBy("anchor").agg(
        F.sum("sites").alias("sites"),
        greatest(*digests_differ, count("*") == 1).alias("varied"),
        ((F.sum("length") > merge_bytes) & lit(len(kgram_sizes) > 1)).alias("crowded"),
    )
    shared_anchors = anchor_stats.where(col("sites") > 1).drop("sites")
    candidates = materialise(
        lookup_join(segments.drop("sites"), shared_anchors, ["anchor"])
    )
    distinct_segments = materialise(
        _extract_distinct_segments(candidates.where("varied"), texts)
    )

    full_span = lit(0).alias("start"), length("content").alias("end")
    span_dfs = [
        distinct_segments.where("copies > 1").select("owner", *full_span),
        _find_segment_repeats(distinct_segments.where("NOT crowded"), min_length),
    ]
    if (
        skewed := distinct_segments.where("crowded").select("owner", "content")
    ).count():
        span_dfs.append(
            _find_repeated_spans(skewed, min_length, kgram_sizes[1:], merge_bytes)
        )

    start = col("start")
    duplicate_spans = candidates.where("NOT varied").select(
        "owner", start, start + col("length")
    )
    # Merge a segment's many overlapping spans once, before joining them to all its occurrences.
    spans_by_digest = _merge_overlapping_spans(
        union_by_name(span_dfs)
    ).withColumnRenamed("owner", "digest")
    merged_spans = (
        lookup_join(candidates.where("varied"), spans_by_digest, ["digest"])
        .select("owner", start, explode("spans").alias("span"))
        .select("owner", start + col("span.start"), start + col("span.end"))
    )
    return duplicate_spans.union(merged_spans).toDF("owner", "start", "end")


def _build_segments(texts: DataFrame, min_length: int, kgram_size: int) -> DataFrame:
    """Return each segment's position, hashes and number of selected anchor positions (`sites`)."""

    def segment_batches(batches: Batches) -> Batches:
        hasher = PolynomialHasher()
        for batch in rebatch_by_bytes(batches, _WINDOWS_PER_BATCH, "content"):
            data, offsets = text_bytes(batch["content"])
            # Only a string that fills a batch on its own needs multiple overlapping chunks.
            for chunk_start in range(0, len(data) - min_length + 1, _WINDOWS_PER_BATCH):
                chunk = data[
                    chunk_start : chunk_start + _WINDOWS_PER_BATCH + min_length - 1
                ]
                chunk_offsets = np.minimum(offsets, len(chunk))
                row_ids, starts, ends, anchors, anchor_counts = find_anchored_segments(
                    chunk, chunk_offsets, min_length, kgram_size, hasher
                )
                yield pa.record_batch(
                    {
                        "owner": batch["owner"].take(row_ids),
                        "start": (chunk_start + starts - chunk_offsets[row_ids]).astype(
                            np.int32
                        ),
                        "length": (ends - starts).astype(np.int32),
                        "anchor": anchors.view(np.int64),
                        "sites": anchor_counts.astype(np.int32),
                        "digest": _compute_digests(chunk.tobytes(), starts, ends),
                    }
                )

    return texts.where(length("content") >= min_length).mapInArrow(
        segment_batches,
        f"{texts.select('owner').schema.toDDL()}, start int, length int, anchor bigint, "
        "sites int, digest struct<high bigint, low bigint>",
    )


def _compute_digests(content: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    segments = (
        content[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    )
    digest_halves = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, segments)), np.int64
    )
    return pa.StructArray.from_arrays(digest_halves.reshape(-1, 2).T, ["high", "low"])


def find_anchored_segments(
    data: np.ndarray,
    offsets: np.ndarray,
    min_length: int,
    kgram_size: int,
    hasher: PolynomialHasher,
) -> tuple[np.ndarray, ...]:
    """Return each segment's string index, start, end, anchor and number of anchor positions.

    Every string must be at least `min_length` bytes long.
    """
    hashes = hasher.windows(data, kgram_size)
    kgrams_per_window = min_length - kgram_size + 1
    # Pack each k-gram's position into the low 32 bits, so the minimum also gives the argmin.
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, kgrams_per_window - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    is_boundary = np.ones(len(minimizers) + 1, bool)
    is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
    is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - min_length + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    row_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    valid = np.flatnonzero(boundaries[:-1] + min_length <= offsets[row_ids + 1])
    row_ids = row_ids[valid]
    starts = boundaries[valid]
    ends = boundaries[valid + 1] + min_length - 1
    anchors = hashes[minimizers[starts] & 0xFFFFFFFF]

    # Periodic text selects the same k-gram at successive positions. Merge each run into a segment.
    runs = run_offsets(
        row_ids, anchors, (starts - offsets[row_ids]) // kgrams_per_window
    )
    first, last = runs[:-1], runs[1:] - 1
    return row_ids[first], starts[first], ends[last], anchors[first], np.diff(runs)


def _extract_distinct_segments(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each distinct segment's `content` from one occurrence, with its digest as `owner`."""
    # The chosen occurrence determines the row's partition, so it must be stable across retries.
    distinct_segments = (
        candidates.groupBy("digest.high", "digest", "anchor", "crowded", "length")
        .agg(F.min(struct("owner", "start")).alias("place"), count("*").alias("copies"))
        .select("*", "place.*")
    )
    content = substring("content", col("start") + 1, col("length")).alias("content")
    return (
        distinct_segments.join(texts, "owner")
        .select("owner", "digest", "anchor", "crowded", "copies", content)
        .dropDuplicates(["owner", "digest"])
        .drop("owner")
        .withColumnRenamed("digest", "owner")
    )


def _find_segment_repeats(distinct_segments: DataFrame, min_length: int) -> DataFrame:
    """Find repeated spans in the segments, keeping each anchor's segments in one BWT merge."""

    def find_repeats(batches: Batches) -> Batches:
        for batch in batches:
            anchor_offsets = run_offsets(batch["anchor"].to_numpy())
            byte_offsets = text_bytes(batch["content"])[1][anchor_offsets]
            for first, last in iter_chunk_bounds(byte_offsets, 2 * SHARD_BYTES):
                n_shards = max(
                    2,
                    math.ceil((byte_offsets[last] - byte_offsets[first]) / SHARD_BYTES),
                )
                rows = np.arange(anchor_offsets[first], anchor_offsets[last])
                shard_rows = [
                    rows[shard::n_shards] for shard in range(min(n_shards, len(rows)))
                ]
                yield _find_shard_repeats(
                    [batch.take(shard) for shard in shard_rows], min_length
                )

    segments = distinct_segments.select("owner", "anchor", "content")
    owner_ddl = segments.select("owner").schema.toDDL()
    return map_groups(
        segments, ["anchor"], find_repeats, f"{owner_ddl}, start int, end int"
    )


def _find_shard_repeats(
    shards: list[pa.RecordBatch], min_length: int
) -> pa.RecordBatch:
    buffers = [text_bytes(shard["content"]) for shard in shards]
    is_repeated = find_repeated_positions(
        [encode_symbols(*shard) for shard in buffers], min_length
    )
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )

    row_offsets = lengths_to_offsets(
        np.concatenate([np.diff(offsets) + 1 for _, offsets in buffers])
    )
    row_ids = np.searchsorted(row_offsets, run_starts, "right") - 1
    return pa.record_batch(
        {
            "owner": pa.concat_arrays([shard["owner"] for shard in shards]).take(
                row_ids
            ),
            "start": (run_starts - row_offsets[row_ids]).astype(np.int32),
            "end": (run_ends - row_offsets[row_ids] + min_length - 1).astype(np.int32),
        }
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `spans` array per `owner`."""
    window = Window.partitionBy("owner").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.distinct()
        .withColumn("is_apart", col("start") > prev_max_end)
        .withColumn("run", count_if("is_apart").over(window))
        .groupBy("owner", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("owner")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
