"""Jaccard similarity self-join on word shingles, using the Chosen Path algorithm.

Each run starts with all sets in one bucket and splits it recursively: a bucket samples a few sketch
positions, and sets with the same token at a sampled position go to the same child bucket. Sampling
1 / threshold positions on average tends to keep similar pairs together and separate the rest.
Buckets that are small, or too dense for splitting to shrink them, are compared by brute force. Runs
are added until the target recall is met at the depth reached.

Brute-force comparison uses tiles of bounded size, so a huge cluster of near-duplicates is spread
across tasks. Candidates are prefiltered by sketch, and only their texts are fetched to compute the
exact similarity. A pair is counted in its first shared bucket, and tasks emit counts, not pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from regionmart.llm.arrays import (
    lengths_to_offsets,
    run_offsets,
    mix_bits,
    segment_sums,
)
from regionmart.llm.frames import (
    DOC_KEY_TYPE,
    Batches,
    doc_key,
    keep_documents,
    map_groups,
    valid_utf8_text,
    materialise,
    uniform,
)
from regionmart.llm.links import LINK_SUMMARY_SCHEMA, build_link_summary, with_classes
from regionmart.llm.shingle_sets import (
    SKETCH_TOKENS,
    ShingleSets,
    count_agreements,
    pack_bit_planes,
    count_overlaps,
    compute_minhash_sketches,
)
from regionmart.llm.texts import (
    CACHED_BYTES,
    PolynomialHasher,
    Words,
    to_binary_array,
    rebatch_by_bytes,
    text_bytes,
)
from regionmart.operators.columns import explode_literals, union_by_name
from regionmart.operators.joins import lookup_join

SMALL_BUCKET_SIZE = 500
# A tile compares two blocks of about this many sets, or shingles if the sets are large.
SETS_PER_BLOCK = 1000
SHINGLES_PER_BLOCK = 500_000

# The initial run count assumes this split depth. Runs are added only if a bucket splits deeper.
_PLANNED_DEPTH = 6
# Computing bucket sizes requires a shuffle, so it is done only once per this many splits.
_SPLITS_PER_ROUND = 2
_MAX_STEP_LENGTH = 7


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    small_bucket: int = SMALL_BUCKET_SIZE,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per input row: `doc_id`, `class_id` (the smallest id in the connected component),
    `n_links` (the number of other rows linked directly), `kept` and `text_key`. There are no false
    positives. A pair at the threshold is found with probability `recall`, and more similar pairs
    almost always. `kept` marks one representative text and id per class.

    Text is lowercased and split on whitespace. A text with too few words has a single shingle, and
    null or blank texts are never linked. Duplicate rows are linked, null ids sort last, other
    columns are ignored, and empty input gives empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1], and the recall in (0, 1).")
    texts = docs.select(doc_key().alias("doc"), valid_utf8_text())
    sketches = materialise(_sketch_texts(texts, shingle_words))
    sets = materialise(_deduplicate_sets(sketches))

    # Split the false-negative budget evenly between the initial runs and any additional runs.
    plan = RecallPlan(threshold, (1 + recall) / 2)
    leaves = _build_leaf_buckets(
        sets.select("node", "shingles", "sketch"), plan, small_bucket
    )
    candidates = materialise(
        _filter_by_sketch_agreement(
            _tiles(leaves, sets, block_sets), plan.least_agreement
        )
    )
    link_summary = _verified(candidates, texts, shingle_words, threshold)
    return _assign_document_classes(
        sketches, with_classes(sets, link_summary, tie="set_key")
    )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Deduplicate `docs` to one row per `jaccard_join` class, preserving all columns."""
    return keep_documents(docs, jaccard_join(docs, **settings).where("kept"), once=True)


class RecallPlan:
    """Recall model for a pair at the threshold, over the distribution of sketch agreement counts."""

    def __init__(self, threshold: float, recall: float):
        self.threshold, self._recall = threshold, recall
        probabilities = [
            math.comb(SKETCH_TOKENS, matches)
            * threshold**matches
            * (1 - threshold) ** mismatches
            for matches, mismatches in enumerate(range(SKETCH_TOKENS, -1, -1))
        ]
        # The sketch prefilter may use a tenth of the false-negative budget.
        self.least_agreement = sum(
            miss_prob <= (1 - recall) / 10 for miss_prob in accumulate(probabilities)
        )
        self._chances = np.array(probabilities[self.least_agreement :])

    def runs(self, depth: int) -> int:
        """Return the number of runs needed if every pair has to survive `depth` splits."""
        agreement_rates = (
            np.arange(self.least_agreement, SKETCH_TOKENS + 1) / SKETCH_TOKENS
        )
        num_draws, extra_draw_prob = divmod(1 / self.threshold, 1)
        miss_prob = np.zeros(len(agreement_rates))
        for _ in range(depth):
            branch_miss_prob = 1 - agreement_rates * (1 - miss_prob)
            miss_prob = branch_miss_prob**num_draws * (
                1 - extra_draw_prob + extra_draw_prob * branch_miss_prob
            )
        return next(
            runs
            for runs in count(1)
            if self._chances @ (1 - miss_prob**runs) >= self._recall
        )


def _sketch_texts(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        hasher = PolynomialHasher()
        for batch in rebatch_by_bytes(batches, 2 * CACHED_BYTES):
            sets = _shingles(batch["text"], hasher, shingle_words)
            hashes = sets.items.view(np.int64), mix_bits(sets.items).view(np.int64)
            key_halves = [segment_sums(values, sets.offsets) for values in hashes]
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "set_key": _rows_to_binary(np.column_stack(key_halves)),
                    "shingles": np.diff(sets.offsets),
                    "sketch": _rows_to_binary(compute_minhash_sketches(sets)),
                }
            )

    schema = f"doc {DOC_KEY_TYPE}, set_key binary, shingles bigint, sketch binary"
    return texts.mapInArrow(sketch_batches, schema)


def _shingles(
    texts: pa.Array, hasher: PolynomialHasher, shingle_words: int
) -> ShingleSets:
    return ShingleSets(
        *Words(texts, hasher, keep_punctuation=True).shingles(shingle_words)
    )


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Collapse documents with identical shingles into one node, so duplicates are never compared."""
    first_doc = F.min(struct(isnull("doc.doc_id"), "doc"))["doc"]
    return (
        sketches.where(col("shingles") > 0)
        .groupBy("set_key", "shingles")
        .agg(
            first_doc.alias("doc"),
            F.count("*").alias("copies"),
            first("sketch").alias("sketch"),
        )
        .withColumns(
            {"first_id": col("doc.doc_id"), "node": monotonically_increasing_id()}
        )
    )


def _build_leaf_buckets(
    sketches: DataFrame, plan: RecallPlan, small_bucket: int
) -> DataFrame:
    """Return the members of all leaf buckets, adding runs for sets split deeper than planned."""
    runs = plan.runs(_PLANNED_DEPTH)
    rounds = list(
        _iter_chosen_path_rounds(sketches, range(runs), plan.threshold, small_bucket)
    )
    leaves = [round_leaves for _, round_leaves in rounds]
    depth = _SPLITS_PER_ROUND * len(rounds)
    while runs < (required_runs := plan.runs(depth)):
        deep_sets, _ = rounds[_PLANNED_DEPTH // _SPLITS_PER_ROUND]
        extra_rounds = list(
            _iter_chosen_path_rounds(
                deep_sets, range(runs, required_runs), plan.threshold, small_bucket
            )
        )
        leaves += [round_leaves for _, round_leaves in extra_rounds]
        runs = required_runs
        depth = max(depth, _SPLITS_PER_ROUND * len(extra_rounds))
    if len(rounds) == 1:
        return leaves[0]
    members = union_by_name(leaves)
    is_small = col("size") <= small_bucket
    return union_by_name(
        [members.where(is_small), _merge_dense_buckets(members.where(~is_small))]
    )


def _merge_dense_buckets(dense_members: DataFrame) -> DataFrame:
    """Merge the redundant buckets that separate runs produce for a large near-duplicate cluster.

    Each set votes for its lowest bucket id (`home`), and each bucket is reassigned as a whole to
    the id with the most votes among its sets.
    """
    min_bucket = F.min("bucket").over(Window.partitionBy("node")).alias("home")
    votes = dense_members.select("bucket", min_bucket).groupBy("bucket", "home").count()
    bucket_mapping = votes.groupBy("bucket").agg(
        F.max(struct("count", "home"))["home"].alias("home")
    )
    reassigned = lookup_join(dense_members, bucket_mapping, ["bucket"]).selectExpr(
        "node", "shingles", "home AS bucket"
    )
    return _with_bucket_sizes(reassigned.distinct())


def _with_bucket_sizes(members: DataFrame) -> DataFrame:
    """Add each bucket's `size` and `bucket_shingles` to its members, and drop singleton buckets."""
    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.sum("shingles").alias("bucket_shingles")
    )
    return lookup_join(members, sizes.where(col("size") > 1), ["bucket"])


def _iter_chosen_path_rounds(
    sketches: DataFrame, run_ids: range, threshold: float, small_bucket: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the active sets and leaf bucket members of each round, dropping singleton buckets."""
    paths = sketches.withColumn("bucket", explode_literals(run_ids)).withColumns(
        {"size": lit(math.inf), "place": pmod(xxhash64("bucket"), SKETCH_TOKENS)}
    )
    is_dense = col("size") >= threshold**_SPLITS_PER_ROUND * col("parent_size")
    is_leaf = (col("size") <= small_bucket) | is_dense
    while True:
        for _ in range(_SPLITS_PER_ROUND):
            paths = _split_buckets(paths, threshold)
        members = materialise(
            _with_bucket_sizes(
                paths.drop("sketch").withColumnRenamed("size", "parent_size")
            )
        )
        yield sketches, members.where(is_leaf)
        if members.where(~is_leaf).count() == 0:
            return

        # Group paths by set to join each sketch only once. The sketch table shrinks every round.
        active_paths = collect_list(struct("bucket", "size", "place")).alias("paths")
        active_sets = materialise(
            members.where(~is_leaf)
            .groupBy("node")
            .agg(active_paths)
            .join(sketches, "node")
        )
        sketches = active_sets.drop("paths")
        paths = active_sets.select(*sketches.columns, inline("paths"))


def _split_buckets(paths: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to one child bucket per sketch position sampled by its current bucket."""
    num_draws = floor(1 / threshold + uniform("bucket"))
    # Advance by short random steps so that a path doesn't reuse a sketch position.
    step = 1 + pmod(F.hash("bucket").cast("bigint") + col("draw"), _MAX_STEP_LENGTH)
    token = substring("sketch", 4 * col("place") + 1, 4)
    return (
        paths.withColumn("draw", explode(sequence(lit(1), num_draws)))
        .withColumn("place", ((col("place") + step) % SKETCH_TOKENS).cast("int"))
        .withColumn("bucket", xxhash64("bucket", "draw", token))
        .drop("draw")
    )


def _tiles(leaves: DataFrame, sets: DataFrame, block_sets: int) -> DataFrame:
    """Return one row per set, bucket and tile, with the list of all buckets containing the set."""
    required_blocks = greatest(
        col("size") / block_sets, col("bucket_shingles") / SHINGLES_PER_BLOCK
    )
    leaf = struct("bucket", least(ceil(required_blocks), "size").alias("blocks"))
    members = (
        leaves.groupBy("node")
        .agg(collect_list(leaf).alias("leaves"))
        .join(sets, "node")
        .select("*", col("leaves.bucket").alias("buckets"), inline("leaves"))
        .withColumn("block", pmod(xxhash64("node"), col("blocks")))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
    )
    tile_key = least("block", "other").alias("low"), greatest("block", "other").alias(
        "high"
    )
    return members.select(
        "bucket", *tile_key, "block", "node", "copies", "doc", "buckets", "sketch"
    )


class _TileBatch:
    """A record batch made up of complete tiles."""

    KEYS = ("bucket", "low", "high")

    def __init__(self, batch: pa.RecordBatch):
        self._bucket, self._low, self._high = (
            batch[key].to_numpy() for key in self.KEYS
        )
        self._block = batch["block"].to_numpy()
        buckets = batch["buckets"].flatten()
        counts = batch["buckets"].value_lengths()
        self._buckets = ShingleSets(
            buckets.to_numpy(), lengths_to_offsets(counts.to_numpy())
        )

    def sides(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of each tile's two blocks, skipping tiles covered by an earlier bucket."""
        first_buckets = np.minimum.reduceat(
            self._buckets.items, self._buckets.offsets[:-1]
        )
        offsets = run_offsets(self._bucket, self._low, self._high)
        lowest, highest = (
            ufunc.reduceat(first_buckets, offsets[:-1])
            for ufunc in (np.minimum, np.maximum)
        )
        for tile in np.flatnonzero(
            (lowest < highest) | (lowest == self._bucket[offsets[:-1]])
        ):
            rows = np.arange(offsets[tile], offsets[tile + 1])
            blocks = self._block[rows]
            left = rows[blocks == self._low[rows]]
            right = rows[blocks == self._high[rows]]
            if left.size and right.size:
                yield left, right

    def is_first_meeting(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that share no earlier bucket, so each pair is counted once."""
        left_buckets = self._buckets.take(left)
        right_buckets = self._buckets.take(right)
        is_new = (
            count_overlaps(
                left_buckets.where(left_buckets.items < self._bucket[left[0]]),
                right_buckets,
            )
            == 0
        )
        return np.triu(is_new, 1) if left[0] == right[0] else is_new


def _filter_by_sketch_agreement(tiles: DataFrame, min_agreement: int) -> DataFrame:
    """Keep rows with a similar sketch in their tile, checking each pair in its first shared bucket."""

    def filter_batches(batches: Batches) -> Batches:
        for batch in batches:
            tokens = (
                text_bytes(batch["sketch"])[0].view(np.uint32).reshape(len(batch), -1)
            )
            tile_batch = _TileBatch(batch)
            planes = pack_bit_planes(tokens)
            is_candidate = np.zeros(len(batch), bool)
            for left, right in tile_batch.sides():
                is_similar = (
                    count_agreements(planes[..., left], planes[..., right])
                    >= min_agreement
                )
                is_similar &= left[:, None] != right
                row_mask = is_similar.any(axis=1)
                column_mask = is_similar.any(axis=0)
                if row_mask.any():
                    left, right = left[row_mask], right[column_mask]
                    is_similar = is_similar[row_mask][
                        :, column_mask
                    ] & tile_batch.is_first_meeting(left, right)
                    is_candidate[left[is_similar.any(axis=1)]] = is_candidate[
                        right[is_similar.any(axis=0)]
                    ] = True
            yield batch.drop_columns("sketch").filter(is_candidate)

    return map_groups(
        tiles, _TileBatch.KEYS, filter_batches, tiles.drop("sketch").schema.toDDL()
    )


def _verified(
    candidates: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Verify each tile's candidates by exact Jaccard similarity and return `build_link_summary` rows."""

    def verify_batches(batches: Batches) -> Batches:
        hasher = PolynomialHasher()
        for batch in batches:
            tile_batch, summaries = _TileBatch(batch), []
            nodes = batch["node"].to_numpy()
            copies = batch["copies"].to_numpy()
            for left, right in tile_batch.sides():
                rows = np.union1d(left, right)
                sets = _shingles(
                    batch["text"].slice(rows[0], len(rows)), hasher, shingle_words
                ).distinct()
                local_left = left - rows[0]
                local_right = right - rows[0]
                overlaps = count_overlaps(sets.take(local_left), sets.take(local_right))
                sizes = np.diff(sets.offsets)
                is_linked = (
                    overlaps / (sizes[local_left, None] + sizes[local_right] - overlaps)
                    >= threshold
                )
                is_linked &= tile_batch.is_first_meeting(left, right)

                link_counts = np.zeros(len(rows), np.int64)
                link_counts[local_left] += is_linked @ copies[right]
                link_counts[local_right] += copies[left] @ is_linked
                left_hits, right_hits = np.nonzero(is_linked)
                summaries.append(
                    build_link_summary(
                        nodes[rows],
                        link_counts,
                        local_left[left_hits],
                        local_right[right_hits],
                    )
                )
            if summaries:
                yield pa.concat_batches(summaries)

    with_text = candidates.join(texts, "doc").dropDuplicates(["doc", *_TileBatch.KEYS])
    return map_groups(
        with_text.drop("doc"), _TileBatch.KEYS, verify_batches, LINK_SUMMARY_SCHEMA
    )


def _assign_document_classes(sketches: DataFrame, classes: DataFrame) -> DataFrame:
    set_classes = classes.select(
        "set_key", "n_links", "class_id", "leads", col("doc").alias("first")
    )
    return lookup_join(sketches, set_classes, ["set_key"], "left").select(
        "doc.doc_id",
        coalesce("class_id", "doc.doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce(col("leads") & (col("doc") == col("first")), lit(True)).alias("kept"),
        "doc.text_key",
    )
