"""Toxicity scoring with k-nearest neighbours over labelled examples, by exact TF-IDF cosine.

An insult is only a few words of a long text, so similarity over the full vocabulary would mostly
match on topic. The vocabulary is therefore restricted to terms associated with the toxic label. A
term is a word or its stem, so rare forms of a word match its common forms.

Neighbour votes are weighted by similarity and calibrated to a probability with logistic regression,
fitted on the leave-one-out votes of the examples.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    size,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from regionmart.llm.arrays import HashSet, lengths_to_offsets, parent_indices
from regionmart.llm.block_max import BlockMaxIndex, SparseVectors
from regionmart.llm.frames import (
    Batches,
    once_per_worker,
    valid_utf8_text,
    materialise,
    text_key,
    unique_column_name,
)
from regionmart.llm.texts import CACHED_BYTES, PolynomialHasher, Words, rebatch_by_bytes

DEFAULT_NEIGHBOURS = 10
DEFAULT_THRESHOLD = 0.3
MAX_EXAMPLES = 50_000
MAX_TERMS = 10_000
STEM_BYTES = 4
MIN_ODDS_RATIO = 10

EVIDENCE_TYPE = "array<struct<doc_id bigint, similarity double, toxic int>>"

# Added to the vote's denominator, so that low-similarity neighbours alone give a weak vote.
VOTE_SMOOTHING = 1.0

# Pseudo-observations (vote, toxic rate, weight) that regularise calibration on small samples.
_PRIOR = ((0.0, 0.01, 10.0), (1.0, 0.99, 10.0))
_BYTES_PER_COUNT = 2 << 20
# Above this many set bits, a term's 64-bit context bitmap is too saturated to count contexts.
_MAX_COUNTABLE_CONTEXTS = 40


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample at most `max_examples` labelled documents, returning `doc_id`, `text` and `toxic`.

    Labels other than 0 and 1 are skipped. Texts are deduplicated and marked toxic if any copy is.
    """
    valid_labels = labels.where(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    sample = doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    texts = docs.select("doc_id", valid_utf8_text()).join(broadcast(sample), "doc_id")
    return texts.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )


def score_toxicity(
    docs: DataFrame,
    examples: DataFrame,
    neighbours: int = DEFAULT_NEIGHBOURS,
    threshold: float = DEFAULT_THRESHOLD,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Return `doc_id`, `score`, `predicted`, `evidence` and `text_key` for each input row.

    `score` is the probability that the text is toxic, and `predicted` is 1 at or above `threshold`.
    `evidence` lists the `doc_id`, `similarity` and `toxic` of the nearest examples, nearest first,
    with ties broken by text hash. Text is the only feature. The index holds at most `max_examples`
    of `examples` and `max_terms` terms, and document frequencies are computed over all of `docs`.

    A text with no vocabulary terms, including a null or empty one, gets empty evidence and the same
    score as examples without evidence, or 0.01 if there are no examples. Ids may be null or
    duplicated, other columns are ignored, and empty input gives empty output.
    """
    model = ToxicityModel(docs, examples, neighbours, max_examples, max_terms)
    return (
        model.corpus_evidence()
        .withColumn("score", model.score(col("evidence")))
        .withColumn("predicted", (col("score") >= threshold).cast("int"))
        .select("doc_id", "score", "predicted", "evidence", "text_key")
    )


def drop_toxic_documents(
    docs: DataFrame, examples: DataFrame, threshold: float = DEFAULT_THRESHOLD, **kwargs
) -> DataFrame:
    """Return the rows of `docs` that `score_toxicity` predicts to be clean, with all columns.

    Each text is read twice: once for document frequencies and once to score it in its partition.
    This avoids joining the scores back, which would shuffle the whole corpus. Duplicate rows are
    all kept or all dropped.
    """
    model = ToxicityModel(docs, examples, **kwargs)
    evidence_col = unique_column_name(docs, "evidence")
    with_evidence = docs.withColumn(evidence_col, model.evidence(valid_utf8_text()))
    return with_evidence.where(model.score(col(evidence_col)) < threshold).drop(
        evidence_col
    )


class ToxicityModel:
    """Calibrated k-NN classifier over labelled examples, with IDF weights from a corpus."""

    def __init__(
        self,
        corpus: DataFrame,
        examples: DataFrame,
        neighbours: int = DEFAULT_NEIGHBOURS,
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = MAX_TERMS,
    ):
        labelled = examples.where(col("toxic").isin(0, 1))
        examples = materialise(
            labelled.select("doc_id", "toxic", text_key(), valid_utf8_text())
        )
        texts = corpus.select("doc_id", text_key(), valid_utf8_text())
        self._spark = corpus.sparkSession
        self._neighbours = neighbours
        self._terms = select_toxic_terms(examples, max_terms)
        self._counts = materialise(with_term_counts(texts, self._terms))
        sample = materialise(
            with_term_counts(examples, self._terms)
            .orderBy("text_key")
            .limit(max_examples)
        )

        example_table = sample.where(size("terms") > 0).toArrow().sort_by("text_key")
        idf = _compute_idf(self._counts, len(self._terms))
        self._index = once_per_worker(self._spark, _ExampleIndex, example_table, idf)
        repartitioned = sample.repartition(self._spark.sparkContext.defaultParallelism)
        self._curve = _fit_calibration(
            self._searched(repartitioned, neighbours + 1), neighbours
        )

    def corpus_evidence(self) -> DataFrame:
        """Return `doc_id`, `text_key` and `evidence` for the corpus, without rescanning it."""
        return self._searched(self._counts, self._neighbours)

    def evidence(self, text: Column) -> Column:
        """Return the nearest examples for `text`, which must be non-null, valid UTF-8."""
        vocabulary = once_per_worker(self._spark, HashSet, self._terms)
        index, neighbours = self._index, self._neighbours

        def search(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            hasher = PolynomialHasher()
            for texts in text_batches:
                chunks = rebatch_by_bytes(
                    [pa.record_batch({"text": texts})], CACHED_BYTES
                )
                term_counts = zip(
                    *(
                        _count_terms(chunk["text"], vocabulary(), hasher)
                        for chunk in chunks
                    )
                )
                yield index().nearest(*map(pa.concat_arrays, term_counts), neighbours)

        # Mark the UDF nondeterministic so the optimizer doesn't inline it at each use of its result.
        return arrow_udf(search, EVIDENCE_TYPE).asNondeterministic()(text)

    def score(self, evidence: Column) -> Column:
        """Return the probability that a text with this evidence is toxic."""
        slope, intercept = self._curve
        return 1 / (1 + exp(-slope * _weighted_vote(evidence) - intercept))

    def _searched(self, term_counts: DataFrame, neighbours: int) -> DataFrame:
        """Replace each row's term counts with its `neighbours` nearest examples."""
        index = self._index

        def search(batches: Batches) -> Batches:
            for batch in batches:
                evidence = index().nearest(batch["terms"], batch["counts"], neighbours)
                yield batch.drop_columns(["terms", "counts"]).append_column(
                    "evidence", evidence
                )

        passthrough_ddl = term_counts.drop("terms", "counts").schema.toDDL()
        return term_counts.mapInArrow(
            search, f"{passthrough_ddl}, evidence {EVIDENCE_TYPE}"
        )


def select_toxic_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Return the sorted hashes of terms strongly and significantly associated with toxic examples.

    Toxic examples with a term in the same context (previous and next word) count once for it.
    Otherwise every rare word in a toxic text with many near-duplicates would look like an insult.
    """
    total_count, toxic_count = examples.agg(
        count("*"), count_if(col("toxic") == 1)
    ).first()
    term_contexts = examples.select("text", "toxic").mapInArrow(
        _count_term_contexts, "term bigint, context bigint, examples bigint"
    )
    is_toxic = col("context") != 0
    num_contexts = bit_count(bit_or("context"))
    toxic_freq = F.sum(when(is_toxic, col("examples")))
    clean_freq = F.sum(when(~is_toxic, col("examples")))
    deduped_freq = when(num_contexts > _MAX_COUNTABLE_CONTEXTS, toxic_freq).otherwise(
        num_contexts
    )
    counts = term_contexts.groupBy("term").agg(
        deduped_freq.alias("toxic"),
        (deduped_freq + zeroifnull(clean_freq)).alias("total"),
    )

    def log_loss(positives: Column, total: Column) -> Column:
        losses = (n * log(try_divide(total, n)) for n in (positives, total - positives))
        return sum(coalesce(loss, lit(0.0)) for loss in losses)

    def smoothed_odds(positives: Column, total: Column) -> Column:
        return (positives + 0.5) / (total - positives + 0.5)

    with_term = col("toxic"), col("total")
    without_term = toxic_count - col("toxic"), total_count - col("total")
    # Log-likelihood gain from splitting the examples on whether they contain the term.
    gain = (
        log_loss(lit(toxic_count), lit(total_count))
        - log_loss(*with_term)
        - log_loss(*without_term)
    )
    significant_terms = counts.where(
        (gain >= math.log(total_count + 1))
        & (smoothed_odds(*with_term) >= MIN_ODDS_RATIO * smoothed_odds(*without_term))
    )
    top_terms = (
        significant_terms.orderBy(gain.desc(), "term").limit(max_terms).select("term")
    )
    return np.sort(top_terms.toArrow()["term"].to_numpy().view(np.uint64))


def _count_term_contexts(batches: Batches) -> Batches:
    """Count examples per term and context. Context is one of 64 bits if toxic, otherwise 0."""
    hasher = PolynomialHasher()
    for batch in rebatch_by_bytes(batches, _BYTES_PER_COUNT):
        words = Words(batch["text"], hasher)
        terms = words.hashes_and_stems(STEM_BYTES)
        row_indices = parent_indices(words.offsets)
        context_hashes = np.zeros(len(row_indices), np.uint64)
        is_same_row = row_indices[1:] == row_indices[:-1]
        context_hashes[1:] += terms[0, :-1] * is_same_row
        context_hashes[:-1] -= terms[0, 1:] * is_same_row
        labels = batch["toxic"].to_numpy().astype(np.int64)
        occurrences = {
            "term": terms.ravel().view(np.int64),
            "example": np.tile(row_indices, 2),
            "bit": np.tile(
                labels[row_indices] << (context_hashes >> 58).view(np.int64), 2
            ),
        }
        by_example = pa.table(occurrences).group_by(
            ["term", "example"], use_threads=False
        )
        deduped = by_example.aggregate([("bit", "min")]).rename_columns(
            {"bit_min": "context"}
        )
        by_context = deduped.group_by(["term", "context"], use_threads=False)
        counts = by_context.aggregate([("example", "count")])
        yield from counts.rename_columns({"example_count": "examples"}).to_batches()


def with_term_counts(texts: DataFrame, terms: np.ndarray) -> DataFrame:
    """Replace `text` with the vocabulary indices of its `terms` and their `counts`."""
    vocabulary = once_per_worker(texts.sparkSession, HashSet, terms)

    def vectorise(batches: Batches) -> Batches:
        hasher = PolynomialHasher()
        for batch in rebatch_by_bytes(batches, CACHED_BYTES):
            term_ids, counts = _count_terms(batch["text"], vocabulary(), hasher)
            passthrough = batch.drop_columns("text")
            yield passthrough.append_column("terms", term_ids).append_column(
                "counts", counts
            )

    passthrough_ddl = texts.drop("text").schema.toDDL()
    return texts.mapInArrow(
        vectorise, f"{passthrough_ddl}, terms array<int>, counts array<int>"
    )


def _count_terms(
    texts: pa.Array, vocabulary: HashSet, hasher: PolynomialHasher
) -> list[pa.Array]:
    """Return two list arrays: each text's vocabulary indices and their term frequencies."""
    words = Words(texts, hasher)
    vocab_size = max(len(vocabulary.hashes), 1)
    positions, term_ids = vocabulary.find(words.hashes_and_stems(STEM_BYTES).T.ravel())
    row_indices = np.searchsorted(words.offsets, positions // 2, "right") - 1
    pair_keys, counts = np.unique(
        row_indices * vocab_size + term_ids, return_counts=True
    )
    offsets = lengths_to_offsets(
        np.bincount(pair_keys // vocab_size, minlength=len(texts))
    )
    flat_arrays = pair_keys % vocab_size, counts
    return [
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in flat_arrays
    ]


def _compute_idf(counts: DataFrame, vocab_size: int) -> np.ndarray:
    doc_counts = (
        counts.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    doc_freqs = np.bincount(
        doc_counts["term"].to_numpy(), doc_counts["count"].to_numpy(), vocab_size
    )
    return 1 + np.log((1 + counts.count()) / (1 + doc_freqs))


def _build_tfidf_vectors(
    terms: pa.Array, counts: pa.Array, idf: np.ndarray
) -> SparseVectors:
    offsets = lengths_to_offsets(terms.value_lengths().to_numpy())
    terms = terms.flatten().to_numpy()
    row_indices = parent_indices(offsets)
    weights = (1 + np.log(counts.flatten().to_numpy())) * idf[terms]
    return SparseVectors(
        offsets,
        terms,
        weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices],
    )


class _ExampleIndex:
    """Block-max index of the examples' TF-IDF vectors, with their ids and labels."""

    def __init__(self, examples: pa.Table, idf: np.ndarray):
        terms, counts, ids, labels = (
            examples[name].combine_chunks()
            for name in ("terms", "counts", "doc_id", "toxic")
        )
        self._vectors = BlockMaxIndex(
            *_build_tfidf_vectors(terms, counts, idf), len(idf)
        )
        self._ids = ids.cast(pa.int64())
        self._labels = labels.cast(pa.int32())
        self._rarity = idf

    def nearest(self, terms: pa.Array, counts: pa.Array, neighbours: int) -> pa.Array:
        """Return the nearest examples for each text's terms and counts, as `EVIDENCE_TYPE`."""
        queries = _build_tfidf_vectors(terms, counts, self._rarity)
        offsets, indices, similarities = self._vectors.nearest(queries, neighbours)
        fields = [
            self._ids.take(indices),
            pa.array(similarities),
            self._labels.take(indices),
        ]
        matches = pa.StructArray.from_arrays(fields, ["doc_id", "similarity", "toxic"])
        return pa.ListArray.from_arrays(offsets, matches)


def _weighted_vote(evidence: Column) -> Column:
    """Return the smoothed fraction of toxic neighbours, weighted by squared cosine similarity."""

    def sum_weights(examples: Column) -> Column:
        return aggregate(examples, lit(0.0), lambda acc, x: acc + x["similarity"] ** 2)

    toxic_examples = F.filter(evidence, lambda x: x["toxic"] == 1)
    return sum_weights(toxic_examples) / (sum_weights(evidence) + VOTE_SMOOTHING)


def _fit_calibration(examples: DataFrame, neighbours: int) -> tuple[float, float]:
    """Fit a logistic regression on leave-one-out votes and return its slope and intercept."""
    other_examples = F.filter(
        "evidence", lambda example: ~example["doc_id"].eqNullSafe(col("doc_id"))
    )
    labelled_votes = examples.select(
        _weighted_vote(F.slice(other_examples, 1, neighbours)).alias("vote"),
        "toxic",
        lit(1.0).alias("weight"),
    )
    points = np.column_stack(
        [column.to_numpy() for column in labelled_votes.toArrow().columns]
    )
    votes, labels, weights = np.vstack([_PRIOR, points[np.lexsort(points.T)]]).T

    design = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = (1 + np.tanh(design @ coefficients / 2)) / 2
        hessian = design.T * (weights * probs * (1 - probs)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (weights * (labels - probs)))
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
