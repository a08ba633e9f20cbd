"""Corpus queries that run each operator with production settings on a data directory's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, lit, octet_length, sha2, size

from regionmart.llm.embedding_dedup import find_near_duplicate_vectors
from regionmart.llm.exact_dedup import find_exact_duplicates
from regionmart.llm.frames import materialise, text_or_empty
from regionmart.llm.jaccard_join import jaccard_join
from regionmart.llm.licenses import scan_licenses
from regionmart.llm.mixing import sample_mixture
from regionmart.llm.packing import balance_steps, pack_documents
from regionmart.llm.repeated_spans import remove_repeated_spans
from regionmart.llm.sharding import assign_shards, shard_of
from regionmart.llm.tables import read_corpus_table, tokenizer_file
from regionmart.llm.token_counts import count_tokens, read_vocabulary
from regionmart.llm.topics import with_topics
from regionmart.llm.toxicity import sample_labelled_examples, score_toxicity

COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SHARDS = 8

# Sample half of the tokens. Size imbalance is smoothed most for sources and least for topics.
MIX_TARGETS = {"topic": 0.9, "lang": 0.7, "source": 0.5}
MIX_SHARE = 0.5


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document."""
    vocabulary = read_vocabulary(tokenizer_file(COUNTING_VOCABULARY))
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), vocabulary)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's training-mix sampling probability and whether it was sampled."""
    docs = with_topics(read_corpus_table(spark, data_dir, "documents"))
    doc_sizes = materialise(docs.select("doc_id", "source", "lang", "topic", "tokens"))
    return sample_mixture(doc_sizes, MIX_TARGETS, MIX_SHARE)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_key"
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the pieces without their token IDs."""
    return balance_steps(
        packed_pieces(read_corpus_table(spark, data_dir, "documents")).drop("ids")
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Return each piece's document and sequence positions, token ID checksum and token IDs."""
    pieces = pack_documents(docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        *(checksum if name == "ids" else name for name in pieces.columns), "ids"
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of similarity links."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_key"
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to equally weighted shards, both before and after adding one shard."""
    manifest = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = assign_shards(
        materialise(manifest), [1] * SHARDS, ties=["text_crc32", "size"]
    )
    return assigned.withColumn(
        "grown_shard", shard_of(col("doc_id"), [1] * (SHARDS + 1))
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated-span statistics and a digest of the remaining text."""
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        _total_length(col("spans")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _total_length(spans: Column) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the held-out test set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, load_training_examples(spark, data_dir)).select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "evidence"
    )


def load_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled documents, excluding the 25% held out for testing."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())
    return sample_labelled_examples(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's connected component and degree in the near-duplicate graph."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences that each document quotes."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))
