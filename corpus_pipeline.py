"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage consumes the previous stage's output, which is materialised as Parquet in between. All
stages except the last return the `documents` schema and drop any extra columns. Null texts are
treated as empty, null ids and duplicate rows are valid input, and empty input produces empty
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regionmart.llm.exact_dedup import drop_exact_duplicates
from regionmart.llm.frames import materialise
from regionmart.llm.jaccard_join import drop_near_duplicates
from regionmart.llm.mixing import sample_mixture
from regionmart.llm.packing import balance_steps
from regionmart.llm.queries import (
    MIX_SHARE,
    MIX_TARGETS,
    packed_pieces,
    load_training_examples,
)
from regionmart.llm.tables import SCHEMAS, read_corpus_table
from regionmart.llm.topics import with_topics
from regionmart.llm.toxicity import drop_toxic_documents
from regionmart.operators.columns import conform_to_schema


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic, based on the labelled examples in `sf_dir`."""
    return drop_toxic_documents(
        _conform_to_documents_schema(docs), load_training_examples(spark, sf_dir)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id."""
    return drop_exact_duplicates(_conform_to_documents_schema(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by shingle similarity and keep each cluster's smallest-id row."""
    return drop_near_duplicates(_conform_to_documents_schema(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic proportions."""
    mixed = sample_mixture(
        with_topics(_conform_to_documents_schema(docs)), MIX_TARGETS, MIX_SHARE
    )
    return _conform_to_documents_schema(mixed.where("sampled"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokenised document chunks into sequences and assign them to training steps."""
    return balance_steps(packed_pieces(_conform_to_documents_schema(docs)))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def _conform_to_documents_schema(df: DataFrame) -> DataFrame:
    return conform_to_schema(df, SCHEMAS["documents"])
