"""Derive a coarse topic and a word count for documents that lack them, for corpus mixing."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from regionmart.llm.arrays import HashSet, parent_indices
from regionmart.llm.frames import valid_utf8_text, unique_column_name
from regionmart.llm.texts import CACHED_BYTES, PolynomialHasher, Words, rebatch_by_bytes

DEFAULT_TOPIC = "general"

# Space-separated keywords for each topic.
TOPIC_KEYWORDS = {
    "commerce": "buy cart checkout discount offer order price sale shipping subscribe",
    "computing": "api code database function http https key password server software token",
    "health": "clinic disease doctor health medical patient symptom therapy treatment",
    "legal": "agreement copyright court law liability license licensed privacy rights terms",
    "news": "breaking election government minister police president reporter spokesperson",
    "science": "equation experiment hypothesis laboratory molecule research theorem theory",
}


def with_topics(
    docs: DataFrame, keywords: Mapping[str, str] = TOPIC_KEYWORDS
) -> DataFrame:
    """Add `tokens` (the word count) and `topic` (the topic with the most keyword matches).

    Ties go to the first topic listed. Null texts and texts with no matches are labelled `general`.
    Existing columns with these names are replaced.
    """
    topics = [DEFAULT_TOPIC, *keywords]
    keyword_lists = ["", *keywords.values()]

    def profile_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = PolynomialHasher()
        topic_words = Words(pa.array(keyword_lists), hasher)
        keyword_set = HashSet(topic_words.hashes())
        keyword_topics = np.zeros((len(keyword_set.hashes), len(topics)), np.int64)
        keyword_topics[
            keyword_set.find(topic_words.hashes())[1],
            parent_indices(topic_words.offsets),
        ] = 1

        def profile_texts(texts: pa.Array) -> pa.Array:
            words = Words(texts, hasher)
            positions, keyword_ids = keyword_set.find(words.hashes())
            scores = np.zeros((len(texts), len(topics)), np.int64)
            row_ids = np.searchsorted(words.offsets, positions, "right") - 1
            np.add.at(scores, row_ids, keyword_topics[keyword_ids])
            fields = [
                pa.array(np.diff(words.offsets)),
                pa.array(topics).take(scores.argmax(axis=1)),
            ]
            return pa.StructArray.from_arrays(fields, ["tokens", "topic"])

        for texts in batches:
            chunks = rebatch_by_bytes([pa.record_batch({"text": texts})], CACHED_BYTES)
            yield pa.concat_arrays([profile_texts(chunk["text"]) for chunk in chunks])

    # Marked nondeterministic so the optimizer doesn't copy the UDF into each filter on its result.
    profile_udf = arrow_udf(
        profile_batches, "tokens bigint, topic string"
    ).asNondeterministic()
    temp_col = unique_column_name(docs, "profile")
    return (
        docs.withColumn(temp_col, profile_udf(valid_utf8_text()))
        .withColumns({field: col(temp_col)[field] for field in ("topic", "tokens")})
        .drop(temp_col)
    )
