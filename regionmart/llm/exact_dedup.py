"""Sort-based exact deduplication using only built-in Spark functions.

Normalised texts are range-partitioned using bounds drawn from a sample. Spark's external sort makes
equal texts adjacent, and each text is compared in full with the previous one, so hash collisions
cannot cause false matches.

Range bounds are fixed-width sort keys: a text prefix, the text's digest and a salt hashed from the
document id. This spreads texts with a common prefix, and duplicates of a single text, across ranges
to avoid skew. Runs split by a range bound are merged by comparing one text from each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lag,
    lit,
    lpad,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from regionmart.llm.frames import (
    keep_documents,
    shuffle_partitions,
    materialise,
    text_key,
    text_or_empty,
)
from regionmart.operators.columns import with_columns_no_pushdown

# Matches any run of ASCII whitespace other than a single space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

RANGES_PER_TASK = 8
SAMPLES_PER_RANGE = 8
MAX_RANGES = 1 << 17

# Byte widths of the three sort key components.
_PREFIX, _DIGEST, _SALT = 12, 8, 4
_SORT_KEY_WIDTH = _PREFIX + _DIGEST + _SALT


def find_exact_duplicates(
    docs_df: DataFrame, num_ranges: int | None = None
) -> DataFrame:
    """Group documents whose texts are equal after collapsing each whitespace run to one space.

    Returns one row per input row: `doc_id`, `keep_id` (the group's smallest id), `group_size`,
    `kept`, `text_sha256` (of the normalised text) and `text_key`. Exactly one row per group is
    kept, even if entire rows are duplicated. Null text is treated as empty, null ids sort last,
    extra columns are ignored, and empty input produces empty output.

    `num_ranges` does not affect the result. Its default scales with the shuffle partition count.
    """
    num_ranges = num_ranges or min(
        RANGES_PER_TASK * shuffle_partitions(docs_df.sparkSession), MAX_RANGES
    )
    texts_df = docs_df.select("doc_id", text_or_empty())
    runs_df = materialise(
        _assign_runs(
            _with_sort_key(texts_df), _compute_range_bounds(texts_df, num_ranges)
        )
    )

    keep_id = coalesce("joined_id", "run_id")
    # Each range has at most two boundary runs, which limits the broadcast size.
    return runs_df.join(
        broadcast(_merge_boundary_runs(runs_df)), ["range", "run"], "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("joined_size", "run_size").alias("group_size"),
        (col("is_first") & col("doc_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
        "text_key",
    )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Deduplicate `docs_df` using `find_exact_duplicates`, preserving all columns."""
    return keep_documents(
        docs_df, find_exact_duplicates(docs_df).where("kept"), once=True
    )


def _with_sort_key(texts_df: DataFrame) -> DataFrame:
    content = regexp_replace("text", IRREGULAR_WHITESPACE_PATTERN, " ").cast("binary")
    normalised_df = with_columns_no_pushdown(
        texts_df, content=content, text_key=text_key()
    ).select("doc_id", "text_key", "content", sha2("content", 256).alias("text_sha256"))
    sort_key = concat(
        rpad("content", _PREFIX, lit(b"\0")),
        substring(unhex("text_sha256"), 1, _DIGEST),
        unhex(lpad(F.hex(xxhash64("doc_id")), 2 * _SALT, "0")),
    )
    return with_columns_no_pushdown(normalised_df, key=sort_key)


def _compute_range_bounds(texts_df: DataFrame, num_ranges: int) -> list[bytes]:
    """Sample the sort keys and return the lower bound of each range."""
    fraction = min(1.0, SAMPLES_PER_RANGE * num_ranges / max(texts_df.count(), 1))
    sample = _with_sort_key(texts_df.sample(fraction, seed=0)).select("key").toArrow()
    keys = sorted(sample["key"].to_pylist())
    step = max(1, round(len(keys) / num_ranges))
    return sorted({bytes(_SORT_KEY_WIDTH), *keys[step::step]})


def _assign_runs(keyed_df: DataFrame, bounds: list[bytes]) -> DataFrame:
    """Assign each row to a run of equal texts. Only boundary runs retain a copy of their text."""
    packed_bounds = lit(b"".join(bounds))

    def get_bound(index: Column, width: int = _SORT_KEY_WIDTH) -> Column:
        return substring(packed_bounds, index * _SORT_KEY_WIDTH + 1, width)

    def binary_search_step(low: Column, step: Column) -> Column:
        can_advance = (low + step < len(bounds)) & (get_bound(low + step) <= col("key"))
        return when(can_advance, low + step).otherwise(low)

    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    unsalted_width = _PREFIX + _DIGEST
    bucketed_df = keyed_df.withColumn(
        "range", aggregate(lit(steps), lit(0), binary_search_step)
    ).withColumn(
        "at_splitter",
        substring("key", 1, unsalted_width).isin(
            get_bound(col("range"), unsalted_width),
            get_bound(col("range") + 1, unsalted_width),
        ),
    )

    content_window = Window.partitionBy("range").orderBy(
        "content", asc_nulls_last("doc_id")
    )
    flagged_df = bucketed_df.withColumns(
        {
            "is_first": ~col("content").eqNullSafe(lag("content").over(content_window)),
            "place": row_number().over(content_window),
        }
    ).withColumn("content", when(col("is_first") & col("at_splitter"), col("content")))

    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_window = Window.partitionBy("range", "run")
    return (
        flagged_df.withColumn("run", count_if("is_first").over(cumulative_window))
        .withColumns(
            {
                "run_id": F.min("doc_id").over(run_window),
                "run_size": count("*").over(run_window),
            }
        )
        .drop("key", "at_splitter", "place")
    )


def _merge_boundary_runs(runs_df: DataFrame) -> DataFrame:
    """Return the smallest id and total size of each boundary run's duplicate group."""
    content_window = Window.partitionBy("content")
    return runs_df.where(col("content").isNotNull()).select(
        "range",
        "run",
        F.min("run_id").over(content_window).alias("joined_id"),
        F.sum("run_size").over(content_window).alias("joined_size"),
    )
