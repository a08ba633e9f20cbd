"""Fuzzy matching of names at an edit distance of exactly 1, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from regionmart.operators.joins import lookup_join

# Slots >= 1 are the position of a substituted code point; these two mark insertions and deletions.
_KNOWN_IS_LONGER, _KNOWN_IS_SHORTER = 0, -1


def find_one_edit_matches(names: DataFrame, known: DataFrame) -> DataFrame:
    """Return the count and minimum of the known names at edit distance 1 from each matched `name`.

    The inputs must be disjoint, each with one column of distinct names. Two names are one edit
    apart if and only if they share a key from `_build_deletion_keys`, and then they share only one.
    Known names are aggregated per key before the join, so many similar names can't cause fan-out.
    """
    names = names.toDF("name")
    known = known.toDF("name")
    known_keys = _build_deletion_keys(
        _filter_candidates(known, names), _KNOWN_IS_LONGER, _KNOWN_IS_SHORTER
    )
    query_keys = _build_deletion_keys(
        _filter_candidates(names, known), _KNOWN_IS_SHORTER, _KNOWN_IS_LONGER
    )
    candidates_per_key = known_keys.groupBy("slot", "rest").agg(
        count("*").alias("candidates"), F.min("name").alias("nearest")
    )
    return (
        lookup_join(query_keys, candidates_per_key, ["slot", "rest"])
        .groupBy("name")
        .agg(F.sum("candidates").alias("candidates"), F.min("nearest").alias("nearest"))
    )


def _filter_candidates(names: DataFrame, other_names: DataFrame) -> DataFrame:
    """Keep the names that share their first or last half with a name in `other_names`.

    Names one edit apart always share a half. This prefilter avoids exploding the remaining names,
    especially long notes, into one key per code point.
    """
    other_hashes = _hash_halves(other_names).select("half").distinct()
    return (
        lookup_join(_hash_halves(names), other_hashes, ["half"], "left_semi")
        .select("name")
        .distinct()
    )


def _hash_halves(names: DataFrame) -> DataFrame:
    """Hash each name's first and last half, for each possible `size` of a pair's shorter name."""
    halves = array(*(expr(f"{side}(name, size DIV 2)") for side in ("left", "right")))
    return (
        names.withColumn("size", explode(sequence(length("name") - 1, length("name"))))
        .select("name", "size", posexplode(halves).alias("side", "text"))
        .select("name", xxhash64("size", "side", "text").alias("half"))
    )


def _build_deletion_keys(
    names: DataFrame, deletion_slot: int, full_name_slot: int
) -> DataFrame:
    """Build `(slot, rest)` join keys for the full name and each single code point deletion."""
    deletions = names.selectExpr(
        "name", "explode(sequence(0, length(name))) AS cut"
    ).selectExpr(
        "name",
        "cut",
        "concat(substr(name, 1, cut - 1), substr(name, cut + 1)) AS rest",
        "cut = 1 OR substr(name, cut, 1) != substr(name, cut - 1, 1) AS starts_run",
    )
    # Every deletion in a run of equal code points gives the same string, so count it only once.
    slots = (
        when(col("cut") == 0, array(lit(full_name_slot)))
        .when(col("starts_run"), array("cut", lit(deletion_slot)))
        .otherwise(array("cut"))
    )
    return deletions.select("name", explode(slots).alias("slot"), "rest")
