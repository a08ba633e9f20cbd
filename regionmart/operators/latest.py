"""Deduplication and upserts that keep the latest row, or group of rows, for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from regionmart.operators.joins import lookup_join


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the greatest `order` values for each key; nulls sort lowest.

    Partial aggregation means each task shuffles only one row per key. All columns go through the
    shuffle, so select the ones you need first.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order, *other_columns)).alias("winner")
    )
    return latest_df.select(
        *(name if name in keys else f"winner.{name}" for name in df.columns)
    )


def upsert(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key across both inputs. Idempotent and independent of batch order."""
    return latest(stored.unionByName(incoming.select(*stored.columns)), keys, order)


def filter_newer_records(
    offered: DataFrame, stored: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the `offered` rows newer than every stored row for their key; nulls sort lowest."""
    stored_versions = stored.groupBy(*keys).agg(F.max(struct(*version)).alias("held"))
    is_newer = isnull("held") | (struct(*version) > col("held"))
    return (
        offered.join(stored_versions, list(keys), "left").where(is_newer).drop("held")
    )


def swap_groups(stored: DataFrame, incoming: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the stored rows that match the distinct `keys`, and append the incoming rows."""
    unchanged_df = lookup_join(stored, keys, keys.columns, "left_anti")
    return unchanged_df.unionByName(incoming.select(*stored.columns))


def replace_groups(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    offered: DataFrame | None = None,
) -> DataFrame:
    """Replace each key's stored rows with its incoming rows, unless the incoming version is older.

    `incoming` must have one version per key. An equal version overwrites, so replays are
    idempotent. Stored rows with a null key are always kept. `offered` can supply the keys and
    versions of `incoming` from a source that is cheaper to scan.
    """

    def get_max_versions(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.max(struct(*version)).alias(alias))

    stored_versions = get_max_versions(
        stored.where(col(version[0]).isNotNull()), "held"
    )
    accepted_keys = (
        get_max_versions(incoming if offered is None else offered, "offered")
        .join(stored_versions, list(keys), "left")
        .where("held IS NULL OR offered >= held")
        .select(*keys)
    )
    return swap_groups(
        stored, lookup_join(incoming, accepted_keys, keys, "left_semi"), accepted_keys
    )
