"""Aggregates at several named grains in one pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, grouping_id, when


def compute_subtotals(
    df: DataFrame, grains: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate at each grain, labelled in the `grain` column; columns outside the grain are null.

    Grouping sets duplicate each input row per grain, so pre-aggregate to the finest grain first.
    """
    group_cols = list(
        dict.fromkeys(name for grain in grains.values() for name in grain)
    )

    def get_grouping_id(grain: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(group_cols))
            if name not in grain
        )

    grain_label = coalesce(
        *(
            when(grouping_id() == get_grouping_id(grain), name)
            for name, grain in grains.items()
        )
    )
    grouped = df.groupingSets([list(grain) for grain in grains.values()], *group_cols)
    totals = grouped.agg(grain_label.alias("grain"), *aggregates)
    return totals.select("grain", *(name for name in totals.columns if name != "grain"))
