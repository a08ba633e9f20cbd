"""Tests for the generic operators, including brute-force comparisons on skewed inputs."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, sqrt

from regionmart.operators import running, series
from regionmart.operators.clustering import k_means
from regionmart.operators.columns import (
    conform_to_schema,
    union_by_name,
    with_columns_no_pushdown,
)
from regionmart.operators.components import connected_components
from regionmart.operators.fixed_effects import estimate_period_effects
from regionmart.operators.joins import as_of_join
from regionmart.operators.latest import latest, replace_groups
from regionmart.operators.quantiles import exact_quantiles
from regionmart.operators.spelling import find_one_edit_matches
from regionmart.operators.subtotals import compute_subtotals
from tests.support import assert_same_rows, frame, get_physical_plan


def test_conform_to_schema_ignores_case_and_fills_missing_columns_with_null(spark):
    df = frame(spark, "extra int, b int, a string", [(0, 2, "x")])
    conformed_df = conform_to_schema(df, "A string, B string, C date")
    assert conformed_df.dtypes == [("A", "string"), ("B", "string"), ("C", "date")]
    assert_same_rows(conformed_df, [("x", "2", None)])


def test_union_by_name_aligns_columns_and_keeps_duplicates(spark):
    df1 = frame(spark, "a int, b int", [(1, 2)])
    df2 = frame(spark, "b int, c int", [(2, 3)])
    assert_same_rows(
        union_by_name([df1, df1, df2]), [(1, 2, None), (1, 2, None), (None, 2, 3)]
    )


def test_no_pushdown_column_is_evaluated_once_across_filters(spark):
    df = with_columns_no_pushdown(spark.range(9), root=sqrt("id")).where(
        "root > 1 AND root < 2"
    )
    assert get_physical_plan(df).count("SQRT") == 1


def test_latest_keeps_entire_row_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "undated"),
        (None, 1, "keyless"),
    ]
    versions_df = frame(spark, "key string, version int, text string", rows)
    latest_df = latest(versions_df, ["key"], ["version"])
    assert_same_rows(latest_df, [("a", 2, None), (None, 1, "keyless")])


def test_replace_groups_overwrites_entire_group_unless_incoming_version_is_older(spark):
    schema = "key string, version int, text string"
    retained = [("newer", 5, "held"), ("untouched", 1, "held"), (None, None, "held")]
    replaced = [
        ("older", 1, "held"),
        ("older", 1, "too"),
        ("same", 2, "held"),
        ("bare", None, "held"),
    ]
    upserts = [(key, 2, "offered") for key in ("older", "same", "bare", "new", "new")]
    target_df = frame(spark, schema, retained + replaced)
    source_df = frame(spark, schema, [*upserts, ("newer", 2, "offered")])
    assert_same_rows(
        replace_groups(target_df, source_df, ["key"], ["version"]), retained + upserts
    )


def test_as_of_join_matches_latest_reading_on_or_before_date_with_unbounded_lookback(
    spark,
):
    readings = [("s", date(2020, 12, 31), 1), ("s", date(2023, 1, 2), 2)]
    expected = {
        date(2020, 12, 30): None,
        date(2020, 12, 31): 1,
        date(2023, 1, 1): 1,
        date(2023, 1, 2): 2,
        date(2999, 1, 1): 2,
        None: None,
    }
    joined_df = as_of_join(
        frame(spark, "day date", [(day,) for day in expected]),
        col("day"),
        frame(spark, "series string, read_on date, value int", readings),
        "read_on",
        ["series"],
    )
    assert_same_rows(joined_df.select("day", "value"), expected.items())


def test_series_windows_use_calendar_month_offsets(spark):
    rows = [("a", 202311, 1), ("a", 202312, 2), ("a", 202402, 3), ("b", 202401, 9)]
    df = series.with_month_number(
        frame(spark, "region string, date_id int, value int", rows)
    )
    windowed_df = df.select(
        "value",
        series.value_at_month_offset("value", -1),
        series.value_at_month_offset("value", -2),
        series.neighbours("value", -2, 2),
    )
    expected = [
        (1, None, None, [2]),
        (2, 1, None, [1, 3]),
        (3, None, 2, [2]),
        (9, None, None, []),
    ]
    assert_same_rows(windowed_df, expected)


def test_subtotals_distinguish_null_key_from_grand_total(spark):
    df = frame(spark, "key string, amount int", [("a", 1), (None, 2)])
    totals_df = compute_subtotals(df, {"each": ["key"], "total": []}, F.sum("amount"))
    assert_same_rows(
        totals_df, [("each", "a", 1), ("each", None, 2), ("total", None, 3)]
    )


def test_exact_quantiles_match_numpy(spark):
    rng = Random(0)
    groups = {
        "hot": [rng.choice((500, rng.randrange(1, 10**7))) for _ in range(3_001)],
        "far apart": [1, 10**15],
        "single": [7],
    }
    probs = {"least": 0.0, "lower": 0.25, "median": 0.5, "upper": 0.75, "greatest": 1.0}
    rows = [(key, value) for key, values in groups.items() for value in values]
    assert_same_rows(
        exact_quantiles(
            frame(spark, "key string, value bigint", rows), ["key"], "value", probs
        ),
        [
            (key, len(values), *np.quantile(values, [*probs.values()]))
            for key, values in groups.items()
        ],
    )


@pytest.mark.parametrize("block_size", [None, 7])
def test_running_aggregates_match_brute_force_with_and_without_blocks(
    spark, block_size
):
    rng = Random(0)
    values = [rng.choice((None, rng.randrange(99))) for _ in range(60)]
    rows = [("hot", *pair) for pair in enumerate(values)]
    result_df = running.with_running_aggregates(
        frame(spark, "key string, place int, value int", [*rows, ("alone", 3, 5)]),
        ["key"],
        "place",
        block_size and floor(col("place") / block_size),
        high=running.max_before(col("value")),
        total=running.sum_before(col("value")),
        low=running.min_after(col("value")),
    )

    def compute_expected(position: int) -> tuple:
        preceding = [value for value in values[:position] if value is not None]
        following = [value for value in values[position + 1 :] if value is not None]
        return (
            max(preceding, default=None),
            sum(preceding),
            min(following, default=None),
        )

    expected = [(*row, *compute_expected(row[1])) for row in rows]
    assert_same_rows(result_df, [*expected, ("alone", 3, 5, None, 0, None)])


def test_one_edit_matches_agree_with_all_pairs_comparison(spark):
    def is_one_edit(first: str, second: str) -> bool:
        shorter, longer = sorted((first, second), key=len)
        if len(shorter) == len(longer):
            return sum(left != right for left, right in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    words = [
        "".join(word) for size in range(1, 6) for word in product("AŌ🏠", repeat=size)
    ]
    Random(0).shuffle(words)
    text = "AB" * 400
    names = [
        *words[:150],
        f"X{text[1:]}",
        text[:401] + text[402:],
        f"{text}X",
        f"X{text}X",
    ]
    ref_names = [*words[150:220], text]
    matches_by_name = {
        name: [ref for ref in ref_names if is_one_edit(name, ref)] for name in names
    }
    assert_same_rows(
        find_one_edit_matches(
            *(frame(spark, "name string", zip(side)) for side in (names, ref_names))
        ),
        [
            (name, len(matches), min(matches))
            for name, matches in matches_by_name.items()
            if matches
        ],
    )


@pytest.mark.parametrize("edges_per_task", [10_000, 120])
def test_connected_components_handles_long_paths_stars_and_cycles(
    spark, edges_per_task
):
    nodes = Random(0).sample(range(-(10**12), 10**12), 500)
    path = nodes[:300]
    star = nodes[300:490]
    cycle = nodes[490:]
    edges = [*pairwise(path), *((leaf, star[0]) for leaf in star), *pairwise(cycle * 2)]
    edges_df = frame(spark, "one bigint, other bigint", [*edges, (1, 1), (2, None)])
    members = defaultdict(list)
    for node, component in connected_components(edges_df, edges_per_task).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, (path, star, cycle))
    )


def test_period_effects_match_dummy_variable_regression(spark):
    rng = Random(0)
    rows = [
        (rng.randrange(6), rng.choice((None, rng.randrange(20))), rng.gauss())
        for _ in range(400)
    ]
    strata = {stratum for _, stratum, _ in rows}
    design = [
        [period == row_period for period in range(1, 6)]
        + [s == row_stratum for s in strata]
        for row_period, row_stratum, _ in rows
    ]
    coefficients = np.linalg.lstsq(
        np.array(design, float), [value for *_, value in rows]
    )[0]
    counts = np.bincount([period for period, *_ in rows]).tolist()

    observations_df = frame(
        spark, "month int, stratum int, value double", [*rows, (7, 99, 1.0)]
    )
    assert_same_rows(
        estimate_period_effects(observations_df, "month", ["stratum"], col("value")),
        [*zip(range(6), counts, [0.0, *coefficients]), (7, 1, None)],
    )


def test_k_means_finds_global_optimum_with_many_duplicate_points(spark):
    points = np.array([0.0, 1, 2, 10, 11, 30, 31, 90])
    weights = np.array([300, 1, 1, 1, 1, 1, 1, 1])

    def compute_inertia(labels: np.ndarray) -> float:
        clusters = (
            np.repeat(points, weights * (labels == label)) for label in set(labels)
        )
        return sum(cluster.var() * len(cluster) for cluster in clusters)

    min_inertia = min(
        compute_inertia(np.array(labels))
        for labels in product(range(3), repeat=len(points))
    )
    points_df = frame(spark, "x double", zip(np.repeat(points, weights)))
    distances = [row.distance for row in k_means(points_df, ["x"], 3).collect()]
    assert np.square(distances).sum() == pytest.approx(min_inertia)


def test_k_means_has_no_empty_clusters_with_near_duplicate_points(spark):
    points = [1e6] * 2_000 + [1e6 + 1e-6, 1e6 + 2e-6, -1e9]
    clustered_df = k_means(frame(spark, "x double", zip(points)), ["x"], 4).select(
        "x", "cluster"
    )
    assert sorted(row.cluster for row in clustered_df.distinct().collect()) == [
        0,
        1,
        2,
        3,
    ]


def test_k_means_terminates_at_floating_point_precision_limit(spark):
    points = [0.1, np.nextafter(0.1, 1)] * 3_000
    assert k_means(frame(spark, "x double", zip(points)), ["x"], 2).count() == len(
        points
    )


def test_k_means_caps_cluster_count_at_number_of_distinct_points(spark):
    clustered_df = k_means(frame(spark, "x double", [(1,), (1,), (5,)]), ["x"], 4)
    assert_same_rows(clustered_df, [(1.0, 0, 0.0), (1.0, 0, 0.0), (5.0, 1, 0.0)])
