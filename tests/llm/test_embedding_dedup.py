from __future__ import annotations

import math

import numpy as np
import pytest

from regionmart.llm.cover_tree import DISTANCE_TOLERANCE, CoverTree, chord_distance
from regionmart.llm.embedding_dedup import (
    _deduplicate_vectors,
    _find_candidate_tree_pairs,
    find_near_duplicate_vectors,
    find_similar_pairs,
)
from regionmart.llm.frames import materialise
from regionmart.llm.queries import embedding_dedup
from regionmart.llm.statements import EMBEDDING_DEDUP_SQL
from regionmart.llm.tables import SCHEMAS
from tests.llm.corpus import find_components, run_duckdb_query, with_conflicting_columns
from tests.support import add_table_file, build_arrow_table, assert_same_rows, frame


def make_embeddings(spark, rows):
    return frame(spark, SCHEMAS["embeddings"], rows)


def at(degrees: float) -> list[float]:
    return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))]


def clustered(num_vectors: int, dimensions: int) -> np.ndarray:
    """Generate clusters of varying spread, with duplicates and a third of the vectors in one."""
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(40, dimensions))[
        np.maximum(rng.integers(-20, 40, num_vectors), 0)
    ]
    noise_scale = rng.choice([0, 0.001, 0.05, 0.12, 0.3], (num_vectors, 1))
    return (centres + noise_scale * rng.normal(size=centres.shape)).astype(np.float32)


def unit(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)


def test_cover_tree_satisfies_nesting_and_covering_invariants():
    tree = CoverTree.build(unit(clustered(500, 3)), np.arange(500), finest=0.05)
    assert sorted(tree.payload) == list(range(500))
    parent_centres: set[int] = set()
    for level, radii in enumerate(tree.radii):
        centres = np.flatnonzero(~np.isnan(radii))
        assigned_centres = centres[
            np.searchsorted(centres, np.arange(500), "right") - 1
        ]
        assert (
            chord_distance((tree.points * tree.points[assigned_centres]).sum(axis=1))
            <= radii[assigned_centres] + DISTANCE_TOLERANCE
        ).all()
        assert radii[
            centres
        ].max() <= 2 / 2**level + DISTANCE_TOLERANCE and parent_centres <= set(
            centres
        )
        parent_centres = set(centres)


def test_near_duplicates_match_hand_computed_results(spark):
    chain_rows = [
        (5, at(0), 1),
        (3, at(10), 1),
        (9, at(20), 1),
        (4, at(35), 1),
        (6, at(0), 2),
    ]
    edge_case_rows = [
        (7, [5.0, 0.0], 1),
        (7, [5.0, -0.0], 1),
        (None, at(36), 1),
        (8, [1.0, 0.0, 0.0], 1),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    singletons = [(20 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    singletons += [(40, at(0), None), (41, at(0), None)]
    df = with_conflicting_columns(
        make_embeddings(spark, [*chain_rows, *edge_case_rows, *singletons]),
        "node copies kept block n_links",
    )
    assert_same_rows(
        find_near_duplicate_vectors(df),
        [
            (3, 4, 3, True),
            (5, 3, 3, False),
            *[(7, 3, 3, False)] * 2,
            (9, 1, 3, False),
            (4, 1, 4, True),
            (None, 1, 4, False),
            *(
                (vec_id, 0, vec_id, True)
                for vec_id in [6, 8, *(row[0] for row in singletons)]
            ),
        ],
    )


@pytest.mark.parametrize(
    ("dimensions", "threshold", "size"), [(3, 0.995, 40), (32, 0.98, 150)]
)
def test_near_duplicates_and_similar_pairs_match_brute_force(
    spark, dimensions, threshold, size
):
    points = clustered(900, dimensions)
    labels = np.arange(900) % 5 // 4
    adjacency = (unit(points) @ unit(points).T >= threshold) & (
        labels[:, None] == labels
    )
    components = find_components(900, zip(*np.nonzero(np.triu(adjacency, 1))))
    df = make_embeddings(spark, zip(range(900), points.tolist(), labels.tolist()))
    assert_same_rows(
        find_near_duplicate_vectors(df, threshold, size),
        [
            (
                i,
                int(adjacency[i].sum()) - 1,
                int(components[i]),
                bool(components[i] == i),
            )
            for i in range(900)
        ],
    )

    unique_indices = np.sort(
        np.unique(np.column_stack([points, labels]), axis=0, return_index=True)[1]
    )
    expected = unique_indices[
        np.argwhere(np.triu(adjacency[unique_indices][:, unique_indices], 1))
    ].tolist()
    assert (
        sorted([*row[:2]] for row in find_similar_pairs(df, threshold, size).collect())
        == expected
    )


def test_prunes_tree_pairs_with_distant_roots(spark):
    rows = [(i, at(45 + 180 * (i % 2) + i / 100), 1) for i in range(40)]
    candidates_df = _find_candidate_tree_pairs(
        materialise(_deduplicate_vectors(make_embeddings(spark, rows))), 0.98, 10
    )
    pairs = {tuple(row.pair) for row in candidates_df.collect()}
    assert pairs == {(0,), (1,), (2,), (3,), (1, 0), (3, 2)}


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_embeddings(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, tmp_path):
    rows = [
        (i, vector, i % 2)
        for i, vector in enumerate([*clustered(150, 16).tolist(), None])
    ]
    add_table_file(
        tmp_path, "embeddings", build_arrow_table(SCHEMAS["embeddings"], rows)
    )
    assert_same_rows(
        embedding_dedup(spark, str(tmp_path)),
        run_duckdb_query(EMBEDDING_DEDUP_SQL, tmp_path),
    )
