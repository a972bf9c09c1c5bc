"""Tests for approximate nearest neighbour search against a brute-force scan."""

import numpy as np
import pytest

from roadflow.llm import queries
from roadflow.llm.kmeans_tree import KMeansTree
from roadflow.llm.neighbours import build_index, nearest_neighbours
from roadflow.sources.table import create_literal_df
from tests.helpers import INF, NAN, assert_rows_equal, collect_rows
from tests.llm.corpus import stored_rows


def make_vectors_df(spark, rows):
    vectors_df = create_literal_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).coalesce(3)
    return vectors_df.selectExpr("*", "'extra' AS leaf", "'extra' AS key")


def find_exact_neighbours(rows, query_stride: int, k: int = 10) -> list[tuple]:
    ids, points = map(np.array, zip(*rows))
    neighbours = []
    for query_id, query in zip(ids.tolist(), points):
        if query_id % query_stride == 0:
            distances = np.linalg.norm(points - query, axis=1)
            nearest = [i for i in np.lexsort((ids, distances)) if ids[i] != query_id][
                :k
            ]
            neighbours += [
                (query_id, rank, int(ids[i]), distances[i])
                for rank, i in enumerate(nearest, 1)
            ]
    return neighbours


def recall(actual, expected) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    return 3 * rng.normal(size=(40, 16))[rng.integers(0, 40, count)] + rng.normal(
        size=(count, 16)
    )


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = generate_clustered_vectors(2000)
    tree = KMeansTree(points, branching=4, leaf_size=30)
    assert np.bincount(tree.assign(points)).max() <= 30
    for point, leaf in zip(points[:20], tree.assign(points)):
        visit_order = list(tree.best_bins(point))
        assert visit_order[0] == leaf and sorted(visit_order) == list(
            range(tree.leaf_count)
        )


@pytest.mark.parametrize(
    ("points", "visited_share"),
    [
        (generate_clustered_vectors(10_000), 0.1),
        (np.random.default_rng(2).normal(size=(10_000, 32)), 0.7),
    ],
    ids=["clusters", "noise"],
)
def test_calibrated_recall_generalizes_beyond_sampled_queries(
    spark, points, visited_share
):
    rows = list(enumerate(points.tolist()))
    vectors_df = make_vectors_df(spark, rows)
    index = build_index(vectors_df, sample_size=4000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    calibration = index.calibrate(queries_df, 10, sample_size=100)
    assert calibration.recall >= 0.95 and index.leaf_sizes.sum() == len(rows)
    assert calibration.visits < visited_share * index.tree.leaf_count
    neighbours = collect_rows(index.search(queries_df, 10, calibration.visits))
    assert recall(neighbours, find_exact_neighbours(rows, 20)) >= 0.92


@pytest.mark.parametrize(("count", "cell_rows"), [(1500, 40), (7000, 10_000)])
def test_duplicate_vectors_break_ties_by_id_for_any_cell_size(spark, count, cell_rows):
    points = generate_clustered_vectors(count) + 1e4
    points[::3] = points[0]
    rows = list(enumerate(points.tolist(), start=-300))
    vectors_df = make_vectors_df(spark, rows)
    index = build_index(vectors_df)
    neighbours_df = index.search(
        vectors_df.filter("vec_id % 10 = 0"), 10, index.tree.leaf_count, cell_rows
    )
    assert_rows_equal(neighbours_df, find_exact_neighbours(rows, 10))


def test_ignores_invalid_rows_and_keeps_duplicates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (1, [4.0, 4.0]),
        (2, [1.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [-INF, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    assert_rows_equal(
        nearest_neighbours(vectors_df, vectors_df), find_exact_neighbours(valid_rows, 1)
    )


@pytest.mark.parametrize(("indexed", "asking"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_neighbours_without_another_vector(spark, indexed, asking):
    input_dfs = (
        make_vectors_df(spark, [(1, [1.0])] * count) for count in (indexed, asking)
    )
    assert nearest_neighbours(*input_dfs).collect() == []


def test_query_meets_target_recall_on_sample_data(spark, data_root):
    rows = stored_rows(data_root / "sf0.1", "embeddings", "vec_id", "embedding")
    neighbours = collect_rows(
        queries.embedding_neighbours(spark, str(data_root / "sf0.1"))
    )
    vectors_by_id = dict(rows)
    assert recall(neighbours, find_exact_neighbours(rows, 100)) >= 0.95
    for query_id, _, vec_id, score in neighbours:
        assert score == pytest.approx(
            np.linalg.norm(np.subtract(vectors_by_id[query_id], vectors_by_id[vec_id])),
            1e-12,
        )
