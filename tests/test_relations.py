"""Tests for alias groups and nearest neighbours against brute-force pairwise comparisons."""

import math
import random

import numpy as np
import pytest

from roadflow.operators import overlaps, similarity
from roadflow.operators.aliases import find_alias_groups
from roadflow.operators.graph import find_connected_components
from roadflow.operators.similarity import find_nearest_sensors
from roadflow.sources.table import create_literal_df
from tests.helpers import (
    INVALID_ROWS,
    assert_rows_equal,
    make_readings_df,
    collect_rows,
)


def test_long_shuffled_chain_forms_one_connected_component(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [*zip(chain, chain[1:]), (1, 2), (2, 1), (5, 5)]
    edges_df = create_literal_df(spark, edges, "a bigint, b bigint")
    assert_rows_equal(
        find_connected_components(edges_df),
        [(node, 100) for node in range(101, 160)] + [(2, 1)],
    )


@pytest.mark.parametrize("tile_size", [2, 8, 512])
def test_alias_groups_match_brute_force(spark, monkeypatch, tile_size):
    monkeypatch.setattr(overlaps, "_COHORTS_PER_TASK", 10)
    rng = random.Random(2)
    timestamps = {sensor: {1000, *rng.sample(range(70), 8)} for sensor in range(40)}
    for clique, shared_start in [
        (range(5), 2000),
        (range(4, 7), 3000),
        (range(30, 32), 4000),
    ]:
        for sensor in clique:
            timestamps[sensor] |= set(range(shared_start, shared_start + 6))
    for duplicate, original in [(50, 4), (51, 4), (52, 20), (-1, 21)]:
        timestamps[duplicate] = timestamps[original]
    for near_duplicate in range(70, 85):
        timestamps[near_duplicate] = set(
            rng.sample(range(6000, 6030), rng.randint(3, 28))
        )
    timestamps[60] = timestamps[61] = {1000, 5000, 5001}
    rows = [
        (sensor, second, 9.0) for sensor in timestamps for second in timestamps[sensor]
    ]
    outages = [
        (sensor, second, 0.0) for sensor in (*timestamps, 99) for second in range(10)
    ]

    adjacency = {
        a: {b for b in timestamps if b != a and len(timestamps[a] & timestamps[b]) >= 5}
        for a in timestamps
    }
    expected = []
    for sensor in timestamps:
        group = {sensor}
        while (
            expanded := group.union(*(adjacency[member] for member in group))
        ) != group:
            group = expanded
        expected.append((sensor, min(group), len(group), len(adjacency[sensor])))
    assert len({group_size for _, _, group_size, _ in expected}) >= 3

    readings_df = make_readings_df(spark, rows + rows[::3] + outages + INVALID_ROWS)
    assert_rows_equal(
        find_alias_groups(readings_df, min_shared=5, tile_size=tile_size), expected
    )


def test_duplicate_sensors_and_hot_key_avoid_pair_explosion(spark):
    """A pairwise self-join would produce twenty billion rows for this input."""
    timestamp_fn = "timestamp_seconds"
    duplicates_df = spark.range(20_000 * 25).selectExpr(
        "id div 25", f"{timestamp_fn}(id % 25 + 1)", "5D"
    )
    hot_key_df = spark.range(100_000).selectExpr("id", f"{timestamp_fn}(0)", "9999D")
    groups_df = find_alias_groups(
        duplicates_df.union(hot_key_df).toDF("sensor_id", "measured_at", "value")
    )
    counts_df = groups_df.groupBy("group_size", "direct_links").count()
    assert_rows_equal(counts_df, [(20_000, 19_999, 20_000), (1, 0, 80_000)])


def test_large_overlapping_duplicate_groups_avoid_pair_explosion(spark):
    """Three groups form a chain: the middle one shares 20 readings with each of the others."""
    sensor_expr = "id div 40"
    second_expr = "(id div 40) % 3 * 20 + id % 40"
    chain_df = spark.range(30_000 * 40).selectExpr(
        sensor_expr, f"timestamp_seconds({second_expr})", "5D"
    )
    groups_df = find_alias_groups(chain_df.toDF("sensor_id", "measured_at", "value"))
    counts_df = groups_df.groupBy("group_id", "group_size", "direct_links").count()
    assert_rows_equal(
        counts_df, [(0, 30_000, 19_999, 20_000), (0, 30_000, 29_999, 10_000)]
    )


def test_near_duplicate_sensors_avoid_pair_explosion(spark):
    """Each sensor has 140 of the same 150 readings, so any two share at least 130."""
    rank_expr = (
        "row_number() OVER (PARTITION BY id div 150 ORDER BY xxhash64(id)) AS place"
    )
    sampled_df = (
        spark.range(10_000 * 150).selectExpr("id", rank_expr).filter("place <= 140")
    )
    near_duplicates_df = sampled_df.selectExpr(
        "id div 150", "timestamp_seconds(id % 150)", "5D"
    )
    groups_df = find_alias_groups(
        near_duplicates_df.toDF("sensor_id", "measured_at", "value")
    )
    assert_rows_equal(
        groups_df.groupBy("group_size", "direct_links").count(),
        [(10_000, 9_999, 10_000)],
    )


def test_link_counts_are_exact_for_partially_overlapping_sensors(spark):
    """Emitting one row per sensor pair and shared reading would produce 300 million rows."""
    has_reading = np.random.default_rng(5).random((5000, 100)) < 0.35
    adjacency = has_reading.astype(np.float32) @ has_reading.T >= 20
    np.fill_diagonal(adjacency, False)
    readings_df = make_readings_df(
        spark, [(*key, 5.0) for key in np.argwhere(has_reading).tolist()]
    )
    actual = np.array(sorted(collect_rows(find_alias_groups(readings_df))))
    assert actual[:, 3].tolist() == adjacency.sum(axis=1).tolist()
    assert all(
        len(set(actual[[sensor, *np.flatnonzero(adjacency[sensor])], 1])) == 1
        for sensor in range(5000)
    )
    assert ((actual[:, 2] > 1) == adjacency.any(axis=1)).all()


@pytest.mark.parametrize(("sensors", "cell_size"), [(3, 256), (300, 4), (300, 30)])
def test_nearest_sensors_match_brute_force(spark, sensors, cell_size):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(8, 24))[rng.integers(0, 8, sensors)]
    points += rng.normal(0, 0.3, (sensors, 24))
    points[::3] = points[0]
    shapes = dict(enumerate(points.tolist()))
    expected = []
    for sensor, shape in shapes.items():
        neighbours = sorted(
            (math.dist(shape, shapes[s]), s) for s in shapes if s != sensor
        )
        for rank, (distance, neighbour) in enumerate(neighbours[:5], start=1):
            expected.append((sensor, rank, neighbour, distance))
    shapes_df = create_literal_df(
        spark, shapes.items(), "sensor_id bigint, shape array<double>"
    )
    assert_rows_equal(find_nearest_sensors(shapes_df, 5, cell_size), expected)


def compute_neighbour_recall(spark, points: np.ndarray, **search_kwargs) -> float:
    """Return recall@5 over the first 1,000 sensors.

    A neighbour counts as correct if it is no farther away than the true fifth nearest.
    """
    shapes_df = create_literal_df(
        spark, enumerate(points.tolist()), "sensor_id bigint, shape array<double>"
    )
    distances = np.array(
        sorted(collect_rows(find_nearest_sensors(shapes_df, **search_kwargs)))
    )[:, 3].reshape(-1, 5)
    assert len(distances) == len(points)
    fifth_distances = [
        np.partition(np.linalg.norm(points - point, axis=1), 5)[5]
        for point in points[:1000]
    ]
    return np.mean(distances[:1000].T <= np.array(fifth_distances) + 1e-9)


def test_search_stays_exact_when_tree_depth_exceeds_shared_levels(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_MAX_SHARED_LEVELS", 1)
    points = np.random.default_rng(4).normal(size=(400, 24))
    assert compute_neighbour_recall(spark, points, cell_size=8) == 1


def test_search_adds_trees_when_descent_recall_is_low(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_SETTLED_SHARE", 1)
    points = np.random.default_rng(4).normal(size=(2000, 24))
    assert compute_neighbour_recall(spark, points, cell_size=256) > 0.94


@pytest.mark.parametrize("spread_of_clusters", [3, 0], ids=["clusters", "noise"])
def test_search_has_high_recall_on_fifty_thousand_sensors(spark, spread_of_clusters):
    rng = np.random.default_rng(4)
    centres = rng.normal(0, spread_of_clusters, (20, 24))
    points = centres[rng.integers(0, 20, 50_000)] + rng.normal(size=(50_000, 24))
    assert compute_neighbour_recall(spark, points) > 0.95
