"""Tests for window statistics, local linear regression and dashboard queries."""

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadflow.functions.clock import duration_seconds
from roadflow.operators import serving
from roadflow.operators.metrics import (
    compute_window_metrics,
    multi_resolution_metrics,
    sliding_window_metrics,
    window_metrics,
)
from roadflow.operators.moments import merge_moments, window_moments
from tests.helpers import (
    INVALID_ROWS,
    T0,
    assert_rows_equal,
    at,
    hour,
    make_readings_df,
    collect_rows,
)

SQRT_HALF = 0.5**0.5

# Sensor ID -> (second, value) points and expected count, mean, min, max, stddev, slope, intercept, r2, label.
WINDOW_TEST_CASES = {
    1: (
        [(0, 10), (1, 12), (2, 14)],
        (3, 12.0, 10.0, 14.0, 2.0, 2.0, 10.0, 1.0, "growing"),
    ),
    2: (
        [(0, 100), (10, 90), (20, 80)],
        (3, 90.0, 80.0, 100.0, 10.0, -1.0, 100.0, 1.0, "falling"),
    ),
    3: (
        [(0, 50), (1, 50), (2, 50)],
        (3, 50.0, 50.0, 50.0, 0.0, 0.0, 50.0, 0.0, "stable"),
    ),
    4: ([(30, 42)], (1, 42.0, 42.0, 42.0, 0.0, 0.0, 42.0, 0.0, "stable")),
    5: (
        [(5, 10), (5, 20)],
        (2, 15.0, 10.0, 20.0, 10 * SQRT_HALF, 0.0, 15.0, 0.0, "stable"),
    ),
    6: ([(0, 1), (1, 3), (2, 2)], (3, 2.0, 1.0, 3.0, 1.0, 0.5, 1.5, 0.25, "growing")),
    7: ([(0, 0), (100, 1)], (2, 0.5, 0.0, 1.0, SQRT_HALF, 0.01, 0.0, 1.0, "stable")),
    8: ([(0, 1), (100, 0)], (2, 0.5, 0.0, 1.0, SQRT_HALF, -0.01, 1.0, 1.0, "stable")),
    9: (
        [(100, 10), (110, 20)],
        (2, 15.0, 10.0, 20.0, 10 * SQRT_HALF, 1.0, -90.0, 1.0, "growing"),
    ),
}


@pytest.fixture(scope="module")
def worked(spark):
    rows = [
        (sensor, x, float(y))
        for sensor, (points, _) in WINDOW_TEST_CASES.items()
        for x, y in points
    ]
    return make_readings_df(spark, rows + INVALID_ROWS)


def test_window_metrics_match_hand_computed_values(worked):
    expected = [
        (sensor, T0, hour(1), *result)
        for sensor, (_, result) in WINDOW_TEST_CASES.items()
    ]
    assert_rows_equal(window_metrics(worked), expected, tolerance=1e-12)


def test_windows_are_half_open_and_omitted_when_empty(spark):
    readings = make_readings_df(
        spark, [(1, 3599.9, 1.0), (1, 3600, 2.0), (1, 11000, 3.0)]
    )
    assert_rows_equal(
        window_metrics(readings).select("window_start"), [(T0,), (hour(1),), (hour(3),)]
    )


def test_window_size_and_threshold_are_configurable(spark):
    readings = make_readings_df(
        spark, [(1, 0, 0.0), (1, 100, 10.0), (1, 600, 0.0), (1, 700, 60.0)]
    )
    metrics = window_metrics(readings, window_seconds=600, threshold=0.5)
    expected = [(at(600), "stable"), (at(1200), "growing")]
    assert_rows_equal(metrics.select("window_end", "trend_label"), expected)


def test_metrics_are_numerically_stable_for_large_near_constant_values(spark):
    readings = make_readings_df(
        spark, [(1, x * 1000, 1e9 + y) for x, y in enumerate((1, 3, 2))]
    )
    for metrics in (
        window_metrics(readings),
        multi_resolution_metrics(readings, (900, 3600)),
    ):
        hourly_metrics = metrics.filter("records_count = 3").select(
            "stddev_cars_per_hour", "r2_score"
        )
        assert_rows_equal(hourly_metrics, [(1.0, 0.25)])


@pytest.mark.parametrize(
    "sizes", [(600,), (3600, 900, 900, 86400), (600, 900), (420, 600, 1800)]
)
def test_multi_resolution_metrics_match_single_resolution_metrics(spark, sizes):
    seconds = [
        *range(-4000, 9000, 137),
        50,
        50,
        90_000,
        -T0.timestamp() - 1,
        -T0.timestamp(),
    ]
    rows = [(sensor, t, float(sensor * t % 101)) for sensor in (1, 2) for t in seconds]
    readings = make_readings_df(spark, rows + INVALID_ROWS)
    expected = [
        (size, *row)
        for size in set(sizes)
        for row in collect_rows(window_metrics(readings, size))
    ]
    assert_rows_equal(multi_resolution_metrics(readings, sizes), expected)


points = st.lists(
    st.tuples(st.integers(0, 3599), st.integers(0, 80_000)), min_size=1, max_size=12
)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(points, min_size=10, max_size=30))
def test_merged_moments_match_exact_regression(spark, windows):
    rows = [
        (sensor, x, y / 8) for sensor, window in enumerate(windows) for x, y in window
    ]
    even, odd = (
        window_moments(make_readings_df(spark, rows[offset::2])) for offset in (0, 1)
    )
    merged = compute_window_metrics(merge_moments(even.union(odd)))

    def fit_exact_regression(window):
        xs = [Fraction(x) for x, _ in window]
        ys = [Fraction(y, 8) for _, y in window]
        mean_x = sum(xs) / len(xs)
        mean_y = sum(ys) / len(ys)
        sxx = sum((x - mean_x) ** 2 for x in xs)
        syy = sum((y - mean_y) ** 2 for y in ys)
        sxy = sum((x - mean_x) * (y - mean_y) for x, y in zip(xs, ys))
        slope, r2 = (sxy / sxx, sxy**2 / (sxx * syy)) if sxx and syy else (0, 0)
        return len(xs), float(slope), float(mean_y - slope * mean_x), float(r2)

    assert_rows_equal(
        merged.select(
            "sensor_id", "records_count", "slope_per_second", "intercept", "r2_score"
        ),
        [
            (sensor, *fit_exact_regression(window))
            for sensor, window in enumerate(windows)
        ],
    )


def test_window_size_must_be_multiple_of_slide(worked):
    with pytest.raises(ValueError, match="whole number of slides"):
        sliding_window_metrics(worked, 3600, 1000)


@pytest.mark.parametrize(
    ("text", "seconds"),
    [("1 hour", 3600), ("1 Hour 30 minutes", 5400), ("2 weeks", 1209600)],
)
def test_parses_valid_durations(text, seconds):
    assert duration_seconds(text) == seconds


@pytest.mark.parametrize(
    "text", ["1 month", "0 hours", "hour", "-1 hour", "1.5 hours", ""]
)
def test_rejects_invalid_durations(text):
    with pytest.raises(ValueError):
        duration_seconds(text)


def test_dashboard_counts(worked):
    metrics = window_metrics(worked)
    assert collect_rows(serving.trend_distribution(metrics)) == [("stable", 3)]
    full_distribution = serving.trend_distribution(
        metrics, sensors=list(WINDOW_TEST_CASES)
    )
    assert collect_rows(full_distribution) == [
        ("stable", 5),
        ("growing", 3),
        ("falling", 1),
    ]
    assert collect_rows(serving.windows_processed(metrics)) == [(3,)]
    assert collect_rows(serving.windows_processed(metrics, sensors=[])) == [(0,)]


def test_time_series_is_sorted_with_inclusive_bounds(spark):
    rows = [(sensor, h * 3600 + 5, float(h)) for h in (3, 2, 1, 0) for sensor in (4, 9)]
    metrics = window_metrics(make_readings_df(spark, rows))
    series = serving.time_series(metrics, "avg_cars_per_hour", [4], hour(1), hour(2))
    assert collect_rows(series) == [
        (hour(1), "sensor_4", 1.0),
        (hour(2), "sensor_4", 2.0),
    ]
