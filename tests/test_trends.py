"""Test local regression and trend reports against reference fits and hand-computed results."""

import math
import random
from datetime import date

import numpy as np
import pytest

from roadflow.operators import regression, trends, tuning
from roadflow.operators.metrics import window_metrics
from roadflow.operators.moments import additive_sums
from tests.helpers import (
    INVALID_ROWS,
    T0,
    assert_rows_equal,
    at,
    make_feed_df,
    hour,
    make_readings_df,
    collect_rows,
)


def series(spark, points, sensor_id: int = 1):
    return make_readings_df(
        spark, [(sensor_id, t, float(v)) for t, v in points] + INVALID_ROWS
    )


def make_hours_with_slopes(spark, slopes: dict[int, float]):
    """Build two readings per hour, 30 minutes apart, starting at 1,000 with the given slope."""
    return series(
        spark,
        [(h * 3600 + x, 1000 + s * x) for h, s in slopes.items() for x in (0, 1800)],
    )


def test_additive_sums_use_whole_seconds_from_window_start(spark):
    assert_rows_equal(
        additive_sums(series(spark, [(2.9, 3), (10, 0), (10, 5), (3600, 4)])),
        [
            (1, T0, hour(1), 3, 22.0, 8.0, 56.0, 204.0, 34.0),
            (1, hour(1), hour(2), 1, 0.0, 4.0, 0.0, 0.0, 16.0),
        ],
    )


@pytest.mark.parametrize("frame", [1, 7, 60])
def test_rolling_regression_matches_polyfit_per_frame(spark, frame):
    rng = random.Random(1)
    seconds = [0, 60, 60, *(rng.randrange(-2000, 2000) for _ in range(300))]
    points = np.array([(second, rng.uniform(0, 99)) for second in seconds])
    expected = []
    for frame_end in set(seconds):
        x, y = points[
            (points[:, 0] > frame_end - frame) & (points[:, 0] <= frame_end)
        ].T
        slope, fitted = (
            np.polyfit(x - frame_end, y, 1) if np.ptp(x) else (0.0, y.mean())
        )
        expected.append((1, at(frame_end), len(y), y.mean(), slope, fitted))
    assert_rows_equal(
        regression.rolling_regression(series(spark, points.tolist()), frame), expected
    )


def test_rolling_regression_is_exact_with_duplicates_and_skips_invalid_rows(spark):
    seconds = range(-9, 9)
    duplicate_rows = [
        (1, second + fraction, 0.1) for second in seconds for fraction in (0, 0, 0.5)
    ]
    conflicting_rows = [(2, 3, 1.0), (2, 3, 3.0), (2, 4, 4.0), (2, 4, 4.0)]
    readings_df = make_readings_df(
        spark, duplicate_rows + conflicting_rows + INVALID_ROWS
    )
    expected = [(1, at(second), 3 * (second + 10), 0.1, 0.0, 0.1) for second in seconds]
    expected += [(2, at(3), 2, 2.0, 0.0, 2.0), (2, at(4), 4, 3.0, 2.0, 4.0)]
    assert sorted(collect_rows(regression.rolling_regression(readings_df))) == expected
    for invalid_rows in ([], INVALID_ROWS):
        assert (
            collect_rows(
                regression.rolling_regression(make_readings_df(spark, invalid_rows))
            )
            == []
        )


def test_trend_is_uncertain_when_confidence_interval_crosses_threshold(spark):
    hourly_flows = [(0, 10, 20), (0, 40, 20), (5, 5.3, 5), (9, 1)]
    points = [
        (h * 3600 + 100 * i, v)
        for h, flows in enumerate(hourly_flows)
        for i, v in enumerate(flows)
    ]
    assert_rows_equal(
        trends.slope_significance(series(spark, points)),
        [
            (1, hour(0), 3, 0.1, 0.0, "growing"),
            (1, hour(1), 3, 0.1, math.sqrt(600 / 20_000), "uncertain"),
            (1, hour(2), 3, 0.0, math.sqrt(0.06 / 20_000), "stable"),
        ],
    )


def test_missing_hour_breaks_trend_runs_and_transitions(spark):
    hourly_df = window_metrics(
        make_hours_with_slopes(spark, {0: 0.1, 1: 0.2, 3: 0.1, 24: 0.1, 25: -0.1})
    )
    assert_rows_equal(
        trends.trend_runs(hourly_df),
        [
            (1, hour(0), hour(2), "growing", 2, 1090.0, 1180.0),
            (1, hour(3), hour(4), "growing", 1, 1090.0, 1090.0),
            (1, hour(24), hour(25), "growing", 1, 1090.0, 1090.0),
            (1, hour(25), hour(26), "falling", 1, 910.0, 910.0),
        ],
    )
    expected = [(0, "growing", "growing", 1, 0.5), (0, "growing", "falling", 1, 0.5)]
    assert_rows_equal(trends.trend_transitions(hourly_df), expected)


def test_steepest_windows_require_readings_spanning_30_minutes(spark):
    readings_df = make_hours_with_slopes(
        spark, {0: 0.2, 1: 0.3, 2: 0.2, 3: -0.1, 4: 0.01}
    )
    steepest_df = trends.find_steepest_windows(
        readings_df.union(series(spark, [(0, 0), (1799, 9000)], 2)), 2
    )
    expected_ranking = [
        ("growing", 1, 1, 0.3),
        ("growing", 2, 0, 0.2),
        ("falling", 1, 3, -0.1),
    ]
    assert_rows_equal(
        steepest_df,
        [
            (date(2024, 1, 1), label, rank, 1, hour(h), 2, s)
            for label, rank, h, s in expected_ranking
        ],
    )


def test_local_fits_explain_variance_missed_by_global_fit(spark):
    points = [(0, 0), (3000, 6), (4000, 6), (7000, 0)]
    assert_rows_equal(
        trends.local_versus_global_fit(series(spark, points)), [(1, 4, 0.0, 0.0, 1.0)]
    )


def test_forecast_extrapolates_to_next_hour_midpoint_and_clamps_at_zero(spark):
    hourly_df = window_metrics(
        make_hours_with_slopes(spark, {0: 0.1, 1: -0.5, 2: 0, 4: 0})
    )
    linear_error_sum = (1540 - 550) + (1000 - 0)
    naive_error_sum = (1090 - 550) + (1000 - 550)
    assert_rows_equal(
        trends.forecast_backtest(hourly_df),
        [(1, 2, linear_error_sum / 2, naive_error_sum / 2)],
    )


def test_outage_changes_trend_from_stable_to_falling(spark):
    assert_rows_equal(
        trends.outage_effect(
            series(spark, [(0, 30), (100, 30), (200, 0), (3600, 0), (7200, 5)])
        ),
        [
            (1, hour(0), 3, 1, 20.0, -0.15, "falling", 30.0, 0.0, "stable"),
            (1, hour(1), 1, 1, 0.0, 0.0, "stable", None, None, None),
        ],
    )


def test_residual_outliers_include_only_the_spike(spark):
    outliers_df = regression.find_residual_outliers(
        series(spark, [(x, 10 + 110 * (x == 5)) for x in range(11)])
    )
    assert_rows_equal(outliers_df, [(1, at(5), 120.0, 20.0, 100.0, math.sqrt(1000))])


def test_loess_curve_matches_weighted_polyfit_at_each_grid_point(spark):
    x = np.arange(0, 7201, 240)
    y, expected = 50 + 40 * np.sin(x / 900), []
    for grid_point in range(0, 7201, 900):
        weights = np.clip(1 - np.abs((x - grid_point) / 3600) ** 3, 0, None) ** 3
        slope, flow = np.polyfit(x - grid_point, y, 1, w=np.sqrt(weights))
        expected.append((1, at(grid_point), np.count_nonzero(weights), flow, slope))
    assert_rows_equal(
        regression.loess_curve(series(spark, zip(x.tolist(), y))), expected
    )


def test_threshold_sweep_classifies_slope_at_threshold_as_stable(spark):
    hourly_df = window_metrics(make_hours_with_slopes(spark, {0: 0.05, 1: -0.1, 2: 0}))
    expected = [(1, "0.01", 1, 1, 1), (1, "0.05", 0, 1, 2)]
    assert_rows_equal(tuning.threshold_sweep(hourly_df, ["0.01", "0.05"]), expected)


def test_window_size_sweep_selects_size_aligned_with_trend_reversal(spark):
    points = list(enumerate([0, 1, 2, 3, 3, 2, 1, 0]))
    assert_rows_equal(
        tuning.window_size_sweep(series(spark, points), [2, 4, 8]),
        [
            (1, 2, 4, 0.0, None, False),
            (1, 4, 2, 0.0, 0.0, True),
            (1, 8, 1, math.sqrt(10 / 8), math.sqrt(10 * 8) / 6, False),
        ],
    )


def test_reading_arriving_exactly_at_grace_period_end_is_late(spark):
    arrivals = [(1, 0, 5.0, 1), (1, 100, 50.0, 3660), (2, 0, 5.0, 3659)]
    assert_rows_equal(
        tuning.grace_period_sweep(make_feed_df(spark, arrivals), [0, 60, 61]),
        [
            (0, 2, 2 / 3, 2, 2, 1, 1),
            (60, 1, 1 / 3, 2, 1, 0, 1),
            (61, 0, 0.0, 2, 0, 0, 0),
        ],
    )
