"""Tests for smoothing, segmentation and model fitting against reference implementations."""

from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest

from roadflow.operators.robust import robust_regression
from roadflow.operators.segmentation import fit_linear_segments
from roadflow.operators.series import hourly_flow
from roadflow.operators.smoothing import smooth_level_and_trend
from roadflow.plans import seasonality
from tests.helpers import INVALID_ROWS, T0, assert_rows_equal, hour, make_readings_df


def make_reading_rows(flows_by_sensor):
    """Build duplicated readings for the given hourly flows, plus outage and invalid rows."""
    return INVALID_ROWS + [
        row
        for sensor, flows in flows_by_sensor.items()
        for h, flow in flows.items()
        for row in [(sensor, h * 3600 + 9, float(flow))] * 2
        + [(sensor, h * 3600 + 3601, 0.0)]
    ]


def make_hourly_flow_df(spark, flows_by_sensor):
    return hourly_flow(make_readings_df(spark, make_reading_rows(flows_by_sensor)))


def split_contiguous_series(flows):
    indexed_hours = enumerate(sorted(flows))
    return [
        [h for _, h in run]
        for _, run in groupby(indexed_hours, key=lambda item: item[1] - item[0])
    ]


def compute_expected_smoothing(flows_by_sensor, level_weight, trend_weight):
    expected = []
    for sensor, flows in flows_by_sensor.items():
        for first, *rest in split_contiguous_series(flows):
            level, trend = flows[first], 0.0
            expected.append((sensor, hour(first), level, None, level, trend))
            for h in rest:
                forecast = level + trend
                smoothed = level_weight * flows[h] + (1 - level_weight) * forecast
                trend = trend_weight * (smoothed - level) + (1 - trend_weight) * trend
                level = smoothed
                expected.append((sensor, hour(h), flows[h], forecast, level, trend))
    return expected


def test_smoothing_matches_reference_across_multiple_blocks(spark, archive_of):
    noise = np.random.default_rng(1).uniform(1, 900, 20_000)
    flows_by_sensor = {
        1: {h: flow for h, flow in enumerate(noise) if h not in (3, 5, 6)},
        2: {7: 4.0},
    }
    default_weights_df = seasonality.smoothed_level_and_trend(
        spark, archive_of(make_reading_rows(flows_by_sensor))
    )
    assert_rows_equal(
        default_weights_df, compute_expected_smoothing(flows_by_sensor, 0.5, 0.3)
    )
    high_weights_df = smooth_level_and_trend(
        make_hourly_flow_df(spark, flows_by_sensor), 0.9, 1.0
    )
    assert_rows_equal(
        high_weights_df, compute_expected_smoothing(flows_by_sensor, 0.9, 1.0)
    )


def test_in_task_and_distributed_linear_segments_match_reference(spark, archive_of):
    random_walk = 2000 + np.random.default_rng(2).normal(0, 30, 300).cumsum()
    flows_by_sensor = {
        1: {h: flow for h, flow in enumerate(random_walk) if h not in (50, 52, 200)},
        2: dict(enumerate([100, 136, 100])),
        3: dict(enumerate([100, 200, 200, 100])),
        4: {h: 100 + h + h % 3 for h in range(90)},
    }

    def split_segment(flows, first, last):
        interpolated = np.linspace(flows[first], flows[last], last - first + 1)
        errors = {
            h: abs(flows[h] - interpolated[h - first]) for h in range(first + 1, last)
        }
        max_error = max(errors.values(), default=0.0)
        if max_error <= 36 + 1e-9:
            return [
                (
                    hour(first),
                    hour(last),
                    float(flows[first]),
                    float(flows[last]),
                    max_error,
                )
            ]
        split_hour = min(h for h, error in errors.items() if error >= max_error - 1e-9)
        return split_segment(flows, first, split_hour) + split_segment(
            flows, split_hour, last
        )

    expected = [
        (sensor, *segment)
        for sensor, flows in flows_by_sensor.items()
        for series in split_contiguous_series(flows)
        if len(series) > 1
        for segment in split_segment(flows, series[0], series[-1])
    ]
    data_dir = archive_of(make_reading_rows(flows_by_sensor))
    assert_rows_equal(seasonality.piecewise_trend_segments(spark, data_dir), expected)
    assert_rows_equal(
        fit_linear_segments(
            make_hourly_flow_df(spark, flows_by_sensor), max_collected=60
        ),
        expected,
    )


def test_level_shift_detection_matches_reference(spark, archive_of):
    daily_flows = np.repeat([100, 160, 160, 90], 15) * np.random.default_rng(
        3
    ).lognormal(0, 0.08, 60)
    flows_by_sensor = {
        1: {h: daily_flows[h // 24] for h in range(60 * 24) if h != 30},
        2: dict.fromkeys(range(48), 5),
        3: {0: 5},
    }
    complete_weekdays = [day for day in range(60) if day % 7 < 5 and day != 1]

    def compute_cost(segment):
        return np.var(np.log(daily_flows[segment])) * len(segment)

    def split_segment(segment):
        gains = {
            k: compute_cost(segment)
            - compute_cost(segment[:k])
            - compute_cost(segment[k:])
            for k in range(3, len(segment) - 2)
        }
        if max(gains.values(), default=0) <= 0.05:
            return [segment]
        split_index = max(gains, key=gains.get)
        return split_segment(segment[:split_index]) + split_segment(
            segment[split_index:]
        )

    def day_to_date(day):
        return T0.date() + timedelta(days=day)

    expected = [
        (
            1,
            day_to_date(segment[0]),
            day_to_date(segment[-1]),
            len(segment),
            np.exp(np.log(daily_flows[segment]).mean()),
        )
        for segment in split_segment(complete_weekdays)
    ]
    assert len(expected) >= 3
    expected.append((2, day_to_date(0), day_to_date(1), 2, 5.0))
    assert_rows_equal(
        seasonality.level_shift_detection(
            spark, archive_of(make_reading_rows(flows_by_sensor))
        ),
        expected,
    )


def test_harmonic_model_matches_least_squares_fit(spark, archive_of):
    rng = np.random.default_rng(4)
    hours = np.union1d(np.arange(24), rng.choice(400, 150))
    flows = 500 + 200 * np.sin(hours * np.pi / 12) + rng.normal(0, 40, len(hours))
    flows_by_sensor = {
        1: dict(zip(hours.tolist(), flows)),
        2: dict.fromkeys(range(30), 7),
        3: dict.fromkeys(range(23), 7),
    }
    harmonics = [
        basis_fn(k * hours * np.pi / 12)
        for k in (1, 2, 3)
        for basis_fn in (np.cos, np.sin)
    ]
    coefficients, (rss,), *_ = np.linalg.lstsq(
        np.column_stack([np.ones(len(hours)), *harmonics]), flows
    )
    expected = [
        (1, len(hours), *coefficients, np.sqrt(rss / len(hours))),
        (2, 30, 7.0, *[0.0] * 7),
    ]
    assert_rows_equal(
        seasonality.daily_harmonic_model(
            spark, archive_of(make_reading_rows(flows_by_sensor))
        ),
        expected,
    )


@pytest.mark.parametrize(
    "max_collected", [50_000, 3], ids=["within tasks", "distributed"]
)
def test_robust_regression_matches_reference(spark, max_collected):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 3600, 60)
    y = 300 + 0.02 * x + rng.normal(0, 3, 60)
    y[:4], y[4:8] = 9999, 0
    x, y = np.append(x, x[:10]), np.append(y, y[:10])
    ols_fit = robust_fit = np.polyfit(x, y, 1)
    huber_threshold = max(2 * np.median(abs(y - np.polyval(ols_fit, x))), 1)
    for _ in range(10):
        robust_fit = np.polyfit(
            x,
            y,
            1,
            w=np.sqrt(
                np.minimum(1, huber_threshold / abs(y - np.polyval(robust_fit, x)))
            ),
        )

    rows = [(1, int(second), float(value)) for second, value in zip(x, y)]
    rows += [(2, second, 10.0 + second) for second in range(5)]
    rows += [(3, 9, value) for value in (1.0, 1.0, 1.0, 97.0)] + [(4, 0, 8.0)]
    assert_rows_equal(
        robust_regression(
            make_readings_df(spark, rows + INVALID_ROWS), max_collected=max_collected
        ),
        [
            (1, T0, 70, ols_fit[0], *robust_fit),
            (2, T0, 5, 1.0, 1.0, 10.0),
            (3, T0, 4, 0.0, 0.0, 25.0),
            (4, T0, 1, 0.0, 0.0, 8.0),
        ],
    )
