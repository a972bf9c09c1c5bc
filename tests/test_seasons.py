"""Tests for daily and weekly seasonality against reference code and hand-computed results."""

from datetime import date

import numpy as np

from roadflow.operators import seasonality
from roadflow.operators.decomposition import decompose_weekly
from roadflow.operators.series import hourly_flow
from roadflow.operators.smoothing import fill_short_gaps
from tests.helpers import INVALID_ROWS, assert_rows_equal, hour, make_readings_df


def make_hourly_flow_df(spark, flow_by_hour: dict[int, float], sensor: int = 1):
    rows = [
        (sensor, offset * 3600, float(flow)) for offset, flow in flow_by_hour.items()
    ]
    return hourly_flow(make_readings_df(spark, rows + INVALID_ROWS))


def test_decomposition_matches_reference_across_multiple_blocks(spark):
    rng = np.random.default_rng(1)
    offsets = np.sort(rng.choice(6000, 2500, replace=False))
    log_flow = (
        rng.normal(5, 0.3, len(offsets)) + np.sin(offsets * np.pi / 12) + offsets / 6000
    )
    in_trend_window = np.abs(offsets[:, None] - offsets) <= 84
    same_hour_of_week = (offsets[:, None] - offsets) % 168 == 0
    seasonal = np.zeros(len(offsets))
    for _ in range(5):
        trend = in_trend_window @ (log_flow - seasonal) / in_trend_window.sum(axis=1)
        seasonal = (
            same_hour_of_week @ (log_flow - trend) / same_hour_of_week.sum(axis=1)
        )
    components = np.exp(
        [log_flow, trend, seasonal, log_flow - seasonal, log_flow - seasonal - trend]
    ).T

    varying_df = make_hourly_flow_df(
        spark, dict(zip(offsets.tolist(), np.exp(log_flow)))
    )
    assert_rows_equal(
        decompose_weekly(
            varying_df.union(make_hourly_flow_df(spark, {0: 7, 500: 7}, sensor=2))
        ),
        [
            (1, hour(offset), *values)
            for offset, values in zip(offsets.tolist(), components)
        ]
        + [(2, hour(offset), 7.0, 7.0, 1.0, 7.0, 1.0) for offset in (0, 500)],
    )


def test_weekly_profile_weights_weeks_equally_and_excludes_outages(spark):
    profile_df = seasonality.weekly_profile(
        make_hourly_flow_df(spark, {30: 10, 198: 20, 366: 60, 534: 0})
    )
    assert_rows_equal(profile_df, [(1, 2, 6, 3, 30.0, 13.0, 20.0, 48.0)])


def test_flags_anomaly_over_five_deviations_from_five_sample_baseline(spark):
    flow_by_hour = {
        24 * day: flow for day, flow in enumerate([100, 102, 98, 111, 90, 500])
    }
    assert_rows_equal(
        seasonality.find_anomalous_hours(make_hourly_flow_df(spark, flow_by_hour)),
        [(1, hour(72), 111.0, 100.0, 2.0, "high")],
    )


def test_autocorrelation_lags_by_time_not_row_offset(spark):
    alternating_flows = {
        offset: 10 + offset % 2 for offset in range(40) if offset != 20
    }
    actual_df = seasonality.autocorrelation(
        make_hourly_flow_df(spark, alternating_flows), lags=[1, 2, 30]
    )
    assert_rows_equal(actual_df, [(1, 1, 37, -1.0), (1, 2, 36, 1.0)])


def test_week_over_week_compares_only_hours_present_in_both_weeks(spark):
    changes_df = seasonality.week_over_week(
        make_hourly_flow_df(spark, {0: 10, 1: 30, 2: 900, 168: 20, 169: 40, 171: 5})
    )
    assert_rows_equal(changes_df, [(1, date(2024, 1, 8), 2, 30.0, 20.0, 1.5)])


def test_finds_earliest_peak_hour_per_half_day(spark):
    assert_rows_equal(
        seasonality.find_peak_hours(
            make_hourly_flow_df(spark, {7: 30, 8: 30, 11: 10, 12: 10})
        ).drop("utc_date"),
        [(1, "am", 3, hour(7), 30.0, 1.5), (1, "pm", 1, hour(12), 10.0, 0.5)],
    )


def test_new_high_volume_sensor_does_not_bias_network_index(spark):
    existing_sensor_df = make_hourly_flow_df(
        spark, {offset: 100 * 4 ** (offset // 24) for offset in range(48)}
    )
    new_sensor_df = make_hourly_flow_df(
        spark, dict.fromkeys(range(24, 48), 9000), sensor=2
    )
    first_day, second_day = sorted(
        seasonality.network_index(
            existing_sensor_df.union(new_sensor_df), iterations=14
        ).collect()
    )
    assert_rows_equal(
        [
            (
                first_day.sensors,
                second_day.sensors,
                second_day.traffic_index / first_day.traffic_index,
            )
        ],
        [(1, 2, 4.0)],
    )


def test_interpolates_six_hour_gap_but_not_seven_hour_gap(spark):
    interpolated = [(1, hour(offset), 10.0 + offset, 0, True) for offset in range(1, 7)]
    observed = {0: 10.0, 7: 17.0, 15: 1.0}
    expected = interpolated + [
        (1, hour(offset), flow, 1, False) for offset, flow in observed.items()
    ]
    assert_rows_equal(fill_short_gaps(make_hourly_flow_df(spark, observed)), expected)
