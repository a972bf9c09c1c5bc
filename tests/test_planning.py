"""Tests for road planning volumes and incident impact against hand-computed values."""

from datetime import date

from roadflow.operators import planning
from roadflow.operators.archive import compute_daily_volume
from roadflow.operators.impact import incident_impact
from roadflow.operators.series import hourly_flow
from roadflow.sources.table import create_literal_df
from tests.helpers import INVALID_ROWS, assert_rows_equal, at, hour, make_readings_df

SECONDS_PER_DAY = 86400
JANUARY = date(2024, 1, 1)


def test_average_daily_traffic_keeps_months_with_missing_hours(spark):
    """January 2024 has 23 weekdays, including five Mondays, and eight weekend days."""
    flows = [200.0] * 24 + [100.0] * 96 + [50.0] * 48
    missing_hours = {1: [], 2: [8], 3: [5 * 24 + 8, 6 * 24 + 8], 4: range(1, 168)}
    rows = [
        (s, h * 3600, f)
        for s in missing_hours
        for h, f in enumerate(flows)
        if h not in missing_hours[s]
    ]
    weekday_avg = 24 * (5 * 200 + 18 * 100) / 23
    imputed_weekday_avg = weekday_avg - 5 * 100 / 23
    assert_rows_equal(
        planning.average_daily_traffic(hourly_flow(make_readings_df(spark, rows))),
        [
            (
                1,
                JANUARY,
                168,
                1.0,
                weekday_avg,
                1200.0,
                (23 * weekday_avg + 8 * 1200) / 31,
            ),
            (
                2,
                JANUARY,
                167,
                167 / 168,
                imputed_weekday_avg,
                1200.0,
                (23 * imputed_weekday_avg + 8 * 1200) / 31,
            ),
            (3, JANUARY, 166, 166 / 168, weekday_avg, None, None),
            (4, JANUARY, 1, 1 / 168, None, None, None),
        ],
    )


def test_design_hour_is_unreliable_when_annual_coverage_is_low(spark):
    """Flow starts at 1 and rises by 1 per hour, so the 30th busiest of ``n`` hours has flow ``n - 29``."""
    rows = [
        (num_hours, h * 3600, h + 1.0)
        for num_hours in (29, 30, 8000)
        for h in range(num_hours)
    ]
    assert_rows_equal(
        planning.design_hours(hourly_flow(make_readings_df(spark, rows))),
        [
            (29, 2024, 29, 29 / 8784, False, None, None, None),
            (30, 2024, 30, 30 / 8784, False, hour(0), 1.0, 1 / 15.5 / 24),
            (
                8000,
                2024,
                8000,
                8000 / 8784,
                True,
                hour(7970),
                7971.0,
                7971 / 4000.5 / 24,
            ),
        ],
    )


def test_peak_hour_is_busiest_four_consecutive_quarter_hours(spark):
    quarter_hour_flows = [100, 100, 200, 400, 200, 200, 0, 900, 900, 900]
    rows = [
        (1, quarter * 900, float(flow))
        for quarter, flow in enumerate(quarter_hour_flows)
    ]
    assert_rows_equal(
        planning.peak_hour_factors(make_readings_df(spark, rows)),
        [(1, JANUARY, at(1800), 250.0, 0.625)],
    )


def test_daily_volume_forward_fills_rate_across_midnight(spark):
    points = [
        (SECONDS_PER_DAY - 600, 30),
        (SECONDS_PER_DAY - 600, 90),
        (SECONDS_PER_DAY + 1200, 0),
        (SECONDS_PER_DAY + 1300, 7200),
        (SECONDS_PER_DAY + 3101, 3600),
    ]
    rows = [(1, second, float(value)) for second, value in points]
    assert_rows_equal(
        compute_daily_volume(make_readings_df(spark, rows + INVALID_ROWS)),
        [
            (1, JANUARY, 600, 0, 10.0),
            (1, date(2024, 1, 2), 1200 + 100 + 1 + 1, 100, 20.0 + 2 + 1),
        ],
    )


def test_incident_impact_compares_each_segment_to_incident_free_baseline(spark):
    baseline_rows = [
        (1, day * SECONDS_PER_DAY + h * 3600, flow)
        for day, flow in [(1, 100.0), (2, 140.0)]
        for h in (8, 9)
    ]
    weekend_rows = [(1, 5 * SECONDS_PER_DAY + 8 * 3600, 9.0)]
    jam_points = [(8, 500), (8.5, 20), (8.75, 40), (9, 60), (9.25, 500)]
    readings = make_readings_df(
        spark,
        baseline_rows + weekend_rows + [(1, h * 3600, float(v)) for h, v in jam_points],
    )
    incident_rows = [
        (1, 1, hour(8.5), hour(9.25), "major"),
        (2, 1, hour(8.75), hour(32), None),
        (3, 1, hour(5 * 24), hour(5 * 24 + 9), "minor"),
        (4, 7, hour(8), hour(9), "minor"),
        (5, None, hour(8), hour(9), None),
        (6, 1, hour(32), hour(32), None),
        (7, 1, hour(32), None, None),
    ]
    schema = """incident_id bigint, sensor_id bigint, started_at timestamp, ended_at timestamp,
                 severity string"""
    assert_rows_equal(
        incident_impact(create_literal_df(spark, incident_rows, schema), readings),
        [
            (1, 1, "major", 0.75, 90.0, 30.0, 60.0),
            (2, 1, None, 1.25, 150.0, 290.0, -140.0),
            (3, 1, "minor", 0.0, None, None, None),
            (4, 7, "minor", 0.0, None, None, None),
        ],
    )
