"""Tests for sensor health and audit log reports against hand-computed results."""

from datetime import date

import pytest

from roadflow.operators import audit, health
from roadflow.operators.eras import find_archive_end, with_era
from roadflow.operators.series import hourly_flow
from roadflow.schemas import AUDIT_LOG
from roadflow.sources.table import create_literal_df
from tests.helpers import (
    INVALID_ROWS,
    T0,
    assert_rows_equal,
    at,
    make_feed_df,
    hour,
    make_readings_df,
)

SECONDS_PER_DAY = 86400
CLOCK_RESET_OFFSET = -int(T0.timestamp())
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def test_gap_spanning_month_boundary_counts_in_both_months(spark):
    rows = [
        (1, 31 * SECONDS_PER_DAY - 5 * 3600, 9.0),
        (1, 31 * SECONDS_PER_DAY + 3 * 3600 + 59, 0.0),
    ]
    expected = [(1, JANUARY, 1, 0, 4, 1 / 5), (1, FEBRUARY, 0, 1, 3, 0.0)]
    assert_rows_equal(
        health.monthly_availability(make_readings_df(spark, rows + INVALID_ROWS)),
        expected,
    )


def test_availability_includes_empty_months_and_ignores_clock_resets(spark):
    rows = [
        (1, 0, 9.0),
        (1, 60, 0.0),
        (1, 70 * SECONDS_PER_DAY, 9.0),
        (1, CLOCK_RESET_OFFSET, 9.0),
        (2, CLOCK_RESET_OFFSET + 60, 9.0),
    ]
    assert_rows_equal(
        health.monthly_availability(make_readings_df(spark, rows)),
        [
            (1, JANUARY, 1, 0, 743, 1 / 744),
            (1, FEBRUARY, 0, 0, 696, 0.0),
            (1, MARCH, 1, 0, 240, 1 / 241),
        ],
    )


def test_era_ends_only_after_year_long_gap_across_all_sensors(spark):
    sensor_days = [(1, 0), (2, 300), (1, 600), (1, 1100)]
    hourly_df = hourly_flow(
        make_readings_df(
            spark, [(sensor, day * SECONDS_PER_DAY, 1.0) for sensor, day in sensor_days]
        )
    )
    eras_df = with_era(hourly_df).select("window_start", "era")
    assert_rows_equal(
        eras_df, [(at(day * SECONDS_PER_DAY), int(day > 600)) for _, day in sensor_days]
    )


def test_single_sensor_archive_end_ignores_outlier_timestamp(spark):
    hourly_df = hourly_flow(
        make_readings_df(spark, [(1, h * 3600, 1.0) for h in (0, 1, 2, 50)])
    )
    assert (find_archive_end(hourly_df), find_archive_end(hourly_df.limit(0))) == (
        hour(3),
        None,
    )


@pytest.mark.parametrize(("lone_hours", "end"), [(14, 200), (100, 300)])
def test_archive_end_distinguishes_clock_skew_from_reduced_sensor_count(
    spark, lone_hours, end
):
    rows = [(sensor, h * 3600, 1.0) for sensor in range(9) for h in range(200)]
    rows += [(0, (200 + h) * 3600, 1.0) for h in range(lone_hours)]
    assert find_archive_end(hourly_flow(make_readings_df(spark, rows))) == hour(end)


def test_inventory_counts_all_rows_but_uses_valid_rows_for_time_range(spark):
    rows = [
        (1, 10, 0.5),
        (1, 10, 2.0),
        (1, 10.5, 2.0),
        (1, 200, 1.0),
        (2, 0, -1.0),
        *INVALID_ROWS,
    ]
    assert_rows_equal(
        health.sensor_inventory(make_readings_df(spark, rows)),
        [(1, 9, 4, 1, 3, at(10), at(200)), (2, 1, 0, 0, 0, None, None)],
    )


def test_outage_ends_only_at_timestamp_with_live_reading(spark):
    points = [
        (0, 5),
        (1, 0),
        (3 * SECONDS_PER_DAY, 0.99),
        (3 * SECONDS_PER_DAY + 1, 0),
        (3 * SECONDS_PER_DAY + 1, 1),
        (4 * SECONDS_PER_DAY, 0),
    ]
    assert_rows_equal(
        health.outage_episodes(
            make_readings_df(spark, [(1, t, float(v)) for t, v in points])
        ),
        [
            (1, at(1), at(3 * SECONDS_PER_DAY), 2, at(3 * SECONDS_PER_DAY + 1)),
            (1, at(4 * SECONDS_PER_DAY), at(4 * SECONDS_PER_DAY), 1, None),
        ],
    )


def test_detects_live_value_stuck_for_five_timestamps_across_midnight(spark):
    values = [7, 7, 7, 7, 8, 8, 8, 8, 8, 0, 0, 0, 0, 0]
    rows = [
        (1, SECONDS_PER_DAY - 6 + offset, float(value))
        for offset, value in enumerate(values)
    ]
    stuck_runs_df = health.find_stuck_runs(
        make_readings_df(spark, [*rows, rows[0], (1, SECONDS_PER_DAY, 3.0)])
    )
    assert_rows_equal(
        stuck_runs_df, [(1, at(SECONDS_PER_DAY - 2), at(SECONDS_PER_DAY + 2), 5, 8.0)]
    )


def test_reports_only_gaps_longer_than_thirty_minutes(spark):
    rows = [(1, second, 0.0) for second in (0, 1800, 3601, 4 * 3600)]
    assert_rows_equal(
        health.reporting_gaps(make_readings_df(spark, [*rows, (1, 9000, -1.0)])),
        [(1, at(1800), at(3601), 1801, 0), (1, at(3601), hour(4), 10799, 2)],
    )


def test_lateness_profile_counts_late_and_out_of_order_rows(spark):
    arrivals = [
        (1, 10, 1.0, 5),
        (1, 20, None, 80),
        (1, 15, 1.0, 80),
        (1, 0, 1.0, 3601),
        (1, None, 1.0, 9),
    ]
    assert_rows_equal(
        health.lateness_profile(make_feed_df(spark, arrivals)),
        [(1, 4, 1, 2, 1, 1, 60.0, 3601.0)],
    )


def test_audit_reports_deduplicate_entries_and_include_all_failures(spark):
    entries = [
        ("failed", "total_rows=5, negative_values=2", 0),
        ("failed", "total_rows=5, negative_values=2", 0),
        ("success", "total_rows=6, negative_values=0", 60),
        ("failed", "total_rows=7, negative_values=4", 60),
        ("success", "total_rows=8, negative_values=0", SECONDS_PER_DAY),
        ("failed", "the table is empty", SECONDS_PER_DAY + 1),
    ]
    audit_log_df = create_literal_df(
        spark,
        [("c", status, details, at(t)) for status, details, t in entries],
        AUDIT_LOG.ddl,
    )
    assert_rows_equal(
        audit.daily_summary(audit_log_df),
        [
            (JANUARY, "c", 3, 2, "failed", 7),
            (date(2024, 1, 2), "c", 2, 1, "failed", None),
        ],
    )
    assert_rows_equal(
        audit.failure_episodes(audit_log_df),
        [
            ("c", T0, T0, at(60), 1, 2),
            ("c", at(60), at(60), at(SECONDS_PER_DAY), 1, 4),
            ("c", at(SECONDS_PER_DAY + 1), at(SECONDS_PER_DAY + 1), None, 1, None),
        ],
    )
