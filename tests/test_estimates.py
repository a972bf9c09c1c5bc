"""Tests for sketches and sampling against exact results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from roadflow.operators.archive import sample_sensor_days
from roadflow.plans import archive
from tests.helpers import (
    INVALID_ROWS,
    assert_rows_equal,
    make_readings_df,
    collect_rows,
)

SECONDS_PER_DAY = 86400


def test_quantiles_from_daily_sketches_are_within_two_percent_rank_error(
    spark, archive_of
):
    values = (
        np.random.default_rng(1).lognormal(5, 1, 60_000).round(1)
        + np.arange(60_000) / 100
    )
    rows = [(1, i * 60, value) for i, value in enumerate(values.tolist())]
    rows += [(2, 0, value) for value in (0.0, 0.0, 3.0, 4.0)]
    quantiles_df = archive.approx_flow_quantiles(spark, archive_of(rows + INVALID_ROWS))
    actual = {row[:2]: row[2:] for row in collect_rows(quantiles_df)}

    assert actual.pop((2, "2024-01")) == actual.pop((2, "all")) == (4, 0.0, 4.0, 4.0)
    values_by_period = {
        "2024-01": values[: 31 * 1440],
        "2024-02": values[31 * 1440 :],
        "all": values,
    }
    assert {period for _, period in actual} == set(values_by_period)
    for period, period_values in values_by_period.items():
        count, *estimates = actual[1, period]
        assert count == len(period_values)
        for quantile, estimate in zip((0.5, 0.85, 0.95), estimates):
            low, high = np.quantile(
                period_values, [quantile - 0.02, quantile + 0.02], method="inverted_cdf"
            )
            assert low <= estimate <= high


def test_coverage_is_within_five_percent_and_ignores_duplicates(spark, archive_of):
    rows = [
        (i % 7, (i % 3 + 30) * SECONDS_PER_DAY + i // 3, 2.0) for i in range(150_000)
    ]
    rows += [
        (0, 30 * SECONDS_PER_DAY + 0.5, 3.0),
        (50, 30 * SECONDS_PER_DAY, 0.5),
        *INVALID_ROWS,
    ]
    exact_counts = dict.fromkeys(
        ["2024-01-31", "2024-02-01", "2024-02-02", "2024-01"], 50_000
    )
    exact_counts |= {"2024-02": 100_000, "all": 150_000}
    actual = collect_rows(archive.approx_network_coverage(spark, archive_of(rows)))
    assert {row[0] for row in actual} == set(exact_counts)
    for period, count, sensor_count, sensor_seconds in actual:
        assert (count, sensor_count) == (
            exact_counts[period] + (not period.startswith("2024-02")),
            7,
        )
        assert sensor_seconds == pytest.approx(exact_counts[period], rel=0.05)
    coverage_with_duplicates = archive.approx_network_coverage(
        spark, archive_of(rows[::-1] * 2)
    ).drop("readings")
    assert_rows_equal(
        coverage_with_duplicates,
        [(period, *estimates) for period, _, *estimates in actual],
    )


def test_sampling_is_deterministic_and_without_replacement(spark, archive_of):
    rows = [(1, second, float(second)) for second in range(100)] + [(2, 0, 4.0)] * 500
    rows += [(1, SECONDS_PER_DAY, 0.0)] * 2 + [(1, SECONDS_PER_DAY + 1, 5.0)]
    readings = make_readings_df(spark, rows + INVALID_ROWS)
    sample_df = archive.sensor_day_sample(spark, archive_of(rows + INVALID_ROWS))

    daily_totals = sample_df.groupBy("sensor_id", "utc_date").agg(
        F.count("*"), F.sum("weight")
    )
    assert_rows_equal(
        daily_totals.drop("utc_date"), [(1, 20, 100.0), (1, 3, 3.0), (2, 20, 500.0)]
    )
    sampled_counts = Counter(collect_rows(sample_df.select(readings.columns)))
    assert sampled_counts <= Counter(collect_rows(make_readings_df(spark, rows)))
    assert_rows_equal(sample_sensor_days(readings.repartition(5)), sample_df)
    assert (
        Counter(
            collect_rows(sample_sensor_days(readings, seed=1).select(readings.columns))
        )
        != sampled_counts
    )


def test_sampling_is_uniform_over_rows_including_duplicates(spark):
    daily_points = [(0, 1.0)] * 30 + [(second, 0.0) for second in range(1, 71)]
    readings = make_readings_df(
        spark, [(sensor, *point) for sensor in range(500) for point in daily_points]
    )
    ((duplicate_fraction,),) = collect_rows(
        sample_sensor_days(readings).select(avg("value"))
    )
    assert duplicate_fraction == pytest.approx(0.3, abs=0.015)
