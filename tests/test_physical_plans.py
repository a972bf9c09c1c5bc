"""Tests for physical plan properties that determine performance at scale."""

import re
from datetime import date

import pytest
from roadflow.operators.overlay import build_virtual_sensors
from roadflow.operators.regression import rolling_regression
from roadflow.plans.catalogue import discover_queries
from roadflow.plans.exports import PERIOD
from roadflow.schemas import READINGS
from roadflow.sources import dataset
from tests.helpers import get_physical_plan


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def plan(spark, data_dir):
    return lambda name: get_physical_plan(discover_queries()[name](spark, data_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("hourly_metrics", 1),
        ("window_moments", 1),
        ("trend_significance", 1),
        ("outage_effect_on_trends", 1),
        ("chart_downsample", 1),
        ("month_overlay_comparison", 1),
        ("loess_flow_curve", 1),
        ("grace_period_sweep", 2),
        ("multi_resolution_metrics", 2),
        ("sliding_window_trends", 2),
        ("rolling_local_regression", 2),
        ("seasonal_anomaly_hours", 2),
        ("daily_peak_hour", 2),
        ("hourly_gap_fill", 2),
        ("local_versus_global_fit", 3),
        ("daily_vehicle_volume", 3),
        ("outage_episodes", 3),
        ("reporting_gaps", 3),
        ("stuck_value_runs", 3),
    ],
)
def test_query_uses_single_scan_partial_aggregation_and_no_python_udfs(
    plan, name, shuffles
):
    plan_text = plan(name)
    assert plan_text.count("FileScan") == 1
    assert plan_text.count("Exchange") <= shuffles
    assert "partial_" in plan_text.rpartition("Exchange")[2]
    assert "Python" not in plan_text and "SinglePartition" not in plan_text


def test_window_size_sweep_never_groups_by_both_window_size_and_start(plan):
    grouping_keys = re.findall(r"Aggregate\(keys?=\[(.*?)\]", plan("window_size_sweep"))
    keys_with_size = [keys for keys in grouping_keys if "window_seconds" in keys]
    assert keys_with_size and not any("window_start" in keys for keys in keys_with_size)


def test_all_resolutions_are_merged_with_single_sort(plan):
    after_last_shuffle = plan("multi_resolution_metrics").partition("Exchange")[0]
    assert after_last_shuffle.count("Sort [") == 1
    assert "Aggregate" not in after_last_shuffle


def test_rolling_regression_limits_partial_aggregates_in_scan_stage(plan):
    scan_stage = plan("rolling_local_regression").rpartition("Exchange")[2]
    assert scan_stage.count("partial_") <= 16


def test_rolling_regression_scales_partition_count_with_input_size(spark):
    def get_partition_count(readings) -> int:
        return int(
            re.search(
                r"stretch#\w+, (\d+)\)", get_physical_plan(rolling_regression(readings))
            )[1]
        )

    columns = (
        "id % 100 AS sensor_id",
        "timestamp_seconds(id) AS measured_at",
        "1D AS value",
    )
    small_count, large_count = (
        get_partition_count(spark.range(n).selectExpr(*columns))
        for n in (1 << 28, 1 << 31)
    )
    assert large_count == 8 * small_count
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), READINGS.ddl)
    assert get_partition_count(unknown_size_df) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_build_virtual_sensors_avoids_shuffle_and_parses_timestamps_once(
    spark, data_dir
):
    plan_text = get_physical_plan(
        build_virtual_sensors(dataset.export_rows(spark, data_dir), PERIOD)
    )
    assert "Exchange" not in plan_text
    assert len(re.findall(r"RLIKE\(trim\(measured_at", plan_text)) == 1
    assert "ReadSchema: struct<measured_at:string,value:string>" in plan_text


def test_dashboard_query_pushes_down_filters_and_prunes_unused_aggregates(plan):
    plan_text = plan("series_avg")
    pushed_filters = plan_text.partition("PushedFilters")[2]
    assert "In(sensor_id" in pushed_filters and "LessThan(measured_at" in pushed_filters
    assert "covar_pop" not in plan_text


@pytest.mark.parametrize("name", ["steepest_windows_per_day", "sensor_day_sample"])
def test_top_n_queries_use_partial_window_group_limit(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))
