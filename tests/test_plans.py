"""Tests for catalogue queries against their reference SQL, on sample data with added edge-case rows."""

import re

import pytest

from roadflow.operators.cleaning import NoSensorsError
from roadflow.plans.catalogue import discover_queries, get_query_sql
from tests.awkward import write_empty_dataset
from tests.helpers import assert_rows_equal, get_physical_plan, collect_rows, run_sql

QUERIES = discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]


@pytest.fixture(scope="module")
def empty_dir(data_root, tmp_path_factory):
    return str(
        write_empty_dataset(data_root / "sf0.001", tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, awkward_dir, name):
    result = QUERIES[name](spark, awkward_dir)
    columns, expected = run_sql(get_query_sql(QUERIES[name]), awkward_dir)
    assert expected, "the comparison would prove nothing"
    assert result.columns == columns
    assert_rows_equal(result, expected)
    assert "CartesianProduct" not in get_physical_plan(result)
    assert "NestedLoopJoin" not in get_physical_plan(result)


def test_split_csv_chunks_preserves_export_data(spark, awkward_dir):
    chunks = QUERIES["split_csv_chunks"](spark, awkward_dir)
    assert_rows_equal(
        chunks.drop("chunk_file"),
        run_sql(get_query_sql(QUERIES["csv_scan"]), awkward_dir)[1],
    )


def test_bootstrap_metadata_matches_stored_tables(spark, awkward_dir):
    column_metadata = collect_rows(QUERIES["bootstrap_tables"](spark, awkward_dir))
    ((reading_count, check_count),) = run_sql(
        "SELECT count(*), (SELECT count(*) FROM quality_checks) FROM measurements_demo",
        awkward_dir,
    )[1]
    assert len(column_metadata) == 3 + 9 + 9 + 4
    assert_rows_equal(
        [row for row in column_metadata if row[4] is not None],
        [
            ("measurements_history", "sensor_id", 1, "bigint", 1, reading_count),
            ("measurements_history", "measured_at", 2, "timestamp", 2, reading_count),
            ("traffic_window_aggregates", "sensor_id", 1, "bigint", 1, 0),
            ("traffic_window_aggregates", "window_start", 2, "timestamp", 2, 0),
            ("traffic_local_regression", "sensor_id", 1, "bigint", 1, 0),
            ("traffic_local_regression", "window_start", 2, "timestamp", 2, 0),
            ("quality_checks", "checked_at", 4, "timestamp", 1, check_count),
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_network_coverage",
        "approx_similar_sensors",
        "archive_maintenance_run",
        "coming_hour_outlook",
        "day_shape_clusters",
        "export_to_results_run",
        "history_retention_rollup",
        "incident_impact",
        "load_chunk_files",
        "long_outage_imputation",
        "next_hour_flow_forecast",
        "sensor_alias_groups",
        "sensor_availability",
        "stream_chunk_folder",
        "stream_closed_windows",
        "stream_latest_reading",
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert collect_rows(QUERIES[name](spark, empty_dir)) == []


@pytest.mark.parametrize("name", ["sensor_inventory", "window_metrics_job"])
def test_query_raises_when_source_has_no_sensors(spark, empty_dir, name):
    with pytest.raises(NoSensorsError):
        QUERIES[name](spark, empty_dir)
