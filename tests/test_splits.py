"""Tests that scans use small input splits regardless of archive size."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadflow.plans.catalogue import discover_queries
from roadflow.session import session_setting
from roadflow.sources import dataset
from tests.helpers import (
    INVALID_ROWS,
    assert_rows_equal,
    make_readings_df,
    collect_rows,
)

SPLIT_SIZE_CONFIG_KEY = "spark.sql.files.maxPartitionBytes"
ROWS = [(n % 2, n * 250, float(n * n % 17)) for n in range(17)] * 2 + INVALID_ROWS


@pytest.fixture(scope="module")
def bulky_dir(spark, tmp_path_factory):
    """Create a 40 MB archive with one row group per reading, each with 1 MB of padding."""
    archive_dir = tmp_path_factory.mktemp("bulky")
    padding = pa.array([bytes(1 << 20)] * len(ROWS))
    table = make_readings_df(spark, ROWS).toArrow().append_column("filler", padding)
    path = archive_dir / "measurements_history.parquet"
    pq.write_table(table, path, row_group_size=1, compression="none")
    return str(archive_dir)


@pytest.mark.parametrize(
    "name", ["multi_resolution_metrics", "sliding_window_trends", "window_size_sweep"]
)
def test_quarter_hour_aggregation_uses_small_splits(spark, bulky_dir, archive_of, name):
    query = discover_queries()[name]
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", name)
    try:
        with session_setting(spark, "spark.sql.files.minPartitionNum", "1"):
            actual = collect_rows(query(spark, bulky_dir))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    (scan_stage_id,) = tracker.getJobInfo(min(tracker.getJobIdsForGroup(name))).stageIds
    assert tracker.getStageInfo(scan_stage_id).numTasks == 3
    assert_rows_equal(actual, query(spark, archive_of(ROWS)))


def test_small_split_scan_returns_all_rows_without_modifying_session(spark, bulky_dir):
    original_conf = spark.conf.getAll
    readings_df = dataset.read_history_in_small_splits(spark, bulky_dir)
    assert readings_df.sparkSession is spark and spark.active() is spark
    assert spark.conf.getAll == original_conf
    assert_rows_equal(readings_df, make_readings_df(spark, ROWS))


def test_small_split_scan_respects_smaller_session_split_size(spark, bulky_dir):
    with session_setting(spark, SPLIT_SIZE_CONFIG_KEY, "3m"):
        assert (
            dataset.read_history_in_small_splits(
                spark, bulky_dir
            ).rdd.getNumPartitions()
            == 14
        )


def test_small_split_scan_inherits_session_config(spark, tmp_path):
    # Write a deliberately corrupt Parquet file.
    (tmp_path / "measurements_history.parquet").write_text(
        "These bytes are not Parquet."
    )
    with session_setting(spark, "spark.sql.files.ignoreCorruptFiles", "true"):
        assert dataset.read_history_in_small_splits(spark, str(tmp_path)).count() == 0


def test_small_split_scan_tolerates_non_copyable_session_config(spark, bulky_dir):
    session = spark.newSession()
    with session_setting(
        session, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    ):
        session.conf.set("spark.executor.memory", "2g")
    assert dataset.read_history_in_small_splits(session, bulky_dir).count() == len(ROWS)
