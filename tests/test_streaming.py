"""Tests for streaming jobs: state between micro-batches, late data and failure recovery."""

import shutil

import pytest
from pyspark.errors import StreamingQueryException

from roadflow.operators.metrics import window_metrics
from roadflow.plans import streams
from roadflow.sources import dataset
from roadflow.sources.batches import BatchTable
from roadflow.sources.chunks import read_chunk_stream
from roadflow.sources.growing import AppendOnlyTable
from roadflow.streaming.alerts import BaselineAlerts, ReversalAlerts
from roadflow.streaming.feed import read_feed, replay
from roadflow.streaming.ingest import ChunkFolderStatistics, IngestReadings
from roadflow.streaming.monitoring import (
    HourlyQualityChecks,
    OutageSessions,
    LatestSensorReadings,
)
from roadflow.streaming.windows import ClosedWindows, LiveWindowMetrics
from tests.helpers import (
    NAN,
    T0,
    assert_rows_equal,
    at,
    make_feed_df,
    hour,
    make_readings_df,
    run_sql,
    inject_crash,
)

SECONDS_PER_YEAR = 365 * 86400


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to the feed and resumes the job.

    If `fail_after_write` is set, the job first crashes after that many writes.
    """
    feed_dir = str(tmp_path / "feed")

    def append_and_resume(job, rows, fail_after_write=None):
        make_feed_df(spark, rows).coalesce(1).write.parquet(feed_dir, mode="append")
        if fail_after_write:
            with inject_crash(BatchTable, "write", fail_after_write, after=True):
                with pytest.raises(StreamingQueryException):
                    job.catch_up(read_feed(spark, feed_dir))
        job.catch_up(read_feed(spark, feed_dir))

    return append_and_resume


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        (IngestReadings, streams.STREAM_INGEST_READINGS_SQL),
        (LiveWindowMetrics, streams.STREAM_WINDOW_METRICS_SQL),
        (ClosedWindows, streams.STREAM_CLOSED_WINDOWS_SQL),
        (HourlyQualityChecks, streams.STREAM_QUALITY_CHECKS_SQL),
        (OutageSessions, streams.STREAM_OUTAGE_SESSIONS_SQL),
        (LatestSensorReadings, streams.STREAM_LATEST_READING_SQL),
        (ReversalAlerts, streams.STREAM_TREND_REVERSALS_SQL),
        (BaselineAlerts, streams.STREAM_BASELINE_ALERTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_match_sql_across_batches_and_restarts(
    spark, store, awkward_dir, job_type, statement
):
    job = job_type(spark, store)
    if job_type is BaselineAlerts:
        job.learn_baseline(dataset.history(spark, awkward_dir))
    replay(dataset.feed(spark, awkward_dir), job, deliveries=3)
    if job_type is ClosedWindows:
        job.close_all()
    assert_rows_equal(job.read(), run_sql(statement, awkward_dir)[1])


@pytest.mark.parametrize(
    "job_type", [IngestReadings, LiveWindowMetrics, ReversalAlerts]
)
def test_batch_can_be_replayed_after_triggering_snapshot(
    spark, tmp_path, deliver, job_type
):
    compacting_job, reference_job = (
        job_type(spark, str(tmp_path / name)) for name in ("compacting", "plain")
    )
    for table in vars(compacting_job).values():
        if isinstance(table, AppendOnlyTable):
            table.snapshot_every = 1
    for batch_id in range(4):
        start, slope = batch_id % 2 * 3600, 10.0 - 20 * (batch_id % 2)
        rows = [
            (1, day * 86400 + start + x, 50 + slope * x, batch_id)
            for day in (0, 40)
            for x in (0, 1)
        ]
        deliver(compacting_job, rows, fail_after_write=2 if batch_id == 2 else None)
    reference_job.catch_up(read_feed(spark, str(tmp_path / "feed")))
    assert not reference_job.read().isEmpty()
    assert_rows_equal(compacting_job.read(), reference_job.read())


def test_deduplicates_reading_redelivered_a_year_later(spark, store, deliver):
    job = IngestReadings(spark, store)
    deliver(job, [(1, 0, 5.0, 1), (1, 0, 5.0, 2), (1, 0, NAN, 3)])
    deliver(
        job,
        [
            (1, 0, 5.0, SECONDS_PER_YEAR),
            (1, 0, 6.0, SECONDS_PER_YEAR),
            (None, 0, 1.0, SECONDS_PER_YEAR),
        ],
        fail_after_write=1,
    )
    assert_rows_equal(job.read(), [(1, T0, 5.0), (1, T0, 6.0)])
    assert_rows_equal(
        job.quarantine.read().select("reason"), [("not_finite",), ("null_sensor",)]
    )


def test_failure_between_table_writes_does_not_double_count(spark, store, deliver):
    on_time_rows = [(1, 0, 5.0, 1), (1, 100, 9.0, 101), (2, 0, 1.0, 102)]
    late_rows = [(1, 200, 1.0, SECONDS_PER_YEAR)]
    job = LiveWindowMetrics(spark, store)
    deliver(job, on_time_rows)
    deliver(job, late_rows, fail_after_write=2)
    assert_rows_equal(
        job.read(), window_metrics(make_feed_df(spark, on_time_rows + late_rows))
    )
    assert job.regression.changes(1).count() == 1


def test_window_is_published_after_grace_period_and_never_updated(
    spark, store, deliver
):
    job = ClosedWindows(spark, store)
    deliver(job, [(1, 0, 5.0, 1), (2, SECONDS_PER_YEAR, 1.0, 2), (1, 100, 7.0, 4499)])
    assert job.closed.read().isEmpty()
    deliver(job, [(1, 200, 90.0, 4500), (1, 3600, 3.0, 4500)], fail_after_write=2)
    assert_rows_equal(
        job.closed.read().select("window_start", "avg_cars_per_hour"), [(T0, 6.0)]
    )
    deliver(job, [(1, 300, 90.0, 4000)])
    assert [batch.number for batch in job.open.batches()] == [1, 2]
    for _ in range(2):
        job.close_all()
    assert_rows_equal(
        job.read().drop("slope_per_second", "trend_label"),
        [
            (1, T0, 2, 2, 6.0),
            (1, hour(1), 1, 0, 3.0),
            (2, at(SECONDS_PER_YEAR), 1, 0, 1.0),
        ],
    )


def test_quality_checks_continue_after_failed_hour_and_batch_replay(
    spark, store, deliver
):
    job = HourlyQualityChecks(spark, store)
    deliver(job, [(1, 0, -1.0, 1)], fail_after_write=1)
    deliver(job, [(1, None, 1.0, 3599), (None, 0, NAN, 3600)])
    assert_rows_equal(
        job.read().drop("check_name"),
        [
            (T0, "failed", "total_rows=2, negative_values=1, null_timestamps=1"),
            (hour(1), "success", "total_rows=1, negative_values=0, null_timestamps=0"),
        ],
    )


def test_any_arrival_advances_status_clock_but_older_readings_are_ignored(
    spark, store, deliver
):
    job = LatestSensorReadings(spark, store)
    deliver(job, [(1, 99, 5.0, 100), (2, 100, 0.5, 100), (3, 100, 7.0, 100)])
    deliver(job, [(3, 50, 0.0, 200), (None, None, None, 10900)], fail_after_write=1)
    status_df = job.read().select("sensor_id", "value", "sensor_status")
    assert_rows_equal(
        status_df, [(1, 5.0, "silent"), (2, 0.5, "outage"), (3, 7.0, "live")]
    )


def test_late_readings_extend_and_merge_outage_sessions(spark, store, deliver):
    job = OutageSessions(spark, store)
    outages = [(1, second, 0.0, 9000) for second in (1000, 2800, 2800, 8000)]
    deliver(job, [*outages, (1, 2000, 1.0, 9000)])
    assert job.read().count() == 3
    deliver(
        job,
        [(1, second, 0.0, SECONDS_PER_YEAR) for second in (500, 2000, 8000)],
        fail_after_write=1,
    )
    assert_rows_equal(
        job.read(), [(1, at(500), at(2800), 5), (1, at(8000), at(8000), 2)]
    )


def test_late_readings_update_reversal_alert(spark, store, deliver):
    def make_trend_rows(hour_offset, delta, received_at):
        start = hour_offset * 3600
        return [
            (1, start, 50.0, received_at),
            (1, start + 10, 50.0 + delta, received_at),
        ]

    job = ReversalAlerts(spark, store)
    deliver(
        job,
        make_trend_rows(0, 10, 20000)
        + make_trend_rows(1, 0, 20000)
        + make_trend_rows(3, -10, 20000),
    )
    assert_rows_equal(job.read(), [(1, hour(3), T0, "peak", 1.0, -1.0)])
    deliver(job, make_trend_rows(2, -20, SECONDS_PER_YEAR), fail_after_write=1)
    assert_rows_equal(job.read(), [(1, hour(2), T0, "peak", 1.0, -2.0)])


def test_baseline_alert_is_retracted_when_hourly_average_returns_to_normal(
    spark, store, deliver
):
    job = BaselineAlerts(spark, store)
    job.learn_baseline(
        make_readings_df(spark, [(1, -86400, 100.0), (2, -86400, 100.0)])
    )
    deliver(job, [(1, 0, 10.0, 1), (2, 0, 200.0, 1), (3, 0, 1.0, 1)])
    assert_rows_equal(job.read(), [(1, T0, 1, 10.0, 100.0, "low")])
    deliver(job, [(1, 5, 90.0, SECONDS_PER_YEAR), (2, 5, 300.0, SECONDS_PER_YEAR)])
    assert_rows_equal(job.read(), [(2, T0, 2, 250.0, 100.0, "high")])


def test_streamed_chunk_is_counted_exactly_once_after_failure(spark, store, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = ChunkFolderStatistics(spark, store)
    (input_dir / "a.csv").write_text(
        "sensor_id,measured_at,value\n1,2024-01-01 00:00:00,4\n"
    )
    (input_dir / "b.csv").write_text(
        "value,sensor_id,measured_at\n6,1,2024-01-01 00:00:01\n-6,1,2024-01-01 00:00:01\n"
    )
    with inject_crash(BatchTable, "write", call=4, after=True), pytest.raises(
        StreamingQueryException
    ):
        job.catch_up(read_chunk_stream(spark, str(input_dir), files_per_batch=1))
    job.catch_up(read_chunk_stream(spark, str(input_dir), files_per_batch=1))
    assert_rows_equal(
        job.read().select("records_count", "avg_cars_per_hour"), [(2, 5.0)]
    )
    assert_rows_equal(
        job.quarantine.read().select("file_name", "reason"), [("b.csv", "negative")]
    )


def test_running_job_picks_up_new_files(spark, store, tmp_path):
    feed_dir = str(tmp_path / "feed")
    make_feed_df(spark, [(1, 0, 5.0, 1)]).write.parquet(feed_dir)
    job = IngestReadings(spark, store)
    query = job.start(read_feed(spark, feed_dir), every="100 milliseconds")
    try:
        query.processAllAvailable()
        make_feed_df(spark, [(1, 1, 6.0, 2)]).write.parquet(feed_dir, mode="append")
        # The first call may return based on a file listing that started before the write.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().count() == 2


def test_resuming_tables_without_checkpoint_raises(spark, store, tmp_path, deliver):
    deliver(IngestReadings(spark, store), [(1, 0, 5.0, 1)])
    shutil.copytree(
        store, tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(ValueError, match="checkpoint is gone"):
        deliver(IngestReadings(spark, str(tmp_path / "copy")), [(1, 1, 6.0, 2)])
