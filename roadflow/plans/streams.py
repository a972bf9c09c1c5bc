"""Queries that replay a recorded feed through the streaming jobs, restarting after each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from roadflow.plans.shared_sql import (
    CHUNK_READINGS,
    FEED,
    HOURLY_FLOW,
    METRIC_COLUMNS,
    metrics,
)
from roadflow.sources import dataset
from roadflow.sources.chunks import read_chunk_stream, unpack_chunk_files
from roadflow.sources.workspace import create_scratch_folder
from roadflow.streaming.alerts import BaselineAlerts, ReversalAlerts
from roadflow.streaming.feed import replay
from roadflow.streaming.ingest import ChunkFolderStatistics, IngestReadings
from roadflow.streaming.job import StreamJob
from roadflow.streaming.monitoring import (
    HourlyQualityChecks,
    OutageSessions,
    LatestSensorReadings,
)
from roadflow.streaming.windows import ClosedWindows, LiveWindowMetrics


def _replay_feed(
    spark: SparkSession, data_dir: str, job_type: type[StreamJob]
) -> DataFrame:
    job = job_type(spark, create_scratch_folder(spark, "stream"))
    replay(dataset.feed(spark, data_dir), job)
    return job.read()


def stream_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest readings from the feed, dropping duplicates and invalid rows."""
    return _replay_feed(spark, data_dir, IngestReadings)


STREAM_INGEST_READINGS_SQL = (
    f"WITH {FEED} SELECT DISTINCT sensor_id, measured_at, value FROM valid"
)


def stream_chunk_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly statistics as chunk files arrive in a landing directory in two batches."""
    chunks = dataset.chunk_files(spark, data_dir)
    landing_dir = create_scratch_folder(spark, "inbox")
    job = ChunkFolderStatistics(spark, create_scratch_folder(spark, "stream"))
    (median_file_id,) = chunks.select(percentile_approx("file_id", 0.5)).first()
    in_first_batch = col("file_id") <= lit(median_file_id)
    for batch in (chunks.filter(in_first_batch), chunks.filter(~in_first_batch)):
        unpack_chunk_files(batch, landing_dir)
        job.catch_up(read_chunk_stream(spark, landing_dir))
    return job.read().drop("window_end", "stddev_cars_per_hour")


STREAM_CHUNK_FOLDER_SQL = f"""
    WITH {CHUNK_READINGS}, {metrics(source="(FROM chunk_readings WHERE value >= 0)")}
    SELECT sensor_id, window_start, records_count, avg_cars_per_hour, min_cars_per_hour,
           max_cars_per_hour
    FROM metrics"""


def stream_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hourly aggregates and regression results from the feed."""
    return _replay_feed(spark, data_dir, LiveWindowMetrics)


STREAM_WINDOW_METRICS_SQL = (
    f"WITH {FEED}, {metrics()} SELECT {METRIC_COLUMNS} FROM metrics"
)


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each hourly trend after a 15-minute grace period and count late readings."""
    job = ClosedWindows(spark, create_scratch_folder(spark, "stream"))
    replay(dataset.feed(spark, data_dir), job)
    job.close_all()
    return job.read()


STREAM_CLOSED_WINDOWS_SQL = f"""
    WITH {FEED}, {metrics()},
    punctual AS (
        FROM valid WHERE received_at < date_trunc('hour', measured_at) + INTERVAL 75 MINUTE),
    {metrics("on_time", "punctual")}
    SELECT sensor_id, window_start, coalesce(on_time.records_count, 0) AS on_time_count,
           metrics.records_count - on_time_count AS late_count, on_time.avg_cars_per_hour,
           on_time.slope_per_second, on_time.trend_label
    FROM metrics LEFT JOIN on_time USING (sensor_id, window_start)"""


def stream_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one data quality audit row per arrival hour."""
    return _replay_feed(spark, data_dir, HourlyQualityChecks)


STREAM_QUALITY_CHECKS_SQL = f"""
    WITH {FEED}
    SELECT arrival_hour, 'source_data_quality' AS check_name,
           if(negative + undated = 0, 'success', 'failed') AS check_status,
           format('total_rows={{}}, negative_values={{}}, null_timestamps={{}}',
                  total, negative, undated) AS details
    FROM (
        SELECT date_trunc('hour', received_at) AS arrival_hour, count(*) AS total,
               count(*) FILTER (value < 0) AS negative, count(*) - count(measured_at) AS undated
        FROM readings GROUP BY ALL)"""


def stream_outage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the feed's outage readings into sessions per sensor."""
    return _replay_feed(spark, data_dir, OutageSessions)


STREAM_OUTAGE_SESSIONS_SQL = f"""
    WITH {FEED},
    outages AS (
        SELECT *, measured_at - lag(measured_at) OVER (PARTITION BY sensor_id ORDER BY measured_at)
                  AS step
        FROM valid WHERE value < 1)
    SELECT sensor_id, min(measured_at) AS first_at, max(measured_at) AS last_at,
           count(*) AS readings
    FROM (
        SELECT *, count(*) FILTER (step >= INTERVAL 30 MINUTE)
                      OVER (PARTITION BY sensor_id ORDER BY measured_at) AS session
        FROM outages)
    GROUP BY sensor_id, session"""


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest reading and status at the end of the feed."""
    return _replay_feed(spark, data_dir, LatestSensorReadings)


STREAM_LATEST_READING_SQL = f"""
    WITH {FEED}
    SELECT DISTINCT ON (sensor_id) *,
           CASE WHEN measured_at < (SELECT max(received_at) FROM readings) - INTERVAL 3 HOUR
                THEN 'silent' WHEN value < 1 THEN 'outage' ELSE 'live' END AS sensor_status
    FROM valid ORDER BY measured_at DESC, received_at DESC, value DESC"""


def stream_trend_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend reversal alerts that are still valid at the end of the feed."""
    return _replay_feed(spark, data_dir, ReversalAlerts)


STREAM_TREND_REVERSALS_SQL = f"""
    WITH {FEED}, {metrics()}
    SELECT sensor_id, window_start, lag(window_start) OVER along AS previous_start,
           if(trend_label = 'falling', 'peak', 'trough') AS turn_kind,
           lag(slope_per_second) OVER along AS previous_slope, slope_per_second
    FROM metrics WHERE trend_label != 'stable'
    WINDOW along AS (PARTITION BY sensor_id ORDER BY window_start)
    QUALIFY lag(trend_label) OVER along != trend_label
        AND window_start - previous_start <= INTERVAL 3 HOUR"""


def stream_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on feed hours whose flow is below half or above twice the historical baseline."""
    job = BaselineAlerts(spark, create_scratch_folder(spark, "stream"))
    job.learn_baseline(dataset.history(spark, data_dir))
    replay(dataset.feed(spark, data_dir), job)
    return job.read()


STREAM_BASELINE_ALERTS_SQL = f"""
    WITH {FEED}, {metrics()}, {HOURLY_FLOW},
    usual AS (
        SELECT sensor_id, hour(window_start) AS hour, median(flow) AS usual_flow
        FROM hourly GROUP BY ALL)
    SELECT sensor_id, window_start, records_count, avg_cars_per_hour, usual_flow,
           if(avg_cars_per_hour > usual_flow, 'high', 'low') AS direction
    FROM (SELECT *, hour(window_start) AS hour FROM metrics) JOIN usual USING (sensor_id, hour)
    WHERE avg_cars_per_hour NOT BETWEEN usual_flow / 2 AND usual_flow * 2"""
