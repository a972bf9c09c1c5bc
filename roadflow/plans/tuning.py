"""Parameter sweeps for the trend threshold, window size and late-data grace period."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import tuning
from roadflow.operators.metrics import window_metrics
from roadflow.plans.shared_sql import (
    FEED,
    HISTORY,
    HISTORY_METRICS,
    metrics,
    metrics_by_size,
)
from roadflow.sources import dataset


def trend_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's trend labels under six candidate slope thresholds."""
    return tuning.threshold_sweep(window_metrics(dataset.history(spark, data_dir)))


TREND_THRESHOLD_SWEEP_SQL = f"""
    WITH {HISTORY_METRICS}
    SELECT sensor_id, threshold, count(*) FILTER (slope > threshold::DOUBLE) AS growing_windows,
           count(*) FILTER (slope < -threshold::DOUBLE) AS falling_windows,
           count(*) FILTER (abs(slope) <= threshold::DOUBLE) AS stable_windows
    FROM (
        SELECT sensor_id, round(slope_per_second, 13) AS slope,
               unnest(['0.001', '0.005', '0.01', '0.02', '0.05', '0.1']) AS threshold
        FROM metrics)
    GROUP BY ALL"""


def window_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's expected RMSE for six window sizes and flag the best size."""
    return tuning.window_size_sweep(
        dataset.read_history_in_small_splits(spark, data_dir)
    )


WINDOW_SIZE_SWEEP_SQL = f"""
    WITH {HISTORY}, {metrics_by_size(900, 1800, 3600, 7200, 14400, 86400)},
    totals AS (
        SELECT sensor_id, window_seconds, count(*) AS windows_count, sum(records_count) AS n,
               sum(if(floor(epoch(first_at)) < floor(epoch(last_at)), 2, 1)) AS parameters,
               sum(round(1 - r2_score, 12) * stddev_cars_per_hour ^ 2 * (records_count - 1)) AS sse
        FROM metrics GROUP BY ALL)
    SELECT sensor_id, window_seconds, windows_count, sqrt(sse / n) AS fit_rmse,
           if(n >= 2 * parameters, fit_rmse / (1 - parameters / n), NULL) AS expected_rmse,
           expected_rmse IS NOT NULL AND row_number() OVER (
               PARTITION BY sensor_id ORDER BY round(expected_rmse, 6), window_seconds DESC) = 1
               AS is_best
    FROM totals"""


def grace_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late readings and mislabelled hourly trends under six candidate grace periods."""
    return tuning.grace_period_sweep(dataset.feed(spark, data_dir))


GRACE_PERIOD_SWEEP_SQL = " UNION ALL ".join(
    f"""(
    WITH {FEED}, {metrics()},
    punctual AS (
        FROM valid WHERE received_at < date_trunc('hour', measured_at) + to_seconds(3600 + {grace})
    ), {metrics("on_time", "punctual")}
    SELECT {grace}::BIGINT AS grace_seconds,
           sum(metrics.records_count - coalesce(on_time.records_count, 0))::BIGINT AS late_readings,
           late_readings / sum(metrics.records_count) AS late_share, count(*) AS windows_count,
           count(*) FILTER (on_time.records_count IS DISTINCT FROM metrics.records_count)
               AS incomplete_windows,
           count(*) FILTER (on_time.records_count IS NULL) AS missed_windows,
           count(*) FILTER (on_time.trend_label != metrics.trend_label) AS mislabelled_windows
    FROM metrics LEFT JOIN on_time USING (sensor_id, window_start) HAVING count(*) > 0)"""
    for grace in (0, 60, 300, 900, 3600, 21600)
)
