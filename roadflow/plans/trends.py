"""Local regression queries: alternative windows, significance, trend sequences and robust fits."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import metrics, regression, robust, trends
from roadflow.plans import shared_sql
from roadflow.plans.metrics import hourly_metrics
from roadflow.plans.shared_sql import HISTORY, HISTORY_METRICS, METRIC_COLUMNS, label
from roadflow.sources import dataset

_RESIDUALS_CTE = f"""{HISTORY_METRICS},
    residuals AS (
        SELECT *, floor(epoch(measured_at)) - epoch(window_start) AS x,
               intercept + slope_per_second * x AS fitted_value, value - fitted_value AS residual
        FROM (SELECT *, date_trunc('hour', measured_at) AS window_start FROM valid)
        JOIN metrics USING (sensor_id, window_start))"""

_CONSECUTIVE_HOURS_JOIN = """metrics earlier JOIN metrics later
    ON later.sensor_id = earlier.sensor_id AND later.window_start = earlier.window_end"""


def multi_resolution_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-minute, hourly, daily and weekly statistics and trends for drill-down."""
    return metrics.multi_resolution_metrics(
        dataset.read_history_in_small_splits(spark, data_dir)
    )


MULTI_RESOLUTION_METRICS_SQL = f"""
    WITH {HISTORY}, {shared_sql.metrics_by_size(900, 3600, 86400, 604800)}
    SELECT window_seconds, {METRIC_COLUMNS} FROM metrics"""

_SLIDING_COLUMNS = (
    "sensor_id",
    "window_start",
    "window_end",
    "records_count",
    "avg_cars_per_hour",
    "slope_per_second",
    "r2_score",
    "trend_label",
)


def sliding_window_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one-hour windows sliding every 15 minutes to detect trends across hour boundaries."""
    windows = metrics.sliding_window_metrics(
        dataset.read_history_in_small_splits(spark, data_dir)
    )
    return windows.select(*_SLIDING_COLUMNS)


_SLIDE_START = "time_bucket(INTERVAL 15 MINUTE, measured_at) - to_minutes(back)"

SLIDING_WINDOW_TRENDS_SQL = f"""
    WITH {HISTORY},
    repeated AS (SELECT *, unnest([0, 15, 30, 45]) AS back FROM valid),
    {shared_sql.metrics(source="repeated", start=_SLIDE_START)}
    SELECT {", ".join(_SLIDING_COLUMNS)} FROM metrics"""


def rolling_local_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and linear fit over the trailing hour at each reading timestamp."""
    return regression.rolling_regression(dataset.history(spark, data_dir))


ROLLING_LOCAL_REGRESSION_SQL = f"""
    WITH {HISTORY},
    points AS (SELECT sensor_id, floor(epoch(measured_at))::BIGINT AS t, value FROM valid),
    frames AS (
        SELECT ends.sensor_id, ends.t, points.t - ends.t AS x, value
        FROM (
            SELECT DISTINCT sensor_id, t, floor(t / 3600) - unnest([0, 1]) AS hour FROM points) ends
        JOIN points ON points.sensor_id = ends.sensor_id AND floor(points.t / 3600) = ends.hour
         AND points.t > ends.t - 3600 AND points.t <= ends.t)
    SELECT sensor_id, make_timestamp(t * 1000000) AS measured_at, count(*) AS records_count,
           avg(value) AS rolling_avg,
           if(min(x) < max(x) AND min(value) < max(value), regr_slope(value, x), 0)
               AS slope_per_second,
           rolling_avg - slope_per_second * avg(x) AS fitted_value
    FROM frames GROUP BY sensor_id, t"""


def loess_flow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each sensor's flow with locally weighted regression at 15-minute intervals."""
    return regression.loess_curve(dataset.history(spark, data_dir))


LOESS_FLOW_CURVE_SQL = f"""
    WITH {HISTORY},
    weighted AS (
        SELECT *, time_bucket(INTERVAL 15 MINUTE, measured_at) + to_minutes(shift) AS curve_time,
               floor(epoch(measured_at)) - epoch(curve_time) AS x, (1 - abs(x / 3600) ^ 3) ^ 3 AS w
        FROM (SELECT *, unnest(range(-60, 61, 15)) AS shift FROM valid WHERE value >= 1)
        WHERE abs(x) < 3600),
    centred AS (
        SELECT *, sum(w * x) OVER point / sum(w) OVER point AS mean_x,
               sum(w * value) OVER point / sum(w) OVER point AS mean_y
        FROM weighted WINDOW point AS (PARTITION BY sensor_id, curve_time))
    SELECT sensor_id, curve_time, records_count, mean_y - slope * mean_x AS smoothed_flow,
           slope AS slope_per_second
    FROM (
        SELECT sensor_id, curve_time, mean_x, mean_y, count(*) AS records_count,
               if(min(x) < max(x),
                  sum(w * (x - mean_x) * (value - mean_y)) / sum(w * (x - mean_x) ^ 2), 0) AS slope
        FROM centred GROUP BY ALL
        HAVING max(x) FILTER (x <= 0) >= -1800 AND min(x) FILTER (x >= 0) <= 1800)"""


def trend_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hourly slope's standard error and label it using its confidence interval."""
    return trends.slope_significance(dataset.history(spark, data_dir))


_LOW_LABEL = label("slope_per_second - 2 * slope_stderr")
_HIGH_LABEL = label("slope_per_second + 2 * slope_stderr")

TREND_SIGNIFICANCE_SQL = f"""
    WITH {_RESIDUALS_CTE}
    SELECT *, if({_LOW_LABEL} = {_HIGH_LABEL}, {_LOW_LABEL}, 'uncertain') AS firm_label
    FROM (
        SELECT sensor_id, window_start, records_count, slope_per_second,
               sqrt(sum(residual ^ 2) / ((records_count - 2) * sum((x - mean_x) ^ 2)))
                   AS slope_stderr
        FROM residuals GROUP BY sensor_id, window_start, records_count, slope_per_second
        HAVING records_count >= 3 AND min(x) < max(x))"""


def trend_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive hours with the same trend label into runs."""
    return trends.trend_runs(hourly_metrics(spark, data_dir))


TREND_RUNS_SQL = f"""
    WITH {HISTORY_METRICS}
    SELECT sensor_id, min(window_start) AS run_start, max(window_end) AS run_end, trend_label,
           count(*) AS windows_count, arg_min(avg_cars_per_hour, window_start) AS first_avg,
           arg_max(avg_cars_per_hour, window_start) AS last_avg
    FROM (
        SELECT *, epoch(window_start) / 3600 - row_number() OVER (
                      PARTITION BY sensor_id, trend_label ORDER BY window_start) AS run
        FROM metrics)
    GROUP BY sensor_id, trend_label, run"""


def trend_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between hourly trend labels across all sensors, by hour of day."""
    return trends.trend_transitions(hourly_metrics(spark, data_dir))


TREND_TRANSITIONS_SQL = f"""
    WITH {HISTORY_METRICS}
    SELECT *, transitions / sum(transitions) OVER (PARTITION BY hour_of_day, from_label) AS share
    FROM (
        SELECT hour(earlier.window_start)::INT AS hour_of_day, earlier.trend_label AS from_label,
               later.trend_label AS to_label, count(*) AS transitions
        FROM {_CONSECUTIVE_HOURS_JOIN} GROUP BY ALL)"""


def steepest_windows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten steepest growing and ten steepest falling windows for each day."""
    return trends.find_steepest_windows(dataset.history(spark, data_dir))


STEEPEST_WINDOWS_PER_DAY_SQL = f"""
    WITH {HISTORY_METRICS}
    SELECT window_start::DATE AS utc_date, trend_label,
           row_number() OVER (
               PARTITION BY utc_date, trend_label
               ORDER BY round(abs(slope_per_second), 6) DESC, sensor_id, window_start
           )::INT AS place,
           sensor_id, window_start, records_count, slope_per_second
    FROM metrics WHERE trend_label != 'stable' AND last_at - first_at >= INTERVAL 30 MINUTE
    QUALIFY place <= 10"""


def local_versus_global_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the R-squared of global, daily and hourly linear fits for each sensor."""
    return trends.local_versus_global_fit(dataset.history(spark, data_dir))


LOCAL_VERSUS_GLOBAL_FIT_SQL = f"""
    WITH {HISTORY},
    points AS (
        SELECT sensor_id, value, floor(epoch(measured_at)) AS t, unnest([0, 86400, 3600]) AS size
        FROM valid),
    lines AS (
        SELECT sensor_id, size, count(*) AS n, regr_syy(value, x) AS sst,
               sst * (1 - if(min(x) < max(x) AND min(value) < max(value), regr_r2(value, x), 0))
                   AS sse
        FROM (
            SELECT *, t - min(t) OVER (PARTITION BY sensor_id, size, part) AS x
            FROM (SELECT *, if(size = 0, 0, floor(t / size)) AS part FROM points))
        GROUP BY sensor_id, size, part)
    SELECT sensor_id, max(n) AS records_count,
           if(max(sst) > 0, 1 - sum(sse) FILTER (size = 0) / max(sst), 0) AS global_r2,
           if(max(sst) > 0, 1 - sum(sse) FILTER (size = 86400) / max(sst), 0) AS daily_r2,
           if(max(sst) > 0, 1 - sum(sse) FILTER (size = 3600) / max(sst), 0) AS hourly_r2
    FROM lines GROUP BY sensor_id"""


def trend_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest next-hour linear forecasts against a naive no-change baseline."""
    return trends.forecast_backtest(hourly_metrics(spark, data_dir))


TREND_FORECAST_BACKTEST_SQL = f"""
    WITH {HISTORY_METRICS}
    SELECT earlier.sensor_id, count(*) AS cases,
           avg(abs(greatest(earlier.intercept + 5400 * earlier.slope_per_second, 0)
                   - later.avg_cars_per_hour)) AS line_mae,
           avg(abs(earlier.avg_cars_per_hour - later.avg_cars_per_hour)) AS flat_mae
    FROM {_CONSECUTIVE_HOURS_JOIN} GROUP BY ALL"""


def residual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings with large residuals from their hourly linear fit."""
    return regression.find_residual_outliers(dataset.history(spark, data_dir))


RESIDUAL_OUTLIERS_SQL = f"""
    WITH {_RESIDUALS_CTE}
    SELECT sensor_id, measured_at, value, fitted_value, residual,
           sqrt(avg(residual ^ 2) OVER (PARTITION BY sensor_id, window_start)) AS window_rmse
    FROM residuals QUALIFY abs(residual) > 3 * window_rmse AND abs(residual) > 1"""


def outage_effect_on_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly means and trends with and without outage zeros to measure their bias."""
    return trends.outage_effect(dataset.history(spark, data_dir))


OUTAGE_EFFECT_ON_TRENDS_SQL = f"""
    WITH {HISTORY_METRICS}, {shared_sql.metrics("live", "(FROM valid WHERE value >= 1)")}
    SELECT sensor_id, window_start, metrics.records_count,
           metrics.records_count - coalesce(live.records_count, 0) AS outage_count,
           metrics.avg_cars_per_hour AS avg_all, metrics.slope_per_second AS slope_all,
           metrics.trend_label AS label_all, live.avg_cars_per_hour AS avg_live,
           live.slope_per_second AS slope_live, live.trend_label AS label_live
    FROM metrics LEFT JOIN live USING (sensor_id, window_start)
    WHERE metrics.min_cars_per_hour < 1"""


def robust_window_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit hourly Huber regressions that are robust to spikes and short dropouts."""
    return robust.robust_regression(dataset.history(spark, data_dir))


ROBUST_WINDOW_REGRESSION_SQL = f"""
    WITH RECURSIVE {_RESIDUALS_CTE},
    points AS (
        SELECT sensor_id, window_start, x, value,
               greatest(2 * median(abs(residual)) OVER (PARTITION BY sensor_id, window_start), 1)
                   AS k
        FROM residuals),
    fits AS (
        SELECT 0 AS refit, sensor_id, window_start, slope_per_second AS b, intercept AS a
        FROM metrics WHERE varies
        UNION ALL
        SELECT refit + 1, sensor_id, window_start,
               (sum(w) * sum(w * x * value) - sum(w * x) * sum(w * value))
                   / (sum(w) * sum(w * x * x) - sum(w * x) ^ 2) AS new_b,
               (sum(w * value) - new_b * sum(w * x)) / sum(w)
        FROM (
            SELECT *, k / greatest(k, abs(value - a - b * x)) AS w
            FROM fits JOIN points USING (sensor_id, window_start) WHERE refit < 10)
        GROUP BY refit, sensor_id, window_start)
    SELECT sensor_id, window_start, records_count, slope_per_second AS plain_slope,
           coalesce(b, 0) AS robust_slope, coalesce(a, intercept) AS robust_intercept
    FROM metrics LEFT JOIN (FROM fits WHERE refit = 10) USING (sensor_id, window_start)"""
