"""Queries for seasonality, smoothing and segmentation of the hourly flow series."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import (
    decomposition,
    seasonality,
    segmentation,
    series,
    similarity,
    smoothing,
)
from roadflow.plans.shared_sql import HOURLY_FLOW
from roadflow.sources import dataset


def _hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.hourly_flow(dataset.history(spark, data_dir))


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flow by sensor, day of week and hour of day, excluding outages."""
    return seasonality.weekly_profile(_hours(spark, data_dir))


WEEKLY_PROFILE_SQL = f"""
    WITH {HOURLY_FLOW}
    SELECT sensor_id, isodow(window_start)::INT AS day_of_week,
           hour(window_start)::INT AS hour_of_day, count(*) AS hours_count, avg(flow) AS avg_flow,
           quantile_cont(flow, 0.15) AS p15_flow, median(flow) AS median_flow,
           quantile_cont(flow, 0.85) AS p85_flow
    FROM hourly GROUP BY ALL"""


def seasonal_anomaly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours whose flow is an outlier against the sensor's time-of-day baseline."""
    return seasonality.find_anomalous_hours(_hours(spark, data_dir))


SEASONAL_ANOMALY_HOURS_SQL = f"""
    WITH {HOURLY_FLOW},
    slotted AS (
        SELECT *, (sensor_id, hour(window_start), isodow(window_start) > 5) AS slot FROM hourly),
    usual AS (
        SELECT slot, median(flow) AS usual_flow FROM slotted GROUP BY slot HAVING count(*) >= 5)
    SELECT sensor_id, window_start, flow AS avg_cars_per_hour, usual_flow,
           median(abs(flow - usual_flow)) OVER (PARTITION BY slot) AS mad,
           if(flow > usual_flow, 'high', 'low') AS direction
    FROM slotted JOIN usual USING (slot) QUALIFY abs(flow - usual_flow) > greatest(5 * mad, 1)"""


def hourly_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's flow autocorrelation at lags of 1 to 24 hours and one week."""
    return seasonality.autocorrelation(_hours(spark, data_dir))


HOURLY_AUTOCORRELATION_SQL = f"""
    WITH {HOURLY_FLOW},
    shifted AS (
        SELECT sensor_id, lag_hours::INT AS lag_hours, flow AS earlier,
               window_start + to_hours(lag_hours) AS window_start
        FROM (SELECT *, unnest(list_append(range(1, 25), 168)) AS lag_hours FROM hourly))
    SELECT sensor_id, lag_hours, count(*) AS pair_count,
           if(least(max(flow) - min(flow), max(earlier) - min(earlier)) >= 1e-6,
              corr(flow, earlier), NULL) AS correlation
    FROM shifted JOIN hourly USING (sensor_id, window_start) GROUP BY ALL HAVING pair_count >= 24"""


def week_over_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's daily flow with the same day of the previous week."""
    return seasonality.week_over_week(_hours(spark, data_dir))


WEEK_OVER_WEEK_CHANGE_SQL = f"""
    WITH {HOURLY_FLOW}
    SELECT later.sensor_id, later.window_start::DATE AS utc_date, count(*) AS matched_hours,
           avg(later.flow) AS avg_flow, avg(earlier.flow) AS previous_avg_flow,
           avg(later.flow) / avg(earlier.flow) AS flow_ratio
    FROM hourly later JOIN hourly earlier ON earlier.sensor_id = later.sensor_id
     AND earlier.window_start = later.window_start - INTERVAL 168 HOUR
    GROUP BY ALL"""


def daily_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the AM and PM peak hours for each sensor and day."""
    return seasonality.find_peak_hours(_hours(spark, data_dir))


DAILY_PEAK_HOUR_SQL = f"""
    WITH {HOURLY_FLOW},
    candidates AS (
        SELECT sensor_id, window_start::DATE AS utc_date,
               if(hour(window_start) < 12, 'am', 'pm') AS half_day,
               count(*) OVER half AS hours_observed, window_start AS peak_start, flow AS peak_flow,
               flow / avg(flow) OVER (PARTITION BY sensor_id, utc_date) AS peak_ratio
        FROM hourly WINDOW half AS (PARTITION BY sensor_id, utc_date, half_day)
        QUALIFY flow >= max(flow) OVER half - 1e-9)
    SELECT DISTINCT ON (sensor_id, utc_date, half_day) * FROM candidates ORDER BY peak_start"""


def daily_harmonic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each sensor's daily cycle as a base flow plus three harmonics."""
    return seasonality.harmonic_model(_hours(spark, data_dir))


def network_traffic_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily network-wide traffic index, adjusted for changes in sensor coverage."""
    return seasonality.network_index(_hours(spark, data_dir))


NETWORK_TRAFFIC_INDEX_SQL = f"""
    WITH RECURSIVE {HOURLY_FLOW},
    effects AS (
        SELECT 0 AS pass, sensor_id, window_start::DATE AS utc_date, ln(avg(flow)) AS y,
               0::DOUBLE AS day_effect
        FROM hourly GROUP BY sensor_id, utc_date HAVING count(*) = 24
        UNION ALL
        SELECT pass + 1, sensor_id, utc_date, y, avg(y - sensor_effect) OVER (PARTITION BY utc_date)
        FROM (
            SELECT *, avg(y - day_effect) OVER (PARTITION BY sensor_id) AS sensor_effect
            FROM effects WHERE pass < 10))
    SELECT utc_date, count(*) AS sensors, 100 * exp(any_value(day_effect)) AS traffic_index
    FROM effects WHERE pass = 10 GROUP BY utc_date"""


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate gaps of up to six hours caused by outages or missing readings."""
    return smoothing.fill_short_gaps(_hours(spark, data_dir))


HOURLY_GAP_FILL_SQL = f"""
    WITH {HOURLY_FLOW},
    gaps AS (
        SELECT *, lead(flow) OVER along AS next_flow,
               date_diff('hour', window_start, lead(window_start) OVER along) AS step
        FROM hourly WINDOW along AS (PARTITION BY sensor_id ORDER BY window_start))
    SELECT *, false AS is_filled FROM hourly
    UNION ALL
    SELECT sensor_id, window_start + to_hours(k), flow + (next_flow - flow) * k / step, 0, true
    FROM (SELECT *, unnest(range(1, step)) AS k FROM gaps WHERE step BETWEEN 2 AND 7)"""


def smoothed_level_and_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively smooth the level and trend of the hourly flow."""
    return smoothing.smooth_level_and_trend(_hours(spark, data_dir))


def piecewise_trend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit piecewise linear segments to the hourly flow, with data-driven breakpoints."""
    return segmentation.fit_linear_segments(_hours(spark, data_dir))


def level_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each sensor's working-day traffic at sustained level shifts."""
    return segmentation.fit_level_segments(_hours(spark, data_dir))


def approx_similar_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's five nearest neighbours by daily profile, for use as substitutes."""
    return similarity.find_nearest_sensors(
        similarity.daily_shapes(_hours(spark, data_dir))
    )


APPROX_SIMILAR_SENSORS_SQL = f"""
    WITH {HOURLY_FLOW},
    shapes AS (
        SELECT sensor_id, hour, flow / avg(flow) OVER sensor AS share
        FROM (
            SELECT sensor_id, hour(window_start) AS hour, avg(flow) AS flow
            FROM hourly GROUP BY ALL)
        WINDOW sensor AS (PARTITION BY sensor_id) QUALIFY count(*) OVER sensor = 24),
    distances AS (
        SELECT a.sensor_id, b.sensor_id AS neighbour_id,
               sqrt(sum((a.share - b.share) ^ 2)) AS distance
        FROM shapes a JOIN shapes b ON a.hour = b.hour AND a.sensor_id != b.sensor_id GROUP BY ALL)
    SELECT sensor_id,
           row_number() OVER (
               PARTITION BY sensor_id ORDER BY round(distance, 12), neighbour_id)::INT AS place,
           neighbour_id, distance
    FROM distances QUALIFY place <= 5"""


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each sensor's hourly flow into trend, weekly seasonality and remainder."""
    return decomposition.decompose_weekly(_hours(spark, data_dir))


_DECOMPOSITION_PASSES = ",".join(f"""
    pass_{iteration + 1} AS (
        SELECT *, avg(ln(flow) - trend) OVER (
                      PARTITION BY sensor_id, isodow(window_start), hour(window_start)) AS season
        FROM (
            SELECT sensor_id, window_start, flow, avg(ln(flow) - season) OVER (
                       PARTITION BY sensor_id ORDER BY window_start RANGE BETWEEN
                       INTERVAL 84 HOUR PRECEDING AND INTERVAL 84 HOUR FOLLOWING) AS trend
            FROM pass_{iteration}))""" for iteration in range(5))

SEASONAL_DECOMPOSITION_SQL = f"""
    WITH {HOURLY_FLOW}, pass_0 AS (SELECT *, 0 AS season FROM hourly), {_DECOMPOSITION_PASSES}
    SELECT sensor_id, window_start, flow AS avg_cars_per_hour, exp(trend) AS trend_flow,
           exp(season) AS seasonal_factor, flow / exp(season) AS adjusted_flow,
           adjusted_flow / trend_flow AS remainder_factor
    FROM pass_5"""
