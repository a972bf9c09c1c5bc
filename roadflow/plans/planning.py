"""Road planning metrics: average daily traffic, design hours and peak-hour factors."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import planning
from roadflow.operators.series import hourly_flow
from roadflow.plans.shared_sql import HISTORY, HOURLY_FLOW
from roadflow.sources import dataset


def monthly_average_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly average daily traffic per sensor, adjusting for outages and missing hours."""
    return planning.average_daily_traffic(hourly_flow(dataset.history(spark, data_dir)))


MONTHLY_AVERAGE_DAILY_TRAFFIC_SQL = f"""
    WITH {HOURLY_FLOW},
    slots AS (
        SELECT sensor_id, date_trunc('month', window_start)::DATE AS month,
               isodow(window_start) AS weekday, weekday > 5 AS is_weekend,
               hour(window_start) AS hour, avg(flow) AS flow, count(*) AS n
        FROM hourly GROUP BY ALL),
    months AS (
        SELECT sensor_id, month, sum(n)::BIGINT AS hours_observed, count(*) / 168 AS week_coverage
        FROM slots GROUP BY ALL),
    kinds AS (
        SELECT sensor_id, month, is_weekend, hour, avg(flow) AS usual FROM slots GROUP BY ALL),
    calendar AS (
        SELECT *, isodow(month + elapsed) AS weekday, weekday > 5 AS is_weekend,
               unnest(range(24)) AS hour
        FROM (SELECT *, unnest(range(day(last_day(month))))::INT AS elapsed FROM months)),
    days AS (
        SELECT sensor_id, month, hours_observed, week_coverage, is_weekend, elapsed,
               if(count(usual) = 24, sum(coalesce(flow, usual)), NULL) AS vehicles
        FROM calendar LEFT JOIN kinds USING (sensor_id, month, is_weekend, hour)
        LEFT JOIN slots USING (sensor_id, month, is_weekend, weekday, hour) GROUP BY ALL)
    SELECT sensor_id, month, hours_observed, week_coverage,
           avg(vehicles) FILTER (NOT is_weekend) AS working_day_traffic,
           avg(vehicles) FILTER (is_weekend) AS weekend_traffic,
           if(count(vehicles) = count(*), avg(vehicles), NULL) AS daily_traffic
    FROM days GROUP BY ALL"""


def design_hour_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's 30th busiest hour per year and its K-factor (share of daily traffic)."""
    return planning.design_hours(hourly_flow(dataset.history(spark, data_dir)))


DESIGN_HOUR_VOLUME_SQL = f"""
    WITH {HOURLY_FLOW}
    SELECT sensor_id, year(window_start)::INT AS year, count(*) AS hours_observed,
           count(*) / 24 / dayofyear(make_date(year, 12, 31)) AS year_coverage,
           year_coverage >= 0.75 AS is_reliable,
           list(window_start ORDER BY round(flow, 6) DESC, window_start)[30] AS design_hour,
           list(flow ORDER BY round(flow, 6) DESC, window_start)[30] AS design_flow,
           design_flow / (24 * avg(flow)) AS k_factor
    FROM hourly GROUP BY sensor_id, year"""


def peak_hour_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor-day's busiest 60-minute window and its peak-hour factor."""
    return planning.peak_hour_factors(dataset.history(spark, data_dir))


PEAK_HOUR_FACTOR_SQL = f"""
    WITH {HISTORY},
    quarters AS (
        SELECT sensor_id, time_bucket(INTERVAL 15 MINUTE, measured_at) AS start, avg(value) AS flow
        FROM valid WHERE value >= 1 GROUP BY ALL),
    hours AS (
        SELECT sensor_id, start::DATE AS utc_date, start - to_minutes(back) AS peak_start,
               avg(flow) AS peak_flow, avg(flow) / max(flow) AS peak_hour_factor
        FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM quarters)
        GROUP BY ALL HAVING count(*) = 4)
    SELECT DISTINCT ON (sensor_id, utc_date) * FROM hours
    ORDER BY round(peak_flow, 6) DESC, peak_start"""
