"""Sensor health plans: inventory, outages, reporting gaps, stuck values, delays and aliases."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import aliases, health, metrics
from roadflow.plans import shared_sql
from roadflow.plans.shared_sql import FEED, HISTORY, IS_VALID, METRIC_COLUMNS
from roadflow.sources import dataset

_TIMES_CTE = f"""{HISTORY},
    times AS (
        SELECT *, row_number() OVER along AS place, lead(measured_at) OVER along AS next_at
        FROM (SELECT sensor_id, measured_at, max(value) AS value FROM valid GROUP BY ALL)
        WINDOW along AS (PARTITION BY sensor_id ORDER BY measured_at))"""


def sensor_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's row counts and the time range of its valid historical readings."""
    return health.sensor_inventory(dataset.history(spark, data_dir))


SENSOR_INVENTORY_SQL = f"""
    WITH {HISTORY}
    SELECT sensor_id, count(*) AS total_rows, count(valid_at) AS valid_rows,
           count(valid_at) FILTER (value < 1) AS outage_rows,
           count(DISTINCT valid_at) AS distinct_times, min(valid_at) AS first_at,
           max(valid_at) AS last_at
    FROM (SELECT *, if({IS_VALID}, measured_at, NULL) AS valid_at FROM readings)
    WHERE sensor_id IS NOT NULL GROUP BY sensor_id"""


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive outage readings per sensor, with their recovery times."""
    return health.outage_episodes(dataset.history(spark, data_dir))


OUTAGE_EPISODES_SQL = f"""
    WITH {_TIMES_CTE}
    SELECT sensor_id, min(measured_at) AS first_at, max(measured_at) AS last_at,
           count(*) AS times_count, arg_max_null(next_at, place) AS recovered_at
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY sensor_id ORDER BY place) AS episode
        FROM times WHERE value < 1)
    GROUP BY sensor_id, episode"""


def stuck_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a sensor repeatedly reported the same non-outage value."""
    return health.find_stuck_runs(dataset.history(spark, data_dir))


STUCK_VALUE_RUNS_SQL = f"""
    WITH {_TIMES_CTE}
    SELECT sensor_id, min(measured_at) AS first_at, max(measured_at) AS last_at,
           count(*) AS times_count, value AS stuck_value
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY sensor_id, value ORDER BY place) AS run
        FROM times WHERE value >= 1)
    GROUP BY sensor_id, value, run HAVING times_count >= 5"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps longer than 30 minutes and count the empty hourly windows in each."""
    return health.reporting_gaps(dataset.history(spark, data_dir))


REPORTING_GAPS_SQL = f"""
    WITH {_TIMES_CTE}
    SELECT sensor_id, date_trunc('second', measured_at) AS gap_start,
           date_trunc('second', next_at) AS gap_end,
           (epoch(gap_end) - epoch(gap_start))::BIGINT AS gap_seconds,
           greatest(floor(epoch(gap_end) / 3600) - floor(epoch(gap_start) / 3600) - 1, 0)::BIGINT
               AS empty_hours
    FROM times WHERE gap_seconds > 1800"""


def sensor_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live, outage and missing hours per sensor and month."""
    return health.monthly_availability(dataset.history(spark, data_dir))


SENSOR_AVAILABILITY_SQL = f"""
    WITH {HISTORY},
    heard AS (
        SELECT sensor_id, date_trunc('hour', measured_at) AS hour, max(value) >= 1 AS is_live,
               floor(epoch(measured_at) / (28 * 86400)) AS period
        FROM valid GROUP BY ALL),
    eras AS (
        SELECT period, count(*) FILTER (step > 13) OVER (ORDER BY period) AS era
        FROM (
            SELECT period, period - lag(period) OVER (ORDER BY period) AS step
            FROM heard GROUP BY period)),
    expected AS (
        SELECT sensor_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
        FROM heard JOIN eras USING (period)
        WHERE era NOT IN (SELECT era FROM eras WHERE abs(period) < 13) GROUP BY sensor_id, era)
    SELECT sensor_id, date_trunc('month', hour)::DATE AS month,
           count(*) FILTER (is_live) AS live_hours, count(*) FILTER (NOT is_live) AS outage_hours,
           count(*) - count(is_live) AS silent_hours, live_hours / count(*) AS availability
    FROM expected LEFT JOIN heard USING (sensor_id, hour) GROUP BY sensor_id, month"""


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays and out-of-order readings per sensor."""
    return health.lateness_profile(dataset.feed(spark, data_dir))


FEED_LATENESS_PROFILE_SQL = f"""
    WITH {FEED},
    delays AS (
        SELECT *, (epoch_us(received_at) - epoch_us(measured_at)) / 1e6 AS delay,
               max(measured_at) OVER (sensor ORDER BY epoch_us(received_at)
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest,
               count(*) OVER (sensor ORDER BY delay) AS at_or_below, count(*) OVER sensor AS total
        FROM readings WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL
        WINDOW sensor AS (PARTITION BY sensor_id))
    SELECT sensor_id, count(*) AS total_rows, count(*) FILTER (delay < 0) AS early_rows,
           count(*) FILTER (delay > 60) AS over_minute_rows,
           count(*) FILTER (delay > 3600) AS over_hour_rows,
           count(*) FILTER (newest > measured_at) AS out_of_order_rows,
           min(delay) FILTER (at_or_below * 2 >= total) AS median_delay,
           min(delay) FILTER (at_or_below * 100 >= total * 99) AS p99_delay
    FROM delays GROUP BY sensor_id"""


def sensor_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IDs that belong to the same physical sensor to avoid double-counting traffic."""
    return aliases.find_alias_groups(dataset.history(spark, data_dir))


SENSOR_ALIAS_GROUPS_SQL = f"""
    WITH RECURSIVE {HISTORY},
    live AS (SELECT DISTINCT * FROM valid WHERE value >= 1),
    links AS (
        SELECT a.sensor_id, b.sensor_id AS partner
        FROM live a JOIN live b USING (measured_at, value)
        WHERE a.sensor_id != b.sensor_id GROUP BY ALL HAVING count(*) >= 20),
    reached AS (
        SELECT DISTINCT sensor_id, sensor_id AS other FROM live
        UNION
        SELECT reached.sensor_id, partner FROM reached JOIN links ON links.sensor_id = other)
    SELECT sensor_id, min(other) AS group_id, count(*) AS group_size,
           (SELECT count(*) FROM links WHERE links.sensor_id = reached.sensor_id) AS direct_links
    FROM reached GROUP BY sensor_id"""


def physical_sensor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics and trends per physical sensor, deduplicating across aliases."""
    history_df = dataset.history(spark, data_dir)
    return metrics.window_metrics(
        aliases.merge_aliases(history_df, aliases.find_alias_groups(history_df))
    )


PHYSICAL_SENSOR_METRICS_SQL = f"""
    WITH {HISTORY},
    merged AS (
        SELECT DISTINCT group_id AS sensor_id, measured_at, value,
               row_number() OVER (PARTITION BY valid.sensor_id, measured_at, value)
        FROM valid JOIN ({SENSOR_ALIAS_GROUPS_SQL}) USING (sensor_id)),
    {shared_sql.metrics(source="merged")}
    SELECT {METRIC_COLUMNS} FROM metrics"""
