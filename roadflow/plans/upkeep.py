"""Maintenance jobs for the history and result tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadflow.functions.validity import MIN_LIVE_VALUE
from roadflow.jobs import history, incremental, reruns, retention
from roadflow.jobs.metrics import ResultTables
from roadflow.operators.metrics import join_result_tables, window_metrics
from roadflow.operators.quality import find_result_discrepancies
from roadflow.plans.shared_sql import HISTORY, HISTORY_METRICS, IS_VALID, metrics, utc
from roadflow.schemas import QUARANTINE, READING_COLUMNS, READINGS, WINDOW_KEY
from roadflow.sources import dataset
from roadflow.sources.parquet import MonthlyTable, ParquetTable
from roadflow.sources.workspace import materialize, create_scratch_folder

_TREND_COLUMNS = (
    *WINDOW_KEY,
    "records_count",
    "avg_cars_per_hour",
    "slope_per_second",
    "trend_label",
)

_ARRIVALS_CTE = f"""
    arrivals AS (
        SELECT sensor_id, {utc("measured_at")} AS measured_at, value,
               {utc("received_at")} AS received_at
        FROM measurements_feed WHERE {IS_VALID})"""

_COMBINED_METRICS_CTE = f"""{_ARRIVALS_CTE},
    {metrics("combined", "(FROM valid UNION ALL SELECT * EXCLUDE (received_at) FROM arrivals)")}"""


def quarantine_invalid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid history rows and return them with the count of valid rows."""
    scratch_dir = create_scratch_folder(spark, "quarantine")
    clean = ParquetTable.under(spark, scratch_dir, READINGS)
    quarantine = ParquetTable.under(spark, scratch_dir, QUARANTINE)
    valid_count, _ = history.split_valid_from_invalid(
        dataset.history(spark, data_dir), clean, quarantine
    )
    return quarantine.read().withColumn("valid_rows", lit(valid_count).cast("bigint"))


QUARANTINE_INVALID_READINGS_SQL = f"""
    WITH {HISTORY}
    SELECT *, CASE WHEN sensor_id IS NULL THEN 'null_sensor'
                   WHEN measured_at IS NULL THEN 'null_time'
                   WHEN value IS NULL THEN 'null_value' WHEN NOT isfinite(value) THEN 'not_finite'
                   WHEN value < 0 THEN 'negative' END AS reason,
           (SELECT count(*) FROM valid) AS valid_rows
    FROM readings WHERE reason IS NOT NULL"""


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history by month, drop exact duplicates and return per-month statistics."""
    target = MonthlyTable.under(
        spark, create_scratch_folder(spark, "compaction"), READINGS
    )
    return history.compact_history(dataset.history(spark, data_dir), target)


HISTORY_COMPACTION_SQL = f"""
    WITH {HISTORY}
    SELECT coalesce(strftime(measured_at, '%Y-%m'), 'undated') AS utc_month,
           sum(copies)::BIGINT AS rows_before, sum(versions)::BIGINT AS rows_after,
           count(DISTINCT sensor_id) AS sensors,
           count(sensor_id) FILTER (versions > 1 AND measured_at IS NOT NULL) AS conflicting_keys
    FROM (
        SELECT sensor_id, measured_at, sum(copies) AS copies, count(*) AS versions
        FROM (SELECT *, count(*) AS copies FROM readings GROUP BY ALL) GROUP BY ALL)
    GROUP BY ALL"""


def history_upsert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late and corrected feed readings into the history and return the result."""
    table = history.CurrentReadings(spark, create_scratch_folder(spark, "upsert"))
    table.load_history(dataset.history(spark, data_dir))
    table.merge(dataset.feed(spark, data_dir))
    return table.read()


HISTORY_UPSERT_FEED_SQL = f"""
    WITH {HISTORY}, {_ARRIVALS_CTE},
    stored AS (SELECT sensor_id, measured_at, max(value) AS value FROM valid GROUP BY ALL),
    winners AS (
        SELECT DISTINCT ON (sensor_id, measured_at) * FROM arrivals
        ORDER BY received_at DESC, value DESC)
    SELECT sensor_id, measured_at, coalesce(winners.value, stored.value) AS value, received_at,
           CASE WHEN winners.value IS NULL THEN 'history' WHEN stored.value IS NULL THEN 'inserted'
                WHEN winners.value = stored.value THEN 'confirmed' ELSE 'updated' END AS origin
    FROM stored FULL JOIN winners USING (sensor_id, measured_at)"""


def history_retention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up readings before November 2022 into hourly summaries and return daily statistics."""
    tiered_history = retention.TieredHistory(
        spark, create_scratch_folder(spark, "retention")
    )
    tiered_history.load_history(dataset.history(spark, data_dir))
    tiered_history.roll_up(date(2022, 11, 1))
    return tiered_history.daily_statistics()


HISTORY_RETENTION_ROLLUP_SQL = f"""
    WITH {HISTORY}
    SELECT sensor_id, utc_date, if(utc_date < '2022-11-01', 'summary', 'raw') AS tier,
           if(tier = 'raw', count(*), count(DISTINCT hour(measured_at))) AS stored_rows,
           count(*) AS records_count, avg(value) AS avg_cars_per_hour,
           min(value) AS min_cars_per_hour, max(value) AS max_cars_per_hour,
           coalesce(stddev_samp(value), 0) AS stddev_cars_per_hour
    FROM (SELECT *, measured_at::DATE AS utc_date FROM valid) GROUP BY sensor_id, utc_date"""


def archive_maintenance_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the history, add late feed readings, advance the cutoff and return hourly trends."""
    tiered_history = retention.TieredHistory(
        spark, create_scratch_folder(spark, "retention")
    )
    tiered_history.load_history(dataset.history(spark, data_dir))
    tiered_history.roll_up(date(2022, 11, 1))
    tiered_history.add(dataset.feed(spark, data_dir), label="feed")
    tiered_history.roll_up(date(2023, 2, 1))
    return tiered_history.hourly_trends()


ARCHIVE_MAINTENANCE_RUN_SQL = f"""
    WITH {HISTORY}, {_COMBINED_METRICS_CTE}
    SELECT sensor_id, window_start, if(window_start < '2023-02-01', 'summary', 'raw') AS tier,
           if(tier = 'raw', records_count, 1) AS stored_rows, records_count, avg_cars_per_hour,
           slope_per_second
    FROM combined"""


def incremental_window_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the windows affected by each daily feed batch and return the hourly results."""
    results = incremental.HourlyResults(spark, create_scratch_folder(spark, "refresh"))
    results.load_history(dataset.history(spark, data_dir))
    incremental.refresh_from_feed(results, dataset.feed(spark, data_dir))
    return results.read().select(*_TREND_COLUMNS, "refreshes")


INCREMENTAL_WINDOW_REFRESH_SQL = f"""
    WITH {HISTORY}, {_COMBINED_METRICS_CTE}
    SELECT {", ".join(_TREND_COLUMNS)},
           (SELECT count(DISTINCT received_at::DATE) FROM arrivals
            WHERE arrivals.sensor_id = combined.sensor_id
              AND date_trunc('hour', measured_at) = window_start) AS refreshes
    FROM combined"""


def backfill_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill August 2022 without outage values and return the stored hourly results."""
    readings = dataset.history(spark, data_dir)
    results = ResultTables.in_folder(spark, create_scratch_folder(spark, "backfill"))
    results.publish(window_metrics(readings))
    run_ts = reruns.backfill_month(readings, results, date(2022, 8, 1), MIN_LIVE_VALUE)
    joined = join_result_tables(results.aggregates.read(), results.regression.read())
    return joined.select(
        *_TREND_COLUMNS, (col("calculated_at") == run_ts).alias("backfilled")
    )


_BACKFILL_SOURCE_SQL = (
    "(FROM valid WHERE value >= 1 OR strftime(measured_at, '%Y-%m') != '2022-08')"
)

BACKFILL_MONTH_SQL = f"""
    WITH {HISTORY}, {metrics(source=_BACKFILL_SOURCE_SQL)}
    SELECT {", ".join(_TREND_COLUMNS)}, strftime(window_start, '%Y-%m') = '2022-08' AS backfilled
    FROM metrics"""


def _union_history_and_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    feed_readings = dataset.feed(spark, data_dir).select(*READING_COLUMNS)
    return dataset.history(spark, data_dir).union(feed_readings)


def outdated_result_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor-days whose published hourly results are missing or stale after adding the feed."""
    results = ResultTables.in_folder(spark, create_scratch_folder(spark, "results"))
    results.publish(window_metrics(dataset.history(spark, data_dir)))
    return find_result_discrepancies(
        _union_history_and_feed(spark, data_dir), results.aggregates.read()
    )


OUTDATED_RESULT_DAYS_SQL = f"""
    WITH {HISTORY_METRICS}, {_COMBINED_METRICS_CTE}
    SELECT sensor_id, window_start::DATE AS utc_date,
           count(*) - count(metrics.records_count) AS missing_windows,
           0::BIGINT AS surplus_windows, 0::BIGINT AS repeated_windows,
           count(metrics.records_count) AS stale_windows
    FROM combined LEFT JOIN metrics USING (sensor_id, window_start)
    WHERE metrics.records_count IS DISTINCT FROM combined.records_count GROUP BY ALL"""


def results_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff a history-only run against a rerun with the feed, then keep only the rerun's rows."""
    readings = dataset.history(spark, data_dir)
    results = ResultTables.in_folder(spark, create_scratch_folder(spark, "reruns"))
    old_run = results.publish(window_metrics(readings))
    new_run = results.publish(window_metrics(_union_history_and_feed(spark, data_dir)))
    changes = materialize(
        reruns.compare_runs(results.regression.read(), old_run, new_run)
    )
    for table in results.tables:
        reruns.deduplicate_results(table)
    return changes


RESULTS_RUN_DIFF_SQL = f"""
    WITH {HISTORY_METRICS}, {_COMBINED_METRICS_CTE}
    SELECT sensor_id, window_start,
           CASE WHEN metrics.records_count IS NULL THEN 'added'
                WHEN metrics.trend_label != combined.trend_label THEN 'relabelled'
                ELSE 'revised' END AS change_kind,
           metrics.records_count AS old_count, combined.records_count AS new_count,
           metrics.slope_per_second AS old_slope, combined.slope_per_second AS new_slope,
           metrics.trend_label AS old_label, combined.trend_label AS new_label
    FROM combined LEFT JOIN metrics USING (sensor_id, window_start)
    WHERE old_count IS DISTINCT FROM new_count"""
