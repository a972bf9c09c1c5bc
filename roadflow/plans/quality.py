"""Plans for data quality checks, quality-gated runs and audit log reporting."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from roadflow.functions.clock import utc_date
from roadflow.functions.expressions import named_columns
from roadflow.jobs import gated
from roadflow.jobs.metrics import ResultTables
from roadflow.operators import audit, quality
from roadflow.plans.metrics import hourly_metrics
from roadflow.plans.shared_sql import DEMO, HISTORY, IS_VALID, utc
from roadflow.schemas import AUDIT_LOG, QUARANTINE
from roadflow.sources import dataset
from roadflow.sources.parquet import ParquetTable
from roadflow.sources.workspace import create_scratch_folder

log = logging.getLogger(__name__)

_CHECKS_CTE = """
    counts AS (
        SELECT count(*) AS total, count(*) FILTER (value < 0) AS negative,
               count(*) FILTER (measured_at IS NULL) AS undated,
               (SELECT count(DISTINCT (sensor_id, date_trunc('hour', measured_at)))
                FROM valid) AS hours
        FROM readings),
    checks AS (
        SELECT 1 AS step, 'source_data_exists' AS check_name,
               if(total > 0, 'success', 'failed') AS check_status,
               if(total > 0, 'rows_count=' || total, 'measurements_history is empty') AS details
        FROM counts
        UNION ALL
        SELECT 2, 'source_data_quality', if(negative + undated = 0, 'success', 'failed'),
               format('total_rows={}, negative_values={}, null_timestamps={}',
                      total, negative, undated)
        FROM counts
        UNION ALL
        SELECT 3, 'spark_results_written', if(hours > 0, 'success', 'failed'),
               format('aggregates={}, regression_rows={}', hours, hours)
        FROM counts),
    performed AS (
        SELECT * FROM checks
        WHERE step <= (SELECT coalesce(min(step), 3) FROM checks WHERE check_status = 'failed'))"""


def _check_sql(step: int) -> str:
    return f"WITH {HISTORY}, {_CHECKS_CTE} SELECT * EXCLUDE (step) FROM checks WHERE step = {step}"


def source_data_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the history table is not empty."""
    return quality.check_source_exists(dataset.history(spark, data_dir))


SOURCE_DATA_EXISTS_SQL = _check_sql(1)


def source_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the history table has no negative values or null timestamps."""
    return quality.check_source_quality(dataset.history(spark, data_dir))


SOURCE_DATA_QUALITY_SQL = _check_sql(2)


def spark_results_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish historical hourly metrics and check that both result tables contain rows."""
    results = ResultTables.in_folder(spark, create_scratch_folder(spark, "results"))
    results.publish(hourly_metrics(spark, data_dir))
    return quality.check_results_written(
        results.aggregates.read(), results.regression.read()
    )


SPARK_RESULTS_WRITTEN_SQL = _check_sql(3)


def audit_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both source check results to the audit log and return it without timestamps."""
    audit_table = _stored_audit_log(spark, data_dir)
    checks_df = quality.check_source(
        quality.source_counts(dataset.history(spark, data_dir))
    )
    audit_table.write(checks_df.withColumn("checked_at", current_timestamp()))
    return audit_table.read().drop("checked_at")


AUDIT_LOG_APPEND_SQL = f"""
    WITH {HISTORY}, {_CHECKS_CTE}
    SELECT * EXCLUDE (step) FROM checks WHERE step < 3
    UNION ALL SELECT * EXCLUDE (checked_at) FROM quality_checks"""


def gated_metrics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality-gated job on per-second readings and return the audit rows it appends."""
    results = ResultTables.in_folder(spark, create_scratch_folder(spark, "results"))
    gated_run = gated.QualityGatedRun(results, _stored_audit_log(spark, data_dir))
    return _run_and_get_checks(gated_run, dataset.demo(spark, data_dir))


GATED_METRICS_RUN_SQL = f"WITH {DEMO}, {_CHECKS_CTE} SELECT * FROM performed"


def gated_run_dirty_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality-gated job on raw history and return audit rows with a published row count."""
    scratch_dir = create_scratch_folder(spark, "gated")
    results = ResultTables.in_folder(spark, scratch_dir)
    gated_run = gated.QualityGatedRun(
        results, ParquetTable.under(spark, scratch_dir, AUDIT_LOG)
    )
    checks_df = _run_and_get_checks(gated_run, dataset.history(spark, data_dir))
    published_count = sum(table.read().count() for table in results.tables)
    return checks_df.withColumn("published_rows", lit(published_count).cast("bigint"))


GATED_RUN_DIRTY_SOURCE_SQL = f"""
    WITH {HISTORY}, {_CHECKS_CTE}
    SELECT *, if(max(step) OVER () = 3, (SELECT 2 * hours FROM counts), 0) AS published_rows
    FROM performed"""


def _stored_audit_log(spark: SparkSession, data_dir: str) -> ParquetTable:
    audit_table = ParquetTable.under(
        spark, create_scratch_folder(spark, "audit"), AUDIT_LOG
    )
    audit_table.write(dataset.audit_log(spark, data_dir))
    return audit_table


def _run_and_get_checks(
    gated_run: gated.QualityGatedRun, source_df: DataFrame
) -> DataFrame:
    try:
        gated_run.run(source_df)
    except gated.CheckFailedError as exc:
        log.warning("The run stopped: %s", exc)
    return gated_run.logged_checks()


def sensor_day_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish by sensor-day and return each one's check result and published window count."""
    scratch_dir = create_scratch_folder(spark, "sensor-days")
    results = ResultTables.in_folder(spark, scratch_dir)
    audit_table = ParquetTable.under(spark, scratch_dir, gated.SENSOR_DAY_AUDIT)
    quarantine = ParquetTable.under(spark, scratch_dir, QUARANTINE)
    gated.publish_by_sensor_day(
        dataset.history(spark, data_dir), results, audit_table, quarantine
    )

    published_counts_df = (
        results.regression.read()
        .groupBy("sensor_id", utc_date("window_start").alias("utc_date"))
        .agg(*named_columns(published_windows="count(*)"))
    )
    return (
        audit_table.read()
        .select(*gated.SENSOR_DAY_KEY, "total_rows", "negative_values", "check_status")
        .join(published_counts_df, list(gated.SENSOR_DAY_KEY), "left")
        .fillna(0, "published_windows")
    )


SENSOR_DAY_GATED_PUBLISH_SQL = f"""
    WITH {HISTORY}
    SELECT sensor_id, utc_date, count(*) AS total_rows,
           count(*) FILTER (value < 0) AS negative_values,
           if(sensor_id IS NULL OR utc_date IS NULL OR negative_values > 0, 'failed', 'success')
               AS check_status,
           if(check_status = 'success', count(DISTINCT hour(measured_at)) FILTER ({IS_VALID}), 0)
               AS published_windows
    FROM (SELECT *, measured_at::DATE AS utc_date FROM readings) GROUP BY sensor_id, utc_date"""

_AUDIT_CTE = f"""
    audit AS (SELECT DISTINCT * REPLACE ({utc("checked_at")} AS checked_at) FROM quality_checks)"""


def audit_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run count, failure count and latest status per day and check."""
    return audit.daily_summary(dataset.audit_log(spark, data_dir))


AUDIT_DAILY_SUMMARY_SQL = f"""
    WITH {_AUDIT_CTE}
    SELECT utc_date, check_name, count(*) OVER same_day AS checks_run,
           count(*) FILTER (check_status = 'failed') OVER same_day AS failures,
           check_status AS last_status,
           CASE WHEN length(digits) BETWEEN 1 AND 18 THEN digits::BIGINT END AS last_row_count
    FROM (SELECT *, checked_at::DATE AS utc_date, regexp_extract(details, '=([0-9]*)', 1) AS digits
          FROM audit)
    WINDOW same_day AS (PARTITION BY utc_date, check_name)
    QUALIFY row_number() OVER (same_day ORDER BY checked_at DESC, check_status, details) = 1"""


def audit_failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive failures per check, with their recovery times."""
    return audit.failure_episodes(dataset.audit_log(spark, data_dir))


AUDIT_FAILURE_EPISODES_SQL = f"""
    WITH {_AUDIT_CTE}
    SELECT check_name, min(checked_at) AS first_failed_at, max(checked_at) AS last_failed_at,
           recovered_at, count(*) AS failures,
           max(CASE WHEN length(digits) BETWEEN 1 AND 18 THEN digits::BIGINT END)
               AS max_negative_values
    FROM (
        SELECT *, regexp_extract(details, 'negative_values=([0-9]*)', 1) AS digits,
               (SELECT min(checked_at) FROM audit later
                WHERE later.check_name = audit.check_name AND later.check_status = 'success'
                  AND later.checked_at > audit.checked_at) AS recovered_at
        FROM audit WHERE check_status = 'failed')
    GROUP BY check_name, recovered_at"""
