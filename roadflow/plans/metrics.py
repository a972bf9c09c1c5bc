"""Plans for the end-to-end metrics job, its individual steps and the dashboard queries."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadflow.jobs.metrics import RestartableRun, ResultTables, run_metrics_job
from roadflow.operators import cleaning, metrics, moments, serving
from roadflow.plans.shared_sql import HISTORY, HISTORY_METRICS, METRIC_COLUMNS
from roadflow.schemas import WINDOW_KEY
from roadflow.sources import dataset
from roadflow.sources.table import Table
from roadflow.sources.workspace import create_scratch_folder


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic statistics and trends per sensor and hour."""
    return metrics.window_metrics(dataset.history(spark, data_dir))


HOURLY_METRICS_SQL = f"WITH {HISTORY_METRICS} SELECT {METRIC_COLUMNS} FROM metrics"


def window_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish historical hourly metrics to both result tables and read them back."""
    results = ResultTables.in_folder(spark, create_scratch_folder(spark, "results"))
    run_metrics_job(dataset.history(spark, data_dir), results)
    return results.read()


WINDOW_METRICS_JOB_SQL = HOURLY_METRICS_SQL


def metrics_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result tables' rows after a partial run, its retry and a second run."""
    history_df = dataset.history(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "restart")
    results = ResultTables.in_folder(spark, scratch_dir)

    partial_run = RestartableRun(spark, results, f"{scratch_dir}/run-1")
    partial_run.stage(history_df)
    partial_run.publish(results.aggregates)
    RestartableRun(spark, results, f"{scratch_dir}/run-1").complete(history_df)
    RestartableRun(spark, results, f"{scratch_dir}/run-2").complete(history_df)

    def read_measure(table: Table, column: str) -> DataFrame:
        name_expr = f"'{table.spec.name}' AS table_name"
        return table.read().selectExpr(
            name_expr, *WINDOW_KEY, "records_count", f"{column} AS measure"
        )

    means_df = read_measure(results.aggregates, "avg_cars_per_hour")
    return means_df.union(read_measure(results.regression, "slope_per_second"))


METRICS_JOB_RESTART_SQL = f"""
    WITH {HISTORY_METRICS}
    SELECT 'traffic_window_aggregates' AS table_name, sensor_id, window_start, records_count,
           avg_cars_per_hour AS measure FROM metrics
    UNION ALL
    SELECT 'traffic_local_regression', sensor_id, window_start, records_count, slope_per_second
    FROM metrics"""


def valid_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid historical readings used by the metrics job, including zero values."""
    return cleaning.filter_valid_readings(dataset.history(spark, data_dir))


VALID_MEASUREMENTS_SQL = f"WITH {HISTORY} SELECT * FROM valid"


def window_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid reading an hourly window and its offset ``x`` into it, in seconds."""
    return moments.assign_windows(valid_measurements(spark, data_dir))


WINDOW_ASSIGN_SQL = f"""
    WITH {HISTORY}
    SELECT *, date_trunc('hour', measured_at) AS window_start,
           window_start + INTERVAL 1 HOUR AS window_end,
           floor(epoch(measured_at)) - epoch(window_start) AS x
    FROM valid"""


def window_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the additive regression sums per sensor and hour."""
    return moments.additive_sums(dataset.history(spark, data_dir))


WINDOW_MOMENTS_SQL = f"""
    SELECT sensor_id, window_start, window_end, count(*) AS records_count, sum(x) AS sum_x,
           sum(value) AS sum_y, sum(x * value) AS sum_xy, sum(x * x) AS sum_xx,
           sum(value * value) AS sum_yy
    FROM ({WINDOW_ASSIGN_SQL}) GROUP BY ALL"""


def _select_window_metrics(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Select ``columns`` for each hourly window. Spark prunes the unused aggregates."""
    return hourly_metrics(spark, data_dir).select(*WINDOW_KEY, "window_end", *columns)


def _window_metrics_sql(*columns: str) -> str:
    select_list = ", ".join((*WINDOW_KEY, "window_end", *columns))
    return f"WITH {HISTORY_METRICS} SELECT {select_list} FROM metrics"


_STATISTICS_COLUMNS = (
    "records_count",
    "avg_cars_per_hour",
    "min_cars_per_hour",
    "max_cars_per_hour",
    "stddev_cars_per_hour",
)
_REGRESSION_COLUMNS = (
    "records_count",
    "slope_per_second",
    "intercept",
    "r2_score",
    "trend_label",
)


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, min, max and standard deviation per sensor and hour."""
    return _select_window_metrics(spark, data_dir, *_STATISTICS_COLUMNS)


WINDOW_STATS_SQL = _window_metrics_sql(*_STATISTICS_COLUMNS)


def window_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hourly window's least-squares slope, as change in flow per second."""
    return _select_window_metrics(spark, data_dir, "slope_per_second")


WINDOW_SLOPE_SQL = _window_metrics_sql("slope_per_second")


def window_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression intercept, the fitted flow at the start of each hour."""
    return _select_window_metrics(spark, data_dir, "intercept")


WINDOW_INTERCEPT_SQL = _window_metrics_sql("intercept")


def window_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the R-squared of each hourly window's linear fit."""
    return _select_window_metrics(spark, data_dir, "r2_score")


WINDOW_R2_SQL = _window_metrics_sql("r2_score")


def trend_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each hour's traffic as growing, falling or stable."""
    return _select_window_metrics(spark, data_dir, "slope_per_second", "trend_label")


TREND_LABEL_SQL = _window_metrics_sql("slope_per_second", "trend_label")

# Result tables computed on the fly use a fixed timestamp so their rows are deterministic.
_CALCULATED_AT = datetime(2023, 2, 1, tzinfo=UTC)
_CALCULATED_AT_SQL = f"TIMESTAMP '{_CALCULATED_AT:%Y-%m-%d}' AS calculated_at"


def aggregates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rows of the hourly aggregates table."""
    return metrics.aggregates_table(hourly_metrics(spark, data_dir), _CALCULATED_AT)


AGGREGATES_TABLE_SQL = _window_metrics_sql(*_STATISTICS_COLUMNS, _CALCULATED_AT_SQL)


def regression_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rows of the hourly regression table."""
    return metrics.regression_table(hourly_metrics(spark, data_dir), _CALCULATED_AT)


REGRESSION_TABLE_SQL = _window_metrics_sql(*_REGRESSION_COLUMNS, _CALCULATED_AT_SQL)


def _dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for the dashboard range, filtering ``measured_at`` for predicate pushdown."""
    measured_at = col("measured_at")
    end_time = serving.DEFAULT_TO + timedelta(hours=1)
    in_range = (measured_at >= serving.DEFAULT_FROM) & (measured_at < end_time)
    return metrics.window_metrics(dataset.history(spark, data_dir).filter(in_range))


def _series_sql(column: str) -> str:
    return f"""
    WITH {HISTORY_METRICS}
    SELECT window_start AS time, 'sensor_' || sensor_id AS metric, {column} AS value FROM metrics
    WHERE sensor_id IN (3, 4, 5) AND window_start BETWEEN '2022-08-01' AND '2022-08-07'"""


def series_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard time series of hourly mean flow."""
    aggregates_df = metrics.aggregates_table(
        _dashboard_metrics(spark, data_dir), _CALCULATED_AT
    )
    return serving.time_series(aggregates_df, "avg_cars_per_hour")


SERIES_AVG_SQL = _series_sql("avg_cars_per_hour")


def series_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard time series of hourly regression slopes."""
    regression_df = metrics.regression_table(
        _dashboard_metrics(spark, data_dir), _CALCULATED_AT
    )
    return serving.time_series(regression_df, "slope_per_second")


SERIES_SLOPE_SQL = _series_sql("slope_per_second")


def series_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard time series of hourly R-squared scores."""
    regression_df = metrics.regression_table(
        _dashboard_metrics(spark, data_dir), _CALCULATED_AT
    )
    return serving.time_series(regression_df, "r2_score")


SERIES_R2_SQL = _series_sql("r2_score")


def trend_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly windows per trend label for the dashboard's selected sensors."""
    return serving.trend_distribution(regression_table(spark, data_dir))


TREND_DISTRIBUTION_SQL = f"""
    WITH {HISTORY_METRICS}
    SELECT trend_label, count(*) AS windows_count FROM metrics
    WHERE sensor_id IN (3, 4, 5) GROUP BY ALL"""


def windows_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hourly windows processed for the dashboard's selected sensors."""
    return serving.windows_processed(regression_table(spark, data_dir))


WINDOWS_PROCESSED_SQL = f"""
    WITH {HISTORY_METRICS}
    SELECT count(*) AS windows_count FROM metrics WHERE sensor_id IN (3, 4, 5)"""
