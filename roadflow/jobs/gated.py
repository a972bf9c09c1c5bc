"""Metrics job gated by data quality checks, with each check recorded in an audit log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array_position, col, current_timestamp, expr, lit

from roadflow.functions.clock import utc_date
from roadflow.functions.expressions import named_columns
from roadflow.functions.trend import TREND_THRESHOLD
from roadflow.functions.validity import is_valid
from roadflow.jobs.metrics import HOURLY, MetricSettings, ResultTables
from roadflow.operators import quality
from roadflow.operators.cleaning import cast_readings
from roadflow.operators.metrics import compute_window_metrics
from roadflow.operators.moments import assign_windows, moment_aggregates
from roadflow.schemas import AUDIT_LOG, WINDOW_KEY, TableSpec
from roadflow.sources.jdbc import JdbcReadings
from roadflow.sources.table import Table, create_literal_df
from roadflow.sources.workspace import materialize

SENSOR_DAY_KEY = ("sensor_id", "utc_date")

SENSOR_DAY_AUDIT = TableSpec(
    "sensor_day_checks",
    {
        "sensor_id": "bigint",
        "utc_date": "date",
        **dict.fromkeys(quality.SOURCE_COUNTS, "bigint"),
        **AUDIT_LOG.columns,
    },
    SENSOR_DAY_KEY,
)


class CheckFailedError(ValueError):
    """Raised when a quality check fails, after its audit row has been written."""

    def __init__(self, check_name: str, details: str):
        super().__init__(f"Check {check_name} failed: {details}")
        self.check_name = check_name
        self.details = details


class QualityGatedRun:
    """Validate the source, publish its metrics, then verify that they were written."""

    def __init__(
        self, results: ResultTables, audit_log: Table, settings: MetricSettings = HOURLY
    ):
        self.results = results
        self.audit_log = audit_log
        self.settings = settings
        self._check_times: list[datetime] = []

    def run(self, source: DataFrame, replace: bool = False) -> datetime:
        """Return the run timestamp, or raise :class:`CheckFailedError` on the first failure."""
        readings = cast_readings(source)
        self._enforce(quality.check_source(quality.source_counts(readings)))
        return self._publish(readings, replace)

    def run_in_database(self, source: JdbcReadings, replace: bool = False) -> datetime:
        """Like :meth:`run`, but push the counts down so an invalid source is never fetched."""
        self._enforce(quality.check_source(source.counts()))
        return self._publish(source.read(), replace)

    def logged_checks(self) -> DataFrame:
        """Return the audit rows written by this run, each with its 1-based ``step``."""
        step = array_position(lit(list(quality.CHECK_ORDER)), col("check_name"))
        return (
            self.audit_log.read()
            .filter(col("checked_at").isin(self._check_times))
            .select(
                step.cast("int").alias("step"), "check_name", "check_status", "details"
            )
        )

    def _publish(self, readings: DataFrame, replace: bool) -> datetime:
        calculated_at = self.results.publish(self.settings.metrics(readings), replace)
        is_current_run = col("calculated_at") == calculated_at
        written_dfs = [
            table.read().filter(is_current_run) for table in self.results.tables
        ]
        self._enforce(quality.check_results_written(*written_dfs))
        return calculated_at

    def _enforce(self, checks: DataFrame) -> None:
        """Log the outcomes up to and including the first failure, then raise that failure."""
        outcomes: list[Row] = checks.collect()
        failure = next(
            (row for row in outcomes if row.check_status == quality.FAILED), None
        )
        outcomes_to_log = (
            outcomes[: outcomes.index(failure) + 1] if failure else outcomes
        )
        rows = [(*outcome, datetime.now(UTC)) for outcome in outcomes_to_log]
        self.audit_log.write(
            create_literal_df(checks.sparkSession, rows, AUDIT_LOG.ddl)
        )
        self._check_times += [row[-1] for row in rows]
        if failure:
            raise CheckFailedError(failure.check_name, failure.details)


def publish_by_sensor_day(
    readings: DataFrame,
    results: ResultTables,
    audit_log: Table,
    quarantine: Table,
    threshold: float = TREND_THRESHOLD,
) -> datetime:
    """Validate each sensor and UTC day separately, so an invalid reading blocks only its group.

    Every group gets an audit row. Hourly metrics are published for passing groups, and rows in
    failing groups are quarantined. Groups with a null sensor ID or timestamp always fail.
    """
    hourly_df = materialize(_aggregate_hours_with_checks(readings))
    daily_df = hourly_df.filter("is_first_hour").withColumn(
        "checked_at", current_timestamp()
    )
    audit_log.write(daily_df)

    failed_days = materialize(
        daily_df.filter(f"check_status = '{quality.FAILED}'").select(*SENSOR_DAY_KEY)
    )
    dated_df = readings.withColumn("utc_date", utc_date("measured_at"))
    join_condition = [
        dated_df[name].eqNullSafe(failed_days[name]) for name in SENSOR_DAY_KEY
    ]
    quarantined_df = dated_df.join(failed_days, join_condition, "left_semi")
    quarantine.write(quarantined_df.withColumn("reason", lit("failed_sensor_day")))

    passed_df = hourly_df.filter(
        f"check_status = '{quality.SUCCESS}' AND records_count > 0"
    )
    return results.publish(compute_window_metrics(passed_df, threshold=threshold))


def _aggregate_hours_with_checks(readings: DataFrame) -> DataFrame:
    """Compute hourly moments and their sensor-day check results in a single scan."""
    hourly_df = (
        assign_windows(readings)
        .withColumn("is_valid", is_valid())
        .groupBy(*WINDOW_KEY)
        .agg(
            *moment_aggregates(only="is_valid"), *named_columns(**quality.SOURCE_COUNTS)
        )
        .withColumn("utc_date", utc_date("window_start"))
    )
    day_window = f"OVER (PARTITION BY {', '.join(SENSOR_DAY_KEY)})"
    daily_columns = {
        name: expr(f"sum({name}) {day_window}") for name in quality.SOURCE_COUNTS
    }
    daily_columns["is_first_hour"] = expr(
        f"window_start <=> min(window_start) {day_window}"
    )
    outcome_columns = quality.quality_outcome(also_required="sensor_id IS NOT NULL")
    return hourly_df.withColumns(daily_columns).select("*", *outcome_columns)
