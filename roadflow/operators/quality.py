"""Data-quality checks. An outcome is a row of ``check_name``, ``check_status`` and ``details``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from roadflow.functions.clock import HOUR, utc_date, window_start
from roadflow.functions.expressions import named_columns
from roadflow.operators.cleaning import filter_valid_readings
from roadflow.schemas import WINDOW_KEY

SOURCE_EXISTS = "source_data_exists"
SOURCE_QUALITY = "source_data_quality"
RESULTS_WRITTEN = "spark_results_written"
CHECK_ORDER = (SOURCE_EXISTS, SOURCE_QUALITY, RESULTS_WRITTEN)

SUCCESS = "success"
FAILED = "failed"

EMPTY_SOURCE_DETAILS = "measurements_history is empty"

# Metrics for the source checks. Null and NaN values do not count as negative, so they pass.
SOURCE_COUNTS = {
    "total_rows": "count(*)",
    "negative_values": "count_if(value < 0)",
    "null_timestamps": "count_if(measured_at IS NULL)",
}


def source_counts(readings: DataFrame) -> DataFrame:
    return readings.agg(*named_columns(**SOURCE_COUNTS))


def check_source_exists(readings: DataFrame) -> DataFrame:
    """Check that the source is not empty."""
    return source_counts(readings).select(*_exists_outcome())


def check_source_quality(readings: DataFrame) -> DataFrame:
    """Check that the source has no negative values or null timestamps."""
    return source_counts(readings).select(*quality_outcome())


def check_source(counts: DataFrame) -> DataFrame:
    """Evaluate both source checks, in order, on the single row from :func:`source_counts`."""
    outcomes = array(struct(*_exists_outcome()), struct(*quality_outcome()))
    return counts.select(inline(outcomes))


def check_results_written(aggregates: DataFrame, regression: DataFrame) -> DataFrame:
    """Check that neither result table is empty."""
    rows = aggregates.selectExpr("true AS is_aggregate").union(
        regression.selectExpr("false")
    )
    counts = {
        "aggregates": "count_if(is_aggregate)",
        "regression_rows": "count_if(NOT is_aggregate)",
    }
    pass_condition = "aggregates > 0 AND regression_rows > 0"
    return rows.agg(*named_columns(**counts)).select(
        *_outcome_columns(RESULTS_WRITTEN, pass_condition, _format_counts_sql(*counts))
    )


def find_result_discrepancies(
    readings: DataFrame, stored_results: DataFrame, window_seconds: int = HOUR
) -> DataFrame:
    """Reconcile a stored result table with the valid readings, returning mismatched sensor-days.

    A window is ``missing`` if it has readings but no row, ``surplus`` if it has a row but no
    readings, ``repeated`` if it has duplicate rows, and ``stale`` if the ``records_count`` of its
    latest row differs from the current number of readings.
    """
    start = window_start("measured_at", window_seconds).alias("window_start")
    expected = filter_valid_readings(readings).select("sensor_id", start)
    actual = stored_results.select(*WINDOW_KEY, "records_count", "calculated_at")
    mismatch_rules = {
        "missing_windows": "stored_rows = 0",
        "surplus_windows": "readings = 0",
        "repeated_windows": "stored_rows > 1",
        "stale_windows": "readings > 0 AND readings != stored_count",
    }
    return (
        expected.unionByName(actual, allowMissingColumns=True)
        .groupBy(*WINDOW_KEY)
        .agg(
            *named_columns(
                readings="count(*) - count(records_count)",
                stored_rows="count(records_count)",
                stored_count="max_by(records_count, calculated_at)",
            )
        )
        .filter(" OR ".join(mismatch_rules.values()))
        .groupBy("sensor_id", utc_date("window_start").alias("utc_date"))
        .agg(
            *named_columns(
                **{name: f"count_if({rule})" for name, rule in mismatch_rules.items()}
            )
        )
    )


def quality_outcome(also_required: str = "true") -> list[Column]:
    """Build the quality check's outcome columns for rows aggregated with ``SOURCE_COUNTS``."""
    pass_condition = (
        f"negative_values = 0 AND null_timestamps = 0 AND ({also_required})"
    )
    return _outcome_columns(
        SOURCE_QUALITY, pass_condition, _format_counts_sql(*SOURCE_COUNTS)
    )


def _exists_outcome() -> list[Column]:
    details = (
        f"if(total_rows > 0, 'rows_count=' || total_rows, '{EMPTY_SOURCE_DETAILS}')"
    )
    return _outcome_columns(SOURCE_EXISTS, "total_rows > 0", details)


def _outcome_columns(name: str, pass_condition: str, details: str) -> list[Column]:
    status = f"if({pass_condition}, '{SUCCESS}', '{FAILED}')"
    return named_columns(check_name=f"'{name}'", check_status=status, details=details)


def _format_counts_sql(*count_cols: str) -> str:
    """Build SQL that formats the count columns as ``name=number, name=number``."""
    pairs = ", ".join(f"'{name}=' || {name}" for name in count_cols)
    return f"concat_ws(', ', {pairs})"
