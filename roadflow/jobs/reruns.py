"""Revise published results: backfill a month, and compare or deduplicate appended runs."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from roadflow.functions.expressions import named_columns
from roadflow.functions.trend import TREND_THRESHOLD
from roadflow.jobs.metrics import ResultTables
from roadflow.operators.cleaning import filter_valid_readings
from roadflow.operators.metrics import with_calculated_at, window_metrics
from roadflow.operators.overlay import Period, within_period
from roadflow.schemas import WINDOW_KEY
from roadflow.sources.parquet import MonthlyTable, repartition_by_month
from roadflow.sources.workspace import materialize


def backfill_month(
    readings: DataFrame,
    results: ResultTables,
    month: date,
    min_value: float,
    threshold: float = TREND_THRESHOLD,
) -> datetime:
    """Recompute one month of file-based hourly results from values of at least ``min_value``.

    Windows with no qualifying value are removed; other month partitions are left unchanged. New
    rows are materialized before the old ones are overwritten. Returns the run timestamp.
    """
    valid_df = filter_valid_readings(
        within_period(readings, Period(month, months=1)), min_value
    )
    calculated_at = results.next_stamp()
    metrics = materialize(window_metrics(valid_df, threshold=threshold))
    for table in results.tables:
        table.replace_month(month, with_calculated_at(metrics, calculated_at))
    return calculated_at


def compare_runs(
    regression: DataFrame, old_run: datetime, new_run: datetime
) -> DataFrame:
    """Return windows whose record count changed, as ``added``, ``relabelled`` or ``revised``."""
    column_map = {
        "count": "records_count",
        "slope": "slope_per_second",
        "label": "trend_label",
    }

    def select_run(calculated_at: datetime, prefix: str) -> DataFrame:
        aliases = {
            f"{prefix}_{suffix}": column for suffix, column in column_map.items()
        }
        run_df = regression.filter(col("calculated_at") == calculated_at)
        return run_df.select(*WINDOW_KEY, *named_columns(**aliases))

    change_kind = """CASE WHEN old_count IS NULL THEN 'added'
                          WHEN old_label != new_label THEN 'relabelled' ELSE 'revised' END"""
    return (
        select_run(new_run, "new")
        .join(select_run(old_run, "old"), list(WINDOW_KEY), "left")
        .filter("old_count IS DISTINCT FROM new_count")
        .select(
            *WINDOW_KEY,
            *named_columns(change_kind=change_kind),
            *(
                f"{prefix}_{suffix}"
                for suffix in column_map
                for prefix in ("old", "new")
            ),
        )
    )


def compare_latest_runs(regression: DataFrame) -> DataFrame:
    """Apply :func:`compare_runs` to the two most recent runs in a result table."""
    run_timestamps = regression.selectExpr(
        "unix_seconds(calculated_at) AS second"
    ).distinct()
    latest_runs = run_timestamps.orderBy(desc("second")).take(2)
    if len(latest_runs) < 2:
        raise ValueError("The table holds fewer than two runs")
    new_run, old_run = (
        datetime.fromtimestamp(seconds, UTC) for (seconds,) in latest_runs
    )
    return compare_runs(regression, old_run, new_run)


def deduplicate_results(table: MonthlyTable) -> None:
    """Rewrite a result table with only the most recently calculated row per sensor and window."""
    window_spec = Window.partitionBy(*WINDOW_KEY, "window_end").orderBy(
        desc("calculated_at")
    )
    latest_df = (
        table.read().withColumn("age", row_number().over(window_spec)).filter("age = 1")
    )
    table.rewrite(repartition_by_month(latest_df, "window_start"))
