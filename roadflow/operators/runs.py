"""Run detection (gaps and islands) in ordered series, without sending a whole series to one task."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, max_by, min_by

from roadflow.functions.clock import HOUR, WEEK, window_index
from roadflow.functions.expressions import named_columns


def find_runs(
    points: DataFrame,
    series_col: str,
    wanted: str = "true",
    min_length: int = 1,
    max_step: int | None = None,
    carry: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive points with the same ``state`` in a series.

    Points need an integer ``position``, unique per ``series_col``, and a non-null ``state``.
    Each run has its ``state``, ``first_position``, ``last_position``, ``length`` in points and the
    series' ``next_position``. Only runs whose state satisfies the SQL predicate ``wanted`` and
    that have at least ``min_length`` points are returned. A step above ``max_step`` ends a run.
    ``carry`` maps columns to aggregates that can be reapplied to partial results, such as sums.

    Points also need a ``block``, a bounded range of positions such as a day. Runs are first found
    within each block. Only a block's first and last partial runs can belong to a longer run, so
    only those two are merged across blocks.
    """
    carry_aggs = {name: aggregate(name) for name, aggregate in (carry or {}).items()}
    output_filter = f"({wanted}) AND length >= {min_length}"
    # Repartition before adding the run columns to keep the shuffled rows small.
    unit_runs = points.repartition(series_col, "block").select(
        series_col,
        "block",
        "state",
        *carry_aggs,
        *named_columns(
            first_position="position",
            last_position="position",
            length="1L",
            next_position="bigint(NULL)",
        ),
    )
    is_boundary = "is_first OR next_position IS NULL"
    is_candidate = f"({wanted}) AND (length >= {min_length} OR NOT starts_run OR next_state = state)"
    candidates = _mark_run_starts(unit_runs, series_col, max_step).filter(
        f"{is_boundary} OR ({is_candidate})"
    )
    block_runs = _merge_partial_runs(candidates, series_col, carry_aggs)
    # Group a series' boundary runs together for merging; each complete run gets its own group.
    regrouped = block_runs.filter(f"{is_boundary} OR ({output_filter})").withColumn(
        "block", F.expr(f"if({is_boundary}, NULL, first_position)")
    )
    runs = _merge_partial_runs(
        _mark_run_starts(regrouped, series_col, max_step), series_col, carry_aggs
    )
    return runs.filter(output_filter).drop("block", "is_first")


def find_hourly_runs(
    hours: DataFrame,
    state: str,
    carry: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Find each sensor's runs of hours with the same ``state``. A missing hour ends a run.

    A run covers ``length`` hours from ``run_start`` to ``run_end``; ``next_start`` is the
    sensor's next non-empty hour.
    """
    points = hours.select(
        "*",
        *named_columns(
            position=window_index("window_start"),
            block=window_index("window_start", 4 * WEEK),
            state=state,
        ),
    )
    return find_runs(points, "sensor_id", max_step=1, carry=carry).select(
        "sensor_id",
        *named_columns(
            run_start=f"timestamp_seconds(first_position * {HOUR})",
            run_end=f"timestamp_seconds((last_position + 1) * {HOUR})",
            next_start=f"timestamp_seconds(next_position * {HOUR})",
        ),
        "state",
        "length",
        *(carry or ()),
    )


def first_value(column: str) -> Column:
    """Return the value at a run's first point, for use as a ``carry`` aggregate."""
    return min_by(column, "first_position")


def last_value(column: str) -> Column:
    """Return the value at a run's last point, for use as a ``carry`` aggregate."""
    return max_by(column, "first_position")


def _mark_run_starts(
    partial_runs: DataFrame, series_col: str, max_step: int | None
) -> DataFrame:
    """Flag the partial runs that start a new run rather than continue the previous one.

    A continuation follows, within ``max_step``, a same-state row whose ``next_position`` is null.
    """
    window = f"OVER (PARTITION BY {series_col}, block ORDER BY first_position)"
    continues_run = (
        f"lag(state) {window} = state AND lag(next_position) {window} IS NULL"
    )
    if max_step is not None:
        continues_run += (
            f" AND first_position - lag(last_position) {window} <= {max_step}"
        )
    exprs = {
        "starts_run": f"({continues_run}) IS NOT TRUE",
        "is_first": f"lag(state) {window} IS NULL",
        "next_state": f"lead(state) {window}",
        "next_position": f"coalesce(next_position, lead(first_position) {window})",
    }
    return partial_runs.withColumns(
        {name: F.expr(expr) for name, expr in exprs.items()}
    )


def _merge_partial_runs(
    partial_runs: DataFrame, series_col: str, carry_aggs: Mapping[str, Column]
) -> DataFrame:
    cumulative_window = Window.partitionBy(series_col, "block").orderBy(
        "first_position"
    )
    return (
        partial_runs.withColumn("run", count_if("starts_run").over(cumulative_window))
        .groupBy(series_col, "block", "run", "state")
        .agg(
            *named_columns(
                first_position="min(first_position)",
                last_position="max(last_position)",
                length="sum(length)",
                next_position="max_by(next_position, first_position)",
                is_first="bool_or(is_first)",
                **carry_aggs,
            )
        )
        .drop("run")
    )
