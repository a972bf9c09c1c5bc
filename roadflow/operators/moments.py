"""Mergeable aggregates of readings, used to derive statistics and least-squares fits.

For a set of points, with ``x`` the whole seconds since the window's start and ``y`` the value,
the *moments* are the count, the means, the minimum and maximum value, and the centred sums ``sxx``,
``sxy`` and ``syy``. Centred sums stay precise on large, nearly constant values, where raw sums of
squares suffer from catastrophic cancellation. Each task pre-aggregates its own readings, so only
partial aggregates are shuffled.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, struct, when

from roadflow.functions.clock import (
    HOUR,
    add_seconds,
    seconds_into_window,
    window_index,
    window_start,
)
from roadflow.functions.expressions import named_columns
from roadflow.operators.cleaning import filter_valid_readings
from roadflow.schemas import WINDOW_KEY

MOMENT_COLUMNS = {
    "records_count": "bigint",
    **dict.fromkeys(
        ("mean_x", "mean_y", "sxx", "sxy", "syy", "min_y", "max_y"), "double"
    ),
}

# Rounding error of ``syy``. A residual sum of squares within this tolerance is a perfect fit.
_ROUNDING_TOLERANCE = "1e-14 * syy + 1e-15 * abs(mean_y) * sqrt(records_count * syy)"


def assign_windows(readings: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Add each reading's tumbling ``window_start`` and ``window_end``, and its offset ``x``."""
    return readings.withColumn(
        "window_start", window_start("measured_at", window_seconds)
    ).select(
        "*",
        *named_columns(
            window_end=add_seconds("window_start", window_seconds),
            x=seconds_into_window("measured_at", window_seconds).cast("double"),
        ),
    )


def moment_aggregates(y: str = "value", only: str | None = None) -> list[Column]:
    """Return aggregate expressions for the moments, optionally filtered by the SQL predicate ``only``."""
    x = "x"
    if only:
        x, y = (f"if({only}, {axis}, NULL)" for axis in (x, y))
    return named_columns(
        records_count=f"count({y})",
        mean_x=f"sum({x}) / nullif(count({y}), 0)",
        mean_y=f"sum({y}) / nullif(count({y}), 0)",
        sxx=f"var_pop({x}) * count({y})",
        sxy=f"covar_pop({x}, {y}) * count({y})",
        syy=f"var_pop({y}) * count({y})",
        min_y=f"min({y})",
        max_y=f"max({y})",
    )


def window_moments(
    readings: DataFrame, window_seconds: int = HOUR, **extra_aggs: str | Column
) -> DataFrame:
    """Compute the moments of the valid readings per sensor and window, plus any ``extra_aggs``."""
    points = assign_windows(filter_valid_readings(readings), window_seconds)
    return points.groupBy(*WINDOW_KEY).agg(
        *moment_aggregates(), *named_columns(**extra_aggs)
    )


def additive_sums(readings: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Compute raw regression sums per sensor and window, for tools that can only merge by adding."""
    return (
        assign_windows(filter_valid_readings(readings), window_seconds)
        .groupBy(*WINDOW_KEY, "window_end")
        .agg(
            *named_columns(
                records_count="count(*)",
                sum_x="sum(x)",
                sum_y="sum(value)",
                sum_xy="sum(x * value)",
                sum_xx="sum(x * x)",
                sum_yy="sum(value * value)",
            )
        )
    )


def rebase_moments(moments: DataFrame, new_start: Column) -> DataFrame:
    """Rebase moments onto a wider window, so that ``x`` is measured from ``new_start``."""
    offset = "(unix_seconds(window_start) - unix_seconds(new_start))"
    overrides = {"window_start": "new_start", "mean_x": f"mean_x + {offset}"}
    return moments.withColumn("new_start", new_start).select(
        *named_columns(**{name: overrides.get(name, name) for name in moments.columns})
    )


def merge_moments(
    partials: DataFrame, key: Sequence[str] = WINDOW_KEY, **extra_aggs: str | Column
) -> DataFrame:
    """Merge the moments of disjoint sets of readings with the same ``key`` and ``x`` origin.

    A merged centred sum is the total of the partial sums plus a count-weighted between-group term.
    """
    return partials.groupBy(*key).agg(
        *named_columns(**_merged(_merge_aggregates_sql()), **extra_aggs)
    )


def multi_resolution_moments(
    readings: DataFrame, window_sizes: Sequence[int]
) -> DataFrame:
    """Compute moments per sensor and window for several ``window_seconds`` in a single scan.

    The finest-grained aggregates, the *panes*, are partitioned into blocks that no window crosses
    and sorted by time. Wider windows are merged while iterating over the sorted panes, so a task
    buffers only one window of each size at a time. Sizes that divide one another share a single sort.
    """
    pane_size = math.gcd(*window_sizes)
    block_size = math.lcm(*window_sizes)
    sizes_desc = sorted(set(window_sizes) - {pane_size} | {block_size}, reverse=True)
    index_cols = {size: f"number_{size}" for size in sizes_desc}
    panes = (
        window_moments(readings, pane_size)
        .withColumn(index_cols[block_size], window_index("window_start", block_size))
        .repartition("sensor_id", index_cols[block_size])
        .withColumns(
            {index_cols[n]: window_index("window_start", n) for n in sizes_desc[1:]}
        )
        .sortWithinPartitions("sensor_id", *index_cols.values(), "window_start")
    )
    window_cols = {
        size: f"window_{size}" for size in sorted(set(window_sizes), reverse=True)
    }
    for size, name in window_cols.items():
        if size == pane_size:
            panes = panes.withColumn(name, _window_struct(size, MOMENT_COLUMNS))
        else:
            enclosing_cols = [
                col for outer_size, col in index_cols.items() if outer_size % size == 0
            ]
            panes = _with_merged_window(
                panes, name, size, ["sensor_id", *enclosing_cols]
            )
    exploded = panes.select(
        "sensor_id", explode(array(*window_cols.values())).alias("found")
    )
    return exploded.filter("found IS NOT NULL").select("sensor_id", "found.*")


def flow_statistics() -> list[Column]:
    """Derive the mean, min, max and sample standard deviation (0 for one reading) from the moments."""
    return named_columns(
        avg_cars_per_hour="least(greatest(mean_y, min_y), max_y)",
        min_cars_per_hour="min_y",
        max_cars_per_hour="max_y",
        stddev_cars_per_hour="if(min_y < max_y, sqrt(syy / (records_count - 1)), 0D)",
    )


def slope_sql(struct_col: str | None = None) -> str:
    """Return SQL for the least-squares slope of a row's moments, or of those in ``struct_col``.

    The slope is 0 if time or value is constant. Seconds are whole numbers, so constant time gives
    an ``sxx`` of exactly 0.
    """
    prefix = f"{struct_col}." if struct_col else ""
    return f"if({prefix}sxx > 0 AND {prefix}min_y < {prefix}max_y, try_divide({prefix}sxy, {prefix}sxx), 0D)"


def with_linear_fit(moments: DataFrame) -> DataFrame:
    """Add the least-squares slope and intercept, ``r2_score`` and the residual sum of squares ``sse``.

    If time or value is constant, the fit is a horizontal line at the mean and explains no variance.
    """
    residual_ss = "syy - slope_per_second * sxy"
    return moments.select("*", *named_columns(slope_per_second=slope_sql())).select(
        "*",
        *named_columns(
            intercept="mean_y - slope_per_second * mean_x",
            r2_score="if(syy > 0, least(nanvl(abs(slope_per_second * sxy) / syy, 0D), 1D), 0D)",
            sse=f"if({residual_ss} > {_ROUNDING_TOLERANCE}, {residual_ss}, 0D)",
        ),
    )


def _merge_aggregates_sql(mean_x: str = "mean_x") -> dict[str, str]:
    """Return SQL for the intermediate aggregates needed to merge partial moments."""
    return {
        "parts": "count(*)",
        "n": "sum(records_count)",
        "sum_x": f"sum(records_count * {mean_x})",
        "sum_y": "sum(records_count * mean_y)",
        "inner_xx": "sum(sxx)",
        "inner_xy": "sum(sxy)",
        "inner_yy": "sum(syy)",
        "weighted_xx": f"covar_pop(records_count * {mean_x}, {mean_x})",
        "weighted_xy": f"covar_pop(records_count * {mean_x}, mean_y)",
        "weighted_yy": "covar_pop(records_count * mean_y, mean_y)",
        "weight_x": f"covar_pop(records_count, {mean_x})",
        "weight_y": "covar_pop(records_count, mean_y)",
        "lowest": "min(min_y)",
        "highest": "max(max_y)",
    }


def _merged(totals: Mapping[str, str]) -> dict[str, str]:
    """Return SQL for the merged moments, given SQL for each key of :func:`_merge_aggregates_sql`."""
    means = {axis: f"{totals[f'sum_{axis}']} / {totals['n']}" for axis in "xy"}

    def between_group_sql(a: str, b: str) -> str:
        """Return single-pass SQL summing ``n * (a - overall_a) * (b - overall_b)`` over partial means.

        The product of the first two factors sums to 0, so ``b`` can be centred on any value. Spark's
        unweighted covariance centres it without ever squaring a large value.
        """
        weighted_cov = totals[f"weighted_{a}{b}"]
        weight_cov = totals[f"weight_{b}"]
        return f"{totals['parts']} * ({weighted_cov} - {means[a]} * {weight_cov})"

    return {
        "records_count": totals["n"],
        "mean_x": means["x"],
        "mean_y": means["y"],
        "sxx": f"{totals['inner_xx']} + abs({between_group_sql('x', 'x')})",
        "sxy": f"{totals['inner_xy']} + {between_group_sql('x', 'y')}",
        "syy": f"{totals['inner_yy']} + abs({between_group_sql('y', 'y')})",
        "min_y": totals["lowest"],
        "max_y": totals["highest"],
    }


def _with_merged_window(
    panes: DataFrame, output_col: str, size: int, key: Sequence[str]
) -> DataFrame:
    """Merge panes by ``key`` into ``output_col``, which is null on all but each group's first pane."""
    mean_x = f"(mean_x + pmod(unix_seconds(window_start), {size}))"
    totals = _merge_aggregates_sql(mean_x) | {"first_pane": "min(window_start)"}
    over = f"OVER (PARTITION BY {', '.join(key)})"
    with_totals = panes.select(
        "*", *named_columns(**{name: f"{sql} {over}" for name, sql in totals.items()})
    )
    merged = _window_struct(
        size, named_columns(**_merged({name: name for name in totals}))
    )
    is_first = expr("window_start = first_pane")
    return with_totals.select(*panes.columns, when(is_first, merged).alias(output_col))


def _window_struct(size: int, moments: Iterable[str | Column]) -> Column:
    """Build a struct of the ``size``-second window that contains a pane, with the given moments."""
    start = window_start("window_start", size)
    return struct(
        *named_columns(window_seconds=f"{size}L", window_start=start), *moments
    )
