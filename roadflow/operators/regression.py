"""Local linear regression on individual readings: rolling fits, LOESS and outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, unix_seconds

from roadflow.functions.clock import HOUR, MINUTE
from roadflow.functions.expressions import named_columns
from roadflow.operators.cleaning import filter_live_readings, filter_valid_readings
from roadflow.operators.moments import assign_windows, window_moments, with_linear_fit
from roadflow.operators.packs import pack_seconds, unpack_seconds
from roadflow.schemas import READING_COLUMNS, WINDOW_KEY
from roadflow.session import estimate_partition_count
from roadflow.sources.workspace import materialize

_BLOCKS_PER_STRETCH = 24

# Kept small because a scan task holds all its packs in memory, with four aggregates per second.
_PACK_WIDTH = 4

# Rows take dozens of times more space during a sort than they do in Parquet.
_INPUT_BYTES_PER_SORT = 4 << 20


def rolling_regression(readings: DataFrame, frame_seconds: int = HOUR) -> DataFrame:
    """Compute the mean and linear fit over a trailing frame at each second that has a reading.

    Time is split into blocks of ``frame_seconds``. Each frame is then a prefix of its own block
    plus a suffix of the previous one, and both are cumulative sums. This takes constant work per
    row, whereas a sliding frame would rescan all its rows, and never subtracts from a sum. Blocks
    are shuffled in groups (``stretch``), so nearly all rows are replicated to the next block only
    after the shuffle.

    The partition count is estimated from the input size. Spark would otherwise size the sort
    tasks by the shuffled packs, which are far smaller than the unpacked rows.
    """
    packs = pack_seconds(
        filter_valid_readings(readings),
        width=_PACK_WIDTH,
        mean="if(min({value}) = max({value}), min({value}), sum({value}) / count({value}))",
        copies="count({value})",
    )
    block_spec = "PARTITION BY block, sensor_id, stretch ORDER BY offset"
    full_window = f"OVER ({block_spec} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    suffix_window = (
        f"OVER ({block_spec} DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    prefix_window = f"OVER ({block_spec} ROWS UNBOUNDED PRECEDING)"
    block_id = f"floor(second / {frame_seconds})"
    target_blocks = (block_id, f"({block_id} + 1)")
    time_bounds = ("pack_start", f"(pack_start + {_PACK_WIDTH - 1 + frame_seconds})")
    stretch_bounds = (
        f"floor({bound} / {frame_seconds * _BLOCKS_PER_STRETCH})"
        for bound in time_bounds
    )
    replicated = packs.withColumn(
        "stretch", expr(f"explode(sequence({', '.join(stretch_bounds)}))")
    )
    num_partitions = estimate_partition_count(readings, _INPUT_BYTES_PER_SORT)
    in_block = f"second >= block * {frame_seconds}"
    # Use the block's first point, which is in all its frames, as the origin to keep sums small.
    x = "double(second - first_second)"
    y = "(mean - first_mean)"
    terms = {
        "n": "1",
        "sum_x": x,
        "sum_y": y,
        "sum_xx": f"{x} * {x}",
        "sum_xy": f"{x} * {y}",
    }
    suffix_sums = {
        name: f"sum(if({in_block}, 0, copies * {term})) {suffix_window}"
        for name, term in terms.items()
    }
    frame_sums = {
        name: expr(f"coalesce({name}, 0) + sum(copies * {term}) {prefix_window}")
        for name, term in terms.items()
    }
    slope = "coalesce(try_divide(n * sum_xy - sum_x * sum_y, n * sum_xx - sum_x * sum_x), 0D)"
    return (
        unpack_seconds(
            replicated.repartition(num_partitions, "sensor_id", "stretch"),
            "mean",
            "copies",
        )
        .withColumn("block", expr(f"explode(array({', '.join(target_blocks)}))"))
        .filter(f"floor(block / {_BLOCKS_PER_STRETCH}) = stretch")
        .withColumn("offset", expr(f"pmod(second, {frame_seconds})"))
        .select(
            "*",
            *named_columns(
                first_second=f"min(if({in_block}, second, NULL)) {full_window}",
                first_mean=f"min_by(mean, if({in_block}, second, NULL)) {full_window}",
            ),
        )
        .select("*", *named_columns(**suffix_sums))
        .filter(in_block)
        .withColumns(frame_sums)
        .select(
            "sensor_id",
            *named_columns(
                measured_at="timestamp_seconds(second)",
                records_count="n",
                rolling_avg="first_mean + sum_y / n",
                slope_per_second=slope,
                fitted_value=f"first_mean + sum_y / n + {slope} * ({x} - sum_x / n)",
            ),
        )
    )


def loess_curve(
    readings: DataFrame, step_seconds: int = 15 * MINUTE, bandwidth_seconds: int = HOUR
) -> DataFrame:
    """Smooth each sensor's live flow with LOESS, returning value and slope every ``step_seconds``.

    Each grid point uses a linear fit of the readings within the bandwidth. Cleveland's tricube
    weights favour nearer readings, so the curve has no discontinuities at window boundaries.
    A point needs a reading within half the bandwidth on each side, and is never extrapolated.

    Readings are aggregated per grid point map-side, so only partial sums are shuffled.
    """
    first_point = f"floor((second - {bandwidth_seconds}) / {step_seconds})"
    last_point = f"floor((second + {bandwidth_seconds}) / {step_seconds})"
    tricube_base = f"(1 - abs(x * x * x) / {bandwidth_seconds**3})"
    terms = {
        "mean_x": "x",
        "mean_y": "value",
        "mean_xx": "x * x",
        "mean_xy": "x * value",
    }
    means = {
        name: f"sum(weight * {term}) / sum(weight)" for name, term in terms.items()
    }
    half_width = f"{bandwidth_seconds / 2}D"
    is_enclosed = f"bool_or(x BETWEEN -{half_width} AND 0) AND bool_or(x BETWEEN 0 AND {half_width})"
    slope = (
        "coalesce(try_divide(mean_xy - mean_x * mean_y, mean_xx - mean_x * mean_x), 0D)"
    )
    return (
        filter_live_readings(readings)
        .withColumn("second", unix_seconds("measured_at"))
        .withColumn("point", expr(f"explode(sequence({first_point}, {last_point}))"))
        .withColumn("x", expr(f"double(second - point * {step_seconds})"))
        .filter(f"abs(x) < {bandwidth_seconds}")
        .withColumn("weight", expr(f"{tricube_base} * {tricube_base} * {tricube_base}"))
        .groupBy("sensor_id", "point")
        .agg(*named_columns(records_count="count(*)", is_enclosed=is_enclosed, **means))
        .filter("is_enclosed")
        .select(
            "sensor_id",
            *named_columns(
                curve_time=f"timestamp_seconds(point * {step_seconds})",
                records_count="records_count",
                smoothed_flow=f"mean_y - {slope} * mean_x",
                slope_per_second=slope,
            ),
        )
    )


def find_residual_outliers(
    readings: DataFrame, rmse_multiple: float = 3.0, min_residual: float = 1.0
) -> DataFrame:
    """Return readings whose hourly-fit residual exceeds both a relative and an absolute threshold.

    Hours that cannot contain an outlier are filtered out before the join, since no residual can
    exceed the square root of the hour's sum of squared errors (SSE).
    """
    hourly_fits = (
        with_linear_fit(window_moments(readings))
        .filter(f"records_count > {rmse_multiple**2} AND sse > {min_residual**2}")
        .select(
            *WINDOW_KEY,
            "slope_per_second",
            "intercept",
            *named_columns(window_rmse="sqrt(sse / records_count)"),
        )
    )
    return (
        assign_windows(filter_valid_readings(readings))
        .join(materialize(hourly_fits), list(WINDOW_KEY))
        .withColumn("fitted_value", expr("intercept + slope_per_second * x"))
        .withColumn("residual", expr("value - fitted_value"))
        .filter(
            f"abs(residual) > greatest({rmse_multiple} * window_rmse, {min_residual})"
        )
        .select(*READING_COLUMNS, "fitted_value", "residual", "window_rmse")
    )
