"""Gap filling and smoothing for the hourly series from :func:`series.hourly_flow`."""

import math
import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadflow.functions.clock import HOUR
from roadflow.functions.expressions import named_columns
from roadflow.functions.segments import get_segment_ids
from roadflow.functions.udfs import series_udf
from roadflow.operators.series import (
    HOURLY_WINDOW_SPEC,
    split_into_blocks,
    with_lookback_columns,
)

_SMOOTHED_SCHEMA = "expected_flow double, smoothed_level double, smoothed_trend double"


def fill_short_gaps(hours: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Linearly interpolate gaps of up to ``max_gap_hours``, flagging added rows ``is_filled``."""
    max_step = max_gap_hours + 1
    lagged_df = with_lookback_columns(
        hours,
        max_step,
        step=f"hour - lag(hour) OVER ({HOURLY_WINDOW_SPEC})",
        previous=f"lag(flow) OVER ({HOURLY_WINDOW_SPEC})",
    )
    hours_back = expr(f"explode(sequence(0, if(step <= {max_step}, step - 1, 0)))")
    return lagged_df.withColumn("back", hours_back).select(
        "sensor_id",
        *named_columns(
            window_start=f"timestamp_seconds((hour - back) * {HOUR})",
            flow="if(back = 0, flow, flow + (previous - flow) * back / step)",
            records_count="if(back = 0, records_count, 0)",
            is_filled="back > 0",
        ),
    )


def smooth_level_and_trend(
    hours: DataFrame, level_weight: float = 0.5, trend_weight: float = 0.3
) -> DataFrame:
    """Apply Holt's exponential smoothing to each sensor's hourly series, resetting after a gap.

    The influence of the initial state decays geometrically, so each block of a long series is
    processed independently after a warm-up period. The warm-up is long enough for even the largest
    double to decay to a rounding error.
    """
    smooth = partial(
        _apply_holt_smoothing, level_weight=level_weight, trend_weight=trend_weight
    )
    smoothed = series_udf(smooth, _SMOOTHED_SCHEMA)("points")
    return (
        split_into_blocks(hours, _compute_warmup_hours(level_weight, trend_weight))
        .groupBy("sensor_id", "block")
        .agg(
            *named_columns(
                points="sort_array(collect_list(struct(hour, flow, is_own)))"
            )
        )
        .filter("element_at(points, -1).is_own")
        .withColumn("smoothed", smoothed)
        .selectExpr("sensor_id", "inline(arrays_zip(points, smoothed))")
        .filter("points.is_own")
        .select(
            "sensor_id",
            *named_columns(
                window_start=f"timestamp_seconds(points.hour * {HOUR})",
                avg_cars_per_hour="points.flow",
            ),
            "smoothed.*",
        )
    )


def _apply_holt_smoothing(
    offsets: np.ndarray,
    hours: np.ndarray,
    flows: np.ndarray,
    *_: np.ndarray,
    level_weight: float,
    trend_weight: float,
) -> tuple:
    """Apply Holt's recurrence, vectorised across all runs of consecutive hours in a batch."""
    is_consecutive = np.append(np.diff(hours, prepend=0) == 1, False)
    is_consecutive[offsets] = False
    forecast = np.zeros(len(flows))
    level = flows.copy()
    trend = np.zeros(len(flows))
    idx = np.flatnonzero(~is_consecutive[:-1])
    while len(idx := idx[is_consecutive[idx + 1]] + 1):
        forecast[idx] = level[idx - 1] + trend[idx - 1]
        correction = level_weight * (flows[idx] - forecast[idx])
        level[idx], trend[idx] = (
            forecast[idx] + correction,
            trend[idx - 1] + trend_weight * correction,
        )
    return (
        get_segment_ids(offsets),
        pa.array(forecast, mask=~is_consecutive[:-1]),
        level,
        trend,
    )


def _compute_warmup_hours(level_weight: float, trend_weight: float) -> int:
    """Return the steps the slowest-decaying mode needs to shrink any double to a rounding error."""
    if not (0 < level_weight <= 1 and 0 < trend_weight <= 1):
        raise ValueError("Smoothing weights must lie above 0 and at most at 1")
    trend_gain = level_weight * trend_weight
    transition = np.array(
        [[1 - level_weight, 1 - level_weight], [-trend_gain, 1 - trend_gain]]
    )
    decay = max(np.abs(np.linalg.eigvals(transition)).max(), 0.5)
    log_target_decay = math.log(sys.float_info.epsilon) - math.log(sys.float_info.max)
    return math.ceil(log_target_decay / math.log(decay))
