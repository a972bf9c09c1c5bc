"""Time series segmentation at change points. ``hours`` comes from :func:`series.hourly_flow`."""

from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from roadflow.functions.clock import HOUR, is_weekend, window_index
from roadflow.functions.expressions import named_columns
from roadflow.functions.segments import (
    find_first_true,
    lengths_to_offsets,
    get_segment_ids,
    reduce_segments,
    get_segment_positions,
)
from roadflow.functions.udfs import series_udf
from roadflow.operators.runs import find_hourly_runs, first_value, last_value
from roadflow.operators.series import HOURS_PER_WEEK, aggregate_complete_days
from roadflow.sources.workspace import materialize

# Deviations that differ by no more than this are treated as equal.
_TIE_TOLERANCE = 1e-9

_CHORD_KEY = ["sensor_id", "first", "last", "first_flow", "last_flow"]
_CHORD_SCHEMA = "first bigint, last bigint, first_flow double, last_flow double, max_deviation double"
_LEVEL_SCHEMA = "first_day int, last_day int, days_count bigint, typical_flow double"


def fit_linear_segments(
    hours: DataFrame, tolerance: float = 36.0, max_collected: int = 100_000
) -> DataFrame:
    """Approximate each contiguous hourly series by line segments (chords) within ``tolerance``.

    As in the Douglas-Peucker algorithm, a chord that exceeds the tolerance is split at the hour of
    maximum deviation. Series of up to ``max_collected`` hours are processed within one task. Longer
    series are first split by joins and aggregations until their parts fit that limit.
    """
    hours = materialize(hours.withColumn("hour", window_index("window_start")))
    oversized_keys = (
        hours.groupBy("sensor_id").count().filter(f"count > {max_collected}")
    )
    if oversized_keys.isEmpty():
        chords = _split_in_tasks(hours, ["sensor_id"], tolerance)
    else:
        short_series, long_series = (
            hours.join(oversized_keys, "sensor_id", how) for how in ("anti", "semi")
        )
        chords = _split_in_tasks(short_series, ["sensor_id"], tolerance).unionByName(
            _split_long_series(long_series, tolerance, max_collected)
        )
    endpoints = {
        f"{end}_hour": f"timestamp_seconds({end} * {HOUR})" for end in ("first", "last")
    }
    return chords.select(
        "sensor_id",
        *named_columns(**endpoints),
        "first_flow",
        "last_flow",
        "max_deviation",
    )


def _split_long_series(
    hours: DataFrame, tolerance: float, max_collected: int
) -> DataFrame:
    carry = {"first_flow": first_value, "last_flow": last_value}
    flows = hours.select("*", *named_columns(first_flow="flow", last_flow="flow"))
    endpoints = {
        "first": window_index("run_start"),
        "last": window_index("run_end") - 1,
    }
    chords = materialize(
        find_hourly_runs(flows, "true", carry).withColumns(endpoints).select(_CHORD_KEY)
    )

    is_long = f"last - first >= {max_collected}"
    must_split = f"max_deviation > {tolerance + _TIE_TOLERANCE}D"
    split_expr = (
        "stack(2, first, cut, first_flow, cut_flow, cut, last, cut_flow, last_flow)"
    )
    short_chords = [chords.filter(f"NOT {is_long}")]
    final_chords = []
    while not chords.filter(is_long).isEmpty():
        evaluated = materialize(
            _find_split_points(_join_chords_to_hours(chords.filter(is_long), hours))
        )
        chords = (
            evaluated.filter(must_split)
            .selectExpr("sensor_id", split_expr)
            .toDF(*_CHORD_KEY)
        )
        final_chords.append(
            evaluated.filter(f"NOT {must_split}").drop("cut", "cut_flow")
        )
        short_chords.append(chords.filter(f"NOT {is_long}"))
    remaining = _join_chords_to_hours(reduce(DataFrame.union, short_chords), hours)
    return reduce(
        DataFrame.unionByName,
        final_chords,
        _split_in_tasks(remaining, _CHORD_KEY, tolerance),
    )


def _join_chords_to_hours(chords: DataFrame, hours: DataFrame) -> DataFrame:
    """Range-join chords to the hours they span, binned by week to avoid join key skew."""
    weeks = f"sequence(floor(first / {HOURS_PER_WEEK}), floor(last / {HOURS_PER_WEEK}))"
    binned_hours = hours.withColumn("week", expr(f"floor(hour / {HOURS_PER_WEEK})"))
    binned_chords = chords.withColumn("week", expr(f"explode({weeks})"))
    return binned_hours.join(binned_chords, ["sensor_id", "week"]).filter(
        "hour BETWEEN first AND last"
    )


def _find_split_points(points: DataFrame) -> DataFrame:
    interpolated = (
        "first_flow + (last_flow - first_flow) / (last - first) * (hour - first)"
    )
    deviations = points.withColumn(
        "miss", expr(f"if(hour < last, abs(flow - ({interpolated})), 0)")
    )
    max_deviations = deviations.groupBy(_CHORD_KEY).agg(
        *named_columns(max_deviation="max(miss)")
    )
    return (
        deviations.join(materialize(max_deviations), _CHORD_KEY)
        .filter(f"miss >= max_deviation - {_TIE_TOLERANCE}")
        .groupBy(max_deviations.columns)
        .agg(*named_columns(cut="min(hour)", cut_flow="min_by(flow, hour)"))
    )


def _split_in_tasks(
    hours: DataFrame, group_cols: list[str], tolerance: float
) -> DataFrame:
    chords_udf = series_udf(partial(_fit_chords, tolerance=tolerance), _CHORD_SCHEMA)
    series = hours.groupBy(group_cols).agg(
        *named_columns(points="sort_array(collect_list(struct(hour, flow)))")
    )
    return series.select("sensor_id", inline(chords_udf("points")))


def _fit_chords(
    offsets: np.ndarray, hours: np.ndarray, flows: np.ndarray, tolerance: float
) -> tuple:
    """Run Douglas-Peucker splitting, vectorized over all chords in a batch."""
    series_ids = get_segment_ids(offsets)
    breaks = np.flatnonzero((np.diff(hours) != 1) | (np.diff(series_ids) != 0))
    first = np.append(0, breaks + 1)
    last = np.append(breaks, len(hours) - 1)
    first, last = first[first < last], last[first < last]
    final_last = np.zeros(len(hours), int)
    final_deviation = np.zeros(len(hours))
    while len(first):
        chord_offsets = lengths_to_offsets(last - first - 1)
        chord_ids = get_segment_ids(chord_offsets)
        step = get_segment_positions(chord_offsets) + 1
        slopes = (flows[last] - flows[first]) / (last - first)
        deviations = np.abs(
            flows[first[chord_ids] + step]
            - flows[first[chord_ids]]
            - slopes[chord_ids] * step
        )
        max_deviations = reduce_segments(deviations, chord_offsets, np.maximum)
        final_last[first], final_deviation[first] = last, max_deviations
        must_split = max_deviations > tolerance + _TIE_TOLERANCE
        splits = (
            first
            + 1
            + find_first_true(
                deviations >= max_deviations[chord_ids] - _TIE_TOLERANCE, chord_offsets
            )
        )[must_split]
        first = np.append(first[must_split], splits)
        last = np.append(splits, last[must_split])
    first = np.flatnonzero(final_last)
    last = final_last[first]
    return (
        series_ids[first],
        hours[first],
        hours[last],
        flows[first],
        flows[last],
        final_deviation[first],
    )


def fit_level_segments(
    hours: DataFrame, min_days: int = 3, min_gain: float = 0.05
) -> DataFrame:
    """Split each sensor's complete working days into segments with a constant traffic level.

    Uses binary segmentation of the log daily flow: a segment is split where the sum of squared
    deviations drops most, if it drops by over ``min_gain`` and each side has at least ``min_days``.
    Each sensor is first aggregated to one value per working day (about 2 kB a year regardless of
    its reading count), and sensors are segmented in parallel.
    """
    levels_udf = series_udf(
        partial(_levels, min_days=min_days, min_gain=min_gain), _LEVEL_SCHEMA
    )
    return (
        aggregate_complete_days(
            hours.filter(~is_weekend("window_start")), level="ln(avg(flow))"
        )
        .groupBy("sensor_id")
        .agg(
            *named_columns(
                days="sort_array(collect_list(struct(unix_date(utc_date) AS day, level)))"
            )
        )
        .select("sensor_id", inline(levels_udf("days")))
        .select(
            "sensor_id",
            *named_columns(
                first_date="date_from_unix_date(first_day)",
                last_date="date_from_unix_date(last_day)",
            ),
            "days_count",
            "typical_flow",
        )
    )


def _levels(
    offsets: np.ndarray,
    days: np.ndarray,
    levels: np.ndarray,
    min_days: int,
    min_gain: float,
) -> tuple:
    """Run binary segmentation, vectorized over all segments in a batch."""
    boundaries = [offsets]
    start = offsets[:-1]
    end = offsets[1:]
    while len(start):
        segment_offsets = lengths_to_offsets(end - start)
        segment_ids = get_segment_ids(segment_offsets)
        left_count = get_segment_positions(segment_offsets) + 1
        values = levels[start[segment_ids] + left_count - 1]
        count = (end - start)[segment_ids]
        # Residuals sum to 0 within each segment, so one cumulative sum works for all segments.
        residuals = np.nan_to_num(
            values - reduce_segments(values, segment_offsets)[segment_ids] / count,
            neginf=0,
        )
        gains = np.cumsum(residuals) ** 2 * count / (left_count * (count - left_count))
        gains[(left_count < min_days) | (count - left_count < min_days)] = 0
        max_gains = reduce_segments(gains, segment_offsets, np.maximum)
        must_split = max_gains > min_gain
        splits = (
            start
            + 1
            + find_first_true(
                gains >= max_gains[segment_ids] * (1 - 1e-12), segment_offsets
            )
        )[must_split]
        boundaries.append(splits)
        start = np.append(start[must_split], splits)
        end = np.append(splits, end[must_split])
    boundaries = np.unique(np.concatenate(boundaries))
    first = boundaries[:-1]
    last = boundaries[1:] - 1
    count = np.diff(boundaries)
    typical_flow = np.exp(reduce_segments(levels, boundaries) / count)
    return get_segment_ids(offsets)[first], days[first], days[last], count, typical_flow
