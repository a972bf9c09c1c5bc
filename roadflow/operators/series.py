"""Hourly and daily time series per sensor, with helpers for lookback windows.

Readings are aggregated to one row per sensor and hour, so high-volume sensors cause no data skew
downstream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from roadflow.functions.clock import (
    HOUR,
    add_seconds,
    utc_date,
    window_index,
    window_start,
)
from roadflow.functions.expressions import named_columns
from roadflow.operators.cleaning import filter_live_readings

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

# Window specification for the expressions passed to with_lookback_columns.
HOURLY_WINDOW_SPEC = "PARTITION BY sensor_id, block ORDER BY hour"


def hourly_flow(readings: DataFrame) -> DataFrame:
    """Return the mean ``flow`` and ``records_count`` of live readings per sensor and UTC hour."""
    return (
        filter_live_readings(readings)
        .groupBy("sensor_id", window_start("measured_at").alias("window_start"))
        .agg(*named_columns(flow="avg(value)", records_count="count(*)"))
    )


def aggregate_complete_days(hours: DataFrame, **aggregates: str | Column) -> DataFrame:
    """Compute ``aggregates`` per sensor and UTC day, dropping days with missing hours."""
    return (
        hours.groupBy("sensor_id", utc_date("window_start").alias("utc_date"))
        .agg(*named_columns(hours_count="count(*)", **aggregates))
        .filter(f"hours_count = {HOURS_PER_DAY}")
        .drop("hours_count")
    )


def expand_hour_keys(hours: DataFrame, min_offset: int, max_offset: int) -> DataFrame:
    """Expand each row into the keys from ``min_offset`` to ``max_offset`` hours after it."""
    offsets_df = hours.withColumn(
        "offset", expr(f"explode(sequence({min_offset}, {max_offset}))")
    )
    shifted_start = add_seconds("window_start", f"offset * {HOUR}")
    return offsets_df.select("sensor_id", shifted_start.alias("window_start"))


def split_into_blocks(hours: DataFrame, reach: int) -> DataFrame:
    """Split hourly series into numbered ``block``s that include the preceding ``reach`` hours.

    Blocks can be processed independently, regardless of series length. ``hour`` is the hour index,
    and ``is_own`` is false for overlap rows copied from the previous block.
    """
    indexed_df = hours.withColumn("hour", window_index("window_start"))
    return with_overlapping_blocks(
        indexed_df, "hour", 4 * max(reach, HOURS_PER_WEEK), reach, 0
    )


def with_overlapping_blocks(
    df: DataFrame, position_col: str, block_size: int, before: int, after: int
) -> DataFrame:
    """Assign rows to overlapping ``block``s of ``block_size`` positions.

    Each block also includes the ``before`` preceding and ``after`` following positions. These
    overlap rows are copies with ``is_own`` set to false.
    """
    own_block, first_block, last_block = (
        f"floor(({position_col} + {shift}) / {block_size})"
        for shift in (0, -after, before)
    )
    blocks_df = df.withColumn(
        "block", expr(f"explode(sequence({first_block}, {last_block}))")
    )
    return blocks_df.withColumn("is_own", expr(f"block = {own_block}"))


def with_lookback_columns(
    hours: DataFrame, reach: int, **window_exprs: str
) -> DataFrame:
    """Add expressions over ``HOURLY_WINDOW_SPEC`` that look back at most ``reach`` hours."""
    lookback_df = split_into_blocks(hours, reach).select(
        "*", *named_columns(**window_exprs)
    )
    return lookback_df.filter("is_own").drop("block", "is_own")


def lag_hours_sql(column: str, hours: int) -> str:
    """Return SQL for ``column`` exactly ``hours`` hours earlier, or null if that hour is missing.

    For use with :func:`with_lookback_columns`.
    """
    return f"first({column}) {lookback_frame_sql(hours, hours)}"


def lookback_frame_sql(max_lag: int, min_lag: int = 1) -> str:
    """Return the ``OVER`` clause for the frame from ``max_lag`` to ``min_lag`` hours earlier.

    For use with :func:`with_lookback_columns`.
    """
    return f"OVER ({HOURLY_WINDOW_SPEC} RANGE BETWEEN {max_lag} PRECEDING AND {min_lag} PRECEDING)"
