"""Decompose hourly flow into trend, weekly seasonality and remainder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod

from roadflow.functions.clock import HOUR, window_index
from roadflow.functions.expressions import named_columns
from roadflow.operators.series import HOURS_PER_WEEK, with_overlapping_blocks

_HALF_WEEK = HOURS_PER_WEEK // 2
_BLOCK_HOURS = 16 * HOURS_PER_WEEK


def decompose_weekly(hourly_flow: DataFrame, iterations: int = 5) -> DataFrame:
    """Decompose :func:`series.hourly_flow` multiplicatively into trend, seasonality and remainder.

    On a log scale, each iteration estimates the trend as a centred one-week moving average of the
    deseasonalised series, then the seasonality as the mean detrended value per hour of the week.
    Missing hours are not imputed. ``adjusted_flow`` is the seasonally adjusted flow.
    """
    points = hourly_flow.select(
        "sensor_id",
        "flow",
        *named_columns(hour=window_index("window_start"), level="ln(flow)"),
    ).withColumn("hour_of_week", pmod("hour", lit(HOURS_PER_WEEK)))
    trends = _with_trend(points.withColumn("season", lit(0.0)))
    for _ in range(iterations - 1):
        trends = _with_trend(_with_season(trends))
    return _with_season(trends).select(
        "sensor_id",
        *named_columns(
            window_start=f"timestamp_seconds(hour * {HOUR})",
            avg_cars_per_hour="flow",
            trend_flow="exp(trend)",
            seasonal_factor="exp(season)",
            adjusted_flow="flow / exp(season)",
            remainder_factor="flow / exp(season) / exp(trend)",
        ),
    )


def _with_season(points: DataFrame) -> DataFrame:
    """Add the seasonal component. Window partitions stay small, growing by one row per week."""
    season_window = "PARTITION BY sensor_id, hour_of_week"
    return points.withColumn(
        "season", expr(f"avg(level - trend) OVER ({season_window})")
    )


def _with_trend(points: DataFrame) -> DataFrame:
    """Add the moving-average trend by differencing running sums, which Spark computes in one pass."""

    def rolling_sql(aggregate: str) -> str:
        window_prefix = "PARTITION BY sensor_id, block ORDER BY hour RANGE BETWEEN UNBOUNDED PRECEDING AND"
        preceding_total = (
            f"{aggregate} OVER ({window_prefix} {_HALF_WEEK + 1} PRECEDING)"
        )
        return f"({aggregate} OVER ({window_prefix} {_HALF_WEEK} FOLLOWING) - coalesce({preceding_total}, 0))"

    blocks = with_overlapping_blocks(
        points, "hour", _BLOCK_HOURS, _HALF_WEEK, _HALF_WEEK
    )
    trend = expr(f"{rolling_sql('sum(level - season)')} / {rolling_sql('count(*)')}")
    return (
        blocks.withColumn("trend", trend)
        .filter("is_own")
        .drop("block", "is_own", "season")
    )
