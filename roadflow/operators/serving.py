"""Dashboard queries over the two result tables."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from roadflow.functions.expressions import named_columns

# Default dashboard filters.
DEFAULT_SENSORS = (3, 4, 5)
DEFAULT_FROM = datetime(2022, 8, 1, tzinfo=UTC)
DEFAULT_TO = datetime(2022, 8, 7, tzinfo=UTC)


def time_series(
    results: DataFrame,
    column: str,
    sensors: Sequence[int] = DEFAULT_SENSORS,
    time_from: datetime = DEFAULT_FROM,
    time_to: datetime = DEFAULT_TO,
) -> DataFrame:
    """Return a ``column`` series per sensor for windows starting in the inclusive time range."""
    return (
        _filter_sensors(results, sensors)
        .filter(col("window_start").between(time_from, time_to))
        .select(
            *named_columns(
                time="window_start", metric="'sensor_' || sensor_id", value=column
            )
        )
        .orderBy("time", "metric")
    )


def trend_distribution(
    regression: DataFrame, sensors: Sequence[int] = DEFAULT_SENSORS
) -> DataFrame:
    """Count the selected sensors' windows per trend label over all time, most frequent first."""
    return (
        _filter_sensors(regression, sensors)
        .groupBy("trend_label")
        .agg(*named_columns(windows_count="count(*)"))
        .orderBy(desc("windows_count"), "trend_label")
    )


def windows_processed(
    regression: DataFrame, sensors: Sequence[int] = DEFAULT_SENSORS
) -> DataFrame:
    """Count the selected sensors' windows over all time, returning one row even for zero."""
    return _filter_sensors(regression, sensors).agg(
        *named_columns(windows_count="count(*)")
    )


def _filter_sensors(results: DataFrame, sensors: Sequence[int]) -> DataFrame:
    return results.filter(col("sensor_id").isin(list(sensors)))
