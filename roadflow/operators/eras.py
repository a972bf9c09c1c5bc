"""Separate the network's real operating periods from timestamps caused by faulty clocks.

A gap in a single sensor's data is inconclusive, regardless of its length. When the whole network
has no readings for a year, however, the readings on either side belong to different *eras*, and no
outage spans both. An era that overlaps 1970 comes from clocks that were reset to the Unix epoch.
"""

from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, percentile

from roadflow.functions.clock import HOUR, WEEK, window_index
from roadflow.sources.table import create_literal_df
from roadflow.sources.workspace import materialize

_PERIOD = 4 * WEEK
_PERIODS_PER_YEAR = 13
# Hours with at most this fraction of the typical sensor count are treated as outside the archive.
_STRAY_SENSOR_RATIO = 0.25
# If this many hours of the following week still have data, assume the network shrank instead.
_SUSTAINED_HOURS = 48


def with_era(sensor_hours: DataFrame) -> DataFrame:
    """Add an ``era`` column to the sensor-hours and drop those that come from reset clocks."""
    period = window_index("window_start", _PERIOD)
    # Safe to collect and broadcast: there are only 13 periods per year.
    periods = sorted(
        index for (index,) in sensor_hours.select(period).distinct().collect()
    )
    era_by_period = dict.fromkeys(periods[:1], 0)
    for previous, current in pairwise(periods):
        era_by_period[current] = era_by_period[previous] + (
            current - previous > _PERIODS_PER_YEAR
        )
    reset_eras = {
        era for index, era in era_by_period.items() if abs(index) < _PERIODS_PER_YEAR
    }
    valid_periods = [
        (index, era) for index, era in era_by_period.items() if era not in reset_eras
    ]
    eras = create_literal_df(
        sensor_hours.sparkSession, valid_periods, "period bigint, era int"
    )
    return (
        sensor_hours.withColumn("period", period)
        .join(broadcast(eras), "period")
        .drop("period")
    )


def find_archive_end(sensor_hours: DataFrame) -> datetime | None:
    """Return the end of the network's last active hour, or None if there are no sensor-hours.

    Hours with few sensors and isolated active hours are attributed to clocks running ahead.
    """
    hourly_counts = materialize(
        sensor_hours.groupBy(window_index("window_start").alias("hour")).count()
    )
    end = None
    while (hour := _find_last_active_hour(hourly_counts)) is not None:
        end = datetime.fromtimestamp((hour + 1) * HOUR, UTC)
        hourly_counts = hourly_counts.filter(f"hour > {hour}")
        if (
            hourly_counts.filter(f"hour <= {hour + WEEK // HOUR}").count()
            < _SUSTAINED_HOURS
        ):
            break
    return end


def _find_last_active_hour(hourly_counts: DataFrame) -> int | None:
    typical_count = hourly_counts.select(
        percentile("count", 0.5, col("count"))
    ).scalar()
    active_hours = hourly_counts.filter(
        col("count") > _STRAY_SENSOR_RATIO * typical_count
    )
    next_hours = active_hours.selectExpr("hour + 1 AS hour", "true AS follows")
    last_hour_sql = "coalesce(max(hour) FILTER (WHERE follows), max(hour))"
    return (
        active_hours.join(next_hours, "hour", "left")
        .selectExpr(last_hour_sql)
        .first()[0]
    )
