"""Estimate the traffic volume lost to confirmed incidents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadflow.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    hour_of_day,
    is_weekend,
    window_index,
)
from roadflow.functions.expressions import named_columns
from roadflow.operators.cleaning import filter_live_readings
from roadflow.operators.series import HOURS_PER_WEEK, hourly_flow
from roadflow.sources.workspace import materialize

_SENSOR_HOUR = ["sensor_id", "hour"]
_SLOT_KEY = ["sensor_id", "hour_of_day", "is_weekend"]


def incident_impact(incidents: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the expected, observed and lost vehicle counts at each incident's sensor.

    An incident must have a sensor and end after it starts. Overlapping incidents each count in full.
    Incidents are split at hour boundaries, and a segment is included if it has a live reading and a
    baseline flow: the sensor's median for that hour of day and day type (weekday or weekend),
    excluding hours that overlap any incident. ``covered_hours`` is the total duration of the
    included segments. If there are none, the vehicle counts are null.
    """
    incidents = incidents.filter("sensor_id IS NOT NULL AND started_at < ended_at")
    calendar_cols = named_columns(
        hour=window_index("window_start"),
        hour_of_day=hour_of_day("window_start"),
        is_weekend=is_weekend("window_start"),
    )
    hours = materialize(
        hourly_flow(readings).select("sensor_id", "flow", *calendar_cols)
    )
    segments = materialize(_split_incidents_by_hour(incidents, hours))
    incident_free_hours = hours.join(segments, _SENSOR_HOUR, "left_anti")
    baseline = incident_free_hours.groupBy(_SLOT_KEY).agg(
        *named_columns(usual_flow="median(flow)")
    )
    totals = (
        segments.join(
            _observed_flows(segments, readings), [*_SENSOR_HOUR, "first", "end"]
        )
        .join(baseline, _SLOT_KEY)
        .withColumn("length", expr(f"(end - first) / {HOUR * MICROS_PER_SECOND}"))
        .groupBy("incident_id")
        .agg(
            *named_columns(
                covered="sum(length)",
                expected_vehicles="sum(length * usual_flow)",
                observed_vehicles="sum(length * flow)",
            )
        )
    )
    return incidents.join(totals, "incident_id", "left").selectExpr(
        "incident_id",
        "sensor_id",
        "severity",
        "coalesce(covered, 0D) AS covered_hours",
        "expected_vehicles",
        "observed_vehicles",
        "expected_vehicles - observed_vehicles AS lost_vehicles",
    )


def _split_incidents_by_hour(incidents: DataFrame, hours: DataFrame) -> DataFrame:
    """Split incidents into one segment per hour with readings, as ``[first, end)`` in microseconds.

    The join key is sensor and week, so an incident left open for years explodes to one row per
    week rather than one per hour.
    """
    start = "unix_micros(started_at)"
    end = "unix_micros(ended_at)"
    week_micros = HOURS_PER_WEEK * HOUR * MICROS_PER_SECOND
    weeks = f"explode(sequence(floor({start} / {week_micros}), floor({end} / {week_micros}))) AS week"
    by_week = hours.selectExpr("*", f"floor(hour / {HOURS_PER_WEEK}) AS week")
    bounds = named_columns(
        first=f"greatest({start}, hour * {HOUR * MICROS_PER_SECOND})",
        end=f"least({end}, (hour + 1) * {HOUR * MICROS_PER_SECOND})",
    )
    joined = incidents.selectExpr("*", weeks).join(by_week, ["sensor_id", "week"])
    return joined.select("incident_id", *_SLOT_KEY, "hour", *bounds).filter(
        "first < end"
    )


def _observed_flows(segments: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the mean live value per segment, deduplicating segments shared by several incidents."""
    intervals = segments.select(*_SENSOR_HOUR, "first", "end").distinct()
    return (
        filter_live_readings(readings)
        .withColumn("hour", window_index("measured_at"))
        .join(materialize(intervals), _SENSOR_HOUR)
        .filter("unix_micros(measured_at) >= first AND unix_micros(measured_at) < end")
        .groupBy(intervals.columns)
        .agg(*named_columns(flow="avg(value)"))
    )
