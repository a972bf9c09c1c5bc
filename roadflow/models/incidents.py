"""Detect drops in traffic flow and classify them as traffic events or sensor faults.

A sensor's *expected* flow is its baseline for that time of day and day type (weekday or weekend),
adjusted for the day's overall traffic level. The baseline accounts for the normal evening decline,
holidays and lasting level shifts, so none of them is reported as a drop.

All readings are aggregated by minute. A drop is a run of minutes well below the baseline. Its
cause is

* ``outage`` if the sensor reports outage values;
* ``stuck`` if it repeats one value;
* ``noisy`` if the readings in and around the drop are volatile;
* ``incident`` if traffic falls abruptly, stays low and recovers abruptly;
* ``gradual`` if it starts or ends gradually, as with slowly clearing congestion or baseline error.

Periods where a sensor has too little history for a baseline are reported as ``unjudged``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.clock import (
    HOUR,
    MINUTE,
    hour_of_day,
    is_weekend,
    utc_date,
    window_index,
)
from roadflow.functions.expressions import named_columns
from roadflow.functions.validity import MIN_LIVE_VALUE
from roadflow.operators.cleaning import filter_valid_readings
from roadflow.operators.moments import assign_windows
from roadflow.operators.runs import find_runs, first_value, last_value
from roadflow.operators.series import with_overlapping_blocks
from roadflow.schemas import WINDOW_KEY
from roadflow.sources.workspace import materialize

_LIVE_VALUE = f"if(value >= {MIN_LIVE_VALUE}D, value, NULL)"
_BLOCK_MINUTES = 10_000
_MINUTE_WINDOW_SPEC = "PARTITION BY sensor_id, block ORDER BY position"

# Volatility is averaged over this many non-empty minutes on either side.
_VOLATILITY_NEIGHBOURS = 3
# Cap each minute's fit error so that a single outlier cannot dominate the local volatility.
_MAX_FIT_ERROR = 0.5


@dataclass(frozen=True)
class FlowDropRules:
    """Thresholds for flow drop detection. Ratios are observed flow over expected flow."""

    # A drop lasts while minutes are below low_ratio and is reported if below alarm_ratio overall.
    low_ratio: float = 0.8
    alarm_ratio: float = 0.7
    major_ratio: float = 0.55
    severe_ratio: float = 0.4
    min_minutes: int = 10
    max_silent_minutes: int = 45
    # Readings are noisy if their mean relative deviation from the local level exceeds this.
    max_unrest: float = 0.17
    # Minimum number of comparable hours required for a baseline.
    min_peers: int = 3
    # A day with fewer live hours inherits the day effect of a neighbouring day that has enough.
    min_day_hours: int = 8


DEFAULT_RULES = FlowDropRules()


def detect_flow_drops(
    readings: DataFrame, rules: FlowDropRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per drop, from its first to its last low reading, with its ``cause``.

    ``flow_ratio`` is observed flow over expected flow, ``lost_vehicles`` is the shortfall, and
    ``hours_count`` is the number of hourly windows that the drop overlaps. The first two are null
    for an ``unjudged`` period.
    """
    minutes = _aggregate_by_minute(readings).join(
        _compute_hourly_baseline(readings, rules), list(WINDOW_KEY)
    )
    sum_aggs = dict.fromkeys(("low_minutes", "remaining", "expected", "unrest"), F.sum)
    boundary_aggs = {"fades_in": first_value, "fades_out": last_value}
    runs = find_runs(
        _with_state(minutes, rules),
        "sensor_id",
        wanted="state != 'normal'",
        max_step=rules.max_silent_minutes,
        carry={"started_at": F.min, "ended_at": F.max, **boundary_aggs, **sum_aggs},
    )
    is_drop = f"""length > 1 AND last_position - first_position >= {rules.min_minutes}
                  AND remaining < {rules.alarm_ratio} * expected"""
    cause = f"""CASE WHEN state != 'low' THEN state
                     WHEN unrest / length > {rules.max_unrest} THEN 'noisy'
                     WHEN fades_in OR fades_out THEN 'gradual' ELSE 'incident' END"""
    # Each non-empty minute represents the interval up to the next one.
    duration_hours = (
        "try_divide((last_position - first_position) * length, length - 1) / 60"
    )
    return runs.filter(f"state = 'unjudged' OR ({is_drop})").select(
        "sensor_id",
        "started_at",
        "ended_at",
        *named_columns(
            hours_count=window_index("ended_at") - window_index("started_at") + 1,
            flow_ratio="try_divide(remaining, expected)",
            lost_vehicles=f"try_divide(expected - remaining, low_minutes) * {duration_hours}",
            cause=cause,
        ),
    )


def detect_traffic_incidents(
    readings: DataFrame, rules: FlowDropRules = DEFAULT_RULES
) -> DataFrame:
    """Return traffic incidents, rated ``minor``, ``major`` or ``severe`` by ``flow_ratio``.

    ``unjudged_stretches`` counts the sensor's periods without a baseline, in which incidents
    cannot be detected; :func:`detect_flow_drops` lists them.
    """
    severity = f"""CASE WHEN flow_ratio < {rules.severe_ratio} THEN 'severe'
                        WHEN flow_ratio < {rules.major_ratio} THEN 'major' ELSE 'minor' END"""
    drops = materialize(detect_flow_drops(readings, rules))
    unjudged_counts = drops.groupBy("sensor_id").agg(
        *named_columns(unjudged_stretches="count_if(cause = 'unjudged')")
    )
    incidents = drops.filter("cause = 'incident'").drop("cause")
    return incidents.withColumn("severity", F.expr(severity)).join(
        unjudged_counts, "sensor_id"
    )


def _compute_hourly_baseline(readings: DataFrame, rules: FlowDropRules) -> DataFrame:
    """Compute the expected level and slope of log flow per sensor-hour, where history allows.

    The baseline uses medians so that drops and sensor faults do not bias it downwards.
    """
    peer_window = "OVER (PARTITION BY sensor_id, hour_of_day, is_weekend)"
    calendar_cols = named_columns(
        hour_of_day=hour_of_day("window_start"),
        is_weekend=is_weekend("window_start"),
        utc_date=utc_date("window_start"),
    )
    baseline_cols = named_columns(
        usual_level=f"if(count(level) {peer_window} >= {rules.min_peers}, median(level) {peer_window}, NULL)",
        usual_tilt=f"coalesce(median(tilt) {peer_window}, 0)",
    )
    slope = f"if(max(x) - min(x) >= {HOUR // 3}, regr_slope(log_value, x), NULL)"
    hourly_stats = (
        assign_windows(filter_valid_readings(readings))
        .withColumn("log_value", F.expr(f"ln({_LIVE_VALUE})"))
        .groupBy(*WINDOW_KEY)
        .agg(*named_columns(level="avg(log_value)", tilt=slope))
        .select("*", *calendar_cols)
        .select("*", *baseline_cols)
    )
    hourly_stats = materialize(hourly_stats)
    return hourly_stats.join(
        _compute_day_effects(hourly_stats, rules), ["sensor_id", "utc_date"]
    ).selectExpr(
        *WINDOW_KEY, "usual_level + day_effect AS expected_level", "usual_tilt"
    )


def _compute_day_effects(hourly_stats: DataFrame, rules: FlowDropRules) -> DataFrame:
    """Compute each sensor-day's offset from the sensor's baseline log level."""
    residual = "level - usual_level"
    median_residual = (
        f"if(count({residual}) >= {rules.min_day_hours}, median({residual}), NULL)"
    )
    forward_fill, backward_fill = (
        f"last(own, true) OVER (PARTITION BY sensor_id ORDER BY utc_date {direction})"
        for direction in ("ASC", "DESC")
    )
    daily_stats = hourly_stats.groupBy("sensor_id", "utc_date").agg(
        *named_columns(own=median_residual)
    )
    return daily_stats.withColumn(
        "day_effect", F.expr(f"coalesce({forward_fill}, {backward_fill}, 0)")
    )


def _aggregate_by_minute(readings: DataFrame) -> DataFrame:
    """Aggregate valid readings per sensor and minute. ``flow`` is 0 if all are outage values."""
    return (
        assign_windows(filter_valid_readings(readings))
        .groupBy(*WINDOW_KEY, window_index("measured_at", MINUTE).alias("position"))
        .agg(
            *named_columns(
                started_at="min(measured_at)",
                ended_at="max(measured_at)",
                flow=f"coalesce(avg({_LIVE_VALUE}), 0)",
                sole_value="if(min(value) = max(value), min(value), NULL)",
            )
        )
    )


def _with_state(minutes: DataFrame, rules: FlowDropRules) -> DataFrame:
    """Label each minute for :func:`find_runs` as ``normal``, ``low`` or a specific cause.

    A single outlier minute, such as a spike or a zero, does not interrupt a drop. The fit error
    (``misfit``) is a minute's deviation from its low neighbours, or else from the baseline. Blocks
    overlap by the maximum neighbour distance, so their boundaries do not affect the result.
    """

    def lead_within_gap(expr: str, offset: int) -> str:
        """Return SQL for ``expr`` at a row ``offset``, or null if the time gap is too large."""
        gap = f"abs(lead(position, {offset}) OVER ({_MINUTE_WINDOW_SPEC}) - position)"
        value = f"lead({expr}, {offset}) OVER ({_MINUTE_WINDOW_SPEC})"
        return f"if({gap} <= {abs(offset) * rules.max_silent_minutes}, {value}, NULL)"

    def is_gradual_change(neighbour: str) -> str:
        return f"(try_divide(flow, {neighbour}.flow) >= {rules.low_ratio}D) IS TRUE"

    seconds_from_mid_hour = f"(pmod(position, 60) - 29.5D) * {MINUTE}"
    is_low = f"(flow < {rules.low_ratio}D * expected) IS TRUE"
    minute = "struct(flow, sole_value, is_low, if(is_low, excess, NULL) AS depth)"
    state = """CASE WHEN expected IS NULL THEN 'unjudged'
                    WHEN NOT is_low AND (before.is_low AND after.is_low) IS NOT TRUE THEN 'normal'
                    WHEN flow = 0 AND 0 IN (before.flow, after.flow) THEN 'outage'
                    WHEN sole_value IN (before.sole_value, after.sole_value) THEN 'stuck'
                    ELSE 'low' END"""
    reference_level = "if(is_low, coalesce(before.depth, after.depth, 0), 0)"
    fit_error = f"nvl2(expected, least(abs(excess - {reference_level}), {_MAX_FIT_ERROR}D), NULL)"
    errors = [
        lead_within_gap("misfit", offset)
        for offset in range(-_VOLATILITY_NEIGHBOURS, _VOLATILITY_NEIGHBOURS + 1)
    ]
    error_sum = " + ".join(f"coalesce({error}, 0)" for error in errors)
    error_count = " + ".join(f"int({error} IS NOT NULL)" for error in errors)
    boundary_flags = {
        "fades_in": is_gradual_change("before"),
        "fades_out": is_gradual_change("after"),
    }
    overlap = (_VOLATILITY_NEIGHBOURS + 1) * rules.max_silent_minutes
    with_expected = minutes.withColumn(
        "expected",
        F.expr(f"exp(expected_level + usual_tilt * {seconds_from_mid_hour})"),
    )
    return (
        with_overlapping_blocks(
            with_expected, "position", _BLOCK_MINUTES, overlap, overlap
        )
        .select(
            "*", *named_columns(is_low=is_low, excess="ln(try_divide(flow, expected))")
        )
        .select(
            "*",
            *named_columns(
                before=lead_within_gap(minute, -1), after=lead_within_gap(minute, 1)
            ),
        )
        .select("*", *named_columns(state=state, misfit=fit_error, **boundary_flags))
        .withColumn("unrest", F.expr(f"try_divide({error_sum}, {error_count})"))
        .filter("is_own")
        .select(
            "sensor_id",
            "block",
            "position",
            "state",
            "started_at",
            "ended_at",
            "unrest",
            *boundary_flags,
            *named_columns(
                low_minutes="int(is_low)",
                remaining="if(is_low, flow, 0)",
                expected="if(is_low, expected, 0)",
            ),
        )
    )
