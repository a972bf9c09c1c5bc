"""Sensor health reports: data coverage, outages, stuck values, reporting gaps and lateness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence, trunc, when

from roadflow.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    utc_date,
    window_index,
    window_start,
)
from roadflow.functions.expressions import named_columns
from roadflow.functions.validity import MIN_LIVE_VALUE, is_valid
from roadflow.operators.cleaning import require_sensors, filter_valid_readings
from roadflow.operators.eras import with_era
from roadflow.operators.ordering import running_maximum, values_at_ranks
from roadflow.operators.packs import pack_seconds, unpack_seconds
from roadflow.operators.runs import find_runs
from roadflow.sources.workspace import materialize

_SECOND_BIT = "shiftleft(1L, int(unix_seconds(measured_at) & 63))"
_RUN_SPAN = {
    "first_at": "timestamp_micros(first_position)",
    "last_at": "timestamp_micros(last_position)",
    "times_count": "length",
}


def sensor_inventory(readings: DataFrame) -> DataFrame:
    """Return the row counts and time range of each sensor, ordered by id.

    ``total_rows`` counts all of a sensor's rows. The other counts and the first and last timestamps
    cover only its valid readings.

    Raises ``NoSensorsError`` if there are no sensors.
    """
    counts = {
        "total_rows": "count(*)",
        "valid_rows": "count(measured_at)",
        "outage_rows": f"count(measured_at) FILTER (WHERE value < {MIN_LIVE_VALUE})",
    }
    sensor_readings = require_sensors(readings).filter("sensor_id IS NOT NULL")
    valid_times = sensor_readings.withColumn(
        "measured_at", when(is_valid(), col("measured_at"))
    )
    return (
        _build_time_bitmasks(valid_times, **counts, last_at="max(measured_at)")
        .groupBy("sensor_id")
        .agg(
            *named_columns(
                **{name: f"sum({name})" for name in counts},
                distinct_times="coalesce(sum(bit_count(seen)), 0)",
                first_at="min(first_at)",
                last_at="max(last_at)",
            )
        )
        .orderBy("sensor_id")
    )


def outage_episodes(readings: DataFrame) -> DataFrame:
    """Return each sensor's runs of consecutive outage values, with their recovery times.

    A timestamp is in outage if its maximum value is an outage value. Only a live timestamp ends an
    episode, not a reporting gap. ``recovered_at`` is that timestamp, or null for an ongoing outage.

    Only bitmasks are shuffled. In buckets without an outage, each bitmask is reduced to its first
    timestamp.
    """
    live_mask = f"bit_or(if(value >= {MIN_LIVE_VALUE}, {_SECOND_BIT}, 0L))"
    has_outage = "bool_or(live != seen) OVER (PARTITION BY sensor_id, block, stretch)"
    set_bits = "filter(sequence(0L, 63L), bit -> getbit(seen, int(bit)) = 1)"
    bits = f"if(has_outage, {set_bits}, array(unix_seconds(first_at) & 63))"
    points = (
        _build_time_bitmasks(filter_valid_readings(readings), live=live_mask)
        .withColumn("block", window_index("first_at", DAY))
        .repartition("sensor_id", "block")
        .withColumn("has_outage", expr(has_outage))
        .withColumn("bit", expr(f"explode({bits})"))
        .select(
            "sensor_id",
            "block",
            *named_columns(
                position=f"(stretch * 64 + bit) * {MICROS_PER_SECOND} + fraction",
                state="getbit(live, int(bit)) = 0",
            ),
        )
    )
    return find_runs(points, "sensor_id", wanted="state").select(
        "sensor_id",
        *named_columns(**_RUN_SPAN, recovered_at="timestamp_micros(next_position)"),
    )


def _build_time_bitmasks(readings: DataFrame, **aggregates: str) -> DataFrame:
    """Encode each sensor's timestamps as a ``seen`` bitmask per 64-second bucket.

    This preserves every distinct timestamp while reducing per-second data 64-fold before the
    shuffle. Timestamps with a different sub-second ``fraction`` get separate bitmasks.
    """
    bucket_key = named_columns(
        stretch="shiftright(unix_seconds(measured_at), 6)",
        fraction=f"pmod(unix_micros(measured_at), {MICROS_PER_SECOND})",
    )
    return readings.groupBy("sensor_id", *bucket_key).agg(
        *named_columns(
            seen=f"bit_or({_SECOND_BIT})", first_at="min(measured_at)", **aggregates
        )
    )


def find_stuck_runs(readings: DataFrame, min_run_length: int = 5) -> DataFrame:
    """Find runs in which a sensor repeated one live value, which could be mistaken for steady flow.

    If a timestamp has several values, the maximum is used.
    """
    fraction = named_columns(
        fraction=f"pmod(unix_micros(measured_at), {MICROS_PER_SECOND})"
    )
    packs = pack_seconds(
        filter_valid_readings(readings), *fraction, state="max({value})"
    )
    blocks = packs.withColumn("block", expr(f"floor(pack_start / {DAY})"))
    seconds = unpack_seconds(blocks.repartition("sensor_id", "block"), "state")
    points = seconds.withColumn(
        "position", expr(f"second * {MICROS_PER_SECOND} + fraction")
    )
    runs = find_runs(points, "sensor_id", f"state >= {MIN_LIVE_VALUE}", min_run_length)
    return runs.select("sensor_id", *named_columns(**_RUN_SPAN, stuck_value="state"))


def reporting_gaps(
    readings: DataFrame, max_gap_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds`` between a sensor's consecutive valid readings.

    ``empty_hours`` counts the clock hours that fall entirely inside a gap and so have no window.

    Such a gap cannot fit inside a slot of ``max_gap_seconds``, so only each slot's first and last
    second are shuffled. Slots are compared within blocks first, and only block boundaries and
    detected gaps are passed to the cross-block comparison.
    """
    slots = (
        filter_valid_readings(readings)
        .select("sensor_id", *named_columns(second="unix_seconds(measured_at)"))
        .groupBy("sensor_id", *named_columns(slot=f"floor(second / {max_gap_seconds})"))
        .agg(*named_columns(first="min(second)", last="max(second)"))
    )
    in_block = "OVER (PARTITION BY sensor_id, floor(slot / 1024) ORDER BY slot)"
    across_blocks = (
        "OVER (PARTITION BY sensor_id, if(is_edge, NULL, slot) ORDER BY slot)"
    )
    is_gap = f"first - previous > {max_gap_seconds}"
    return (
        slots.select(
            "*",
            *named_columns(
                previous=f"lag(last) {in_block}", next=f"lead(first) {in_block}"
            ),
        )
        .withColumn("is_edge", expr("previous IS NULL OR next IS NULL"))
        .filter(f"is_edge OR {is_gap}")
        .withColumn("previous", expr(f"coalesce(previous, lag(last) {across_blocks})"))
        .filter(is_gap)
        .select(
            "sensor_id",
            *named_columns(
                gap_start="timestamp_seconds(previous)",
                gap_end="timestamp_seconds(first)",
                gap_seconds="first - previous",
                empty_hours=f"greatest(floor(first / {HOUR}) - floor(previous / {HOUR}) - 1, 0)",
            ),
        )
    )


def monthly_availability(readings: DataFrame) -> DataFrame:
    """Count live, outage and silent hours per sensor and month, and compute availability.

    A sensor is expected to report in every hour from its first to its last valid reading of an era
    (see :mod:`eras`), so gaps count across month boundaries and a month without readings still has
    a row. An hour is live if it has any live reading, and in outage if it has only outage values.
    """

    def truncate_to_month(time_col: str) -> Column:
        return trunc(utc_date(time_col), "month")

    by_hour = filter_valid_readings(readings).groupBy(
        "sensor_id", window_start("measured_at").alias("window_start")
    )
    hours = with_era(
        materialize(
            by_hour.agg(*named_columns(is_live=f"max(value) >= {MIN_LIVE_VALUE}"))
        )
    )
    months = sequence(
        truncate_to_month("first"), truncate_to_month("last"), expr("INTERVAL 1 MONTH")
    )
    start = f"greatest(unix_seconds(first), unix_date(month) * {DAY}L)"
    end = (
        f"least(unix_seconds(last) + {HOUR}, unix_date(add_months(month, 1)) * {DAY}L)"
    )
    expected = (
        hours.groupBy("sensor_id", "era")
        .agg(*named_columns(first="min(window_start)", last="max(window_start)"))
        .withColumn("month", explode(months))
        .select(
            "sensor_id",
            "month",
            *named_columns(expected=f"({end} - {start}) div {HOUR}"),
        )
    )
    observed = hours.groupBy(
        "sensor_id", truncate_to_month("window_start").alias("month")
    ).agg(
        *named_columns(
            live_hours="count_if(is_live)", outage_hours="count_if(NOT is_live)"
        )
    )
    return (
        expected.join(observed, ["sensor_id", "month"], "left")
        .fillna(0, ["live_hours", "outage_hours"])
        .selectExpr(
            *observed.columns,
            "expected - live_hours - outage_hours AS silent_hours",
            "live_hours / expected AS availability",
        )
    )


def lateness_profile(feed: DataFrame) -> DataFrame:
    """Summarise arrival delays, in seconds, and out-of-order rows per sensor.

    Use this to decide how long a window must stay open. Rows are counted regardless of their value.
    ``early_rows`` were received before they were measured, which suggests a clock running ahead.

    A row is out of order if a row measured later was received before it. The quantiles are exact.
    """
    arrivals = (
        feed.filter("sensor_id IS NOT NULL AND measured_at IS NOT NULL")
        .select("sensor_id", "received_at", "measured_at")
        .withColumn(
            "delay", expr("(unix_micros(received_at) - unix_micros(measured_at)) / 1e6")
        )
    )
    # Break ties by event time, so rows received together are never out of order among themselves.
    in_arrival_order = running_maximum(
        arrivals.groupBy(arrivals.columns).agg(*named_columns(copies="count(*)")),
        ["sensor_id"],
        ["received_at", "measured_at"],
        "measured_at",
    )
    conditions = {
        "total_rows": "true",
        "early_rows": "delay < 0",
        "over_minute_rows": f"delay > {MINUTE}",
        "over_hour_rows": f"delay > {HOUR}",
        "out_of_order_rows": "max_before > measured_at",
    }
    counts = in_arrival_order.groupBy("sensor_id").agg(
        *named_columns(
            **{name: f"sum(if({cond}, copies, 0))" for name, cond in conditions.items()}
        )
    )
    quantiles = values_at_ranks(
        arrivals.withColumn("copies", lit(1)),
        ["sensor_id"],
        "delay",
        "copies",
        median_delay="(total + 1) div 2",
        p99_delay="(total * 99 + 99) div 100",
    )
    return counts.join(quantiles, "sensor_id")
