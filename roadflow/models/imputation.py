"""Imputation of hourly flow during outages that are too long for linear interpolation.

An hour's log flow is estimated as the sum of three components:

* the sensor's *profile* for that hour of day and day type;
* the *day effect* observed on that date across its most similar sensors and the whole network;
* its own *offset* from those two over the surrounding days, which tracks persistent level shifts.

None of them uses the sensor's readings from the target day. The same estimate can therefore be
computed for every observed hour, and the resulting residuals give the prediction interval.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, explode, expr

from roadflow.functions.clock import (
    DAY,
    HOUR,
    hour_of_day,
    is_weekend,
    add_seconds,
    window_index,
    window_start,
)
from roadflow.functions.expressions import named_columns
from roadflow.functions.validity import MIN_LIVE_VALUE
from roadflow.operators.cleaning import filter_valid_readings
from roadflow.operators.eras import with_era
from roadflow.operators.runs import find_runs
from roadflow.operators.series import HOURS_PER_WEEK
from roadflow.operators.similarity import daily_shapes, find_nearest_sensors
from roadflow.schemas import WINDOW_KEY
from roadflow.sources.workspace import materialize

_SENSOR_DAY_KEY = ["sensor_id", "day"]
_NUM_SIMILAR_SENSORS = 10
# Weight of the network-wide mean, as an equivalent number of similar sensors.
_NETWORK_WEIGHT = 5
_OFFSET_DAYS = 7
# Sensors with fewer residuals than this use the prediction interval pooled across all sensors.
_MIN_OWN_ERRORS = 2 * HOURS_PER_WEEK


def impute_outages(
    readings: DataFrame, min_gap_hours: int = 7, coverage: float = 0.9
) -> DataFrame:
    """Impute the flow, with a prediction interval, for each hour of a long gap in live readings.

    A sensor is in service from its first to its last valid reading of an era, including outage
    values, so outages of any duration are covered, even ongoing ones. The interval is intended to
    contain the true flow with probability ``coverage``. ``basis`` gives the source of the profile:
    ``same_kind_of_day``, ``any_day``, the sensor's overall ``mean``, or ``nothing`` if the sensor
    was never live, in which case all three flow columns are null.
    """
    grouped_readings = filter_valid_readings(readings).groupBy(
        "sensor_id", window_start("measured_at").alias("window_start")
    )
    live_flow = named_columns(
        flow=f"avg(value) FILTER (WHERE value >= {MIN_LIVE_VALUE})"
    )
    service_hours = with_era(materialize(grouped_readings.agg(*live_flow)))
    live_hours = service_hours.filter("flow IS NOT NULL")
    observed = live_hours.select(*WINDOW_KEY, *named_columns(level="ln(flow)"))
    missing = _find_missing_hours(service_hours, min_gap_hours)
    grid = materialize(
        _with_profile(observed.unionByName(missing, allowMissingColumns=True))
    )
    neighbours = find_nearest_sensors(daily_shapes(live_hours), _NUM_SIMILAR_SENSORS)
    estimates = grid.join(
        materialize(_compute_day_adjustments(grid, neighbours)), _SENSOR_DAY_KEY
    ).withColumn("estimate", expr("profile + adjustment"))

    tail_prob = (1 - coverage) / 2
    residual_quantiles_sql = f"percentile_approx(level - estimate, array({tail_prob}D, {1 - tail_prob}D), 1000)"
    sensor_intervals = (
        estimates.groupBy("sensor_id", "basis")
        .agg(*named_columns(own_band=residual_quantiles_sql, cases="count(level)"))
        .filter(f"cases >= {_MIN_OWN_ERRORS}")
    )
    pooled_intervals = estimates.groupBy("basis").agg(
        *named_columns(shared_band=residual_quantiles_sql)
    )
    return (
        estimates.filter("level IS NULL")
        .join(sensor_intervals, ["sensor_id", "basis"], "left")
        .join(broadcast(pooled_intervals), "basis")
        .withColumn("band", coalesce("own_band", "shared_band"))
        .select(
            *WINDOW_KEY,
            "outage_start",
            "outage_hours",
            *named_columns(
                imputed_flow="exp(estimate)",
                lower_flow="exp(estimate + if(band[0] > 0, 0, band[0]))",
                upper_flow="exp(estimate + if(band[1] < 0, 0, band[1]))",
            ),
            "basis",
            "similar_sensors",
        )
    )


def _find_missing_hours(service_hours: DataFrame, min_gap_hours: int) -> DataFrame:
    """Return one row per missing hour in gaps of at least ``min_gap_hours``.

    The hours just before and after each era count as live, to catch leading and trailing gaps.
    """
    hours = service_hours.select(
        "flow",
        *named_columns(
            service="struct(sensor_id, era)", position=window_index("window_start")
        ),
    )
    sentinels = hours.groupBy("service").agg(
        *named_columns(ends="array(min(position) - 1, max(position) + 1)")
    )
    live_positions = (
        hours.filter("flow IS NOT NULL")
        .select("service", "position")
        .union(sentinels.select("service", explode("ends")))
        .select(
            "*",
            *named_columns(
                state="true", block=f"floor(position / {4 * HOURS_PER_WEEK})"
            ),
        )
    )
    gap_columns = named_columns(
        outage_start=f"timestamp_seconds((last_position + 1) * {HOUR})",
        outage_hours="next_position - last_position - 1",
    )
    return (
        find_runs(live_positions, "service", max_step=1)
        .select("service.sensor_id", *gap_columns)
        .filter(f"outage_hours >= {min_gap_hours}")
        .withColumn("elapsed", expr("explode(sequence(0, outage_hours - 1))"))
        .withColumn("window_start", add_seconds("outage_start", f"elapsed * {HOUR}"))
        .drop("elapsed")
    )


def _leave_one_out_mean(column: str, window: str, shrinkage: int = 0) -> str:
    """Build SQL for the window mean of ``column`` excluding the current row, shrunk towards 0."""
    sum_sql = f"sum({column}) OVER ({window}) - coalesce({column}, 0)"
    count_sql = f"count({column}) OVER ({window}) - int({column} IS NOT NULL)"
    return f"try_divide({sum_sql}, {count_sql} + {shrinkage})"


def _with_profile(grid: DataFrame) -> DataFrame:
    hour_window = "PARTITION BY sensor_id, hour_of_day"
    calendar_columns = named_columns(
        day=window_index("window_start", DAY),
        hour_of_day=hour_of_day("window_start"),
        is_weekend=is_weekend("window_start"),
    )
    basis_sql = """CASE WHEN same_kind IS NOT NULL THEN 'same_kind_of_day'
                    WHEN any_day IS NOT NULL THEN 'any_day'
                    WHEN mean IS NOT NULL THEN 'mean' ELSE 'nothing' END"""
    sensor_means = (
        grid.filter("level IS NOT NULL")
        .groupBy("sensor_id")
        .agg(*named_columns(mean="avg(level)"))
    )
    return (
        grid.join(sensor_means, "sensor_id", "left")
        .select("*", *calendar_columns)
        .withColumn("any_day", expr(_leave_one_out_mean("level", hour_window)))
        .withColumn(
            "same_kind",
            expr(_leave_one_out_mean("level", f"{hour_window}, is_weekend")),
        )
        .withColumn("profile", coalesce("same_kind", "any_day", "mean"))
        .select(*grid.columns, "day", "profile", *named_columns(basis=basis_sql))
    )


def _compute_day_adjustments(grid: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Compute each sensor-day's day effect plus offset, and count the similar sensors with data."""
    excess_sql = "median(level - profile) FILTER (WHERE basis = 'same_kind_of_day')"
    daily_excess = materialize(
        grid.groupBy(_SENSOR_DAY_KEY).agg(*named_columns(excess=excess_sql))
    )
    network_totals = daily_excess.groupBy("day").agg(
        *named_columns(network_sum="sum(excess)", network_count="count(excess)")
    )
    neighbour_totals = (
        neighbours.join(
            daily_excess.withColumnRenamed("sensor_id", "neighbour_id"), "neighbour_id"
        )
        .groupBy(_SENSOR_DAY_KEY)
        .agg(*named_columns(similar_sum="sum(excess)", similar_sensors="count(excess)"))
    )
    network_mean_sql = "(network_sum - coalesce(excess, 0)) / (network_count - int(excess IS NOT NULL) + 1)"
    weighted_sum_sql = f"similar_sum + {_NETWORK_WEIGHT} * {network_mean_sql}"
    day_effect_sql = f"({weighted_sum_sql}) / (similar_sensors + {_NETWORK_WEIGHT})"
    window_frame = (
        f"RANGE BETWEEN {_OFFSET_DAYS} PRECEDING AND {_OFFSET_DAYS} FOLLOWING"
    )
    offset_sql = _leave_one_out_mean(
        "own", f"PARTITION BY sensor_id ORDER BY day {window_frame}", shrinkage=1
    )
    return (
        daily_excess.join(network_totals, "day")
        .join(neighbour_totals, _SENSOR_DAY_KEY, "left")
        .fillna(0, ["network_sum", "similar_sum", "similar_sensors"])
        .withColumn("day_effect", expr(day_effect_sql))
        .withColumn("own", expr("excess - day_effect"))
        .withColumn("adjustment", expr(f"day_effect + coalesce({offset_sql}, 0)"))
        .select(*_SENSOR_DAY_KEY, "similar_sensors", "adjustment")
    )
