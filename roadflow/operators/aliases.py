"""Find ids that are aliases of one physical sensor, based on the readings they share.

A self-join on readings would grow quadratically for a reading that many sensors share, such as a
default value after a clock reset. These lossless reductions avoid that:

* Readings reported by the same set of sensors form one *cohort*, weighted by its reading count.
* Sensors with identical cohort membership (``twins``) are represented by their smallest id.
* The remaining overlaps are counted on bitmaps, many sensors at a time (see :mod:`overlaps`).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from roadflow.functions.expressions import named_columns
from roadflow.operators.cleaning import filter_live_readings, filter_valid_readings
from roadflow.operators.graph import find_connected_components
from roadflow.operators.overlaps import TILE_SENSORS, find_spanning_links
from roadflow.schemas import READING_COLUMNS
from roadflow.sources.workspace import materialize

MIN_SHARED_READINGS = 20
_COPIES_PER_BATCH = 1_000_000


def find_alias_groups(
    readings: DataFrame,
    min_shared: int = MIN_SHARED_READINGS,
    tile_size: int = TILE_SENSORS,
) -> DataFrame:
    """Assign each sensor with a live reading to an alias group.

    ``group_id`` is the group's smallest id, and ``direct_links`` counts the ids linked to this one.
    Groups are the connected components of the link graph.

    Two ids are linked if they share at least ``min_shared`` distinct (timestamp, value) pairs.
    ``tile_size`` affects performance but never the result.
    """
    live_readings = filter_live_readings(readings).select(*READING_COLUMNS)
    members = materialize(_get_cohort_members(live_readings))
    identical_sensors = materialize(_group_identical_sensors(members))
    representatives = members.join(
        identical_sensors.filter("sensor_id = first_twin").drop("first_twin"),
        "sensor_id",
    )
    links = materialize(
        find_spanning_links(materialize(representatives), min_shared, tile_size)
    )
    components = find_connected_components(
        links.selectExpr("sensor_id AS a", "partner AS b")
    )

    representative_groups = (
        links.selectExpr("sensor_id AS first_twin", "sensor_id AS root", "links")
        .union(components.selectExpr("node", "root", "0L"))
        .groupBy("first_twin")
        .agg(*named_columns(group_id="min(root)", direct_links="sum(links) - 1"))
    )
    linked_sensors = identical_sensors.join(
        materialize(representative_groups), "first_twin"
    )
    group_sizes = materialize(
        linked_sensors.groupBy("group_id").agg(*named_columns(group_size="count(*)"))
    )
    return (
        live_readings.select("sensor_id")
        .distinct()
        .join(linked_sensors.join(group_sizes, "group_id"), "sensor_id", "left")
        .select(
            "sensor_id",
            *named_columns(
                group_id="coalesce(group_id, sensor_id)",
                group_size="coalesce(group_size, 1)",
                direct_links="coalesce(direct_links, 0)",
            ),
        )
    )


def merge_aliases(readings: DataFrame, groups: DataFrame) -> DataFrame:
    """Merge the valid readings of each :func:`find_alias_groups` group under its ``group_id``.

    A reading reported by several ids keeps the highest duplicate count of any single id.
    Only readings of aliased sensors are aggregated; all others pass through unchanged.
    """
    alias_mapping = materialize(
        groups.filter("group_size > 1").select("sensor_id", "group_id")
    )
    valid_readings = filter_valid_readings(readings).select(*READING_COLUMNS)
    merged = (
        valid_readings.join(alias_mapping, "sensor_id")
        .groupBy("group_id", *READING_COLUMNS)
        .count()
        .groupBy("group_id", "measured_at", "value")
        .agg(*named_columns(copies="max(count)"))
        # Restore duplicates with two explodes to keep the array size bounded.
        .withColumn("left", expr(f"explode(sequence(copies, 1, -{_COPIES_PER_BATCH}))"))
        .withColumn(
            "copy", expr(f"explode(sequence(1, least(left, {_COPIES_PER_BATCH})))")
        )
        .select("group_id", "measured_at", "value")
    )
    return valid_readings.join(alias_mapping, "sensor_id", "left_anti").union(merged)


def _get_cohort_members(live_readings: DataFrame) -> DataFrame:
    """Return one row per ``cohort`` and member sensor, with the cohort's ``weight``."""
    reading_key = ["measured_at", "value"]
    has_multiple_sensors = named_columns(is_shared="min(sensor_id) < max(sensor_id)")
    shared_keys = (
        live_readings.groupBy(reading_key)
        .agg(*has_multiple_sensors)
        .filter("is_shared")
    )
    shared_readings = materialize(
        live_readings.join(
            materialize(shared_keys), reading_key, "left_semi"
        ).distinct()
    )
    # Any one of a cohort's readings can serve as the join key to recover its members.
    representative_key = {
        name: f"min_by({name}, xxhash64({', '.join(reading_key)}))"
        for name in reading_key
    }
    cohorts = (
        shared_readings.groupBy(reading_key)
        .agg(*named_columns(senders=_set_fingerprint("sensor_id")))
        .groupBy("senders")
        .agg(*named_columns(weight="count(*)", **representative_key))
        .withColumn("cohort", monotonically_increasing_id())
        .drop("senders")
    )
    return shared_readings.join(materialize(cohorts), reading_key).drop(*reading_key)


def _group_identical_sensors(members: DataFrame) -> DataFrame:
    """Group sensors by cohort set, adding the group's min id (``first_twin``) and size (``twins``)."""
    fingerprints = members.groupBy("sensor_id").agg(
        *named_columns(cohorts=_set_fingerprint("cohort"))
    )
    groups = fingerprints.groupBy("cohorts").agg(
        *named_columns(first_twin="min(sensor_id)", twins="count(*)")
    )
    return fingerprints.join(groups, "cohorts").drop("cohorts")


def _set_fingerprint(column: str) -> str:
    """Return aggregate SQL for an order-independent 128-bit hash of a group of distinct values."""
    return f"bit_xor(xxhash64(1, {column})) || ':' || bit_xor(xxhash64(2, {column}))"
