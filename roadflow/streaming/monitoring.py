"""Live feed monitoring: data quality, outages and sensor status."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    expr,
    lit,
    struct,
    unix_micros,
    when,
)

from roadflow.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    window_index,
    window_start,
)
from roadflow.functions.expressions import named_columns
from roadflow.functions.validity import is_outage, is_valid
from roadflow.operators.cleaning import filter_valid_readings
from roadflow.operators.quality import SOURCE_COUNTS, quality_outcome
from roadflow.schemas import AUDIT_LOG, FEED, TableSpec
from roadflow.sources.batches import BatchTable
from roadflow.sources.growing import KeyedTable
from roadflow.streaming.job import AggregatingJob, StreamJob

HOURLY_CHECKS = TableSpec(
    "hourly_quality_checks",
    {"arrival_hour": "timestamp", **AUDIT_LOG.columns},
    ("arrival_hour",),
    time_column="arrival_hour",
)
OUTAGE_SESSIONS = TableSpec(
    "outage_sessions",
    {
        "sensor_id": "bigint",
        "first_at": "timestamp",
        "last_at": "timestamp",
        "readings": "bigint",
    },
    ("sensor_id", "first_at"),
    time_column="first_at",
)
LATEST_READINGS = replace(FEED, name="latest_readings", sort_key=("sensor_id",))
RECEIVER_CLOCK = TableSpec("receiver_clock", {"heard_at": "timestamp"}, ("heard_at",))


class HourlyQualityChecks(AggregatingJob):
    """Maintain one audit row per UTC arrival hour. A failed check does not stop the job."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.checks = KeyedTable(spark, folder, HOURLY_CHECKS)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        arrival_hour = window_start("received_at").alias("arrival_hour")
        return stream_df.groupBy(arrival_hour).agg(*named_columns(**SOURCE_COUNTS))

    def store(self, changed_df: DataFrame, batch_id: int) -> None:
        outcomes_df = changed_df.select("arrival_hour", *quality_outcome())
        self.checks.upsert(
            outcomes_df.withColumn("checked_at", current_timestamp()), batch_id
        )

    def read(self) -> DataFrame:
        return self.checks.read().drop("checked_at")


class LatestSensorReadings(AggregatingJob):
    """Track each sensor's latest valid reading. A late, older reading never overwrites it."""

    def __init__(self, spark: SparkSession, folder: str, silent_after: int = 3 * HOUR):
        super().__init__(spark, folder)
        self.silent_after = silent_after
        self.latest = KeyedTable(spark, folder, LATEST_READINGS)
        self.clock = BatchTable(spark, folder, RECEIVER_CLOCK)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        valid_reading = when(is_valid(), struct("measured_at", "received_at", "value"))
        agg_exprs = named_columns(
            newest=F.max(valid_reading), heard_at="max(received_at)"
        )
        return stream_df.groupBy("sensor_id").agg(*agg_exprs)

    def store(self, changed_df: DataFrame, batch_id: int) -> None:
        latest_df = changed_df.filter("newest IS NOT NULL").select(
            "sensor_id", "newest.*"
        )
        self.latest.upsert(latest_df, batch_id)
        arrival_times_df = changed_df.select("heard_at").union(
            self._clock(before=batch_id)
        )
        self.clock.write_state(
            arrival_times_df.agg(*named_columns(heard_at="max(heard_at)")), batch_id
        )

    def read(self) -> DataFrame:
        """Classify each sensor as ``silent``, ``outage`` or ``live`` as of the latest arrival."""
        age_micros = unix_micros(self._clock().scalar()) - unix_micros("measured_at")
        status = when(
            age_micros > self.silent_after * MICROS_PER_SECOND, "silent"
        ).when(is_outage(), "outage")
        return self.latest.read().withColumn("sensor_status", status.otherwise("live"))

    def _clock(self, before: int | None = None) -> DataFrame:
        return self.clock.scan(self.clock.batches(before)[-1:])


class OutageSessions(StreamJob):
    """Sessionize each sensor's outage readings, grouping those less than ``gap_seconds`` apart.

    A late reading can extend a stored session or merge two, in which case one is retracted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = 30 * MINUTE
    ):
        super().__init__(spark, folder)
        self.gap_seconds = gap_seconds
        self.sessions = KeyedTable(spark, folder, OUTAGE_SESSIONS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = named_columns(
            first_at="min(measured_at)", last_at="max(measured_at)", readings="count(*)"
        )
        # Readings in the same tumbling window of gap_seconds always belong to the same session.
        incoming_df = (
            filter_valid_readings(batch_df)
            .filter(is_outage())
            .groupBy("sensor_id", window_index("measured_at", self.gap_seconds))
            .agg(*agg_exprs)
            .select(*OUTAGE_SESSIONS.columns, lit(True).alias("is_new"))
        )
        existing_df = self.sessions.lookup(
            incoming_df.select("sensor_id"), before=batch_id
        )
        candidates_df = self._within_reach(existing_df, incoming_df)
        updates_df = self._merged(
            incoming_df.union(candidates_df.withColumn("is_new", lit(False)))
        )
        self.sessions.upsert(
            updates_df, batch_id, withdraw=expr("first_at != session_start")
        )

    def read(self) -> DataFrame:
        return self.sessions.read()

    def _within_reach(
        self, existing_df: DataFrame, incoming_df: DataFrame
    ) -> DataFrame:
        """Return stored sessions that share a day with an incoming session padded by the gap."""

        def explode_days(sessions_df: DataFrame, padding: int) -> DataFrame:
            start = f"unix_seconds(first_at) - {padding}"
            end = f"unix_seconds(last_at) + {padding}"
            days = f"sequence(floor(({start}) / {DAY}), floor(({end}) / {DAY}))"
            return sessions_df.selectExpr("*", f"explode({days}) AS day")

        incoming_days_df = explode_days(incoming_df, self.gap_seconds)
        candidates_df = explode_days(existing_df, 0).join(
            incoming_days_df, ["sensor_id", "day"], "left_semi"
        )
        return candidates_df.drop("day").distinct()

    def _merged(self, partial_sessions_df: DataFrame) -> DataFrame:
        """Merge partial sessions and return those that gained readings.

        Each has a row keyed by its own start and by the start of every stored session merged into it.
        """
        window_spec = "PARTITION BY sensor_id ORDER BY first_at, is_new"
        prev_max_end = f"max(last_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        within_gap = f"unix_micros(first_at) - unix_micros({prev_max_end}) < {self.gap_seconds * MICROS_PER_SECOND}"
        return (
            partial_sessions_df.withColumn(
                "opens_at", expr(f"if({within_gap}, NULL, first_at)")
            )
            .withColumn("session_start", expr(f"max(opens_at) OVER ({window_spec})"))
            .withColumns(
                {
                    name: expr(
                        f"{agg_expr} OVER (PARTITION BY sensor_id, session_start)"
                    )
                    for name, agg_expr in (
                        ("last_at", "max(last_at)"),
                        ("readings", "sum(readings)"),
                        ("has_changed", "bool_or(is_new)"),
                    )
                }
            )
            .filter("has_changed AND (opens_at IS NOT NULL OR NOT is_new)")
        )
