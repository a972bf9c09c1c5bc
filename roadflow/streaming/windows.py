"""Hourly metrics from the live feed, either updated as late readings arrive or finalized once."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from roadflow.functions.clock import HOUR, MICROS_PER_SECOND, MINUTE
from roadflow.functions.expressions import named_columns
from roadflow.functions.trend import TREND_THRESHOLD
from roadflow.jobs.incremental import HourlyResults
from roadflow.operators.cleaning import filter_valid_readings
from roadflow.operators.metrics import (
    compute_window_metrics,
    join_result_tables,
    with_calculated_at,
)
from roadflow.operators.moments import (
    MOMENT_COLUMNS,
    assign_windows,
    merge_moments,
    window_moments,
)
from roadflow.schemas import (
    AGGREGATES,
    FEED,
    METRICS,
    READINGS,
    REGRESSION,
    WINDOW_KEY,
    WINDOW_KEY_COLUMNS,
    TableSpec,
)
from roadflow.sources.batches import BatchTable
from roadflow.sources.growing import AppendOnlyTable, KeyedTable
from roadflow.sources.workspace import cached
from roadflow.streaming.job import StreamJob

OPEN_WINDOWS = TableSpec(
    "open_windows", WINDOW_KEY_COLUMNS | MOMENT_COLUMNS, WINDOW_KEY
)
CLOSED_WINDOWS = replace(METRICS, name="closed_windows")
LATE_READINGS = replace(READINGS, name="late_readings", columns=FEED.columns)

_MIN_TIMESTAMP = -(2**63) + 1
_END_LABEL = "end"


class LiveWindowMetrics(StreamJob):
    """Maintain both hourly result tables, upserting a window whenever it receives a reading."""

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = TREND_THRESHOLD
    ):
        super().__init__(spark, folder)
        self.hours = HourlyResults(spark, folder, threshold)
        self.aggregates = KeyedTable(spark, folder, AGGREGATES)
        self.regression = KeyedTable(spark, folder, REGRESSION)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.add(batch_df, batch_id)
        changed_df = with_calculated_at(self.hours.changes(batch_id), datetime.now(UTC))
        self.aggregates.upsert(changed_df, batch_id)
        self.regression.upsert(changed_df, batch_id)

    def read(self) -> DataFrame:
        tables = (self.aggregates, self.regression)
        return join_result_tables(
            *(table.read().drop("calculated_at") for table in tables)
        )


class ClosedWindows(StreamJob):
    """Publish each sensor-hour once, ``grace_seconds`` after it ends. Store late readings separately.

    Windows close based on the receiver's clock, the maximum ``received_at`` so far. A watermark on
    ``measured_at`` would let one sensor whose clock runs ahead close every sensor's windows early.
    The moments of the open windows are stored after each batch, labelled with the receiver's clock.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grace_seconds: int = 15 * MINUTE,
        threshold: float = TREND_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self.threshold = threshold
        self.open = BatchTable(spark, folder, OPEN_WINDOWS)
        self.closed = AppendOnlyTable(spark, folder, CLOSED_WINDOWS)
        self.late = AppendOnlyTable(spark, folder, LATE_READINGS)
        self._deadline = (
            f"unix_micros(window_start) + {(HOUR + grace_seconds) * MICROS_PER_SECOND}"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._has_ended():
            raise RuntimeError(
                "All hours have been closed; a further feed needs a new folder"
            )
        open_windows_df, previous_clock = self._state(before=batch_id)
        readings_df = assign_windows(filter_valid_readings(batch_df))
        is_on_time = expr(
            f"greatest(unix_micros(received_at), {previous_clock}) < {self._deadline}"
        )
        self.late.write(readings_df.filter(~is_on_time), batch_id)

        (current_clock,) = batch_df.selectExpr(
            f"greatest(max(unix_micros(received_at)), {previous_clock})"
        ).first()
        is_due = expr(f"{self._deadline} <= {current_clock}")
        batch_moments_df = window_moments(
            readings_df.filter(is_on_time).select(*READINGS.columns)
        )
        with cached(
            merge_moments(batch_moments_df.unionByName(open_windows_df))
        ) as moments_df:
            self._publish(moments_df.filter(is_due), batch_id)
            self.open.write_state(
                moments_df.filter(~is_due), batch_id, label=str(current_clock)
            )

    def close_all(self) -> None:
        """Publish all remaining open windows once the feed has permanently ended."""
        if self._has_ended():
            return
        batch_id = self.open.next_number()
        if self.late.next_number() > batch_id:
            raise RuntimeError("A batch is unfinished; catch up with the feed first")
        open_windows_df, _ = self._state(before=batch_id)
        self._publish(open_windows_df, batch_id, _END_LABEL)

    def read(self) -> DataFrame:
        """Return each closed window's on-time metrics and its count of late readings."""
        late_counts_df = (
            assign_windows(self.late.read())
            .groupBy(*WINDOW_KEY)
            .agg(*named_columns(late="count(*)"))
        )
        return (
            self.closed.read()
            .join(late_counts_df, list(WINDOW_KEY), "full")
            .select(
                *WINDOW_KEY,
                *named_columns(
                    on_time_count="coalesce(records_count, 0)",
                    late_count="coalesce(late, 0)",
                ),
                "avg_cars_per_hour",
                "slope_per_second",
                "trend_label",
            )
        )

    def _publish(
        self, moments_df: DataFrame, batch_id: int, label: str | None = None
    ) -> None:
        self.closed.write(
            compute_window_metrics(moments_df, threshold=self.threshold),
            batch_id,
            label,
        )

    def _state(self, before: int) -> tuple[DataFrame, int]:
        """Return the open windows and the receiver's clock (microseconds) before the given batch."""
        latest_batch = self.open.batches(before)[-1:]
        return self.open.scan(latest_batch), (
            int(latest_batch[0].label) if latest_batch else _MIN_TIMESTAMP
        )

    def _has_ended(self) -> bool:
        return _END_LABEL in self.closed.labels()
