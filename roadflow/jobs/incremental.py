"""Incrementally update hourly results from new and late readings without rescanning history."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadflow.functions.clock import day_range_predicate, utc_date
from roadflow.functions.trend import TREND_THRESHOLD
from roadflow.operators.metrics import compute_window_metrics
from roadflow.operators.moments import MOMENT_COLUMNS, merge_moments, window_moments
from roadflow.schemas import METRICS, WINDOW_KEY
from roadflow.sources.growing import KeyedTable
from roadflow.sources.workspace import cached

_STATE_COLUMNS = {**MOMENT_COLUMNS, "refreshes": "bigint"}

HOURLY_RESULTS = replace(
    METRICS, name="hourly_results", columns=METRICS.columns | _STATE_COLUMNS
)


class HourlyResults(KeyedTable):
    """Metrics per sensor-hour, stored with the moments needed for incremental updates.

    ``refreshes`` counts the batches that changed an hour after the initial load.
    """

    def __init__(
        self, spark: SparkSession, parent: str, threshold: float = TREND_THRESHOLD
    ):
        super().__init__(spark, parent, HOURLY_RESULTS)
        self.threshold = threshold

    def load_history(self, readings: DataFrame) -> None:
        """Write the historical results as the first batch. No-op if already loaded."""
        if "history" in self.labels():
            return
        if self.next_number():
            raise ValueError("The history must be loaded before any increment")
        self._store(window_moments(readings, refreshes="0L"), 0, "history")

    def add(self, readings: DataFrame, batch_id: int, label: str | None = None) -> None:
        """Merge ``readings`` as batch ``batch_id``, rewriting only the affected hours."""
        moments = window_moments(readings, refreshes="1L")
        if batch_id == 0:
            self._store(moments, batch_id, label)
        else:
            with cached(moments):
                existing_df = self.lookup(moments.select(*WINDOW_KEY), before=batch_id)
                combined_df = moments.unionByName(existing_df.select(moments.columns))
                self._store(
                    merge_moments(combined_df, refreshes="sum(refreshes)"),
                    batch_id,
                    label,
                )

    def restate(
        self, readings: DataFrame, batch_id: int, label: str | None = None
    ) -> None:
        """Overwrite the affected hours with results computed only from ``readings``."""
        self._store(window_moments(readings, refreshes="0L"), batch_id, label)

    def _store(self, moments: DataFrame, batch_id: int, label: str | None) -> None:
        state_columns = [name for name in _STATE_COLUMNS if name not in METRICS.columns]
        self.upsert(
            compute_window_metrics(
                moments, threshold=self.threshold, keep=state_columns
            ),
            batch_id,
            label,
        )


def refresh_from_feed(
    results: HourlyResults, feed: DataFrame, before: date = date.max
) -> list[date]:
    """Apply one increment per UTC arrival date and return the dates applied.

    Each stored batch is also the checkpoint for its day, so a restart cannot apply a day twice.
    A day must therefore be complete when applied: on a live feed, pass today as ``before``.
    """
    applied = set(results.labels())
    arrival_days = feed.select(utc_date("received_at")).distinct().collect()
    pending = sorted(
        day
        for (day,) in arrival_days
        if day < before and day.isoformat() not in applied
    )
    for day in pending:
        epoch_day = (day - date(1970, 1, 1)).days
        increment = feed.filter(
            day_range_predicate("received_at", epoch_day, epoch_day + 1)
        )
        results.add(increment, results.next_number(), day.isoformat())
    return pending
