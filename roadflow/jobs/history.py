"""Maintenance jobs for historical readings: quarantine, compaction and corrections."""

import logging
from collections import Counter
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from roadflow.functions.clock import utc_month
from roadflow.functions.expressions import named_columns
from roadflow.functions.validity import is_valid
from roadflow.operators.cleaning import (
    cast_readings,
    find_invalid_readings,
    filter_valid_readings,
)
from roadflow.schemas import READING_COLUMNS, READING_KEY, READINGS
from roadflow.sources.batches import Batch
from roadflow.sources.growing import AppendOnlyTable, KeyedTable
from roadflow.sources.parquet import MONTH_COLUMN, MonthlyTable
from roadflow.sources.table import Table
from roadflow.sources.workspace import cached

log = logging.getLogger(__name__)

CURRENT_READINGS = replace(
    READINGS,
    name="current_readings",
    columns={**READING_COLUMNS, "received_at": "timestamp", "origin": "string"},
)


def split_valid_from_invalid(
    readings: DataFrame, clean: Table, quarantine: Table
) -> tuple[int, int]:
    """Overwrite both tables and return their row counts, reconciled against the source."""
    clean.write(filter_valid_readings(readings), replace=True)
    quarantine.write(find_invalid_readings(readings), replace=True)
    total, valid, invalid = (
        df.count() for df in (readings, clean.read(), quarantine.read())
    )
    if valid + invalid != total:
        raise RuntimeError(
            f"Stored {valid} valid and {invalid} invalid rows out of {total}"
        )
    return valid, invalid


def compact_history(readings: DataFrame, target: MonthlyTable) -> DataFrame:
    """Deduplicate and rewrite readings by month, sensor and time, and return a monthly report.

    Only exact duplicates are dropped; invalid rows are kept. The report has row counts before and
    after, the sensor count, and the number of ``conflicting_keys`` that still have multiple values.

    The output is range-partitioned, so a high-volume sensor is spread across more files.
    """
    month = utc_month("measured_at").alias(MONTH_COLUMN)
    deduped_df = (
        readings.distinct()
        .select("*", month)
        .repartitionByRange(MONTH_COLUMN, *READING_COLUMNS)
    )
    target.write(deduped_df, replace=True)

    stats_before = readings.groupBy(month).agg(*named_columns(rows_before="count(*)"))
    is_conflict = "key_rows > 1 AND sensor_id IS NOT NULL AND measured_at IS NOT NULL"
    stats_after = (
        target.read()
        .groupBy(*READING_KEY)
        .agg(*named_columns(key_rows="count(*)"))
        .groupBy(month, "sensor_id")
        .agg(
            *named_columns(
                sensor_rows="sum(key_rows)", conflicts=f"count_if({is_conflict})"
            )
        )
        .groupBy(MONTH_COLUMN)
        .agg(
            *named_columns(
                rows_after="sum(sensor_rows)",
                sensors="count(sensor_id)",
                conflicting_keys="sum(conflicts)",
            )
        )
    )
    return stats_before.join(stats_after, MONTH_COLUMN, "full")


@dataclass(frozen=True)
class MergeSummary:
    inserted: int = 0
    updated: int = 0
    confirmed: int = 0
    rejected: int = 0


class CurrentReadings(KeyedTable):
    """Reading history with one value per sensor and timestamp, updated by upserts from the feed."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, CURRENT_READINGS)

    def load_history(self, readings: DataFrame) -> None:
        """Initialise the table with the maximum valid value per key. No-op if already loaded."""
        grouped = filter_valid_readings(readings).groupBy(*READING_KEY)
        aggs = named_columns(
            value="max(value)", received_at="timestamp(NULL)", origin="'history'"
        )
        self.upsert(grouped.agg(*aggs), number=0)

    def merge(self, feed: DataFrame) -> MergeSummary:
        """Upsert the latest record per key by ``received_at``, breaking ties by highest value.

        The merge is idempotent: a record never replaces an identical or newer one. The feed is
        scanned once, with each key's invalid rows grouped separately for the rejected count.
        """
        batch_id = self.next_number()
        aggs = named_columns(
            arrival="max(struct(received_at, value))", row_count="count(*)"
        )
        origin = """CASE WHEN value IS NULL THEN 'inserted'
                         WHEN value = arrival.value THEN 'confirmed' ELSE 'updated' END"""
        per_key_df = feed.groupBy(*READING_KEY, is_valid()).agg(*aggs)
        with cached(
            per_key_df.select(*READING_KEY, "arrival.*", "row_count")
        ) as latest_df:
            incoming_df = filter_valid_readings(latest_df).select(
                *READING_KEY, *named_columns(arrival="struct(received_at, value)")
            )
            existing_df = self.lookup(incoming_df.select(*READING_KEY))
            changes_df = (
                incoming_df.join(existing_df, list(READING_KEY), "left")
                .filter("received_at IS NULL OR arrival > struct(received_at, value)")
                .selectExpr(*READING_KEY, "arrival.*", f"{origin} AS origin")
            )
            self.upsert(changes_df, batch_id)
            written_df = self.changes(batch_id).selectExpr("origin", "1L AS row_count")
            rejected_df = find_invalid_readings(latest_df).selectExpr(
                "'rejected'", "row_count"
            )
            counts = (
                written_df.union(rejected_df)
                .groupBy("origin")
                .sum("row_count")
                .collect()
            )
        summary = MergeSummary(**dict(counts))
        log.info("Merged the feed: %s", summary)
        return summary

    def _current(self, merged: list[Batch], recent: list[Batch]) -> DataFrame:
        """Return the latest version of each key, deduplicating only the months that need it.

        Feeds mostly add new months, and all versions of a key share a month partition. The
        anti-join is therefore limited to corrected months, and ranking to months updated by
        multiple feeds.
        """
        feed_counts = Counter(part.month for part in recent)
        merged_months = {part.month for part in merged}
        unchanged = [part for part in merged if not feed_counts[part.month]]
        corrected = [part for part in merged if feed_counts[part.month] == 1]
        single_feed = [part for part in recent if feed_counts[part.month] == 1]
        multi_feed = (
            [p for p in parts if feed_counts[p.month] > 1] for parts in (merged, recent)
        )

        corrections_df = self.recent.scan(
            [part for part in single_feed if part.month in merged_months]
        )
        unmatched_df = (
            super()._current(corrected, []).join(corrections_df, self.key, "left_anti")
        )
        passthrough_df = (
            super()._current(unchanged, []).unionByName(self.recent.scan(single_feed))
        )
        return unmatched_df.unionByName(passthrough_df).unionByName(
            super()._current(*multi_feed)
        )


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read typed readings from Parquet files or a table written by a load, stream or upsert job."""
    parent, _, name = path.rstrip("/").rpartition("/")
    table = AppendOnlyTable(spark, parent or ".", replace(READINGS, name=name))
    if not table.next_number():
        return cast_readings(spark.read.parquet(path))
    if name == CURRENT_READINGS.name:
        return cast_readings(CurrentReadings(spark, parent or ".").read())
    return cast_readings(
        table.read() if table.snapshots.batches() else table.recent.read()
    )
