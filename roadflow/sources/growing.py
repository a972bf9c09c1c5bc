"""Batch tables for long-running incremental jobs, where cost scales with the size of each batch.

Batches are partitioned by month, so lookups can prune partitions. Batches written since the last
*snapshot* are periodically compacted into a new one, which touches only the affected months.

Superseded partitions are retained for in-flight readers until the next snapshot is due, then
deleted if the same run wrote them. Folders from previous runs are never deleted;
:meth:`AppendOnlyTable.superseded` lists those that are safe to delete.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, lit, row_number

from roadflow.functions.clock import DAY, day_range_predicate, utc_month, window_index
from roadflow.schemas import TableSpec
from roadflow.sources import files
from roadflow.sources.batches import Batch, BatchTable
from roadflow.sources.parquet import repartition_by_month

SNAPSHOT_INTERVAL = 100

_MAX_TIME_RANGES = 32


class AppendOnlyTable:
    """An append-only table. Snapshots compact small batches, rewriting each row only once."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        spec: TableSpec,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        self.spec = spec
        self.recent = BatchTable(spark, base_path, spec, by_month=True)
        snapshot_spec = replace(spec, name="snapshots")
        self.snapshots = BatchTable(
            spark, self.recent.folder, snapshot_spec, by_month=True
        )
        self.snapshot_every = snapshot_every

    def next_number(self) -> int:
        return self.recent.next_number()

    def labels(self) -> list[str]:
        return self.recent.labels()

    def write(self, df: DataFrame, number: int, label: str | None = None) -> None:
        """Write batch ``number``. It is excluded from snapshots while it can still be replayed."""
        self.recent.write(df, number, label)
        if number and number % self.snapshot_every == 0:
            self.expire()
            self.snapshot(before=number)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or those preceding batch ``before``, which must follow the last snapshot."""
        return self.recent.scan(self._parts(before))

    def read_days_of(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Read a superset of the stored rows for the UTC days in ``df``, pruning other months."""
        partitions = self._parts(before)
        time_column = self.spec.time_column
        if not partitions or time_column not in df.columns:
            return self.recent.scan(partitions)
        # Safe to collect: there is at most one row per calendar day.
        days_df = df.select(
            window_index(time_column, DAY), utc_month(time_column)
        ).dropna()
        month_by_day = dict(days_df.distinct().collect())
        months = set(month_by_day.values())
        pruned_df = self.recent.scan(
            [part for part in partitions if part.month in months]
        )
        return pruned_df.filter(build_day_filter(time_column, sorted(month_by_day)))

    def snapshot(self, before: int | None = None) -> None:
        """Compact the batches since the last snapshot, optionally only those below ``before``."""
        compacted, recent = self._merged_and_recent(before)
        if recent:
            df = self._merge(compacted, recent)
            time_column = self.spec.time_column
            df = (
                repartition_by_month(df, time_column)
                if time_column
                else df.hint("rebalance")
            )
            self.snapshots.write(df, recent[-1].number)

    def expire(self) -> None:
        """Delete the superseded folders written by this run."""
        active_partitions = self._parts()
        for table in (self.recent, self.snapshots):
            table.expire(active_partitions)

    def superseded(self) -> list[str]:
        """List the partition folders that are no longer read."""
        active = set(self._parts())
        stored = (
            table.months_of(table.batches()) for table in (self.recent, self.snapshots)
        )
        return [
            part.folder
            for partitions in stored
            for part in partitions
            if part not in active
        ]

    def _merge(self, compacted: list[Batch], recent: list[Batch]) -> DataFrame:
        """Return the rows for the snapshot that supersedes ``recent``."""
        return self.recent.scan(recent)

    def _parts(self, before: int | None = None) -> list[Batch]:
        compacted, recent = self._merged_and_recent(before)
        return compacted + recent

    def _merged_and_recent(self, before: int | None) -> tuple[list[Batch], list[Batch]]:
        """Return the active month partitions of committed snapshots and of subsequent batches."""
        spark = self.snapshots.spark
        snapshots = [
            batch
            for batch in self.snapshots.batches(before)
            if files.is_complete(spark, batch.folder)
        ]
        last_compacted = snapshots[-1].number if snapshots else -1
        batches = [
            batch
            for batch in self.recent.batches(before)
            if batch.number > last_compacted
        ]
        return self.snapshots.months_of(snapshots), self.recent.months_of(batches)


class KeyedTable(AppendOnlyTable):
    """A merge-on-read table with one row per sort key, updated by batches of upserts and deletes.

    Upserts write only changed rows, and reads resolve the latest version of each key. A snapshot
    holds the current rows of each changed month. The time column, if any, must be part of the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        spec: TableSpec,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        columns = {**spec.columns, "batch_number": "bigint", "is_withdrawn": "boolean"}
        super().__init__(
            spark, base_path, replace(spec, columns=columns), snapshot_every
        )
        self.spec = spec
        self.key = list(spec.sort_key)

    def upsert(
        self,
        df: DataFrame,
        number: int,
        label: str | None = None,
        withdraw: Column | None = None,
    ) -> None:
        """Upsert a batch with unique keys. Rows matching ``withdraw`` are written as tombstones."""
        is_withdrawn = lit(False) if withdraw is None else withdraw
        version_columns = {
            "batch_number": expr(f"{number}L"),
            "is_withdrawn": is_withdrawn,
        }
        self.write(df.withColumns(version_columns), number, label)

    def read(self, before: int | None = None) -> DataFrame:
        return self._present(self._current(*self._merged_and_recent(before)))

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the current rows matching ``keys_df``, which has some or all of the key columns."""
        matched_df = self.read_days_of(keys_df, before).join(
            keys_df, keys_df.columns, "left_semi"
        )
        return self._present(self._newest(matched_df))

    def changes(self, number: int) -> DataFrame:
        """Return the rows inserted or updated by the latest batch, given its ``number``."""
        return self._present(self.recent.read_batch(number))

    def _merge(self, compacted: list[Batch], recent: list[Batch]) -> DataFrame:
        """Merge the changed months.

        Tombstones are retained for one snapshot so that a fully deleted month still appears in it.
        """
        changed_months = {part.month for part in recent}
        return self._current(
            [part for part in compacted if part.month in changed_months], recent
        )

    def _merged_and_recent(self, before: int | None) -> tuple[list[Batch], list[Batch]]:
        """Keep only the latest snapshot of each month, treating batch 0 as a snapshot."""
        compacted, recent = super()._merged_and_recent(before)
        initial = self.recent.months_of(
            [batch for batch in self.recent.batches(before) if batch.number == 0]
        )
        latest_by_month = {part.month: part for part in initial + compacted}
        return list(latest_by_month.values()), [
            part for part in recent if part.number > 0
        ]

    def _current(self, compacted: list[Batch], recent: list[Batch]) -> DataFrame:
        """Apply recent changes to the compacted base.

        The base is only anti-joined on the changed keys, so it is not shuffled if there are few.
        """
        base_df = self.recent.scan(compacted).filter("NOT is_withdrawn")
        if not recent:
            return base_df
        changes_df = self.recent.scan(recent)
        return base_df.join(changes_df, self.key, "left_anti").unionByName(
            self._newest(changes_df)
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.key).orderBy(desc("batch_number"))
        ranked_df = versions_df.withColumn("age", row_number().over(newest_first))
        return ranked_df.filter("age = 1").drop("age")

    def _present(self, versions_df: DataFrame) -> DataFrame:
        return versions_df.filter("NOT is_withdrawn").select(*self.spec.columns)


def build_day_filter(time_column: str, days: Sequence[int]) -> Column:
    """Build a predicate for Parquet pushdown that covers the given sorted UTC day indexes.

    Days are merged into a bounded number of ranges, excluding the longest gaps between them.
    """
    if not days:
        return lit(False)
    gaps = [
        (day + 1, next_day)
        for day, next_day in zip(days, days[1:])
        if next_day > day + 1
    ]
    longest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_TIME_RANGES - 1]
    bounds = sorted(
        [days[0], *(bound for gap in longest_gaps for bound in gap), days[-1] + 1]
    )
    ranges = zip(bounds[::2], bounds[1::2])
    return expr(
        " OR ".join(
            day_range_predicate(time_column, start, end) for start, end in ranges
        )
    )
