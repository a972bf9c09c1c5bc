"""Append-only Parquet tables with exactly-once writes of numbered batches.

Each batch is a subfolder that becomes visible only after its write commits. Rerunning an
interrupted job is safe: committed batches are skipped and an incomplete batch is rewritten.
Committed files are immutable. Concurrent writers are not supported.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadflow.functions.clock import UNDATED, utc_month
from roadflow.schemas import TableSpec
from roadflow.sources import files
from roadflow.sources.parquet import MONTH_COLUMN, replace_parquet
from roadflow.sources.table import create_literal_df

_BATCH_FOLDER_PATTERN = re.compile(r"batch-(\d+)(?:-([\w-]+))?")


@dataclass(frozen=True)
class Batch:
    """A committed batch, or one of its partitions if ``month`` is set."""

    number: int
    label: str | None
    folder: str
    month: str | None = None


class BatchTable:
    """An append-only table stored at ``<base_path>/<spec.name>``.

    With ``by_month``, each batch is partitioned by UTC month.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        spec: TableSpec,
        by_month: bool = False,
    ):
        self.spark = spark
        self.spec = spec
        self.folder = f"{base_path}/{spec.name}"
        self.by_month = by_month
        self._made_in_this_run: set[str] = set()

    def batches(self, before: int | None = None) -> list[Batch]:
        """List committed batches, oldest first, optionally only those numbered below ``before``.

        A batch starts only after all lower-numbered batches have committed, so only the last
        folder and folders that share a batch number need a ``_SUCCESS`` marker check.
        """
        matches = map(
            _BATCH_FOLDER_PATTERN.fullmatch,
            files.list_entry_names(self.spark, self.folder, "batch-*"),
        )
        all_batches = [
            Batch(int(m[1]), m[2], f"{self.folder}/{m[0]}") for m in matches if m
        ]
        attempt_counts = Counter(batch.number for batch in all_batches)

        def is_committed(batch: Batch) -> bool:
            known_committed = (
                batch is not all_batches[-1] and attempt_counts[batch.number] == 1
            )
            return known_committed or files.is_complete(self.spark, batch.folder)

        candidates = (
            batch for batch in all_batches if before is None or batch.number < before
        )
        return list(filter(is_committed, candidates))

    def next_number(self) -> int:
        return max((batch.number + 1 for batch in self.batches()), default=0)

    def labels(self) -> list[str]:
        """Return the labels of committed batches, which track what has already been loaded."""
        return [batch.label for batch in self.batches() if batch.label]

    def write(self, df: DataFrame, number: int, label: str | None = None) -> None:
        """Write ``df`` as batch ``number``, unless that batch is already committed."""
        name = f"batch-{number:010d}" + (f"-{label}" if label else "")
        if not _BATCH_FOLDER_PATTERN.fullmatch(name):
            raise ValueError(f"{label!r} cannot label a batch")
        folder = f"{self.folder}/{name}"
        if not files.is_complete(self.spark, folder):
            sort_cols = dict.fromkeys(
                filter(None, (self.spec.time_column, *self.spec.sort_key))
            )
            df = df.select(*self.spec.columns)
            if self.by_month:
                time_column = self.spec.time_column
                month = utc_month(time_column) if time_column else lit(UNDATED)
                sorted_df = df.withColumn(MONTH_COLUMN, month).sortWithinPartitions(
                    MONTH_COLUMN, *sort_cols
                )
                replace_parquet(sorted_df, folder, MONTH_COLUMN)
            else:
                replace_parquet(df.sortWithinPartitions(*sort_cols), folder)
            self._made_in_this_run.add(folder)

    def months_of(self, batches: Sequence[Batch]) -> list[Batch]:
        """List the month partitions of the given batches."""
        return [
            Batch(
                batch.number,
                batch.label,
                f"{batch.folder}/{name}",
                name.partition("=")[2],
            )
            for batch in batches
            for name in files.list_entry_names(
                self.spark, batch.folder, f"{MONTH_COLUMN}=*"
            )
        ]

    def expire(self, active_partitions: Sequence[Batch]) -> None:
        """Delete month partitions written by this instance that are not in ``active_partitions``.

        An emptied batch folder is also deleted, unless it is labeled, batch 0 or the latest batch,
        since those folder names serve as table metadata.
        """
        batches = self.batches()
        for batch in (
            batch for batch in batches if batch.folder in self._made_in_this_run
        ):
            partitions = self.months_of([batch])
            expired = [part for part in partitions if part not in active_partitions]
            keep_folder = batch.label or batch.number == 0 or batch is batches[-1]
            if expired == partitions:
                self._made_in_this_run.remove(batch.folder)
            for target in (
                [batch] if expired == partitions and not keep_folder else expired
            ):
                self._remove(target)

    def write_state(self, df: DataFrame, number: int, label: str | None = None) -> None:
        """Write a full state snapshot that supersedes all earlier batches.

        The previous batch is retained for replay. Older ones are deleted if this instance wrote them.
        """
        self.write(df, number, label)
        for batch in self.batches(before=number)[:-1]:
            if batch.folder in self._made_in_this_run:
                self._made_in_this_run.remove(batch.folder)
                self._remove(batch)

    def read(self, before: int | None = None) -> DataFrame:
        return self.scan(self.batches(before))

    def read_batch(self, number: int) -> DataFrame:
        return self.scan([batch for batch in self.batches() if batch.number == number])

    def scan(self, batches: Sequence[Batch]) -> DataFrame:
        if not batches:
            return create_literal_df(self.spark, [], self.spec.ddl)
        reader = self.spark.read.schema(self.spec.ddl).option(
            "recursiveFileLookup", True
        )
        with files.tuned_for_many_files(self.spark):
            return reader.parquet(*(batch.folder for batch in batches))

    def _remove(self, target: Batch) -> None:
        fs, hadoop_path = files.resolve_path(self.spark, target.folder)
        fs.delete(hadoop_path, True)
