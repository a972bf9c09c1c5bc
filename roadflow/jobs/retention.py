"""Tiered retention: keep recent months raw and roll up older months into hourly summaries."""

import logging
from collections.abc import Collection
from dataclasses import replace
from datetime import date
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadflow.functions.clock import DAY, utc_date, window_start
from roadflow.functions.expressions import named_columns
from roadflow.jobs.incremental import HourlyResults
from roadflow.operators.cleaning import filter_valid_readings
from roadflow.operators.moments import (
    flow_statistics,
    merge_moments,
    rebase_moments,
    window_moments,
    with_linear_fit,
)
from roadflow.schemas import READINGS, WINDOW_KEY, TableSpec
from roadflow.sources import files
from roadflow.sources.batches import BatchTable
from roadflow.sources.parquet import MonthlyTable, find_non_empty_paths
from roadflow.sources.table import create_literal_df

log = logging.getLogger(__name__)

DELIVERIES = replace(READINGS, name="delivered_readings")
SUMMARISED_FILES = TableSpec(
    "summarised_files", {"file": "string", "restates": "boolean"}, ("file",)
)

_CUTOFF_LABEL = "before-"


class TieredHistory:
    """Valid readings in two tiers: raw from a cutoff on, and one summary per sensor-hour before it.

    The raw tier is the ``archive`` plus any later ``deliveries``. Raw files are listed in a
    manifest before they are summarised, and the manifest takes effect once the summaries are
    written. Only those files are excluded from reads or purged, so each reading is always counted
    exactly once, even if a step is interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.archive = MonthlyTable.under(spark, folder, READINGS)
        self.deliveries = BatchTable(spark, folder, DELIVERIES, by_month=True)
        self.summaries = HourlyResults(spark, folder)
        self.summarised_files = BatchTable(spark, folder, SUMMARISED_FILES)

    def cutoff(self) -> date | None:
        """Return the first day retained in the raw tier, or None before the first roll-up."""
        cutoffs = [
            label.removeprefix(_CUTOFF_LABEL) for label in self.summaries.labels()
        ]
        return date.fromisoformat(max(cutoffs)) if cutoffs else None

    def load_history(self, readings: DataFrame) -> None:
        """Initialise the archive with the valid readings. No-op if already loaded."""
        if not files.is_complete(self.spark, self.archive.folder):
            self.archive.write(filter_valid_readings(readings), replace=True)

    def add(self, readings: DataFrame, label: str) -> None:
        """Ingest readings once per ``label``, merging any before the cutoff into the summaries."""
        if label not in self.deliveries.labels():
            self.deliveries.write(
                filter_valid_readings(readings), self.deliveries.next_number(), label
            )
        if cutoff := self.cutoff():
            self.roll_up(cutoff)

    def roll_up(self, cutoff: date, restate: bool = False) -> None:
        """Summarise the raw month partitions before ``cutoff``, then truncate them.

        Rewriting the archive can restore months that are already summarised, with no way to tell
        old readings from new ones. This raises ``ValueError`` unless ``restate`` declares those
        files complete, in which case their hours overwrite the stored summaries. The cutoff never
        moves backwards.
        """
        if cutoff.day != 1:
            raise ValueError("The cutoff must be the first day of a month")
        self._summarise_recorded_files()
        prev_cutoff = self.cutoff()
        if (
            prev_cutoff
            and not (
                restored_df := self._unsummarised([self.archive], prev_cutoff)
            ).isEmpty()
        ):
            if not restate:
                raise ValueError(
                    f"{self.archive.folder} again holds readings from before {prev_cutoff}. Restate"
                    " those hours if the files are complete; add late readings as a delivery"
                )
            self._summarise(restored_df, prev_cutoff, restates=True)
        cutoff = max(cutoff, prev_cutoff or cutoff)
        expiring_df = self._unsummarised(self._raw_tables(), cutoff)
        if cutoff != prev_cutoff or not expiring_df.isEmpty():
            self._summarise(expiring_df, cutoff)
        self.summaries.snapshot()
        self.summaries.expire()
        self._empty_months_before(cutoff)

    def raw_readings(self) -> DataFrame:
        """Return the readings not yet summarised, excluding months pending restatement."""
        tables, cutoff = self._raw_tables(), self.cutoff()
        dfs = [table.read_months(cutoff) for table in tables]
        if cutoff:
            dfs.append(self._unsummarised(tables[1:], cutoff))
            if not self._unsummarised([self.archive], cutoff).isEmpty():
                log.warning(
                    "Rewritten months before %s do not count until restated", cutoff
                )
        return reduce(DataFrame.unionByName, dfs)

    def hourly_trends(self) -> DataFrame:
        """Return flow and slope per sensor-hour. Values do not depend on the storage ``tier``."""
        hourly_df = with_linear_fit(_merged(self._hours())).select(
            "*", *flow_statistics()
        )
        metric_columns = ("records_count", "avg_cars_per_hour", "slope_per_second")
        return hourly_df.select(*WINDOW_KEY, "tier", "stored_rows", *metric_columns)

    def daily_statistics(self) -> DataFrame:
        """Return flow per sensor and UTC day. Values do not depend on the storage ``tier``."""
        return _merged(
            rebase_moments(self._hours(), window_start("window_start", DAY))
        ).select(
            "sensor_id",
            utc_date("window_start").alias("utc_date"),
            "tier",
            "stored_rows",
            "records_count",
            *flow_statistics(),
        )

    def _hours(self) -> DataFrame:
        raw_moments = window_moments(
            self.raw_readings(), tier="'raw'", stored_rows="count(*)"
        )
        summaries = self.summaries.read().select(
            "*", *named_columns(tier="'summary'", stored_rows="1L")
        )
        return raw_moments.union(summaries.select(raw_moments.columns))

    def _raw_tables(self) -> list[MonthlyTable]:
        folders = (batch.folder for batch in self.deliveries.batches())
        return [
            self.archive,
            *(MonthlyTable(self.spark, folder, READINGS) for folder in folders),
        ]

    def _unsummarised(self, tables: list[MonthlyTable], cutoff: date) -> DataFrame:
        manifest_df = self.summarised_files.read(before=self.summaries.next_number())
        raw_df = _scan(
            self.spark,
            find_non_empty_paths(self.spark, _list_months_before(tables, cutoff)),
        )
        entries = (
            _list_file_keys(raw_df).join(manifest_df, "file", "left_anti").collect()
        )
        return _filter_by_files(raw_df, {entry.file for entry in entries})

    def _rows_before(self, tables: list[MonthlyTable], cutoff: date) -> DataFrame:
        return _scan(self.spark, _list_months_before(tables, cutoff))

    def _summarise(self, df: DataFrame, cutoff: date, restates: bool = False) -> None:
        manifest_df = (
            _list_file_keys(df).withColumn("restates", lit(restates)).coalesce(1)
        )
        self.summarised_files.write(
            manifest_df, self.summaries.next_number(), f"{_CUTOFF_LABEL}{cutoff}"
        )
        self._summarise_recorded_files()

    def _summarise_recorded_files(self) -> None:
        """Write the summaries for the latest manifest if they have not been written yet."""
        batch_id = self.summaries.next_number()
        if self.summarised_files.next_number() <= batch_id:
            return
        manifest = self.summarised_files.batches()[-1]
        cutoff = date.fromisoformat(manifest.label.removeprefix(_CUTOFF_LABEL))
        entries = self.summarised_files.scan([manifest]).collect()
        raw_df = self._rows_before(self._raw_tables(), cutoff)
        readings = _filter_by_files(raw_df, {entry.file for entry in entries})
        if any(entry.restates for entry in entries):
            self.summaries.restate(readings, batch_id, manifest.label)
        else:
            self.summaries.add(readings, batch_id, manifest.label)

    def _empty_months_before(self, cutoff: date) -> None:
        """Truncate the raw month partitions before ``cutoff``, skipping empty ones."""
        partitions = _list_months_before(self._raw_tables(), cutoff)
        for table, month in map(
            partitions.get, find_non_empty_paths(self.spark, partitions)
        ):
            table.clear_month(month)


def _list_months_before(
    tables: list[MonthlyTable], cutoff: date
) -> dict[str, tuple[MonthlyTable, date]]:
    """Map the path of each month partition before ``cutoff`` to its table and month."""
    return {t.month_folder(m): (t, m) for t in tables for m in t.months() if m < cutoff}


def _scan(spark: SparkSession, paths: Collection[str]) -> DataFrame:
    if not paths:
        return create_literal_df(spark, [], READINGS.ddl)
    return spark.read.schema(READINGS.ddl).parquet(*paths)


def _get_file_key(uri: str) -> str:
    """Return a raw file's manifest key: its table, month partition and file name."""
    return "/".join(uri.split("/")[-3:])


def _list_file_keys(df: DataFrame) -> DataFrame:
    """Return the key of each input ``file`` of ``df`` from Spark's listing, without a scan."""
    file_keys = [(_get_file_key(uri),) for uri in files.list_input_files(df)]
    return create_literal_df(df.sparkSession, file_keys, "file string")


def _filter_by_files(df: DataFrame, file_keys: Collection[str]) -> DataFrame:
    """Restrict a raw scan to ``file_keys``, or return it unchanged if all other files are empty."""
    uris = files.list_input_files(df)
    excluded_paths = [
        unquote(uri) for uri in uris if _get_file_key(uri) not in file_keys
    ]
    if not find_non_empty_paths(df.sparkSession, excluded_paths):
        return df
    included_paths = [
        files.literal_path(uri) for uri in uris if _get_file_key(uri) in file_keys
    ]
    return _scan(df.sparkSession, included_paths)


def _merged(moments: DataFrame) -> DataFrame:
    return merge_moments(moments, tier="max(tier)", stored_rows="sum(stored_rows)")
