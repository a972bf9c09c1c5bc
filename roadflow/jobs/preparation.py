"""Convert a raw CSV export to virtual sensors and chunk files, or run the pipeline end to end."""

import logging
from dataclasses import dataclass

from pyspark.sql import Observation, SparkSession

from roadflow.functions.expressions import named_columns
from roadflow.functions.validity import MIN_LIVE_VALUE
from roadflow.jobs.gated import QualityGatedRun
from roadflow.jobs.metrics import HOURLY, MetricSettings, ResultTables
from roadflow.operators.overlay import VIRTUAL_SENSORS, Period, build_virtual_sensors
from roadflow.schemas import READING_COLUMNS
from roadflow.sources.catalog import Warehouse
from roadflow.sources.csv import (
    CHUNK_ROWS,
    read_chunks,
    read_csv,
    read_typed_chunks,
    write_csv,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparationSummary:
    rows_read: int
    rows_per_sensor: dict[int, int]

    @property
    def rows_kept(self) -> int:
        return sum(self.rows_per_sensor.values())


def prepare_export(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    period: Period,
    min_value: float = MIN_LIVE_VALUE,
    rows_per_file: int = CHUNK_ROWS,
    time_format: str | None = None,
    multiline: bool | None = None,
) -> PreparationSummary:
    """Write one virtual sensor per month of ``period``, without outages, as headered CSV chunks.

    Row counts come from observed metrics, so reporting needs no shuffle or second scan.
    See :func:`roadflow.functions.parsing.parse_time` for ``time_format`` and
    :func:`roadflow.sources.csv.read_csv` for ``multiline``.
    """
    if not period.months == period.max_sensors == VIRTUAL_SENSORS:
        message = "Got %d months for %d virtual sensors, where %d of each are usual"
        log.warning(message, period.months, period.max_sensors, VIRTUAL_SENSORS)
    input_stats = Observation()
    output_stats = Observation()
    count_exprs = {
        str(n): f"count_if(sensor_id = {n})" for n in range(1, period.max_sensors + 1)
    }
    raw_df = read_csv(spark, input_path, list(READING_COLUMNS), multiline)
    observed_df = raw_df.observe(input_stats, *named_columns(rows="count(*)"))
    prepared_df = build_virtual_sensors(observed_df, period, min_value, time_format)
    write_csv(
        prepared_df.observe(output_stats, *named_columns(**count_exprs)),
        output_folder,
        rows_per_file,
    )

    summary = PreparationSummary(
        input_stats.get["rows"],
        {int(sensor): count for sensor, count in output_stats.get.items() if count},
    )
    log.info("Read %d rows and kept %d", summary.rows_read, summary.rows_kept)
    log.info("Rows per virtual sensor: %s", summary.rows_per_sensor)
    if not summary.rows_kept:
        log.warning(
            "No row was kept; does the export cover %s?", f"{period.start:%Y-%m}"
        )
    return summary


def split_csv(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    rows_per_file: int = CHUNK_ROWS,
    multiline: bool | None = None,
) -> None:
    """Split a CSV into chunks with headers, preserving values, and log each file's row count."""
    write_csv(
        read_csv(spark, input_path, multiline=multiline), output_folder, rows_per_file
    )
    written_df = read_chunks(spark, output_folder)
    for chunk_file, row_count in (
        written_df.groupBy("chunk_file").count().toLocalIterator()
    ):
        log.info("%s has %d rows", chunk_file, row_count)


def run_export_pipeline(
    input_path: str,
    chunk_folder: str,
    warehouse: Warehouse,
    period: Period,
    min_value: float = MIN_LIVE_VALUE,
    settings: MetricSettings = HOURLY,
    replace: bool = False,
    time_format: str | None = None,
    multiline: bool | None = None,
) -> None:
    """Prepare an export, load its chunks into the warehouse and run the audited metrics job.

    To prevent double counting, raises ``ValueError`` if the warehouse already has readings.
    Set ``replace`` to overwrite its readings and results instead.
    """
    spark = warehouse.spark
    warehouse.bootstrap()
    if not replace and warehouse.readings.read().take(1):
        raise ValueError(f"{warehouse.readings.name} already holds readings")
    prepare_export(
        spark,
        input_path,
        chunk_folder,
        period,
        min_value,
        CHUNK_ROWS,
        time_format,
        multiline,
    )
    warehouse.readings.write(
        read_typed_chunks(spark, chunk_folder, READING_COLUMNS), replace
    )
    results = ResultTables(warehouse.aggregates, warehouse.regression)
    QualityGatedRun(results, warehouse.audit_log, settings).run(
        warehouse.readings.read(), replace
    )
