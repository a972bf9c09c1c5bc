"""Plans for reading, parsing and splitting the raw CSV export and building virtual sensors."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadflow.jobs import preparation
from roadflow.jobs.gated import CheckFailedError
from roadflow.jobs.metrics import ResultTables
from roadflow.operators import cleaning, overlay
from roadflow.plans import shared_sql
from roadflow.plans.shared_sql import EXPORT, HISTORY
from roadflow.schemas import READING_COLUMNS, WINDOW_KEY
from roadflow.sources import dataset
from roadflow.sources.catalog import scratch_warehouse
from roadflow.sources.csv import read_chunks, read_csv, read_typed_chunks, write_csv
from roadflow.sources.workspace import materialize, create_scratch_folder

log = logging.getLogger(__name__)

PERIOD = overlay.Period(date(2022, 8, 1))

_IN_PERIOD = "measured_at >= '2022-08-01' AND measured_at < '2023-01-01'"
_VIRTUAL_ID = "month(measured_at) - 7 AS sensor_id"
_REBASED_TIME = (
    "TIMESTAMP '2022-08-01' + (measured_at - date_trunc('month', measured_at))"
)


def _export_as_csv(spark: SparkSession, data_dir: str) -> str:
    """Write the export unchanged to size-limited CSV files and return their directory."""
    csv_dir = f"{create_scratch_folder(spark, 'export')}/csv"
    write_csv(dataset.export_rows(spark, data_dir), csv_dir)
    return csv_dir


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export from CSV files with headers."""
    return read_csv(spark, _export_as_csv(spark, data_dir))


CSV_SCAN_SQL = """
    SELECT nullif(sensor_id, '') AS sensor_id, nullif(measured_at, '') AS measured_at,
           nullif(value, '') AS value, nullif(note, '') AS note
    FROM export_rows"""


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write historical readings to CSV and read them back with typed columns."""
    csv_dir = f"{create_scratch_folder(spark, 'archive')}/csv"
    write_csv(dataset.history(spark, data_dir), csv_dir)
    return read_typed_chunks(spark, csv_dir, READING_COLUMNS)


CSV_SINK_SQL = f"WITH {HISTORY} SELECT * FROM readings"


def csv_chunked_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-second readings in 10,000-row chunks and read them back with typed columns."""
    chunks_dir = f"{create_scratch_folder(spark, 'chunks')}/csv"
    write_csv(dataset.demo(spark, data_dir), chunks_dir, rows_per_file=10_000)
    return read_typed_chunks(spark, chunks_dir, READING_COLUMNS)


CSV_CHUNKED_SINK_SQL = f"WITH {shared_sql.DEMO} SELECT * FROM readings"


def split_csv_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the export into chunk files and return each row with its source file."""
    chunks_dir = f"{create_scratch_folder(spark, 'chunks')}/csv"
    preparation.split_csv(spark, _export_as_csv(spark, data_dir), chunks_dir)
    return read_chunks(spark, chunks_dir)


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three required reading columns from the export."""
    return cleaning.require_columns(dataset.export_rows(spark, data_dir))


REQUIRE_COLUMNS_SQL = "SELECT sensor_id, measured_at, value FROM export_rows"


def parse_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export, dropping rows with an unparseable timestamp or value."""
    return cleaning.parse_readings(dataset.export_rows(spark, data_dir))


PARSE_MEASUREMENTS_SQL = f"""
    WITH {EXPORT} SELECT * FROM exported WHERE measured_at IS NOT NULL AND value IS NOT NULL"""


def cast_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all export rows to the reading schema, tolerating malformed values."""
    return cleaning.cast_readings(dataset.export_rows(spark, data_dir))


def period_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter historical readings to the selected five-month period."""
    return overlay.within_period(dataset.history(spark, data_dir), PERIOD)


PERIOD_FILTER_SQL = f"WITH {HISTORY} SELECT * FROM readings WHERE {_IN_PERIOD}"


def outage_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop historical readings with outage values."""
    return cleaning.drop_outages(dataset.history(spark, data_dir))


OUTAGE_FILTER_SQL = (
    f"WITH {HISTORY} SELECT * FROM readings WHERE isfinite(value) AND value >= 1"
)


def virtual_sensor_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading a virtual sensor ID from its month's position in the period."""
    return overlay.assign_virtual_sensors(period_filter(spark, data_dir), PERIOD)


VIRTUAL_SENSOR_ID_SQL = (
    f"SELECT {_VIRTUAL_ID}, measured_at, value FROM ({PERIOD_FILTER_SQL})"
)


def month_rebase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase timestamps in the selected period onto its first month."""
    return overlay.rebase_months(period_filter(spark, data_dir), PERIOD)


MONTH_REBASE_SQL = f"""
    SELECT sensor_id, {_REBASED_TIME} AS measured_at, value FROM ({PERIOD_FILTER_SQL})"""


def prepare_virtual_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five outage-free virtual sensors from the CSV export and read the output back."""
    prepared_dir = f"{create_scratch_folder(spark, 'prepared')}/csv"
    export_dir = _export_as_csv(spark, data_dir)
    preparation.prepare_export(spark, export_dir, prepared_dir, PERIOD)
    return read_typed_chunks(spark, prepared_dir, READING_COLUMNS)


PREPARE_VIRTUAL_SENSORS_SQL = f"""
    WITH {EXPORT}
    SELECT {_VIRTUAL_ID}, {_REBASED_TIME} AS measured_at, value
    FROM (SELECT measured_at, value FROM exported WHERE {_IN_PERIOD} AND value >= 1)"""


def rows_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prepared rows per virtual sensor."""
    prepared_df = overlay.build_virtual_sensors(
        dataset.export_rows(spark, data_dir), PERIOD
    )
    return overlay.rows_per_sensor(prepared_df)


ROWS_PER_SENSOR_SQL = f"""
    SELECT sensor_id, count(*) AS row_count FROM ({PREPARE_VIRTUAL_SENSORS_SQL}) GROUP BY ALL"""


def preparation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input and output row counts of the preparation step."""
    return overlay.preparation_totals(dataset.export_rows(spark, data_dir), PERIOD)


PREPARATION_TOTALS_SQL = f"""
    SELECT (SELECT count(*) FROM export_rows) AS input_rows, count(*) AS output_rows
    FROM ({PREPARE_VIRTUAL_SENSORS_SQL})"""


def preparation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export rows by preparation outcome. The start date is truncated to the month."""
    period = overlay.Period(date(2022, 8, 17))
    return overlay.preparation_report(dataset.export_rows(spark, data_dir), period)


PREPARATION_REPORT_SQL = f"""
    WITH {EXPORT},
    outcomes AS (
        SELECT CASE WHEN measured_at IS NULL THEN 'bad_time' WHEN value IS NULL THEN 'bad_value'
                    WHEN measured_at < '2022-08-01' THEN 'before_period'
                    WHEN measured_at >= '2023-01-01' THEN 'after_period'
                    WHEN value < 1 THEN 'outage' ELSE 'kept' END AS outcome,
               if(outcome IN ('outage', 'kept'), month(measured_at) - 7, 0) AS virtual_sensor
        FROM exported)
    SELECT outcome, virtual_sensor, count(*) AS row_count,
           (SELECT count(*) FROM outcomes) AS input_rows,
           (SELECT count(*) FROM outcomes WHERE outcome = 'kept') AS output_rows
    FROM outcomes GROUP BY outcome, virtual_sensor"""

_PIPELINE_COLUMNS = (
    *WINDOW_KEY,
    "records_count",
    "avg_cars_per_hour",
    "slope_per_second",
    "r2_score",
    "trend_label",
)


def export_to_results_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw CSV to audited result tables and return the hourly trends."""
    export_dir = _export_as_csv(spark, data_dir)
    chunks_dir = f"{create_scratch_folder(spark, 'chunks')}/csv"
    with scratch_warehouse(spark) as warehouse:
        try:
            preparation.run_export_pipeline(export_dir, chunks_dir, warehouse, PERIOD)
        except CheckFailedError as exc:
            log.warning("Nothing was published: %s", exc)
        results = ResultTables(warehouse.aggregates, warehouse.regression)
        return materialize(results.read().select(*_PIPELINE_COLUMNS))


EXPORT_TO_RESULTS_RUN_SQL = f"""
    WITH prepared AS ({PREPARE_VIRTUAL_SENSORS_SQL}), {shared_sql.metrics(source="prepared")}
    SELECT {", ".join(_PIPELINE_COLUMNS)} FROM metrics"""


def normal_period_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank five-month periods by outage share to help choose the preparation start date."""
    return overlay.rank_periods(dataset.history(spark, data_dir))


NORMAL_PERIOD_RANKING_SQL = f"""
    WITH {HISTORY},
    starts AS (SELECT DISTINCT date_trunc('month', measured_at)::DATE AS period_start FROM valid)
    SELECT *, outage_readings / readings AS outage_share,
           row_number() OVER (ORDER BY outage_readings / readings, period_start)::INT AS place
    FROM (
        SELECT period_start, count(*) AS readings, count(*) FILTER (value < 1) AS outage_readings,
               count(DISTINCT sensor_id) AS sensors
        FROM starts JOIN valid
          ON measured_at >= period_start AND measured_at < period_start + INTERVAL 5 MONTH
        GROUP BY period_start HAVING count(DISTINCT month(measured_at)) = 5)"""


def month_overlay_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each source sensor's hourly flow by month, from September to January."""
    period = overlay.Period(date(2022, 9, 1))
    return overlay.compare_months(dataset.history(spark, data_dir), period)


MONTH_OVERLAY_COMPARISON_SQL = f"""
    WITH {shared_sql.HOURLY_FLOW}
    SELECT sensor_id,
           TIMESTAMP '2022-09-01' + (window_start - date_trunc('month', window_start))
               AS shared_hour,
           max(flow) FILTER (month(window_start) = 9) AS avg_month_1,
           max(flow) FILTER (month(window_start) = 10) AS avg_month_2,
           max(flow) FILTER (month(window_start) = 11) AS avg_month_3,
           max(flow) FILTER (month(window_start) = 12) AS avg_month_4,
           max(flow) FILTER (month(window_start) = 1) AS avg_month_5,
           count(*)::INT AS months_present, max(flow) - min(flow) AS spread
    FROM hourly WHERE window_start >= '2022-09-01' AND window_start < '2023-02-01' GROUP BY ALL"""
