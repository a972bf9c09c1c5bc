"""Ingestion plans: table bootstrap, CSV chunk validation and loading."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.jobs.loading import ChunkLoader
from roadflow.operators.chunk_checks import validate_chunk_files
from roadflow.plans.shared_sql import CHUNK_LINES, CHUNK_READINGS, DEMO
from roadflow.schemas import READING_COLUMNS
from roadflow.sources import dataset
from roadflow.sources.catalog import Warehouse, scratch_warehouse
from roadflow.sources.chunks import unpack_chunk_files
from roadflow.sources.workspace import materialize, create_scratch_folder


def table_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings after rerunning bootstrap on a populated warehouse."""
    with scratch_warehouse(spark) as warehouse:
        _load_between_bootstraps(warehouse, data_dir)
        return materialize(warehouse.readings.read())


TABLE_BOOTSTRAP_SQL = f"WITH {DEMO} SELECT * FROM readings"


def bootstrap_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe a populated warehouse's columns, sort keys and sizes after rerunning bootstrap."""
    with scratch_warehouse(spark) as warehouse:
        _load_between_bootstraps(warehouse, data_dir)
        return materialize(warehouse.describe())


def _load_between_bootstraps(warehouse: Warehouse, data_dir: str) -> None:
    warehouse.bootstrap()
    warehouse.readings.write(dataset.demo(warehouse.spark, data_dir))
    warehouse.audit_log.write(dataset.audit_log(warehouse.spark, data_dir))
    warehouse.bootstrap()


def chunk_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check pending chunks for missing columns, malformed lines and duplicates of earlier files."""
    return validate_chunk_files(dataset.chunk_files(spark, data_dir))


CHUNK_FILE_VALIDATION_SQL = f"""
    WITH {CHUNK_LINES},
    counted AS (
        SELECT file_id, count(*) - 1 AS data_lines,
               count(*) FILTER (line_number > 1 AND (len(cells) = len(names)) IS NOT TRUE) AS ragged
        FROM chunk_lines JOIN headers USING (file_id) GROUP BY ALL),
    checked AS (
        SELECT *, list_filter(['measured_at', 'sensor_id', 'value'],
                              lambda name: list_contains(names, name) IS NOT TRUE) AS missing
        FROM chunk_files LEFT JOIN headers USING (file_id) LEFT JOIN counted USING (file_id))
    SELECT file_id,
           CASE WHEN data_lines IS NULL THEN 'empty' WHEN len(missing) > 0 THEN 'missing_columns'
                ELSE 'ok' END AS file_status,
           coalesce(array_to_string(missing, ','), '') AS missing_columns,
           coalesce(data_lines, 0) AS data_lines, coalesce(ragged, 0) AS ragged_lines,
           (SELECT min(file_id) FROM chunk_files other
            WHERE other.content = checked.content AND other.file_id < checked.file_id) AS same_as
    FROM checked"""


def load_chunk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a partial chunk load, resume it with a new loader and return all loaded readings."""
    scratch_dir = create_scratch_folder(spark, "load")
    incoming_dir = f"{scratch_dir}/incoming"
    store_dir = f"{scratch_dir}/store"
    unpack_chunk_files(dataset.chunk_files(spark, data_dir), incoming_dir)

    ChunkLoader(spark, store_dir).load(incoming_dir, max_files=3)
    loader = ChunkLoader(spark, store_dir)
    loader.load(incoming_dir)
    file_id_expr = "bigint(regexp_extract(file_name, '-?[0-9]+', 0)) AS file_id"
    return loader.readings.read().selectExpr(file_id_expr, *READING_COLUMNS)


LOAD_CHUNK_FILES_SQL = f"WITH {CHUNK_READINGS} SELECT * FROM chunk_readings"
