"""Readers for a dataset folder that stores each input table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.schemas import AUDIT_LOG, FEED, READINGS
from roadflow.sources.parquet import read_in_splits

SMALL_SPLIT_BYTES = 16 << 20


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw historical readings."""
    return _read_table(spark, data_dir, "measurements_history", READINGS.ddl)


def read_history_in_small_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load :func:`history` in small input splits, for aggregating windows with few readings each.

    Each scan task holds the partial aggregates for its entire split, which for such windows take
    about ten times the split size. Small splits keep task memory bounded as the history grows.
    """
    path = f"{data_dir}/measurements_history.parquet"
    return read_in_splits(spark, path, READINGS.ddl, SMALL_SPLIT_BYTES)


def demo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the operational database's per-second readings."""
    return _read_table(spark, data_dir, "measurements_demo", READINGS.ddl)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded feed of readings with their arrival timestamps."""
    return _read_table(spark, data_dir, "measurements_feed", FEED.ddl)


def export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CSV export rows, with all columns as strings."""
    ddl = "sensor_id string, measured_at string, value string, note string"
    return _read_table(spark, data_dir, "export_rows", ddl)


def chunk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files pending ingestion, one per row."""
    return _read_table(spark, data_dir, "chunk_files", "file_id bigint, content string")


def window_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load technicians' review verdicts for hourly sensor windows."""
    ddl = "review_id bigint, sensor_id bigint, window_start timestamp, verdict string"
    return _read_table(spark, data_dir, "window_reviews", ddl)


def confirmed_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the control room's traffic incident log."""
    ddl = """incident_id bigint, sensor_id bigint, started_at timestamp, ended_at timestamp,
             severity string"""
    return _read_table(spark, data_dir, "confirmed_incidents", ddl)


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the data quality check results from previous runs."""
    return _read_table(spark, data_dir, "quality_checks", AUDIT_LOG.ddl)


def _read_table(spark: SparkSession, data_dir: str, name: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).parquet(f"{data_dir}/{name}.parquet")
