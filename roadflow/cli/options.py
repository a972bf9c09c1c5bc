"""Shared CLI options and helpers that build library objects from parsed arguments."""

import argparse
from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from roadflow.functions.clock import duration_seconds
from roadflow.functions.trend import TREND_THRESHOLD
from roadflow.functions.validity import MIN_LIVE_VALUE
from roadflow.jobs.history import read_readings
from roadflow.jobs.metrics import MetricSettings
from roadflow.operators import serving
from roadflow.operators.overlay import VIRTUAL_SENSORS
from roadflow.schemas import AGGREGATES, FEED, REGRESSION
from roadflow.sources.catalog import DEFAULT_DATABASE
from roadflow.sources.chunks import FILES_PER_BATCH
from roadflow.sources.csv import CHUNK_ROWS
from roadflow.sources.parquet import write_parquet

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]
# Either a key in OPTIONS or a (name, add_argument kwargs) pair.
Option = str | tuple[str, dict]

MAX_DISPLAY_ROWS = 1000


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


OPTIONS = {
    # Input and output locations.
    "--input": {"required": True, "help": "CSV file or folder"},
    "--output": {"required": True, "help": "folder to write"},
    "--source": {
        "required": True,
        "help": "Parquet files, or a table of loaded readings",
    },
    "--feed": {
        "required": True,
        "help": "folder of Parquet files with arriving readings",
    },
    "--results": {"required": True, "help": "folder of the two result tables"},
    "--aggregates-table": {
        "default": AGGREGATES.name,
        "help": "name of the statistics table",
    },
    "--regression-table": {
        "default": REGRESSION.name,
        "help": "name of the trend table",
    },
    "--store": {"required": True, "help": "folder in which the job keeps its tables"},
    "--database": {"default": DEFAULT_DATABASE, "help": "database in Spark's catalog"},
    "--location": {"help": "folder of the database, if it has to be created"},
    "--data": {"required": True, "help": "dataset folder"},
    "--save": {"help": "new Parquet folder for the result, which is otherwise shown"},
    # Reading and writing CSV.
    "--rows-per-file": {
        "type": int,
        "default": CHUNK_ROWS,
        "help": "most rows in one chunk",
    },
    "--multiline": {
        "action": argparse.BooleanOptionalAction,
        "help": "say whether quoted cells hold line breaks, which saves searching large files",
    },
    "--time-format": {
        "help": "'iso' or a pattern, for times other than YYYY-MM-DD hh:mm:ss"
    },
    # Computation parameters.
    "--start-date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "a day of month one",
    },
    "--months": {
        "type": int,
        "default": VIRTUAL_SENSORS,
        "help": "length of the period",
    },
    "--max-sensors": {
        "type": int,
        "default": VIRTUAL_SENSORS,
        "help": "most virtual sensors",
    },
    "--month": {
        "required": True,
        "type": date.fromisoformat,
        "help": "a day of the month",
    },
    "--cutoff": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first day kept raw",
    },
    "--min-value": {
        "type": float,
        "default": MIN_LIVE_VALUE,
        "help": "least value to keep",
    },
    "--window": {"type": duration_seconds, "default": "1 hour", "help": "window size"},
    "--threshold": {
        "type": float,
        "default": TREND_THRESHOLD,
        "help": "least slope of a trend",
    },
    "--sensors": {
        "type": int,
        "nargs": "+",
        "default": serving.DEFAULT_SENSORS,
        "help": "ids",
    },
    "--time-from": {
        "type": _parse_utc_timestamp,
        "default": serving.DEFAULT_FROM,
        "help": "first hour",
    },
    "--time-to": {
        "type": _parse_utc_timestamp,
        "default": serving.DEFAULT_TO,
        "help": "last hour",
    },
    "--hour": {
        "required": True,
        "type": _parse_utc_timestamp,
        "help": "start of the hour to predict",
    },
    # Job execution.
    "--replace": {
        "action": "store_true",
        "help": "replace earlier rows instead of appending",
    },
    "--restate": {
        "action": "store_true",
        "help": "let rewritten months replace their summaries",
    },
    "--gated": {"action": "store_true", "help": "run and log the quality checks too"},
    "--run-folder": {
        "required": True,
        "help": "new for each run, the same for its retries",
    },
    "--label": {
        "required": True,
        "help": "name of the delivery, which is applied only once",
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--files-per-batch": {"type": int, "default": FILES_PER_BATCH, "help": "at most"},
    # Models.
    "--models": {"required": True, "help": "folder of one generation of stored models"},
    "--reviews": {"required": True, "help": "Parquet files with technicians' verdicts"},
}

METRIC_OPTIONS = ("--window", "--threshold")


class CommandGroup:
    """Decorator that registers a module's commands and their options."""

    def __init__(self):
        self.options: dict[Command, tuple[Option, ...]] = {}

    def __call__(self, *options: Option) -> Callable[[Command], Command]:
        def register(handler: Command) -> Command:
            self.options[handler] = options
            return handler

        return register


def read_source(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_readings(spark, args.source)


def read_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(FEED.ddl).parquet(args.feed)


def settings_from_args(args: Arguments) -> MetricSettings:
    return MetricSettings(args.window, args.threshold)


def show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def save_or_show(df: DataFrame, args: Arguments) -> None:
    if args.save:
        write_parquet(df, args.save)
    else:
        show(df)
