"""Commands for preparing CSV files and loading them into tables."""

import logging

from pyspark.sql import SparkSession

from roadflow.cli.options import (
    METRIC_OPTIONS,
    Arguments,
    CommandGroup,
    save_or_show,
    settings_from_args,
    read_source,
)
from roadflow.jobs import metrics, preparation
from roadflow.jobs.loading import ChunkLoader, validate_chunk_folder
from roadflow.operators.overlay import Period
from roadflow.sources.catalog import Warehouse

log = logging.getLogger(__name__)
command = CommandGroup()

_PERIOD = ("--start-date", "--months", "--max-sensors")
_PREPARATION = (*_PERIOD, "--min-value", "--time-format", "--multiline")
_WAREHOUSE = ("--database", "--location")


@command("--input", "--output", *_PREPARATION, "--rows-per-file")
def prepare(spark: SparkSession, args: Arguments) -> None:
    """Convert a raw CSV export into one virtual sensor per month, excluding outages."""
    preparation.prepare_export(
        spark,
        args.input,
        args.output,
        _period_from_args(args),
        args.min_value,
        args.rows_per_file,
        args.time_format,
        args.multiline,
    )


@command("--input", "--output", "--rows-per-file", "--multiline")
def split(spark: SparkSession, args: Arguments) -> None:
    """Split CSV input into chunk files with headers and report their row counts."""
    preparation.split_csv(
        spark, args.input, args.output, args.rows_per_file, args.multiline
    )


@command(*_WAREHOUSE)
def bootstrap(spark: SparkSession, args: Arguments) -> None:
    """Create the database and its four tables in the Spark catalog if they do not exist."""
    Warehouse(spark, args.database, args.location).bootstrap()


@command()
def bootstrap_database(spark: SparkSession, args: Arguments) -> None:
    """Create missing tables in the JDBC database configured by ROADFLOW_* environment variables."""
    metrics.set_up_database(spark)


@command("--input", "--save")
def validate_chunks(spark: SparkSession, args: Arguments) -> None:
    """Check a directory of CSV chunks for missing columns, malformed lines and duplicate files."""
    save_or_show(validate_chunk_folder(spark, args.input), args)


@command("--input", "--store", "--files-per-batch")
def load_chunks(spark: SparkSession, args: Arguments) -> None:
    """Load each new CSV chunk in a directory once, quarantining invalid files and lines."""
    file_count = ChunkLoader(spark, args.store).load(args.input, args.files_per_batch)
    log.info("Loaded %d files", file_count)


@command("--source", "--replace")
def load_database(spark: SparkSession, args: Arguments) -> None:
    """Load readings into the JDBC database configured by ROADFLOW_* environment variables."""
    table, _ = metrics.database_tables(spark)
    table.write(read_source(spark, args), args.replace)


@command(
    "--input", "--output", *_WAREHOUSE, *_PREPARATION, *METRIC_OPTIONS, "--replace"
)
def export_to_results(spark: SparkSession, args: Arguments) -> None:
    """Run the full pipeline from a raw CSV export through chunk files to audited results."""
    preparation.run_export_pipeline(
        args.input,
        args.output,
        Warehouse(spark, args.database, args.location),
        _period_from_args(args),
        args.min_value,
        settings_from_args(args),
        args.replace,
        args.time_format,
        args.multiline,
    )


def _period_from_args(args: Arguments) -> Period:
    return Period(args.start_date, args.months, args.max_sensors)
