"""Commands for validating, updating and compacting the readings archive."""

import logging

from pyspark.sql import SparkSession

from roadflow.cli.options import (
    Arguments,
    CommandGroup,
    read_feed,
    save_or_show,
    show,
    read_source,
)
from roadflow.jobs import history, retention, sketches
from roadflow.schemas import QUARANTINE, READINGS
from roadflow.sources.parquet import MonthlyTable, ParquetTable

log = logging.getLogger(__name__)
command = CommandGroup()

_SKETCH_STORES = {
    "flow": sketches.flow_sketches,
    "coverage": sketches.coverage_sketches,
}
_SKETCH_KIND = ("kind", {"choices": _SKETCH_STORES})


@command("--source", "--output")
def quarantine(spark: SparkSession, args: Arguments) -> None:
    """Write valid readings to a clean table and quarantine the rest with rejection reasons."""
    tables = (
        ParquetTable.under(spark, args.output, spec) for spec in (READINGS, QUARANTINE)
    )
    valid_count, invalid_count = history.split_valid_from_invalid(
        read_source(spark, args), *tables
    )
    log.info("%d rows are valid and %d are not", valid_count, invalid_count)


@command("--source", "--output")
def compact(spark: SparkSession, args: Arguments) -> None:
    """Drop exact duplicates and rewrite readings in monthly partitions, by sensor and time."""
    target = MonthlyTable(spark, args.output, READINGS)
    show(history.compact_history(read_source(spark, args), target).orderBy("utc_month"))


@command("--source", "--feed", "--store")
def upsert_feed(spark: SparkSession, args: Arguments) -> None:
    """Upsert the feed into a history table keyed by sensor and timestamp."""
    table = history.CurrentReadings(spark, args.store)
    table.load_history(read_source(spark, args))
    table.merge(read_feed(spark, args))


@command("--source", "--store", "--label")
def add_readings(spark: SparkSession, args: Arguments) -> None:
    """Add a batch to the tiered store, including late readings for hours already rolled up."""
    retention.TieredHistory(spark, args.store).add(read_source(spark, args), args.label)


@command("--store", "--cutoff", "--restate")
def roll_up(spark: SparkSession, args: Arguments) -> None:
    """Replace raw readings older than the cutoff with hourly aggregates."""
    retention.TieredHistory(spark, args.store).roll_up(args.cutoff, args.restate)


@command("--store", "--save")
def daily_statistics(spark: SparkSession, args: Arguments) -> None:
    """Compute daily flow statistics per sensor across the store's raw and rolled-up data."""
    save_or_show(retention.TieredHistory(spark, args.store).daily_statistics(), args)


@command(_SKETCH_KIND, "--source", "--store", "--label")
def sketch(spark: SparkSession, args: Arguments) -> None:
    """Add a batch of readings to the stored daily sketches."""
    _SKETCH_STORES[args.kind](spark, args.store).add(
        read_source(spark, args), args.label
    )


@command(_SKETCH_KIND, "--store", "--save")
def estimate(spark: SparkSession, args: Arguments) -> None:
    """Estimate flow quantiles or network coverage from the stored daily sketches."""
    save_or_show(_SKETCH_STORES[args.kind](spark, args.store).estimates(), args)
