"""Commands for publishing, updating, validating and viewing the two result tables."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from roadflow.cli.options import (
    METRIC_OPTIONS,
    Arguments,
    CommandGroup,
    read_feed,
    save_or_show,
    settings_from_args,
    show,
    read_source,
)
from roadflow.jobs import gated, incremental, metrics, reruns
from roadflow.operators import serving
from roadflow.schemas import AUDIT_LOG, QUARANTINE
from roadflow.sources.parquet import ParquetTable, write_parquet
from roadflow.sources.workspace import materialize

log = logging.getLogger(__name__)
command = CommandGroup()

_RESULTS = ("--results", "--aggregates-table", "--regression-table")
_VIEW = ("--sensors", "--time-from", "--time-to", "--save")


@command("--source", *_RESULTS, *METRIC_OPTIONS, "--replace", "--gated")
def window_metrics(spark: SparkSession, args: Arguments) -> None:
    """Publish statistics and a local trend for every sensor and window."""
    source = read_source(spark, args)
    results = _get_result_tables(spark, args)
    if args.gated:
        audit_log = ParquetTable.under(spark, args.results, AUDIT_LOG)
        gated.QualityGatedRun(results, audit_log, settings_from_args(args)).run(
            source, args.replace
        )
    else:
        metrics.run_metrics_job(source, results, settings_from_args(args), args.replace)


@command("--source", *_RESULTS, "--run-folder", *METRIC_OPTIONS)
def restartable_metrics(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the published metrics in a run that can resume after an interruption."""
    run = metrics.RestartableRun(
        spark, _get_result_tables(spark, args), args.run_folder
    )
    run.complete(read_source(spark, args), settings_from_args(args))


@command(*METRIC_OPTIONS, "--replace", "--gated")
def database_metrics(spark: SparkSession, args: Arguments) -> None:
    """Publish metrics in the JDBC database configured by ROADFLOW_* environment variables."""
    if args.gated:
        source, results = metrics.database_tables(spark)
        run = gated.QualityGatedRun(
            results, metrics.database_audit_log(spark), settings_from_args(args)
        )
        run.run_in_database(source, args.replace)
    else:
        metrics.run_database_job(
            spark, settings=settings_from_args(args), replace=args.replace
        )


@command("--source", *_RESULTS, "--threshold")
def publish_by_day(spark: SparkSession, args: Arguments) -> None:
    """Publish hourly metrics for the sensor-days that pass the quality check."""
    gated.publish_by_sensor_day(
        read_source(spark, args),
        _get_result_tables(spark, args),
        ParquetTable.under(spark, args.results, gated.SENSOR_DAY_AUDIT),
        ParquetTable.under(spark, args.results, QUARANTINE),
        args.threshold,
    )


@command("--source", *_RESULTS, "--month", "--min-value", "--threshold")
def backfill(spark: SparkSession, args: Arguments) -> None:
    """Recompute one month of the published hourly results."""
    source = read_source(spark, args)
    results = _get_result_tables(spark, args)
    reruns.backfill_month(source, results, args.month, args.min_value, args.threshold)


@command(*_RESULTS, "--save")
def compare_runs(spark: SparkSession, args: Arguments) -> None:
    """Show the windows added or changed by the latest appended run."""
    save_or_show(
        reruns.compare_latest_runs(_get_result_tables(spark, args).regression.read()),
        args,
    )


@command(*_RESULTS)
def keep_latest(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate the result tables, keeping the latest row per sensor and window."""
    for table in _get_result_tables(spark, args).tables:
        reruns.deduplicate_results(table)


@command("--source", *_RESULTS, "--window", "--save")
def verify_results(spark: SparkSession, args: Arguments) -> None:
    """Fail if a result table has missing, unexpected, duplicate or stale windows."""
    discrepancies = materialize(
        _get_result_tables(spark, args).discrepancies(
            read_source(spark, args), args.window
        )
    )
    save_or_show(discrepancies, args)
    if not discrepancies.isEmpty():
        raise ValueError("The published results do not match the readings")


@command("--source", "--feed", "--store", "--threshold")
def refresh(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the stored hourly results with each completed day of the feed."""
    results = incremental.HourlyResults(spark, args.store, args.threshold)
    results.load_history(read_source(spark, args))
    applied_days = incremental.refresh_from_feed(
        results, read_feed(spark, args), datetime.now(UTC).date()
    )
    log.info("Applied %d days", len(applied_days))


@command(*_RESULTS, *_VIEW)
def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Compute the five dashboard panels from the published results."""
    results = _get_result_tables(spark, args)
    filtered_dfs = [
        table.read_months(args.time_from, args.time_to) for table in results.tables
    ]
    _show_panels(args, *filtered_dfs, results.regression.read())


@command(*_VIEW)
def database_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Compute the five dashboard panels from the results in the JDBC database."""
    _, results = metrics.database_tables(spark)
    regression = results.regression.read()
    _show_panels(args, results.aggregates.read(), regression, regression)


@command("--store", *_VIEW)
def live_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Compute the five dashboard panels from the store written by refresh or the metrics stream."""
    hourly_results = incremental.HourlyResults(spark, args.store).read()
    _show_panels(args, hourly_results, hourly_results, hourly_results)


def _get_result_tables(spark: SparkSession, args: Arguments) -> metrics.ResultTables:
    table_names = (args.aggregates_table, args.regression_table)
    return metrics.ResultTables.in_folder(spark, args.results, *table_names)


def _show_panels(
    args: Arguments, aggregates: DataFrame, regression: DataFrame, all_trends: DataFrame
) -> None:
    """Print each panel, or with ``--save`` write all its rows to a subdirectory named after it."""
    chart_sources = {
        "avg_cars_per_hour": aggregates,
        "slope_per_second": regression,
        "r2_score": regression,
    }
    panels = {
        column: serving.time_series(
            source_df, column, args.sensors, args.time_from, args.time_to
        )
        for column, source_df in chart_sources.items()
    }
    panels["trend_distribution"] = serving.trend_distribution(all_trends, args.sensors)
    panels["windows_processed"] = serving.windows_processed(all_trends, args.sensors)
    for name, panel_df in panels.items():
        if args.save:
            write_parquet(panel_df, f"{args.save}/{name}")
        else:
            print(name)
            show(panel_df)
