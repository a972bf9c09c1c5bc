"""Commands for running streaming jobs and inspecting their output."""

from pyspark.sql import SparkSession

from roadflow.cli.options import Arguments, CommandGroup, save_or_show, read_source
from roadflow.sources.chunks import read_chunk_stream
from roadflow.streaming import alerts, ingest, monitoring, windows
from roadflow.streaming.feed import read_feed

command = CommandGroup()

FEED_JOBS = {
    "ingest": ingest.IngestReadings,
    "window-metrics": windows.LiveWindowMetrics,
    "closed-windows": windows.ClosedWindows,
    "quality-checks": monitoring.HourlyQualityChecks,
    "outage-sessions": monitoring.OutageSessions,
    "status-board": monitoring.LatestSensorReadings,
    "reversal-alerts": alerts.ReversalAlerts,
    "baseline-alerts": alerts.BaselineAlerts,
}
_JOB = ("job", {"choices": FEED_JOBS})


@command(_JOB, "--feed", "--store", "--every", "--files-per-batch")
def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the feed until all available data is processed, or indefinitely."""
    job = FEED_JOBS[args.job](spark, args.store)
    job.run(read_feed(spark, args.feed, args.files_per_batch), args.every)


@command(_JOB, "--store", "--save")
def stream_result(spark: SparkSession, args: Arguments) -> None:
    """Show the output a streaming job has written so far."""
    save_or_show(FEED_JOBS[args.job](spark, args.store).read(), args)


@command(_JOB, "--store")
def list_superseded(spark: SparkSession, args: Arguments) -> None:
    """List directories from earlier runs that a streaming job no longer reads."""
    for path in FEED_JOBS[args.job](spark, args.store).superseded():
        print(path)


@command("--source", "--store")
def learn_baseline(spark: SparkSession, args: Arguments) -> None:
    """Compute and save the flow baseline used by the baseline-alerts stream."""
    alerts.BaselineAlerts(spark, args.store).learn_baseline(read_source(spark, args))


@command("--store")
def close_windows(spark: SparkSession, args: Arguments) -> None:
    """Flush the pending hourly windows of the closed-windows stream after its feed has ended."""
    windows.ClosedWindows(spark, args.store).close_all()


@command("--input", "--store", "--every", "--files-per-batch")
def watch_chunks(spark: SparkSession, args: Arguments) -> None:
    """Update hourly statistics as CSV chunks arrive in a landing directory."""
    job = ingest.ChunkFolderStatistics(spark, args.store)
    job.run(read_chunk_stream(spark, args.input, args.files_per_batch), args.every)
