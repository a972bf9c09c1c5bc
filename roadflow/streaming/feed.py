"""The live feed: a folder where Parquet files of readings land in arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx, unix_micros

from roadflow.schemas import FEED
from roadflow.sources import files
from roadflow.sources.parquet import write_parquet
from roadflow.sources.workspace import create_scratch_folder
from roadflow.streaming.job import StreamJob


def read_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the feed as a stream, oldest files first."""
    reader = spark.readStream.schema(FEED.ddl).option("maxFileAge", files.ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay(recorded_df: DataFrame, job: StreamJob, deliveries: int = 2) -> None:
    """Replay a recorded feed through a new job in arrival order, in roughly equal batches.

    The job is stopped after each batch and resumed from its checkpoint for the next.
    """
    landing_folder = create_scratch_folder(job.spark, "feed")
    quantiles = [i / deliveries for i in range(1, deliveries + 1)]
    arrival = unix_micros("received_at")
    cutoffs, max_arrival = recorded_df.select(
        percentile_approx(arrival, quantiles, 1000), F.max(arrival)
    ).first()
    remaining_df = recorded_df
    for cutoff in sorted({*cutoffs, max_arrival} if cutoffs else ()):
        has_arrived = expr(f"received_at <= timestamp_micros({cutoff})")
        write_parquet(remaining_df.filter(has_arrived), landing_folder, "append")
        job.catch_up(read_feed(job.spark, landing_folder))
        remaining_df = recorded_df.filter(~has_arrived)
