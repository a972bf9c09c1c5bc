"""Base classes for streaming jobs.

Spark checkpoints the input of each micro-batch and replays an uncommitted batch unchanged. Table
writes are idempotent per batch ID, so together they give exactly-once results across restarts.

Readings can be months late and none may be dropped, so no watermark could ever expire per-window
state. That state is therefore kept in the stored tables. Spark's state store holds only state that
always stays small: one row per sensor or per arrival hour.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadflow.session import session_setting
from roadflow.sources import files
from roadflow.sources.growing import AppendOnlyTable
from roadflow.sources.workspace import materialize, scratch_scope


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint together under ``folder``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's currently stored result."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``, or ``availableNow`` if unset."""
        checkpoint = self.checkpoint
        marker = f"{self.folder}/_STARTED"
        if files.exists(self.spark, marker) and not files.exists(
            self.spark, checkpoint
        ):
            # Batch IDs would restart at 0, and the tables would skip them as already committed.
            raise ValueError(
                f"{checkpoint} is gone; restore it or start in a new folder"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream_df.writeStream.outputMode(self.output_mode).foreachBatch(
            self._process
        )
        query = writer.trigger(**trigger).start(checkpointLocation=checkpoint)
        files.touch(self.spark, marker)
        return query

    def run(self, stream_df: DataFrame, every: str | None = None) -> None:
        """Start the job and await termination. With a trigger interval, it runs indefinitely."""
        # A file source reads the session config before every batch, so the settings must stay active.
        with files.tuned_for_many_files(self.spark):
            self.start(stream_df, every).awaitTermination()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all input that has arrived since the last run, then return."""
        self.run(stream_df)

    def superseded(self) -> list[str]:
        """List the folders from earlier runs that the job's tables no longer read."""
        tables = (
            table for table in vars(self).values() if isinstance(table, AppendOnlyTable)
        )
        return [folder for table in tables for folder in table.superseded()]

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply(batch_df, batch_id)


class AggregatingJob(StreamJob):
    """A job that stores the changed rows of a running aggregate held in Spark's state store."""

    output_mode = "update"

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Return the running aggregate of the input stream."""

    @abstractmethod
    def store(self, changed_df: DataFrame, batch_id: int) -> None:
        """Write the aggregate rows changed by one micro-batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with one shuffle partition per core, since the state is small."""
        num_cores = str(self.spark.sparkContext.defaultParallelism)
        with session_setting(self.spark, "spark.sql.shuffle.partitions", num_cores):
            return super().start(self.aggregate(stream_df), every)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only if the batch is consumed, so materialize it even if already stored.
        self.store(materialize(batch_df), batch_id)
