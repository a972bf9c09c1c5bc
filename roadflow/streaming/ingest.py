"""Streaming ingestion of readings from the feed and CSV chunks from a watched folder."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.jobs.incremental import HourlyResults
from roadflow.operators.cleaning import find_invalid_readings, filter_valid_readings
from roadflow.schemas import AGGREGATES, QUARANTINE, READING_COLUMNS, READINGS
from roadflow.sources.chunks import REJECTED_LINES, ChunkBatch, list_batch_files
from roadflow.sources.growing import AppendOnlyTable
from roadflow.sources.workspace import cached
from roadflow.streaming.job import StreamJob


class IngestReadings(StreamJob):
    """Deduplicate and store valid readings from the feed, and quarantine invalid rows.

    Duplicates are detected however late they arrive, by checking the stored readings for the
    days present in the batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.readings = AppendOnlyTable(spark, folder, READINGS)
        self.quarantine = AppendOnlyTable(spark, folder, QUARANTINE)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = filter_valid_readings(batch_df).select(*READING_COLUMNS)
        new_df = valid_df.distinct()
        if batch_id > 0:
            existing_df = self.readings.read_days_of(valid_df, before=batch_id)
            # Semi-join with the large stored table on the left so a small batch can be broadcast.
            duplicates_df = existing_df.join(new_df, valid_df.columns, "left_semi")
            new_df = new_df.join(duplicates_df, valid_df.columns, "left_anti")
        self.readings.write(new_df, batch_id)
        self.quarantine.write(find_invalid_readings(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.readings.read()


class ChunkFolderStatistics(StreamJob):
    """Update hourly flow statistics as CSV chunks land in a folder.

    The input stream is :func:`roadflow.sources.chunks.read_chunk_stream` on that folder. Rejected
    files and invalid lines, including those with negative values, are quarantined.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = HourlyResults(spark, folder)
        self.quarantine = AppendOnlyTable(spark, folder, REJECTED_LINES)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        chunks = ChunkBatch(
            self.spark, list_batch_files(self.spark, self.checkpoint, batch_id)
        )
        with cached(chunks.parse(allow_negative=False)) as parsed_df:
            self.quarantine.write(
                parsed_df.filter("reason IS NOT NULL").hint("rebalance"), batch_id
            )
            self.hours.add(parsed_df.filter("reason IS NULL"), batch_id)

    def read(self) -> DataFrame:
        return self.hours.read().select(
            [c for c in AGGREGATES.columns if c != "calculated_at"]
        )
