"""Validate a folder of CSV chunks and load each file into a typed table exactly once."""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession

from roadflow.operators.chunk_checks import (
    profile_file_contents,
    profile_file_lines,
    build_validation_report,
)
from roadflow.schemas import READING_COLUMNS, READINGS, TableSpec
from roadflow.sources import files
from roadflow.sources.batches import BatchTable
from roadflow.sources.chunks import (
    FILES_PER_BATCH,
    REJECTED_LINES,
    ChunkBatch,
    list_chunks,
)
from roadflow.sources.parquet import write_parquet
from roadflow.sources.table import create_literal_df
from roadflow.sources.workspace import cached, create_scratch_folder, scratch_scope

LOADED_READINGS = replace(READINGS, columns={"file_name": "string", **READING_COLUMNS})
LOADED_FILES = TableSpec(
    "loaded_files", {"file_name": "string", "uri": "string"}, ("file_name",)
)


class ChunkLoader:
    """Maintains the readings, quarantine and file manifest tables under ``store``.

    Each batch writes its manifest first and its readings last. An interrupted batch is retried
    with the same files, so no file is loaded twice or skipped.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.readings = BatchTable(spark, store, LOADED_READINGS)
        self.quarantine = BatchTable(spark, store, REJECTED_LINES)
        self.loaded_files = BatchTable(spark, store, LOADED_FILES)

    def load(
        self,
        folder: str,
        files_per_batch: int = FILES_PER_BATCH,
        max_files: int | None = None,
    ) -> int:
        """Resume any interrupted batch, then load the folder's new files and return their count.

        ``max_files`` limits the new files loaded, leaving the rest for the next run. Files that
        are already loaded are not opened.
        """
        listing_df = list_chunks(self.spark, folder)
        batch_id = self.readings.next_number()
        if self.loaded_files.next_number() > batch_id:
            manifest_df = self.loaded_files.read_batch(batch_id).select("file_name")
            batch = manifest_df.join(listing_df, "file_name", "left").collect()
            if missing := sorted(file.file_name for file in batch if file.uri is None):
                raise ValueError(
                    f"The job still needs {missing[0]}, which is not in {folder}"
                )
            self._load_claimed(batch, batch_id)

        pending_df = listing_df.join(self.loaded_files.read(), "file_name", "left_anti")
        if max_files is not None:
            pending_df = pending_df.orderBy("file_name").limit(max_files)
        loaded_count = 0
        for batch in _iter_file_batches(pending_df, files_per_batch):
            batch_id = self.readings.next_number()
            self.loaded_files.write(
                create_literal_df(self.spark, batch, LOADED_FILES.ddl).coalesce(1),
                batch_id,
            )
            self._load_claimed(batch, batch_id)
            loaded_count += len(batch)
        return loaded_count

    def _load_claimed(self, batch: list[Row], batch_id: int) -> None:
        with (
            scratch_scope(),
            files.tuned_for_many_files(self.spark),
            cached(
                ChunkBatch(self.spark, [file.uri for file in batch]).parse()
            ) as lines,
        ):
            self.quarantine.write(
                lines.filter("reason IS NOT NULL").hint("rebalance"), batch_id
            )
            self.readings.write(lines.filter("reason IS NULL"), batch_id)


def validate_chunk_folder(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Like :func:`chunk_checks.validate_chunk_files`, but read a folder as the loader does."""
    profiles_path = f"{create_scratch_folder(spark, 'validation')}/files"
    empty_df = profile_file_contents(
        create_literal_df(spark, [], "file_id string, content string")
    )
    write_parquet(empty_df, profiles_path)
    for batch in _iter_file_batches(list_chunks(spark, folder), files_per_batch):
        with scratch_scope(), files.tuned_for_many_files(spark):
            chunks = ChunkBatch(spark, [file.uri for file in batch])
            profiles = profile_file_contents(
                chunks.whole.withColumnRenamed("file_name", "file_id")
            )
            if chunks.large:
                lines = chunks.large_lines().withColumnRenamed("file_name", "file_id")
                profiles = profiles.unionByName(profile_file_lines(lines))
            write_parquet(profiles, profiles_path, "append")
    return build_validation_report(
        spark.read.schema(empty_df.schema).parquet(profiles_path)
    )


def _iter_file_batches(
    listing_df: DataFrame, files_per_batch: int
) -> Iterator[list[Row]]:
    """Assign files to batches once, by name, and collect one batch's names and URIs at a time."""
    spark = listing_df.sparkSession
    staging_path = f"{create_scratch_folder(spark, 'batches')}/files"
    sorted_df = listing_df.select(*LOADED_FILES.columns).orderBy("file_name")
    sorted_df.write.option("maxRecordsPerFile", files_per_batch).parquet(staging_path)
    for name in files.list_entry_names(spark, staging_path, "part-*"):
        if (
            batch := spark.read.schema(LOADED_FILES.ddl)
            .parquet(f"{staging_path}/{name}")
            .collect()
        ):
            yield batch
