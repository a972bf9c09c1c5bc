"""Ingestion of CSV chunks from multiple producers, parsing each file by its own header.

The first non-empty line of a file is its header. The file is rejected unless the header contains
all three reading columns, in any order.
"""

import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, substring_index, when

from roadflow.functions.expressions import evaluate_once, named_columns
from roadflow.functions.parsing import (
    parse_sensor_id,
    parse_time,
    parse_value,
    split_cells,
    split_lines,
)
from roadflow.schemas import READING_COLUMNS, TableSpec
from roadflow.sources import files
from roadflow.sources.lines import read_lines, with_position
from roadflow.sources.table import create_literal_df
from roadflow.sources.workspace import materialize

FILES_PER_BATCH = 10_000

# Twice the size of a chunk of 500,000 readings.
MAX_WHOLE_FILE_BYTES = 32 * 2**20

REJECTED_LINES = TableSpec(
    "quarantined_lines",
    {"file_name": "string", "line": "string", "reason": "string"},
    ("file_name",),
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"

# Column count and column indexes derived from ``header``, used to parse the file's data lines.
_HEADER_LAYOUT_EXPRS = {
    "width": "array_size(header)",
    **{
        f"{name}_index": f"int(array_position(header, '{name}')) - 1"
        for name in READING_COLUMNS
    },
}
_HAS_ALL_COLUMNS = " AND ".join(f"{name}_index >= 0" for name in READING_COLUMNS)

_FILE_ERROR_EXPR = f"""CASE WHEN is_empty THEN 'empty_file'
                       WHEN ({_HAS_ALL_COLUMNS}) IS NOT TRUE THEN 'missing_columns' END"""
_LINE_ERROR_EXPR = """CASE WHEN cell_count IS NULL THEN 'unclosed_quote'
                      WHEN cell_count != width THEN 'wrong_cell_count'
                      WHEN sensor_id IS NULL THEN 'bad_sensor'
                      WHEN measured_at IS NULL THEN 'bad_time'
                      WHEN value IS NULL THEN 'bad_value' END"""


def list_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``uri`` and unique, URL-encoded ``file_name`` of each file in a folder."""
    files_df = files.listing(spark, folder).withColumn(
        "file_name", substring_index("uri", "/", -1)
    )
    if not files_df.groupBy("file_name").count().filter("count > 1").isEmpty():
        raise ValueError(f"Several files under {folder} have the same name")
    return files_df


class ChunkBatch:
    """A bounded batch of files, read by explicit path to avoid a directory listing.

    Files up to ``max_whole_bytes`` are each read once, by a single task, into ``whole``. Larger or
    compressed files are listed in ``large`` and read line by line, in parallel where the file is
    splittable.
    """

    def __init__(
        self,
        spark: SparkSession,
        uris: Sequence[str],
        max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
    ):
        self.spark = spark
        self._paths = {uri.rpartition("/")[2]: files.literal_path(uri) for uri in uris}
        with files.tuned_for_many_files(spark):
            files_df = spark.read.load(
                list(self._paths.values()), "binaryFile", _BINARY_FILE_SCHEMA
            )
        files_df = files_df.selectExpr(
            "_metadata.file_name", "_metadata.file_size", "string(content)"
        )
        is_large = (files_df.file_size > max_whole_bytes) | files_df.file_name.rlike(
            _COMPRESSED_SUFFIX_PATTERN
        )
        # Spark returns no row for a zero-byte file.
        is_large_by_name = dict(files_df.select("file_name", is_large).collect())
        empty_files = [
            (name, "") for name in self._paths if name not in is_large_by_name
        ]
        self.large = [name for name, large in is_large_by_name.items() if large]
        self.whole = (
            files_df.filter(~is_large)
            .drop("file_size")
            .union(
                create_literal_df(
                    spark, empty_files, "file_name string, content string"
                ).coalesce(1)
            )
        )

    def large_lines(self) -> DataFrame:
        """Return ``file_name``, ``position`` and ``line`` for the large files' non-empty lines.

        Each file also gets a placeholder row with a null line.
        """
        lines_df = with_position(
            read_lines(self.spark, [self._paths[name] for name in self.large])
        )
        file_names_df = create_literal_df(
            self.spark, zip(self.large), "file_name string"
        )
        non_empty_df = lines_df.select("file_name", "position", "line").filter(
            "line != ''"
        )
        return non_empty_df.unionByName(file_names_df, allowMissingColumns=True)

    def parse(self, allow_negative: bool = True) -> DataFrame:
        """Parse the batch into one row per data line, plus a null-line row per rejected file.

        Rows contain ``file_name`` and the typed reading columns. Rejected rows also contain a
        ``reason`` and the raw ``line``.
        """
        lines_df = _extract_whole_file_lines(self.whole)
        if self.large:
            lines_df = lines_df.unionByName(
                _extract_split_file_lines(self.large_lines())
            )
        return _parse_lines(lines_df, allow_negative)


def read_chunk_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the paths of new files in a folder. See :func:`list_batch_files` for a batch's URIs."""
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": files.ANY_AGE}
    return spark.readStream.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, **options
    ).select("path")


def list_batch_files(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> list[str]:
    """List the URIs in one micro-batch of :func:`read_chunk_stream` (at most ``files_per_batch``).

    Reads the checkpoint's file source log, because the stream's rows omit zero-byte files.
    """
    log_path = f"{checkpoint_dir}/sources/0/{{{batch_id},{batch_id}.compact}}"
    log_df = spark.read.json(log_path, "path string, batchId bigint").filter(
        f"batchId = {batch_id}"
    )
    return [entry.path for entry in log_df.collect()]


def unpack_chunk_files(chunk_files_df: DataFrame, folder: str) -> None:
    """Write each ``(file_id, content)`` row to ``folder`` as ``chunk_<file_id>.csv``.

    Tasks write to a hidden temporary file and then rename it, so retries are idempotent and
    readers never see a partial file. Null content produces an empty file.
    """
    spark = chunk_files_df.sparkSession
    fs, hadoop_path = files.resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    uri = re.sub(r"^s3[an]:", "s3:", hadoop_path.toUri().toASCIIString())

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for file_id, content in zip(*batch.columns):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with arrow_fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer() or b"")
                arrow_fs.move(temp_path, f"{root}/chunk_{file_id}.csv")
            yield batch.select(["file_id"])

    written_df = chunk_files_df.select("file_id", "content").mapInArrow(
        write_files, "file_id bigint"
    )
    written_df.write.save(format="noop", mode="append")


def _extract_whole_file_lines(files_df: DataFrame) -> DataFrame:
    """Explode files into data lines with their header layout.

    A rejected file, or one with no data lines, produces a single row with a null ``line``.
    """
    data_lines_expr = "if(file_fault IS NULL, slice(lines, 2, size(lines)), NULL)"
    return (
        files_df.select("file_name", evaluate_once(lines=split_lines("content")))
        .withColumn("header", split_cells(get("lines", 0)))
        .select("*", *named_columns(**_HEADER_LAYOUT_EXPRS, is_empty="size(lines) = 0"))
        .withColumn("file_fault", F.expr(_FILE_ERROR_EXPR))
        .selectExpr(
            "file_name",
            *_HEADER_LAYOUT_EXPRS,
            "file_fault",
            f"explode_outer({data_lines_expr}) AS line",
        )
    )


def _extract_split_file_lines(lines_df: DataFrame) -> DataFrame:
    """Like :func:`_extract_whole_file_lines`, but compute header layouts first and join them back.

    The first pass tokenizes only candidate header lines and aggregates only numeric values, so it
    runs as a hash aggregation without a sort.
    """
    header = when(col("line").contains("measured_at"), split_cells(col("line")))
    header_aggs = {
        name: f"min_by({expr}, position)" for name, expr in _HEADER_LAYOUT_EXPRS.items()
    }
    layouts_df = materialize(
        lines_df.select("file_name", "position", header.alias("header"))
        .groupBy("file_name")
        .agg(
            *named_columns(
                header_at="min(position)", is_empty="count(position) = 0", **header_aggs
            )
        )
        .withColumn("file_fault", F.expr(_FILE_ERROR_EXPR))
    )
    return (
        lines_df.join(layouts_df.filter("file_fault IS NULL"), "file_name")
        .filter("position != header_at")
        .unionByName(layouts_df, allowMissingColumns=True)
        .select("file_name", *_HEADER_LAYOUT_EXPRS, "file_fault", "line")
    )


def _parse_lines(lines_df: DataFrame, allow_negative: bool) -> DataFrame:
    error_exprs = ["file_fault", _LINE_ERROR_EXPR]
    if not allow_negative:
        error_exprs.append("if(value < 0, 'negative', NULL)")
    parsed_columns = evaluate_once(
        cell_count="array_size(cells)",
        sensor_id=parse_sensor_id(F.expr("get(cells, sensor_id_index)")),
        measured_at=parse_time(F.expr("get(cells, measured_at_index)")),
        value=parse_value(F.expr("get(cells, value_index)")),
    )
    return (
        lines_df.filter("line IS NOT NULL OR file_fault IS NOT NULL")
        .withColumn("cells", split_cells(col("line")))
        .select("file_name", "file_fault", "line", "width", parsed_columns)
        .withColumn("reason", F.expr(f"coalesce({', '.join(error_exprs)})"))
        .selectExpr(
            "file_name", *READING_COLUMNS, "reason", "nvl2(reason, line, NULL) AS line"
        )
    )
