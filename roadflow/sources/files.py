"""File utilities backed by the Hadoop file system that Spark uses for each path."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from roadflow.session import session_setting

# maxFileAge for file streams, which by default ignore files modified more than a week earlier.
ANY_AGE = "36500d"


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_entry_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List file and subfolder names matching a glob, or ``[]`` if ``folder`` does not exist."""
    statuses = _glob_statuses(spark, folder, pattern)
    if not statuses:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(
        path.rpartition("/")[2] for path in _java_array_to_strings(spark, paths)
    )


def iter_data_files(spark: SparkSession, path: str) -> Iterator:
    """Iterate over the Hadoop ``FileStatus`` of each non-hidden, non-empty file at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    statuses = (entry for entry in fs.listStatus(hadoop_path) if entry.isFile())
    return (
        file
        for file in statuses
        if file.getLen() and file.getPath().getName()[0] not in "_."
    )


def list_input_files(rows: DataFrame) -> list[str]:
    """Return the URIs of the DataFrame's input files."""
    return _java_array_to_strings(rows.sparkSession, rows._jdf.inputFiles())


def listing(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``uri`` of every file that Spark finds at ``path``, including zero-byte files.

    The DataFrame is built in the JVM from Spark's file index, without passing through Python.
    """
    jvm = spark._jvm
    input_files = spark.read.load(path, "binaryFile")._jdf.inputFiles()
    uri_seq = getattr(jvm, "scala.Predef").genericWrapArray(input_files).toSeq()
    encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    uri_dataset = spark._jsparkSession.createDataset(uri_seq, encoder)
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def literal_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters to match only that file."""
    return _escape_glob(unquote(uri))


def require_replaceable(rows: DataFrame, folder: str, output_glob: str) -> None:
    """Raise if ``folder`` contains anything but previous output, or any input file of ``rows``.

    ``output_glob`` identifies previous output. This check makes a mistyped output path fail the
    job instead of overwriting unrelated files.
    """
    spark = rows.sparkSession
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return
    allowed_glob = f"{{{output_glob},_SUCCESS,_temporary,.*.crc,.spark-staging-*}}"
    if len(_glob_statuses(spark, folder, allowed_glob)) != len(
        fs.listStatus(hadoop_path)
    ):
        raise FileExistsError(
            f"{folder} holds something other than earlier output of this job"
        )
    target = urlsplit(hadoop_path.toUri().toString())
    for source in map(urlsplit, list_input_files(rows)):
        if source.netloc == target.netloc and source.path.startswith(f"{target.path}/"):
            raise FileExistsError(f"The output folder {folder} holds the input")


@contextmanager
def tuned_for_many_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune the session to list and read many small files with fewer tasks.

    By default, Spark runs one listing task per explicit path and reads at most 32 files per task.
    """
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with (
        session_setting(
            spark, parallelism_key, str(spark.sparkContext.defaultParallelism)
        ),
        session_setting(spark, "spark.sql.files.openCostInBytes", "8k"),
    ):
        yield


def _java_array_to_strings(spark: SparkSession, java_array) -> list[str]:
    """Fetch a Java array in one Py4J call; per-element calls take seconds per 10,000 files."""
    joined = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(java_array).mkString("\0")
    )
    return joined.split("\0") if joined else []


def _glob_statuses(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = resolve_path(spark, f"{_escape_glob(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
