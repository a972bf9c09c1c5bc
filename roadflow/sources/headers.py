"""Read CSV headers without scanning entire files."""

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import SparkSession

_MAX_CONCURRENT_READS = 32
_JVM_CLASSES = (
    "org.apache.hadoop.fs.Path",
    "java.net.URI",
    "java.io.BufferedReader",
    "java.io.InputStreamReader",
    "org.apache.spark.sql.execution.datasources.CodecStreams",
)


class Header(NamedTuple):
    """A CSV file's column names (empty for an empty file) and its size in bytes."""

    names: tuple[str, ...]
    file_size: int


def read_headers(spark: SparkSession, uris: Sequence[str]) -> dict[str, Header]:
    """Read each file's header, supporting the same file systems and compression codecs as Spark."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    Path, URI, BufferedReader, InputStreamReader, CodecStreams = (
        getattr(spark._jvm, c) for c in _JVM_CLASSES
    )

    def read_header(uri: str) -> Header:
        path = Path(URI(uri))
        reader = BufferedReader(
            InputStreamReader(
                CodecStreams.createInputStream(hadoop_conf, path), "UTF-8"
            )
        )
        try:
            lines = (
                line.removeprefix("\ufeff") + "\n"
                for line in iter(reader.readLine, None)
            )
            names = next(csv.reader(line for line in lines if line.strip()), [])
        finally:
            reader.close()
        return Header(
            _make_safe_column_names(names),
            path.getFileSystem(hadoop_conf).getFileStatus(path).getLen(),
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        return dict(zip(uris, pool.map(read_header, uris)))


def _make_safe_column_names(names: list[str]) -> tuple[str, ...]:
    """Disambiguate empty and duplicate column names with a position suffix, as Spark does."""
    lowercase_names = [name.lower() for name in names]
    return tuple(
        (
            name
            if name and lowercase_names.count(name.lower()) == 1
            else f"{name or '_c'}{position}"
        )
        for position, name in enumerate(names)
    )
