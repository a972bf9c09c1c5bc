"""Read CSV files by header name and write them without altering field values."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from roadflow.functions.clock import format_utc_timestamp
from roadflow.functions.expressions import named_columns
from roadflow.functions.parsing import has_unclosed_quote
from roadflow.operators.cleaning import require_columns
from roadflow.sources import files
from roadflow.sources.headers import read_headers
from roadflow.sources.lines import read_lines

CHUNK_ROWS = 500_000


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a CSV file or folder with all columns as strings and empty fields as null.

    Files are unioned by column name; only their headers are read to resolve the schema. If
    ``columns`` is given, only those are returned and every file must contain them.

    Quoted fields may contain line breaks. Multiline files are not splittable, so files large
    enough for Spark to split are first scanned for lines with an unclosed quote. Pass
    ``multiline`` to set the mode for all files and skip that scan.
    """
    headers = read_headers(spark, sorted(files.list_input_files(spark.read.text(path))))
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    large_uris = {
        uri for uri, header in headers.items() if header.file_size > max_partition_bytes
    }
    splittable_uris = set() if multiline else large_uris
    if large_uris and multiline is None:
        splittable_uris -= _find_multiline_files(spark, large_uris)

    groups = defaultdict(list)
    for uri, header in headers.items():
        groups[uri not in splittable_uris, header.names].append(files.literal_path(uri))
    dfs = [
        _scan(spark, paths, use_multiline, names)
        for (use_multiline, names), paths in groups.items()
        if names
    ]
    dfs = dfs or [_scan(spark, path, multiline=False)]
    if columns is not None:
        dfs = [require_columns(df, columns) for df in dfs]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Read :func:`write_csv` output, adding the source file name as ``chunk_file``."""
    return _scan(spark, folder, multiline=True).selectExpr(
        "_metadata.file_name AS chunk_file", "*"
    )


def read_typed_chunks(
    spark: SparkSession, folder: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read :func:`write_csv` output and cast its columns to ``column_types``.

    The data is known to be well formed, so plain casts are used instead of the strict parsers.
    """
    raw_df = _scan(spark, folder, False, list(column_types))
    cast_exprs = {
        name: (
            f"timestamp({name} || 'Z')"
            if dtype == "timestamp"
            else f"cast({name} AS {dtype})"
        )
        for name, dtype in column_types.items()
    }
    return raw_df.select(*named_columns(**cast_exprs))


def write_csv(df: DataFrame, folder: str, rows_per_file: int = CHUNK_ROWS) -> None:
    """Overwrite previous output in ``folder`` with CSV files with headers. Does not shuffle."""
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be at least 1")
    files.require_replaceable(df, folder, "part-*.csv")
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    (
        df.withColumns(
            {name: format_utc_timestamp(f"`{name}`") for name in timestamp_columns}
        )
        .write.option("maxRecordsPerFile", rows_per_file)
        .csv(
            folder,
            mode="overwrite",
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    )


def _scan(
    spark: SparkSession,
    paths: str | list[str],
    multiline: bool,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Read CSV files that share a header, building the schema from ``columns`` if given."""
    schema = (
        StructType([StructField(name, StringType()) for name in columns])
        if columns
        else None
    )
    with files.tuned_for_many_files(spark):
        return spark.read.csv(
            paths, schema, header=True, escape='"', multiLine=multiline
        )


def _find_multiline_files(spark: SparkSession, uris: set[str]) -> set[str]:
    lines_df = read_lines(spark, [*map(files.literal_path, uris)])
    multiline_df = (
        lines_df.filter(has_unclosed_quote(lines_df.line))
        .select("file_path")
        .distinct()
    )
    multiline_paths = {urlsplit(uri).path for (uri,) in multiline_df.collect()}
    return {uri for uri in uris if urlsplit(uri).path in multiline_paths}
