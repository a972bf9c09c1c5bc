"""Validate CSV chunks before they are loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    count_if,
    expr,
    get,
    lit,
    size,
)

from roadflow.functions.expressions import evaluate_once, named_columns
from roadflow.functions.parsing import split_cells, split_lines
from roadflow.schemas import READING_COLUMNS
from roadflow.sources.workspace import materialize


def validate_chunk_files(chunk_files: DataFrame) -> DataFrame:
    """Check each ``(file_id, content)`` for missing columns, malformed lines and duplicate content.

    The first non-empty line is the header, and its names must match exactly. A data line is
    malformed if its field count differs or it has an unclosed quote. ``file_status`` is empty,
    missing_columns or ok, and ``same_as`` is the smallest lower id with the same content.

    Files are profiled map-side; only their counts and a digest are shuffled.
    """
    return build_validation_report(profile_file_contents(chunk_files))


def profile_file_contents(chunk_files: DataFrame) -> DataFrame:
    """Profile each ``(file_id, content)`` row for :func:`build_validation_report`."""
    digest_and_lines = evaluate_once(
        digest="unhex(sha2(content, 256))", lines=split_lines("content")
    )
    header_and_body = named_columns(
        header=split_cells(get("lines", 0)), body="slice(lines, 2, size(lines))"
    )
    profile_cols = named_columns(
        is_empty="size(lines) = 0",
        missing=_missing_columns(),
        data_lines="bigint(size(body))",
        ragged_lines=size(F.filter("body", _is_malformed_line)).cast("bigint"),
    )
    parsed_files = chunk_files.select("file_id", digest_and_lines).select(
        "*", *header_and_body
    )
    return parsed_files.select("file_id", "digest", *profile_cols)


def profile_file_lines(lines: DataFrame) -> DataFrame:
    """Profile files given as ``(file_id, position, line)`` rows, including a null line per file.

    Files with the same lines are treated as duplicates, regardless of line order.
    """
    headers = lines.groupBy("file_id").agg(
        *named_columns(header_at="min(position)", header="min_by(line, position)")
    )
    headers = materialize(headers.withColumn("header", split_cells(col("header"))))
    hash_sums = (f"sum(CAST(xxhash64({seed}, line) AS decimal(19)))" for seed in (1, 2))
    is_data_line = expr("position != header_at")
    profile_cols = named_columns(
        digest=f"binary(concat_ws(':', {', '.join(hash_sums)}))",
        is_empty="count(line) = 0",
        data_lines=count_if(is_data_line),
        ragged_lines=count_if(is_data_line & _is_malformed_line(col("line"))),
    )
    by_file = lines.join(headers, "file_id").groupBy(
        "file_id", *named_columns(missing=_missing_columns())
    )
    return by_file.agg(*profile_cols)


def build_validation_report(file_profiles: DataFrame) -> DataFrame:
    """Build the per-file report described in :func:`validate_chunk_files`."""
    profiles = materialize(file_profiles)
    originals = profiles.groupBy("digest").agg(
        *named_columns(original="min(file_id)", copies="count(*)")
    )
    return profiles.join(
        materialize(originals.filter("copies > 1")), "digest", "left"
    ).select(
        "file_id",
        *named_columns(
            file_status="CASE WHEN is_empty THEN 'empty'"
            " WHEN size(missing) > 0 THEN 'missing_columns' ELSE 'ok' END",
            missing_columns="array_join(missing, ',')",
            data_lines="data_lines",
            ragged_lines="ragged_lines",
            same_as="nullif(original, file_id)",
        ),
    )


def _missing_columns() -> Column:
    required = lit(sorted(READING_COLUMNS))
    return coalesce(array_except(required, "header"), required)


def _is_malformed_line(line: Column) -> Column:
    return coalesce(array_size(split_cells(line)) != array_size("header"), lit(True))
