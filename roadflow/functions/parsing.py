"""Strict CSV parsing. Malformed values become null."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    try_to_timestamp,
    when,
)

MAX_SENSOR_ID = 4294967295

# Special format that accepts any ISO 8601 timestamp, with optional fractional seconds and zone.
ANY_ISO_TIME = "iso"

_DIGITS_PATTERN = r"\A[0-9]++\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_DATE_PATTERN = r"\A\s*(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]"
_TIMEZONE_PATTERN = r":[0-9.]+\s*[A-Z+-]"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Quoting starts only at the beginning of a cell, and "" inside it is an escaped quote. Possessive
# quantifiers keep matching linear and avoid stack overflows on long cells.
_CELL_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^,]*+'


def parse_sensor_id(cell: str | Column) -> Column:
    """Parse ASCII digits as a sensor ID in the unsigned 32-bit range."""
    text = trim(cell)
    sensor_id = text.try_cast("bigint")
    return when(text.rlike(_DIGITS_PATTERN) & (sensor_id <= MAX_SENSOR_ID), sensor_id)


def parse_time(cell: str | Column, time_format: str | None = None) -> Column:
    """Parse a valid ``YYYY-MM-DD hh:mm:ss`` timestamp, allowing ``T`` as the separator.

    Other formats require ``time_format``: either ``iso`` or a Spark datetime pattern such as
    ``dd.MM.yyyy HH:mm``. Timestamps without a time zone are interpreted as UTC.
    """
    text = trim(cell)
    if time_format is None:
        return when(text.rlike(_TIMESTAMP_PATTERN), _parse_as_utc(text))
    if time_format == ANY_ISO_TIME:
        naive_timestamp = text.try_cast("timestamp_ntz").cast("string")
        timestamp = when(
            text.rlike(_TIMEZONE_PATTERN), text.try_cast("timestamp")
        ).otherwise(_parse_as_utc(naive_timestamp))
        # Require a date, since Spark defaults time-only strings to the current date.
        return when(text.rlike(_DATE_PATTERN), timestamp)
    pattern_letters = re.sub("'[^']*'", "", time_format)
    if not re.search("[VzOXxZ]", pattern_letters):
        text = concat(text, lit(" Z"))
        time_format = f"{time_format} X"
    return try_to_timestamp(text, lit(time_format))


def parse_value(cell: str | Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    text = trim(cell)
    number = when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return when(F.abs(number) < float("inf"), number)


def split_lines(content_col: str) -> Column:
    """Split file content into non-empty lines, dropping a leading BOM. Null yields ``[]``."""
    text = regexp_replace(concat_ws("", content_col, lit("\n")), "\\A\ufeff", "")
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def split_cells(line: Column) -> Column:
    """Split a CSV line into unquoted cells, or return null if it has an unclosed quote."""
    cells = regexp_extract_all(concat(line, lit(",")), lit(f"({_CELL_PATTERN}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        ~has_unclosed_quote(line), transform(cells, _unquote)
    )


def has_unclosed_quote(line: Column) -> Column:
    """Return whether a CSV line ends inside a quoted cell."""
    return line.contains('"') & ~line.rlike(
        rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
    )


def strip_carriage_return(line_col: str) -> Column:
    """Strip the trailing CR left by splitting CRLF-terminated text on LF."""
    return expr(
        rf"if(endswith({line_col}, '\r'), left({line_col}, length({line_col}) - 1), {line_col})"
    )


def _parse_as_utc(naive_timestamp: Column) -> Column:
    return concat(naive_timestamp, lit("Z")).try_cast("timestamp")


def _unquote(cell: Column) -> Column:
    unquoted = regexp_replace(cell, r'(?s)\A"(.*)"([^"]*)\z', "$1$2")
    return when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        cell
    )
