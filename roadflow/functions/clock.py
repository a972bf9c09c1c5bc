"""UTC date and time arithmetic.

All calculations use Unix epoch time, so results are independent of the session time zone.
``time_col`` arguments are timestamp column names.
"""

import re
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_format, expr, lit

MINUTE = 60
HOUR = 3600
DAY = 86400
WEEK = 604800
MICROS_PER_SECOND = 1_000_000

UNDATED = "undated"

_UNIT_SECONDS = {"second": 1, "minute": MINUTE, "hour": HOUR, "day": DAY, "week": WEEK}
_DURATION_PART_PATTERN = rf"(\d+)\s*({'|'.join(_UNIT_SECONDS)})s?\s*"


def duration_seconds(text: str) -> int:
    """Parse a duration such as ``1 hour`` or ``1 hour 30 minutes`` into seconds."""
    normalized = text.strip().lower()
    parts = re.findall(_DURATION_PART_PATTERN, normalized)
    seconds = sum(int(count) * _UNIT_SECONDS[unit] for count, unit in parts)
    if seconds == 0 or re.sub(_DURATION_PART_PATTERN, "", normalized):
        raise ValueError(
            f"{text!r} is not a positive duration in {', '.join(_UNIT_SECONDS)}"
        )
    return seconds


def first_of_month(day: date, month_offset: int = 0) -> datetime:
    """Return UTC midnight on the first of ``day``'s month, shifted by ``month_offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return datetime(year, month + 1, 1, tzinfo=UTC)


def window_start(time_col: str, window_seconds: int | str = HOUR) -> Column:
    """Return the start of the half-open, epoch-aligned tumbling window containing ``time_col``."""
    epoch_seconds = f"unix_seconds({time_col})"
    return expr(
        f"timestamp_seconds({epoch_seconds} - pmod({epoch_seconds}, {window_seconds}))"
    )


def seconds_into_window(time_col: str, window_seconds: int = HOUR) -> Column:
    """Return the offset of ``time_col`` from its window start, in whole seconds."""
    return expr(f"pmod(unix_seconds({time_col}), {window_seconds})")


def window_index(time_col: str, window_seconds: int = HOUR) -> Column:
    """Return the window index since the epoch; consecutive windows have consecutive indices."""
    return expr(f"floor(unix_seconds({time_col}) / {window_seconds})")


def add_seconds(time_col: str, seconds: int | str) -> Column:
    """Add ``seconds``, given as a number or a column name, to ``time_col``."""
    return expr(
        f"timestamp_micros(unix_micros({time_col}) + ({seconds}) * {MICROS_PER_SECOND}L)"
    )


def utc_date(time_col: str) -> Column:
    return expr(f"date_from_unix_date(int(floor(unix_seconds({time_col}) / {DAY})))")


def day_range_predicate(time_col: str, start_day: int, end_day: int) -> str:
    """Build a SQL predicate for UTC epoch days ``[start_day, end_day)`` that supports pushdown."""
    start, stop = (f"timestamp_seconds({day * DAY})" for day in (start_day, end_day))
    return f"({time_col} >= {start} AND {time_col} < {stop})"


def utc_month(time_col: str) -> Column:
    """Return the month as ``YYYY-MM``, or ``undated`` for a null timestamp."""
    return coalesce(date_format(utc_date(time_col), "yyyy-MM"), lit(UNDATED))


def format_utc_timestamp(time_col: str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD hh:mm:ss``, with fractional seconds if present."""
    epoch = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return expr(f"string(timestampadd(MICROSECOND, unix_micros({time_col}), {epoch}))")


def hour_of_day(time_col: str) -> Column:
    return expr(f"int(pmod(unix_seconds({time_col}), {DAY}) div {HOUR})")


def day_of_week(time_col: str) -> Column:
    """Return the ISO weekday (Monday=1, Sunday=7), counting from Thursday, 1970-01-01."""
    return expr(f"int(pmod(floor(unix_seconds({time_col}) / {DAY}) + 3, 7) + 1)")


def is_weekend(time_col: str) -> Column:
    return day_of_week(time_col) >= 6
