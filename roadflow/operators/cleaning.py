"""Parse and filter raw rows into typed, valid readings. None of these operations shuffle."""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadflow.functions.expressions import evaluate_once, named_columns
from roadflow.functions.parsing import (
    ANY_ISO_TIME,
    parse_sensor_id,
    parse_time,
    parse_value,
)
from roadflow.functions.validity import MIN_LIVE_VALUE, invalid_reason, is_valid
from roadflow.schemas import READING_COLUMNS


class NoSensorsError(ValueError):
    """Raised when the source has no row with a sensor id."""


def require_columns(
    df: DataFrame, columns: Sequence[str] = tuple(READING_COLUMNS)
) -> DataFrame:
    """Select ``columns`` by exact name, or raise a ValueError that lists the missing ones."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"The input lacks required columns: {', '.join(missing)}")
    return df.select(*columns)


def require_sensors(readings: DataFrame) -> DataFrame:
    """Return ``readings``, or raise if no row has a sensor id. The scan stops at the first match."""
    if not readings.select("sensor_id").filter("sensor_id IS NOT NULL").take(1):
        raise NoSensorsError("The source has no sensor")
    return readings


def parse_cells(raw_df: DataFrame, time_format: str | None = None) -> DataFrame:
    """Parse string columns into typed readings, with null for each value that cannot be parsed."""
    timestamp = parse_time("measured_at", time_format)
    value = parse_value("value")
    return raw_df.select(
        parse_sensor_id("sensor_id").alias("sensor_id"),
        evaluate_once(measured_at=timestamp, value=value),
    )


def parse_readings(raw_df: DataFrame, time_format: str | None = None) -> DataFrame:
    """Parse readings, dropping those with an unparseable timestamp or value. Null ids are kept."""
    return parse_cells(raw_df, time_format).filter(
        "measured_at IS NOT NULL AND value IS NOT NULL"
    )


def cast_readings(df: DataFrame) -> DataFrame:
    """Cast the three reading columns of any source to their types; failed casts become null.

    Timestamps without a time zone are interpreted as UTC.
    """
    df = require_columns(df)
    timestamp = col("measured_at").try_cast("timestamp")
    if dict(df.dtypes)["measured_at"] in ("string", "date", "timestamp_ntz"):
        timestamp = parse_time(col("measured_at").cast("string"), ANY_ISO_TIME)
    return df.select(
        *named_columns(
            sensor_id="try_cast(sensor_id AS bigint)",
            measured_at=timestamp,
            value="try_cast(value AS double)",
        )
    )


def filter_valid_readings(readings: DataFrame, min_value: float = 0.0) -> DataFrame:
    """Keep readings with no null fields and a finite value of at least ``min_value``."""
    return readings.filter(is_valid(min_value))


def filter_live_readings(readings: DataFrame) -> DataFrame:
    """Keep valid readings from sensors that were not in outage."""
    return filter_valid_readings(readings, MIN_LIVE_VALUE)


def find_invalid_readings(readings: DataFrame) -> DataFrame:
    """Return the rows that :func:`filter_valid_readings` drops, each with its ``reason``."""
    return readings.filter(~is_valid()).withColumn("reason", invalid_reason())


def drop_outages(readings: DataFrame, min_value: float = MIN_LIVE_VALUE) -> DataFrame:
    """Keep finite values of at least ``min_value``, without validating the other columns."""
    return readings.filter(col("value").between(float(min_value), sys.float_info.max))
