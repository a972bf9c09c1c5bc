"""Helpers for building small test DataFrames and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, SparkSession

from roadflow.schemas import FEED, READINGS
from roadflow.sources.table import create_literal_df

# A Monday.
T0 = datetime(2024, 1, 1, tzinfo=UTC)

NAN = float("nan")
INF = float("inf")

# Rows that every operator on valid readings must ignore.
INVALID_ROWS = [
    (None, 5, 1.0),
    (1, None, 1.0),
    *((1, 5, value) for value in (None, NAN, INF, -1.0)),
]


def at(seconds: float | None) -> datetime | None:
    return None if seconds is None else T0 + timedelta(seconds=seconds)


def hour(hours: float) -> datetime:
    return at(hours * 3600)


def make_readings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a readings DataFrame from ``(sensor, seconds after T0, value)`` tuples."""
    return create_literal_df(spark, [(s, at(t), v) for s, t, v in rows], READINGS.ddl)


def make_feed_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a feed DataFrame from ``(sensor, event time, value, arrival time)`` tuples.

    Both times are given in seconds after T0.
    """
    return create_literal_df(
        spark, [(s, at(t), v, at(r)) for s, t, v, r in rows], FEED.ddl
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, with timestamps in UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_to_utc, row)) for row in zip(*columns)]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def files_scanned(spark: SparkSession) -> Iterator[list[str]]:
    """Record the input files of every collect, count, persist or write inside the block."""
    df_class, scanned_files = type(spark.range(0)), []

    def track_input_files(action):
        def wrapper(df):
            scanned_files.extend(df.inputFiles())
            return action(df)

        return wrapper

    actions = {
        name: track_input_files(getattr(df_class, name))
        for name in ("collect", "count", "persist")
    }
    with patch.multiple(
        df_class, write=property(track_input_files(df_class.write.fget)), **actions
    ):
        yield scanned_files


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


def inject_crash(
    target, method_name: str, call: int = 1, after: bool = False
) -> AbstractContextManager:
    """Patch a method so the given call raises :class:`SimulatedCrash`, before or after it runs."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    return patch.object(target, method_name, wrapper)


def run_sql(statement: str, data_dir: Path | str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on a dataset directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.sql(statement)
        return result.columns, [tuple(map(_to_utc, row)) for row in result.fetchall()]


def assert_rows_equal(
    actual: DataFrame | Sequence[tuple],
    expected: DataFrame | Iterable[tuple],
    tolerance: float = 1e-7,
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within ``tolerance``."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data, key=_sort_key
        )
        for data in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        is_equal = len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row, [tolerance] * len(row))
        )
        assert (
            is_equal
        ), f"got {row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row: tuple) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    floats = [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]
    return non_floats, floats


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right
