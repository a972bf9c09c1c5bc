"""Synthetic test rows for edge cases that are possible but rare in real data."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import INF, NAN


def _august_timestamp(seconds: float) -> datetime:
    return datetime(2022, 8, 3, tzinfo=UTC) + timedelta(seconds=seconds)


def _february_timestamp(seconds: float) -> datetime:
    return datetime(2023, 2, 2, tzinfo=UTC) + timedelta(seconds=seconds)


def _make_series(sensor_id: int, points, to_timestamp=_august_timestamp) -> list[tuple]:
    return [(sensor_id, to_timestamp(second), float(value)) for second, value in points]


_COMPLETE_READINGS = [
    # Fractional seconds on both sides of hour and day boundaries.
    *_make_series(
        9001, [(0.25, 5), (0.75, 9), (1.5, 4), (3599.999999, 7), (3600, 8), (-0.5, 0.5)]
    ),
    # Timestamps around the Unix epoch, including negative epoch seconds.
    *_make_series(
        9002,
        [(-3601, 3), (-1800.5, 0), (-1, 0), (0, 0), (1799, 6), (3600, 2)],
        lambda second: datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=second),
    ),
    # Large, nearly constant values.
    *_make_series(9003, [(second * 97, 1e6 + second % 3 / 8) for second in range(80)]),
    # Slopes exactly at the threshold, multiple values for one timestamp, and a negative zero.
    *_make_series(
        9004, [(0, 0), (100, 1), (300, 3), (3600, 9), (3900, 6), (7200, 1), (7200, 2)]
    ),
    *_make_series(9004, [(10800, -0.0), (10801, 0.0)]),
    # A multi-day outage and a multi-day stuck value, both with long gaps between readings.
    *_make_series(9005, [(i * 40000, 0) for i in range(9)] + [(360000, 12)]),
    *_make_series(9005, [(400000 + i * 50000, 7.5) for i in range(8)]),
    # Gaps of exactly and just over 30 minutes, one of them spanning midnight.
    *_make_series(-7, [(85000, 10), (86800, 20), (88601, 30)]),
    # Two hours on the same day with extremely large values, the second with a steeper slope.
    *_make_series(9009, [(0, 2**69), (2048, 2**70), (3600, 2**71), (5648, 2**73)]),
    *_make_series(2**62, [(60, 33.3)] * 300),
    (3, _august_timestamp(50), NAN),
    (9006, datetime(2099, 12, 31, 23, 59, 59, tzinfo=UTC), 4.0),
]

_INVALID_READINGS = [
    (None, None, None),
    (None, None, None),
    (9007, None, 5.0),
    (9007, _august_timestamp(1), -INF),
    (9008, _august_timestamp(1), NAN),
    (9008, _august_timestamp(1), NAN),
    (9008, _august_timestamp(2), INF),
    (9008, _august_timestamp(3), None),
]

_ARRIVALS = [
    (9001, _february_timestamp(0.5), 5.0, _february_timestamp(2)),
    (9001, _february_timestamp(0.5), 6.0, _february_timestamp(2)),
    (9001, _february_timestamp(0.25), 7.0, _february_timestamp(2)),
    # Just before (on time) and exactly at (late) the end of a 15-minute grace period.
    (9001, _february_timestamp(10), 8.0, _february_timestamp(4499.999)),
    (9001, _february_timestamp(20), 9.0, _february_timestamp(4500)),
    (9001, _august_timestamp(0.25), 5.0, _february_timestamp(9000)),
    (9001, _august_timestamp(0.75), 1.0, _february_timestamp(-80000)),
    (9001, _august_timestamp(0.75), 2.0, _february_timestamp(80000)),
    # Two outage sessions merged by a reading that arrives the next day.
    (9005, _february_timestamp(-80000), 0.0, _february_timestamp(-79999)),
    (9005, _february_timestamp(-77000), 0.0, _february_timestamp(-76999)),
    (9005, _february_timestamp(-78500), 0.5, _february_timestamp(85000)),
    (9005, _february_timestamp(-75200), 0.0, _february_timestamp(85000)),
    (9006, datetime(2099, 1, 1, tzinfo=UTC), 3.0, _february_timestamp(-86000)),
    (None, None, None, _february_timestamp(400000)),
    # The sentinel date that some systems use for "unknown".
    (9009, _february_timestamp(0), 2.0, datetime(1, 1, 1, tzinfo=UTC)),
]

_EXPORT_ROWS = [
    (None, None, None, None),
    ("sensor_id", "measured_at", "value", "note"),
    (
        "0000000000000000000000007",
        " 2022-08-31T23:59:59 ",
        "+.5e1",
        'line\nbreak, "quote"\r\n',
    ),
    ("4294967295", "2022-12-31 23:59:59", "1.", "#\\"),
    ("4294967296", "2023-01-01 00:00:00", "1e999", " "),
    ("٣", "2022-08-01 00:00:00", "1", '""'),
    ("+3", "2022-09-31 00:00:00", "5", None),
    ("3", "2022-08-01 24:00:00", "5", None),
    ("3", "2022-08-01 00:00:60", "5", None),
    ("3", "2022-08-01 00:00:00.5", "5", None),
    ("3", "2022-8-1 00:00:00", "5", None),
    ("3", "2022-08-01 00:00:00\n", "5", None),
    ("3", "0000-01-01 00:00:00", "5", None),
    *(
        ("3", "2022-08-01 00:00:00", invalid_number, None)
        for invalid_number in ("5d", "0x10", "Infinity", "\t5", "1_0")
    ),
]

_HEADER = "sensor_id,measured_at,value"
_LINE = "7,2022-08-01 00:00:00,5"
_LONG_NOTE = 'a,""b""' * 20_000

_CHUNK_CONTENTS = [
    None,
    "",
    "\ufeff",
    "\r\n\n",
    f"\ufeff\n\r\n{_HEADER}\r\n\r\n{_LINE}",
    f'{_HEADER}\n{_HEADER}\n{_LINE}\n{_LINE},\n \n7,2022-08-01 00:00:00,"5\n{_LINE}\n',
    f"{_LINE}\n{_HEADER}\n{_LINE}\n",
    f"sensor_id, measured_at,value\n{_LINE}\n",
    f'"sensor_id,measured_at,value\n{_LINE}\n',
    f'note,{_HEADER}\n"{_LONG_NOTE}",{_LINE}\n"",{_LINE}\n,"7","2022-08-01T00:00:01"," -2 "\n',
    f"{_HEADER}\n{_LINE}\n",
    f"{_HEADER}\n{_LINE}\n",
]

_AUDIT_ROWS = [
    ("other", "failed", "negative_values=12, x", _august_timestamp(0)),
    ("other", "success", "a=b=1", _august_timestamp(0)),
    ("other", "failed", "negative_values=" + "9" * 19, _august_timestamp(300000)),
    ("other", "FAILED", "=007", _august_timestamp(300001)),
    ("other", "success", "no number", _august_timestamp(600000)),
    (
        "other",
        "failed",
        "negative_values=x negative_values=3",
        _august_timestamp(600000),
    ),
]

_INCIDENTS = [
    (-1, 3, _august_timestamp(0.5), _august_timestamp(7200), None),
    (-2, 3, _august_timestamp(0.5), _august_timestamp(7200), "minor"),
    (-3, 3, _august_timestamp(60), _august_timestamp(60), "minor"),
    (
        -4,
        9001,
        datetime(1969, 12, 31, tzinfo=UTC),
        datetime(2099, 1, 1, tzinfo=UTC),
        "severe",
    ),
]

EDGE_CASE_ROWS = {
    "measurements_history": _COMPLETE_READINGS + _INVALID_READINGS,
    "measurements_demo": _COMPLETE_READINGS,
    "measurements_feed": _ARRIVALS,
    "export_rows": _EXPORT_ROWS,
    "chunk_files": [
        *enumerate(_CHUNK_CONTENTS, start=1_000_000),
        (-1, f"{_HEADER}\n{_LINE}"),
    ],
    "window_reviews": [
        (-1, 9001, _august_timestamp(0), "OK"),
        (-2, 9001, _august_timestamp(1), "stuck"),
    ],
    "confirmed_incidents": _INCIDENTS,
    "quality_checks": _AUDIT_ROWS,
}


def write_edge_case_dataset(sample_dir: Path, output_dir: Path) -> Path:
    """Copy a dataset, appending the edge-case rows to each table."""
    for name in EDGE_CASE_ROWS:
        table = pq.read_table(sample_dir / f"{name}.parquet")
        records = [dict(zip(table.column_names, row)) for row in EDGE_CASE_ROWS[name]]
        extended = pa.concat_tables(
            [table, pa.Table.from_pylist(records, table.schema)]
        )
        pq.write_table(extended, output_dir / f"{name}.parquet", row_group_size=20_000)
    return output_dir


def write_empty_dataset(sample_dir: Path, output_dir: Path) -> Path:
    """Write a dataset with the sample's schemas and no rows."""
    for name in EDGE_CASE_ROWS:
        schema = pq.read_schema(sample_dir / f"{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return output_dir
