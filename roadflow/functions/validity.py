"""Validation rules for readings.

A *valid* reading has no null fields and a finite, non-negative value. Sensors report values below
1 during an outage, so a *live* reading is a valid reading with a value of at least 1.
"""

import sys

from pyspark.sql import Column
from pyspark.sql.functions import expr

MIN_LIVE_VALUE = 1.0


def is_valid(min_value: float = 0.0) -> Column:
    """Check that a reading has no nulls and a finite value >= ``min_value``. Never returns null.

    Spark orders NaN above infinity, so comparing against the maximum double excludes both, and
    the predicate can be pushed down to any file format or database.
    """
    return expr(
        "sensor_id IS NOT NULL AND measured_at IS NOT NULL AND value IS NOT NULL"
        f" AND value >= double('{float(min_value)}') AND value <= {sys.float_info.max}D"
    )


def is_outage(value_col: str = "value") -> Column:
    return expr(f"{value_col} < {MIN_LIVE_VALUE}D")


def invalid_reason() -> Column:
    """Return the reason code of the first failed validation rule, or null for a valid reading."""
    return expr("""CASE WHEN sensor_id IS NULL THEN 'null_sensor'
                WHEN measured_at IS NULL THEN 'null_time'
                WHEN value IS NULL THEN 'null_value'
                WHEN abs(value) >= double('Infinity') THEN 'not_finite'
                WHEN value < 0 THEN 'negative' END""")
