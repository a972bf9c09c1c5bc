"""Trend labels."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Change in flow (cars per hour) per second; 0.01 is a change of 36 cars per hour over one hour.
TREND_THRESHOLD = 0.01

TREND_LABELS = ("falling", "stable", "growing")

# Floating-point error in a slope depends on summation order. Without this tolerance, a slope
# exactly at the threshold could get a different label from one run to the next.
_TIE_MARGIN = 1e-13


def trend_label(slope_col: str, threshold: float | str = TREND_THRESHOLD) -> Column:
    """Label a slope ``growing`` above ``threshold``, ``falling`` below its negative, or ``stable``.

    ``threshold`` is a number or a column name. A null slope yields a null label.
    """
    limit = f"(double({threshold}) + {_TIE_MARGIN})"
    return expr(f"""CASE WHEN {slope_col} > {limit} THEN 'growing'
                 WHEN {slope_col} < -{limit} THEN 'falling'
                 WHEN {slope_col} IS NOT NULL THEN 'stable' END""")
