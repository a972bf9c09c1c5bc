"""Flow statistics, a local linear regression and a trend label per sensor and time window.

Traffic varies with the time of day, so a single linear fit over a whole series is uninformative.
Within a short window it is a reasonable approximation, and its slope shows whether traffic is
increasing or decreasing.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from roadflow.functions.clock import DAY, HOUR, MINUTE, WEEK, add_seconds, window_index
from roadflow.functions.trend import TREND_THRESHOLD, trend_label
from roadflow.operators.moments import (
    flow_statistics,
    merge_moments,
    rebase_moments,
    multi_resolution_moments,
    window_moments,
    with_linear_fit,
)
from roadflow.schemas import AGGREGATES, REGRESSION, WINDOW_KEY

ZOOM_LEVELS = (15 * MINUTE, HOUR, DAY, WEEK)


def window_metrics(
    readings: DataFrame, window_seconds: int = HOUR, threshold: float = TREND_THRESHOLD
) -> DataFrame:
    """Return the metrics for each sensor and tumbling window that contains a valid reading."""
    return compute_window_metrics(
        window_moments(readings, window_seconds), window_seconds, threshold
    )


def compute_window_metrics(
    moments: DataFrame,
    window_seconds: int | str = HOUR,
    threshold: float = TREND_THRESHOLD,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute the published metrics from moments, preceded by the pass-through columns in ``keep``."""
    return with_linear_fit(moments).select(
        *keep,
        *WINDOW_KEY,
        add_seconds("window_start", window_seconds).alias("window_end"),
        "records_count",
        *flow_statistics(),
        "slope_per_second",
        "intercept",
        "r2_score",
        trend_label("slope_per_second", threshold).alias("trend_label"),
    )


def with_calculated_at(metrics: DataFrame, calculated_at: datetime) -> DataFrame:
    return metrics.withColumn("calculated_at", lit(calculated_at))


def aggregates_table(metrics: DataFrame, calculated_at: datetime) -> DataFrame:
    """Build the rows for the ``traffic_window_aggregates`` table."""
    return with_calculated_at(metrics, calculated_at).select(*AGGREGATES.columns)


def regression_table(metrics: DataFrame, calculated_at: datetime) -> DataFrame:
    """Build the rows for the ``traffic_local_regression`` table."""
    return with_calculated_at(metrics, calculated_at).select(*REGRESSION.columns)


def join_result_tables(aggregates: DataFrame, regression: DataFrame) -> DataFrame:
    """Full outer join the two result tables, keeping windows that appear in only one of them."""
    join_keys = [name for name in aggregates.columns if name in regression.columns]
    return aggregates.join(regression, join_keys, "full")


def multi_resolution_metrics(
    readings: DataFrame,
    window_sizes: Sequence[int] = ZOOM_LEVELS,
    threshold: float = TREND_THRESHOLD,
) -> DataFrame:
    """Compute metrics for several window sizes, in seconds, from a single scan of the readings."""
    moments = multi_resolution_moments(readings, window_sizes)
    return compute_window_metrics(
        moments, "window_seconds", threshold, keep=["window_seconds"]
    )


def sliding_window_metrics(
    readings: DataFrame,
    window_seconds: int = HOUR,
    slide_seconds: int = 15 * MINUTE,
    threshold: float = TREND_THRESHOLD,
) -> DataFrame:
    """Compute sliding window metrics by merging pre-aggregated panes, each one slide long.

    A pane is shuffled to every block in which one of its windows starts (almost always just one),
    and is replicated per window only after the shuffle.
    """
    panes_per_window, remainder = divmod(window_seconds, slide_seconds)
    if remainder:
        raise ValueError("The window must be a whole number of slides long")
    slides_per_block = 64 * panes_per_window
    earliest_slide = f"(slide - {panes_per_window - 1})"
    blocks = f"sequence(floor({earliest_slide} / {slides_per_block}), floor(slide / {slides_per_block}))"
    panes = (
        window_moments(readings, slide_seconds)
        .withColumn("slide", window_index("window_start", slide_seconds))
        .withColumn("block", expr(f"explode({blocks})"))
        .repartition("sensor_id", "block")
        .withColumn("first_slide", expr(f"explode(sequence({earliest_slide}, slide))"))
        .filter(f"floor(first_slide / {slides_per_block}) = block")
    )
    partials = rebase_moments(
        panes, expr(f"timestamp_seconds(first_slide * {slide_seconds})")
    )
    return compute_window_metrics(
        merge_moments(partials, ("block", *WINDOW_KEY)), window_seconds, threshold
    )
