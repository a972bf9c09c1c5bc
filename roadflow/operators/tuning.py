"""Parameter sweeps for tuning the metrics jobs: trend threshold, window size and grace period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, isnotnull, lit, rank, struct

from roadflow.functions.clock import DAY, HOUR, MINUTE, add_seconds
from roadflow.functions.expressions import named_columns
from roadflow.functions.trend import TREND_THRESHOLD, trend_label
from roadflow.operators.cleaning import filter_valid_readings
from roadflow.operators.moments import (
    assign_windows,
    moment_aggregates,
    multi_resolution_moments,
    slope_sql,
    with_linear_fit,
)
from roadflow.schemas import WINDOW_KEY

CANDIDATE_THRESHOLDS = ("0.001", "0.005", "0.01", "0.02", "0.05", "0.1")
CANDIDATE_WINDOWS = (15 * MINUTE, 30 * MINUTE, HOUR, 2 * HOUR, 4 * HOUR, DAY)
CANDIDATE_GRACES = (0, MINUTE, 5 * MINUTE, 15 * MINUTE, HOUR, 6 * HOUR)


def threshold_sweep(
    metrics: DataFrame, thresholds: Sequence[str] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Count each sensor's windows per trend label for each candidate threshold."""
    label_counts = {
        f"{label}_windows": f"count_if(label = '{label}')"
        for label in ("growing", "falling", "stable")
    }
    candidates = ", ".join(f"struct('{text}', {float(text)}D)" for text in thresholds)
    return (
        metrics.selectExpr(
            "sensor_id",
            "slope_per_second",
            f"inline(array({candidates})) AS (threshold, bound)",
        )
        .withColumn("label", trend_label("slope_per_second", "bound"))
        .groupBy("sensor_id", "threshold")
        .agg(*named_columns(**label_counts))
    )


def window_size_sweep(
    readings: DataFrame, sizes: Sequence[int] = CANDIDATE_WINDOWS
) -> DataFrame:
    """Evaluate piecewise linear fits per sensor and window size, and flag the best size.

    Shorter windows always lower ``fit_rmse``, because they overfit the noise. ``expected_rmse``
    penalises each fitted parameter to estimate the out-of-sample error (generalised
    cross-validation). It is null where there are fewer than two readings per parameter.
    """
    sse = "sum(sse)"
    n = "sum(records_count)"
    num_params = "sum(if(sxx > 0, 2, 1))"
    gcv_rmse = (
        f"if({n} >= 2 * {num_params}, sqrt({sse} * {n}) / ({n} - {num_params}), NULL)"
    )
    rank_window = Window.partitionBy("sensor_id").orderBy(
        F.round("expected_rmse", 6).asc_nulls_last(), desc("window_seconds")
    )
    return (
        with_linear_fit(multi_resolution_moments(readings, sizes))
        .groupBy("sensor_id", "window_seconds")
        .agg(
            *named_columns(
                windows_count="count(*)",
                fit_rmse=f"sqrt({sse} / {n})",
                expected_rmse=gcv_rmse,
            )
        )
        .withColumn(
            "is_best", isnotnull("expected_rmse") & (rank().over(rank_window) == 1)
        )
    )


def grace_period_sweep(
    feed: DataFrame,
    grace_periods: Sequence[int] = CANDIDATE_GRACES,
    threshold: float = TREND_THRESHOLD,
) -> DataFrame:
    """Measure the impact of late data if hours are finalised after each grace period, in seconds.

    A window is ``incomplete`` if any of its valid readings arrive late. An incomplete window is
    ``missed`` if all of them do, and ``mislabelled`` if its on-time readings give a different trend
    label than the full set.
    """
    closes_at = add_seconds("window_end", "grace_seconds")
    on_time_moments = struct(*moment_aggregates(only="is_on_time")).alias("punctual")
    labels_differ = trend_label(slope_sql("punctual"), threshold) != trend_label(
        slope_sql("complete"), threshold
    )
    late_count = "complete.records_count - punctual.records_count"
    return (
        assign_windows(filter_valid_readings(feed))
        .withColumn(
            "grace_seconds",
            explode(lit(sorted(set(grace_periods))).cast("array<bigint>")),
        )
        .withColumn("is_on_time", col("received_at") < closes_at)
        .groupBy("grace_seconds", *WINDOW_KEY)
        .agg(struct(*moment_aggregates()).alias("complete"), on_time_moments)
        .select(
            "grace_seconds",
            *named_columns(
                on_time="punctual.records_count",
                late=late_count,
                labels_differ=labels_differ,
            ),
        )
        .groupBy("grace_seconds")
        .agg(
            *named_columns(
                late_readings="sum(late)",
                late_share="sum(late) / sum(late + on_time)",
                windows_count="count(*)",
                incomplete_windows="count_if(late > 0)",
                missed_windows="count_if(on_time = 0)",
                mislabelled_windows="count_if(on_time > 0 AND labels_differ)",
            )
        )
    )
