"""Daily and weekly seasonality. ``hours`` is always the output of :func:`series.hourly_flow`."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, inline, lit, when

from roadflow.functions.clock import day_of_week, hour_of_day, is_weekend, utc_date
from roadflow.functions.expressions import named_columns
from roadflow.functions.udfs import collect_in_order, series_udf
from roadflow.operators.series import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    aggregate_complete_days,
    lag_hours_sql,
    with_lookback_columns,
)
from roadflow.schemas import WINDOW_KEY
from roadflow.sources.workspace import materialize

SEASONAL_LAGS = (*range(1, HOURS_PER_DAY + 1), HOURS_PER_WEEK)


def weekly_profile(hours: DataFrame) -> DataFrame:
    """Compute each sensor's mean flow and flow percentiles by weekday and hour.

    Hours are weighted equally regardless of their reading count. The 15th, 50th and 85th
    percentiles are linearly interpolated. ``day_of_week`` starts at 1 for Monday.

    Exact percentiles are affordable because each group grows by only one value per week.
    """
    time_keys = named_columns(
        day_of_week=day_of_week("window_start"), hour_of_day=hour_of_day("window_start")
    )
    return (
        hours.groupBy("sensor_id", *time_keys)
        .agg(
            *named_columns(
                hours_count="count(*)",
                avg_flow="avg(flow)",
                flows="sort_array(percentile(flow, array(0.15, 0.5, 0.85)))",
            )
        )
        .select(
            "*",
            *named_columns(
                p15_flow="flows[0]", median_flow="flows[1]", p85_flow="flows[2]"
            ),
        )
        .drop("flows")
    )


def median_flow_by_hour_of_day(hours: DataFrame) -> DataFrame:
    """Compute each sensor's median flow for each hour of the day."""
    hour_key = hour_of_day("window_start").alias("hour_of_day")
    return hours.groupBy("sensor_id", hour_key).agg(
        *named_columns(usual_flow="median(flow)")
    )


def find_anomalous_hours(
    hours: DataFrame,
    mad_multiple: float = 5.0,
    min_peers: int = 5,
    min_difference: float = 1.0,
) -> DataFrame:
    """Return hours that are outliers in their peer group by median absolute deviation (MAD).

    A peer group shares the same sensor, hour of day and day type (working day or weekend).
    """
    peer_window = "OVER (PARTITION BY sensor_id, hour_of_day, is_weekend)"
    time_keys = named_columns(
        hour_of_day=hour_of_day("window_start"), is_weekend=is_weekend("window_start")
    )
    threshold = f"greatest({mad_multiple} * mad, {min_difference})"
    return (
        hours.select(*WINDOW_KEY, "flow", *time_keys)
        .select(
            "*",
            *named_columns(
                usual_flow=f"median(flow) {peer_window}",
                peer_count=f"count(*) {peer_window}",
            ),
        )
        .withColumn("mad", expr(f"median(abs(flow - usual_flow)) {peer_window}"))
        .filter(f"peer_count >= {min_peers} AND abs(flow - usual_flow) > {threshold}")
        .select(
            *WINDOW_KEY,
            col("flow").alias("avg_cars_per_hour"),
            "usual_flow",
            "mad",
            *named_columns(direction="if(flow > usual_flow, 'high', 'low')"),
        )
    )


def autocorrelation(
    hours: DataFrame, lags: Sequence[int] = SEASONAL_LAGS, min_pairs: int = 24
) -> DataFrame:
    """Compute each sensor's flow autocorrelation, with lags measured in clock hours, not rows.

    The correlation is null if either the current or the lagged values are nearly constant.
    """
    lag_exprs = {f"lag_{lag}": lag_hours_sql("flow", lag) for lag in lags}
    stack_args = ", ".join(f"{lag}, lag_{lag}" for lag in lags)
    both_vary = "max(flow) - min(flow) >= 1e-6 AND max(earlier) - min(earlier) >= 1e-6"
    pearson = (
        "try_divide(covar_pop(earlier, flow), stddev_pop(earlier) * stddev_pop(flow))"
    )
    return (
        with_lookback_columns(hours, max(lags), **lag_exprs)
        .selectExpr(
            "sensor_id",
            "flow",
            f"stack({len(lags)}, {stack_args}) AS (lag_hours, earlier)",
        )
        .filter("earlier IS NOT NULL")
        .groupBy("sensor_id", "lag_hours")
        .agg(
            *named_columns(
                pair_count="count(*)",
                correlation=f"if({both_vary}, greatest(-1, least(1, {pearson})), NULL)",
            )
        )
        .filter(f"pair_count >= {min_pairs}")
    )


def week_over_week(hours: DataFrame) -> DataFrame:
    """Compare each sensor-day with the same day a week earlier, using only hours present in both.

    This keeps an outage in either week from looking like a change. ``flow_ratio`` > 1 means growth.
    """
    return (
        with_lookback_columns(
            hours, HOURS_PER_WEEK, previous=lag_hours_sql("flow", HOURS_PER_WEEK)
        )
        .filter("previous IS NOT NULL")
        .groupBy("sensor_id", utc_date("window_start").alias("utc_date"))
        .agg(
            *named_columns(
                matched_hours="count(*)",
                avg_flow="avg(flow)",
                previous_avg_flow="avg(previous)",
                flow_ratio="avg(flow) / avg(previous)",
            )
        )
    )


def find_peak_hours(hours: DataFrame) -> DataFrame:
    """Return the AM and PM peak hours of each sensor-day. Ties go to the earliest hour.

    ``peak_ratio`` is the peak flow divided by the whole day's mean hourly flow.
    """
    half_day = when(hour_of_day("window_start") < 12, "am").otherwise("pm")
    day_partition = "PARTITION BY sensor_id, utc_date"
    peak_filter = "FILTER (WHERE flow >= highest - 1e-9)"
    return (
        hours.select(
            "*", *named_columns(utc_date=utc_date("window_start"), half_day=half_day)
        )
        .withColumn("day_flow", expr(f"avg(flow) OVER ({day_partition})"))
        .withColumn("highest", expr(f"max(flow) OVER ({day_partition}, half_day)"))
        .groupBy("sensor_id", "utc_date", "half_day")
        .agg(
            *named_columns(
                hours_observed="count(*)",
                peak_start=f"min(window_start) {peak_filter}",
                peak_flow=f"min_by(flow, window_start) {peak_filter}",
                peak_ratio=f"min_by(flow / day_flow, window_start) {peak_filter}",
            )
        )
    )


def harmonic_model(hours: DataFrame, harmonics: int = 3) -> DataFrame:
    """Fit a least-squares harmonic regression to each sensor's daily cycle.

    Only sensors observed at all 24 hours of the day are fitted. Their history is first aggregated
    to sufficient statistics per hour of day: count, mean and sum of squared deviations.
    """
    fourier_terms = (
        f"{func}_{k}" for k in range(1, harmonics + 1) for func in ("cos", "sin")
    )
    terms = ["base_flow", *fourier_terms]
    schema = ", ".join(f"{name} double" for name in (*terms, "misfit"))
    fit_udf = series_udf(partial(_fit_harmonics, harmonics=harmonics), schema)
    return (
        hours.groupBy("sensor_id", hour_of_day("window_start").alias("hour_of_day"))
        .agg(
            *named_columns(
                n="count(*)", mean="avg(flow)", spread="var_pop(flow) * count(*)"
            )
        )
        .groupBy("sensor_id")
        .agg(
            *named_columns(
                hours_count="sum(n)",
                spread="sum(spread)",
                means=collect_in_order("struct(n, mean)", "hour_of_day"),
            )
        )
        .filter(f"size(means) = {HOURS_PER_DAY}")
        .select("*", inline(fit_udf("means")))
        .selectExpr(
            "sensor_id",
            "hours_count",
            *terms,
            "sqrt((spread + misfit) / hours_count) AS rmse",
        )
    )


def _fit_harmonics(
    offsets: np.ndarray, counts: np.ndarray, means: np.ndarray, harmonics: int
) -> tuple:
    """Fit each sensor's hourly means, returning its index, coefficients and weighted SSE."""
    angles = 2 * np.pi * np.arange(HOURS_PER_DAY) / HOURS_PER_DAY
    fourier_terms = [
        func(k * angles) for k in range(1, harmonics + 1) for func in (np.cos, np.sin)
    ]
    design = np.column_stack([np.ones(HOURS_PER_DAY), *fourier_terms])
    scale, means = (
        column.reshape(-1, HOURS_PER_DAY, 1) for column in (np.sqrt(counts), means)
    )
    coefficients = np.linalg.pinv(design * scale) @ (means * scale)
    weighted_sse = np.square((means - design @ coefficients) * scale).sum(axis=(1, 2))
    return np.arange(len(offsets) - 1), *coefficients[:, :, 0].T, weighted_sse


def network_index(hours: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute a daily traffic index (baseline 100) independent of which sensors are in service.

    The log flow of each complete sensor-day is decomposed into sensor and day fixed effects by
    alternating means. Sensor-days are repartitioned once. After that only the day effects are
    exchanged, and at one row per calendar day they are always small enough to broadcast.
    """
    days = materialize(
        aggregate_complete_days(hours, log_flow="ln(avg(flow))")
    ).repartition("sensor_id")
    sensor_effect = expr("avg(log_flow - day_effect) OVER (PARTITION BY sensor_id)")
    daily_aggs = named_columns(
        sensors="count(*)", day_effect="avg(log_flow - sensor_effect)"
    )

    def refit(with_day_effect: DataFrame) -> DataFrame:
        with_both_effects = with_day_effect.withColumn("sensor_effect", sensor_effect)
        return with_both_effects.groupBy("utc_date").agg(*daily_aggs)

    # The later joins imply this filter; making it explicit lets all iterations reuse one shuffle.
    day_effects = refit(
        days.filter("utc_date IS NOT NULL").withColumn("day_effect", lit(0.0))
    )
    for _ in range(iterations - 1):
        day_effects = refit(
            days.join(broadcast(day_effects.drop("sensors")), "utc_date")
        )
    return day_effects.select(
        "utc_date", "sensors", *named_columns(traffic_index="100 * exp(day_effect)")
    )
