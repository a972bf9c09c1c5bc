"""Analysis of hourly linear trends: significance, runs, transitions and goodness of fit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, pmod, row_number, struct, when

from roadflow.functions.clock import DAY, HOUR, hour_of_day, utc_date, window_start
from roadflow.functions.expressions import quantize_to_millionths, named_columns
from roadflow.functions.trend import TREND_THRESHOLD, trend_label
from roadflow.functions.validity import is_outage
from roadflow.operators.cleaning import filter_valid_readings
from roadflow.operators.moments import (
    assign_windows,
    merge_moments,
    moment_aggregates,
    rebase_moments,
    slope_sql,
    window_moments,
    with_linear_fit,
)
from roadflow.operators.runs import find_hourly_runs, first_value, last_value
from roadflow.operators.series import (
    lag_hours_sql,
    with_lookback_columns,
    lookback_frame_sql,
)
from roadflow.schemas import WINDOW_KEY

REVERSAL_HOURS = 3


def slope_significance(
    readings: DataFrame,
    threshold: float = TREND_THRESHOLD,
    standard_errors: float = 2.0,
) -> DataFrame:
    """Return the slope and its standard error for each hour with enough readings to estimate them.

    ``firm_label`` is the label shared by both bounds of the slope's confidence interval, or
    ``uncertain`` if their labels differ.
    """
    margin = f"{standard_errors} * slope_stderr"
    low_label = trend_label(f"(slope_per_second - {margin})", threshold)
    high_label = trend_label(f"(slope_per_second + {margin})", threshold)
    return (
        with_linear_fit(window_moments(readings))
        .filter("records_count >= 3 AND sxx > 0")
        .select(
            *WINDOW_KEY,
            "records_count",
            "slope_per_second",
            *named_columns(slope_stderr="sqrt(sse / ((records_count - 2) * sxx))"),
        )
        .withColumn(
            "firm_label",
            when(low_label == high_label, low_label).otherwise("uncertain"),
        )
    )


def trend_runs(hourly_metrics: DataFrame) -> DataFrame:
    """Group each sensor's consecutive hours with the same trend label into runs.

    A missing hour ends a run. ``first_avg`` and ``last_avg`` are the means of the run's first and
    last hours.
    """
    avg_columns = named_columns(
        first_avg="avg_cars_per_hour", last_avg="avg_cars_per_hour"
    )
    run_aggregates = {"first_avg": first_value, "last_avg": last_value}
    return (
        find_hourly_runs(
            hourly_metrics.select("*", *avg_columns), "trend_label", run_aggregates
        )
        .withColumnsRenamed({"state": "trend_label", "length": "windows_count"})
        .drop("next_start")
    )


def trend_transitions(hourly_metrics: DataFrame) -> DataFrame:
    """Count label transitions between consecutive hours, grouped by the earlier hour of the day.

    ``share`` is the probability of ``to_label``, given that hour of the day and ``from_label``.
    """
    return (
        with_lookback_columns(
            hourly_metrics, 1, from_label=lag_hours_sql("trend_label", 1)
        )
        .filter("from_label IS NOT NULL")
        .groupBy(
            *named_columns(
                hour_of_day=pmod(hour_of_day("window_start") - 1, 24),
                from_label="from_label",
                to_label="trend_label",
            )
        )
        .agg(*named_columns(transitions="count(*)"))
        .withColumn(
            "share",
            expr(
                "transitions / sum(transitions) OVER (PARTITION BY hour_of_day, from_label)"
            ),
        )
    )


def trend_reversals(
    hourly_metrics: DataFrame, within_hours: int = REVERSAL_HOURS
) -> DataFrame:
    """Find the hours where the trend reverses: a ``peak`` after growth, a ``trough`` after decline.

    Stable or missing hours may separate the two trends, provided that their windows start at most
    ``within_hours`` apart.
    """
    lookback_frame = lookback_frame_sql(within_hours)
    previous_exprs = {
        "previous_start": f"last(window_start) {lookback_frame}",
        "previous_slope": f"last(slope_per_second) {lookback_frame}",
        "previous_label": f"last(trend_label) {lookback_frame}",
    }
    return (
        with_lookback_columns(
            hourly_metrics.filter("trend_label != 'stable'"),
            within_hours,
            **previous_exprs,
        )
        .filter("previous_label != trend_label")
        .select(
            *WINDOW_KEY,
            "previous_start",
            *named_columns(turn_kind="if(trend_label = 'falling', 'peak', 'trough')"),
            "previous_slope",
            "slope_per_second",
        )
    )


def find_steepest_windows(
    readings: DataFrame,
    top_n: int = 10,
    min_span_seconds: int = 1800,
    threshold: float = TREND_THRESHOLD,
) -> DataFrame:
    """Return the ``top_n`` fastest growing and ``top_n`` fastest falling sensor-hours per UTC day.

    Hours whose readings span less than ``min_span_seconds`` are excluded, since a few closely spaced
    readings give unstable slopes. Each task keeps only its local top rows before the final shuffle.
    """
    span_micros = "unix_micros(max(measured_at)) - unix_micros(min(measured_at))"
    rank_window = Window.partitionBy("utc_date", "trend_label").orderBy(
        quantize_to_millionths("abs(slope_per_second)").desc(), *WINDOW_KEY
    )
    return (
        with_linear_fit(window_moments(readings, span_seconds=f"({span_micros}) / 1e6"))
        .withColumn("trend_label", trend_label("slope_per_second", threshold))
        .filter(f"span_seconds >= {min_span_seconds} AND trend_label != 'stable'")
        .withColumn("utc_date", utc_date("window_start"))
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .select(
            "utc_date",
            "trend_label",
            "place",
            *WINDOW_KEY,
            "records_count",
            "slope_per_second",
        )
    )


def local_versus_global_fit(readings: DataFrame) -> DataFrame:
    """Compute each sensor's R-squared for global, daily and hourly linear fits.

    Hourly moments are rolled up to days and then to the whole series, so only one scan is needed.
    """
    hourly_fits = with_linear_fit(window_moments(readings))
    daily_moments = merge_moments(
        rebase_moments(hourly_fits, window_start("window_start", DAY)),
        hourly_sse="sum(sse)",
    )
    first_day = expr("min(window_start) OVER (PARTITION BY sensor_id)")
    sensor_moments = merge_moments(
        rebase_moments(with_linear_fit(daily_moments), first_day),
        ["sensor_id"],
        hourly_sse="sum(hourly_sse)",
        daily_sse="sum(sse)",
    )

    def r_squared_sql(*sse_cols: str) -> str:
        """Return R-squared SQL using the least SSE, so rounding never makes a finer fit worse."""
        return f"if(min_y < max_y AND syy > 0, 1 - least(syy, {', '.join(sse_cols)}) / syy, 0D)"

    return with_linear_fit(sensor_moments).select(
        "sensor_id",
        "records_count",
        *named_columns(
            global_r2=r_squared_sql("sse"),
            daily_r2=r_squared_sql("sse", "daily_sse"),
            hourly_r2=r_squared_sql("sse", "daily_sse", "hourly_sse"),
        ),
    )


def forecast_backtest(hourly_metrics: DataFrame) -> DataFrame:
    """Compute each sensor's MAE for linear and naive forecasts of the next hour's mean.

    The linear forecast extrapolates to the midpoint of the next hour and is floored at 0. The naive
    forecast repeats the current hour's mean.
    """
    linear_forecast = f"greatest(intercept + slope_per_second * {HOUR + HOUR // 2}, 0D)"
    forecasts_df = with_lookback_columns(
        hourly_metrics,
        1,
        line_forecast=lag_hours_sql(linear_forecast, 1),
        flat_forecast=lag_hours_sql("avg_cars_per_hour", 1),
    )
    return (
        forecasts_df.filter("flat_forecast IS NOT NULL")
        .groupBy("sensor_id")
        .agg(
            *named_columns(
                cases="count(*)",
                line_mae="avg(abs(line_forecast - avg_cars_per_hour))",
                flat_mae="avg(abs(flat_forecast - avg_cars_per_hour))",
            )
        )
    )


def outage_effect(readings: DataFrame, threshold: float = TREND_THRESHOLD) -> DataFrame:
    """Compare the mean and trend with and without outage readings for each hour that has any.

    The metrics include outage zeros, so an outage can look like a steep trend. The ``_live``
    columns are null for hours with only outage readings.
    """
    live_slope = f"if(live.records_count > 0, {slope_sql('live')}, NULL)"
    return (
        assign_windows(filter_valid_readings(readings))
        .withColumn("is_live", ~is_outage())
        .groupBy(*WINDOW_KEY)
        .agg(
            *moment_aggregates(),
            struct(*moment_aggregates(only="is_live")).alias("live"),
        )
        .filter("live.records_count < records_count")
        .select(
            *WINDOW_KEY,
            "records_count",
            *named_columns(
                outage_count="records_count - live.records_count",
                avg_all="mean_y",
                slope_all=slope_sql(),
                label_all=trend_label(slope_sql(), threshold),
                avg_live="live.mean_y",
                slope_live=live_slope,
                label_live=trend_label(live_slope, threshold),
            ),
        )
    )
