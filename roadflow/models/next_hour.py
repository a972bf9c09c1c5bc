"""Forecast each sensor's mean flow and trend for the next hour.

Each model is shared by all sensors, including new ones. Sensor-specific behaviour is captured by
features over the sensor's last four weeks. Every window frame ends before the target hour, which
prevents data leakage from that hour onwards.
"""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from roadflow.functions.clock import HOUR, hour_of_day, is_weekend
from roadflow.functions.expressions import named_columns
from roadflow.functions.trend import TREND_LABELS, TREND_THRESHOLD
from roadflow.models.learner import Learner, clip_sql
from roadflow.operators.cleaning import filter_live_readings
from roadflow.operators.metrics import window_metrics
from roadflow.operators.series import HOURS_PER_WEEK, lag_hours_sql, split_into_blocks
from roadflow.schemas import WINDOW_KEY
from roadflow.sources.workspace import materialize

HISTORY_HOURS = 4 * HOURS_PER_WEEK
_RESIDUAL_LAGS = (1, 2, 3)
# The longest lookback that any feature requires.
_MAX_LOOKBACK_HOURS = HISTORY_HOURS + max(_RESIDUAL_LAGS) + 1

# The flow model predicts `step`, the log ratio of an hour's flow to the previous hour's.
# `surprise_*` are lagged residuals from the seasonal step; congestion and spikes tend to revert.
FLOW_MODEL = Learner(
    lambda: LinearRegression(regParam=1e-4, solver="normal"),
    LinearRegressionModel,
    features={
        "usual_step": clip_sql("usual_step", 1),
        "step_on_other_days": clip_sql("if(usual_step IS NULL, any_day_step, 0)", 1),
        "momentum": clip_sql("momentum", 0.5),
        "momentum_without_history": clip_sql(
            "if(usual_step IS NULL, momentum, 0)", 0.5
        ),
        "last_step_without_history": clip_sql(
            "if(usual_step IS NULL, last_step, 0)", 0.5
        ),
        "spike_effect": clip_sql("spike_effect", 5),
        **{f"surprise_{lag}": clip_sql(f"surprise_{lag}", 1) for lag in _RESIDUAL_LAGS},
    },
    target=clip_sql("step", 2),
)


def _scale_slope(slope: str) -> str:
    """Return SQL that scales a slope linearly near the threshold, logarithmically far beyond it."""
    return f"asinh(({slope}) / {TREND_THRESHOLD})"


TREND_MODEL = Learner(
    lambda: LogisticRegression(
        family="multinomial", regParam=1e-3, maxIter=30, tol=1e-4
    ),
    LogisticRegressionModel,
    features={
        "usual_slope": "usual_slope",
        "usual_steepness": "abs(usual_slope)",
        "slope_on_any_day": "any_day_slope",
        "last_slope": "last_slope",
        "last_steepness": "abs(last_slope)",
        "last_slope_without_history": "if(usual_slope IS NULL, last_slope, 0)",
        "has_no_history": "int(usual_slope IS NULL)",
        "last_level": "log1p(last_flow)",
        "last_change": _scale_slope("last_change"),
        "last_change_size": _scale_slope("abs(last_change)"),
        "change_yesterday": _scale_slope("change_yesterday"),
        "change_size_yesterday": _scale_slope("abs(change_yesterday)"),
        # Cold start: on a sensor's first day, fall back to network-wide daily seasonality.
        **{
            f"{trig_fn}_{k}": f"if(any_day_slope IS NULL, {trig_fn}({k} * hour_of_day * pi() / 12), 0)"
            for trig_fn in ("sin", "cos")
            for k in (1, 2)
        },
    },
    target="actual_label",
    classes=TREND_LABELS,
)


def build_flow_features(
    readings: DataFrame, forecast_hour: datetime | None = None
) -> DataFrame:
    """Build flow model features for each hour with live readings that directly follows another.

    If given, ``forecast_hour`` starts where the readings end and is included with no actual flow.
    """
    mean_without_max = (
        "(avg_cars_per_hour * records_count - max_cars_per_hour) / (records_count - 1)"
    )
    hourly_metrics = window_metrics(filter_live_readings(readings)).select(
        *WINDOW_KEY,
        *named_columns(
            actual_flow="avg_cars_per_hour",
            rise=f"slope_per_second * {HOUR} / avg_cars_per_hour",
            spike=f"if(records_count > 2, ln({mean_without_max} / avg_cars_per_hour), 0)",
        ),
    )
    lag_features = named_columns(
        previous_flow=lag_hours_sql("actual_flow", 1),
        momentum=lag_hours_sql("rise", 1),
        spike_effect=lag_hours_sql("spike", 1),
    )
    residual = "step - coalesce(usual_step, any_day_step)"
    lagged_residuals = {
        f"surprise_{lag}": lag_hours_sql(residual, lag) for lag in _RESIDUAL_LAGS
    }
    return (
        _with_calendar_features(hourly_metrics, forecast_hour)
        .select("*", *lag_features)
        .withColumn("step", expr("ln(actual_flow / previous_flow)"))
        .select("*", *named_columns(**_seasonal_baselines("step")))
        .select(
            "*", *named_columns(last_step=lag_hours_sql("step", 1), **lagged_residuals)
        )
        .filter("is_own AND previous_flow IS NOT NULL")
    )


def build_trend_features(
    readings: DataFrame, forecast_hour: datetime | None = None
) -> DataFrame:
    """Build trend model features like :func:`build_flow_features`, but from all non-empty hours."""
    hourly_metrics = window_metrics(readings).select(
        *WINDOW_KEY,
        "avg_cars_per_hour",
        *named_columns(
            actual_label="trend_label", slope=_scale_slope("slope_per_second")
        ),
    )
    lag_features = named_columns(
        previous_label=lag_hours_sql("actual_label", 1),
        last_slope=lag_hours_sql("slope", 1),
        last_flow=lag_hours_sql("avg_cars_per_hour", 1),
        last_change=_slope_between_hours(2, 1),
        change_yesterday=_slope_between_hours(25, 23),
    )
    return (
        _with_calendar_features(hourly_metrics, forecast_hour)
        .select("*", *lag_features)
        .select("*", *named_columns(**_seasonal_baselines("slope")))
        .filter("is_own AND previous_label IS NOT NULL")
    )


def split_by_cutoff(
    samples: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split samples into a training set before ``cutoff`` and a test set from then on."""
    is_before_cutoff = col("window_start") < cutoff
    return samples.filter(is_before_cutoff), samples.filter(~is_before_cutoff)


def train_flow_model(readings: DataFrame, model_path: str) -> None:
    """Train the flow model on all of ``readings`` and save it to a new path."""
    FLOW_MODEL.train(materialize(build_flow_features(readings)), model_path)


def train_trend_model(readings: DataFrame, model_path: str) -> None:
    """Train the trend model on all of ``readings`` and save it to a new path."""
    TREND_MODEL.train(materialize(build_trend_features(readings)), model_path)


def predict_flow(samples: DataFrame, model_path: str) -> DataFrame:
    """Predict each sample's flow, falling back to the previous flow if no model was saved."""
    return FLOW_MODEL.score(samples, model_path).select(
        *WINDOW_KEY,
        "previous_flow",
        "actual_flow",
        *named_columns(
            predicted_flow=f"previous_flow * exp({clip_sql('prediction', 5)})"
        ),
    )


def predict_trend(samples: DataFrame, model_path: str) -> DataFrame:
    """Predict each sample's trend, falling back to the previous label if no model was saved."""
    return TREND_MODEL.score(samples, model_path).select(
        *WINDOW_KEY,
        "previous_label",
        "actual_label",
        *named_columns(predicted_label="coalesce(prediction, previous_label)"),
    )


def forecast_next_hour(
    readings: DataFrame,
    forecast_hour: datetime,
    flow_model_path: str,
    trend_model_path: str,
) -> DataFrame:
    """Forecast flow and trend in ``forecast_hour`` for sensors that reported in the previous hour.

    Only the last four weeks are read. A sensor in outage gets a trend but no flow.
    """
    if forecast_hour.timestamp() % HOUR:
        raise ValueError(f"{forecast_hour} is not the start of an hour")
    measured_at = col("measured_at")
    lookback_start = forecast_hour - timedelta(hours=_MAX_LOOKBACK_HOURS)
    recent = readings.filter(
        (measured_at >= lookback_start) & (measured_at < forecast_hour)
    )
    is_forecast_hour = col("window_start") == forecast_hour
    flows = predict_flow(
        build_flow_features(recent, forecast_hour).filter(is_forecast_hour),
        flow_model_path,
    )
    trends = predict_trend(
        build_trend_features(recent, forecast_hour).filter(is_forecast_hour),
        trend_model_path,
    )
    return trends.join(flows, list(WINDOW_KEY), "left").select(
        *WINDOW_KEY,
        "previous_flow",
        "predicted_flow",
        "previous_label",
        "predicted_label",
    )


def _slope_between_hours(start_lag: int, end_lag: int) -> str:
    """Return SQL for the slope between two lagged hourly means, less noisy than within one hour."""
    start, end = (
        lag_hours_sql("avg_cars_per_hour", lag) for lag in (start_lag, end_lag)
    )
    return f"({end} - {start}) / {(start_lag - end_lag) * HOUR}"


def _with_calendar_features(
    hourly_metrics: DataFrame, forecast_hour: datetime | None
) -> DataFrame:
    if forecast_hour:
        previous_hour = hourly_metrics.filter(
            col("window_start") == forecast_hour - timedelta(hours=1)
        )
        placeholders = previous_hour.select(
            "sensor_id", lit(forecast_hour).alias("window_start")
        )
        hourly_metrics = hourly_metrics.unionByName(
            placeholders, allowMissingColumns=True
        )
    calendar_cols = named_columns(
        hour_of_day=hour_of_day("window_start"), is_weekend=is_weekend("window_start")
    )
    return split_into_blocks(hourly_metrics, _MAX_LOOKBACK_HOURS).select(
        "*", *calendar_cols
    )


def _seasonal_baselines(column: str) -> dict[str, str]:
    """Return SQL for the hour-of-day baselines of ``column``, by day type and across all days."""
    partition_by = "PARTITION BY sensor_id, block, hour_of_day"
    history_frame = (
        f"ORDER BY hour RANGE BETWEEN {HISTORY_HOURS} PRECEDING AND 1 PRECEDING"
    )
    return {
        f"usual_{column}": _trimmed_mean(
            column, f"OVER ({partition_by}, is_weekend {history_frame})"
        ),
        f"any_day_{column}": _trimmed_mean(
            column, f"OVER ({partition_by} {history_frame})"
        ),
    }


def _trimmed_mean(column: str, window: str) -> str:
    """Return SQL for the mean without min and max: robust to outliers and cheaper than a median."""
    count, total, minimum, maximum = (
        f"{agg}({column}) {window}" for agg in ("count", "sum", "min", "max")
    )
    trimmed_mean = f"({total} - {minimum} - {maximum}) / ({count} - 2)"
    return f"if({count} > 2, {trimmed_mean}, try_divide({total}, {count}))"
