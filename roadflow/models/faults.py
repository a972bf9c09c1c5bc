"""Hourly sensor fault classification, trained on technicians' verdicts."""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadflow.functions.expressions import named_columns
from roadflow.functions.validity import is_outage
from roadflow.models.learner import Learner
from roadflow.operators.cleaning import filter_valid_readings
from roadflow.operators.moments import (
    assign_windows,
    moment_aggregates,
    with_linear_fit,
)
from roadflow.schemas import WINDOW_KEY

VERDICTS = ("ok", "outage", "stuck", "noisy")

FAULT_MODEL = Learner(
    lambda: RandomForestClassifier(
        numTrees=15, maxDepth=6, minInstancesPerNode=2, seed=1
    ),
    RandomForestClassificationModel,
    features={
        name: name
        for name in (
            "records_count",
            "outage_share",
            "variety",
            "scatter",
            "inner_scatter",
            "span",
        )
    },
    target="verdict",
    classes=VERDICTS,
)


def compute_hourly_fault_features(readings: DataFrame) -> DataFrame:
    """Compute fault detection features for every sensor-hour in a single aggregation.

    Live values are log-transformed so that busy and quiet roads are comparable. ``scatter`` is the
    residual standard error of the hour's linear fit, ``inner_scatter`` is the standard deviation
    excluding the minimum and maximum, and ``span`` is the range. ``variety`` is near 1 when all
    values are distinct.
    """
    # Approximate distinctness with 64-bit bitmaps, using three hashes so that collisions are rarely
    # mistaken for duplicates. The bit count is divided by its expected value for distinct inputs.
    bit_counts_sql = ", ".join(
        f"bit_count(bit_or(shiftleft(1L, hash(value, {k}) & 63)))" for k in range(3)
    )
    variety_sql = (
        f"least(greatest({bit_counts_sql}) / (64 * (1 - pow(63 / 64, count(*)))), 1)"
    )
    hourly_stats = (
        assign_windows(filter_valid_readings(readings))
        .select("*", *named_columns(is_live=~is_outage(), log_value="ln(value)"))
        .groupBy(*WINDOW_KEY)
        .agg(
            *moment_aggregates("log_value", only="is_live"),
            *named_columns(total="count(*)", variety=variety_sql),
        )
    )
    max_dev = "(max_y - mean_y)"
    min_dev = "(min_y - mean_y)"
    n_minus_2 = "(records_count - 2)"
    trimmed_sum_squares = f"syy - pow({max_dev}, 2) - pow({min_dev}, 2) - pow({max_dev} + {min_dev}, 2) / {n_minus_2}"
    return with_linear_fit(hourly_stats).select(
        *WINDOW_KEY,
        "variety",
        *named_columns(
            outage_share="1 - records_count / total",
            scatter=f"if({n_minus_2} > 0, sqrt(sse / {n_minus_2}), 0)",
            inner_scatter=f"if({n_minus_2} > 1, sqrt(greatest({trimmed_sum_squares}, 0) / ({n_minus_2} - 1)), 0)",
            span="max_y - min_y",
            records_count="total",
        ),
    )


def train_fault_model(features: DataFrame, reviews: DataFrame, model_path: str) -> None:
    """Train on all reviews of non-empty hours with a known verdict, including conflicting ones."""
    labels = reviews.filter(col("verdict").isin(*VERDICTS)).select(
        *WINDOW_KEY, "verdict"
    )
    FAULT_MODEL.train(features.join(labels, list(WINDOW_KEY)), model_path)


def predict_verdicts(features: DataFrame, model_path: str) -> DataFrame:
    """Predict each hour's verdict with the saved model, defaulting to ``ok`` if no model exists."""
    return FAULT_MODEL.score(features, model_path).select(
        *WINDOW_KEY,
        "records_count",
        *named_columns(predicted_verdict="coalesce(prediction, 'ok')"),
    )
