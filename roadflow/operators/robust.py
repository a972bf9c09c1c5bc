"""Hourly Huber regression, robust to spikes and short dropouts.

Uses iteratively reweighted least squares (IRLS). The residual *limit* is twice the median absolute
residual of the ordinary least squares (OLS) fit, and at least 1. In each iteration, readings within
the limit of the previous fit get weight 1; the rest get ``limit / abs(residual)``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from roadflow.functions.expressions import named_columns
from roadflow.functions.udfs import register_pickle_by_value
from roadflow.operators.cleaning import filter_valid_readings
from roadflow.operators.moments import (
    assign_windows,
    moment_aggregates,
    with_linear_fit,
)
from roadflow.operators.ordering import values_at_ranks
from roadflow.schemas import WINDOW_KEY
from roadflow.sources.workspace import materialize

REFITS = 10
LIMIT_IN_MEDIANS = 2.0
MIN_LIMIT = 1.0

_KEY = list(WINDOW_KEY)
_RESIDUAL = "value - robust_intercept - robust_slope * x"
_FIT_COLUMNS = ["records_count", "plain_slope", "robust_slope", "robust_intercept"]
_FIT_SCHEMA = "records_count bigint, plain_slope double, robust_slope double, robust_intercept double"


def robust_regression(
    readings: DataFrame, iterations: int = REFITS, max_collected: int = 50_000
) -> DataFrame:
    """Compute the OLS slope and the robust slope and intercept for each sensor-hour.

    Hours with up to ``max_collected`` readings are collected and fitted within one task. Larger
    ones, such as those from a frozen clock, get the same result from distributed aggregations.
    """
    points = assign_windows(filter_valid_readings(readings)).select(*_KEY, "x", "value")
    skewed_keys = materialize(
        points.groupBy(_KEY).count().filter(f"count > {max_collected}")
    )
    if skewed_keys.isEmpty():
        return _fit_collected(points, iterations)
    return _fit_collected(
        points.join(skewed_keys, _KEY, "left_anti"), iterations
    ).unionByName(
        _fit_distributed(points.join(skewed_keys, _KEY, "left_semi"), iterations)
    )


def _fit_collected(points: DataFrame, iterations: int) -> DataFrame:
    register_pickle_by_value()

    @arrow_udf(_FIT_SCHEMA)
    def fit(hours: pa.Array) -> pa.Array:
        return _fit_batch(hours, iterations)

    hours = points.groupBy(_KEY).agg(
        *named_columns(points="collect_list(struct(x, value))")
    )
    return hours.select(*_KEY, fit("points").alias("fit")).select(*_KEY, "fit.*")


def _fit_batch(hours: pa.ListArray, iterations: int) -> pa.StructArray:
    """Fit all hours in an Arrow batch, vectorized over their flattened points."""
    sizes = hours.value_lengths().to_numpy().astype(np.int64)
    x, y = (field.to_numpy() for field in hours.flatten().flatten())
    starts = np.cumsum(sizes) - sizes

    def has_variance(values):
        return np.maximum.reduceat(values, starts) > np.minimum.reduceat(values, starts)

    is_sloped = has_variance(x) & has_variance(y)

    def fit_weighted(weights):
        total_weight = np.add.reduceat(weights, starts)

        def mean(values):
            return np.add.reduceat(weights * values, starts) / total_weight

        mean_x, mean_y = mean(x), mean(y)
        dx = x - mean_x.repeat(sizes)
        dy = y - mean_y.repeat(sizes)
        slope = np.divide(
            mean(dx * dy), mean(dx * dx), out=np.zeros(len(sizes)), where=is_sloped
        )
        return slope, mean_y - slope * mean_x, np.abs(dy - slope.repeat(sizes) * dx)

    ols_slope, intercept, abs_residuals = fit_weighted(np.ones_like(x))
    sorted_residuals = np.concatenate(
        [np.sort(group) for group in np.split(abs_residuals, starts[1:])]
    )
    median = (
        sorted_residuals[starts + (sizes - 1) // 2]
        + sorted_residuals[starts + sizes // 2]
    ) / 2
    limit = np.maximum(LIMIT_IN_MEDIANS * median, MIN_LIMIT).repeat(sizes)
    reweight_mask = is_sloped.repeat(sizes)
    slope = ols_slope
    for _ in range(iterations):
        weights = np.where(reweight_mask, limit / np.maximum(abs_residuals, limit), 1.0)
        slope, intercept, abs_residuals = fit_weighted(weights)
    return pa.StructArray.from_arrays(
        [sizes, ols_slope, slope, intercept], _FIT_COLUMNS
    )


def _fit_distributed(points: DataFrame, iterations: int) -> DataFrame:
    ols_fits = materialize(
        with_linear_fit(points.groupBy(_KEY).agg(*moment_aggregates())).select(
            *_KEY,
            "records_count",
            "mean_x",
            *named_columns(
                is_sloped="sxx > 0 AND min_y < max_y",
                plain_slope="slope_per_second",
                robust_slope="slope_per_second",
                robust_intercept="intercept",
            ),
        )
    )
    fits = ols_fits.filter("is_sloped")
    flat_fits = ols_fits.filter("NOT is_sloped")
    if not fits.isEmpty():
        refit_points = points.join(fits, _KEY, "left_semi")
        point_counts = materialize(
            refit_points.groupBy(points.columns).agg(*named_columns(copies="count(*)"))
        )
        fits = materialize(
            fits.join(_compute_residual_limits(point_counts, fits), _KEY)
        )
        for _ in range(iterations):
            fits = materialize(_refit(point_counts, fits))
    return fits.select(*_KEY, *_FIT_COLUMNS).union(
        flat_fits.select(*_KEY, *_FIT_COLUMNS)
    )


def _compute_residual_limits(points: DataFrame, fits: DataFrame) -> DataFrame:
    abs_residuals = points.join(fits, _KEY).withColumn(
        "miss", expr(f"abs({_RESIDUAL})")
    )
    median_ranks = {"low": "(total + 1) div 2", "high": "total div 2 + 1"}
    median_bounds = values_at_ranks(
        abs_residuals, _KEY, "miss", "copies", **median_ranks
    )
    limit = f"greatest({LIMIT_IN_MEDIANS} * (low + high) / 2, {MIN_LIMIT})"
    return median_bounds.select(*_KEY, *named_columns(limit=limit))


def _refit(points: DataFrame, fits: DataFrame) -> DataFrame:
    """Run one IRLS step: fit a weighted line to the residuals ``r`` and add it to the prior fit."""
    weight = f"copies * limit / greatest(abs({_RESIDUAL}), limit)"
    terms = {
        "mean_dx": "dx",
        "mean_r": "r",
        "mean_dx_dx": "dx * dx",
        "mean_dx_r": "dx * r",
    }
    means = {
        name: f"sum(weight * {term}) / sum(weight)" for name, term in terms.items()
    }
    slope_delta = (
        "try_divide(mean_dx_r - mean_dx * mean_r, mean_dx_dx - mean_dx * mean_dx)"
    )
    updated_coefficients = {
        "robust_slope": expr("robust_slope + tilt"),
        "robust_intercept": expr(
            "robust_intercept + mean_r - tilt * (mean_x + mean_dx)"
        ),
    }
    return (
        points.join(fits, _KEY)
        .select("*", *named_columns(dx="x - mean_x", r=_RESIDUAL, weight=weight))
        .groupBy(fits.columns)
        .agg(*named_columns(**means))
        .withColumn("tilt", expr(slope_delta))
        .withColumns(updated_coefficients)
        .select(fits.columns)
    )
