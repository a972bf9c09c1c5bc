"""Commands for model training and batch inference."""

from pyspark.sql import SparkSession

from roadflow.cli.options import Arguments, CommandGroup, save_or_show, read_source
from roadflow.models import day_shapes, faults, next_hour
from roadflow.operators.series import hourly_flow
from roadflow.sources import files
from roadflow.sources.parquet import ParquetTable

command = CommandGroup()

_FLOW, _TREND, _FAULTS = "flow", "trend", "faults"


@command("--source", "--models")
def train_forecast(spark: SparkSession, args: Arguments) -> None:
    """Train and save the next-hour flow and trend models."""
    readings = read_source(spark, args)
    next_hour.train_flow_model(readings, _get_new_model_path(spark, args, _FLOW))
    next_hour.train_trend_model(readings, _get_new_model_path(spark, args, _TREND))


@command("--source", "--models", "--hour", "--save")
def forecast(spark: SparkSession, args: Arguments) -> None:
    """Predict an hour's flow and trend for each sensor with readings in the preceding hour."""
    model_paths = (
        _get_existing_model_path(spark, args, name) for name in (_FLOW, _TREND)
    )
    save_or_show(
        next_hour.forecast_next_hour(read_source(spark, args), args.hour, *model_paths),
        args,
    )


@command("--source", "--reviews", "--models")
def train_faults(spark: SparkSession, args: Arguments) -> None:
    """Train an hourly sensor fault classifier on technician-provided labels."""
    features = faults.compute_hourly_fault_features(read_source(spark, args))
    reviews = spark.read.parquet(args.reviews)
    faults.train_fault_model(
        features, reviews, _get_new_model_path(spark, args, _FAULTS)
    )


@command("--source", "--models", "--save")
def mark_faults(spark: SparkSession, args: Arguments) -> None:
    """Classify each sensor-hour with the saved fault model."""
    features = faults.compute_hourly_fault_features(read_source(spark, args))
    save_or_show(
        faults.predict_verdicts(
            features, _get_existing_model_path(spark, args, _FAULTS)
        ),
        args,
    )


@command("--source", "--models", "--save")
def cluster_days(spark: SparkSession, args: Arguments) -> None:
    """Cluster complete sensor-days by daily flow profile and save the centroids."""
    centroids_table = ParquetTable.under(spark, args.models, day_shapes.CENTRES)
    save_or_show(
        day_shapes.cluster_days(hourly_flow(read_source(spark, args)), centroids_table),
        args,
    )


def _get_new_model_path(spark: SparkSession, args: Arguments, name: str) -> str:
    path = f"{args.models}/{name}"
    if files.exists(spark, path):
        raise FileExistsError(
            f"{path} exists; train each generation of models in a new folder"
        )
    return path


def _get_existing_model_path(spark: SparkSession, args: Arguments, name: str) -> str:
    path = f"{args.models}/{name}"
    if not files.exists(spark, path):
        raise ValueError(
            f"There is no model at {path}; it was not trained, or had no cases"
        )
    return path
