"""Plans for ML models and incident analysis. Backtests train only on data from before 2023."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadflow.models import day_shapes, faults, imputation, incidents, next_hour
from roadflow.operators import impact
from roadflow.operators.eras import find_archive_end
from roadflow.operators.moments import window_moments
from roadflow.operators.series import hourly_flow
from roadflow.plans.shared_sql import HISTORY, HOURLY_FLOW, utc
from roadflow.sources import dataset
from roadflow.sources.parquet import ParquetTable
from roadflow.sources.workspace import materialize, create_scratch_folder

TRAINING_END = datetime(2023, 1, 1, tzinfo=UTC)


def _new_model_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'model')}/model"


def next_hour_flow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the next-hour flow model and return predicted and actual mean flow."""
    features_df = materialize(
        next_hour.build_flow_features(dataset.history(spark, data_dir))
    )
    train_df, test_df = next_hour.split_by_cutoff(features_df, TRAINING_END)
    model_path = _new_model_path(spark)
    next_hour.FLOW_MODEL.train(train_df, model_path)
    return next_hour.predict_flow(test_df, model_path)


def next_hour_trend_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the next-hour trend classifier and return predicted and actual trends."""
    features_df = materialize(
        next_hour.build_trend_features(dataset.history(spark, data_dir))
    )
    train_df, test_df = next_hour.split_by_cutoff(features_df, TRAINING_END)
    model_path = _new_model_path(spark)
    next_hour.TREND_MODEL.train(train_df, model_path)
    return next_hour.predict_trend(test_df, model_path)


def coming_hour_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active sensor's flow and trend for the first hour after the history ends."""
    history_df = dataset.history(spark, data_dir)
    # With no readings there are no active sensors, so any fallback timestamp works.
    forecast_hour = find_archive_end(
        window_moments(history_df)
    ) or datetime.fromtimestamp(0, UTC)
    flow_model_path = _new_model_path(spark)
    trend_model_path = _new_model_path(spark)
    train_df = history_df.filter(col("measured_at") < forecast_hour)
    next_hour.train_flow_model(train_df, flow_model_path)
    next_hour.train_trend_model(train_df, trend_model_path)
    return next_hour.forecast_next_hour(
        history_df, forecast_hour, flow_model_path, trend_model_path
    )


def window_fault_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on technician reviews and classify each sensor-hour so false trends can be hidden."""
    features_df = materialize(
        faults.compute_hourly_fault_features(dataset.history(spark, data_dir))
    )
    reviews_df = dataset.window_reviews(spark, data_dir).filter(
        col("window_start") < TRAINING_END
    )
    model_path = _new_model_path(spark)
    faults.train_fault_model(features_df, reviews_df, model_path)
    return faults.predict_verdicts(features_df, model_path)


def day_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster complete sensor-days into six network-wide daily traffic profiles."""
    centroids_table = ParquetTable(spark, _new_model_path(spark), day_shapes.CENTRES)
    return day_shapes.cluster_days(
        hourly_flow(dataset.history(spark, data_dir)), centroids_table
    )


def long_outage_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute hourly flow, with a 90% prediction interval, for outages longer than six hours."""
    return imputation.impute_outages(dataset.history(spark, data_dir))


def traffic_incident_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incidents with start, end and severity, excluding faults and normal daily declines."""
    return incidents.detect_traffic_incidents(dataset.history(spark, data_dir))


def flow_drop_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unexpected flow drops with their causes, plus intervals that cannot be evaluated."""
    return incidents.detect_flow_drops(dataset.history(spark, data_dir))


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each confirmed incident's vehicle count and its shortfall against the baseline."""
    incidents_df = dataset.confirmed_incidents(spark, data_dir)
    return impact.incident_impact(incidents_df, dataset.history(spark, data_dir))


INCIDENT_IMPACT_SQL = f"""
    WITH {HISTORY}, {HOURLY_FLOW},
    incidents AS (
        SELECT * REPLACE ({utc("started_at")} AS started_at, {utc("ended_at")} AS ended_at)
        FROM confirmed_incidents WHERE sensor_id IS NOT NULL AND started_at < ended_at),
    usual AS (
        SELECT sensor_id, hour(window_start) AS hour_of_day, isodow(window_start) > 5 AS is_weekend,
               median(flow) AS usual_flow
        FROM hourly
        WHERE NOT EXISTS (
            FROM incidents WHERE sensor_id = hourly.sensor_id
              AND started_at < window_start + INTERVAL 1 HOUR AND ended_at > window_start)
        GROUP BY ALL),
    pieces AS (
        SELECT incident_id, sensor_id, start, hour(start) AS hour_of_day,
               isodow(start) > 5 AS is_weekend, avg(value) AS flow,
               epoch(least(ended_at, start + INTERVAL 1 HOUR) - greatest(started_at, start)) / 3600
                   AS length
        FROM incidents
        JOIN (SELECT *, date_trunc('hour', measured_at) AS start FROM valid) USING (sensor_id)
        WHERE value >= 1 AND measured_at >= started_at AND measured_at < ended_at GROUP BY ALL)
    SELECT incident_id, sensor_id, severity, coalesce(sum(length), 0) AS covered_hours,
           sum(length * usual_flow) AS expected_vehicles, sum(length * flow) AS observed_vehicles,
           expected_vehicles - observed_vehicles AS lost_vehicles
    FROM incidents
    LEFT JOIN (FROM pieces JOIN usual USING (sensor_id, hour_of_day, is_weekend))
        USING (incident_id, sensor_id)
    GROUP BY incident_id, sensor_id, severity"""
