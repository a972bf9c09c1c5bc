"""Tests for ML models, evaluated on held-out data from a simulated network with known ground truth."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count_distinct, explode, lit

from roadflow.models import faults, incidents, next_hour
from roadflow.models.day_shapes import CENTRES, cluster_days, compute_day_shapes
from roadflow.models.imputation import impute_outages
from roadflow.operators.series import hourly_flow
from roadflow.plans import models
from roadflow.sources import dataset
from roadflow.sources.parquet import ParquetTable
from roadflow.sources.table import create_literal_df
from roadflow.sources.workspace import materialize
from tests.helpers import (
    INVALID_ROWS,
    T0,
    assert_rows_equal,
    at,
    hour,
    make_readings_df,
    collect_rows,
)

KEY = ["sensor_id", "window_start"]
DAYS = 28
SECONDS = np.arange(0, DAYS * 86400, 600)
TRAINING_START_OFFSET = int((models.TRAINING_END - T0).total_seconds()) - 20 * 86400


def simulate_traffic(num_sensors: int = 6) -> np.ndarray:
    """Simulate ten-minute flows per sensor with a daily peak, flatter weekends and shared day effects."""
    rng = np.random.default_rng(1)
    day = SECONDS // 86400
    time_of_day = SECONDS % 86400 / 3600
    peak_hours = np.where(np.arange(num_sensors) % 2, 8, 17)[:, None]
    seasonality = 1 + np.where(day % 7 < 5, 6, 2) * np.exp(
        -(((time_of_day - peak_hours) / 3) ** 2)
    )
    base_flows = 100 * np.arange(1, num_sensors + 1)[:, None]
    day_effects = rng.lognormal(0, 0.15, DAYS)[day]
    return (
        base_flows
        * seasonality
        * day_effects
        * rng.lognormal(0, 0.04, seasonality.shape)
    )


def make_time_mask(day: int, start_hour: float, end_hour: float) -> np.ndarray:
    hours = SECONDS / 3600 - day * 24
    return (hours >= start_hour) & (hours < end_hour)


def make_reading_rows(values: np.ndarray, start_offset: int = 0) -> list[tuple]:
    """Build readings starting ``start_offset`` seconds after T0, plus duplicate and invalid rows."""
    rows = [
        (sensor, start_offset + second, value)
        for sensor, series in enumerate(values.tolist())
        for second, value in zip(SECONDS.tolist(), series)
    ]
    return rows + rows[::97] + INVALID_ROWS


def compute_mean(df, expr: str) -> float:
    return df.selectExpr(f"avg(double({expr}))").first()[0]


def test_flow_forecast_beats_naive_baseline_without_data_leakage(spark, archive_of):
    def run_forecast(values):
        data_dir = archive_of(make_reading_rows(values, TRAINING_START_OFFSET))
        return materialize(models.next_hour_flow_forecast(spark, data_dir))

    values = simulate_traffic()
    values[5, make_time_mask(0, 0, 23 * 24)] = np.nan
    original = run_forecast(values)
    mae = compute_mean(original, "abs(predicted_flow - actual_flow)")
    assert mae < 0.5 * compute_mean(original, "abs(previous_flow - actual_flow)")
    assert original.filter("sensor_id = 5").count() == 5 * 24 - 1

    values[:, make_time_mask(24, 12, 999)] *= 3
    up_to_cutoff = col("window_start") <= at(
        TRAINING_START_OFFSET + (24 * 24 + 12) * 3600
    )
    perturbed = run_forecast(values)
    assert_rows_equal(
        perturbed.filter(up_to_cutoff).drop("actual_flow"),
        original.filter(up_to_cutoff).drop("actual_flow"),
    )


def test_flow_forecast_beats_naive_baseline_on_sample_data(spark, data_root):
    predictions = materialize(
        models.next_hour_flow_forecast(spark, str(data_root / "sf0.01"))
    )
    assert predictions.count() >= 1000
    mae = compute_mean(predictions, "abs(predicted_flow - actual_flow)")
    assert mae <= 0.8 * compute_mean(predictions, "abs(previous_flow - actual_flow)")


@pytest.mark.parametrize("end_hour", [18 * 24 + 5, 27 * 24 + 16])
def test_outlook_for_unseen_hour_matches_backtest(
    spark, archive_of, monkeypatch, end_hour
):
    values = simulate_traffic()
    values[0, make_time_mask(0, end_hour - 1, end_hour)] = 0
    values[1, make_time_mask(0, end_hour - 1, end_hour)] = np.nan
    rows = make_reading_rows(values)
    future_dated_rows = [
        (2, (end_hour + hours) * 3600, 50.0) for hours in (0, 70, 71, 72, 500_000)
    ]
    history_rows = [
        row for row in rows if (row[1] or 0) < end_hour * 3600
    ] + future_dated_rows
    outlook = materialize(models.coming_hour_outlook(spark, archive_of(history_rows)))

    monkeypatch.setattr(models, "TRAINING_END", hour(end_hour))
    data_dir = archive_of(rows)
    is_forecast_hour = col("window_start") == hour(end_hour)
    flows = models.next_hour_flow_forecast(spark, data_dir).filter(is_forecast_hour)
    trends = models.next_hour_trend_classifier(spark, data_dir).filter(is_forecast_hour)
    assert_rows_equal(outlook, trends.join(flows, KEY, "left").select(outlook.columns))
    assert (outlook.count(), outlook.dropna().count()) == (5, 4)


def test_models_fall_back_to_baseline_without_training_data(spark, tmp_path):
    readings = make_readings_df(
        spark, [(1, 0, 5.0), (1, 100, 9.0), (1, 3600, 2.0), *INVALID_ROWS]
    )
    path = str(tmp_path / "model")
    next_hour.FLOW_MODEL.train(next_hour.build_flow_features(readings).limit(0), path)
    flows = next_hour.predict_flow(next_hour.build_flow_features(readings), path)
    trends = next_hour.predict_trend(next_hour.build_trend_features(readings), path)
    verdicts = faults.predict_verdicts(
        faults.compute_hourly_fault_features(readings), path
    )
    assert_rows_equal(flows, [(1, hour(1), 7.0, 2.0, 7.0)])
    assert_rows_equal(trends, [(1, hour(1), "growing", "stable", "growing")])
    assert_rows_equal(verdicts, [(1, hour(0), 2, "ok"), (1, hour(1), 1, "ok")])


def test_models_train_on_single_example(spark, tmp_path):
    readings = make_readings_df(spark, [(1, 0, 5.0), (1, 3600, 5.0), *INVALID_ROWS])
    flow_features = next_hour.build_flow_features(readings)
    trend_features = next_hour.build_trend_features(readings)
    next_hour.FLOW_MODEL.train(flow_features, str(tmp_path / "flow"))
    next_hour.TREND_MODEL.train(trend_features, str(tmp_path / "trend"))
    assert_rows_equal(
        next_hour.predict_flow(flow_features, str(tmp_path / "flow")),
        [(1, hour(1), *[5.0] * 3)],
    )
    predictions = next_hour.predict_trend(trend_features, str(tmp_path / "trend"))
    assert_rows_equal(predictions, [(1, hour(1), "stable", "stable", "stable")])


def test_trend_classifier_beats_naive_baseline_on_simulated_data(spark, archive_of):
    data_dir = archive_of(make_reading_rows(simulate_traffic(), TRAINING_START_OFFSET))
    predictions = models.next_hour_trend_classifier(spark, data_dir)
    accuracy = compute_mean(predictions, "predicted_label = actual_label")
    assert accuracy > compute_mean(predictions, "previous_label = actual_label") + 0.1


def test_trend_classifier_beats_naive_baseline_on_sample_data(spark, data_root):
    predictions = models.next_hour_trend_classifier(spark, str(data_root / "sf0.01"))
    assert predictions.count() >= 1000
    accuracy = compute_mean(predictions, "predicted_label = actual_label")
    assert accuracy > compute_mean(predictions, "previous_label = actual_label")


def test_fault_predictions_match_holdout_reviews_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    reviews = dataset.window_reviews(spark, data_dir).dropna()
    holdout_reviews = reviews.filter(col("window_start") >= models.TRAINING_END)
    eval_df = models.window_fault_classifier(spark, data_dir).join(holdout_reviews, KEY)
    assert eval_df.count() >= 100
    assert compute_mean(eval_df, "predicted_verdict = verdict") >= 0.85


def test_holdout_reviews_do_not_leak_into_fault_predictions(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    is_holdout = col("window_start") >= models.TRAINING_END
    reviews = dataset.window_reviews(spark, data_dir)
    mislabelled = reviews.filter(is_holdout).withColumn(
        "verdict", explode(lit(["stuck"] * 200))
    )
    assert not mislabelled.isEmpty()
    reviews.filter(~is_holdout).union(mislabelled).write.parquet(
        str(tmp_path / "window_reviews.parquet")
    )
    dataset.history(spark, data_dir).write.parquet(
        str(tmp_path / "measurements_history.parquet")
    )
    expected = models.window_fault_classifier(spark, data_dir)
    assert_rows_equal(models.window_fault_classifier(spark, str(tmp_path)), expected)


def test_fault_model_generalises_to_unseen_sensor(spark, tmp_path):
    values = simulate_traffic(2)
    rng = np.random.default_rng(2)
    hourly_labels = [faults.VERDICTS[h % 4] for h in range(DAYS * 24)]
    reading_labels = np.repeat(hourly_labels, 6)
    values[:, reading_labels == "outage"] = 0
    values[:, reading_labels == "stuck"] = 77
    values[:, reading_labels == "noisy"] *= rng.lognormal(
        0, 0.7, (2, (reading_labels == "noisy").sum())
    )
    reviews = [(0, hour(h), label) for h, label in enumerate(hourly_labels)]
    reviews += [
        (0, hour(0), "stuck"),
        (0, hour(1), None),
        (0, hour(2), "OK"),
        (9, hour(0), "ok"),
    ]
    features = faults.compute_hourly_fault_features(
        make_readings_df(spark, make_reading_rows(values))
    )
    schema = "sensor_id long, window_start timestamp, verdict string"
    path = str(tmp_path / "m")
    faults.train_fault_model(features, create_literal_df(spark, reviews, schema), path)

    predictions = sorted(
        collect_rows(faults.predict_verdicts(features.filter("sensor_id = 1"), path))
    )
    assert (
        np.mean(
            [
                row[-1] == label
                for row, label in zip(predictions, hourly_labels, strict=True)
            ]
        )
        > 0.97
    )


def test_days_are_assigned_to_nearest_stored_centroid(spark, tmp_path, archive_of):
    values = simulate_traffic()
    values[0, make_time_mask(3, 5, 6)] = 0
    data_dir = archive_of(make_reading_rows(values))
    hourly_df = hourly_flow(dataset.history(spark, data_dir))
    table = ParquetTable(spark, str(tmp_path / "centres"), CENTRES)
    days = collect_rows(
        cluster_days(hourly_df, table).join(
            compute_day_shapes(hourly_df), ["sensor_id", "utc_date"]
        )
    )
    _, _, clusters, distances, shapes = map(np.array, zip(*days))
    cluster_ids, sizes, centroids = map(
        np.array, zip(*sorted(collect_rows(table.read())))
    )

    assert len(days) == sizes.sum() == 6 * DAYS - 1
    assert np.allclose(
        centroids, [shapes[clusters == cluster].mean(axis=0) for cluster in cluster_ids]
    )
    assert np.allclose(
        distances, np.linalg.norm(shapes[:, None] - centroids, axis=2).min(axis=1)
    )
    assert (distances**2).sum() < 0.1 * ((shapes - shapes.mean(axis=0)) ** 2).sum()
    rerun_df = models.day_shape_clusters(spark, data_dir).drop("cluster_id")
    assert_rows_equal(
        rerun_df, [(sensor, day, distance) for sensor, day, _, distance, _ in days]
    )


def test_imputation_error_and_interval_coverage_on_simulated_data(spark, archive_of):
    ground_truth = simulate_traffic()
    values = ground_truth.copy()
    for sensor in range(6):
        values[sensor, make_time_mask(2 + 4 * sensor, 5, 65)] = (0, np.nan)[sensor % 2]
    values[0, make_time_mask(20, 3, 9)] = 0
    clock_reset_row = (0, -50 * 365 * 86400, 500.0)
    imputed = models.long_outage_imputation(
        spark, archive_of([*make_reading_rows(values), clock_reset_row])
    )
    eval_df = materialize(
        imputed.join(
            hourly_flow(make_readings_df(spark, make_reading_rows(ground_truth))),
            KEY,
            "left",
        )
    )

    assert eval_df.count() == 6 * 60
    # Days differ by about 12%, so the seasonal profile alone could not meet this error threshold.
    assert compute_mean(eval_df, "abs(imputed_flow / flow - 1)") < 0.05
    assert 0.75 < compute_mean(eval_df, "flow BETWEEN lower_flow AND upper_flow") < 0.99


def test_imputation_fills_long_and_open_ended_outages_and_ignores_clock_errors(
    spark, archive_of
):
    def make_rows(
        sensor: int, start_day: int, end_day: int, value: float
    ) -> list[tuple]:
        return [(sensor, h * 3600, value) for h in range(start_day * 24, end_day * 24)]

    epoch_offset = -int(T0.timestamp())
    rows = [
        *make_rows(1, 0, 7, 100.0)
        + make_rows(1, 7, 98, 0.0)
        + make_rows(1, 98, 105, 100.0),
        *make_rows(2, 0, 7, 200.0) + make_rows(2, 7, 10, 0.0),
        *make_rows(3, 0, 1, 0.0)
        + make_rows(3, 1, 7, 300.0)
        + make_rows(3, 100, 105, 300.0),
        *make_rows(4, 0, 2, 0.0),
        *(
            (1, second, 100.0)
            for second in (epoch_offset, epoch_offset + 20 * 3600, 70 * 365 * 86400)
        ),
    ]
    imputed = models.long_outage_imputation(spark, archive_of(rows))
    outages = imputed.groupBy("sensor_id", "outage_start", "outage_hours")
    assert_rows_equal(
        outages.agg(count_distinct("window_start"), avg("imputed_flow")),
        [
            (1, hour(7 * 24), 91 * 24, 91 * 24, 100.0),
            (2, hour(7 * 24), 72, 72, 200.0),
            (3, hour(0), 24, 24, 300.0),
            (3, hour(7 * 24), 93 * 24, 93 * 24, 300.0),
            (4, hour(0), 48, 48, None),
        ],
    )


def test_incident_detection_flags_jams_but_not_faults_holidays_or_evenings(
    spark, archive_of
):
    values = simulate_traffic()
    values[0, make_time_mask(9, 16.5, 18.5)] *= 0.3
    values[1, make_time_mask(10, 2, 3)] *= 0.62
    values[2, make_time_mask(11, 10, 13)] = 0
    values[3, make_time_mask(15, 6, 10)] = 400
    values[4, make_time_mask(16, 17, 18)] *= [0.1, 1.2, 0.2, 0.9, 0.15, 0.6]
    values[5, make_time_mask(14, 0, 999)] *= 0.6
    values[:, make_time_mask(17, 0, 24)] *= 0.5
    data_dir = archive_of(make_reading_rows(values))
    detected = models.traffic_incident_detection(spark, data_dir)

    assert_rows_equal(
        detected.select("sensor_id", "started_at", "ended_at", "severity"),
        [
            (0, hour(9 * 24 + 16.5), at((9 * 24 + 18.5) * 3600 - 600), "severe"),
            (1, hour(10 * 24 + 2), at((10 * 24 + 3) * 3600 - 600), "minor"),
        ],
    )
    assert_rows_equal(
        models.flow_drop_causes(spark, data_dir).select(
            "sensor_id", "cause", "hours_count"
        ),
        [
            (0, "incident", 3),
            (1, "incident", 1),
            (2, "outage", 3),
            (3, "stuck", 4),
            (4, "noisy", 1),
        ],
    )


def test_incident_metrics_are_consistent_across_hour_and_day_boundaries(
    spark, archive_of
):
    ground_truth = simulate_traffic()
    values = ground_truth.copy()
    # One jam crosses an hour boundary, one crosses midnight, and one contains a spike and a zero.
    jams = {0: (9, 12.6, 13.3), 1: (10, 23.8, 25.1), 2: (11, 12, 15)}
    for sensor, interval in jams.items():
        values[sensor, make_time_mask(*interval)] *= 0.35
    values[2, make_time_mask(11, 13, 13.1)], values[2, make_time_mask(11, 14, 14.1)] = (
        9999,
        0,
    )
    # A permanent level shift partway through a day must not count as an incident.
    values[3, make_time_mask(14, 17, 999)] *= 0.5

    detected = sorted(
        collect_rows(
            models.traffic_incident_detection(
                spark, archive_of(make_reading_rows(values))
            )
        )
    )
    assert [sensor for sensor, *_ in detected] == list(jams)
    for sensor, started_at, ended_at, _, flow_ratio, lost_vehicles, *_ in detected:
        jam_mask = make_time_mask(*jams[sensor])
        assert [started_at, ended_at] == [
            at(int(second)) for second in SECONDS[jam_mask][[0, -1]]
        ]
        assert flow_ratio == pytest.approx(0.35, abs=0.04)
        assert lost_vehicles == pytest.approx(
            0.65 * ground_truth[sensor, jam_mask].sum() / 6, rel=0.1
        )


def make_minute_readings_df(
    spark, num_sensors: int, start_minute: int, scale_expr: str
):
    """Build three weeks of noisy flow scaled by ``scale_expr``, SQL over ``sensor_id`` and ``minute``."""
    num_minutes = 21 * 1440
    grid = spark.range(num_sensors * num_minutes).selectExpr(
        f"id div {num_minutes} AS sensor_id",
        f"id % {num_minutes} + {start_minute} AS minute",
    )
    flow_expr = f"(500 + pmod(hash(sensor_id, minute), 100000) / 1e4) * ({scale_expr})"
    return grid.selectExpr(
        "sensor_id",
        "timestamp_seconds(minute * 60) AS measured_at",
        f"{flow_expr} AS value",
    )


@pytest.mark.parametrize(
    ("length", "share", "severity"),
    [(24, "0.3", "severe"), (20, "if(minute = edge, 1, 0.6)", "minor")],
)
def test_short_jam_is_detected_exactly_once_at_every_offset(
    spark, length, share, severity
):
    """Stagger jams by one minute per sensor across a midnight that is also a block boundary."""
    boundary = 158 * math.lcm(incidents._BLOCK_MINUTES, 1440)
    is_jammed = f"minute - ({boundary - 30} + sensor_id) BETWEEN 0 AND {length - 1}"
    scale_expr = f"if({is_jammed}, {share.replace('edge', str(boundary))}, 1)"
    detected = incidents.detect_traffic_incidents(
        make_minute_readings_df(spark, 36, boundary - 10 * 1440, scale_expr)
    )
    expected = []
    for sensor in range(36):
        jam_offsets = [
            m
            for m in range(sensor - 30, sensor - 30 + length)
            if m or "edge" not in share
        ]
        expected.append(
            (sensor, boundary + jam_offsets[0], boundary + jam_offsets[-1], severity)
        )
    minute_exprs = (
        f"unix_seconds({column}) div 60" for column in ("started_at", "ended_at")
    )
    assert_rows_equal(
        detected.selectExpr("sensor_id", *minute_exprs, "severity"), expected
    )


def test_gradual_drops_and_periods_without_history_are_reported(spark):
    start_minute = int(T0.timestamp()) // 60
    minutes_since_jam = f"(minute - {start_minute + 9 * 1440 + 600})"
    recovery_expr = f"if(sensor_id = 0 AND {minutes_since_jam} >= 0, least(0.3 + {minutes_since_jam} / 100, 1), 1)"
    readings = make_minute_readings_df(spark, 2, start_minute, recovery_expr)
    drops = incidents.detect_flow_drops(
        readings.filter((readings.sensor_id == 0) | (readings.measured_at < hour(48)))
    )
    assert_rows_equal(
        drops.selectExpr(
            "sensor_id", "started_at", "hours_count", "cause", "flow_ratio IS NULL"
        ),
        [(0, hour(9 * 24 + 10), 1, "gradual", False), (1, T0, 48, "unjudged", True)],
    )


def test_incident_detection_recall_and_precision_on_sample_data(spark, data_root):
    """The control room log omits about a fifth of the jams and contains some incorrect entries."""
    data_dir = str(data_root / "sf0.1")
    detected = materialize(models.traffic_incident_detection(spark, data_dir))
    logged = (
        dataset.confirmed_incidents(spark, data_dir)
        .filter("started_at < ended_at")
        .dropna()
    )
    same_sensor = detected.sensor_id == logged.sensor_id
    overlap = (
        same_sensor
        & (detected.started_at < logged.ended_at)
        & (logged.started_at <= detected.ended_at)
    )
    assert logged.join(detected, overlap, "semi").count() > 0.88 * logged.count()
    assert detected.join(logged, overlap, "semi").count() > 0.7 * detected.count()


def test_imputation_error_and_interval_coverage_on_sample_data(spark, data_root):
    history = dataset.history(spark, str(data_root / "sf0.1"))
    is_unmasked = (
        "pmod(hash(sensor_id, unix_seconds(measured_at) div (60 * 3600)), 10) > 0"
    )
    eval_df = materialize(
        impute_outages(history.filter(is_unmasked)).join(hourly_flow(history), KEY)
    )
    assert eval_df.count() > 5000
    assert compute_mean(eval_df, "abs(imputed_flow - flow)") < 0.1 * compute_mean(
        eval_df, "flow"
    )
    assert 0.85 < compute_mean(eval_df, "flow BETWEEN lower_flow AND upper_flow") < 0.95
