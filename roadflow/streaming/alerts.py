"""Alerts on the live feed, which are updated or retracted when late readings change an hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull

from roadflow.functions.clock import hour_of_day
from roadflow.functions.trend import TREND_THRESHOLD
from roadflow.jobs.incremental import HourlyResults
from roadflow.operators.seasonality import median_flow_by_hour_of_day
from roadflow.operators.series import hourly_flow, expand_hour_keys
from roadflow.operators.trends import REVERSAL_HOURS, trend_reversals
from roadflow.schemas import WINDOW_KEY, WINDOW_KEY_COLUMNS, TableSpec
from roadflow.sources.batches import BatchTable
from roadflow.sources.growing import KeyedTable
from roadflow.streaming.job import StreamJob

REVERSAL_ALERTS = TableSpec(
    "reversal_alerts",
    {
        **WINDOW_KEY_COLUMNS,
        "previous_start": "timestamp",
        "turn_kind": "string",
        "previous_slope": "double",
        "slope_per_second": "double",
    },
    WINDOW_KEY,
    time_column="window_start",
)
BASELINE = TableSpec(
    "baseline",
    {"sensor_id": "bigint", "hour_of_day": "int", "usual_flow": "double"},
    ("sensor_id", "hour_of_day"),
)
BASELINE_ALERTS = TableSpec(
    "baseline_alerts",
    {
        **WINDOW_KEY_COLUMNS,
        "records_count": "bigint",
        "avg_cars_per_hour": "double",
        "usual_flow": "double",
        "direction": "string",
    },
    WINDOW_KEY,
    time_column="window_start",
)


class ReversalAlerts(StreamJob):
    """Alert when a sensor's traffic trend reverses from increasing to decreasing, or vice versa."""

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = TREND_THRESHOLD
    ):
        super().__init__(spark, folder)
        self.hours = HourlyResults(spark, folder, threshold)
        self.alerts = KeyedTable(spark, folder, REVERSAL_ALERTS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Re-evaluate the changed hours and any hours whose lookback range includes them."""
        self.hours.add(batch_df, batch_id)
        changed_df = self.hours.changes(batch_id)
        affected_keys_df = expand_hour_keys(changed_df, 0, REVERSAL_HOURS).distinct()
        context_df = self.hours.lookup(
            expand_hour_keys(changed_df, -REVERSAL_HOURS, REVERSAL_HOURS)
        )
        updates_df = affected_keys_df.join(
            trend_reversals(context_df), list(WINDOW_KEY), "left"
        )
        self.alerts.upsert(updates_df, batch_id, withdraw=isnull("turn_kind"))

    def read(self) -> DataFrame:
        return self.alerts.read()


class BaselineAlerts(StreamJob):
    """Alert when an hourly mean is above or below the sensor's baseline by more than ``factor``."""

    def __init__(self, spark: SparkSession, folder: str, factor: float = 2.0):
        super().__init__(spark, folder)
        self.factor = factor
        self.baselines = BatchTable(spark, folder, BASELINE)
        self.hours = HourlyResults(spark, folder)
        self.alerts = KeyedTable(spark, folder, BASELINE_ALERTS)

    def learn_baseline(self, history_df: DataFrame) -> None:
        """Store each sensor's median flow by hour of day as the baseline for later batches."""
        baseline_df = median_flow_by_hour_of_day(hourly_flow(history_df))
        self.baselines.write(baseline_df, self.baselines.next_number())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_baseline = self.baselines.batches()[-1:]
        if not latest_baseline:
            raise RuntimeError("No baseline has been learned yet")
        direction = f"""CASE WHEN avg_cars_per_hour * {self.factor} < usual_flow THEN 'low'
                             WHEN avg_cars_per_hour > usual_flow * {self.factor} THEN 'high' END"""
        self.hours.add(batch_df, batch_id)
        updates_df = (
            self.hours.changes(batch_id)
            .withColumn("hour_of_day", hour_of_day("window_start"))
            .join(self.baselines.scan(latest_baseline), list(BASELINE.sort_key), "left")
            .withColumn("direction", expr(direction))
        )
        self.alerts.upsert(updates_df, batch_id, withdraw=isnull("direction"))

    def read(self) -> DataFrame:
        return self.alerts.read()
