"""Raw archive queries: daily volumes, chart downsampling, sampling, sketches and reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.jobs import sketches
from roadflow.operators import archive
from roadflow.plans.shared_sql import EXPORT, HISTORY, IS_VALID
from roadflow.sources import dataset
from roadflow.sources.workspace import create_scratch_folder


def daily_vehicle_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle volume and the seconds covered by readings per sensor and day."""
    return archive.compute_daily_volume(dataset.history(spark, data_dir))


DAILY_VEHICLE_VOLUME_SQL = f"""
    WITH {HISTORY},
    holds AS (
        SELECT *, lead(t) OVER (PARTITION BY sensor_id ORDER BY t) AS next_t,
               if(next_t - t <= 1800, next_t, t + 1) AS until
        FROM (
            SELECT sensor_id, floor(epoch(measured_at))::BIGINT AS t, avg(value) AS rate
            FROM valid GROUP BY ALL)),
    pieces AS (
        SELECT *, least(until, (day + 1) * 86400) - greatest(t, day * 86400) AS held
        FROM (SELECT *, floor(t / 86400)::BIGINT + unnest([0, 1]) AS day FROM holds))
    SELECT sensor_id, DATE '1970-01-01' + day::INT AS utc_date,
           sum(held)::BIGINT AS covered_seconds,
           sum(if(rate < 1, held, 0))::BIGINT AS outage_seconds, sum(rate * held / 3600) AS vehicles
    FROM pieces WHERE held > 0 GROUP BY ALL"""


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample readings for charting with M4, preserving peaks and troughs."""
    return archive.downsample_m4(dataset.history(spark, data_dir))


_POINT_ORDERS = {
    "first": "measured_at, value DESC",
    "last": "measured_at DESC, value DESC",
    "lowest": "value, measured_at",
    "highest": "value DESC, measured_at",
}

CHART_DOWNSAMPLE_SQL = f"WITH {HISTORY}" + " UNION ALL ".join(
    f"""
    SELECT sensor_id, time_bucket(INTERVAL 6 HOUR, measured_at) AS bucket_start,
           '{role}' AS point_role, measured_at, value
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY sensor_id, bucket_start ORDER BY {order}) = 1"""
    for role, order in _POINT_ORDERS.items()
)


def sensor_day_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of up to 20 readings per sensor and day."""
    return archive.sample_sensor_days(dataset.history(spark, data_dir))


def export_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw export with the stored history per sensor and day."""
    export_df = dataset.export_rows(spark, data_dir)
    return archive.reconcile_export(export_df, dataset.history(spark, data_dir))


EXPORT_HISTORY_RECONCILIATION_SQL = f"""
    WITH {HISTORY}, {EXPORT},
    usable AS (FROM exported WHERE {IS_VALID}),
    sides AS (
        SELECT *, 'export' AS side FROM usable
        UNION ALL SELECT *, 'history' FROM valid
        UNION ALL SELECT *, 'both' FROM (FROM usable INTERSECT ALL FROM valid))
    SELECT sensor_id, measured_at::DATE AS utc_date,
           count(*) FILTER (side = 'export') AS exported_rows,
           count(*) FILTER (side = 'history') AS stored_rows,
           count(*) FILTER (side = 'both') AS matched_rows,
           CASE WHEN stored_rows = 0 THEN 'export_only' WHEN exported_rows = 0 THEN 'history_only'
                WHEN exported_rows = matched_rows AND stored_rows = matched_rows THEN 'equal'
                ELSE 'differs' END AS day_status
    FROM sides GROUP BY sensor_id, utc_date"""


def approx_flow_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's monthly and overall flow quantiles from stored daily sketches."""
    store = sketches.flow_sketches(spark, create_scratch_folder(spark, "sketches"))
    store.add(dataset.history(spark, data_dir), "history")
    return store.estimates()


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sensors and sensor-seconds with live data from stored daily sketches."""
    store = sketches.coverage_sketches(spark, create_scratch_folder(spark, "sketches"))
    store.add(dataset.history(spark, data_dir), "history")
    return store.estimates()
