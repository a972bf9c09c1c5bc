"""Compact daily sketches that can be stored, merged and queried in place of the raw readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadflow.functions.clock import utc_date
from roadflow.functions.expressions import named_columns
from roadflow.operators.cleaning import filter_live_readings, filter_valid_readings
from roadflow.schemas import TableSpec

# A KLL sketch of this size takes at most 13 kB and has a rank error of about 0.5%.
KLL_SIZE = 512
# A theta sketch keeps the 2^14 smallest hashes: 128 kB at most, with a standard error of 0.8%.
THETA_LOG_SIZE = 14

FLOW_SKETCHES = TableSpec(
    "daily_flow_sketches",
    {
        "sensor_id": "bigint",
        "utc_date": "date",
        "records_count": "bigint",
        "flows": "binary",
    },
    ("sensor_id", "utc_date"),
)
COVERAGE_SKETCHES = TableSpec(
    "daily_coverage_sketches",
    {
        "utc_date": "date",
        "readings": "bigint",
        "sensors": "binary",
        "sensor_seconds": "binary",
    },
    ("utc_date",),
)

_MONTH = "date_format(utc_date, 'yyyy-MM')"


def daily_flow_sketches(readings: DataFrame) -> DataFrame:
    """Build a KLL quantile sketch of the valid values per sensor and UTC day."""
    return (
        filter_valid_readings(readings)
        .groupBy("sensor_id", utc_date("measured_at").alias("utc_date"))
        .agg(
            *named_columns(
                records_count="count(*)",
                flows=f"kll_sketch_agg_double(value, {KLL_SIZE})",
            )
        )
    )


def flow_quantiles(sketches: DataFrame) -> DataFrame:
    """Estimate each sensor's p50, p85 and p95 flow, per month and over ``all`` time."""
    merged_sketch = f"kll_merge_agg_double(flows, {KLL_SIZE})"
    return (
        sketches.withColumn("period", expr(f"explode(array({_MONTH}, 'all'))"))
        .groupBy("sensor_id", "period")
        .agg(
            *named_columns(
                records_count="sum(records_count)",
                flows=f"kll_sketch_get_quantile_double({merged_sketch}, array(0.5D, 0.85D, 0.95D))",
            )
        )
        .select(
            "*",
            *named_columns(
                p50_flow="flows[0]", p85_flow="flows[1]", p95_flow="flows[2]"
            ),
        )
        .drop("flows")
    )


def daily_coverage_sketches(readings: DataFrame) -> DataFrame:
    """Build theta sketches of the sensors and sensor-seconds with live data per UTC day.

    Theta sketches are insensitive to input order and duplicates.
    """
    sensor_second_hash = "xxhash64(sensor_id, unix_seconds(measured_at))"
    return (
        filter_live_readings(readings)
        .groupBy(utc_date("measured_at").alias("utc_date"))
        .agg(
            *named_columns(
                readings="count(*)",
                sensors=f"theta_sketch_agg(sensor_id, {THETA_LOG_SIZE})",
                sensor_seconds=f"theta_sketch_agg({sensor_second_hash}, {THETA_LOG_SIZE})",
            )
        )
    )


def network_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sensors and sensor-seconds per day, per month and over ``all`` time."""
    estimates = {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {THETA_LOG_SIZE}))"
        for name in ("sensors", "sensor_seconds")
    }
    return (
        sketches.withColumn(
            "period", expr(f"explode(array(string(utc_date), {_MONTH}, 'all'))")
        )
        .groupBy("period")
        .agg(*named_columns(readings="sum(readings)", **estimates))
    )
