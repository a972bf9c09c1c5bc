"""Daily volumes, downsampling, sampling and export reconciliation for the raw archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lit, row_number

from roadflow.functions.clock import DAY, HOUR, MINUTE, utc_date, window_start
from roadflow.functions.expressions import named_columns
from roadflow.functions.validity import MIN_LIVE_VALUE
from roadflow.operators.cleaning import parse_cells, filter_valid_readings
from roadflow.operators.packs import pack_seconds, unpack_seconds
from roadflow.schemas import READING_COLUMNS


def compute_daily_volume(
    readings: DataFrame, max_gap_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Compute vehicle counts per sensor and UTC day from irregularly spaced flow rates.

    Each second's mean rate is forward-filled to the next reading if that is within
    ``max_gap_seconds``, and otherwise covers one second. Days are aggregated independently; each
    day's last rate is then applied on both sides of midnight, using one row per day.
    """
    if not 1 <= max_gap_seconds <= DAY:
        raise ValueError("A rate can be held for between one second and one day")

    def build_volume_terms(seconds: str, rate: str) -> dict[str, str]:
        return {
            "covered_seconds": seconds,
            "outage_seconds": f"if({rate} < {MIN_LIVE_VALUE}, {seconds}, 0)",
            "vehicles": f"{rate} * {seconds} / {HOUR}",
        }

    gap = "lead(second) OVER (PARTITION BY sensor_id, day ORDER BY second) - second"
    duration = f"CASE WHEN step IS NULL THEN 0 WHEN step <= {max_gap_seconds} THEN step ELSE 1 END"
    intraday = build_volume_terms(duration, "rate")
    packs = pack_seconds(filter_valid_readings(readings), rate="avg({value})")
    packs_with_day = packs.withColumn("day", expr(f"floor(pack_start / {DAY})"))
    daily_totals = (
        unpack_seconds(packs_with_day.repartition("sensor_id", "day"), "rate")
        .withColumn("step", expr(gap))
        .groupBy("sensor_id", "day")
        .agg(
            *named_columns(**{name: f"sum({term})" for name, term in intraday.items()}),
            *named_columns(
                first="min(second)",
                last="max(second)",
                last_rate="max_by(rate, second)",
            ),
        )
    )
    day_window = "OVER (PARTITION BY sensor_id ORDER BY day)"
    boundary_cols = named_columns(
        evening=f"if(lead(first) {day_window} - last <= {max_gap_seconds}, (day + 1) * {DAY} - last, 1)",
        morning=f"if(first - lag(last) {day_window} <= {max_gap_seconds}, first - day * {DAY}, 0)",
        morning_rate=f"lag(last_rate, 1, 0D) {day_window}",
    )
    day_end = build_volume_terms("evening", "last_rate")
    day_start = build_volume_terms("morning", "morning_rate")
    return daily_totals.select("*", *boundary_cols).select(
        "sensor_id",
        *named_columns(utc_date="date_from_unix_date(int(day))"),
        *named_columns(
            **{
                name: f"{name} + {day_end[name]} + {day_start[name]}"
                for name in intraday
            }
        ),
    )


def downsample_m4(readings: DataFrame, bucket_seconds: int = 6 * HOUR) -> DataFrame:
    """Return the first, last, lowest and highest reading per sensor and bucket (M4 downsampling).

    These four points render the same line as the full series when a bucket is one pixel wide.
    Timestamp ties are broken by the greater value, and value ties by the earlier timestamp.
    """
    # Negate values to reverse their sort order; abs restores them, as valid values are non-negative.
    point_aggs = {
        "first": "min(struct(measured_at, -value AS value))",
        "last": "max(struct(measured_at, value))",
        "lowest": "min(struct(value, measured_at))",
        "highest": "min(struct(-value AS value, measured_at))",
    }
    stack_args = ", ".join(
        f"'{role}', {role}.measured_at, abs({role}.value)" for role in point_aggs
    )
    return (
        filter_valid_readings(readings)
        .groupBy(
            "sensor_id",
            window_start("measured_at", bucket_seconds).alias("bucket_start"),
        )
        .agg(*named_columns(**point_aggs))
        .selectExpr(
            "sensor_id",
            "bucket_start",
            f"stack({len(point_aggs)}, {stack_args}) AS (point_role, measured_at, value)",
        )
    )


def sample_sensor_days(
    readings: DataFrame, per_day: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_day`` valid readings per sensor-day, with sampling weights.

    Rows are ranked by an exponential waiting time derived from a hash of their content, so the
    sample is deterministic across partitionings and task retries. Duplicates share a hash, so
    their smallest order statistics are generated directly, regardless of the duplicate count.
    """
    sensor_day_key = ["sensor_id", "utc_date"]
    with_date = filter_valid_readings(readings).withColumn(
        "utc_date", utc_date("measured_at")
    )

    def wait_time_sql(draw_index: str) -> str:
        hash_bits = f"shiftrightunsigned(xxhash64({seed}L, {', '.join(READING_COLUMNS)}, {draw_index}), 12)"
        return f"-ln(({hash_bits} + 0.5D) / {2**52}) / (copies - {draw_index} + 1)"

    additional_wait = f"aggregate(sequence(2L, copy), 0D, (sum, draw) -> sum + {wait_time_sql('draw')})"
    rank_window = Window.partitionBy(sensor_day_key).orderBy(
        "waited", "measured_at", "value"
    )
    sampled = (
        with_date.groupBy(with_date.columns)
        .agg(*named_columns(copies="count(*)"))
        .withColumn("copy", expr(f"explode(sequence(1L, least(copies, {per_day})))"))
        .withColumn(
            "waited",
            expr(f"{wait_time_sql('1L')} + if(copy > 1, {additional_wait}, 0)"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {per_day}")
    )
    weights = with_date.groupBy(sensor_day_key).agg(
        *named_columns(weight=f"count(*) / least(count(*), {per_day})")
    )
    return sampled.join(weights, sensor_day_key).select(
        *sensor_day_key, "measured_at", "value", "weight"
    )


def reconcile_export(export_cells: DataFrame, history: DataFrame) -> DataFrame:
    """Count the valid readings that match between export and history, per sensor and UTC day.

    Readings match on sensor, timestamp and value; duplicates match up to the smaller of the two
    counts. ``day_status`` is equal, differs, export_only or history_only.

    Both sides are counted in one aggregation instead of a join to avoid fan-out on duplicates.
    """
    exported = filter_valid_readings(parse_cells(export_cells)).withColumn(
        "is_export", lit(True)
    )
    stored = filter_valid_readings(history).select(
        *READING_COLUMNS, lit(False).alias("is_export")
    )
    day_status = """CASE WHEN stored_rows = 0 THEN 'export_only'
                         WHEN exported_rows = 0 THEN 'history_only'
                         WHEN matched_rows = greatest(exported_rows, stored_rows) THEN 'equal'
                         ELSE 'differs' END"""
    return (
        exported.unionByName(stored)
        .groupBy(*READING_COLUMNS)
        .agg(
            *named_columns(
                exported="count_if(is_export)", stored="count_if(NOT is_export)"
            )
        )
        .groupBy("sensor_id", utc_date("measured_at").alias("utc_date"))
        .agg(
            *named_columns(
                exported_rows="sum(exported)",
                stored_rows="sum(stored)",
                matched_rows="sum(least(exported, stored))",
            )
        )
        .withColumn("day_status", expr(day_status))
    )
