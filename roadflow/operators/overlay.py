"""Overlay consecutive calendar months on a shared time axis."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    row_number,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    when,
    year,
)

from roadflow.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    first_of_month,
    utc_date,
    window_start,
)
from roadflow.functions.expressions import named_columns
from roadflow.functions.validity import MIN_LIVE_VALUE, is_outage
from roadflow.operators.cleaning import (
    drop_outages,
    filter_live_readings,
    parse_cells,
    parse_readings,
    filter_valid_readings,
)

VIRTUAL_SENSORS = 5


@dataclass(frozen=True)
class Period:
    """A range of ``months`` whole UTC months, starting with the month that contains ``start_date``.

    Only the first ``max_sensors`` months become virtual sensors.
    """

    start_date: date
    months: int = VIRTUAL_SENSORS
    max_sensors: int = VIRTUAL_SENSORS

    def __post_init__(self):
        if min(self.months, self.max_sensors) < 1:
            raise ValueError("A period needs at least one month and one virtual sensor")

    @property
    def start(self) -> datetime:
        return first_of_month(self.start_date)

    @property
    def end(self) -> datetime:
        return first_of_month(self.start_date, self.months)

    def month_number(self) -> Column:
        """Return the 1-based month index of ``measured_at``, relative to the period's start."""
        day = utc_date("measured_at")
        months_before = self.start.year * 12 + self.start.month - 1
        return (year(day) * 12 + F.month(day) - months_before).cast("bigint")

    def shared_time(self) -> Column:
        """Return the period's start plus the offset of ``measured_at`` within its own month.

        If that month is longer than the period's first, its last days overflow into the next month.
        """
        month_start = (
            unix_date(trunc(utc_date("measured_at"), "month")).cast("bigint") * DAY
        )
        shift_micros = (month_start - int(self.start.timestamp())) * MICROS_PER_SECOND
        return timestamp_micros(unix_micros("measured_at") - shift_micros)


def within_period(readings: DataFrame, period: Period) -> DataFrame:
    time = col("measured_at")
    return readings.filter((time >= period.start) & (time < period.end))


def assign_virtual_sensors(readings: DataFrame, period: Period) -> DataFrame:
    """Replace ``sensor_id`` with the month index, keeping only months 1 to ``period.max_sensors``."""
    numbered = readings.withColumn("sensor_id", period.month_number())
    return numbered.filter(col("sensor_id").between(1, period.max_sensors))


def rebase_months(readings: DataFrame, period: Period) -> DataFrame:
    """Shift every reading to the same offset within the period's first month."""
    return readings.withColumn("measured_at", period.shared_time())


def build_virtual_sensors(
    raw_df: DataFrame,
    period: Period,
    min_value: float = MIN_LIVE_VALUE,
    time_format: str | None = None,
) -> DataFrame:
    """Parse a raw text export into one outage-free virtual sensor per month, without a shuffle."""
    return (
        parse_readings(raw_df, time_format)
        .transform(within_period, period)
        .transform(drop_outages, min_value)
        .transform(assign_virtual_sensors, period)
        .transform(rebase_months, period)
    )


def rows_per_sensor(readings: DataFrame) -> DataFrame:
    return (
        readings.groupBy("sensor_id")
        .agg(*named_columns(row_count="count(*)"))
        .orderBy("sensor_id")
    )


def preparation_totals(
    raw_df: DataFrame, period: Period, min_value: float = MIN_LIVE_VALUE
) -> DataFrame:
    """Return one row with the input and output row counts of :func:`build_virtual_sensors`."""
    return _classify_rows(raw_df, period, min_value).agg(
        *named_columns(input_rows="count(*)", output_rows="count_if(outcome = 'kept')")
    )


def preparation_report(
    raw_df: DataFrame, period: Period, min_value: float = MIN_LIVE_VALUE
) -> DataFrame:
    """Count rows by preparation outcome: either kept, or the reason they were dropped.

    A row's ``outcome`` is the first match among bad_time, bad_value, before_period,
    after_period, outage, no_sensor_left and kept. ``virtual_sensor`` is the month index for
    outages and kept rows, and 0 otherwise.

    The unpartitioned window for the totals only sees grouped rows: at most two per month, plus five.
    """
    return (
        _classify_rows(raw_df, period, min_value)
        .groupBy("outcome", "virtual_sensor")
        .agg(*named_columns(row_count="count(*)"))
        .select(
            "*",
            *named_columns(
                input_rows="sum(row_count) OVER ()",
                output_rows="sum(if(outcome = 'kept', row_count, 0)) OVER ()",
            ),
        )
    )


def compare_months(readings: DataFrame, period: Period) -> DataFrame:
    """Return each physical sensor's mean live flow per shared hour, pivoted to one column per month.

    A month without readings at that hour is null. ``spread`` is the range of the non-null means,
    and shows where the months differ.
    """
    means = {
        f"avg_month_{month}": f"avg(value) FILTER (WHERE month = {month})"
        for month in range(1, period.months + 1)
    }
    non_null_means = f"array_compact(array({', '.join(means)}))"
    return (
        within_period(filter_live_readings(readings), period)
        .withColumn("month", period.month_number())
        .transform(rebase_months, period)
        .groupBy("sensor_id", window_start("measured_at").alias("shared_hour"))
        .agg(*named_columns(**means))
        .select(
            "*",
            *named_columns(
                months_present=f"size({non_null_means})",
                spread=f"array_max({non_null_means}) - array_min({non_null_means})",
            ),
        )
    )


def rank_periods(readings: DataFrame, num_months: int = VIRTUAL_SENSORS) -> DataFrame:
    """Rank all periods of ``num_months`` consecutive months with data by share of outage readings.

    ``place`` 1 has the lowest share and is the best period to prepare a dataset from. Ties go to
    the earlier period.

    The final ranking sorts only one row per calendar month.
    """
    sensor_months = (
        filter_valid_readings(readings)
        .groupBy("sensor_id", trunc(utc_date("measured_at"), "month").alias("month"))
        .agg(*named_columns(readings="count(*)", outage_readings=count_if(is_outage())))
    )
    periods = (
        sensor_months.withColumn(
            "offset", expr(f"explode(sequence(0, {num_months - 1}))")
        )
        .groupBy(*named_columns(period_start="add_months(month, -offset)"))
        .agg(
            *named_columns(
                readings="sum(readings)",
                outage_readings="sum(outage_readings)",
                sensors="count(DISTINCT sensor_id)",
                months_present="count(DISTINCT offset)",
            )
        )
    )
    return (
        periods.filter(f"months_present = {num_months}")
        .drop("months_present")
        .withColumn("outage_share", expr("outage_readings / readings"))
        .withColumn(
            "place", row_number().over(Window.orderBy("outage_share", "period_start"))
        )
    )


def _classify_rows(raw_df: DataFrame, period: Period, min_value: float) -> DataFrame:
    time = col("measured_at")
    value = col("value")
    month = period.month_number()
    outcome = (
        when(time.isNull(), "bad_time")
        .when(value.isNull(), "bad_value")
        .when(time < period.start, "before_period")
        .when(time >= period.end, "after_period")
        .when(value < min_value, "outage")
        .when(month > period.max_sensors, "no_sensor_left")
        .otherwise("kept")
    )
    return (
        parse_cells(raw_df)
        .select(*named_columns(outcome=outcome, month=month))
        .select(
            "outcome",
            *named_columns(
                virtual_sensor="if(outcome IN ('outage', 'kept'), month, 0L)"
            ),
        )
    )
