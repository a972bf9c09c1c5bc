"""Standard traffic volume metrics for road planning and capacity design."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number, trunc, year

from roadflow.functions.clock import (
    HOUR,
    MINUTE,
    day_of_week,
    hour_of_day,
    utc_date,
    window_start,
)
from roadflow.functions.expressions import quantize_to_millionths, named_columns
from roadflow.operators.cleaning import filter_live_readings
from roadflow.operators.series import HOURS_PER_DAY, HOURS_PER_WEEK

_QUARTER_HOUR = 15 * MINUTE


def average_daily_traffic(hours: DataFrame) -> DataFrame:
    """Compute average vehicles per day by sensor and month, correcting for missing hours.

    Flows from :func:`series.hourly_flow` are averaged per weekday and hour, then weighted by how
    often each weekday occurs in the month. ``week_coverage`` is the fraction of the week's hours
    that were observed. A missing hour is imputed with the mean of that hour on other days of the
    same type (working day or weekend). A metric is null if it needs an hour that cannot be imputed.
    """
    time_keys = named_columns(
        month=trunc(utc_date("window_start"), "month"),
        weekday=day_of_week("window_start"),
        hour_of_day=hour_of_day("window_start"),
    )

    def weekday_count_sql(weekday: int | str) -> str:
        return f"((day(last_day(month)) + 6 - pmod({weekday} - 1 - weekday(month), 7)) div 7)"

    def daily_total_sql(cond: str) -> str:
        return f"if(count_if({cond}) = {HOURS_PER_DAY}, sum(flow) FILTER (WHERE {cond}), NULL)"

    days = "day(last_day(month))"
    weekend_days = f"({weekday_count_sql(6)} + {weekday_count_sql(7)})"
    days_of_type = f"if(is_weekend, {weekend_days}, {days} - {weekend_days})"
    covered_days = weekday_count_sql("weekday")
    vehicles = f"sum({covered_days} * flow) + ({days_of_type} - sum({covered_days})) * avg(flow)"
    monthly_total = f"working_day_traffic * ({days} - {weekend_days}) + weekend_traffic * {weekend_days}"
    return (
        hours.groupBy("sensor_id", *time_keys)
        .agg(*named_columns(flow="avg(flow)", observed="count(*)"))
        .withColumn("is_weekend", expr("weekday > 5"))
        .groupBy("sensor_id", "month", "is_weekend", "hour_of_day")
        .agg(
            *named_columns(
                flow=f"({vehicles}) / {days_of_type}",
                observed="sum(observed)",
                slots="count(*)",
            )
        )
        .groupBy("sensor_id", "month")
        .agg(
            *named_columns(
                hours_observed="sum(observed)",
                week_coverage=f"sum(slots) / {HOURS_PER_WEEK}",
                working_day_traffic=daily_total_sql("NOT is_weekend"),
                weekend_traffic=daily_total_sql("is_weekend"),
            )
        )
        .withColumn("daily_traffic", expr(f"({monthly_total}) / {days}"))
    )


def design_hours(
    hours: DataFrame, rank: int = 30, min_coverage: float = 0.75
) -> DataFrame:
    """Return the design hour (the ``rank``-th busiest hour) for each sensor and year.

    ``k_factor`` is that hour's share of average daily traffic. Ties go to the earlier hour, and a
    year with fewer than ``rank`` hours has a null design hour. Missing hours could only raise the
    design flow, so it is a lower bound. ``is_reliable`` is true if ``year_coverage``, the fraction
    of the year's hours that were observed, is at least ``min_coverage``.
    """
    rank_window = Window.partitionBy("sensor_id", "year").orderBy(
        quantize_to_millionths("flow").desc(), "window_start"
    )
    rank_filter = f"FILTER (WHERE place = {rank})"
    coverage = f"count(*) / {HOURS_PER_DAY} / dayofyear(make_date(year, 12, 31))"
    return (
        hours.withColumn("year", year(utc_date("window_start")))
        .withColumn("place", row_number().over(rank_window))
        .groupBy("sensor_id", "year")
        .agg(
            *named_columns(
                hours_observed="count(*)",
                year_coverage=coverage,
                is_reliable=f"{coverage} >= {min_coverage}",
                design_hour=f"max(window_start) {rank_filter}",
                design_flow=f"max(flow) {rank_filter}",
                k_factor=f"max(flow) {rank_filter} / avg(flow) / {HOURS_PER_DAY}",
            )
        )
    )


def peak_hour_factors(readings: DataFrame) -> DataFrame:
    """Return each sensor-day's peak hour (four consecutive 15-minute bins) and peak hour factor.

    The factor is the hourly flow divided by the peak 15-minute flow: 1 for steady traffic, and near
    0.25 if it all falls in one bin. Every bin needs a live reading; ties go to the earliest hour.
    """
    hour_window = f"""OVER (PARTITION BY sensor_id, utc_date ORDER BY unix_seconds(peak_start)
                          RANGE BETWEEN CURRENT ROW AND {HOUR - _QUARTER_HOUR} FOLLOWING)"""
    rank_window = Window.partitionBy("sensor_id", "utc_date").orderBy(
        quantize_to_millionths("peak_flow").desc(), "peak_start"
    )
    return (
        filter_live_readings(readings)
        .groupBy(
            "sensor_id", window_start("measured_at", _QUARTER_HOUR).alias("peak_start")
        )
        .agg(*named_columns(flow="avg(value)"))
        .withColumn("utc_date", utc_date("peak_start"))
        .select(
            "sensor_id",
            "utc_date",
            "peak_start",
            *named_columns(
                quarters=f"count(*) {hour_window}",
                peak_flow=f"avg(flow) {hour_window}",
                peak_hour_factor=f"avg(flow) {hour_window} / max(flow) {hour_window}",
            ),
        )
        .filter(f"quarters = {HOUR // _QUARTER_HOUR}")
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .drop("quarters", "place")
    )
