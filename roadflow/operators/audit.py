"""Monitoring reports built from the audit log. Identical rows are deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, regexp_extract, when

from roadflow.functions.clock import utc_date
from roadflow.functions.expressions import named_columns
from roadflow.operators.quality import FAILED, SUCCESS
from roadflow.operators.runs import find_runs


def daily_summary(audit_log: DataFrame) -> DataFrame:
    """Summarise runs, failures, and the latest status and row count per UTC day and check.

    The row count is the number after the first ``=`` in the details. Timestamp ties are broken by
    status and details in ascending order, so a simultaneous success cannot hide a failure.
    """
    latest_first = "struct(-unix_micros(checked_at), check_status, details)"
    return (
        audit_log.distinct()
        .groupBy(utc_date("checked_at").alias("utc_date"), "check_name")
        .agg(
            *named_columns(
                checks_run="count(*)",
                failures=f"count_if(check_status = '{FAILED}')",
                latest=f"min({latest_first})",
            )
        )
        .select(
            "*",
            *named_columns(
                last_status="latest.check_status",
                last_row_count=_extract_number_after("=", "latest.details"),
            ),
        )
        .drop("latest")
    )


def failure_episodes(audit_log: DataFrame) -> DataFrame:
    """Group each check's consecutive failures into episodes ended by a strictly later success.

    ``recovered_at`` is null while the check keeps failing. ``max_negative_values`` is the highest
    count of negative values reported in the episode's details.

    Every microsecond gets two positions, so that a success sorts before a failure at the same time
    and does not end that failure's episode.
    """
    points = (
        audit_log.filter(col("check_status").isin(FAILED, SUCCESS))
        .distinct()
        .groupBy(
            "check_name",
            *named_columns(
                position=f"unix_micros(checked_at) * 2 + int(check_status = '{FAILED}')",
                block=utc_date("checked_at"),
                state=f"check_status = '{FAILED}'",
            ),
        )
        .agg(
            *named_columns(
                failures="count(*)",
                max_negative_values=F.max(
                    _extract_number_after("negative_values=", "details")
                ),
            )
        )
    )
    episode_aggs = {"failures": F.sum, "max_negative_values": F.max}
    episodes = find_runs(points, "check_name", wanted="state", carry=episode_aggs)
    return episodes.select(
        "check_name",
        *named_columns(
            first_failed_at="timestamp_micros(shiftright(first_position, 1))",
            last_failed_at="timestamp_micros(shiftright(last_position, 1))",
            recovered_at="timestamp_micros(shiftright(next_position, 1))",
        ),
        *episode_aggs,
    )


def _extract_number_after(prefix: str, column: str) -> Column:
    """Extract the number directly after the first ``prefix``; null unless it has 1 to 18 digits."""
    digits = regexp_extract(column, f"{prefix}([0-9]*)", 1)
    return when(length(digits).between(1, 18), digits.try_cast("bigint"))
