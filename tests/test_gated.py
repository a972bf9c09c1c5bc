"""Tests for data quality checks and quality-gated runs."""

import pytest

from roadflow.jobs.gated import (
    SENSOR_DAY_AUDIT,
    CheckFailedError,
    QualityGatedRun,
    publish_by_sensor_day,
)
from roadflow.operators import quality
from tests.helpers import hour, collect_rows

VALID_ROWS = [(1, 0, 5.0), (1, 60, 6.0), (2, 0, 0.0)]


def collect_check_results(run):
    return [row[2:] for row in sorted(collect_rows(run.logged_checks()))]


@pytest.mark.parametrize(("regression_rows", "status"), [(4, "success"), (0, "failed")])
def test_result_tables_must_be_non_empty_but_row_counts_may_differ(
    spark, regression_rows, status
):
    result_df = quality.check_results_written(
        spark.range(9), spark.range(regression_rows)
    )
    details = f"aggregates=9, regression_rows={regression_rows}"
    assert collect_rows(result_df) == [("spark_results_written", status, details)]
