"""Tests for publishing, restarting, backfilling and refreshing the result tables."""

from datetime import date

import pytest

from roadflow.jobs.incremental import HourlyResults, refresh_from_feed
from roadflow.jobs.reruns import backfill_month, deduplicate_results
from roadflow.operators.metrics import window_metrics
from roadflow.schemas import METRICS
from roadflow.sources.batches import BatchTable
from tests.helpers import (
    INVALID_ROWS,
    SimulatedCrash,
    assert_rows_equal,
    make_feed_df,
    hour,
    make_readings_df,
    inject_crash,
)

SECONDS_PER_DAY = 86400
ROWS = [
    (1, 0, 5.0),
    (1, 60, 9.0),
    (1, 3600, 0.0),
    (2, 31 * SECONDS_PER_DAY, 0.5),
    *INVALID_ROWS,
]


def test_restarted_refresh_applies_each_day_exactly_once(spark, tmp_path):
    history_df = make_readings_df(spark, ROWS)
    feed_df = make_feed_df(
        spark,
        [
            (1, 30, 8.0, SECONDS_PER_DAY),
            (1, 30, 8.0, 2 * SECONDS_PER_DAY),
            (3, 0, 1.0, 3 * SECONDS_PER_DAY),
        ],
    )
    table = HourlyResults(spark, str(tmp_path))
    table.load_history(history_df)
    with inject_crash(BatchTable, "write", call=2), pytest.raises(SimulatedCrash):
        refresh_from_feed(table, feed_df)

    table.load_history(history_df)
    assert refresh_from_feed(table, feed_df, before=date(2024, 1, 4)) == [
        date(2024, 1, 3)
    ]
    assert refresh_from_feed(table, feed_df) == [date(2024, 1, 4)]
    assert refresh_from_feed(table, feed_df) == []
    all_readings_df = history_df.union(feed_df.drop("received_at"))
    assert_rows_equal(
        table.read().select(*METRICS.columns), window_metrics(all_readings_df)
    )
    second_day_df = table.changes(2).select("sensor_id", "window_start", "refreshes")
    assert_rows_equal(second_day_df, [(1, hour(0), 2)])
