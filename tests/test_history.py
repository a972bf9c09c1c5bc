"""Tests for archive maintenance: validation, compaction, upserts and retention."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from roadflow.jobs.history import (
    CurrentReadings,
    MergeSummary,
    compact_history,
    split_valid_from_invalid,
)
from roadflow.jobs.retention import TieredHistory
from roadflow.operators.metrics import window_metrics
from roadflow.schemas import QUARANTINE, READINGS
from roadflow.sources.batches import BatchTable
from roadflow.sources.parquet import MonthlyTable, ParquetTable
from tests.helpers import (
    INVALID_ROWS,
    SimulatedCrash,
    assert_rows_equal,
    at,
    make_feed_df,
    files_scanned,
    get_physical_plan,
    make_readings_df,
    collect_rows,
    inject_crash,
)

SECONDS_PER_DAY = 86400


def test_clean_and_quarantine_union_equals_input(spark, tmp_path):
    readings = make_readings_df(
        spark, [(1, 0, 0.0), (1, 0, 0.0), *INVALID_ROWS, *INVALID_ROWS]
    )
    clean = ParquetTable(spark, str(tmp_path / "clean"), READINGS)
    quarantine = ParquetTable(spark, str(tmp_path / "quarantine"), QUARANTINE)
    for _ in range(2):
        assert split_valid_from_invalid(readings, clean, quarantine) == (2, 12)
    assert_rows_equal(clean.read().union(quarantine.read().drop("reason")), readings)


def test_compaction_sorts_each_month_and_is_idempotent(spark, tmp_path):
    rows = [
        (sensor, second, 1.0)
        for second in (9, 31 * SECONDS_PER_DAY, 2)
        for sensor in (3, 1, 2)
    ]
    compacted, recompacted = (
        MonthlyTable(spark, str(tmp_path / name), READINGS) for name in "ab"
    )
    report = compact_history(
        make_readings_df(spark, (rows + INVALID_ROWS) * 2), compacted
    )
    expected = [
        ("2024-01", 22, 11, 3, 1),
        ("2024-02", 6, 3, 3, 0),
        ("undated", 2, 1, 1, 0),
    ]
    assert_rows_equal(report, expected)
    assert (
        compact_history(compacted.read(), recompacted)
        .filter("rows_before != rows_after")
        .isEmpty()
    )

    assert compacted.read_months(date(2024, 2, 1), date(2024, 2, 1)).count() == 3
    files = sorted((tmp_path / "a" / "utc_month=2024-01").glob("*.parquet"))
    stored = [row for path in files for row in pq.ParquetFile(path).read().to_pylist()]
    keys = [(row["sensor_id"] or 0, row["measured_at"]) for row in stored]
    assert keys == sorted(keys)


def test_merge_keeps_latest_arrival_and_is_idempotent(spark, tmp_path):
    table = CurrentReadings(spark, str(tmp_path))
    history_rows = [(1, 0, 5.0), (1, 0, 7.0), (1, 1, 2.0), (1, 2, 3.0)]
    history = make_readings_df(spark, history_rows + INVALID_ROWS)
    feed_rows = [
        (1, 0, 9.0, 10),
        (1, 0, 1.0, 20),
        (1, 0, 4.0, 20),
        (1, 1, 2.0, 10),
        (2, 0, 6.0, 10),
    ]
    feed = make_feed_df(spark, [*feed_rows, (1, 2, -1.0, 30)])
    table.load_history(history)
    assert table.merge(feed) == MergeSummary(
        inserted=1, updated=1, confirmed=1, rejected=1
    )

    table.load_history(history)
    assert table.merge(feed) == MergeSummary(rejected=1)
    assert table.merge(make_feed_df(spark, [(1, 0, 99.0, 15)])) == MergeSummary()
    assert_rows_equal(
        table.read(),
        [
            (1, at(0), 4.0, at(20), "updated"),
            (1, at(1), 2.0, at(10), "confirmed"),
            (1, at(2), 3.0, None, "history"),
            (2, at(0), 6.0, at(10), "inserted"),
        ],
    )


def test_merge_scans_feed_once_and_counts_all_rejected_rows(spark, tmp_path):
    invalid_rows = [(*row, 99) for row in INVALID_ROWS]
    make_feed_df(spark, [(1, 5, 2.0, 10), *invalid_rows] * 2).write.parquet(
        str(tmp_path / "feed")
    )
    feed = spark.read.parquet(str(tmp_path / "feed"))
    table = CurrentReadings(spark, str(tmp_path))
    table.load_history(make_readings_df(spark, INVALID_ROWS))
    assert table.merge(make_feed_df(spark, [])) == MergeSummary()
    assert table.merge(make_feed_df(spark, invalid_rows)) == MergeSummary(rejected=6)
    assert collect_rows(table.read()) == []
    with files_scanned(spark) as scanned:
        assert table.merge(feed) == MergeSummary(inserted=1, rejected=12)
    assert_rows_equal(table.read(), [(1, at(5), 2.0, at(10), "inserted")])
    assert {scanned.count(uri) for uri in feed.inputFiles()} == {1}


def test_versions_are_ranked_only_in_months_with_multiple_feeds(spark, tmp_path):
    january, february, march, april, may = (
        day * SECONDS_PER_DAY for day in (0, 31, 60, 91, 121)
    )
    table = CurrentReadings(spark, str(tmp_path))
    table.load_history(
        make_readings_df(spark, [(1, time, 1.0) for time in (january, february, march)])
    )
    table.merge(
        make_feed_df(
            spark, [(1, time, 2.0, 10) for time in (february, march, april, may)]
        )
    )
    single_feed_plan = get_physical_plan(table.read())
    table.merge(make_feed_df(spark, [(1, march, 3.0, 20), (1, may, 2.0, 20)]))
    expected = [
        (1, at(january), 1.0, None, "history"),
        (1, at(february), 2.0, at(10), "updated"),
        (1, at(march), 3.0, at(20), "updated"),
        (1, at(april), 2.0, at(10), "inserted"),
        (1, at(may), 2.0, at(20), "confirmed"),
    ]
    assert_rows_equal(table.read(), expected)
    table.snapshot()
    assert_rows_equal(table.read(), expected)
    assert "Window" not in single_feed_plan


def test_daily_statistics_stay_consistent_throughout_rollup(spark, tmp_path):
    rows = [
        (1, day * SECONDS_PER_DAY + x * 1700, float(x * x))
        for day in (0, 31, 60)
        for x in range(6)
    ]
    tiers = TieredHistory(spark, str(tmp_path))
    tiers.load_history(make_readings_df(spark, rows + INVALID_ROWS))

    def collect_statistics():
        return collect_rows(tiers.daily_statistics().drop("tier", "stored_rows"))

    raw_statistics = collect_statistics()
    with inject_crash(MonthlyTable, "clear_month", call=2), pytest.raises(
        SimulatedCrash
    ):
        tiers.roll_up(date(2024, 3, 1))
    assert_rows_equal(collect_statistics(), raw_statistics)
    tiers.load_history(make_readings_df(spark, rows + INVALID_ROWS))
    tiers.roll_up(date(2024, 3, 1))
    assert_rows_equal(collect_statistics(), raw_statistics)
    assert tiers.archive.read().count() == 6

    tiers.add(
        make_readings_df(spark, [(1, 10, 1.0), (1, 60 * SECONDS_PER_DAY, 1.0)]), "late"
    )
    tiers.roll_up(date(2024, 4, 1))
    counts = tiers.daily_statistics().select("tier", "records_count")
    assert_rows_equal(counts, [("summary", 7), ("summary", 6), ("summary", 7)])
    with pytest.raises(ValueError, match="first day of a month"):
        tiers.roll_up(date(2024, 4, 2))


@pytest.mark.parametrize("writes_before_the_stop", [1, 2, 3, 4])
def test_late_batch_is_counted_exactly_once_after_crash(
    spark, tmp_path, writes_before_the_stop
):
    history_rows = [
        (1, day * SECONDS_PER_DAY + x, float(x))
        for day in (0, 31, 60)
        for x in (0, 100)
    ]
    late_rows = [(1, day * SECONDS_PER_DAY + 50, 7.0) for day in (0, 0, 31, 60)]
    expected = window_metrics(make_readings_df(spark, history_rows + late_rows))

    def open_history() -> TieredHistory:
        return TieredHistory(spark, str(tmp_path))

    def assert_readings_counted_once():
        stored = open_history().hourly_trends().drop("tier", "stored_rows")
        assert_rows_equal(stored, expected.select(stored.columns))

    open_history().load_history(make_readings_df(spark, history_rows))
    open_history().roll_up(date(2024, 2, 1))
    march_files = set(tmp_path.glob("measurements_history/utc_month=2024-03/*"))
    with inject_crash(
        BatchTable, "write", writes_before_the_stop, after=True
    ), pytest.raises(SimulatedCrash):
        open_history().add(make_readings_df(spark, late_rows), "late")
    assert_readings_counted_once()
    open_history().roll_up(date(2024, 3, 1))
    open_history().add(make_readings_df(spark, late_rows), "late")
    assert_readings_counted_once()
    tier_counts = open_history().hourly_trends().select("tier", "stored_rows")
    assert_rows_equal(tier_counts, [("summary", 1), ("summary", 1), ("raw", 3)])
    assert (
        open_history().archive.read().count(),
        open_history().deliveries.read().count(),
    ) == (2, 1)
    assert set(tmp_path.glob("measurements_history/utc_month=2024-03/*")) == march_files


def test_rollup_scans_each_expiring_file_once(spark, tmp_path):
    tiers = TieredHistory(spark, str(tmp_path))
    tiers.load_history(
        make_readings_df(
            spark, [(1, day * SECONDS_PER_DAY, 1.0) for day in (0, 1, 31, 60)]
        )
    )
    raw_files = tiers.archive.read().inputFiles()
    with files_scanned(spark) as scanned:
        tiers.roll_up(date(2024, 2, 1))
        tiers.roll_up(date(2024, 3, 1))
    assert [scanned.count(uri) for uri in raw_files] == [
        int("=2024-03" not in uri) for uri in raw_files
    ]


def test_add_skips_cleared_partitions_and_handles_edge_case_batches(spark, tmp_path):
    tiers = TieredHistory(spark, str(tmp_path))
    tiers.load_history(
        make_readings_df(
            spark, [(1, 0, 1.0), (1, 31 * SECONDS_PER_DAY, 1.0), *INVALID_ROWS] * 2
        )
    )
    tiers.roll_up(date(2024, 3, 1))
    (tmp_path / "measurements_history" / "utc_month=2024-01" / "part-0.parquet").touch()
    files_before = set(tmp_path.glob("measurements_history/*/*"))
    batches = {
        "none": [],
        "invalid": INVALID_ROWS,
        "repeated": [(1, 31 * SECONDS_PER_DAY, 3.0)] * 2,
    }
    for label, rows in batches.items():
        tiers.add(make_readings_df(spark, rows), label)
    assert set(tmp_path.glob("measurements_history/*/*")) == files_before
    assert_rows_equal(
        tiers.hourly_trends(),
        [
            (1, at(0), "summary", 1, 2, 1.0, 0.0),
            (1, at(31 * SECONDS_PER_DAY), "summary", 1, 4, 2.0, 0.0),
        ],
    )


def test_add_does_not_double_count_rolled_up_files_pending_cleanup(spark, tmp_path):
    tiers = TieredHistory(spark, str(tmp_path / "100% of it"))
    tiers.load_history(make_readings_df(spark, [(1, 0, 1.0)]))
    tiers.add(make_readings_df(spark, [(1, 0, 2.0)]), "früh")
    with inject_crash(MonthlyTable, "clear_month"), pytest.raises(SimulatedCrash):
        tiers.roll_up(date(2024, 2, 1))
    tiers.add(make_readings_df(spark, [(1, 0, 6.0)]), "spät")
    assert_rows_equal(tiers.hourly_trends(), [(1, at(0), "summary", 1, 3, 3.0, 0.0)])
    assert tiers.archive.read().isEmpty() and tiers.deliveries.read().isEmpty()
