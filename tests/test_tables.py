"""Tests for batch tables, catalog tables and the scratch folder."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import isnull, lit
from pyspark.sql.conf import RuntimeConfig

from roadflow.schemas import READINGS, TableSpec
from roadflow.sources import workspace
from roadflow.sources.batches import BatchTable
from roadflow.sources.catalog import Warehouse
from roadflow.sources.growing import AppendOnlyTable, KeyedTable
from roadflow.sources.table import create_literal_df
from tests.helpers import (
    SimulatedCrash,
    assert_rows_equal,
    make_readings_df,
    collect_rows,
    inject_crash,
)

PAIRS = TableSpec("pairs", {"key": "int", "text": "string"}, ("key",))


def pairs(spark, *rows):
    return create_literal_df(spark, rows, PAIRS.ddl)


def test_write_skips_committed_batch_and_rewrites_uncommitted_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), PAIRS)
    table.write(pairs(spark, (1, "kept")), 0)
    table.write(pairs(spark, (1, "replayed")), 0)
    uncommitted_dir = tmp_path / "pairs" / "batch-0000000001"
    uncommitted_dir.mkdir()
    pq.write_table(
        pairs(spark, (2, "torn")).toArrow(), uncommitted_dir / "part-0.parquet"
    )
    assert (collect_rows(table.read()), table.next_number()) == ([(1, "kept")], 1)

    table.write(pairs(spark, (2, "whole")), 1)
    assert_rows_equal(table.read(), [(1, "kept"), (2, "whole")])


@pytest.mark.parametrize("snapshot_every", [2, 100])
def test_keyed_table_returns_latest_version_per_key(spark, tmp_path, snapshot_every):
    table = KeyedTable(spark, str(tmp_path), PAIRS, snapshot_every)
    batches = [
        [(1, "a"), (2, "a"), (3, "a")],
        [(1, "b"), (2, None), (4, None)],
        [(2, "c"), (3, None)],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(pairs(spark, *rows), batch_id, withdraw=isnull("text"))
    assert_rows_equal(table.read(), [(1, "b"), (2, "c")])
    assert_rows_equal(table.read(before=2), [(1, "b"), (3, "a")])
    assert_rows_equal(
        table.lookup(pairs(spark, (2, ""), (3, "")).select("key")), [(2, "c")]
    )
    reads_first_batch = any(
        "batch-0000000000" in path for path in table.read().inputFiles()
    )
    assert reads_first_batch == (snapshot_every > 2)


def test_day_filter_includes_affected_days_and_skips_long_gaps(spark, tmp_path):
    affected_days = [*range(0, 200, 2), 1000]
    batch_df = make_readings_df(
        spark, [(1, day * 86400 + 5, 1.0) for day in affected_days] + [(1, None, 1.0)]
    )
    all_days_df = make_readings_df(
        spark, [(day, day * 86400 + 86399, 1.0) for day in range(-5, 1100)]
    )
    table = AppendOnlyTable(spark, str(tmp_path), READINGS)
    table.write(all_days_df, 0)
    selected_days = {row[0] for row in collect_rows(table.read_days_of(batch_df))}
    assert set(affected_days) <= selected_days <= {*range(199), 1000}


def make_monthly_readings_df(spark, months, value: float):
    """Create readings for twenty sensors in each given month, where 0 is January."""
    rows = [
        (sensor, month * 31 * 86400, value) for month in months for sensor in range(20)
    ]
    return make_readings_df(spark, rows).coalesce(1)


def get_scanned_months(df) -> set[str]:
    return {Path(uri).parent.name.partition("=")[2] for uri in df.inputFiles()}


def test_batch_scans_and_rewrites_only_affected_partitions_with_bounded_storage(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), READINGS, snapshot_every=3)
    table.upsert(make_monthly_readings_df(spark, range(4), 0.0), 0, "history")
    unaffected_files = set(tmp_path.rglob("utc_month=2024-0[124]/*.parquet"))
    table_sizes = []
    for batch_id in range(1, 16):
        changes_df = make_monthly_readings_df(spark, [2], float(batch_id))
        assert get_scanned_months(table.lookup(changes_df.drop("value"))) == {"2024-03"}
        table.upsert(changes_df, batch_id)
        table_sizes.append(
            sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        )
    assert set(tmp_path.rglob("utc_month=2024-0[124]/*.parquet")) == unaffected_files
    assert max(table_sizes[9:]) <= 1.01 * max(table_sizes[:9])
    table.expire()
    assert (table.labels(), table.superseded()) == (["history"], [])
    assert len(table.recent.batches()) == 2
    assert_rows_equal(
        table.read(),
        make_monthly_readings_df(spark, [0, 1, 3], 0.0).union(
            make_monthly_readings_df(spark, [2], 15.0)
        ),
    )


def test_superseded_files_from_previous_run_are_listed_but_not_deleted(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), READINGS).upsert(
        make_monthly_readings_df(spark, [0, 1], 1.0), 0
    )
    previous_files = set(tmp_path.rglob("*.parquet"))
    table = KeyedTable(spark, str(tmp_path), READINGS)
    table.upsert(make_monthly_readings_df(spark, [1], 2.0), 1, withdraw=lit(True))
    table.snapshot()
    table.expire()
    assert previous_files < set(tmp_path.rglob("*.parquet"))
    assert table.superseded() == [
        f"{table.recent.folder}/batch-0000000000/utc_month=2024-02"
    ]
    assert_rows_equal(table.read(), make_monthly_readings_df(spark, [0], 1.0))
    assert table.next_number() == 2


@pytest.mark.parametrize("after", [False, True])
def test_appended_batches_are_compacted_once_despite_snapshot_failure(
    spark, tmp_path, after
):
    table = AppendOnlyTable(spark, str(tmp_path), READINGS, snapshot_every=3)
    for batch_id in range(7):
        batch_df = make_monthly_readings_df(spark, [0], float(batch_id))
        if batch_id == 3:
            with inject_crash(BatchTable, "write", 2, after), pytest.raises(
                SimulatedCrash
            ):
                table.write(batch_df, batch_id)
        table.write(batch_df, batch_id)
    assert_rows_equal(
        table.read().groupBy("value").count(), [(float(n), 20) for n in range(7)]
    )
    table.expire()
    assert len(table.read().inputFiles()) == len(list(tmp_path.rglob("*.parquet"))) == 3


def test_bootstrap_preserves_rows_sorts_files_and_defaults_timestamps(spark, tmp_path):
    started_at = datetime.now(UTC)
    warehouse = Warehouse(spark, "bootstrap_test", str(tmp_path / "it's here"))
    warehouse.bootstrap()
    unsorted_df = make_readings_df(spark, [(2, 1, 3.0), (1, 9, 2.0), (1, 3, 1.0)])
    no_timestamp_df = spark.sql(
        "SELECT 'a' AS check_name, 'success' AS check_status, '' AS details"
    )
    warehouse.readings.write(unsorted_df.coalesce(1))
    warehouse.audit_log.write(no_timestamp_df)
    spark.sql(f"INSERT INTO {warehouse.audit_log.name} (check_name) VALUES ('b')")
    warehouse.bootstrap()

    (data_file,) = tmp_path.glob("*/measurements_history/*.parquet")
    assert pq.read_table(data_file)["value"].to_pylist() == [1.0, 2.0, 3.0]
    audit_rows = collect_rows(warehouse.audit_log.read().select("checked_at"))
    assert [
        started_at <= checked_at <= datetime.now(UTC) for (checked_at,) in audit_rows
    ] == [True, True]


@pytest.fixture
def name_shared_folder(monkeypatch):
    """Return a function that patches the `spark.checkpoint.dir` lookup.

    The setting itself cannot be changed after Spark starts.
    """
    original_get = RuntimeConfig.get

    def set_shared_folder(folder):
        def patched_get(conf, key, *default):
            return (
                folder
                if key == "spark.checkpoint.dir"
                else original_get(conf, key, *default)
            )

        monkeypatch.setattr(RuntimeConfig, "get", patched_get)

    return set_shared_folder


def test_scratch_data_uses_shared_folder_and_is_deleted_on_scope_exit(
    spark, tmp_path, name_shared_folder
):
    (tmp_path / "someone else's").touch()
    name_shared_folder(str(tmp_path))
    unscoped_dir = Path(workspace.create_scratch_folder(spark, "lasting"))
    with workspace.scratch_scope():
        assert workspace.materialize(spark.range(3)).count() == 3
        assert len(list(tmp_path.iterdir())) == 3
    assert set(tmp_path.iterdir()) == {unscoped_dir, tmp_path / "someone else's"}


def test_materialized_steps_retain_only_latest_result(
    spark, tmp_path, name_shared_folder
):
    input_df = workspace.stored(spark.range(3), str(tmp_path / "given"))
    name_shared_folder(str(tmp_path))
    folder_counts = []

    def double_ids(df):
        doubled_df = workspace.materialize(df.selectExpr("2 * id AS id"))
        folder_counts.append(len(list(tmp_path.glob("roadflow-*"))))
        return doubled_df

    assert_rows_equal(
        workspace.run_materialized_steps(input_df, [double_ids] * 4),
        [(0,), (16,), (32,)],
    )
    assert folder_counts == [2, 3, 3, 3] and len(list(tmp_path.glob("roadflow-*"))) == 1
    assert_rows_equal(
        workspace.run_materialized_steps(input_df, []), [(0,), (1,), (2,)]
    )


def test_cluster_requires_configured_shared_folder(
    spark, monkeypatch, name_shared_folder
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    name_shared_folder(None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(spark)
