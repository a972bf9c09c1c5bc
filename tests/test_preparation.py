"""Tests for CSV handling and the month overlay. The malformed values below are synthetic."""

import csv
import gzip
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from roadflow.jobs.preparation import run_export_pipeline, prepare_export, split_csv
from roadflow.operators.cleaning import cast_readings
from roadflow.operators.overlay import Period, preparation_report
from roadflow.session import session_setting
from roadflow.sources.catalog import Warehouse
from roadflow.sources.csv import read_csv
from roadflow.sources.table import create_literal_df
from tests.helpers import NAN, assert_rows_equal, collect_rows

HEADER = "sensor_id,measured_at,value"
EXPORT_LINES = [
    "77,2023-01-31 23:59:59,10",
    "77,2023-02-01 00:00:00,1.0",
    "77,2023-02-02 00:00:00,0",
    "77,2023-02-03 00:00:00,0.99",
    "88,2023-03-31 12:00:00,20",
    ",2023-04-10 08:30:00,30",
    "77,junk,40",
    "77,2023-05-05 00:00:00,abc",
    "77,2023-05-06 00:00:00,NaN",
    "77,2023-06-30 23:59:59,50",
    "77,2023-07-01 00:00:00,60",
]
PREPARED_LINES = [
    "1,2023-02-01 00:00:00,1.0",
    "2,2023-03-03 12:00:00,20.0",
    "3,2023-02-10 08:30:00,30.0",
    "5,2023-03-02 23:59:59,50.0",
]
FEBRUARY = Period(date(2023, 2, 15))


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("\n".join([HEADER, *EXPORT_LINES]))
    return str(path)


def data_lines(folder, header=HEADER):
    contents = [path.read_text().splitlines() for path in folder.glob("*.csv")]
    assert all(lines[0] == header for lines in contents)
    return sorted(line for lines in contents for line in lines[1:])


def test_overlay_maps_months_to_sensors_and_overflows_longer_months(
    spark, export, tmp_path, caplog
):
    summary = prepare_export(spark, export, str(tmp_path / "out"), FEBRUARY)
    assert data_lines(tmp_path / "out") == PREPARED_LINES
    assert (summary.rows_read, summary.rows_kept) == (11, 4)
    assert summary.rows_per_sensor == {1: 1, 2: 1, 3: 1, 5: 1}
    assert "WARNING" not in caplog.text


def test_sixth_month_without_sensor_is_dropped_with_warning(
    spark, export, tmp_path, caplog
):
    period = Period(date(2023, 2, 1), months=6)
    prepare_export(spark, export, str(tmp_path / "out"), period)
    assert data_lines(tmp_path / "out") == PREPARED_LINES
    assert "6 months" in caplog.text
    report_df = preparation_report(read_csv(spark, export), period)
    assert ("no_sensor_left", 0, 1, 11, 4) in collect_rows(report_df)


def test_six_month_period_warns_even_with_six_sensors(spark, export, tmp_path, caplog):
    prepare_export(spark, export, str(tmp_path / "out"), Period(date(2023, 2, 1), 6, 6))
    assert "6 months" in caplog.text


@pytest.mark.parametrize("task_bytes", ["1k", "128m"])
def test_quoted_newlines_do_not_split_records(spark, tmp_path, task_bytes):
    multiline_note = f'said "so"\n\n{EXPORT_LINES[1]},x\n{EXPORT_LINES[1]},x'
    records = {
        name: [
            (str(n), "2023-02-01 00:00:00", "5", note if n % 7 else None)
            for n in range(200)
        ]
        for name, note in (
            ("broken lines", multiline_note),
            ("plain", 'a "quote", no break'),
        )
    }
    (tmp_path / "in").mkdir()
    for name, rows in records.items():
        with (tmp_path / "in" / f"{name}.csv").open("w", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows(
                [[*HEADER.split(","), "note"], *rows]
            )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", task_bytes):
        raw_df = read_csv(spark, str(tmp_path / "in"))
        num_partitions = raw_df.select(spark_partition_id()).distinct().count()
        split_csv(
            spark, str(tmp_path / "in"), str(tmp_path / "chunks"), rows_per_file=50
        )
        summary = prepare_export(
            spark, str(tmp_path / "chunks"), str(tmp_path / "out"), FEBRUARY
        )
        assert_rows_equal(
            read_csv(spark, str(tmp_path / "chunks")), sum(records.values(), [])
        )
    assert (summary.rows_read, summary.rows_kept) == (400, 400)
    assert num_partitions > 5 if task_bytes == "1k" else num_partitions <= 2


def test_reads_headers_without_scanning_entire_files(spark, tmp_path):
    """Both gzip files are truncated, so reading either one to the end would fail."""
    for name in "ab":
        csv_text = "\n".join(
            [f"{HEADER},{name}", *(f"{n},junk,{n},x" for n in range(500_000))]
        )
        (tmp_path / f"{name}.csv.gz").write_bytes(
            gzip.compress(csv_text.encode(), 1)[:-1000]
        )
    assert read_csv(spark, str(tmp_path)).columns == [*HEADER.split(","), "a", "b"]


def test_empty_result_overwrites_previous_output_with_warning(
    spark, export, tmp_path, caplog
):
    prepare_export(spark, export, str(tmp_path / "out"), FEBRUARY)
    summary = prepare_export(
        spark, export, str(tmp_path / "out"), FEBRUARY, min_value=1000
    )
    assert (summary.rows_read, summary.rows_kept) == (11, 0)
    assert data_lines(tmp_path / "out") == []
    assert "No row was kept" in caplog.text


def test_columns_are_resolved_by_name_per_file(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "a [1].csv").write_text(
        f"\ufeff{HEADER}\r\n1,2023-02-01 00:00:00,5\r\n"
    )
    (input_dir / "b 100%.csv").write_text(
        'value,note,measured_at,sensor_id\n6,"x,y",2023-03-01 00:00:00,1'
    )
    prepare_export(spark, str(input_dir), str(tmp_path / "out"), FEBRUARY)
    expected = ["1,2023-02-01 00:00:00,5.0", "2,2023-02-01 00:00:00,6.0"]
    assert data_lines(tmp_path / "out") == expected


def test_reports_missing_columns_and_preserves_previous_output(spark, export, tmp_path):
    prepare_export(spark, export, str(tmp_path / "out"), FEBRUARY)
    (tmp_path / "bad.csv").write_text("sensor_id,VALUE\n1,2\n")
    with pytest.raises(ValueError, match="measured_at, value"):
        prepare_export(
            spark, str(tmp_path / "bad.csv"), str(tmp_path / "out"), FEBRUARY
        )
    assert data_lines(tmp_path / "out") == PREPARED_LINES


def test_split_csv_limits_rows_writes_headers_and_overwrites_chunks(
    spark, export, tmp_path, caplog
):
    chunks_dir = tmp_path / "chunks"
    split_csv(spark, export, str(chunks_dir), rows_per_file=2)
    caplog.clear()
    with caplog.at_level("INFO", "roadflow"):
        split_csv(spark, export, str(chunks_dir), rows_per_file=3)
    logged_chunks = [record.args for record in caplog.records]
    assert sorted(row_count for _, row_count in logged_chunks) == [2, 3, 3, 3]
    assert {name for name, _ in logged_chunks} == {
        path.name for path in chunks_dir.glob("*.csv")
    }
    assert data_lines(chunks_dir) == sorted(EXPORT_LINES)


def test_split_csv_does_not_overwrite_input_or_unrelated_files(spark, export, tmp_path):
    chunks_dir = str(tmp_path / "my chunks")
    split_csv(spark, export, chunks_dir)
    for source, target in [
        (export, str(tmp_path)),
        (export, export),
        (chunks_dir, chunks_dir),
    ]:
        with pytest.raises(FileExistsError):
            split_csv(spark, source, target)
    assert (
        data_lines(tmp_path)
        == data_lines(tmp_path / "my chunks")
        == sorted(EXPORT_LINES)
    )


def test_casting_is_lenient_and_treats_naive_timestamps_as_utc(spark):
    noon = datetime(2023, 2, 1, 12, tzinfo=UTC)
    rows = [
        ("4294967295", "2023-02-01 12:00:00", " 1e1 "),
        (" 7 ", "2023-02-01T14:00:00+02:00", "NaN"),
        ("S-17", "2023-02-01", "4,5"),
        (None, "2023-02-30 00:00:00", ""),
        (None, "12:00:00Z", None),
    ]
    raw_df = create_literal_df(
        spark, rows, "sensor_id string, measured_at string, value string"
    )
    expected = [
        (4294967295, noon, 10.0),
        (7, noon, NAN),
        (None, noon.replace(hour=0), None),
    ]
    assert_rows_equal(cast_readings(raw_df), expected + [(None, None, None)] * 2)
    ntz_df = spark.sql(
        "SELECT 1 AS sensor_id, TIMESTAMP_NTZ '2023-02-01 12:00' AS measured_at, 2 AS value"
    )
    assert_rows_equal(cast_readings(ntz_df), [(1, noon, 2.0)])


@pytest.mark.parametrize(
    ("time_format", "time", "prepared"),
    [
        ("iso", "2023-03-01 02:00:00.25+02", "2023-02-01 00:00:00.25"),
        ("iso", "2023-03-12T02:30", "2023-02-12 02:30:00"),
        ("dd.MM.yyyy HH:mm", " 12.03.2023 02:30", "2023-02-12 02:30:00"),
        ("yyyyMMdd'T'HHmm'Z'", "20230301T0500Z", "2023-02-01 05:00:00"),
        ("yyyy/MM/dd HH XXX", "2023/03/01 05 +03:00", "2023-02-01 02:00:00"),
    ],
)
def test_parses_timestamps_with_configured_format(
    spark, tmp_path, time_format, time, prepared
):
    export_path = tmp_path / "export.csv"
    output_dir = tmp_path / "out"
    export_path.write_text(f"{HEADER}\n7,{time},5\n7,junk,5\n7,,5\n")
    prepare_export(
        spark, str(export_path), str(output_dir), FEBRUARY, time_format=time_format
    )
    assert data_lines(output_dir) == [f"2,{prepared},5.0"]


def test_export_pipeline_is_audited_and_prevents_duplicate_loads(
    spark, export, tmp_path
):
    warehouse = Warehouse(spark, "chain_test", str(tmp_path / "warehouse"))
    run_export_pipeline(export, str(tmp_path / "chunks"), warehouse, FEBRUARY)
    with pytest.raises(ValueError, match="already holds readings"):
        run_export_pipeline(export, str(tmp_path / "chunks"), warehouse, FEBRUARY)
    run_export_pipeline(
        export, str(tmp_path / "chunks"), warehouse, FEBRUARY, replace=True
    )
    assert [table.read().count() for table in warehouse.tables] == [4, 4, 4, 6]
