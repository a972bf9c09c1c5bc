"""Tests for loading CSV chunks. The malformed files are synthetic."""

import csv
import gzip
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from roadflow.functions.parsing import split_cells
from roadflow.jobs.loading import ChunkLoader, validate_chunk_folder
from roadflow.session import session_setting
from roadflow.sources import files
from roadflow.sources.batches import BatchTable
from roadflow.sources.chunks import ChunkBatch, read_chunk_stream, list_chunks
from roadflow.sources.table import create_literal_df
from roadflow.streaming.ingest import ChunkFolderStatistics
from tests.awkward import EDGE_CASE_ROWS
from tests.helpers import (
    T0,
    SimulatedCrash,
    assert_rows_equal,
    collect_rows,
    inject_crash,
)

HEADER = "sensor_id,measured_at,value"
TIME = "2024-01-01 00:00:00"


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_bad_files_and_lines_are_quarantined_with_reasons(spark, inbox, tmp_path):
    bad_lines = {
        f'1,{TIME},"5': "unclosed_quote",
        f"1,{TIME}": "wrong_cell_count",
        HEADER: "bad_sensor",
        "1,2024-02-30 00:00:00,5": "bad_time",
        f"1,{TIME},NaN": "bad_value",
    }
    (inbox / "a.csv").write_text("\n".join([HEADER, f"1,{TIME},-5", *bad_lines]))
    (inbox / "b.csv").write_text(
        f'\ufeff\r\n"value",x,sensor_id,measured_at\r\n0,"a,""b""", 2 ,{TIME}\r\n'
    )
    (inbox / "c.csv").write_text(f"{HEADER.upper()}\n1,{TIME},5\n")
    (inbox / "d.csv").write_text("\n")
    (inbox / "e.csv").touch()
    loader = ChunkLoader(spark, str(tmp_path / "store"))
    assert loader.load(str(inbox)) == 5

    assert_rows_equal(
        loader.readings.read(), [("a.csv", 1, T0, -5.0), ("b.csv", 2, T0, 0.0)]
    )
    rejected_files = {
        "c.csv": "missing_columns",
        "d.csv": "empty_file",
        "e.csv": "empty_file",
    }
    assert_rows_equal(
        loader.quarantine.read(),
        [("a.csv", line, reason) for line, reason in bad_lines.items()]
        + [(name, None, reason) for name, reason in rejected_files.items()],
    )


@pytest.mark.parametrize("failing_write", [2, 3, 4])
def test_files_are_loaded_exactly_once_after_crash(
    spark, inbox, tmp_path, failing_write
):
    def write_chunk(sensor):
        (inbox / f"it's {sensor} [100%].csv").write_text(
            f"{HEADER}\n{sensor},{TIME},1\nbad\n"
        )

    for sensor in (1, 2, 3):
        write_chunk(sensor)
    loader = ChunkLoader(spark, str(tmp_path / "store"))
    with inject_crash(BatchTable, "write", failing_write), pytest.raises(
        SimulatedCrash
    ):
        loader.load(str(inbox), files_per_batch=2)
    write_chunk(0)
    loader.load(str(inbox))

    assert loader.load(str(inbox)) == 0
    assert_rows_equal(
        loader.readings.read().select("sensor_id"), [(0,), (1,), (2,), (3,)]
    )
    assert_rows_equal(loader.quarantine.read().select("line"), [("bad",)] * 4)


def test_resuming_load_fails_when_source_files_are_missing(spark, inbox, tmp_path):
    (inbox / "a.csv").write_text(f"{HEADER}\n1,{TIME},1\n")
    (tmp_path / "elsewhere").mkdir()
    loader = ChunkLoader(spark, str(tmp_path / "store"))
    with inject_crash(BatchTable, "write", 2), pytest.raises(SimulatedCrash):
        loader.load(str(inbox))
    with pytest.raises(ValueError, match="still needs .*a.csv"):
        loader.load(str(tmp_path / "elsewhere"))


def test_rejects_duplicate_file_names_across_subfolders(spark, inbox):
    for day in ("monday", "tuesday"):
        (inbox / day).mkdir()
        (inbox / day / "chunk.csv").write_text(HEADER)
    with pytest.raises(ValueError, match="same name"):
        list_chunks(spark, f"{inbox}/*")


def test_reads_only_requested_compressed_files(spark, inbox):
    (inbox / "new.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n1,{TIME},5\n".encode())
    )
    (inbox / "old.csv.gz").write_text("Opening this as gzip would fail.")
    parsed_df = ChunkBatch(spark, [(inbox / "new.csv.gz").as_uri()]).parse()
    assert collect_rows(parsed_df) == [("new.csv.gz", 1, T0, 5.0, None, None)]


def test_whole_file_and_split_reads_return_same_rows(spark, inbox):
    for file_id, content in EDGE_CASE_ROWS["chunk_files"]:
        (inbox / f"{file_id}.csv").write_bytes((content or "").encode())
    uris = [path.as_uri() for path in inbox.iterdir()]
    whole_file_rows = collect_rows(ChunkBatch(spark, uris).parse())
    assert {None, "empty_file", "missing_columns", "unclosed_quote"} < {
        row[4] for row in whole_file_rows
    }
    assert_rows_equal(
        ChunkBatch(spark, uris, max_whole_bytes=0).parse(), whole_file_rows
    )


def test_validation_batch_and_streaming_agree_on_empty_and_compressed_files(
    spark, inbox, tmp_path
):
    contents = {
        "empty": "",
        "sound": f"{HEADER}\n1,{TIME},5\n1,2\n",
        "headless": f"1,{TIME},5\n" * 2,
    }
    for name, content in contents.items():
        (inbox / f"{name}.csv").write_text(content)
        (inbox / f"{name}.csv.gz").write_bytes(gzip.compress(content.encode()))
    (inbox / "twin.csv.gz").write_bytes(gzip.compress(contents["sound"].encode()))
    expected_results = {
        "empty": ("empty", 0, 0),
        "sound": ("ok", 2, 1),
        "headless": ("missing_columns", 1, 0),
    }
    assert_rows_equal(
        validate_chunk_folder(spark, str(inbox), files_per_batch=4).drop(
            "missing_columns"
        ),
        [
            (name + extension, *expected_results[name], None)
            for name in contents
            for extension in (".csv", ".csv.gz")
        ]
        + [("twin.csv.gz", *expected_results["sound"], "sound.csv.gz")],
    )

    loader = ChunkLoader(spark, str(tmp_path / "loaded"))
    loader.load(str(inbox))
    streaming_job = ChunkFolderStatistics(spark, str(tmp_path / "watched"))
    with session_setting(
        spark, "spark.sql.streaming.fileSource.log.compactInterval", "2"
    ):
        streaming_job.catch_up(read_chunk_stream(spark, str(inbox), files_per_batch=4))
    assert_rows_equal(streaming_job.quarantine.read(), loader.quarantine.read())
    reason_counts = loader.quarantine.read().groupBy("reason").count()
    assert_rows_equal(
        reason_counts,
        [("empty_file", 2), ("missing_columns", 2), ("wrong_cell_count", 3)],
    )
    assert (
        streaming_job.read().first().records_count
        == loader.readings.read().count()
        == 3
    )


def test_load_lists_folder_once_and_each_batch_opens_only_its_files(
    spark, inbox, tmp_path, monkeypatch
):
    for sensor in range(5):
        (inbox / f"{sensor}.csv").write_text(f"{HEADER}\n{sensor},{TIME},1\n")
    listing_calls = []
    opened_files = []
    original_listing = files.listing
    original_parse = ChunkBatch.parse

    def parse_and_record_files(batch):
        parsed_df = original_parse(batch)
        opened_files.append(sorted(uri[-5] for uri in parsed_df.inputFiles()))
        return parsed_df

    monkeypatch.setattr(
        files,
        "listing",
        lambda *args: listing_calls.append(args) or original_listing(*args),
    )
    monkeypatch.setattr(ChunkBatch, "parse", parse_and_record_files)
    ChunkLoader(spark, str(tmp_path / "store")).load(str(inbox), files_per_batch=2)
    assert (len(listing_calls), opened_files) == (1, [["0", "1"], ["2", "3"], ["4"]])


def test_large_file_is_parsed_across_multiple_partitions(spark, inbox):
    lines = [
        "value,sensor_id,measured_at",
        *(f"{value},7,{TIME}" for value in range(2000)),
    ]
    (inbox / "large.csv").write_text("\n" * 9000 + "\n".join(lines))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        readings = ChunkBatch(
            spark, [(inbox / "large.csv").as_uri()], max_whole_bytes=4096
        ).parse()
        rows = collect_rows(readings.select("value", spark_partition_id()))
    assert sorted(value for value, _ in rows) == list(range(2000))
    assert len({partition_id for _, partition_id in rows}) > 10


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab ,"\\é', max_size=6), min_size=1, max_size=4), min_size=30
    )
)
def test_split_cells_round_trips_standard_csv_quoting(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = create_literal_df(
        spark, [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    assert [
        cells for (cells,) in collect_rows(lines_df.select(split_cells(col("line"))))
    ] == records
