"""Tests for sequence packing, checking that the chunks reconstruct each document."""

import zlib

import numpy as np
import pytest

from roadflow.llm import queries
from roadflow.llm.packing import pack_documents, write_buckets
from roadflow.llm.tokenizer import load_tokenizer
from tests.helpers import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, stored_rows
from tests.llm.test_token_counts import load_reference_encoder


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(queries.TRAINING_VOCABULARY)


def split_into_power_of_two_chunks(rows, max_length: int) -> list[tuple]:
    """Greedily split each document's token ids into power-of-two chunks up to ``max_length``."""
    encode = load_reference_encoder(queries.TRAINING_VOCABULARY)
    chunks = []
    for doc_id, text in rows:
        ids = np.array([*encode(text or ""), 0], "<u4")
        start = 0
        while start < len(ids):
            length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
            chunks.append(
                (doc_id, start, length, len(ids), ids[start : start + length].tobytes())
            )
            start += length
    return chunks


@pytest.mark.parametrize("max_length", [4, 1024])
def test_every_token_is_in_exactly_one_chunk(spark, tokenizer, max_length):
    rows = make_edge_case_rows()
    chunks_df = pack_documents(
        make_documents_df(spark, rows, "length", "ids"), tokenizer, max_length
    )
    chunks = collect_rows(chunks_df)
    assert_rows_equal(
        [chunk[:-1] for chunk in chunks],
        split_into_power_of_two_chunks(rows, max_length),
    )
    assert len({sequence_id for *_, sequence_id in chunks}) == len(chunks)
    assert "Exchange" not in get_physical_plan(chunks_df)


def test_write_buckets_partitions_by_length(spark, tokenizer, tmp_path):
    twelve_words = " the" * 12
    chunks_df = pack_documents(
        make_documents_df(spark, [(1, twelve_words)]), tokenizer, 8, end_id=7
    )
    write_buckets(chunks_df, str(tmp_path / "out"))
    assert {path.name for path in tmp_path.glob("out/length=*")} == {
        f"length={n}" for n in (8, 4, 1)
    }
    (last_chunk,) = spark.read.parquet(str(tmp_path / "out" / "length=1")).collect()
    assert (last_chunk.start, last_chunk.ids) == (12, b"\x07\0\0\0")


def test_empty_input_returns_no_chunks_and_non_power_of_two_length_raises(
    spark, tokenizer
):
    assert pack_documents(make_documents_df(spark, []), tokenizer).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(make_documents_df(spark, []), tokenizer, max_length=1000)


def test_query_lists_every_chunk_in_sample_data(spark, data_root):
    rows = stored_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    expected = [
        (doc_id, start, length, zlib.crc32(ids), total_tokens, 0)
        for doc_id, start, length, total_tokens, ids in split_into_power_of_two_chunks(
            rows, 1024
        )
    ]
    manifest_df = queries.packed_sequences(spark, str(data_root / "sf0.001"))
    assert_rows_equal(manifest_df.drop("sequence_id"), expected)
