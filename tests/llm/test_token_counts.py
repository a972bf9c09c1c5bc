"""Tests for token counts against the reference tokenizer libraries."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from roadflow.llm import queries
from roadflow.llm.pretoken_cache import PretokenCache
from roadflow.llm.text import TextBatch, bounded_slices
from roadflow.llm.token_counts import MISSING, count_tokens, build_token_count_table
from roadflow.llm.tokenizer import load_tokenizer
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    stored_rows,
)

VOCABULARIES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [*" \n\ta1.'é▁  \x1c🙂", "  ", "'s", "the", "<s>", "<|endoftext|>"]


def load_reference_encoder(name: str):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", VOCABULARIES)
def test_pretoken_encoding_matches_full_text_encoding(name):
    tokenizer = load_tokenizer(name)
    reference_encode = load_reference_encoder(name)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = tokenizer.encode(TextBatch.of(pa.array(texts, pa.string())))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == list(map(reference_encode, texts))

    assert_matches_reference()


@pytest.mark.parametrize(("name", "slots"), [*zip(VOCABULARIES, (50, 1, 1 << 16))])
def test_counts_are_exact_across_lookup_tiers(spark, name, slots):
    rows = make_edge_case_rows()
    reference_encode = load_reference_encoder(name)
    documents = make_documents_df(spark, rows, "n_tokens", "a.b")
    tokenizer = load_tokenizer(name)
    counts_df = count_tokens(
        documents, tokenizer, build_token_count_table(documents, tokenizer, slots)
    )
    assert counts_df.columns == ["doc_id", "text", "a.b", "n_bytes", "n_tokens"]
    assert "Exchange" not in get_physical_plan(counts_df)
    expected = [
        (doc_id, "extra", len((text or "").encode()), len(reference_encode(text or "")))
        for doc_id, text in rows
    ]
    assert_rows_equal(counts_df.drop("text"), expected)


def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(
            make_documents_df(spark, []), load_tokenizer(VOCABULARIES[0])
        ).collect()
        == []
    )


def test_slot_holds_most_frequent_pretoken_across_partitions(spark):
    long_pretoken = " " + "x" * 40
    texts = ["rare " * 5 + "rare", *["usual usual usual" + long_pretoken * 9] * 3]
    documents = make_documents_df(spark, enumerate(texts)).repartition(4)
    table = build_token_count_table(documents, load_tokenizer(VOCABULARIES[0]), slots=1)
    lookup_keys = pa.array([" usual", " usual\0", " rare", long_pretoken])
    assert table.lookup(lookup_keys).tolist() == [1, MISSING, MISSING, MISSING]


def test_encoding_is_correct_under_frequent_cache_eviction():
    tokenizer = load_tokenizer(VOCABULARIES[0])
    reference_encode = load_reference_encoder(VOCABULARIES[0])
    tokenizer._cache = PretokenCache(slots=16)
    similar_words = " ".join(
        prefix + suffix
        for prefix in ("", "x" * 21, "🙂🙃")
        for suffix in ("a", "a\0", "ab", "ac")
    )
    for text in [
        *(generate_text(500, seed) for seed in range(3)),
        similar_words,
        similar_words,
    ]:
        assert tokenizer.encode(TextBatch.of(pa.array([text])))[
            0
        ].tolist() == reference_encode(text)


def test_cached_pretokens_are_not_reencoded(monkeypatch):
    tokenizer = load_tokenizer(VOCABULARIES[0])
    batch = TextBatch.of(pa.array(["some plain words"]))
    expected_ids, _ = tokenizer.encode(batch)
    monkeypatch.setattr(tokenizer, "library", None)
    assert tokenizer.encode(batch)[0].tolist() == expected_ids.tolist()


def test_slices_respect_size_limit_except_for_oversized_rows():
    bounds = [
        (row_slice.start, row_slice.stop)
        for row_slice in bounded_slices(np.array([3, 2, 9, 0, 5, 1]), 5)
    ]
    assert bounds == [(0, 2), (2, 3), (3, 5), (5, 6)]


def test_query_counts_tokens_for_every_sample_document(spark, data_root):
    reference_encode = load_reference_encoder(queries.COUNTING_VOCABULARY)
    rows = stored_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(reference_encode(text)),
            len(reference_encode(text)) > 4096,
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(
        queries.document_token_counts(spark, str(data_root / "sf0.01")), expected
    )
