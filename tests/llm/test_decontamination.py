"""Tests for decontamination against a brute-force n-gram search. Benchmark items are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadflow.llm import queries
from roadflow.llm.decontamination import SHARD_BYTES, decontaminate, find_contamination
from roadflow.llm.suffix_automaton import SuffixAutomaton
from roadflow.sources.table import create_literal_df
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    tokenize_alphanumeric,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    stored_rows,
)


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


def compute_expected_matches(rows, items, window: int) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_alphanumeric(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(
                "" if item_id is None else str(item_id)
            )
    matches = []
    for doc_id, text in rows:
        words = tokenize_alphanumeric(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        contaminated = len(hit_positions) > 0 and 20 * len(hit_positions) >= len(words)
        matches.append(
            (doc_id, len(words), len(hit_positions), sorted(matched_ids), contaminated)
        )
    return matches


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=9), max_size=4), st.text("abcd", max_size=30))
def test_suffix_automaton_finds_longest_matches(sequences, text):
    text *= 20
    alphabet = sorted(set("".join(sequences)))
    automaton = SuffixAutomaton(
        ([*map(alphabet.index, seq)] for seq in sequences), len(alphabet)
    )
    symbols = np.array(
        [alphabet.index(char) if char in alphabet else -1 for char in text], int
    )
    _, lengths = automaton.longest_matches(symbols, np.array([0, len(text)]))
    substrings = {
        seq[a:b] for seq in sequences for a in range(10) for b in range(10)
    } | {""}
    ends = range(1, len(text) + 1)
    expected = [
        max(n for n in range(min(e, 9) + 1) if text[e - n : e] in substrings)
        for e in ends
    ]
    assert lengths.tolist() == expected


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(5, SHARD_BYTES), (5, 150), (1, SHARD_BYTES)]
)
def test_find_contamination_matches_brute_force_search(spark, window, shard_bytes):
    rng = random.Random(1)

    def make_random_text(max_words: int) -> str:
        return " ".join(
            rng.choices(["A", "b,", "c!", "é"], k=rng.randint(3, max_words))
        )

    items = [(item_id, make_random_text(12)) for item_id in range(5, 25)]
    items += [items[0], (5, "twice"), (None, "Twice over"), (30, None), (31, "?!")]
    rows = [
        *((doc_id, make_random_text(40)) for doc_id in range(300)),
        (400, make_random_text(3000)),
        *make_edge_case_rows(),
    ]
    documents_df = make_documents_df(spark, rows, "items", "spans", "n_hit")
    matches_df = find_contamination(
        documents_df, make_benchmark_df(spark, items), window, shard_bytes=shard_bytes
    )
    columns = ("doc_id", "n_words", "n_hit", "items", "contaminated")
    assert_rows_equal(
        matches_df.select(*columns), compute_expected_matches(rows, items, window)
    )
    assert "Exchange" not in get_physical_plan(matches_df)


def test_shards_are_batched_into_passes_without_changing_results(spark):
    items = [
        (item_id, generate_text(4 + 3 * item_id, item_id)) for item_id in range(12)
    ]
    rows = [
        (i, f"{items[i][1]} {generate_text(30, i, 'south')} {items[-i][1][20:]}")
        for i in range(12)
    ]
    input_dfs = make_documents_df(
        spark, rows + make_edge_case_rows()
    ), make_benchmark_df(spark, items)
    unsharded_df = find_contamination(*input_dfs)
    single_pass_df = find_contamination(*input_dfs, shard_bytes=600)
    multi_pass_df = find_contamination(*input_dfs, shard_bytes=600, pass_bytes=1)
    assert not single_pass_df.inputFiles() and multi_pass_df.inputFiles()
    assert unsharded_df.filter("n_hit > 0").count() >= 12
    for sharded_df in (single_pass_df, multi_pass_df):
        assert sorted(sharded_df.collect(), key=repr) == sorted(
            unsharded_df.collect(), key=repr
        )


def test_drops_documents_by_coverage_and_removes_spans_by_length(spark):
    item = " ".join(f"Item{i}é" for i in range(13))
    rows = [
        (1, f"{generate_text(247, 1)} {item}"),
        (2, f"{generate_text(248, 2, 'east')} ({item.lower()})"),
        (3, f"{item}, {generate_text(600, 3, 'south')} {item}!"),
        (4, f"{item.rpartition(' ')[0]} is one word short"),
        (5, f"{generate_text(100, 5)} rare pair"),
        (6, None),
        (6, None),
    ]
    documents_df = make_documents_df(spark, rows, "spans", "row").selectExpr(
        "*", "-1L AS n_chars"
    )
    clean_df = decontaminate(
        documents_df, make_benchmark_df(spark, [(1, item), (2, "rare pair")])
    )
    redacted_rows = [
        (2, f"{generate_text(248, 2, 'east')} ()"),
        (3, f", {generate_text(600, 3, 'south')} !"),
    ]
    assert clean_df.dtypes == documents_df.dtypes
    assert_rows_equal(
        clean_df,
        [(doc_id, text, "extra", "extra", len(text)) for doc_id, text in redacted_rows]
        + [(doc_id, text, "extra", "extra", -1) for doc_id, text in rows[3:]],
    )


def test_empty_inputs_produce_no_matches(spark):
    assert (
        decontaminate(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert_rows_equal(
        decontaminate(
            make_documents_df(spark, make_edge_case_rows()),
            make_benchmark_df(spark, []),
        ),
        make_edge_case_rows(),
    )


def test_query_finds_contamination_in_sample_data(spark, data_root):
    rows = stored_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    items = stored_rows(data_root / "sf0.01", "benchmark", "item_id", "text")
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, ids, contaminated in compute_expected_matches(rows, items, 13)
    ]
    assert any(contaminated for *_, contaminated in expected)
    matches_df = queries.benchmark_contamination(spark, str(data_root / "sf0.01"))
    assert_rows_equal(matches_df.drop("longest_match"), expected)
