"""Tests for document scores against a unigram reference, also the baseline on held-out texts."""

import math
import zlib
from collections import Counter

import pytest

from roadflow.llm import queries
from roadflow.llm.language_model import fit_language_model
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    tokenize_whitespace,
    stored_rows,
)

BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score")


def tokens(text: str | None) -> list[str | None]:
    return [*tokenize_whitespace(text), None]


def compute_expected_scores(train_rows, eval_rows) -> list[tuple]:
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    counts_per_doc = [
        (doc_id, [counts[token] for token in tokens(text)])
        for doc_id, text in eval_rows
    ]
    return [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            math.fsum(math.log10((c + 0.5) / smoothed_total) for c in token_counts),
        )
        for doc_id, token_counts in counts_per_doc
    ]


@pytest.mark.parametrize("broadcast_words", [0, 100, 1 << 18])
def test_base_scores_match_reference_for_any_broadcast_size(spark, broadcast_words):
    train_rows = [
        *make_edge_case_rows(),
        *((seed, generate_text(80, seed, "south")) for seed in range(30)),
    ]
    eval_rows = [
        *train_rows,
        (90, generate_text(50, 90, "east")),
        (91, "unseen " * 500),
        (92, generate_text(50, 92)),
    ]
    model = fit_language_model(
        make_documents_df(spark, train_rows), 30, broadcast_words=broadcast_words
    )
    scores_df = model.score(
        make_documents_df(spark, eval_rows, "score", "key", "row", "word")
    )
    assert scores_df.columns == [
        "doc_id",
        "key",
        "row",
        "word",
        *BASE_COLUMNS[1:],
        "score",
    ]
    assert_rows_equal(
        scores_df.select(*BASE_COLUMNS), compute_expected_scores(train_rows, eval_rows)
    )
    assert all(
        -math.inf < score < 0 for (score,) in collect_rows(scores_df.select("score"))
    )
    assert model.train_tokens == sum(len(tokens(text)) for _, text in train_rows)


def test_rare_words_split_shared_token_probability_by_count(spark):
    train_df = make_documents_df(spark, [(1, "the " * 50 + "zebra zebra zebra zoo")])
    model = fit_language_model(train_df, network_words=1, broadcast_words=2)
    eval_df = make_documents_df(spark, enumerate(["the zebra", "the zoo", "the zinc"]))
    p_zebra, p_zoo, p_unseen = (
        10**score for *_, score in sorted(collect_rows(model.score(eval_df)))
    )
    assert (p_zebra / p_unseen, p_zoo / p_unseen) == pytest.approx(
        (3.5 / 0.5, 1.5 / 0.5), rel=1e-4
    )


def test_model_scores_training_word_order_higher_than_reversed(spark):
    sentence = "one two three four five six".split()
    model = fit_language_model(
        make_documents_df(spark, [(n, " ".join(sentence * n)) for n in range(150)])
    )
    eval_df = make_documents_df(
        spark, enumerate([" ".join(sentence * 9), " ".join(sentence[::-1] * 9)])
    )
    forward_row, reversed_row = sorted(model.score(eval_df).collect())
    assert forward_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < forward_row.base_score < forward_row.score


def test_fit_and_score_handle_empty_input(spark):
    model = fit_language_model(make_documents_df(spark, []))
    rows = [(1, None), (2, "all new")]
    assert_rows_equal(
        model.score(make_documents_df(spark, rows)).select(*BASE_COLUMNS),
        compute_expected_scores([], rows),
    )
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_query_beats_baseline_on_held_out_sample_data(spark, data_root):
    rows = stored_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    train_rows = [row for row in rows if zlib.crc32(b"%d" % row[0]) % 5 != 1]
    scored_rows = queries.document_likelihoods(
        spark, str(data_root / "sf0.01")
    ).collect()
    assert_rows_equal(
        [[row[c] for c in BASE_COLUMNS] for row in scored_rows],
        compute_expected_scores(train_rows, rows),
    )
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert len(held_out_rows) == len(rows) - len(train_rows)
    assert (
        sum(row.score - row.base_score - 0.2 * row.n_tokens for row in held_out_rows)
        > 0
    )
