"""Tests for the quality classifier on held-out texts. The low-quality texts are synthetic."""

import shutil
import zlib

import numpy as np
import pytest

from roadflow.llm import queries
from roadflow.llm.quality import (
    PASSING_SCORE,
    _fit_preference_weights,
    calibrate_cutoff,
    fit_quality_classifier,
    fit_ranker,
)
from roadflow.sources.table import create_literal_df
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    LANGUAGES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    stored_rows,
)

TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: text[:20] * 30,
]


def make_document_text(doc_id: int) -> str:
    """Generate a document's text, corrupting every fourth document."""
    text = generate_text(30 + doc_id, doc_id, LANGUAGES[doc_id % 5 % 2])
    return text if doc_id % 4 else TEXT_CORRUPTIONS[doc_id % 3](text)


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def documents(spark):
    return make_documents_df(
        spark,
        [(i, make_document_text(i)) for i in range(200)],
        "score",
        "strength",
        "row",
    )


@pytest.fixture(scope="module")
def classifier(spark, documents):
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100)]
    edge_case_labels = [labels[1], (2, 0), (3, None), (None, 1), (5, 7), (9999, 0)]
    return fit_quality_classifier(
        documents, make_labels_df(spark, labels + edge_case_labels)
    )


def test_fit_recovers_true_weights_from_sampled_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(50_000, 3))
    first_preferred = rng.random(len(differences)) < 1 / (
        1 + np.exp(-differences @ true_weights)
    )
    fitted_weights = _fit_preference_weights(
        np.where(first_preferred[:, None], differences, -differences), 1e-9
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_drops_unlabelled_low_quality_documents_and_preserves_other_rows(
    documents, classifier
):
    assert classifier.rejected_share == 0.25
    assert_rows_equal(
        classifier.keep_accepted(documents), documents.filter("doc_id % 4 > 0")
    )


def test_edge_case_scores_depend_only_on_text(spark, classifier):
    rows = make_edge_case_rows()
    scored_rows = classifier.score(make_documents_df(spark, rows)).collect()
    assert len(scored_rows) == len(rows)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert all(row.predicted == (row.score >= PASSING_SCORE) for row in scored_rows)
    reordered_df = classifier.score(
        make_documents_df(spark, [(0, text) for _, text in rows[::-1]])
    )
    assert_rows_equal(
        reordered_df.select("text", "score"),
        [(row.text, row.score) for row in scored_rows],
    )


def test_ranks_by_explicit_preferences_and_filters_at_given_quantile(spark):
    def make_text_with_symbols(count: int) -> str:
        return generate_text(60, 1).replace(" ", "# ", count)

    documents = make_documents_df(
        spark, [(count, make_text_with_symbols(min(count, 37))) for count in range(40)]
    )
    pairs = [(count, count + 4) for count in range(0, 30, 2)]
    ranker = fit_ranker(
        documents, create_literal_df(spark, pairs, "better_id bigint, worse_id bigint")
    )
    # The three lowest-ranked documents tie, so they are accepted or rejected together.
    for rejected_share, expected_count in [(0, 40), (0.05, 40), (0.25, 30), (1, 0)]:
        accepted_df = calibrate_cutoff(
            ranker, documents, rejected_share=rejected_share
        ).keep_accepted(documents)
        assert sorted(doc_id for doc_id, _ in accepted_df.collect()) == list(
            range(expected_count)
        )


@pytest.mark.parametrize(("labels", "kept"), [([], 2), ([(1, 1)], 2), ([(1, 0)], 0)])
def test_accepts_all_or_none_when_a_label_class_is_missing(spark, labels, kept):
    documents = make_documents_df(spark, [(1, "a"), (2, None)])
    model = fit_quality_classifier(documents, make_labels_df(spark, labels))
    assert model.keep_accepted(documents).count() == kept


def test_empty_input_returns_no_scores(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        fit_quality_classifier(empty_df, make_labels_df(spark, [(1, 1), (2, 0)]))
        .score(empty_df)
        .collect()
        == []
    )


def test_query_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    true_labels = dict(stored_rows(data_root / "sf0.01", "labels", "doc_id", "quality"))
    predictions = collect_rows(
        queries.document_quality(spark, str(data_root / "sf0.01"))
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % i) % 4 == 2) for i, held_out, *_ in predictions
    )
    held_out_results = {
        i: predicted == true_labels[i]
        for i, held_out, _, predicted in predictions
        if held_out and i in true_labels
    }
    assert sum(held_out_results.values()) > 0.97 * len(held_out_results)

    shutil.copy(data_root / "sf0.01" / "documents.parquet", tmp_path)
    flipped_labels = [
        (doc_id, quality ^ (doc_id in held_out_results))
        for doc_id, quality in true_labels.items()
    ]
    make_labels_df(spark, flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_rows_equal(queries.document_quality(spark, str(tmp_path)), predictions)
