"""Tests for language identification on held-out texts in synthetic languages."""

import zlib

import pytest

from roadflow.llm import queries
from roadflow.llm.language_id import UNDETERMINED, fit_language_identifier
from roadflow.llm.sampling import bounded_sample
from roadflow.sources.table import create_literal_df
from tests.helpers import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpus import (
    LANGUAGES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    stored_rows,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (generate_text(40, seed, lang), lang)
        for seed in range(30)
        for lang in LANGUAGES
    ]
    rows += [rows[0], (None, "north"), ("123", "digits"), ("unlabelled", None)]
    return fit_language_identifier(
        create_literal_df(spark, rows, LABELLED_SCHEMA), updates=100
    )


def test_identifies_language_of_unseen_texts(spark, identifier):
    word_counts = (3, 10, 500, 30_000)
    rows = [
        (lang_idx, generate_text(n, 99, lang))
        for lang_idx, lang in enumerate(LANGUAGES)
        for n in word_counts
    ]
    predictions_df = identifier.identify(
        make_documents_df(spark, rows, "score", "lang")
    )
    assert identifier.languages == sorted(LANGUAGES)
    assert_rows_equal(
        predictions_df.selectExpr("doc_id", "lang_pred", "score BETWEEN 0.8 AND 1"),
        [(lang_idx, LANGUAGES[lang_idx], True) for lang_idx, _ in rows],
    )
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_every_byte_is_labelled_and_contributes_to_score(spark, identifier):
    south_text = generate_text(300, 1, "south")
    east_text = generate_text(900, 2, "east")
    predictions_df = identifier.identify(
        make_documents_df(spark, [(1, f"{south_text} {east_text}")]), label_bytes=True
    )
    prediction = predictions_df.first()
    boundary = len(south_text.encode())
    labels = [identifier.languages[lang_idx] for lang_idx in prediction.byte_languages]
    assert len(labels) == len(prediction.text.encode())
    assert labels[:boundary].count("south") + labels[boundary:].count(
        "east"
    ) > 0.98 * len(labels)
    assert (prediction.lang_pred, prediction.score) == (
        "east",
        pytest.approx(1 - boundary / len(labels), abs=0.03),
    )


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = [*make_edge_case_rows(10), (1, "12 + 34 🙂")]
    predictions_df = identifier.identify(make_documents_df(spark, rows))
    assert_rows_equal(
        predictions_df.selectExpr(
            "doc_id", f"lang_pred = '{UNDETERMINED}'", "score = 0"
        ),
        [
            (doc_id, *[not any(map(str.isalpha, text or ""))] * 2)
            for doc_id, text in rows
        ],
    )


def test_filter_keeps_requested_languages_and_preserves_columns(spark, identifier):
    mixed_text = " ".join(
        generate_text(2000, 1, lang).encode()[:3000].decode(errors="ignore")
        for lang in LANGUAGES
    )
    rows = [
        (1, generate_text(50, 1)),
        (2, generate_text(50, 2, "east")),
        (3, mixed_text),
        (4, None),
        (5, "kra"),
    ]
    documents_df = make_documents_df(spark, rows, "score", "row")
    assert_rows_equal(
        identifier.keep_identified(documents_df),
        documents_df.filter("doc_id IN (1, 2, 5)"),
    )
    assert_rows_equal(
        identifier.keep_identified(documents_df, languages=["east"]),
        documents_df.filter("doc_id = 2"),
    )


def test_filter_keeps_evenly_split_bilingual_text(spark, identifier):
    bytes_by_lang = dict(zip(LANGUAGES, (3000, 3000, 600)))
    parts = (
        generate_text(2000, 1, lang).encode()[:size]
        for lang, size in bytes_by_lang.items()
    )
    documents_df = make_documents_df(
        spark, [(1, b" ".join(parts).decode(errors="ignore"))], "second_score"
    )
    prediction = identifier.identify(documents_df, runner_up=True).first()
    assert 0.4 < prediction.second_score <= prediction.score < 0.5
    assert_rows_equal(identifier.keep_identified(documents_df), documents_df)


def test_filter_drops_unknown_script_unless_small_fraction_of_text(spark, identifier):
    # Synthetic sentences in scripts that none of the training languages use.
    unknown_texts = [
        "Αυτό είναι ένα κείμενο. ",
        "日本語のテキストです。",
        "هذا نص عن الطقس ",
    ]
    rows = [
        *((1, text * 9) for text in unknown_texts),
        *((2, text + generate_text(99, 1)) for text in unknown_texts),
    ]
    documents_df = make_documents_df(spark, rows)
    assert_rows_equal(identifier.keep_identified(documents_df), rows[3:])
    for prediction in identifier.identify(documents_df.filter("doc_id = 1")).collect():
        assert prediction.lang_pred in LANGUAGES and prediction.score < 0.2


def test_script_seen_once_in_training_remains_unknown(spark):
    rows = [
        *((generate_text(40, seed), "north") for seed in range(30)),
        ("kra α", "north"),
    ]
    model = fit_language_identifier(create_literal_df(spark, rows, LABELLED_SCHEMA))
    predictions_df = model.identify(
        make_documents_df(spark, [(1, "αα"), (2, "αα kra"), (3, "kra")])
    )
    assert_rows_equal(
        predictions_df.select("doc_id", "score"), [(1, 0.0), (2, 0.5), (3, 1.0)]
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], (UNDETERMINED, 0.0)), ([("a", "x")], ("x", 1.0))]
)
def test_fit_handles_zero_or_one_language(spark, rows, expected):
    model = fit_language_identifier(create_literal_df(spark, rows, LABELLED_SCHEMA))
    assert collect_rows(model.identify(make_documents_df(spark, [(1, "b")]))) == [
        (1, "b", *expected)
    ]
    assert model.identify(make_documents_df(spark, [])).collect() == []


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(50_000).selectExpr(
        "id", "if(id % 100 = 0, 'rare', 'common') AS kind"
    )
    sample = collect_rows(bounded_sample(df, 400, "kind"))
    assert 340 < len(sample) <= 400
    assert 160 < [kind for _, kind in sample].count("rare") < 240
    assert collect_rows(bounded_sample(df.repartition(5), 400, "kind")) == sample


def test_query_is_accurate_on_held_out_sample_data(spark, data_root):
    true_labels = dict(stored_rows(data_root / "sf0.01", "documents", "doc_id", "lang"))
    predictions = collect_rows(
        queries.document_languages(spark, str(data_root / "sf0.01"))
    )
    assert {row[:2] for row in predictions} == {
        (i, zlib.crc32(b"%d" % i) % 3 == 1) for i in true_labels
    }
    is_correct = [
        lang == true_labels[doc_id]
        for doc_id, held_out, lang, _ in predictions
        if held_out
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)
