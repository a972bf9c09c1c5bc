"""Tests for the corpus pipeline stages. The injected documents are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from roadflow.llm import __main__ as reports
from roadflow.llm.queries import TRAINING_VOCABULARY, read_corpus_table
from roadflow.llm.tokenizer import load_tokenizer
from roadflow.sources.table import create_literal_df
from roadflow.sources.workspace import materialize
from tests.llm.corpus import make_edge_case_rows, stored_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


def test_each_stage_filters_only_its_target_documents(spark, data_dir):
    high_quality_ids = {
        doc_id
        for doc_id, quality in stored_rows(data_dir, "labels", "doc_id", "quality")
        if quality
    }
    sample_rows = stored_rows(
        data_dir, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    english_texts = sorted(
        (
            text
            for i, text, lang, *_ in sample_rows
            if i in high_quality_ids and lang == "en"
        ),
        key=len,
    )
    clean_text, other_text = (
        " ".join(reversed(text.split(" ")))
        for text in (english_texts[-1], english_texts[100])
    )
    benchmark_text = max(
        (text for (text,) in stored_rows(data_dir, "benchmark", "text")), key=len
    )
    injected_texts = {
        5000: clean_text,
        5001: clean_text.replace(" ", "### "),
        5002: clean_text,
        5003: f"{clean_text} the",
        5004: f"{other_text} {benchmark_text}",
    }
    injected_rows = [
        (*row, None, None, None)
        for row in [*injected_texts.items(), (5000, clean_text), *make_edge_case_rows()]
    ]
    extra_columns = [
        f"'extra' AS {name}" for name in ("score", "row", "key", "spans", "length")
    ]
    documents = create_literal_df(
        spark, sample_rows + injected_rows, DOCUMENT_SCHEMA
    ).selectExpr("*", *extra_columns)

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, documents, str(data_dir)))
        assert filtered_df.dtypes == documents.dtypes
        ids_by_stage.append(
            sorted(row.doc_id for row in filtered_df.filter("doc_id >= 5000").collect())
        )
        documents = filtered_df
    assert ids_by_stage == [*[[5000, 5000, 5002, 5003, 5004]] * 2, [5000, 5004], [5000]]
    assert documents.filter("doc_id = 5000").first().text == clean_text
    retained_ids = {row.doc_id for row in documents.collect()}
    assert len(high_quality_ids & retained_ids) > 0.85 * len(high_quality_ids)
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, documents, "").collect()
    } == retained_ids


def test_language_filter_drops_texts_with_no_detected_language(spark, data_dir):
    documents = read_corpus_table(spark, str(data_dir), "documents")
    no_language_df = create_literal_df(
        spark, [(-1, None, "en", "", 0), (-2, "12 34", "en", "", 5)], DOCUMENT_SCHEMA
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, documents.union(no_language_df), str(data_dir)
    )
    assert sorted(filtered_df.collect()) == sorted(documents.collect())


def test_pipeline_handles_empty_tables(spark, data_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        empty_df = read_corpus_table(spark, str(data_dir), table).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_checkpointed_stages_are_reported_and_reused_on_rerun(
    spark, data_root, tmp_path, capsys
):
    def run_pipeline(output_name: str) -> list[str]:
        path_args = [
            "--stages",
            str(tmp_path / "stages"),
            "--output",
            str(tmp_path / output_name),
        ]
        corpus_pipeline.main(["--data", str(data_root / "sf0.001"), *path_args])
        return capsys.readouterr().out.splitlines()

    report = run_pipeline("first")
    checkpoint_paths = set((tmp_path / "stages").rglob("*"))
    assert [line.split(":")[0] for line in report] == [
        "documents",
        *dict(corpus_pipeline.STAGES),
    ]
    assert (
        run_pipeline("second") == report
        and set((tmp_path / "stages").rglob("*")) == checkpoint_paths
    )
    assert (
        report[-1]
        == f"packing: {spark.read.parquet(str(tmp_path / 'second')).count()} rows"
    )
    with pytest.raises(SystemExit):
        run_pipeline("second")


def test_cli_commands_write_sequences_and_reports(spark, data_root, tmp_path):
    corpus_dir = data_root / "sf0.001"
    sequences_dir = tmp_path / "sequences"
    report_dir = tmp_path / "report"
    corpus_pipeline.main(["--data", str(corpus_dir), "--output", str(sequences_dir)])
    reports.main(
        [
            "benchmark_contamination",
            "--data",
            str(corpus_dir),
            "--save",
            str(report_dir),
        ]
    )

    uncontaminated_df = spark.read.parquet(str(report_dir)).filter("n_hit = 0")
    chunks = (
        spark.read.parquet(str(sequences_dir))
        .join(uncontaminated_df, "doc_id")
        .orderBy("start")
        .collect()
    )
    texts = dict(stored_rows(corpus_dir, "documents", "doc_id", "text"))
    tokenizer = load_tokenizer(TRAINING_VOCABULARY)
    packed_doc_ids = {chunk.doc_id for chunk in chunks}
    assert (
        len(packed_doc_ids) > 0.7 * len(texts)
        and (sequences_dir / "length=1024").is_dir()
    )
    for doc_id in packed_doc_ids:
        token_ids = np.frombuffer(
            b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id), "<u4"
        )
        assert tokenizer.decode(token_ids[:-1]) == texts[doc_id]
