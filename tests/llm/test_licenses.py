"""Tests for license scanning against a brute-force search. The edited notices are synthetic."""

import re

import pytest

from roadflow.llm import licenses, queries
from roadflow.llm.license_templates import LICENSE_NOTICES, TEMPLATES, LicenseTemplate
from roadflow.llm.licenses import scan_licenses
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    tokenize_alphanumeric,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    stored_rows,
)

LICENSE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def compute_expected_matches(rows) -> list[tuple]:
    results = []
    for doc_id, text in rows:
        words = tokenize_alphanumeric(text)
        matches = [
            (start, label)
            for name, label in LICENSE_LABELS.items()
            for start in range(len(words))
            if words[start : start + name.count(" ") + 1] == name.split()
        ]
        starts = sorted(start for start, _ in matches) or [None]
        labels = ",".join(sorted({label for _, label in matches}))
        results.append(
            (doc_id, len(words), len(matches), starts[0], starts[-1], labels)
        )
    return results


def collect_spans(spark, texts, **scan_kwargs) -> list[list[tuple]]:
    scanned_df = scan_licenses(
        make_documents_df(spark, enumerate(texts)), **scan_kwargs
    )
    return [
        [
            (span.label, span.first_word, span.end_word, round(span.similarity, 6))
            for span in row.spans
        ]
        for row in sorted(scanned_df.collect())
    ]


def test_license_name_detection_matches_brute_force_search(spark, data_root, tmp_path):
    edge_cases = [
        "MIT License",
        "mit license mit-LICENSE, (Apache\nLicense) general public license",
        "General general Public public License; general public x license; submit license",
        "mit licensed, mit license, apache licenseé, license mit",
        generate_text(20_000, 1) + " GNU General Public License" * 300,
    ]
    sample_rows = stored_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    rows = [
        *sample_rows,
        *make_edge_case_rows(),
        *enumerate(edge_cases, 500),
        (500, edge_cases[0]),
        (None, edge_cases[1]),
    ]
    documents_df = make_documents_df(spark, rows, "key", "words", "position")
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.document_licenses(spark, str(tmp_path)).collect()
    assert_rows_equal([row[:-2] for row in actual], compute_expected_matches(rows))
    for row in actual:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0.7 <= row.score <= 1 if row.labels else row.score == 0


def test_detects_full_span_of_every_notice(spark):
    texts = [
        f"{generate_text(10, 1)} {notice.text.upper()} {generate_text(10, 2)}"
        for notice in LICENSE_NOTICES
    ]
    for notice, spans in zip(LICENSE_NOTICES, collect_spans(spark, texts), strict=True):
        assert (
            notice.label,
            10,
            10 + len(tokenize_alphanumeric(notice.text)),
            1,
        ) in spans


def test_merges_adjacent_alignment_diagonals_and_verifies_spans(spark):
    words = [f"w{i}" for i in range(40)]
    variants = [
        [*words[:10], "put", "in", *words[10:25], *words[26:]],
        [*words[:20], "changed", *words[21:38], "changed", words[39], "after"],
        [*words, "between", *words],
        words[:20],
        [*words[20:], *words[:20]],
        [word if idx % 8 < 4 else "other" for idx, word in enumerate(words)],
    ]
    templates = [
        LicenseTemplate("own", " ".join(words)),
        LicenseTemplate("none", "?!"),
        LicenseTemplate("one", "After"),
    ]
    assert collect_spans(spark, map(" ".join, variants), templates=templates) == [
        [("own", 0, 41, 1 - 3 / 40)],
        [("own", 0, 40, 1 - 2 / 40), ("one", 40, 41, 1)],
        [("own", 0, 40, 1), ("own", 41, 81, 1)],
        [],
        [],
        [],
    ]


def test_plan_has_no_python_udfs_or_text_shuffle(spark):
    documents_df = make_documents_df(spark, [(1, "text")])
    ngram_plan = get_physical_plan(
        licenses._match_ngrams(
            documents_df, licenses._tokenize_templates(spark, TEMPLATES, 4)
        )
    )
    assert "BroadcastHashJoin" in ngram_plan and "hashpartitioning" not in ngram_plan
    assert not re.search(
        "Python|Arrow|Pandas|RDD",
        ngram_plan + get_physical_plan(scan_licenses(documents_df)),
    )


def test_empty_input_returns_no_rows_and_oversized_template_raises(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at most"):
        scan_licenses(
            make_documents_df(spark, []), [LicenseTemplate("huge", "word " * 100_000)]
        )
