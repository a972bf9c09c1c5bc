"""Small test corpora. All texts here, including the malformed ones, are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadflow.sources.table import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  \n\t ",
    "a",
    " leading and  trailing   ",
    "Tabs\tand\r\nbreaks \n \n between\x0bwords",
    "ÉCOLE École école STRASSE straße İstanbul Kelvin",
    "no  break   wide　 spaces\u0085 here",
    "the mark ▁ of▁ a ▁space▁",
    "<s> </s> <unk> a <|endoftext|> b<|endoftext|>  c",
    "it's they're 1234567 3.14 ?!... \x00 \x1c \x7f",
    "日本語のテキスト 🙂🙂 é",
    "x" * 5000,
]

_SYLLABLES = {
    "north": ["kra", "sten", "vik", "ord", "hal", "ung"],
    "south": ["la", "mio", "zé", "pa", "io", "cci"],
    "east": ["ша", "ко", "ли", "ну", "дя", "то"],
}
LANGUAGES = list(_SYLLABLES)


def generate_text(num_words: int, seed: int, language: str = "north") -> str:
    """Generate sentences in a synthetic language in which short words are the most frequent."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + ("." if rng.random() < 0.1 else "") for word in words)


def make_edge_case_rows(
    long_text_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case texts, a long text, a duplicate row and duplicate and null ids."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(long_text_words, 0)], start=1000)
    )
    return [
        *rows,
        (-5, "twice over"),
        (-5, "twice over"),
        (-5, "same id"),
        (None, "without id"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame, adding ``extra_columns`` to test name collisions."""
    documents_df = create_literal_df(
        spark, rows, "doc_id bigint, text string"
    ).coalesce(3)
    return documents_df.select(
        "*", *(lit("extra").alias(name) for name in extra_columns)
    )


def stored_rows(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(data_dir / f"{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lowercase_ascii(text))


def tokenize_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", _lowercase_ascii(text))


def _lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()
