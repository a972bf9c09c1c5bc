"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns, including any extra ones.

Filtering depends only on the text, so identical texts get the same outcome and a null in another
column never causes a row to be dropped. Rows missing ``doc_id`` or ``lang`` are only excluded from
model training. Texts are never truncated, and every stage returns empty output for empty input.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadflow.llm.decontamination import decontaminate
from roadflow.llm.packing import write_buckets
from roadflow.llm.queries import (
    read_corpus_table,
    train_language_identifier,
    quality_classifier,
    build_training_sequences,
)
from roadflow.llm.simhash import drop_near_duplicates
from roadflow.llm.stages import Step, run_with_checkpoints
from roadflow.session import build_session
from roadflow.sources import files
from roadflow.sources.workspace import run_materialized_steps


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the corpus labels. Null text counts as empty."""
    return quality_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).keep_accepted(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or aren't mostly in one or two known languages."""
    return train_language_identifier(docs).keep_identified(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents, or strip just the benchmark passages if the overlap is small."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and return one training sequence row per chunk."""
    return build_training_sequences(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents.

    Each stage's output is kept in the shared directory until the next stage is materialized.
    """
    return run_materialized_steps(
        read_corpus_table(spark, sf_dir, "documents"), _steps(spark, sf_dir).values()
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="corpus folder")
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    parser.add_argument(
        "--stages",
        help="folder that keeps every stage's result; a rerun skips finished stages",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("roadflow corpus pipeline")
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    if args.stages is None:
        write_buckets(run(spark, args.data), args.output)
        return
    documents = read_corpus_table(spark, args.data, "documents")
    stage_outputs = run_with_checkpoints(
        documents, _steps(spark, args.data), args.stages
    )
    for name, df in {"documents": documents, **stage_outputs}.items():
        print(f"{name}: {df.count()} rows")
    write_buckets(stage_outputs["packing"], args.output)


def _steps(spark: SparkSession, sf_dir: str) -> dict[str, Step]:
    return {name: partial(stage, spark, sf_dir=sf_dir) for name, stage in STAGES}


if __name__ == "__main__":
    main()
