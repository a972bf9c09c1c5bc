"""Predefined queries over a corpus directory that stores each table as ``<name>.parquet``.

- ``documents``: ``doc_id, text, lang, source, n_chars``
- ``labels``: ``doc_id, quality`` for a subset of documents, 1 for high quality and 0 for low
- ``benchmark``: ``item_id, text`` of the test items that must be excluded from training
- ``embeddings``: ``vec_id, embedding``
- ``conversations``: ``conv_id, turn, role, text``

Queries that train a model hold out a fixed fraction of the documents and flag them in the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from roadflow.llm.chat import format_conversations, read_conversations
from roadflow.llm.decontamination import find_contamination
from roadflow.llm.language_id import LanguageIdentifier, fit_language_identifier
from roadflow.llm.language_model import fit_language_model
from roadflow.llm.license_templates import COMMON_LICENSE_NAMES, TEMPLATES
from roadflow.llm.licenses import scan_licenses
from roadflow.llm.neighbours import nearest_neighbours
from roadflow.llm.packing import pack_documents
from roadflow.llm.quality import QualityClassifier, fit_quality_classifier
from roadflow.llm.simhash import near_duplicate_groups
from roadflow.llm.token_counts import count_tokens
from roadflow.llm.tokenizer import load_tokenizer

TRAINING_VOCABULARY = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
QUERY_EVERY = 100


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every 100th embedding, with the distance as ``score``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    )
    return neighbours.withColumnRenamed("distance", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document's tokens to their positions in the packed training sequences."""
    return build_training_sequences(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("ids")


def build_training_sequences(documents: DataFrame) -> DataFrame:
    """Return one row per packed chunk, with its token ids and their checksum.

    Each chunk fills an entire sequence.
    """
    return pack_documents(documents, load_tokenizer(TRAINING_VOCABULARY)).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "ids",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(documents, load_tokenizer(COUNTING_VOCABULARY)).selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
        "longest_match",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = train_language_identifier(documents).identify(
        documents.select("doc_id", "text")
    )
    return predictions.select("doc_id", _is_language_holdout(), "lang_pred", "score")


def train_language_identifier(documents: DataFrame) -> LanguageIdentifier:
    """Train a language identifier on two thirds of the documents."""
    return fit_language_identifier(documents.filter(~_is_language_holdout()))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences mentioned in each document.

    The *base* columns cover mentions by name of the three most common licences.
    """
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    common_template_ids = [TEMPLATES.index(name) for name in COMMON_LICENSE_NAMES]
    base_spans = F.filter("spans", lambda span: span.template.isin(common_template_ids))
    return scanned.withColumn("base", base_spans).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(spans.label)), ',') AS labels",
        "coalesce(array_max(spans.similarity), 0D) AS score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def compute_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, decode them from their tokens, and hash the decoded content."""
    tokenizer = load_tokenizer(TRAINING_VOCABULARY)
    decoded = read_conversations(
        format_conversations(conversations, tokenizer), tokenizer
    )
    turn_lines_expr = (
        r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    )
    return decoded.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2(array_join({turn_lines_expr}, ''), 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the documents."""
    is_holdout = _in_fold(1, of=5)
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", is_holdout, "text"
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return model.score(documents).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.train_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and pass/fail prediction."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    classifier = quality_classifier(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    scored = classifier.score(documents)
    return scored.select("doc_id", _is_quality_holdout(), "score", "predicted")


def quality_classifier(documents: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train a quality classifier on three quarters of the labels."""
    return fit_quality_classifier(documents, labels.filter(~_is_quality_holdout()))


def _is_language_holdout() -> Column:
    return _in_fold(1, of=3)


def _is_quality_holdout() -> Column:
    return _in_fold(2, of=4)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, given ``of`` equal folds. False if null."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")
