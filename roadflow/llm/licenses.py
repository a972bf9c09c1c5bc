"""Detect licence text in documents by diagonal voting, using only Spark built-in functions.

Every word n-gram in a document is hashed and joined to the template n-grams. Each match votes for
a *diagonal*: its position in the document minus its position in the template. All votes from a
verbatim copy fall on one diagonal, and an inserted or deleted word shifts later votes to an
adjacent one. Nearby diagonals are therefore merged into bands, and the span of each band is
verified by its word-level edit distance to the template.

Full texts are read once and never shuffled: each vote carries a few following words as context.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    decode,
    explode,
    expr,
    get,
    inline,
    lag,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from roadflow.functions.expressions import named_columns
from roadflow.llm.license_templates import TEMPLATES, LicenseTemplate
from roadflow.llm.text import PUNCTUATION_OR_SPACE, split_lowercase_words
from roadflow.sources.workspace import materialize

# Capped because templates are broadcast, and each template word is encoded as one character.
MAX_TOTAL_CHARS = 4_000_000
MAX_TEMPLATE_CHARS = 100_000

_PHRASE_NGRAM_SIZE = 2
_CONTEXT_NGRAMS = 4
_MIN_VOTE_SHARE = 0.1


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 4,
    max_drift: int = 5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the sorted, verified licence ``spans`` for each row.

    A span has ``first_word`` and ``end_word``, a zero-based, half-open word range; ``template``,
    an index into ``templates``, and its ``label``; and a ``similarity`` of at least
    ``min_similarity`` (always 1 for a phrase). Diagonals at most ``max_drift`` apart are merged.
    Matching ignores case and ASCII punctuation. A null or empty text has no words and no spans,
    duplicate rows are preserved, and other columns are ignored.
    """
    templates_df = _tokenize_templates(documents.sparkSession, templates, ngram_size)
    votes_df = materialize(_match_ngrams(documents, templates_df))
    candidates_df = _group_into_bands(
        votes_df.filter("template IS NOT NULL"), max_drift
    )
    spans_df = _verify_candidates(candidates_df, templates_df, min_similarity)
    span = struct("first_word", "end_word", "template", "label", "similarity")
    doc_spans_df = spans_df.groupBy("key").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    all_docs_df = (
        votes_df.filter("position = 0").select("key", "doc_id", "n_words").distinct()
    )
    return all_docs_df.join(doc_spans_df, "key", "left").select(
        "doc_id", "n_words", coalesce("spans", array()).alias("spans")
    )


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Return each template's words and n-gram ``size``, dropping templates with no words."""
    lengths = [len(template.text) for template in templates]
    if (
        not lengths
        or sum(lengths) > MAX_TOTAL_CHARS
        or max(lengths) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"Give templates of at most {MAX_TEMPLATE_CHARS} characters, {MAX_TOTAL_CHARS} in all"
        )
    literals = [
        struct(*map(lit, (index, *template)))
        for index, template in enumerate(templates)
    ]
    templates_df = spark.range(1, numPartitions=1).select(inline(array(*literals)))
    words = split_lowercase_words(col("text"), PUNCTUATION_OR_SPACE)
    target_size = when(col("is_phrase"), _PHRASE_NGRAM_SIZE).otherwise(ngram_size)
    return (
        templates_df.toDF("template", *LicenseTemplate._fields)
        .select("template", "label", "is_phrase", words.alias("words"))
        .withColumn("size", least(target_size, F.size("words")))
        .filter("size > 0")
    )


def _ngram_hash(size: int) -> Column:
    words = [get("words", col("position") + offset) for offset in range(size)]
    return xxhash64(lit(size), *words)


def _match_ngrams(documents: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return all n-gram matches, keeping at least one row at position 0 for every document."""
    sizes = [row.size for row in templates_df.select("size").distinct().collect()]
    template_hash = coalesce(
        *(when(col("size") == size, _ngram_hash(size)) for size in sizes)
    )
    template_ngrams_df = templates_df.selectExpr(
        "*", "explode(sequence(0, size(words) - size)) AS position"
    ).select(
        "template",
        "is_phrase",
        col("position").alias("place"),
        template_hash.alias("hash"),
    )
    doc_ngrams_df = (
        documents.select(
            monotonically_increasing_id().alias("key"),
            "doc_id",
            split_lowercase_words(col("text"), PUNCTUATION_OR_SPACE).alias("words"),
        )
        .selectExpr(
            "*", "explode(sequence(0, greatest(size(words) - 1, 0))) AS position"
        )
        .select("*", explode(array(*map(_ngram_hash, sizes))).alias("hash"))
    )
    joined_df = doc_ngrams_df.join(broadcast(template_ngrams_df), "hash", "left")
    return joined_df.filter("template IS NOT NULL OR position = 0").select(
        "key",
        "doc_id",
        "position",
        "template",
        "is_phrase",
        "place",
        *named_columns(
            n_words="bigint(size(words))",
            context=f"slice(words, position + 1, nvl2(template, {_CONTEXT_NGRAMS * max(sizes)}, 0))",
        ),
    )


def _group_into_bands(votes_df: DataFrame, max_drift: int) -> DataFrame:
    """Group votes into bands of nearby diagonals, sorted by position. Phrases allow no drift."""
    group_keys = ["key", "template", "is_phrase"]
    diagonals_df = votes_df.groupBy(
        *group_keys, *named_columns(diagonal="position - place")
    ).agg(*named_columns(votes="collect_list(struct(position, place, context))"))
    window = Window.partitionBy(*group_keys).orderBy("diagonal")
    drift = col("diagonal") - lag("diagonal").over(window)
    flagged_df = diagonals_df.withColumn(
        "opens", col("is_phrase") | (drift > max_drift)
    )
    banded_df = flagged_df.withColumn("band", count_if("opens").over(window))
    return banded_df.groupBy(*group_keys, "band").agg(
        *named_columns(votes="sort_array(flatten(collect_list(votes)))")
    )


def _verify_candidates(
    candidates_df: DataFrame, templates_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Reconstruct each band's span from its votes and filter by similarity to the template."""
    # Each vote supplies the words up to the next vote; the last one, up to the template's end.
    span_words = """flatten(transform(votes, (vote, i) -> slice(vote.context, 1,
        coalesce(get(votes, i + 1).position - vote.position, size(words) - vote.place))))"""
    edit_distance = levenshtein(
        _encode_words_as_chars(expr(span_words)), _encode_words_as_chars(col("words"))
    )
    last_vote = "element_at(votes, -1)"
    return (
        candidates_df.join(broadcast(templates_df.drop("is_phrase")), "template")
        .filter(
            f"size(votes) >= if(is_phrase, 1, {_MIN_VOTE_SHARE}) * (size(words) - size + 1)"
        )
        .withColumn("similarity", 1 - edit_distance / F.size("words"))
        .filter(
            col("similarity") >= when(col("is_phrase"), 1.0).otherwise(min_similarity)
        )
        .select(
            "key",
            "template",
            "label",
            "similarity",
            *named_columns(
                first_word="bigint(votes[0].position)",
                end_word=f"bigint({last_vote}.position)"
                f" + least(size({last_vote}.context), size(words) - {last_vote}.place)",
            ),
        )
    )


def _encode_words_as_chars(words: Column) -> Column:
    """Encode each distinct template word as its own character; all other words share one."""

    def encode_word(word: Column) -> Column:
        return decode(unhex(F.hex(array_position("words", word) + 0x1000)), "UTF-16BE")

    return array_join(transform(words, encode_word), "")
