"""Score documents with a recurrent language model trained on the corpus.

Tokens are whitespace-delimited words with A-Z lower-cased, plus one end token per document. The
most frequent tokens each have their own network symbol. Any other word is predicted in two steps:
the network predicts a fallback symbol for the word's first byte, and the word's corpus count gives
its probability within that symbol. Every text thus has a probability, and rare words affect it too.

Counts are kept for every distinct word. Frequent-word counts are broadcast, so only rare words are
joined with the full table, which avoids skew from hot keys.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    floor,
    inline,
    length,
    log10,
    log2,
    monotonically_increasing_id,
    struct,
    substring,
)

from roadflow.functions.segments import reduce_segments
from roadflow.functions.udfs import register_pickle_by_value
from roadflow.llm.recurrent import Adam
from roadflow.llm.sampling import bounded_sample, sample_excerpt
from roadflow.llm.shared import CachedBroadcast
from roadflow.llm.text import (
    SPACE,
    TextBatch,
    columns_except,
    configure_arrow_batch_size,
    text_bytes,
    text_slices,
    with_text_results,
)
from roadflow.llm.word_network import WordNetwork
from roadflow.sources.workspace import materialize

SMOOTHING = 0.5

_NUM_BYTE_SYMBOLS = 256
_MAX_BROADCAST_WORD_BYTES = 64
_WARM_UP_CHARS = 2048
_WARM_UP_LANES, _WARM_UP_RATE = 64, 0.02
_LANES, _RATE = 512, 0.005
_SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens bigint, n_known bigint, base_score double, score double,"
    " rare array<struct<word: binary, times: bigint>>"
)


@dataclass(frozen=True)
class _TokenBatch:
    """The words of a text batch, with their vocabulary indices (-1 if absent) and symbols."""

    words: pa.Array
    offsets: np.ndarray
    places: np.ndarray
    symbols: np.ndarray

    def stream(self, end_symbol: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols with ``end_symbol`` appended to each text, and the new offsets."""
        terminated = np.insert(self.symbols, self.offsets[1:], end_symbol)
        return terminated, self.offsets + np.arange(len(self.offsets))


class _Vocabulary:
    """Frequent words in descending count order, and their mapping to network symbols."""

    def __init__(
        self,
        frequent_words: pa.Table,
        first_byte_weights: np.ndarray,
        documents: int,
        size: int,
    ):
        self.documents = documents
        self.words = frequent_words["word"].combine_chunks().cast(pa.large_binary())
        self.size = min(size, len(self.words))
        weights = frequent_words["count"].to_numpy() + SMOOTHING
        first_bytes = _get_first_bytes(self.words)
        in_network_weights = np.bincount(
            first_bytes[: self.size], weights[: self.size], _NUM_BYTE_SYMBOLS
        )
        rare_weights = first_byte_weights - in_network_weights + SMOOTHING
        symbol_weights = np.concatenate(
            [weights[: self.size], rare_weights, [documents + SMOOTHING]]
        )
        weight_order = np.argsort(-symbol_weights, kind="stable")
        self.symbol_counts = symbol_weights[weight_order]
        self._symbols = np.argsort(weight_order)
        self.end = int(self._symbols[-1])
        # The last entry is for index -1: a word treated as unseen unless the join finds its count.
        self.log_weights = np.log10(np.append(weights, SMOOTHING))
        self.log_symbol_counts = np.log10(self.symbol_counts)

    def tokens(self, texts: TextBatch, top_n: int | None = None) -> _TokenBatch:
        """Tokenize texts and look words up in the vocabulary, or only its first ``top_n`` words."""
        words = texts.words(SPACE)
        indices = pc.index_in(words.values, self.words[:top_n]).fill_null(-1).to_numpy()
        symbol_indices = np.where(
            self.has_symbol(indices),
            indices,
            self.size + _get_first_bytes(words.values),
        )
        return _TokenBatch(
            words.values, words.offsets, indices, self._symbols[symbol_indices]
        )

    def has_symbol(self, indices: np.ndarray) -> np.ndarray:
        return (indices >= 0) & (indices < self.size)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the ``(word, count)`` table of its training corpus."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    vocabulary: _Vocabulary
    network: WordNetwork

    def score(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with document-level score columns, keeping all other columns.

        - ``n_tokens`` and ``n_known``: the number of tokens, and how many were seen in training;
        - ``score``: the model's log10 probability of the text;
        - ``base_score``: the log10 probability under a smoothed unigram baseline.

        A null or empty text has only the end token. Duplicate rows are scored separately.
        """
        model_broadcast = CachedBroadcast(
            documents.sparkSession, (self.vocabulary, self.network)
        )
        passthrough_columns = columns_except(documents, "text", *_SCORE_COLUMNS)
        packed_df = documents.select(struct(*passthrough_columns).alias("row"), "text")
        partial_df = with_text_results(
            packed_df,
            lambda texts: _compute_partial_scores(texts, *model_broadcast.value),
            _PARTIAL_SCORE_SCHEMA,
        )
        partial_df = materialize(
            partial_df.withColumn("key", monotonically_increasing_id())
        )
        gain = col("times") * log10(col("count") / SMOOTHING + 1)
        corrections_df = (
            partial_df.select("key", inline("rare"))
            .join(self.counts, "word")
            .groupBy("key")
            .agg(F.sum("times").alias("seen"), F.sum(gain).alias("gain"))
        )
        log_total = math.log10(
            self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)
        )
        joined_df = (
            partial_df.drop("rare")
            .join(corrections_df, "key", "left")
            .fillna(0, ["seen", "gain"])
        )
        return joined_df.select(
            "row.*",
            "n_tokens",
            (col("n_known") + col("seen")).alias("n_known"),
            (col("base_score") + col("gain") - col("n_tokens") * log_total).alias(
                "base_score"
            ),
            (col("score") + col("gain")).alias("score"),
        )


def fit_language_model(
    documents: DataFrame,
    network_words: int = 2048,
    state_size: int = 16,
    num_classes: int = 32,
    broadcast_words: int = 1 << 18,
    warm_up_documents: int = 2000,
    seed: int = 0,
) -> LanguageModel:
    """Count the tokens in ``documents`` and train the network on all of them.

    After a warm-up on excerpts from at most ``warm_up_documents`` documents, each task trains a
    copy of the network on its partition, and the copies are averaged, weighted by token count.
    Scores therefore vary slightly with the partitioning; counts do not. Duplicate rows are all
    counted. At most ``broadcast_words`` counts are broadcast to the executors. Empty input gives a
    model that treats every token as unseen.
    """
    configure_arrow_batch_size(documents.sparkSession)
    texts_df = documents.select(text_bytes())
    counts_df = materialize(_count_words(texts_df))
    count_bucket = floor(8 * log2("count")).alias("level")
    first_byte = (
        conv(F.hex(substring("word", 1, 1)), 16, 10).cast("int").alias("initial")
    )
    aggregations = [count("*").alias("words"), F.sum("count").alias("tokens")]
    summary = counts_df.groupBy(count_bucket, first_byte).agg(*aggregations).toArrow()
    buckets, first_bytes, word_counts, token_counts = (
        column.to_numpy() for column in summary.columns
    )

    words_at_or_above = np.cumsum(np.bincount(buckets, word_counts)[::-1])[::-1]
    is_frequent = count_bucket >= int(np.sum(words_at_or_above > broadcast_words))
    frequent_words = counts_df.filter(
        is_frequent & (length("word") <= _MAX_BROADCAST_WORD_BYTES)
    ).toArrow()
    num_documents = documents.count()
    vocabulary = _Vocabulary(
        frequent_words.sort_by([("count", "descending"), ("word", "ascending")]),
        np.bincount(
            first_bytes, token_counts + SMOOTHING * word_counts, _NUM_BYTE_SYMBOLS
        ),
        num_documents,
        network_words,
    )
    network = WordNetwork(
        vocabulary.symbol_counts, vocabulary.end, state_size, num_classes, seed
    )
    if num_documents:
        excerpts_df = documents.select(sample_excerpt(_WARM_UP_CHARS))
        _warm_up(network, vocabulary, bounded_sample(excerpts_df, warm_up_documents))
        _train_distributed(network, vocabulary, texts_df)
    distinct_tokens = int(word_counts.sum()) + (num_documents > 0)
    return LanguageModel(
        counts_df,
        int(token_counts.sum()) + num_documents,
        distinct_tokens,
        vocabulary,
        network,
    )


def _count_words(texts_df: DataFrame) -> DataFrame:
    register_pickle_by_value()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch["text"]):
                words, counts = pc.value_counts(texts.words(SPACE).values).flatten()
                yield pa.record_batch(
                    {"word": words.cast(pa.binary()), "count": counts}
                )

    partial_df = texts_df.mapInArrow(count_partition, "word binary, count bigint")
    return partial_df.groupBy("word").agg(F.sum("count").alias("count"))


def _warm_up(
    network: WordNetwork, vocabulary: _Vocabulary, sample_df: DataFrame
) -> None:
    """Pre-train so that hidden units stay aligned across copies, which averaging requires."""
    optimiser = Adam(network.weights)
    for _, texts in text_slices(sample_df.toArrow()["text"].combine_chunks()):
        symbols, _ = vocabulary.tokens(texts, vocabulary.size).stream(network.end)
        network.learn(symbols, optimiser, _WARM_UP_LANES, _WARM_UP_RATE)


def _train_distributed(
    network: WordNetwork, vocabulary: _Vocabulary, texts_df: DataFrame
) -> None:
    model_broadcast = CachedBroadcast(texts_df.sparkSession, (vocabulary, network))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the task's trained weights scaled by its token count, followed by that count."""
        local_vocabulary, initial_network = model_broadcast.value
        local_network = copy.deepcopy(initial_network)
        num_tokens = 0
        optimiser = Adam(local_network.weights)
        for batch in batches:
            for _, texts in text_slices(batch["text"]):
                symbols, _ = local_vocabulary.tokens(
                    texts, local_vocabulary.size
                ).stream(local_network.end)
                local_network.learn(symbols, optimiser, _LANES, _RATE)
                num_tokens += len(symbols)
        weighted = np.append(local_network.weights.flat.astype(float), 1) * num_tokens
        yield pa.record_batch({"weighted": [weighted.tobytes()]})

    weights_rdd = texts_df.mapInArrow(train_partition, "weighted binary").rdd
    weighted_sum = weights_rdd.map(lambda row: np.frombuffer(row.weighted)).treeReduce(
        np.add, depth=3
    )
    network.weights.flat[:] = weighted_sum[:-1] / weighted_sum[-1]


def _compute_partial_scores(
    texts: TextBatch, vocabulary: _Vocabulary, network: WordNetwork
) -> tuple:
    """Return each text's scores with rare words treated as unseen, and its rare-word counts.

    The base score is not yet normalised.
    """
    tokens = vocabulary.tokens(texts)
    log_weights = vocabulary.log_weights[tokens.places]
    conditional_log_probs = log_weights - vocabulary.log_symbol_counts[tokens.symbols]
    symbol_log_probs = network.log10_probabilities(*tokens.stream(network.end))
    known_counts = reduce_segments(tokens.places >= 0, tokens.offsets, dtype=np.int64)
    return (
        np.diff(tokens.offsets) + 1,
        known_counts + (vocabulary.documents > 0),
        reduce_segments(log_weights, tokens.offsets)
        + vocabulary.log_symbol_counts[vocabulary.end],
        reduce_segments(conditional_log_probs, tokens.offsets) + symbol_log_probs,
        _count_rare_words(tokens),
    )


def _count_rare_words(tokens: _TokenBatch) -> pa.ListArray:
    """Count, per text, the occurrences of each word missing from the broadcast vocabulary."""
    rare_indices = np.flatnonzero(tokens.places < 0)
    encoded = tokens.words.take(rare_indices).dictionary_encode()
    text_indices = np.searchsorted(tokens.offsets, rare_indices, "right") - 1
    pairs, counts = np.unique(
        text_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    text_indices, word_indices = np.divmod(pairs, 1 << 32)
    fields = [encoded.dictionary.take(word_indices).cast(pa.binary()), counts]
    offsets = np.searchsorted(text_indices, np.arange(len(tokens.offsets)))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["word", "times"])
    )


def _get_first_bytes(words: pa.Array) -> np.ndarray:
    batch = TextBatch.of(words)
    return np.frombuffer(batch.data, np.uint8)[batch.offsets[:-1]].astype(np.int64)
