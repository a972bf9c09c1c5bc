"""Detect and remove benchmark contamination in training documents.

Texts are compared word by word, with A-Z lowercased and ASCII punctuation ignored. A *window* is an
n-gram of ``window`` words from a benchmark item, or the entire item if it is shorter. A document
word is a *hit* if it falls within a matching window. Documents are matched map-side against a
broadcast suffix automaton of the items, so they are never shuffled.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from roadflow.functions.segments import (
    lengths_to_offsets,
    get_segment_ids,
    reduce_segments,
    get_segment_positions,
)
from roadflow.llm.shared import CachedBroadcast
from roadflow.llm.suffix_automaton import ROOT, SuffixAutomaton
from roadflow.llm.text import (
    PUNCTUATION_OR_SPACE,
    TextBatch,
    WordBatch,
    find_true_runs,
    with_text_results,
)
from roadflow.sources.workspace import run_materialized_steps

WINDOW_WORDS = 13
MAX_COVERAGE = Fraction(1, 20)
SHARD_BYTES = 4 << 20
PASS_BYTES = 128 << 20

_SPAN_FIELDS = ("first_word", "end_word", "first_byte", "end_byte")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"
_MATCH_SCHEMA = f"n_words bigint, n_hit bigint, longest_match bigint, items array<string>, spans {_SPANS_TYPE}"


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage: Fraction | float = MAX_COVERAGE,
    shard_bytes: int = SHARD_BYTES,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with the ``(item_id, text)`` benchmark items.

    - ``n_words`` and ``n_hit``: the total word count and the number of hits;
    - ``longest_match``: the length in words of the longest contiguous match with a single item;
    - ``items``: the distinct IDs of items with a matching window, sorted as strings;
    - ``spans``: each run of hits, as half-open word and UTF-8 byte ranges;
    - ``contaminated``: true if the fraction of hits is nonzero and at least ``max_coverage``.

    Null and empty texts have no words, and items without words never match. Items are deduplicated,
    a null ``item_id`` is treated as an empty string, and duplicate documents are kept.

    One automaton is built per ``shard_bytes`` of items. Each pass over the documents uses as many
    automata as fit in ``pass_bytes``, and at least one. Neither setting affects the result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    matched_df = documents_df.withColumns(
        {
            "longest_match": lit(0),
            "items": F.array().cast("array<string>"),
            "spans": F.array().cast(_SPANS_TYPE),
        }
    )
    pending_indexes: list[_BenchmarkIndex] = []

    def iter_intermediate_passes() -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield all but the final pass, which needs no materialization.

        The indexes for the final pass are left in ``pending_indexes``.
        """
        for index in _build_benchmark_indexes(benchmark_df, window, shard_bytes):
            if (
                pending_indexes
                and index.nbytes + sum(other.nbytes for other in pending_indexes)
                > pass_bytes
            ):
                yield partial(_with_matches, indexes=pending_indexes.copy())
                pending_indexes.clear()
            pending_indexes.append(index)

    matched_df = run_materialized_steps(matched_df, iter_intermediate_passes())
    matched_df = _with_matches(matched_df, pending_indexes)
    threshold = Fraction(max_coverage).limit_denominator()
    meets_threshold = (
        col("n_hit") * threshold.denominator >= col("n_words") * threshold.numerator
    )
    return matched_df.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def decontaminate(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage: Fraction | float = MAX_COVERAGE,
) -> DataFrame:
    """Drop contaminated documents and remove spans of at least ``window`` hits from the rest.

    The result has the same columns as ``documents_df``. Texts without such spans, including nulls,
    are unchanged. If present, ``n_chars`` is updated for modified texts. Texts are not rescanned
    for new matches created by removing a span.
    """
    packed_df = documents_df.select(struct("*").alias("row"), "text")
    filtered_df = find_contamination(
        packed_df, benchmark_df, window, max_coverage
    ).filter("NOT contaminated")
    long_spans = F.filter(
        "spans", lambda span: span.end_word - span.first_word >= window
    )
    cleaned_df = filtered_df.withColumn("spans", long_spans).select(
        "row", when(size("spans") > 0, _remove_spans()).alias("shortened")
    )
    row = col("row").withField("text", coalesce("shortened", "row.text"))
    if "n_chars" in documents_df.columns:
        cleaned_length = length("shortened").cast(
            documents_df.schema["n_chars"].dataType
        )
        row = row.withField("n_chars", coalesce(cleaned_length, "row.n_chars"))
    return cleaned_df.select(row.alias("row")).select("row.*")


class _BenchmarkIndex:
    """A suffix automaton for one benchmark shard, with an inverted index from states to items."""

    def __init__(self, items: pa.Table, window: int):
        words = TextBatch.of(items["text"].combine_chunks()).words(PUNCTUATION_OR_SPACE)
        encoded = words.values.dictionary_encode()
        symbols = encoded.indices.to_numpy()
        sequences = (
            segment.tolist() for segment in np.split(symbols, words.offsets[1:-1])
        )
        self._window = window
        self._vocabulary = encoded.dictionary
        self._automaton = automaton = SuffixAutomaton(
            sequences, len(encoded.dictionary)
        )
        self._window_state = automaton.nearest_marked(
            automaton.depth[automaton.link] < window
        )

        states, lengths = automaton.longest_matches(symbols, words.offsets)
        item_indices = get_segment_ids(words.offsets)
        is_window_end = (
            lengths >= np.minimum(np.diff(words.offsets), window)[item_indices]
        )
        is_short_item = np.zeros(len(automaton.depth), bool)
        is_short_item[states[is_window_end & (lengths < window)]] = True
        self._short_item = automaton.nearest_marked(is_short_item)
        self._item_ids = items["item_id"].to_pylist()
        self._holders = _distinct_pairs(
            self._window_state[states[is_window_end]], item_indices[is_window_end]
        )

    @property
    def nbytes(self) -> int:
        arrays = self._vocabulary, self._window_state, self._short_item, *self._holders
        id_bytes = sum(map(sys.getsizeof, self._item_ids))
        return self._automaton.nbytes + sum(array.nbytes for array in arrays) + id_bytes

    def match(
        self, words: WordBatch
    ) -> tuple[np.ndarray, np.ndarray, dict[int, set[str]]]:
        """Return the longest match and window lengths ending at each word, and item IDs per text."""
        automaton = self._automaton
        symbols = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        states, lengths = automaton.longest_matches(symbols, words.offsets)
        # A short item is the longest sequence in its state, so the state must be fully matched.
        full_match_states = np.where(
            lengths == automaton.depth[states], states, automaton.link[states]
        )
        is_full_window = lengths >= self._window
        window_states = np.where(
            is_full_window,
            self._window_state[states],
            self._short_item[full_match_states],
        )
        match_positions = np.flatnonzero(window_states != ROOT)
        text_indices = np.searchsorted(words.offsets, match_positions, "right") - 1
        item_ids_by_text = defaultdict(set)
        for text_idx, item_idx in self._items_at(
            text_indices, window_states[match_positions]
        ):
            item_ids_by_text[text_idx].add(self._item_ids[item_idx])
        return (
            lengths,
            np.minimum(automaton.depth[window_states], self._window),
            item_ids_by_text,
        )

    def _items_at(
        self, text_indices: np.ndarray, states: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(text index, item index)`` pairs for the matched states.

        Includes items that contain a state's window and short items that are a suffix of it.
        """
        posting_states, posting_items = self._holders
        while len(text_indices):
            text_indices, states = _distinct_pairs(text_indices, states)
            starts = np.searchsorted(posting_states, states)
            ends = np.searchsorted(posting_states, states, "right")
            counts = ends - starts
            positions = np.repeat(starts, counts) + get_segment_positions(
                lengths_to_offsets(counts)
            )
            pairs = _distinct_pairs(
                np.repeat(text_indices, counts), posting_items[positions]
            )
            yield from zip(*(indices.tolist() for indices in pairs))
            states = self._short_item[self._automaton.link[states]]
            text_indices = text_indices[states != ROOT]
            states = states[states != ROOT]


def _build_benchmark_indexes(
    benchmark_df: DataFrame, window: int, shard_bytes: int
) -> Iterator[_BenchmarkIndex]:
    """Yield shard indexes one at a time, since construction uses far more memory than the result."""
    items_df = benchmark_df.selectExpr(
        "coalesce(string(item_id), '') AS item_id", "text"
    ).distinct()
    total_bytes = items_df.selectExpr(
        "sum(octet_length(item_id) + octet_length(text))"
    ).first()[0]
    num_shards = max(1, math.ceil((total_bytes or 0) / shard_bytes))
    shard_key = pmod(xxhash64("item_id", "text"), lit(num_shards))
    for shard in range(num_shards):
        yield _BenchmarkIndex(items_df.filter(shard_key == shard).toArrow(), window)


def _with_matches(matched: DataFrame, indexes: list[_BenchmarkIndex]) -> DataFrame:
    """Match documents against ``indexes`` and merge with the results of previous passes."""
    broadcast_indexes = [
        CachedBroadcast(matched.sparkSession, index) for index in indexes
    ]

    def match_batch(
        texts: TextBatch,
        longest_match: pa.Array,
        items: pa.ListArray,
        spans: pa.ListArray,
    ) -> tuple:
        words = texts.words(PUNCTUATION_OR_SPACE)
        match_lengths, window_lengths = np.zeros((2, len(words.values)), np.int32)
        item_ids_by_text = list(map(set, items.to_pylist()))
        for broadcast_index in broadcast_indexes:
            new_match_lengths, new_window_lengths, new_items = (
                broadcast_index.value.match(words)
            )
            match_lengths = np.maximum(match_lengths, new_match_lengths)
            window_lengths = np.maximum(window_lengths, new_window_lengths)
            for text_idx, item_ids in new_items.items():
                item_ids_by_text[text_idx] |= item_ids
        is_hit = _compute_hit_mask(words, window_lengths, spans)
        return (
            np.diff(words.offsets),
            reduce_segments(is_hit, words.offsets, dtype=np.int64),
            np.maximum(
                reduce_segments(match_lengths, words.offsets, np.maximum),
                longest_match.to_numpy(),
            ),
            list(map(sorted, item_ids_by_text)),
            _build_spans(texts, words, is_hit),
        )

    previous_match_cols = map(col, ("longest_match", "items", "spans"))
    return with_text_results(matched, match_batch, _MATCH_SCHEMA, *previous_match_cols)


def _compute_hit_mask(
    words: WordBatch, window_lengths: np.ndarray, previous_spans: pa.ListArray
) -> np.ndarray:
    """Return a mask of the words covered by a previous span or a matching window.

    ``window_lengths`` stores each window's length at the position of its last word.
    """
    last_positions = np.flatnonzero(window_lengths)
    word_base = np.repeat(words.offsets[:-1], previous_spans.value_lengths().to_numpy())
    spans = previous_spans.flatten()
    starts = np.concatenate(
        [
            last_positions + 1 - window_lengths[last_positions],
            word_base + spans.field("first_word").to_numpy(),
        ]
    )
    ends = np.concatenate(
        [last_positions + 1, word_base + spans.field("end_word").to_numpy()]
    )
    num_bins = len(window_lengths) + 1
    return (
        np.cumsum(
            np.bincount(starts, None, num_bins) - np.bincount(ends, None, num_bins)
        )[:-1]
        > 0
    )


def _build_spans(
    texts: TextBatch, words: WordBatch, is_hit: np.ndarray
) -> pa.ListArray:
    starts, ends = find_true_runs(is_hit, words.offsets)
    offsets = np.searchsorted(starts, words.offsets)
    word_base = words.offsets[get_segment_ids(offsets)]
    byte_base = texts.offsets[get_segment_ids(offsets)]
    fields = [
        starts - word_base,
        ends - word_base,
        words.starts[starts] - byte_base,
        words.ends[ends - 1] - byte_base,
    ]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, _SPAN_FIELDS)
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)


def _remove_spans() -> Column:
    starts = concat(F.array(lit(0)), "spans.end_byte")
    ends = concat("spans.first_byte", F.array(octet_length("text")))

    def concat_segments(text_bytes: Column) -> Column:
        segments = zip_with(
            starts, ends, lambda start, end: text_bytes.substr(start + 1, end - start)
        )
        return array_join(segments.cast("array<string>"), "")

    # Pass the text as a lambda argument so it is cast to binary once rather than once per span.
    return transform(F.array(col("text").cast("binary")), concat_segments)[0]
