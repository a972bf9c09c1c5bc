"""Exact token counts, without grouping or joining by pre-token.

Each pre-token's token count comes from a two-tier lookup inside the task that reads the document:
a broadcast hash table of frequent pre-tokens, with a fallback to the tokenizer and its per-worker
cache.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadflow.functions.segments import reduce_segments
from roadflow.llm.pretoken_keys import (
    KEY_WORDS,
    pretokens_to_keys,
    keys_to_pretokens,
    is_complete_key,
    hash_to_slots,
)
from roadflow.llm.shared import CachedBroadcast
from roadflow.llm.text import (
    TextBatch,
    configure_arrow_batch_size,
    text_bytes,
    text_slices,
    with_text_results,
)
from roadflow.llm.tokenizer import Tokenizer

MISSING = -1


class TokenCountTable:
    """A hash table mapping pre-tokens to token counts, with one key per slot.

    Keys are compared in full, so a hash collision causes a miss and never a wrong count.
    """

    def __init__(self, keys: np.ndarray, tokenizer: Tokenizer):
        self._keys = keys
        self._lengths = np.zeros(len(keys), np.int16)
        is_occupied = is_complete_key(keys)
        self._lengths[is_occupied] = _encoded_lengths(
            tokenizer, keys_to_pretokens(keys[is_occupied])
        )

    def lookup(self, pretokens: pa.Array) -> np.ndarray:
        """Return each pre-token's token count, or ``MISSING`` if it is not in the table."""
        keys = pretokens_to_keys(pretokens)
        slots = hash_to_slots(keys, len(self._keys))
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        return np.where(is_hit, self._lengths[slots], np.int64(MISSING))


def count_tokens(
    documents: DataFrame, tokenizer: Tokenizer, table: TokenCountTable | None = None
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``: the UTF-8 size and token count of each full text.

    Pass a ``table`` built by :func:`build_token_count_table` on any earlier corpus to save a scan.
    It only affects performance; counts always match the tokenizer library's. Null and empty texts
    count as 0, duplicate rows are counted separately, and other columns are preserved.
    """
    table = table or build_token_count_table(documents, tokenizer)
    broadcast = CachedBroadcast(documents.sparkSession, (table, tokenizer))

    def count_batch(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        worker_table, worker_tokenizer = broadcast.value
        pretokens, offsets = worker_tokenizer.pretokens(texts)
        token_counts = worker_table.lookup(pretokens.dictionary)
        is_miss = token_counts == MISSING
        token_counts[is_miss] = _encoded_lengths(
            worker_tokenizer, pretokens.dictionary.filter(is_miss)
        )
        return texts.lengths, reduce_segments(
            token_counts[pretokens.indices.to_numpy()], offsets
        )

    return with_text_results(documents, count_batch, "n_bytes bigint, n_tokens bigint")


def build_token_count_table(
    documents: DataFrame, tokenizer: Tokenizer, slots: int = 1 << 16
) -> TokenCountTable:
    """Build a table of frequent pre-tokens, choosing each slot's key by majority vote.

    Each task runs the majority vote algorithm (Boyer and Moore, 1981) on its own partition, and
    only the fixed-size tallies are merged. If a slot has no majority, its key depends on read
    order, which does not affect token counts.
    """
    configure_arrow_batch_size(documents.sparkSession)
    broadcast_tokenizer = CachedBroadcast(documents.sparkSession, tokenizer)

    def tally_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = np.zeros((slots, KEY_WORDS + 1), np.uint64)
        for batch in batches:
            for _, texts in text_slices(batch["text"]):
                pretokens, _ = broadcast_tokenizer.value.pretokens(texts)
                tally = _merged(tally, _tally_majority_votes(pretokens, slots))
        yield pa.record_batch({"tally": [tally.tobytes()]})

    tally_rows = (
        documents.select(text_bytes()).mapInArrow(tally_partition, "tally binary").rdd
    )
    tallies = tally_rows.map(
        lambda row: np.frombuffer(row.tally, np.uint64).reshape(slots, -1)
    )
    global_tally = tallies.treeAggregate(
        np.zeros((1, KEY_WORDS + 1), np.uint64), _merged, _merged, 3
    )
    return TokenCountTable(np.ascontiguousarray(global_tally[:, :-1]), tokenizer)


def _tally_majority_votes(pretokens: pa.DictionaryArray, slots: int) -> np.ndarray:
    """Return each slot's most frequent key and its margin over the rest combined, floored at 0."""
    keys = pretokens_to_keys(pretokens.dictionary)
    is_storable = is_complete_key(keys)
    keys = keys[is_storable]
    votes = np.bincount(pretokens.indices.to_numpy())[is_storable]
    slot_indices = hash_to_slots(keys, slots)
    max_votes = np.zeros(slots, np.int64)
    np.maximum.at(max_votes, slot_indices, votes)
    is_most_frequent = votes == max_votes[slot_indices]
    tally = np.zeros((slots, KEY_WORDS + 1), np.uint64)
    tally[slot_indices[is_most_frequent], :-1] = keys[is_most_frequent]
    tally[:, -1] = np.maximum(
        2 * max_votes - np.bincount(slot_indices, votes, slots), 0
    )
    return tally


def _merged(tally: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge two tallies, adding votes where keys match and subtracting them where keys differ."""
    other_leads = other[:, -1:] > tally[:, -1:]
    winner = np.where(other_leads, other, tally)
    loser = np.where(other_leads, tally, other)
    keys_match = (winner[:, :-1] == loser[:, :-1]).all(axis=1)
    winner[:, -1] = np.where(
        keys_match, winner[:, -1] + loser[:, -1], winner[:, -1] - loser[:, -1]
    )
    return winner


def _encoded_lengths(tokenizer: Tokenizer, pretokens: pa.Array) -> np.ndarray:
    return tokenizer.pretoken_ids(pretokens).value_lengths().to_numpy()
