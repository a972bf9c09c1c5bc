"""Encode pre-tokens as fixed-width keys for vectorized hashing and comparison.

A key holds a zero-padded prefix of the pre-token, with its length in the last byte. Pre-tokens are
never empty, so an all-zero key marks an empty slot.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from roadflow.functions.segments import lengths_to_offsets
from roadflow.llm.text import TextBatch

KEY_WORDS = 3

_KEY_BYTES = 8 * KEY_WORDS
_PREFIX_BYTE_MASKS = np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, bool)
_PREFIX_WORD_MASKS = (_PREFIX_BYTE_MASKS * np.uint8(255)).view(np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pretokens_to_keys(pretokens: pa.Array) -> np.ndarray:
    texts = TextBatch.of(pretokens)
    data = np.frombuffer(texts.data + bytes(_KEY_BYTES), np.uint8)
    lengths = np.minimum(texts.lengths, _KEY_BYTES)
    prefixes = np.ascontiguousarray(
        sliding_window_view(data, _KEY_BYTES)[texts.offsets[:-1]]
    )
    keys = prefixes.view(np.uint64) & _PREFIX_WORD_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys


def is_complete_key(keys: np.ndarray) -> np.ndarray:
    """Return a mask of keys holding an untruncated pre-token. Only these may go in a hash table."""
    lengths = keys.view(np.uint8)[:, -1]
    return (lengths > 0) & (lengths < _KEY_BYTES)


def keys_to_pretokens(complete_keys: np.ndarray) -> pa.Array:
    data = complete_keys.view(np.uint8)
    return TextBatch(
        data[_PREFIX_BYTE_MASKS[data[:, -1]]].tobytes(), lengths_to_offsets(data[:, -1])
    ).to_arrow()


def hash_to_slots(keys: np.ndarray, num_slots: int) -> np.ndarray:
    hashes = np.zeros(len(keys), np.uint64)
    for word in keys.T:
        hashes = (hashes ^ (hashes >> 29) ^ word) * _HASH_MULTIPLIER
    return ((hashes >> 32) * num_slots >> 32).astype(np.intp)
