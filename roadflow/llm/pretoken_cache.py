"""Per-worker cache of encoded pre-tokens."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from roadflow.functions.segments import lengths_to_offsets
from roadflow.llm.pretoken_keys import (
    KEY_WORDS,
    pretokens_to_keys,
    is_complete_key,
    hash_to_slots,
)

ID_TYPE = np.dtype("<u4")

# Chosen so that a slot (key, id count and ids) takes 64 bytes.
_MAX_IDS = 9
_ENCODE_BATCH_SIZE = 8192

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class PretokenCache:
    """A fixed-size, direct-mapped cache from pre-tokens to token ids.

    Lookups are vectorized. A pre-token that is too long for a slot is never cached.
    """

    def __init__(self, slots: int = 1 << 20):
        self._keys = np.zeros((slots, KEY_WORDS), np.uint64)
        self._entries = np.zeros((slots, 1 + _MAX_IDS), ID_TYPE)

    def ids(self, pretokens: pa.Array, encode: Encoder) -> pa.LargeListArray:
        """Return each pre-token's ids. ``encode`` supplies ids and offsets for cache misses."""
        keys = pretokens_to_keys(pretokens)
        slots = hash_to_slots(keys, len(self._keys))
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        entries = self._entries.take(slots[hits], axis=0)
        counts = entries[:, 0]
        chunks = [
            (
                entries[:, 1:][np.arange(_MAX_IDS) < counts[:, None]],
                lengths_to_offsets(counts),
            )
        ]
        for start in range(0, len(misses), _ENCODE_BATCH_SIZE):
            miss_batch = misses[start : start + _ENCODE_BATCH_SIZE]
            chunks.append(encode(pretokens.take(miss_batch)))
            self._keep(keys[miss_batch], slots[miss_batch], *chunks[-1])
        inverse_order = np.empty(len(keys), np.int64)
        inverse_order[np.concatenate([hits, misses])] = np.arange(len(keys))
        id_lists = [
            pa.LargeListArray.from_arrays(offsets, ids) for ids, offsets in chunks
        ]
        return pa.concat_arrays(id_lists).take(inverse_order)

    def _keep(
        self, keys: np.ndarray, slots: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        counts = np.diff(offsets)
        cacheable = np.flatnonzero(is_complete_key(keys) & (counts <= _MAX_IDS))
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_insert = cacheable[first_indices]
        id_windows = sliding_window_view(np.pad(ids, (0, _MAX_IDS)), _MAX_IDS)
        self._keys[target_slots] = keys[to_insert]
        self._entries[target_slots] = np.column_stack(
            [counts[to_insert], id_windows[offsets[to_insert]]]
        )
