"""Vectorized operations on sequences flattened into one NumPy array, avoiding Python loops.

Segment ``i`` is the slice ``offsets[i]:offsets[i + 1]``.
"""

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def reduce_segments(
    values: np.ndarray, offsets: np.ndarray, ufunc=np.add, dtype=None
) -> np.ndarray:
    """Reduce each segment with ``ufunc`` (sum by default). Empty segments yield 0."""
    non_empty = np.diff(offsets) > 0
    reduced = ufunc.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    result = np.zeros((len(non_empty), *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


def find_first_true(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the position of the first true value within each segment that has one."""
    return reduce_segments(
        np.where(mask, get_segment_positions(offsets), len(mask)), offsets, np.minimum
    )
