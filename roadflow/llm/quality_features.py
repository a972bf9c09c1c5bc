"""Language- and topic-independent text features for quality classification."""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from roadflow.functions.segments import get_segment_ids, reduce_segments
from roadflow.llm.text import SPACE, TextBatch

# The remaining ASCII bytes (symbols and control characters) form one additional class.
_BYTE_CLASSES = (ascii_lowercase, ascii_uppercase, digits, " ", "\n", ".", ",", "!?")
_SHORT_WORD_BYTES = 3
_LINE_BREAK = r"[\n]"


def extract_text_features(texts: TextBatch) -> np.ndarray:
    """Return one row of finite features per text.

    Ratios are included along with their square roots to capture non-linear effects.
    """
    words = texts.words(SPACE)
    word_counts = np.diff(words.offsets)
    word_lengths = words.ends - words.starts
    inv_counts = 1 / np.maximum(word_counts, 1)
    codes = words.values.dictionary_encode().indices.to_numpy().astype(np.int64)
    repeats, max_repeats = _count_repeats(codes, words.offsets)
    ratios = np.column_stack(
        [
            _count_byte_classes(texts) / np.maximum(texts.lengths, 1)[:, None],
            reduce_segments(
                word_lengths <= _SHORT_WORD_BYTES, words.offsets, dtype=np.int64
            )
            * inv_counts,
            repeats * inv_counts,
            max_repeats * inv_counts,
            _count_repeated_trigrams(codes, words.offsets) * inv_counts,
            _duplicate_line_fraction(texts),
        ]
    )
    mean_word_length = reduce_segments(word_lengths, words.offsets) * inv_counts
    length_features = [
        np.log1p(word_counts),
        1 / np.sqrt(word_counts + 1),
        np.log1p(mean_word_length),
    ]
    return np.column_stack([ratios, np.sqrt(ratios), *length_features])


def _count_byte_classes(texts: TextBatch) -> np.ndarray:
    """Count the bytes in each class per text. Non-ASCII bytes count as lowercase letters."""
    byte_to_class = bytearray([len(_BYTE_CLASSES)] * 128 + [0] * 128)
    for class_id, characters in enumerate(_BYTE_CLASSES):
        for byte in characters.encode():
            byte_to_class[byte] = class_id
    num_classes = len(_BYTE_CLASSES) + 1
    flat_indices = np.repeat(np.arange(len(texts)) * num_classes, texts.lengths)
    flat_indices += np.frombuffer(texts.data.translate(byte_to_class), np.uint8)
    return np.bincount(flat_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )


def _count_repeats(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count repeat occurrences per text, both in total and for its most frequent code."""
    keys, counts = np.unique(get_segment_ids(offsets) << 32 | codes, return_counts=True)
    key_offsets = np.searchsorted(keys >> 32, np.arange(len(offsets)))
    return reduce_segments(counts - 1, key_offsets), reduce_segments(
        counts - 1, key_offsets, np.maximum
    )


def _count_repeated_trigrams(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the word trigrams in each text that duplicate an earlier trigram."""
    text_ids = get_segment_ids(offsets)
    hashes = codes[:-2]
    for next_codes in (codes[1:-1], codes[2:], 0):
        hashes = hashes * 0x2545F4914F6CDD1D + next_codes
    keys = np.sort(
        (text_ids[2:] << 44 | (hashes >> 20) & ((1 << 44) - 1))[
            text_ids[:-2] == text_ids[2:]
        ]
    )
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 44, minlength=len(offsets) - 1
    )


def _duplicate_line_fraction(texts: TextBatch) -> np.ndarray:
    lines = texts.words(_LINE_BREAK)
    repeats, _ = _count_repeats(
        lines.values.dictionary_encode().indices.to_numpy(), lines.offsets
    )
    return repeats / np.maximum(np.diff(lines.offsets), 1)
