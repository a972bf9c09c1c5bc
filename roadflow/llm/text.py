"""Text batches stored as flat byte arrays to avoid per-word Python overhead."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    split,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from roadflow.functions.segments import lengths_to_offsets
from roadflow.functions.udfs import register_pickle_by_value

# Word separators, applied after lowercasing A-Z: all non-alphanumeric ASCII, or whitespace only.
PUNCTUATION_OR_SPACE = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
SPACE = r"[\x20\x09-\x0D]"

SLICE_BYTES = 3 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Each task buffers several batches off-heap, which is costly at Spark's default of 64 MB.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")


def split_lowercase_words(text: Column, separator_pattern: str) -> Column:
    """Lowercase A-Z and split the text into words, using only built-in Spark functions."""
    lowercased = translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)
    return array_remove(split(lowercased, f"{separator_pattern}+"), "")


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of runs of true values, split at segment boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


@dataclass(frozen=True)
class WordBatch:
    """Words from a batch of texts. Text ``i`` maps to ``values[offsets[i] : offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class TextBatch:
    """Byte strings stored as one contiguous buffer with offsets."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        if not data:
            return cls(b"", np.zeros(len(column) + 1, np.int64))
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def words(self, separator_pattern: str) -> WordBatch:
        """Return the same words as ``split_lowercase_words``, with their positions in ``data``."""
        lowercased = self.data.lower()
        separator_regex = re.compile(separator_pattern)
        is_word_byte = bytes(
            separator_regex.match(chr(byte)) is None for byte in range(256)
        )
        starts, ends = find_true_runs(
            np.frombuffer(lowercased.translate(is_word_byte), bool), self.offsets
        )
        separators = bytes(byte for byte in range(256) if not is_word_byte[byte])
        values = TextBatch(
            lowercased.translate(None, separators), lengths_to_offsets(ends - starts)
        ).to_arrow()
        return WordBatch(values, np.searchsorted(starts, self.offsets), starts, ends)


def bounded_slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``limit`` total size. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def text_slices(column: pa.Array) -> Iterator[tuple[slice, TextBatch]]:
    """Split an Arrow array of texts into chunks small enough to expand into NumPy arrays."""
    for row_slice in bounded_slices(pc.binary_length(column).fill_null(0).to_numpy()):
        yield row_slice, TextBatch.of(column[row_slice])
    # Workers are reused across tasks and would otherwise retain Arrow's unused memory.
    pa.default_memory_pool().release_unused()


def with_text_results(
    documents: DataFrame,
    batch_fn: Callable[..., Sequence],
    schema: str,
    *inputs: Column,
) -> DataFrame:
    """Add the columns in ``schema``, computed in batches by ``batch_fn(texts, *inputs)``.

    Only the text and ``inputs`` are sent to Python. There is no shuffle, and a downstream filter on
    the new columns does not recompute them.
    """
    register_pickle_by_value()
    configure_arrow_batch_size(documents.sparkSession)
    result_type = DataType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for row_slice, texts in text_slices(columns[0]):
            results = batch_fn(texts, *(column[row_slice] for column in columns[1:]))
            arrays = [
                pa.array(values, field.type) for values, field in zip(results, fields)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    results = arrow_udf(process_batch, result_type)(text_bytes(), *inputs)
    passthrough_columns = columns_except(documents, *result_type.names)
    return documents.select(*passthrough_columns, inline(array(results)))


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns of ``df`` except ``names``, quoted to handle special characters."""
    return [col(f"`{name.replace('`', '``')}`") for name in df.drop(*names).columns]
