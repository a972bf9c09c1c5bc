"""Build training sequences that need no padding and never cross a document boundary.

Implements dataset decomposition (Pouransari et al., 2024): each document is split by the binary
decomposition of its length, and pieces of equal length form a bucket from which batches are drawn.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from roadflow.functions.segments import lengths_to_offsets
from roadflow.llm.pretoken_cache import ID_TYPE
from roadflow.llm.shared import CachedBroadcast
from roadflow.llm.text import (
    TextBatch,
    configure_arrow_batch_size,
    text_bytes,
    text_slices,
)
from roadflow.llm.tokenizer import Tokenizer
from roadflow.sources.parquet import write_parquet

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def pack_documents(
    documents: DataFrame, tokenizer: Tokenizer, max_length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into sequences of power-of-two lengths.

    A document yields as many ``max_length`` pieces as fit, then one for each set bit of the
    remainder, longest first. Each piece is a complete sequence, bucketed by its ``length``:

    - ``doc_id`` and ``doc_tokens``: the source document and its total token count;
    - ``start``: the piece's token offset in the document;
    - ``ids``: the token ids as little-endian unsigned 32-bit integers;
    - ``sequence_id``: unique in the result, though not consecutive.

    A null or empty text gives one piece with just ``end_id``. Duplicate rows and rows with a null
    id are packed like any other, other columns are ignored, and no shuffle is needed.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    configure_arrow_batch_size(documents.sparkSession)
    tokenizer_broadcast = CachedBroadcast(documents.sparkSession, tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch["text"]):
                ids, offsets = tokenizer_broadcast.value.encode(texts)
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    terminated_ids,
                    np.diff(offsets) + 1,
                    max_length,
                )

    texts_df = documents.select(col("doc_id").cast("bigint"), text_bytes())
    return texts_df.mapInArrow(pack_partition, _PIECE_SCHEMA).withColumn(
        "sequence_id", monotonically_increasing_id()
    )


def write_buckets(pieces_df: DataFrame, output_dir: str) -> None:
    """Write the pieces as Parquet to a new directory, one ``length=N`` partition per bucket."""
    write_parquet(pieces_df, output_dir, partition_by="length")


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    """Split the documents' concatenated token ids into pieces, ordered by descending length."""
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    piece_counts = doc_lengths[:, None] // bucket_lengths
    piece_counts[:, 1:] %= 2
    piece_lengths = np.repeat(
        np.tile(bucket_lengths, len(doc_lengths)), piece_counts.ravel()
    )
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts.sum(axis=1))
    piece_offsets = lengths_to_offsets(piece_lengths)
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "start": piece_offsets[:-1] - lengths_to_offsets(doc_lengths)[doc_indices],
        "length": piece_lengths,
        "doc_tokens": doc_lengths[doc_indices],
        "ids": TextBatch(ids.tobytes(), piece_offsets * ID_TYPE.itemsize)
        .to_arrow()
        .cast(pa.binary()),
    }
    return pa.record_batch(columns).take(np.argsort(-piece_lengths, kind="stable"))
