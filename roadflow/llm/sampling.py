"""Deterministic, size-bounded sampling for fitting models and indexes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

MAX_CLASSES = 255

_HASH_RANGE = 1 << 52


def bounded_sample(
    df: DataFrame, max_rows: int, stratify_by: str | None = None
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by hash, independently of partitioning.

    With ``stratify_by``, each non-null value of that column gets an equal quota. Rows are filtered
    as they are read, so only about ``max_rows`` of them are shuffled.
    """
    uniform_hash = pmod(xxhash64(*df.columns), lit(_HASH_RANGE)) / _HASH_RANGE
    if stratify_by is None:
        rank = uniform_hash * df.count()
    else:
        counts = _class_counts(df, stratify_by)
        class_sizes = create_map(*(lit(value) for pair in counts for value in pair))
        rank = (
            uniform_hash * len(counts) * class_sizes[col(stratify_by)]
            if counts
            else lit(max_rows)
        )
    return (
        df.filter(rank < max_rows)
        .distinct()
        .orderBy(rank.cast("double"))
        .limit(max_rows)
    )


def sample_excerpt(max_chars: int) -> Column:
    """Return a substring of ``text`` at a hash-based offset, to bound the size of a sampled row."""
    num_offsets = greatest(length("text") - max_chars, lit(0)) + 1
    return substring("text", pmod(F.hash("text"), num_offsets) + 1, max_chars).alias(
        "text"
    )


def _class_counts(df: DataFrame, column: str) -> list:
    counts_df = df.filter(col(column).isNotNull()).groupBy(column).count()
    counts = counts_df.orderBy(column).limit(MAX_CLASSES + 1).collect()
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"{column} has more than {MAX_CLASSES} different values")
    return counts
