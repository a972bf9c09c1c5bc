"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and deletion variants.

Two documents share an edge if the Hamming distance between their 64-bit fingerprints is at most
``max_distance``. Groups are the connected components of that graph. Fingerprints are deduplicated
first, so exact copies add no matching cost.

Tables with one row per document or fingerprint use sort-merge joins. They are small enough on disk
for Spark to choose a broadcast join, but are many times larger in memory.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from roadflow.functions.segments import lengths_to_offsets, reduce_segments
from roadflow.functions.udfs import register_pickle_by_value
from roadflow.llm.text import (
    SPACE,
    bounded_slices,
    split_lowercase_words,
    configure_arrow_batch_size,
)
from roadflow.operators.graph import find_connected_components
from roadflow.sources.workspace import materialize

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
HOT_BUCKET_THRESHOLD = 32

_MAX_SUPPORTED_DISTANCE = 4
_HASH_BATCH_SIZE = 1 << 16
_ROW_KEY = ["doc_id", "text_hash"]


def fingerprint(words: Column, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as the bitwise majority of the space-joined shingles' XXH64 hashes.

    Input shorter than a shingle is treated as one shingle. Empty input gives a zero fingerprint,
    and tied bits are set to zero.
    """
    register_pickle_by_value()

    def hash_shingle(start: Column) -> Column:
        shingle = (get(words, start + offset) for offset in range(shingle_size))
        return xxhash64(concat_ws(" ", *shingle))

    starts = sequence(lit(0), greatest(size(words) - shingle_size, lit(0)))
    hashes = transform(starts, hash_shingle)
    return arrow_udf(_majority_bits, "bigint")(when(size(words) > 0, hashes))


def near_duplicate_groups(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    hot_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    ``component_id`` is the smallest id in the row's group, or null if all its ids are null. Null
    texts and texts without words have a zero fingerprint and so share a group. Duplicate rows are
    preserved, and other columns are ignored. ``hot_threshold`` only affects performance.
    """
    groups = _assign_components(documents, shingle_size, max_distance, hot_threshold)
    return groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate each group to exactly one unmodified row with the group's smallest ``doc_id``.

    Only the keys of rows to drop are joined to the texts, so Spark shuffles the texts at most once.
    """
    groups = _assign_components(
        documents, shingle_size, max_distance, HOT_BUCKET_THRESHOLD
    )
    keys = groups.groupBy(
        *_ROW_KEY, "root", expr("doc_id <=> component_id AS is_first")
    ).count()
    keys = materialize(keys)
    min_text_hash = F.min("text_hash").alias("kept_text")
    candidates = keys.filter("is_first")
    candidates = candidates.join(
        candidates.groupBy("root").agg(min_text_hash).hint("merge"), "root"
    )
    # If several rows share the smallest id, drop the tied rows first, then restore one if needed.
    tied_keys = materialize(candidates.filter("text_hash != kept_text OR count > 1"))
    keys_to_drop = (
        keys.filter("NOT is_first").select(*_ROW_KEY).union(tied_keys.select(*_ROW_KEY))
    )
    keys_to_restore = tied_keys.filter("text_hash = kept_text")

    keyed_docs = documents.select(struct("*").alias("row"), *_row_key())
    deduped = _join_on_row_key(keyed_docs, materialize(keys_to_drop), "anti")
    if not keys_to_restore.isEmpty():
        deduped = deduped.union(
            _join_on_row_key(keyed_docs, keys_to_restore, "semi").dropDuplicates(
                _ROW_KEY
            )
        )
    return deduped.select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    hot_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct fingerprints within ``max_distance`` of each other.

    The edges give the same connected components as an all-pairs comparison.

    When split into ``max_distance // 2 + 1`` segments, two near-duplicate fingerprints differ by at
    most one bit in some segment, so they share a single-wildcard variant of it. Candidates come
    from an equi-join on variants and are then verified. A segment value shared by more than
    ``hot_threshold`` fingerprints would make that join quadratic. These *hot* fingerprints are
    only joined to non-hot ones, and are connected to each other without enumerating pairs.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must lie between 0 and {_MAX_SUPPORTED_DISTANCE}"
        )
    segments = np.array_split(np.arange(FINGERPRINT_BITS), max_distance // 2 + 1)
    flagged_df = materialize(
        _flag_hot_fingerprints(fingerprints, segments, hot_threshold)
    )
    hot_df = flagged_df.filter("is_crowded")
    return _build_variant_edges(flagged_df, segments, max_distance).union(
        _build_hub_edges(hot_df, max_distance)
    )


def _row_key() -> list[Column]:
    """Return a composite key that distinguishes rows with duplicate or null ids."""
    return [col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash")]


def _join_on_row_key(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    right_keys = keys.selectExpr("doc_id AS other_id", "text_hash AS other_hash")
    return df.join(
        right_keys, expr("doc_id <=> other_id AND text_hash = other_hash"), how
    )


def _assign_components(
    documents: DataFrame, shingle_size: int, max_distance: int, hot_threshold: int
) -> DataFrame:
    """Return each row's component, ``text_hash`` and ``root``, its group's smallest fingerprint."""
    configure_arrow_batch_size(documents.sparkSession)
    tokenized = documents.select(
        *_row_key(),
        # Wrap the split in a generator so Spark evaluates it once per row, not once per shingle.
        explode(array(split_lowercase_words(col("text"), SPACE))).alias("words"),
    )
    simhash = fingerprint(col("words"), shingle_size)
    fingerprints = materialize(
        tokenized.select("doc_id", simhash.alias("fingerprint"), "text_hash")
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = find_near_duplicate_edges(
        nodes.select("fingerprint"), max_distance, hot_threshold
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "fingerprint")
    node_roots = nodes.join(roots, "fingerprint", "left")
    node_roots = materialize(
        node_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    component_ids = materialize(
        node_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    components = node_roots.join(component_ids.hint("merge"), "root")
    return fingerprints.join(components.hint("merge"), "fingerprint")


def _majority_bits(hashes: pa.Array) -> pa.Array:
    counts = hashes.value_lengths().fill_null(0).to_numpy()
    result = np.zeros(len(hashes), np.uint64)
    for batch in bounded_slices(counts, _HASH_BATCH_SIZE):
        values = hashes[batch].flatten().to_numpy().view(np.uint64)
        offsets = lengths_to_offsets(counts[batch])
        # Count two bit positions per pass, one in each 32-bit half of a 64-bit sum.
        for bit in range(FINGERPRINT_BITS // 2):
            sums = (
                reduce_segments(values >> bit & 0x1_0000_0001, offsets)
                .view("<u4")
                .reshape(-1, 2)
            )
            majority = (
                (sums > counts[batch, None] // 2).astype("<u4").view(np.uint64).ravel()
            )
            result[batch] |= majority << bit
    return pa.array(result.view(np.int64))


def _flag_hot_fingerprints(
    fingerprints: DataFrame, segments: list[np.ndarray], hot_threshold: int
) -> DataFrame:
    masks = explode(
        _long_array_literal([_bitmask(segment) for segment in segments])
    ).alias("mask")
    bucketed = fingerprints.select("fingerprint", masks).selectExpr(
        "*", "fingerprint & mask AS bits"
    )
    hot_buckets = materialize(
        bucketed.groupBy("mask", "bits").count().filter(col("count") > hot_threshold)
    )
    joined = bucketed.join(hot_buckets, ["mask", "bits"], "left")
    return joined.groupBy("fingerprint").agg((count("count") > 0).alias("is_crowded"))


def _build_variant_edges(
    flagged_df: DataFrame, segments: list[np.ndarray], max_distance: int
) -> DataFrame:
    """Return the pairs within ``max_distance`` in which at least one fingerprint is not hot."""
    masks, wildcards = [], []
    for segment in segments:
        # For an even distance, if all other segments differ by two bits, the last matches exactly.
        if segment is segments[-1] and max_distance % 2 == 0:
            masks.append(_bitmask(segment))
            wildcards.append(0)
        else:
            masks += [_bitmask(segment[segment != bit]) for bit in segment]
            # Identical segments match on every variant, so emit the pair only for the first.
            wildcards += [0, *(_bitmask([bit]) for bit in segment[1:])]
    variants = flagged_df.select(
        "*", posexplode(_long_array_literal(masks)).alias("variant", "mask")
    )
    variants = variants.selectExpr(
        "variant", "fingerprint & mask AS bits", "fingerprint", "is_crowded"
    )
    probes = variants.withColumnRenamed("fingerprint", "a")
    index = variants.filter("NOT is_crowded").selectExpr(
        "variant", "bits", "fingerprint AS b"
    )
    diff_bits = expr("a ^ b")
    wildcard = _long_array_literal(wildcards)[col("variant")]
    # Force a sort-merge join: Spark's size estimate counts a row per fingerprint, not per variant.
    return (
        probes.join(index.hint("merge"), ["variant", "bits"])
        .filter("a < b OR is_crowded")
        .filter(bit_count(diff_bits) <= max_distance)
        .filter(diff_bits.bitwiseAND(wildcard) == wildcard)
        .select("a", "b")
    )


def _build_hub_edges(hot_df: DataFrame, max_distance: int) -> DataFrame:
    """Connect hot fingerprints with a number of edges linear in the number of fingerprints.

    Two near-duplicate fingerprints have a midpoint within half of ``max_distance`` of both. Each
    midpoint's *hub* is the smallest fingerprint within its inner radius. Every fingerprint within
    the outer radius is at most ``max_distance`` from the hub and gets an edge to it.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    masks = [
        _bitmask(bits)
        for n in range(outer_radius + 1)
        for bits in combinations(range(FINGERPRINT_BITS), n)
    ]
    exploded = hot_df.select(
        col("fingerprint").alias("a"), explode(_long_array_literal(masks)).alias("flip")
    )
    hub = F.min(when(bit_count("flip") <= inner_radius, col("a")))
    edges = exploded.select(
        "a", hub.over(Window.partitionBy(expr("a ^ flip"))).alias("b")
    )
    return edges.filter("a != b")


def _bitmask(bits) -> int:
    """Return a signed 64-bit integer with only the given bit positions set."""
    unsigned = sum(1 << int(bit) for bit in bits)
    return unsigned - (unsigned >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)


def _long_array_literal(values: list[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")
