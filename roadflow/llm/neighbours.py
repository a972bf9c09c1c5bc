"""Approximate nearest neighbour search by Euclidean distance, with calibrated recall.

A k-means tree is fitted on a sample and every vector is assigned to a leaf. A query probes leaves
in best-bin-first order. The number of probes is calibrated: it is increased until a sample of the
queries reaches the target recall, measured against a brute-force scan of all vectors.

Each task searches a size-bounded *cell* of vectors with a size-bounded *block* of the queries that
probe it. Adjacent leaves share a cell and a large leaf is split across several, so neither
duplicate vectors nor duplicate queries cause task skew. Cells and blocks are replicated to every
task that needs them, so they are as large as memory allows while still keeping all cores busy.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    monotonically_increasing_id,
    row_number,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roadflow.functions.segments import lengths_to_offsets, get_segment_ids
from roadflow.llm.kmeans_tree import KMeansTree, squared_distances
from roadflow.llm.sampling import bounded_sample
from roadflow.llm.shared import CachedBroadcast
from roadflow.llm.text import bounded_slices
from roadflow.sources.table import create_literal_df
from roadflow.sources.workspace import materialize

log = logging.getLogger(__name__)

MAX_SAMPLE_COMPONENTS = 1 << 25
MAX_CELL_COMPONENTS = 1 << 22

_EXPANSION_FACTOR = 1.1
_ROW_BATCH_SIZE = 2048
_QUERY_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 8192
_REGION_SCHEMA = "region int, leaves array<int>, cells bigint, blocks bigint"
_CANDIDATE_SCHEMA = pa.schema(
    {
        "key": "int64",
        "query_id": "int64",
        "vec_id": "int64",
        "leaf": "int32",
        "distance": "double",
    }
)


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query, and the recall measured on the sampled queries."""

    visits: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``rows`` of ``(key, vec_id, vector, leaf)``, with their tree and leaf sizes."""

    rows: DataFrame
    dimension: int
    tree: KMeansTree
    leaf_sizes: np.ndarray

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.95,
        sample_size: int = 256,
    ) -> Calibration:
        """Increase the probe count until up to ``sample_size`` queries reach ``target_recall``."""
        sample = bounded_sample(
            _filter_valid_vectors(queries, self.dimension), sample_size
        ).toArrow()
        sample = sample.append_column("key", pa.array(np.arange(len(sample))))
        ground_truth = self._scan(sample, k).toArrow()
        if not len(ground_truth):
            return Calibration(1, 1.0)
        probe_orders = [
            list(self.tree.best_bins(vector))
            for vector in _to_matrix(sample, self.dimension)
        ]
        probe_ranks = np.argsort(probe_orders)[
            ground_truth["key"].to_numpy(), ground_truth["leaf"].to_numpy()
        ]
        num_probes = 1
        while (recall := np.mean(probe_ranks < num_probes)) < min(target_recall, 1):
            num_probes = math.ceil(num_probes * _EXPANSION_FACTOR)
        return Calibration(min(num_probes, self.tree.leaf_count), float(recall))

    def search(
        self,
        queries: DataFrame,
        k: int,
        num_probes: int,
        rows_per_cell: int | None = None,
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours in its ``num_probes`` best leaves.

        More leaves are probed if those hold too few vectors. A task gets about ``rows_per_cell``
        vectors, and at most about as many queries.
        """
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        balanced_size = max(
            int(self.leaf_sizes.sum()) // (2 * parallelism), _ROW_BATCH_SIZE
        )
        rows_per_cell = rows_per_cell or min(
            balanced_size, math.ceil(MAX_CELL_COMPONENTS / self.dimension)
        )
        leaf_slices = list(bounded_slices(self.leaf_sizes, rows_per_cell))
        leaf_to_region = get_segment_ids(
            lengths_to_offsets([leaves.stop - leaves.start for leaves in leaf_slices])
        )
        probes_df = materialize(
            self._probes(
                _filter_valid_vectors(queries, self.dimension),
                k,
                num_probes,
                leaf_to_region,
            )
        )
        queries_per_region = dict(probes_df.groupBy("region").count().collect())
        region_rows = [
            (
                region,
                range(leaves.start, leaves.stop),
                math.ceil(self.leaf_sizes[leaves].sum() / rows_per_cell),
                math.ceil(queries_per_region.get(region, 0) / rows_per_cell),
            )
            for region, leaves in enumerate(leaf_slices)
        ]
        # One row per region or leaf, so size is bounded by the tree's sample, not the full dataset.
        regions_df = create_literal_df(
            queries.sparkSession, region_rows, _REGION_SCHEMA
        ).where("cells * blocks > 0")
        leaves_df = regions_df.selectExpr(
            "explode(leaves) AS leaf", "region", "cells", "blocks"
        )
        blocks_df = probes_df.join(
            broadcast(regions_df.drop("leaves")), "region"
        ).selectExpr(
            *probes_df.columns,
            "explode(sequence(0, cells - 1)) AS cell",
            "pmod(xxhash64(key), blocks) AS block",
        )
        cells_df = self.rows.join(broadcast(leaves_df), "leaf").selectExpr(
            "vec_id",
            "vector",
            "leaf",
            # Both sides get region from the same DataFrame; the alias lets Spark disambiguate them.
            "region AS region",
            "pmod(xxhash64(key), cells) AS cell",
            "explode(sequence(0, blocks - 1)) AS block",
        )
        dimension = self.dimension

        def search_cell(block: pa.Table, cell: pa.Table) -> pa.Table:
            return _search_cell(block, cell.sort_by("leaf"), dimension, k)

        group_keys = ("region", "cell", "block")
        cogrouped = blocks_df.groupBy(*group_keys).cogroup(
            cells_df.groupBy(*group_keys)
        )
        nearest_df = _rank_candidates(
            cogrouped.applyInArrow(search_cell, from_arrow_schema(_CANDIDATE_SCHEMA)), k
        )
        return nearest_df.select("query_id", "rank", "vec_id", "distance")

    def _probes(
        self, queries: DataFrame, k: int, num_probes: int, leaf_to_region: np.ndarray
    ) -> DataFrame:
        """Return one row per query and probed *region* (leaf range), with the leaves to probe."""
        index_broadcast = CachedBroadcast(
            queries.sparkSession, (self.tree, self.leaf_sizes.tolist(), leaf_to_region)
        )
        dimension = self.dimension

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tree, leaf_sizes, regions = index_broadcast.value
            for block in (
                chunk for batch in batches for chunk in _parts(batch, _QUERY_BATCH_SIZE)
            ):
                probe_lists = [
                    _select_probe_leaves(tree, leaf_sizes, query, k, num_probes)
                    for query in _to_matrix(block, dimension)
                ]
                yield _group_probes_by_region(block, probe_lists, regions)

        keyed_df = queries.withColumn("key", monotonically_increasing_id())
        return keyed_df.mapInArrow(
            route_queries, f"{keyed_df.schema.toDDL()}, region int, leaves array<int>"
        )

    def _scan(self, queries: pa.Table, k: int) -> DataFrame:
        """Find the exact neighbours of a bounded set of queries by brute-force scan."""
        queries_broadcast = CachedBroadcast(self.rows.sparkSession, queries)
        dimension = self.dimension

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_vectors = _to_matrix(queries_broadcast.value, dimension)
            for rows in (
                chunk for batch in batches for chunk in _parts(batch, _ROW_BATCH_SIZE)
            ):
                sq_distances = squared_distances(
                    query_vectors, _to_matrix(rows, dimension)
                )
                yield from _refine_nearest(
                    queries_broadcast.value, rows, sq_distances, dimension, k
                ).to_batches()

        return _rank_candidates(
            self.rows.mapInArrow(scan_partition, from_arrow_schema(_CANDIDATE_SCHEMA)),
            k,
        )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, target_recall: float = 0.95
) -> DataFrame:
    """Return the approximate ``k`` nearest ``vectors`` for each row of ``queries``.

    Both inputs need ``vec_id`` and ``embedding``. The result has ``query_id``, a one-based
    ``rank``, ``vec_id`` and the exact ``distance``. Ties go to the smaller id, and a query never
    matches a row with its own id. Neither input is deduplicated. A row is skipped if its id is
    null, or if its vector is null, all zeros, has a null or non-finite component, or differs from
    the most common length in ``vectors``. Other columns are ignored, and empty input gives an
    empty result.
    """
    index = build_index(vectors)
    calibration = index.calibrate(queries, k, target_recall)
    log.info("%s of %d leaves", calibration, index.tree.leaf_count)
    return index.search(queries, k, calibration.visits)


def build_index(
    vectors: DataFrame,
    sample_size: int = 50_000,
    branching_factor: int = 16,
    leaf_size: int = 64,
) -> VectorIndex:
    """Fit a k-means tree on a sample and assign every vector to a leaf.

    The sample is capped at ``sample_size`` vectors and ``MAX_SAMPLE_COMPONENTS`` total components.
    """
    length_counts_df = (
        _filter_valid_vectors(vectors).groupBy(F.size("vector").alias("length")).count()
    )
    most_common = length_counts_df.orderBy(desc("count"), "length").first()
    dimension = most_common.length if most_common else 1
    valid_df = _filter_valid_vectors(vectors, dimension)
    sample_size = min(sample_size, math.ceil(MAX_SAMPLE_COMPONENTS / dimension))
    sample = _to_matrix(bounded_sample(valid_df, sample_size).toArrow(), dimension)
    tree = KMeansTree(sample, branching_factor, leaf_size)
    tree_broadcast = CachedBroadcast(vectors.sparkSession, tree)

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "leaf", tree_broadcast.value.assign(_to_matrix(batch, dimension))
            )

    assigned_df = valid_df.mapInArrow(
        assign_leaves, f"{valid_df.schema.toDDL()}, leaf int"
    )
    indexed_df = materialize(
        assigned_df.withColumn("key", monotonically_increasing_id())
    )
    counts = indexed_df.groupBy("leaf").count().toArrow()
    leaf_sizes = np.zeros(tree.leaf_count, np.int64)
    leaf_sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
    return VectorIndex(indexed_df, dimension, tree, leaf_sizes)


def _filter_valid_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    """Keep rows with an id and a finite, non-zero vector, of length ``dimension`` if given.

    Vectors are stored and shuffled in their input type, and upcast only to compute distances.
    """
    valid_df = (
        vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector")
        .where("vec_id IS NOT NULL AND exists(vector, x -> x != 0)")
        .where("forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))")
    )
    return (
        valid_df if dimension is None else valid_df.where(F.size("vector") == dimension)
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    components = pa.table(rows)["vector"].combine_chunks().flatten()
    return components.cast(pa.float64()).to_numpy().reshape(-1, dimension)


def _parts(
    rows: pa.Table | pa.RecordBatch, size: int
) -> Iterator[pa.Table | pa.RecordBatch]:
    return (rows.slice(start, size) for start in range(0, len(rows), size))


def _select_probe_leaves(
    tree: KMeansTree, leaf_sizes: list[int], query: np.ndarray, k: int, num_probes: int
) -> list[int]:
    """Return the sorted leaves to probe, covering ``k`` rows plus a self-match where possible."""
    leaves, num_rows = [], 0
    for leaf in tree.best_bins(query):
        leaves.append(leaf)
        num_rows += leaf_sizes[leaf]
        if len(leaves) >= num_probes and num_rows > k:
            break
    return sorted(leaves)


def _group_probes_by_region(
    block: pa.RecordBatch, probe_lists: list[list[int]], leaf_to_region: np.ndarray
) -> pa.RecordBatch:
    leaves = np.concatenate(probe_lists).astype(np.int32)
    query_indices = get_segment_ids(lengths_to_offsets(list(map(len, probe_lists))))
    regions = leaf_to_region[leaves]
    starts = np.flatnonzero(
        np.diff(query_indices, prepend=-1) | np.diff(regions, prepend=-1)
    )
    grouped_leaves = pa.ListArray.from_arrays(np.append(starts, len(leaves)), leaves)
    probes = block.take(query_indices[starts]).append_column(
        "region", regions[starts].astype(np.int32)
    )
    return probes.append_column("leaves", grouped_leaves)


def _search_cell(block: pa.Table, cell: pa.Table, dimension: int, k: int) -> pa.Table:
    """Search a cell, sorted by leaf, in batches, keeping a running top ``k`` for each query."""
    query_indices, probed_leaves = _get_query_leaf_pairs(block)
    top_k = _CANDIDATE_SCHEMA.empty_table()
    for rows in _parts(cell, _ROW_BATCH_SIZE):
        active_queries = block.take(
            np.unique(query_indices[np.isin(probed_leaves, rows["leaf"].to_numpy())])
        )
        candidates = [
            _search_leaves(chunk, rows, dimension, k)
            for chunk in _parts(active_queries, _QUERY_BATCH_SIZE)
        ]
        top_k = _select_top_k(pa.concat_tables([top_k, *candidates]), k)
    return top_k


def _get_query_leaf_pairs(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of query indices within the block and the leaves they probe."""
    probe_lists = block["leaves"].combine_chunks()
    return (
        get_segment_ids(lengths_to_offsets(probe_lists.value_lengths())),
        probe_lists.flatten().to_numpy(),
    )


def _search_leaves(block: pa.Table, cell: pa.Table, dimension: int, k: int) -> pa.Table:
    """Compare each leaf's vectors with only the queries that probe it."""
    query_vectors = _to_matrix(block, dimension)
    cell_vectors = _to_matrix(cell, dimension)
    query_indices, probed_leaves = _get_query_leaf_pairs(block)
    sq_distances = np.full((len(block), len(cell)), np.inf)
    leaf_groups = np.unique(
        cell["leaf"].to_numpy(), return_index=True, return_counts=True
    )
    for leaf, start, size in zip(*leaf_groups):
        queries = query_indices[probed_leaves == leaf]
        rows = slice(start, start + size)
        sq_distances[queries, rows] = squared_distances(
            query_vectors[queries], cell_vectors[rows]
        )
    return _refine_nearest(block, cell, sq_distances, dimension, k)


def _refine_nearest(
    block: pa.Table, cell: pa.Table, sq_distances: np.ndarray, dimension: int, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest rows from approximate squared distances (inf if skipped).

    Distances up to the ``k``-th, plus a rounding tolerance, are recomputed directly so that
    floating-point error in the approximation does not affect tie-breaking.
    """
    query_vectors = _to_matrix(block, dimension)
    cell_vectors = _to_matrix(cell, dimension)
    query_ids = block["vec_id"].to_numpy()
    vec_ids = cell["vec_id"].to_numpy()
    sq_distances[query_ids[:, None] == vec_ids] = np.inf
    kth = (
        np.partition(sq_distances, k - 1, axis=1)[:, k - 1] if len(cell) > k else np.inf
    )
    threshold = kth + 1e-9 * (np.abs(kth) + np.square(query_vectors).sum(axis=1))
    query_indices, row_indices = np.nonzero(
        (sq_distances <= threshold[:, None]) & (sq_distances < np.inf)
    )
    distances = np.empty(len(query_indices))
    for start in range(0, len(query_indices), _PAIR_BATCH_SIZE):
        chunk = slice(start, start + _PAIR_BATCH_SIZE)
        distances[chunk] = np.sqrt(
            np.square(
                query_vectors[query_indices[chunk]] - cell_vectors[row_indices[chunk]]
            ).sum(axis=1)
        )
    keys = block["key"].to_numpy()
    leaves = cell["leaf"].to_numpy()
    columns = [
        keys[query_indices],
        query_ids[query_indices],
        vec_ids[row_indices],
        leaves[row_indices],
        distances,
    ]
    return _select_top_k(pa.table(columns, schema=_CANDIDATE_SCHEMA), k)


def _select_top_k(candidates: pa.Table, k: int) -> pa.Table:
    ordered = candidates.sort_by(
        [(name, "ascending") for name in ("key", "distance", "vec_id")]
    )
    keys = ordered["key"].to_numpy()
    return ordered.filter(np.arange(len(keys)) - np.searchsorted(keys, keys) < k)


def _rank_candidates(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("key").orderBy("distance", "vec_id"))
    return candidates_df.withColumn("rank", rank).where(col("rank") <= k)
