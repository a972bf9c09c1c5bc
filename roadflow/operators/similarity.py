"""Approximate nearest-neighbour search over sensors' normalised daily flow profiles (shapes).

Several random-projection trees (Dasgupta and Freund, 2008) each partition the shapes into
equal-sized cells, which are searched exhaustively. Nearest-neighbour descent (Dong et al., 2011)
then finds missed neighbours by comparing each shape's neighbours with each other until convergence.
Both steps compare each shape with a fixed number of others, so the cost is linear rather than
quadratic in the number of sensors. Recall is estimated against the exact neighbours of a sample of
shapes, and more trees are added until it meets the target.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, posexplode, xxhash64

from roadflow.functions.clock import hour_of_day
from roadflow.functions.expressions import named_columns
from roadflow.functions.udfs import collect_in_order, register_pickle_by_value
from roadflow.operators.series import HOURS_PER_DAY
from roadflow.sources.workspace import materialize

# Round so that shapes differing only by floating-point summation order compare equal.
_SHAPE_DECIMALS = 10
# The top levels of each tree are fitted on a sample and serialised with every task (under 1 MB).
# They partition the shapes into regions, which each task then splits further.
_MAX_SHARED_LEVELS = 12
_LOCAL_LEVELS = 3
_SAMPLE_PER_REGION = 16
# Extra candidates kept per shape, because they help the descent find the true neighbours.
_SPARE_NEIGHBOURS = 15
# The descent has converged when an iteration changes at most this fraction of the top-k neighbours.
_SETTLED_SHARE = 0.03
# Target recall at which the search stops, and the number of shapes sampled to estimate it.
_TARGET_SHARE, _PROBES = 0.95, 512
_ROWS_AT_ONCE = 512

_LINKS = "sensor_id bigint, neighbour_id bigint, distance double"


def daily_shapes(hours: DataFrame) -> DataFrame:
    """Return each sensor's 24 hour-of-day mean flows, normalised by their mean.

    Sensors without data for every hour of the day are dropped.
    """
    shape_sql = f"transform(flows, flow -> round(flow / level, {_SHAPE_DECIMALS}))"
    return (
        hours.groupBy("sensor_id", hour_of_day("window_start").alias("hour_of_day"))
        .agg(*named_columns(flow="avg(flow)"))
        .groupBy("sensor_id")
        .agg(
            *named_columns(
                flows=collect_in_order("flow", "hour_of_day"), level="avg(flow)"
            )
        )
        .filter(f"size(flows) = {HOURS_PER_DAY}")
        .select("sensor_id", *named_columns(shape=shape_sql))
    )


def find_nearest_sensors(
    shapes: DataFrame, count: int = 5, cell_size: int = 1024, num_trees: int = 6
) -> DataFrame:
    """Find each sensor's ``count`` nearest neighbours by shape, breaking ties by smaller id.

    With more than ``cell_size`` distinct shapes the search is approximate: up to about 5% of the
    neighbours may be replaced by slightly farther ones. Reported distances are always exact.
    """
    if cell_size < 4 or num_trees < 1:
        raise ValueError("The search needs a tree, and cells of at least 4 shapes")
    register_pickle_by_value()
    shapes = materialize(shapes)
    # Deduplicate identical shapes, using the smallest sensor id as the group's representative.
    # Only the count + 1 smallest ids in a group can be returned as neighbours.
    points = materialize(
        shapes.groupBy("shape").agg(*named_columns(sensor_id="min(sensor_id)"))
    )
    representatives_df = points.withColumnRenamed("sensor_id", "stand_in")
    members_df = materialize(shapes.join(representatives_df, "shape").drop("shape"))
    eligible_df = _top_n_per_group(members_df, count + 1, ["stand_in"], ["sensor_id"])

    self_links = points.selectExpr("sensor_id", "sensor_id", "0D")
    shape_links = _find_nearest_shapes(points, count, cell_size, num_trees).union(
        self_links
    )
    candidates_df = shape_links.toDF("stand_in", "other", "distance").join(
        eligible_df.selectExpr("stand_in AS other", "sensor_id AS neighbour_id"),
        "other",
    )
    nearest_df = materialize(
        _top_n_per_group(
            candidates_df, count + 1, ["stand_in"], ["distance", "neighbour_id"]
        )
    )
    links = members_df.join(nearest_df.drop("place"), "stand_in").filter(
        "neighbour_id != sensor_id"
    )
    return _keep_nearest_links(links, count).select(
        "sensor_id", "place", "neighbour_id", "distance"
    )


def _top_n_per_group(
    rows: DataFrame, count: int, group_by: list[str], order_by: list[str]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(group_by).orderBy(order_by))
    return rows.withColumn("place", row_number).filter(f"place <= {count}")


def _keep_nearest_links(links: DataFrame, count: int) -> DataFrame:
    return _top_n_per_group(links, count, ["sensor_id"], ["distance", "neighbour_id"])


def _find_nearest_shapes(
    points: DataFrame, count: int, cell_size: int, num_trees: int
) -> DataFrame:
    """Return links from each distinct shape to its ``count`` approximate nearest neighbours."""
    size = points.count()
    max_candidates = count + _SPARE_NEIGHBOURS
    levels = _levels(size, cell_size)
    links = _select_candidates(
        _find_cell_neighbours(
            points, levels, cell_size, range(num_trees if levels else 1), max_candidates
        ),
        max_candidates,
    )
    exact_radii = _sample_exact_radii(points, count) if levels else None
    is_top_k = f"place <= {count}"
    next_seed = num_trees
    while levels:
        if (
            links.filter(f"is_new AND {is_top_k}").count()
            > _SETTLED_SHARE * count * size
        ):
            candidates = _refine_neighbours(links, points, max_candidates)
        elif _estimate_recall(links.filter(is_top_k), exact_radii) < _TARGET_SHARE:
            candidates = _find_cell_neighbours(
                points,
                levels,
                cell_size,
                range(next_seed, next_seed + num_trees),
                max_candidates,
            )
            next_seed += num_trees
        else:
            break
        links = _select_candidates(candidates, max_candidates, known=links)
    return links.filter(is_top_k).select("sensor_id", "neighbour_id", "distance")


def _select_candidates(
    candidates: DataFrame, max_candidates: int, known: DataFrame | None = None
) -> DataFrame:
    """Merge ``candidates`` with the ``known`` links, deduplicate and keep each shape's nearest.

    ``is_new`` is true for links that were not already in ``known``.
    """
    links = candidates.withColumn("is_new", lit(True))
    if known is not None:
        links = links.union(known.select(*candidates.columns, lit(False)))
    pairs = links.repartition("sensor_id").groupBy("sensor_id", "neighbour_id")
    deduplicated_df = pairs.agg(
        *named_columns(distance="min(distance)", is_new="bool_and(is_new)")
    )
    return materialize(_keep_nearest_links(deduplicated_df, max_candidates))


def _sample_exact_radii(points: DataFrame, count: int) -> DataFrame:
    """Compute the exact nearest-neighbour count and radius for a fixed-size sample of shapes."""
    probes = points.orderBy(xxhash64("sensor_id")).limit(_PROBES).toArrow()
    ids = probes["sensor_id"].to_numpy()
    shapes = _to_matrix(probes["shape"].combine_chunks())

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_ids = batch["sensor_id"].to_numpy()
            batch_shapes = _to_matrix(batch["shape"])
            distance_scores = (
                np.square(batch_shapes).sum(axis=1) - 2 * shapes @ batch_shapes.T
            )
            k = min(count + 1, len(batch))
            src = np.repeat(np.arange(len(ids)), k)
            dst = np.argpartition(distance_scores, k - 1)[:, :k].ravel()
            yield _build_link_batch(
                ids[src], batch_ids[dst], shapes[src], batch_shapes[dst]
            )

    exact_links = _keep_nearest_links(
        points.mapInArrow(brute_force_search, _LINKS).filter(
            "neighbour_id != sensor_id"
        ),
        count,
    )
    return materialize(
        exact_links.groupBy("sensor_id").agg(
            *named_columns(reach="max(distance)", due="count(*)")
        )
    )


def _estimate_recall(links: DataFrame, exact_radii: DataFrame) -> float:
    hits_df = links.join(exact_radii, "sensor_id").filter(
        "distance <= reach * (1 + 1e-9)"
    )
    return hits_df.count() / exact_radii.selectExpr("sum(due)").first()[0]


def _levels(size: int, cell_size: int) -> int:
    """Return the tree depth needed to split ``size`` shapes into cells of at most ``cell_size``."""
    return math.ceil(math.log2(max(size / cell_size, 1)))


class _ProjectionTree:
    """Random-projection tree of depth ``levels``.

    Each node splits its points at their median projection onto the line through two of them.
    """

    def __init__(self, points: np.ndarray, levels: int, seed: int):
        rng = np.random.default_rng(seed)
        self._levels = levels
        self._directions = np.zeros((1 << levels, points.shape[1]))
        self._medians = np.zeros(1 << levels)
        points_by_node = {1: points}
        for node in range(1, 1 << levels):
            subset = points_by_node.pop(node)
            if len(subset) > 1:
                point_a, point_b = rng.choice(subset, 2, replace=False)
                # Jitter the direction to avoid ties between points on a grid.
                jitter = rng.normal(
                    0, 0.01 * np.abs(point_a - point_b).max(), len(point_a)
                )
                self._directions[node] = point_a - point_b + jitter
                self._medians[node] = np.median(subset @ self._directions[node])
            is_right = subset @ self._directions[node] > self._medians[node]
            points_by_node |= {
                2 * node: subset[~is_right],
                2 * node + 1: subset[is_right],
            }

    def leaves(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int32)
        for _ in range(self._levels):
            projections = np.einsum("ij,ij->i", points, self._directions[node])
            node = 2 * node + (projections > self._medians[node])
        return node


def _find_cell_neighbours(
    points: DataFrame, levels: int, cell_size: int, seeds: range, max_candidates: int
) -> DataFrame:
    """Build one tree per seed and link each shape to the ``max_candidates`` nearest in its cell."""
    shared_levels = min(max(levels - _LOCAL_LEVELS, 0), _MAX_SHARED_LEVELS)
    sample_df = points.orderBy(xxhash64("shape")).limit(
        _SAMPLE_PER_REGION << shared_levels
    )
    sample = _to_matrix(sample_df.toArrow()["shape"].combine_chunks())
    shared_trees = [_ProjectionTree(sample, shared_levels, seed) for seed in seeds]

    def assign_regions(shapes: pa.Array) -> pa.Array:
        leaves = np.column_stack(
            [tree.leaves(_to_matrix(shapes)) for tree in shared_trees]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(shapes) + 1) * len(seeds), leaves.ravel()
        )

    def search(key: tuple, region: pa.Table) -> pa.Table:
        return _search_region(
            region.sort_by("sensor_id"),
            seeds[key[0].as_py()],
            cell_size,
            max_candidates,
        )

    tree_regions = posexplode(arrow_udf(assign_regions, "array<int>")("shape")).alias(
        "tree", "region"
    )
    # This stage is CPU-heavy for its input size, so set the partition count explicitly.
    num_partitions = min(
        len(seeds) << shared_levels,
        4 * points.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned_df = points.select("*", tree_regions).repartition(
        num_partitions, "tree", "region"
    )
    return partitioned_df.groupBy("tree", "region").applyInArrow(search, _LINKS)


def _search_region(
    region: pa.Table, seed: int, cell_size: int, max_candidates: int
) -> pa.Table:
    ids = region["sensor_id"].to_numpy()
    shapes = _to_matrix(region["shape"].combine_chunks())
    cells = _ProjectionTree(shapes, _levels(len(ids), cell_size), seed).leaves(shapes)
    order = np.argsort(cells, kind="stable")
    link_batches = []
    for members in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1):
        sq_distances = _squared_distances(shapes[members])
        np.fill_diagonal(sq_distances, np.inf)
        k = min(max_candidates, len(members) - 1)
        src = np.repeat(members, k)
        dst = members[np.argpartition(sq_distances, k)[:, :k].ravel()]
        link_batches.append(
            _build_link_batch(ids[src], ids[dst], shapes[src], shapes[dst])
        )
    return pa.Table.from_batches(link_batches)


def _refine_neighbours(
    links: DataFrame, points: DataFrame, max_candidates: int
) -> DataFrame:
    """Find closer links within each shape's neighbourhood (its forward and reverse neighbours).

    A shape with many reverse neighbours is split into several buckets (``circle``), each holding
    all of its forward neighbours and a subset of the reverse ones.
    """
    by_neighbour = links.groupBy(col("neighbour_id").alias("centre"))
    bucket_counts_df = materialize(
        by_neighbour.agg(*named_columns(circles=f"ceil(count(*) / {max_candidates})"))
    )
    forward_links = (
        links.selectExpr("sensor_id AS centre", "neighbour_id AS sensor_id", "is_new")
        .join(bucket_counts_df, "centre", "left")
        .withColumn("circle", expr("explode(sequence(0, coalesce(circles, 1) - 1))"))
    )
    reverse_links = (
        links.selectExpr("neighbour_id AS centre", "sensor_id", "is_new")
        .join(bucket_counts_df, "centre")
        .withColumn("circle", expr("pmod(hash(sensor_id), circles)"))
    )
    radius_sql = f"if(count(*) < {max_candidates}, double('Infinity'), max(distance))"
    radii_df = links.groupBy("sensor_id").agg(*named_columns(reach=radius_sql))
    points_with_radii = points.join(radii_df, "sensor_id", "left").fillna(
        math.inf, "reach"
    )
    neighbourhoods_df = (
        forward_links.union(reverse_links)
        .groupBy("centre", "circle", "sensor_id")
        .agg(*named_columns(is_new="bool_or(is_new)"))
        .join(materialize(points_with_radii), "sensor_id")
        .groupBy("centre", "circle")
        .agg(
            *named_columns(
                members="collect_list(struct(sensor_id, is_new, reach, shape))"
            )
        )
    )
    return neighbourhoods_df.select("members").mapInArrow(
        _compare_neighbourhoods, _LINKS
    )


def _compare_neighbourhoods(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield candidate links from pairwise comparisons within each neighbourhood.

    Neighbourhoods are padded to equal size so that many are compared in one matrix multiplication.
    """
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_ONCE):
            neighbourhoods = batch["members"][start : start + _ROWS_AT_ONCE]
            *scalars, shapes = neighbourhoods.flatten().flatten()
            ids, is_new, radii = (
                column.to_numpy(zero_copy_only=False) for column in scalars
            )
            shapes = _to_matrix(shapes)
            sizes = neighbourhoods.value_lengths().to_numpy()
            is_member = np.arange(sizes.max()) < sizes[:, None]
            indices = np.cumsum(is_member).reshape(is_member.shape) - 1
            is_closer = (
                _squared_distances(shapes[indices])
                <= np.square(radii[indices])[:, :, None]
            )
            is_closer &= is_new[indices][:, :, None] | is_new[indices][:, None, :]
            is_closer &= is_member[:, :, None] & is_member[:, None, :]
            is_closer &= ~np.eye(sizes.max(), dtype=bool)
            neighbourhood_idx, src_pos, dst_pos = np.nonzero(is_closer)
            src = indices[neighbourhood_idx, src_pos]
            dst = indices[neighbourhood_idx, dst_pos]
            yield _build_link_batch(ids[src], ids[dst], shapes[src], shapes[dst])


def _build_link_batch(
    ids: np.ndarray,
    neighbour_ids: np.ndarray,
    shapes: np.ndarray,
    neighbour_shapes: np.ndarray,
) -> pa.RecordBatch:
    distances = np.linalg.norm(shapes - neighbour_shapes, axis=1)
    return pa.record_batch(
        {"sensor_id": ids, "neighbour_id": neighbour_ids, "distance": distances}
    )


def _to_matrix(shapes: pa.ListArray) -> np.ndarray:
    return shapes.flatten().to_numpy().reshape(-1, HOURS_PER_DAY)


def _squared_distances(shapes: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between shapes along the second-to-last axis.

    Shapes are centred first to limit floating-point cancellation when they are nearly identical.
    """
    centred = shapes - shapes[..., :1, :]
    sq_norms = np.square(centred).sum(axis=-1)
    return (
        sq_norms[..., :, None]
        + sq_norms[..., None, :]
        - 2 * centred @ centred.swapaxes(-1, -2)
    )
