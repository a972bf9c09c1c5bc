"""Find sensors with overlapping cohorts using tiled matrix products instead of a pairwise join.

Sensors belong to weighted *cohorts*, and two sensors are linked if the total weight of their shared
cohorts reaches a threshold. Sensors with similar cohorts are sorted together and split into *tiles*,
and a cohort's members in a tile are encoded as one bitmap. A cohort therefore produces one row per
pair of tiles it spans, not per pair of sensors. All overlaps within a tile pair come from one matrix
product, and each task emits only the link count per sensor and a spanning set of links.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadflow.functions.expressions import named_columns
from roadflow.functions.udfs import collect_in_order, register_pickle_by_value
from roadflow.operators.ordering import running_totals
from roadflow.sources.workspace import materialize

TILE_SENSORS = 512

_WORD_BITS = 64
_COHORTS_AT_ONCE = 256
_COHORTS_PER_TASK = 100_000
_TILES = ["tile", "other_tile"]


def find_spanning_links(
    members: DataFrame, min_weight: int, tile_size: int = TILE_SENSORS
) -> DataFrame:
    """Return rows of ``sensor_id``, a connected ``partner`` and a partial ``links`` count.

    ``members`` has one row per ``cohort`` and ``sensor_id``, with the cohort's ``weight`` and
    ``twins``, the number of identical sensors that the sensor represents. The partner edges give the
    same connected components as the full set of links. Summing ``links`` per sensor gives the number
    of sensors it is linked to, including itself and its duplicates.
    """
    register_pickle_by_value()
    positions = materialize(_assign_tile_positions(members, min_weight, tile_size))
    bitmaps = materialize(
        _build_bitmaps(members.join(positions.drop("twins"), "sensor_id"), tile_size)
    )
    other_bitmaps = bitmaps.selectExpr(
        "cohort", "tile AS other_tile", "bitmap AS other_bitmap"
    )
    bitmap_pairs = bitmaps.join(other_bitmaps, "cohort").filter("tile <= other_tile")
    # Prune tile pairs below the weight threshold, and split those with many cohorts across tasks.
    candidate_pairs = (
        bitmap_pairs.groupBy(_TILES)
        .agg(
            *named_columns(
                total="sum(weight)", tasks=f"ceil(count(*) / {_COHORTS_PER_TASK})"
            )
        )
        .filter(f"total >= {min_weight}")
    )

    def compute_overlaps(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        overlaps = _compute_overlap_matrix(batches, tile_size, min_weight).tobytes()
        yield pa.record_batch(
            {"tile": [key[0]], "other_tile": [key[1]], "overlaps": [overlaps]}
        )

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _find_tile_pair_links(batches, tile_size, min_weight)

    tile_sensors = positions.groupBy("tile").agg(
        *named_columns(
            ids=collect_in_order("sensor_id", "seat"),
            twins=collect_in_order("twins", "seat"),
        )
    )
    return (
        bitmap_pairs.join(materialize(candidate_pairs), _TILES)
        .select(
            *_TILES,
            "weight",
            "bitmap",
            "other_bitmap",
            *named_columns(task="pmod(hash(cohort), tasks)"),
        )
        .groupBy(*_TILES, "task")
        .applyInArrow(
            compute_overlaps, "tile bigint, other_tile bigint, overlaps binary"
        )
        .join(tile_sensors, "tile")
        .join(tile_sensors.toDF("other_tile", "other_ids", "other_twins"), "other_tile")
        .groupBy(_TILES)
        .applyInArrow(find_links, "sensor_id bigint, partner bigint, links bigint")
    )


def _assign_tile_positions(
    members: DataFrame, min_weight: int, tile_size: int
) -> DataFrame:
    """Assign a ``tile`` and a position in it (``seat``) to each sensor that could have a link.

    Sensors are sorted by a weighted MinHash of their cohorts. The more two sensors overlap, the
    more likely they are to share the same hash.
    """
    weighted_hash = (
        f"-ln((shiftrightunsigned(xxhash64(cohort), 12) + 0.5D) / {2**52}) / weight"
    )
    sensors = (
        members.groupBy("sensor_id", "twins")
        .agg(*named_columns(held="sum(weight)", draw=f"min({weighted_hash})", one="1L"))
        .filter(f"held >= {min_weight}")
    )
    position = named_columns(
        tile=f"total_before div {tile_size}", seat=f"int(total_before % {tile_size})"
    )
    ranked = running_totals(sensors, [], ["draw", "sensor_id"], "one")
    return ranked.select("sensor_id", "twins", *position)


def _build_bitmaps(tiled_members: DataFrame, tile_size: int) -> DataFrame:
    words = (
        f"bit_or(if(seat div {_WORD_BITS} = {word}, shiftleft(1L, seat % {_WORD_BITS}), 0L))"
        for word in range(-(-tile_size // _WORD_BITS))
    )
    return tiled_members.groupBy("cohort", "weight", "tile").agg(
        *named_columns(bitmap=f"array({', '.join(words)})")
    )


def _compute_overlap_matrix(
    batches: Iterator[pa.RecordBatch], tile_size: int, min_weight: int
) -> np.ndarray:
    """Compute the shared weight of each sensor pair across two tiles, capped at ``min_weight``."""

    def unpack_bitmaps(bitmaps: pa.ListArray) -> np.ndarray:
        packed = bitmaps.flatten().to_numpy().view(np.uint8).reshape(len(bitmaps), -1)
        return np.unpackbits(packed, axis=1, count=tile_size, bitorder="little").astype(
            np.float32
        )

    overlaps = np.zeros((tile_size, tile_size), np.float32)
    for batch in batches:
        for offset in range(0, len(batch), _COHORTS_AT_ONCE):
            cohorts = batch.slice(offset, _COHORTS_AT_ONCE)
            weights = np.minimum(cohorts["weight"].to_numpy(), min_weight).astype(
                np.float32
            )
            overlaps += (
                unpack_bitmaps(cohorts["bitmap"]).T
                * weights
                @ unpack_bitmaps(cohorts["other_bitmap"])
            )
    return np.minimum(overlaps, min_weight).astype(np.min_scalar_type(min_weight))


def _find_tile_pair_links(
    batches: Iterator[pa.RecordBatch], tile_size: int, min_weight: int
) -> pa.RecordBatch:
    """Sum a tile pair's partial overlap matrices and return the links of the sensors in both tiles."""
    overlaps = np.zeros(tile_size * tile_size, np.int64)
    for batch in batches:
        for partial in batch["overlaps"]:
            overlaps += np.frombuffer(
                partial.as_buffer(), np.min_scalar_type(min_weight)
            )
    ids, sensor_counts, other_ids, other_sensor_counts = (
        batch[name][0].values.to_numpy()
        for name in ("ids", "twins", "other_ids", "other_twins")
    )
    adjacency = (
        overlaps.reshape(tile_size, -1)[: len(ids), : len(other_ids)] >= min_weight
    )
    # A tile paired with itself already has each link in both directions, so avoid double counting.
    is_self_pair = batch["tile"][0] == batch["other_tile"][0]
    roots = np.concatenate(_find_component_roots(adjacency))
    columns = {
        "sensor_id": np.concatenate([ids, other_ids]),
        "partner": ids[roots],
        "links": np.concatenate(
            [
                adjacency @ other_sensor_counts,
                sensor_counts @ adjacency * (not is_self_pair),
            ]
        ),
    }
    return pa.record_batch(columns).filter(roots >= 0)


def _find_component_roots(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with the lowest row index in its component, or -1 if it has no links."""
    row_roots, column_roots = (np.full(size, -1) for size in adjacency.shape)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [root] if row_roots[root] < 0 else []
        while len(frontier):
            row_roots[frontier] = root
            new_columns = adjacency[frontier].any(axis=0) & (column_roots < 0)
            column_roots[new_columns] = root
            frontier = np.flatnonzero(
                adjacency[:, new_columns].any(axis=1) & (row_roots < 0)
            )
    return row_roots, column_roots
