"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2014)."""

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np

_ROOT = 0
_LLOYD_ITERATIONS = 10


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between the rows of ``left`` and ``right``.

    Uses a single matrix product and is exact up to floating-point rounding.
    """
    distances = left @ right.T
    distances *= -2
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    distances += np.einsum("ij,ij->i", right, right)
    return distances


class KMeansTree:
    """Recursively splits a sample into at most ``branching`` clusters, down to ``leaf_size``.

    Leaves are numbered depth-first, so nearby leaf IDs correspond to nearby regions.
    """

    def __init__(
        self, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        self._branches: dict[int, tuple[int, np.ndarray]] = {}
        self._leaves: dict[int, int] = {}
        stack, num_nodes = [(_ROOT, sample)], 1
        while stack:
            node, points = stack.pop()
            centroids = _fit_kmeans(
                points, min(branching, -(-len(points) // leaf_size)), rng
            )
            if len(centroids) < 2:
                self._leaves[node] = len(self._leaves)
                continue
            self._branches[node] = num_nodes, centroids
            labels = _assign_clusters(points, centroids)
            stack += [
                (num_nodes + child, points[labels == child])
                for child in range(len(centroids))
            ]
            num_nodes += len(centroids)

    @property
    def leaf_count(self) -> int:
        return len(self._leaves)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf ID by following the nearest centroid at every level."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(_ROOT, np.arange(len(vectors)))]
        while stack:
            node, row_indices = stack.pop()
            if node in self._leaves:
                leaf_ids[row_indices] = self._leaves[node]
                continue
            first_child, centroids = self._branches[node]
            labels = _assign_clusters(vectors[row_indices], centroids)
            stack += [
                (first_child + child, row_indices[labels == child])
                for child in np.unique(labels)
            ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-bin-first order.

        Each descent follows the nearest child and pushes its siblings onto a priority queue. The
        next descent starts from the queued node closest to the query.
        """
        queue = [(0.0, _ROOT)]
        while queue:
            _, node = heapq.heappop(queue)
            while node in self._branches:
                first_child, centroids = self._branches[node]
                distances = np.square(centroids - query).sum(axis=1).tolist()
                (_, node), *siblings = sorted(zip(distances, count(first_child)))
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
            yield self._leaves[node]


def _assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return squared_distances(points, centroids).argmin(axis=1)


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run Lloyd's algorithm and return the centroids of the non-empty clusters."""
    if num_clusters < 2:
        return points[:0]
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        labels = _assign_clusters(points, centroids)
        membership = labels == np.unique(labels)[:, None]
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    return centroids[np.unique(_assign_clusters(points, centroids))]
