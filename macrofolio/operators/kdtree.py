"""A NumPy k-d tree for partitioning the plane into tiles and searching within a tile."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEARCH_LEAF_SIZE = 128


class KdTree:
    """A k-d tree whose leaves each hold at most ``leaf_size`` points, or only identical points.

    The leaves partition the whole plane, so any query point falls into exactly one leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self._splits: dict[int, tuple[int, float, int]] = {}
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            if (
                len(node_points) <= leaf_size
                or not (extent := np.ptp(node_points, axis=0)).any()
            ):
                continue
            axis = int(extent.argmax())
            values = np.sort(node_points[:, axis])
            split_value = max(values[len(values) // 2], values[values > values[0]][0])
            child = 2 * len(self._splits) + 1
            self._splits[node] = (axis, float(split_value), child)
            left_mask = node_points[:, axis] < split_value
            stack += [
                (child, node_points[left_mask]),
                (child + 1, node_points[~left_mask]),
            ]

    def reach(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the points whose search radius may overlap it."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if not len(indices):
                continue
            if node not in self._splits:
                yield node, indices
                continue
            axis, split_value, child = self._splits[node]
            offset = points[indices, axis] - split_value
            radius = radii[indices]
            stack += [
                (child, indices[offset < radius]),
                (child + 1, indices[offset >= -radius]),
            ]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf containing each point."""
        leaves = np.zeros(len(points), dtype=np.int64)
        for leaf, indices in self.reach(points, np.zeros(len(points))):
            leaves[indices] = leaf
        return leaves


def find_k_nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest points, nearest first.

    With fewer than ``k`` points, results are padded with index -1 and an infinite distance.
    """
    tree = KdTree(points, _SEARCH_LEAF_SIZE)
    indices_by_leaf = dict(tree.reach(points, np.zeros(len(points))))

    def search(radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nearest_indices = np.full((len(queries), k), -1)
        distances = np.full((len(queries), k), np.inf)
        for leaf, query_indices in tree.reach(queries, radii):
            offsets = queries[query_indices, None, :] - points[indices_by_leaf[leaf]]
            candidate_distances = np.hypot(offsets[..., 0], offsets[..., 1])
            point_indices = np.broadcast_to(
                indices_by_leaf[leaf], candidate_distances.shape
            )
            candidate_indices = np.hstack(
                [nearest_indices[query_indices], point_indices]
            )
            candidate_distances = np.hstack(
                [distances[query_indices], candidate_distances]
            )
            top_k = np.argsort(candidate_distances, axis=1, kind="stable")[:, :k]
            nearest_indices[query_indices] = np.take_along_axis(
                candidate_indices, top_k, axis=1
            )
            distances[query_indices] = np.take_along_axis(
                candidate_distances, top_k, axis=1
            )
        return nearest_indices, distances

    # Search each query's own leaf to bound its radius, then search all leaves within that radius.
    _, own_leaf_distances = search(np.zeros(len(queries)))
    return search(own_leaf_distances[:, -1])
