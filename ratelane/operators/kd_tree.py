"""The k-d tree that ``neighbours`` uses to partition space into regions and to search within a region.

Indexed points and queries are matrix rows, with NaN for a missing coordinate. The distance between two rows is
the mean squared scaled difference over the axes present in both.
"""

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

LEAF_SIZE = 32
# Batch sizes for traversing (query, node) pairs and for scanning (query, leaf) pairs.
# Together they bound memory use, regardless of the number of queries or their search radius.
PAIR_BATCH_SIZE = 1 << 13
LEAF_BATCH_SIZE = 256

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Matches(NamedTuple):
    """Parallel arrays of query row indices (``seeker``), matched point row indices and distances."""

    seeker: np.ndarray
    point: np.ndarray
    distance: np.ndarray


def nearest_matches(batches: Iterable[Matches], count: int) -> Matches:
    """Return the ``count`` nearest matches per query, sorted by distance, breaking ties by lowest point index."""
    empty = Matches(np.empty(0, int), np.empty(0, int), np.empty(0))
    query_idx, point_idx, distance = map(np.concatenate, zip(empty, *batches))
    order = np.lexsort((point_idx, distance, query_idx))
    order = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
        < count
    ]
    return Matches(query_idx[order], point_idx[order], distance[order])


def shrink_search_radius(
    radius: np.ndarray, nearest: Matches, count: int
) -> np.ndarray:
    """Cap the radius of each query that has ``count`` matches at the distance to its farthest match."""
    n_matches = np.bincount(nearest.seeker, minlength=len(radius))
    kth_distance = np.full(len(radius), np.inf)
    kth_distance[n_matches == count] = nearest.distance[
        np.cumsum(n_matches)[n_matches == count] - 1
    ]
    return np.minimum(radius, kth_distance)


class KdTree:
    """A k-d tree over points with the same null pattern, split at the median of the axis with the largest spread."""

    def __init__(self, points: np.ndarray, scales: np.ndarray):
        self.axes = np.flatnonzero(~np.isnan(points[0]))
        points, self.size, self.scales = (
            points[:, self.axes],
            len(points),
            scales[self.axes],
        )
        self.depth = max(len(points) // LEAF_SIZE, 1).bit_length() - 1
        self.cuts = []
        # Pad by repeating the first points so that all nodes on a level have the same size.
        slots = np.arange(-(-len(points) >> self.depth) << self.depth).reshape(1, -1)
        for _ in range(self.depth):
            rows = slots % len(points)
            half = slots.shape[1] // 2
            axis = (points[rows[:, :: half // 8]].std(axis=1) / self.scales).argmax(
                axis=1
            )
            values = points[rows, axis[:, None]]
            order = values.argpartition(half, axis=1)
            median = np.take_along_axis(values, order[:, [half]], axis=1)
            left_tie_fraction = (half - (values < median).sum(axis=1)) / (
                values == median
            ).sum(axis=1)
            self.cuts.append((axis, median[:, 0], left_tie_fraction))
            slots = np.take_along_axis(slots, order, axis=1).reshape(-1, half)
        self.leaves = slots
        # Coordinates indexed by (axis, leaf, slot), and the bounding box of each leaf.
        self.coordinates = points.T.take(slots % self.size, axis=1)
        self.low, self.high = self.coordinates.min(axis=2), self.coordinates.max(axis=2)

    def node_of(self, points: np.ndarray, depth: int, salts: np.ndarray) -> np.ndarray:
        """Return each point's node at ``depth``, using its salt in [0, 1) to break ties at a split evenly."""
        points, node = points[:, self.axes], np.zeros(len(points), int)
        for axis, median, left_tie_fraction in self.cuts[:depth]:
            values = points[np.arange(len(points)), axis[node]]
            frac = left_tie_fraction[node]
            tied = values == median[node]
            above = (values > median[node]) | (tied & (salts >= frac))
            salts = np.where(
                tied,
                np.where(
                    above, (salts - frac) / (1 - frac), salts / np.fmax(frac, 1e-300)
                ),
                salts,
            )
            node = 2 * node + above
        return node

    def nodes_within(
        self, queries: np.ndarray, radius: np.ndarray, depth: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield bounded batches of (query, node) pairs at ``depth`` whose node may hold a point within ``radius``."""
        queries = queries[:, self.axes]
        n_shared_axes = np.isfinite(queries).sum(axis=1)
        query_idx = np.flatnonzero(n_shared_axes)
        stack = [
            (
                0,
                query_idx,
                np.zeros(len(query_idx), int),
                np.zeros((len(query_idx), len(self.axes))),
            )
        ]
        while stack:
            level, query_idx, node, sq_offsets = stack.pop()
            if len(query_idx) > PAIR_BATCH_SIZE:
                stack += zip(
                    [level, level],
                    *(
                        np.array_split(array, 2)
                        for array in (query_idx, node, sq_offsets)
                    )
                )
            elif level == depth:
                yield query_idx, node
            else:
                axis, median, _ = self.cuts[level]
                offset = np.nan_to_num(
                    (queries[query_idx, axis[node]] - median[node])
                    / self.scales[axis[node]]
                )
                far_sq_offsets = sq_offsets.copy()
                far_sq_offsets[np.arange(len(node)), axis[node]] = offset * offset
                visit_far = (
                    sum(far_sq_offsets.T) / n_shared_axes[query_idx]
                    <= radius[query_idx]
                )
                near = 2 * node + (offset > 0)
                node, query_idx = np.concatenate(
                    [near, near[visit_far] ^ 1]
                ), np.concatenate([query_idx, query_idx[visit_far]])
                stack.append(
                    (
                        level + 1,
                        query_idx,
                        node,
                        np.concatenate([sq_offsets, far_sq_offsets[visit_far]]),
                    )
                )

    def nearest(
        self, queries: np.ndarray, count: int, radius: np.ndarray, reach_share: float
    ) -> Matches:
        """Find each query's nearest points within ``radius``, scanning its own leaf first and then nearby leaves.

        If its own leaf yields ``count`` matches, the traversal is limited to ``reach_share`` times the distance to
        the farthest of them.
        """
        all_idx = np.arange(len(queries))
        own_leaf = self.node_of(queries, self.depth, np.full(len(queries), 0.5))
        best = self._compare(queries, all_idx, own_leaf, radius, count)
        pruning_radius = shrink_search_radius(
            radius, best._replace(distance=best.distance * reach_share), count
        )
        for query_idx, leaf in self.nodes_within(queries, pruning_radius, self.depth):
            radius = shrink_search_radius(radius, best, count)
            near = (leaf != own_leaf[query_idx]) & (
                self._distance_to_box(queries, query_idx, leaf) <= radius[query_idx]
            )
            best = nearest_matches(
                [
                    best,
                    self._compare(queries, query_idx[near], leaf[near], radius, count),
                ],
                count,
            )
        return best

    def _distance_to_box(
        self, queries: np.ndarray, query_idx: np.ndarray, leaf: np.ndarray
    ) -> np.ndarray:
        """For each (query, leaf) pair, return a lower bound on the distance to any point in the leaf."""
        queries = queries[:, self.axes]
        per_axis = zip(queries.T.take(query_idx, axis=1), self.low, self.high)
        offsets = (
            np.fmax(np.fmax(low[leaf] - coord, coord - high[leaf]), 0)
            for coord, low, high in per_axis
        )
        return (
            self._summed_squares(offsets) / np.isfinite(queries).sum(axis=1)[query_idx]
        )

    def _summed_squares(self, differences: Iterable[np.ndarray]) -> np.ndarray:
        """Sum the squared scaled differences over all axes, ignoring NaNs."""
        return sum(
            np.fmax(np.square(difference / scale), 0)
            for difference, scale in zip(differences, self.scales)
        )

    def _compare(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        leaf: np.ndarray,
        radius: np.ndarray,
        count: int,
    ) -> Matches:
        """Scan the given (query, leaf) pairs and return the nearest matches within ``radius``."""
        queries, results = queries[:, self.axes], []
        for start in range(0, len(leaf), LEAF_BATCH_SIZE):
            batch_idx, leaves = (
                query_idx[start : start + LEAF_BATCH_SIZE],
                leaf[start : start + LEAF_BATCH_SIZE],
            )
            slots, per_axis = self.leaves[leaves], zip(
                self.coordinates, queries[batch_idx].T
            )
            squares = self._summed_squares(
                coords[leaves] - query_coords[:, None]
                for coords, query_coords in per_axis
            )
            with np.errstate(invalid="ignore"):
                distance = squares / np.isfinite(queries[batch_idx]).sum(
                    axis=1, keepdims=True
                )
            distance[slots >= self.size] = np.nan
            kth_distance = np.sort(distance, axis=1)[:, :count][:, -1]
            is_candidate = distance <= np.fmin(radius[batch_idx], kth_distance)[:, None]
            results.append(
                Matches(
                    batch_idx[is_candidate.nonzero()[0]],
                    slots[is_candidate],
                    distance[is_candidate],
                )
            )
        return nearest_matches(results, count)
