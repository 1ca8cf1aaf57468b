"""A task-local R-tree with best-first search for the highest inner products within a score window.

The tree is bulk-loaded with sort-tile-recursive (Leutenegger et al. 1997). Within a bounding box, each coordinate's
contribution to the inner product with a query is bounded by its two endpoints, which gives the box a score interval.
"""

import heapq
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from foldwise.functions import arrays
from foldwise.llm.vectors import NULL_ID_SENTINEL, select_exact_dtype

LEAF_CAPACITY = 256
FAN_OUT = 16
# Nearby queries share a priority queue, so one matrix multiplication expands a box for all of them.
QUERIES_PER_QUEUE = 512
LOWEST, HIGHEST = -(2**62), 2**62


def sort_tile_recursive(points: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Partition point indices into tiles of ``capacity``: sort into slabs on one axis, then each slab on the next."""
    tiles = []
    slabs = [(np.arange(len(points)), np.argsort(-points.std(axis=0), kind="stable"))]
    while slabs:
        indices, axes = slabs.pop()
        if (n_tiles := -(-len(indices) // capacity)) == 1:
            tiles.append(indices)
            continue
        indices = indices[np.argsort(points[indices, axes[0]], kind="stable")]
        slab_size = capacity * -(-n_tiles // math.ceil(n_tiles ** (1 / len(axes))))
        slabs += [
            (indices[chunk], axes[1:])
            for chunk in arrays.chunk_slices(len(indices), slab_size)
        ]
    return tiles[::-1]


class Boxes(NamedTuple):
    """One tree level: each bounding box's ``children`` in the level below, and its coordinate and label ranges."""

    children: list[np.ndarray]
    low: np.ndarray
    high: np.ndarray
    low_label: np.ndarray
    high_label: np.ndarray

    def packed(self, capacity: int) -> "Boxes":
        """Build the parent level, with up to ``capacity`` children per box."""
        tiles = sort_tile_recursive(self.low / 2 + self.high / 2, capacity)
        bounds = zip(self[1:], (np.min, np.max, np.min, np.max))
        return Boxes(
            tiles,
            *(
                np.array([agg(values[tile], axis=0) for tile in tiles])
                for values, agg in bounds
            ),
        )


@dataclass(frozen=True)
class QueryBatch:
    """Each query's point, ID and label, and a row of score windows from ``low`` to ``high``, both inclusive."""

    points: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    low: np.ndarray
    high: np.ndarray


class TopKResults:
    """The running top-k ``scores`` and ``ids`` per query and window. Empty slots have the score `LOWEST`."""

    def __init__(self, queries: QueryBatch, k: int):
        self.queries = queries
        self.k = k
        self.n_scored = 0
        self.scores = np.full((*queries.low.shape, k), LOWEST)
        self.ids = np.full((*queries.low.shape, k), NULL_ID_SENTINEL)

    def floor(self, query_idx: np.ndarray) -> np.ndarray:
        """Return the minimum qualifying score for each window. A tie with the k-th score can still win on ID."""
        return np.maximum(self.queries.low[query_idx], self.scores[query_idx, :, -1])

    def offer(
        self,
        query_idx: np.ndarray,
        scores: np.ndarray,
        is_allowed: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Merge a leaf's points into the top-k results. ``scores`` has one row per query and one column per point."""
        self.n_scored += scores.size
        floor = self.floor(query_idx)
        high = self.queries.high[query_idx]
        is_candidate = scores >= np.where(floor <= high, floor, HIGHEST).min(
            axis=1, keepdims=True
        )
        query, point = np.nonzero(is_candidate & is_allowed)
        hit_scores = scores[query, point]
        pair, window = np.nonzero(
            (hit_scores[:, None] >= floor[query]) & (hit_scores[:, None] <= high[query])
        )
        best_scores = self.scores.reshape(-1, self.k)
        best_ids = self.ids.reshape(-1, self.k)
        row = query_idx[query[pair]] * floor.shape[1] + window
        hit_scores = hit_scores[pair]
        ids = ids[point[pair]]
        is_better = (hit_scores > best_scores[row, -1]) | (ids < best_ids[row, -1])
        rows, n_new = np.unique(row[is_better], return_counts=True)
        hit_scores = np.r_[hit_scores[is_better], best_scores[rows].ravel()]
        ids = np.r_[ids[is_better], best_ids[rows].ravel()]
        order = np.lexsort(
            (ids, -hit_scores, np.r_[row[is_better], rows.repeat(self.k)])
        )
        top_k = order[arrays.positions_within_runs(n_new + self.k) < self.k].reshape(
            -1, self.k
        )
        best_scores[rows], best_ids[rows] = hit_scores[top_k], ids[top_k]


class RTree:
    """An R-tree over a non-empty set of integer points, each with an ID and an integer label."""

    def __init__(
        self,
        points: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
        leaf_points: int = LEAF_CAPACITY,
    ):
        self.points = points
        self.ids = ids
        self.labels = labels
        self.levels = [Boxes([], points, points, labels, labels).packed(leaf_points)]
        while len(self.levels) < 2 or len(self.levels[-1].children) > 1:
            self.levels.append(self.levels[-1].packed(FAN_OUT))

    def search(self, queries: QueryBatch, k: int, *, same_label: bool) -> TopKResults:
        """Return the k highest scores in each window, breaking ties by smaller ID.

        With ``same_label``, search points with the query's label but a different ID. Otherwise, search other labels.
        """
        results = TopKResults(queries, k)
        dtype = select_exact_dtype(queries.points, self.points)
        for query_idx in sort_tile_recursive(queries.points, QUERIES_PER_QUEUE):
            # Each entry holds a box, the queries that have not pruned it, and its score upper bound in each window.
            queue = [(0, len(self.levels) - 1, 0, query_idx, queries.high[query_idx])]
            while queue:
                _, height, box, active, upper_bound = heapq.heappop(queue)
                if not len(
                    active := active[(upper_bound >= results.floor(active)).any(axis=1)]
                ):
                    continue
                query_points = queries.points[active].astype(dtype)
                children = self.levels[height].children[box]
                if height == 0:
                    is_same = queries.labels[active, None] == self.labels[children]
                    is_allowed = (
                        is_same & (queries.ids[active, None] != self.ids[children])
                        if same_label
                        else ~is_same
                    )
                    scores = (
                        query_points @ self.points[children].T.astype(dtype)
                    ).astype(np.int64)
                    results.offer(active, scores, is_allowed, self.ids[children])
                    continue
                child_bounds = _score_upper_bounds(
                    self.levels[height - 1],
                    children,
                    query_points,
                    active,
                    results,
                    same_label,
                )
                for child, bound in zip(children.tolist(), child_bounds):
                    if len(viable := np.flatnonzero((bound >= LOWEST).any(axis=1))):
                        heapq.heappush(
                            queue,
                            (
                                -int(bound.max()),
                                height - 1,
                                child,
                                active[viable],
                                bound[viable],
                            ),
                        )
        return results


def _score_upper_bounds(
    level: Boxes,
    boxes: np.ndarray,
    query_points: np.ndarray,
    query_idx: np.ndarray,
    results: TopKResults,
    same_label: bool,
) -> np.ndarray:
    """Return the score upper bound per box, query and window, or a value below `LOWEST` if the box can be pruned."""
    signed_parts = np.c_[query_points.clip(min=0), query_points.clip(max=0)].T
    low = level.low[boxes].astype(query_points.dtype)
    high = level.high[boxes].astype(query_points.dtype)
    min_score, max_score = (
        (np.c_[corners] @ signed_parts).astype(np.int64)[:, :, None]
        for corners in ((low, high), (high, low))
    )
    label = results.queries.labels[query_idx]
    min_label = level.low_label[boxes, None]
    max_label = level.high_label[boxes, None]
    has_label = (
        (min_label <= label) & (label <= max_label)
        if same_label
        else (min_label != label) | (max_label != label)
    )
    ceiling = results.queries.high[query_idx]
    upper_bound = np.minimum(max_score, ceiling)
    is_viable = (
        has_label[:, :, None]
        & (min_score <= ceiling)
        & (upper_bound >= results.floor(query_idx))
    )
    return np.where(is_viable, upper_bound, LOWEST - 1)
