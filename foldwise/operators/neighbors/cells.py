"""KD-tree partitioning of feature space into cells, used to prune neighbour searches.

Splits are computed from a bounded sample and only affect balance. Cell bounding boxes are computed from all
rows, so a cell is pruned only if it provably contains no row within the search radius.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from foldwise.functions import arrays
from foldwise.operators.neighbors.kernel import (
    compute_box_distance,
    find_queries_in_range,
)

# Cell assigned to queries whose fit has no training rows.
EMPTY_CELL = 0
SAMPLED_ROWS_PER_CELL = 64
# Rows with missing values go to separate cells, so that at least this fraction of rows keeps tight bounding boxes.
MIN_COMPLETE_FRACTION = 0.75


def _select_dense_features(
    points: np.ndarray, checked_features: np.ndarray
) -> np.ndarray:
    """Return a mask of the unchecked features with the fewest missing values.

    Selects as many as possible while ``MIN_COMPLETE_FRACTION`` of the rows have all of them, and at least one.
    """
    is_present = ~np.isnan(points)
    unchecked = np.flatnonzero(~checked_features & is_present.any(axis=0))
    densest_first = unchecked[
        np.argsort(-is_present[:, unchecked].sum(axis=0), kind="stable")
    ]
    complete_fraction = np.logical_and.accumulate(
        is_present[:, densest_first], axis=1
    ).mean(axis=0)
    return np.isin(
        np.arange(len(checked_features)),
        densest_first[: max(1, (complete_fraction >= MIN_COMPLETE_FRACTION).sum())],
    )


def _find_median_split(
    points: np.ndarray, checked_features: np.ndarray
) -> tuple[int, float] | None:
    """Return the checked feature with the largest spread and its median split threshold, or None if none varies."""
    filled = np.where(checked_features, points, 0.0)
    medians = np.median(filled, axis=0)
    deviations = np.abs(filled - medians)
    if not deviations.any():
        return None
    median_deviations = np.median(deviations, axis=0)
    feature = int(
        (
            median_deviations if median_deviations.any() else deviations.mean(axis=0)
        ).argmax()
    )
    values = filled[:, feature]
    return feature, min(medians[feature], values[values < values.max()].max())


@dataclass(frozen=True)
class CellTree:
    """One binary tree per fit, whose leaves are the cells. Children are stored after their parent.

    A row goes right if it is missing a ``required`` feature or its ``feature`` exceeds the ``threshold``.
    """

    roots: dict[int, int]
    children: np.ndarray
    required: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray

    @classmethod
    def grow(
        cls, samples: Mapping[int, np.ndarray], n_features: int, cell_size: int
    ) -> "CellTree":
        """Build the trees by splitting each fit's sample into cells of at most ``cell_size`` sampled rows."""
        empty_mask = np.zeros(n_features, bool)
        queue = [
            (points, empty_mask)
            for points in (np.empty((0, n_features)), *samples.values())
        ]
        nodes = []
        while len(nodes) < len(queue):
            points, checked_features = queue[len(nodes)]
            queue[len(nodes)] = None
            required, split = empty_mask, None
            if len(points) > cell_size:
                split = _find_median_split(points, checked_features)
                required = (
                    empty_mask
                    if split
                    else _select_dense_features(points, checked_features)
                )
            feature, threshold = split or (0, np.inf)
            if split or required.any():
                goes_right = np.isnan(points[:, required]).any(axis=1) | (
                    points[:, feature] > threshold
                )
                nodes.append(
                    ((len(queue), len(queue) + 1), required, feature, threshold)
                )
                queue += [
                    (points[~goes_right], checked_features | required),
                    (points[goes_right], checked_features),
                ]
            else:
                nodes.append(((-1, -1), required, feature, threshold))
        roots = {fit: node for node, fit in enumerate(samples, start=EMPTY_CELL + 1)}
        return cls(roots, *map(np.array, zip(*nodes)))

    def locate(
        self, fit: int, points: np.ndarray, row_counts: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each point's cell. Given per-node ``row_counts``, reroute points to siblings with higher counts."""
        nodes = np.full(len(points), self.roots.get(fit, EMPTY_CELL))
        is_null_check = self.required.any(axis=1)
        while len(active := np.flatnonzero(self.children[nodes, 0] >= 0)):
            current = nodes[active]
            has_missing = is_null_check.take(current)
            to_check = np.flatnonzero(has_missing)
            has_missing[to_check] = (
                np.isnan(points[active[to_check]]) & self.required[current[to_check]]
            ).any(axis=1)
            side = (
                has_missing
                | (points[active, self.feature[current]] > self.threshold[current])
            ).astype(int)
            child = self.children[current, side]
            sibling = self.children[current, 1 - side]
            nodes[active] = (
                child
                if row_counts is None
                else np.where(row_counts[child] >= row_counts[sibling], child, sibling)
            )
        return nodes

    def totals_before(self, counts: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of the per-node ``counts``, traversing each fit's tree in preorder."""
        offsets = np.zeros_like(counts)
        total = 0
        stack = [*reversed(self.roots.values()), EMPTY_CELL]
        while stack:
            node = stack.pop()
            offsets[node], total = total, total + counts[node]
            stack += [child for child in self.children[node, ::-1] if child >= 0]
        return offsets


@dataclass(frozen=True)
class CellMap:
    """A `CellTree` with per-node statistics: the row count and each feature's non-null count and bounds.

    A cell's rows are stored in ``n_shards`` shards of bounded size, numbered from ``first_shard``. The shards
    of any subtree have consecutive ids, so a range of ids covers a compact region.
    """

    tree: CellTree
    n_rows: np.ndarray
    present: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first_shard: np.ndarray
    n_shards: np.ndarray

    @classmethod
    def of(cls, tree: CellTree, cell_stats: list[tuple], shard_rows: int) -> "CellMap":
        """Build a map by aggregating the leaf statistics ``(cell, n_rows, present, low, high)`` up to the roots."""
        n_rows = np.zeros(len(tree.required), np.int64)
        present = np.zeros(tree.required.shape, np.int64)
        low, high = np.full((2, *present.shape), np.nan)
        for cell, *stats in cell_stats:
            n_rows[cell], present[cell], low[cell], high[cell] = stats
        is_leaf = tree.children[:, 0] < 0
        n_shards = np.where(is_leaf, np.maximum(1, -(-n_rows // shard_rows)), 0)
        for node in np.flatnonzero(~is_leaf)[::-1]:
            children = tree.children[node]
            n_rows[node], present[node] = n_rows[children].sum(), present[children].sum(
                axis=0
            )
            low[node], high[node] = np.fmin(*low[children]), np.fmax(*high[children])
        # A feature missing from some of a node's rows may add zero distance for any query, so leave it unbounded.
        has_missing = present < n_rows[:, None]
        low[has_missing], high[has_missing] = -np.inf, np.inf
        low[present == 0] = np.nan
        return cls(
            tree, n_rows, present, low, high, tree.totals_before(n_shards), n_shards
        )

    @classmethod
    def over(cls, points: np.ndarray, cell_rows: int) -> tuple["CellMap", np.ndarray]:
        """Build a map of one task's rows, treated as fit 0, and return it with each row's shard id."""
        stride = max(1, cell_rows // SAMPLED_ROWS_PER_CELL)
        tree = CellTree.grow(
            {0: points[::stride]}, points.shape[1], cell_rows // stride
        )
        cell_ids, cell_stats = tree.locate(0, points), []
        for cell, indices in arrays.groups(cell_ids):
            columns = np.ascontiguousarray(points[indices].T)
            present = (~np.isnan(columns)).sum(axis=1)
            cell_stats.append(
                (
                    cell,
                    len(indices),
                    present,
                    np.fmin.reduce(columns, axis=1),
                    np.fmax.reduce(columns, axis=1),
                )
            )
        cell_map = cls.of(tree, cell_stats, len(points))
        return cell_map, cell_map.first_shard[cell_ids]

    def _supply(self, required_feature: int | None) -> np.ndarray:
        return (
            self.n_rows
            if required_feature is None
            else self.present[:, required_feature]
        )

    def home_shards(
        self, fit: int, points: np.ndarray, k: int, required_feature: int | None
    ) -> np.ndarray:
        """Return a nearby shard for each query, with at least k eligible rows where its fit allows."""
        return self.first_shard[
            self.tree.locate(fit, points, np.minimum(self._supply(required_feature), k))
        ]

    def shards_within(
        self,
        fit: int,
        points: np.ndarray,
        radius: np.ndarray,
        metric: str,
        required_feature: int | None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each shard with the indices of the queries whose radius may reach its rows, nearer shards first.

        Only one path of the tree is kept in memory at a time. The caller may shrink ``radius`` between shards.
        """
        row_counts = self._supply(required_feature)
        query_columns = np.ascontiguousarray(points.T)

        def measure_node(
            node: int, query_idx: np.ndarray
        ) -> tuple[int, np.ndarray, np.ndarray]:
            return (
                node,
                query_idx,
                compute_box_distance(
                    query_columns.take(query_idx, axis=1),
                    self.low[node],
                    self.high[node],
                    metric,
                ),
            )

        stack = [
            measure_node(self.tree.roots.get(fit, EMPTY_CELL), np.arange(len(points)))
        ]
        while stack:
            node, query_idx, box_distances = stack.pop()
            query_idx = query_idx.take(
                find_queries_in_range(box_distances, radius.take(query_idx))
            )
            if not (len(query_idx) and row_counts[node]):
                continue
            yield from (
                (int(self.first_shard[node]) + offset, query_idx)
                for offset in range(self.n_shards[node])
            )
            child_entries = [
                measure_node(child, query_idx)
                for child in self.tree.children[node]
                if child >= 0
            ]
            stack += sorted(child_entries, key=lambda entry: -np.nansum(entry[2]))
