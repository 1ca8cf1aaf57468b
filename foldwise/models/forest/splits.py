"""Split finding: from aggregated histograms for large nodes, and directly from the rows once they fit in one task.

Both methods use the same bin edges and tie-breaking, so a tree does not depend on where it is grown.
A split maximizes the reduction in weighted target variance, which for labels is equivalent to Gini impurity reduction.
Node n has children 2n + 1 and 2n + 2. Every random draw is a hash of the tree number and a row ID or node
number, so a tree does not depend on partitioning or on which other trees are trained with it.
"""

import math
from dataclasses import dataclass

import numpy as np

from foldwise.functions.seeded import DEFAULT_SEED, random_uint64_array
from foldwise.models.forest.cuts import Cuts
from foldwise.models.forest.trees import LEAF, NODE_DTYPE

MAX_DEPTH = 30
# Trees up to this depth have few enough nodes to be grown entirely from histograms.
HISTOGRAM_DEPTH = 8
# Entries (one per row and candidate feature) per split-finding batch. BINS_PER_ENTRY bins use the memory of one entry.
ENTRIES_PER_BATCH = 1 << 15
BINS_PER_ENTRY = 32
# Lookup table from a 16-bit random draw to a row's bootstrap count: the quantiles of a Poisson(1) distribution.
_POISSON_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


@dataclass(frozen=True)
class Growth:
    """Hyperparameters of one forest. ``min_leaf`` and ``min_split`` count distinct rows."""

    trees: int
    max_depth: int
    max_features: int
    min_leaf: int = 1
    min_split: int = 2
    seed: int = DEFAULT_SEED

    @property
    def is_deep(self) -> bool:
        """Whether small descendants of large nodes are grown locally in tasks rather than from histograms."""
        return self.max_depth > HISTOGRAM_DEPTH

    @property
    def kinship(self) -> tuple:
        """Grouping key for forests that share random draws.

        The trees of shallow forests with the same key differ only where a size or depth limit stops them.
        """
        return (self,) if self.is_deep else (self.max_features, self.seed)

    def is_as_free_as(self, other: "Growth") -> bool:
        """Return whether these size and depth limits allow every split that ``other`` allows."""
        allows_sizes = (
            self.min_leaf <= other.min_leaf and self.min_split <= other.min_split
        )
        return allows_sizes and self.max_depth >= other.max_depth

    def bootstrap(self, tree: int, row_ids: np.ndarray) -> np.ndarray:
        """Return each row's count in a tree's bootstrap sample. Poisson counts can be drawn independently per row."""
        return _POISSON_COUNTS.take(
            random_uint64_array(self.seed, 0, tree, row_ids).view(np.int64) & 0xFFFF
        )

    def samples(self, trees: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        """Return each tree's `bootstrap` counts over all rows of a fit.

        A tree whose sample is empty, which can happen with very few rows, falls back to using every row once.
        """
        counts = np.array([self.bootstrap(tree, row_ids) for tree in trees])
        counts[~counts.any(axis=1)] = 1
        return counts

    def candidates(self, nodes: np.ndarray, n_features: int) -> np.ndarray:
        """Sample the candidate split features for each node."""
        draws = random_uint64_array(
            self.seed,
            1,
            nodes["tree"][:, None],
            nodes["node"][:, None],
            np.arange(n_features),
        )
        return draws.argsort(axis=1, kind="stable")[:, : self.max_features]

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        within_max_depth = nodes["node"] < 2**self.max_depth - 1
        return within_max_depth & (
            nodes["rows"] >= max(self.min_split, 2 * self.min_leaf)
        )


def to_single_precision(values: np.ndarray) -> np.ndarray:
    """Round values to single precision, so that their double-precision sums are exact regardless of order."""
    limit = np.finfo(np.float32).max
    return values.clip(-limit, limit).astype(np.float32).astype(np.float64)


def create_leaves(tree_ids: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(tree_ids), NODE_DTYPE)
    nodes["tree"], nodes["node"] = tree_ids, node_ids
    nodes["left"] = nodes["right"] = nodes["feature"] = LEAF
    return nodes


def split_nodes(
    nodes: np.ndarray, indices: np.ndarray, feature: np.ndarray, threshold: np.ndarray
) -> np.ndarray:
    """Split the nodes at ``indices`` in place and return their children, left before right."""
    nodes["feature"][indices], nodes["threshold"][indices] = feature, threshold
    children = 2 * nodes["node"][indices, None] + np.array([1, 2], np.int32)
    nodes["left"][indices], nodes["right"][indices] = children.T
    return create_leaves(nodes["tree"][indices].repeat(2), children.ravel())


def _compute_split_gain(left_weight, left_total, weight, total) -> np.ndarray:
    """Return the reduction in weighted variance, scaled by the node's weight."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.square(left_total * weight - total * left_weight) / (
            left_weight * (weight - left_weight)
        )


def _get_midpoint_bin(last_left: np.ndarray, first_right: np.ndarray) -> np.ndarray:
    """Return the bin whose edge is midway through the empty bins between the two sides of a split."""
    return (last_left + first_right - 1) // 2


def find_best_binned_splits(
    histograms: np.ndarray, min_leaf: int
) -> tuple[np.ndarray, ...]:
    """Find the best splits from histograms of shape (node, candidate, bin, [rows, weight, total]).

    Returns the indices of nodes with positive gain, their best candidate and last left bin, and each child's three sums.
    """
    left_sums = histograms.cumsum(axis=2)
    node_sums = left_sums[:, :, -1:]
    is_valid = (left_sums[..., 0] >= min_leaf) & (
        node_sums[..., 0] - left_sums[..., 0] >= min_leaf
    )
    gains = np.where(
        is_valid,
        _compute_split_gain(
            left_sums[..., 1], left_sums[..., 2], node_sums[..., 1], node_sums[..., 2]
        ),
        0.0,
    )
    gains = gains.reshape(len(gains), -1)
    node_idx = np.flatnonzero(gains.max(axis=1) > 0)
    candidate, last_bin = np.divmod(gains[node_idx].argmax(axis=1), histograms.shape[2])
    child_sums = np.stack(
        [
            left_sums[node_idx, candidate, last_bin],
            node_sums[node_idx, candidate, 0]
            - left_sums[node_idx, candidate, last_bin],
        ],
        axis=1,
    )
    next_bin = (left_sums[node_idx, candidate, :, 0] > child_sums[:, :1, 0]).argmax(
        axis=1
    )
    return (
        node_idx,
        candidate,
        _get_midpoint_bin(last_bin, next_bin),
        child_sums.reshape(-1, 3),
    )


def _sum_by_occupied_cell(
    cells: np.ndarray, n_cells: int, value_arrays: list[np.ndarray | None]
) -> tuple[np.ndarray, list]:
    """Return the sorted non-empty cells and each array's per-cell sums. None in place of an array counts entries."""
    if n_cells <= len(cells):
        sums = [np.bincount(cells, values) for values in value_arrays]
        occupied = np.flatnonzero(sums[0] > 0)
        return occupied, [cell_sums.take(occupied) for cell_sums in sums]
    is_occupied = np.zeros(n_cells, bool)
    cell_to_idx = np.empty(n_cells, np.min_scalar_type(len(cells)))
    is_occupied[cells] = True
    occupied = np.flatnonzero(is_occupied)
    cell_to_idx[occupied] = np.arange(len(occupied), dtype=cell_to_idx.dtype)
    compact_idx = cell_to_idx.take(cells).astype(np.intp)
    return occupied, [np.bincount(compact_idx, values) for values in value_arrays]


class BinnedRows:
    """One task's rows: a (feature, row) array of ``bins``, and target and weight rounded by `to_single_precision`."""

    def __init__(
        self, cuts: Cuts, bins: np.ndarray, target: np.ndarray, weight: np.ndarray
    ):
        self.cuts = cuts
        self.bins = np.ascontiguousarray(bins)
        self.target = target
        self.weight = weight

    def grow(
        self, roots: np.ndarray, params: Growth, sample_counts: np.ndarray
    ) -> np.ndarray:
        """Grow the full subtrees of all ``roots`` together, level by level. ``sample_counts`` has shape (root, row)."""
        root_idx, row_idx = np.nonzero(sample_counts)
        weight = sample_counts[root_idx, row_idx] * self.weight[row_idx]
        sizes = np.bincount(root_idx)
        levels = []
        level = create_leaves(roots["tree"], roots["node"])
        while len(level):
            levels.append(level)
            starts = np.cumsum(sizes) - sizes
            target = self.target.take(row_idx)
            level["rows"], total = sizes, weight * target
            level["weight"], level["total"] = np.add.reduceat(
                weight, starts
            ), np.add.reduceat(total, starts)
            target_changes = np.r_[False, target[1:] != target[:-1]]
            target_changes[starts] = False
            is_splittable = np.logical_or.reduceat(
                target_changes, starts
            ) & params.may_split(level)
            if not len(splittable_idx := np.flatnonzero(is_splittable)):
                break
            if not is_splittable.all():
                active_idx = np.flatnonzero(is_splittable.repeat(sizes))
                row_idx = row_idx.take(active_idx)
                weight = weight.take(active_idx)
                total = total.take(active_idx)
                sizes = sizes.take(splittable_idx)
            has_gain, feature, last_bin = self._best_splits(
                level.take(splittable_idx), row_idx, weight, total, params
            )
            order, sizes = self._divided(row_idx, sizes, has_gain, feature, last_bin)
            row_idx = row_idx.take(order)
            weight = weight.take(order)
            level = split_nodes(
                level,
                splittable_idx[has_gain],
                feature[has_gain],
                self.cuts.edges[feature[has_gain], last_bin[has_gain]],
            )
        return np.concatenate(levels)

    def _divided(
        self,
        row_idx: np.ndarray,
        sizes: np.ndarray,
        has_gain: np.ndarray,
        feature: np.ndarray,
        last_bin: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Partition the entries of nodes with positive gain. Return their indices in child order and the child sizes."""
        bins = self.bins.take((feature * len(self.target)).repeat(sizes) + row_idx)
        goes_right = bins > last_bin.astype(np.uint8).repeat(sizes)
        is_active = has_gain.repeat(sizes)
        left_idx = np.flatnonzero(is_active & ~goes_right)
        right_idx = np.flatnonzero(is_active & goes_right)
        n_right = np.add.reduceat(goes_right, np.cumsum(sizes) - sizes, dtype=np.int32)
        child_sizes = np.c_[(sizes - n_right)[has_gain], n_right[has_gain]].ravel()
        is_right = np.tile([False, True], len(child_sizes) // 2).repeat(child_sizes)
        order = np.empty(len(is_right), np.intp)
        order[np.flatnonzero(~is_right)], order[np.flatnonzero(is_right)] = (
            left_idx,
            right_idx,
        )
        return order, child_sizes

    def _best_splits(
        self,
        nodes: np.ndarray,
        row_idx: np.ndarray,
        weight: np.ndarray,
        total: np.ndarray,
        params: Growth,
    ) -> tuple[np.ndarray, ...]:
        """Return, per node, whether its best split has positive gain, the split feature and the last left bin.

        Each node's entries must be contiguous.
        """
        candidates = params.candidates(nodes, len(self.bins))
        offsets = np.r_[0, np.cumsum(nodes["rows"])]
        cumulative_cost = (
            offsets[1:] + np.arange(len(nodes)) * self.cuts.n_bins // BINS_PER_ENTRY
        ) * candidates.shape[1]
        batch_starts = np.flatnonzero(
            np.diff(cumulative_cost // ENTRIES_PER_BATCH, prepend=-1)
        ).tolist()
        results = []
        for start, end in zip(batch_starts, [*batch_starts[1:], len(nodes)]):
            entries = (
                values[offsets[start] : offsets[end]]
                for values in (row_idx, weight, total)
            )
            results.append(
                self._best_among(
                    candidates[start:end], nodes[start:end], *entries, params.min_leaf
                )
            )
        return tuple(map(np.concatenate, zip(*results)))

    def _best_among(
        self,
        candidates: np.ndarray,
        nodes: np.ndarray,
        row_idx: np.ndarray,
        weight: np.ndarray,
        total: np.ndarray,
        min_leaf: int,
    ) -> tuple[np.ndarray, ...]:
        """Run one batch of `_best_splits`, evaluating only the non-empty bins of each (node, candidate) histogram."""
        n_candidates = candidates.shape[1]
        bin_bits = (self.cuts.n_bins - 1).bit_length()
        sizes = nodes["rows"]
        hist_offsets = (np.arange(candidates.size) << bin_bits).reshape(
            candidates.shape
        )
        cells = (candidates.T * len(self.target)).repeat(sizes, axis=1)
        cells += row_idx
        np.add(self.bins.take(cells), hist_offsets[:, 0].repeat(sizes), out=cells)
        cells += hist_offsets[0, :, None]
        value_arrays = [
            np.concatenate([weight] * n_candidates),
            np.concatenate([total] * n_candidates),
            *[None] * (min_leaf > 1),
        ]
        occupied, left_sums = _sum_by_occupied_cell(
            cells.ravel(), candidates.size << bin_bits, value_arrays
        )

        hist_idx, node_sums = occupied >> bin_bits, []
        hist_ends = np.flatnonzero(hist_idx[1:] != hist_idx[:-1])
        for name, left_sum in zip(("weight", "total", "rows"), left_sums):
            node_sum = nodes[name].repeat(n_candidates)
            # Subtract the previous histogram's total so that the cumulative sum resets at each histogram.
            left_sum[hist_ends + 1] -= node_sum[:-1]
            left_sum.cumsum(out=left_sum)
            node_sums.append(node_sum.take(hist_idx))
        gains = _compute_split_gain(*left_sums[:2], *node_sums[:2])
        gains[hist_ends] = gains[-1] = 0.0
        if min_leaf > 1:
            gains *= np.minimum(left_sums[2], node_sums[2] - left_sums[2]) >= min_leaf
        node_starts = np.concatenate(
            [[0], hist_ends[n_candidates - 1 :: n_candidates] + 1]
        )
        max_gain = np.fmax.reduceat(gains, node_starts)
        max_gain_idx = np.flatnonzero(
            gains == max_gain.repeat(n_candidates).take(hist_idx)
        )
        best_idx = max_gain_idx.take(max_gain_idx.searchsorted(node_starts))
        last_left, first_right = (
            occupied.take(best_idx + side, mode="clip") & ((1 << bin_bits) - 1)
            for side in (0, 1)
        )
        return (
            max_gain > 0,
            candidates.take(hist_idx.take(best_idx)),
            _get_midpoint_bin(last_left, first_right),
        )
