"""Array-backed decision trees for vectorized traversal of many rows and trees at once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from foldwise.functions import arrays

# A node's value is ``total / weight``: its weighted mean target, or the class 1 proportion for binary labels.
NODE_DTYPE = np.dtype(
    [
        ("tree", np.int32),
        ("node", np.int32),
        ("left", np.int32),
        ("right", np.int32),
        ("feature", np.int32),
        ("missing_left", np.int32),
        ("threshold", np.float64),
        ("rows", np.int64),
        ("weight", np.float64),
        ("total", np.float64),
    ]
)
NODE_SCHEMA = (
    "tree int, node int, left int, right int, feature int, missing_left int, threshold double, rows bigint, "
    "weight double, total double"
)
# Sentinel ``feature`` value for leaf nodes.
LEAF = -1
# Batch sizes chosen to keep each step's working set in the CPU cache.
ROWS_PER_BATCH = 1 << 16
LEAF_RESULTS_PER_BATCH = 1 << 22
TRAVERSALS_PER_BATCH = 1 << 14
LEVELS_PER_CHECK = 4
MIN_ROWS_TO_SWEEP = 4_096
MAX_NODES_TO_SWEEP = 255
_MISSING_POSITION = np.uint8(MAX_NODES_TO_SWEEP)


def to_node_records(table: pa.Table) -> np.ndarray:
    """Convert an Arrow table with `NODE_SCHEMA` to a structured array of nodes."""
    nodes = np.empty(table.num_rows, NODE_DTYPE)
    for name in NODE_DTYPE.names:
        nodes[name] = arrays.column(table, name)
    return nodes


def encode_missing_for_splits(values: np.ndarray) -> np.ndarray:
    """Transpose ``values`` and duplicate each feature, encoding NaN as +inf in one copy and -inf in the next."""
    encoded = values.T.repeat(2, axis=0)
    row_idx, feature_idx = np.nonzero(np.isnan(values))
    encoded[2 * feature_idx, row_idx], encoded[2 * feature_idx + 1, row_idx] = (
        np.inf,
        -np.inf,
    )
    return encoded


class Trees:
    """Node records linked into trees. A tree may be incomplete, in which case missing branches evaluate to 0."""

    def __init__(self, nodes: np.ndarray):
        keys = (nodes["tree"].astype(np.int64) << 32) + nodes["node"]
        order = np.argsort(keys, kind="stable")
        self.nodes, keys = nodes.take(order), keys[order]
        self.roots = np.flatnonzero(self.nodes["node"] == 0)
        _, self.firsts, tree_sizes = np.unique(
            self.nodes["tree"], return_index=True, return_counts=True
        )
        is_small = tree_sizes.max(initial=0) <= MAX_NODES_TO_SWEEP
        self.place = (
            arrays.positions_within_runs(tree_sizes).astype(np.uint8)
            if is_small
            else None
        )
        # A sentinel node after the last record represents all missing branches.
        sentinel_idx = len(keys)
        self.is_split = np.append(self.nodes["feature"] >= 0, False)
        child_keys = (keys - self.nodes["node"])[:, None] + np.c_[
            self.nodes["left"], self.nodes["right"]
        ]
        child_keys = child_keys[self.is_split[:-1]]
        child_idx = np.searchsorted(keys, child_keys).clip(max=sentinel_idx - 1)
        self.children = np.repeat(np.arange(sentinel_idx + 1)[:, None], 2, axis=1)
        self.children[self.is_split] = np.where(
            keys[child_idx] == child_keys, child_idx, sentinel_idx
        )
        self.column = np.append(
            2 * self.nodes["feature"].clip(0) + self.nodes["missing_left"], 0
        ).astype(np.int64)
        self.threshold = np.append(self.nodes["threshold"], 0.0)
        self.weight = np.append(self.nodes["weight"], 1.0)
        self.value = np.append(self.nodes["total"], 0.0) / np.where(
            self.weight > 0, self.weight, 1.0
        )

    @classmethod
    def of_parts(cls, table: pa.Table) -> "Trees":
        """Build trees from a table with ``part`` and `NODE_SCHEMA` columns, treating each part as a separate tree."""
        nodes = to_node_records(table)
        part_keys = (nodes["tree"].astype(np.int64) << 32) + arrays.column(
            table, "part"
        )
        nodes["tree"] = np.unique(part_keys, return_inverse=True)[1]
        return cls(nodes)

    @classmethod
    def on_bins(cls, nodes: np.ndarray, bin_edges: np.ndarray) -> "Trees":
        """Build trees for binned rows. Splits must lie on ``bin_edges``. Bytes compare faster than floats."""
        trees = cls(nodes)
        trees.threshold = (
            (bin_edges[trees.column // 2] < trees.threshold[:, None])
            .sum(axis=1)
            .astype(np.uint8)
        )
        return trees

    def levels(self) -> Iterator[np.ndarray]:
        """Yield the split node indices at each depth, starting from the roots."""
        level = self.roots
        while len(level := level[self.is_split[level]]):
            yield level
            level = self.children[level].ravel()

    def descend(self, encoded: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each row slice and its (tree, row) leaf indices, given `encode_missing_for_splits` output."""
        for chunk in arrays.chunk_slices(
            encoded.shape[1],
            min(ROWS_PER_BATCH, LEAF_RESULTS_PER_BATCH // max(1, len(self.roots))),
        ):
            use_sweep = (
                chunk.stop - chunk.start >= MIN_ROWS_TO_SWEEP and self.place is not None
            )
            yield chunk, (self._sweep if use_sweep else self._walk)(encoded[:, chunk])

    def _walk(self, encoded: np.ndarray) -> np.ndarray:
        """Find leaf indices top-down, advancing all rows through all trees one level at a time."""
        n_rows = encoded.shape[1]
        encoded = encoded.ravel()
        children = self.children.ravel()
        feature_offsets = self.column.astype(np.int64) * n_rows
        leaf_idx = self.roots.repeat(n_rows)
        for chunk in arrays.chunk_slices(len(leaf_idx), TRAVERSALS_PER_BATCH):
            active = np.arange(chunk.start, chunk.stop)
            node_idx = leaf_idx[chunk]
            row_idx = active % n_rows
            while len(active):
                for _ in range(LEVELS_PER_CHECK):
                    node_idx = children.take(
                        2 * node_idx
                        + (
                            encoded.take(feature_offsets.take(node_idx) + row_idx)
                            > self.threshold.take(node_idx)
                        )
                    )
                leaf_idx[active] = node_idx
                unfinished = np.flatnonzero(self.is_split.take(node_idx))
                active = active.take(unfinished)
                node_idx = node_idx.take(unfinished)
                row_idx = row_idx.take(unfinished)
        return leaf_idx.reshape(len(self.roots), n_rows)

    def _sweep(self, encoded: np.ndarray) -> np.ndarray:
        """Find leaf indices bottom-up by evaluating every split on every row. Faster than `_walk` for small trees."""
        splits = np.concatenate([np.zeros(0, int), *self.levels()])[::-1]
        # For each node, store one byte per row: the within-tree offset of the leaf reached from that node.
        leaf_offsets = dict(enumerate(self.place))
        for split, children in zip(splits.tolist(), self.children[splits].tolist()):
            left, right = (
                leaf_offsets.pop(child, _MISSING_POSITION) for child in children
            )
            goes_right = (encoded[self.column[split]] > self.threshold[split]).view(
                np.uint8
            )
            leaf_offsets[split] = left ^ (goes_right * (left ^ right))
        leaf_idx = np.empty((len(self.roots), encoded.shape[1]), np.int64)
        for tree_leaves, root, tree_start in zip(
            leaf_idx, self.roots.tolist(), self.firsts
        ):
            tree_leaves[:] = leaf_offsets[root]
            tree_leaves += tree_start
            tree_leaves[leaf_offsets[root] == _MISSING_POSITION] = len(self.value) - 1
        return leaf_idx

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values across all trees, in tree order."""
        totals = np.zeros(len(values))
        for chunk, leaf_idx in self.descend(encode_missing_for_splits(values)):
            for tree_leaves in leaf_idx:
                totals[chunk] += self.value.take(tree_leaves)
        return totals
