"""Score many variants of the same rows with a small forest, based on QuickScorer (Lucchese et al. 2015).

Each leaf is one bit. Each feature value maps to a bitmask of the leaves still reachable given that value, so ANDing a
row's masks leaves one bit set per tree: its exit leaf. A variant differs from its original row in only one mask.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np

from foldwise.functions import arrays
from foldwise.models.forest.trees import Trees, encode_missing_for_splits

# Mask size is proportional to the number of leaves times the number of thresholds.
MAX_MASKED_NODES = 1 << 13
WORD_BITS = 64


class LeafMasks:
    """One fit's forest with its leaves packed into 64-bit words. Each word has a mask per feature and value rank."""

    def __init__(self, trees: Trees, n_trees: int, n_features: int):
        leaves = np.flatnonzero(~trees.is_split[:-1])
        bit_idx = (
            arrays.positions_within_runs(np.bincount(trees.nodes["tree"][leaves]))
            % WORD_BITS
        )
        word_idx = np.cumsum(bit_idx == 0) - 1
        self.n_trees = n_trees
        self.n_words = int((bit_idx == 0).sum())
        self.thresholds = []
        self.masks = []
        # The extra slot after each word's last bit is a sentinel for rows that reach none of its leaves.
        self.values = np.zeros((self.n_words, WORD_BITS + 1))
        self.values[word_idx, bit_idx] = trees.value[leaves]
        for feature in range(n_features):
            uses_feature = trees.is_split & (trees.column // 2 == feature)
            thresholds = np.unique(
                trees.threshold[uses_feature & ~np.isnan(trees.threshold)]
            )
            probe_values = encode_missing_for_splits(
                np.r_[thresholds, np.inf, np.nan][:, None]
            )
            reachable = np.zeros((len(trees.value), probe_values.shape[1]), bool)
            reachable[trees.roots] = True
            for level in trees.levels():
                goes_right = (
                    probe_values[trees.column[level] % 2] > trees.threshold[level, None]
                )
                for side, child in enumerate(trees.children[level].T):
                    reachable[child] = reachable[level] & (
                        (goes_right == side) | ~uses_feature[level, None]
                    )
            bits = np.zeros((self.n_words, reachable.shape[1], WORD_BITS), bool)
            bits[word_idx, :, bit_idx] = reachable[leaves]
            self.thresholds.append(thresholds)
            self.masks.append(
                np.packbits(bits, axis=2, bitorder="little").view("<u8")[..., 0]
            )

    def ranks(self, feature_values: np.ndarray) -> np.ndarray:
        """Rank each value of a (feature, row) array among its feature's thresholds. Missing values rank last."""
        pairs = zip(self.thresholds, feature_values)
        return np.array(
            [
                thresholds.searchsorted(values) + np.isnan(values)
                for thresholds, values in pairs
            ]
        )

    def swapped_scores(
        self, base_ranks: np.ndarray, replacement_sets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the baseline scores, then the scores with each feature in turn taken from each replacement set.

        Both arguments hold values encoded by `ranks`.
        """
        masks = [
            lookup.take(ranks, axis=1) for lookup, ranks in zip(self.masks, base_ranks)
        ]
        other_masks = [
            reduce(np.bitwise_and, masks[:i] + masks[i + 1 :], ~np.uint64(0))
            for i in range(len(masks))
        ]
        yield self._scores(masks[0], other_masks[0])
        for replacement_ranks in replacement_sets:
            for lookup, ranks, other_mask in zip(
                self.masks, replacement_ranks, other_masks
            ):
                yield self._scores(lookup.take(ranks, axis=1), other_mask)

    def _scores(self, words: np.ndarray, other_mask: np.ndarray) -> np.ndarray:
        words &= other_mask
        words -= np.uint64(1)
        leaf_idx = np.bitwise_count(words) + np.arange(self.n_words)[:, None] * (
            WORD_BITS + 1
        )
        return (
            reduce(np.add, self.values.take(leaf_idx), np.zeros(words.shape[1]))
            / self.n_trees
        )
