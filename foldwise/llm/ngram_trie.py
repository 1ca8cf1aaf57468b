"""One shard of a trigram model, stored as a trie of Elias-Fano encoded levels (Pibiri and Venturini 2017).

A trigram is (first, middle, last). Contexts are stored in reverse order, so everything needed to predict ``last`` is
in the subtree of ``middle``::

    middles ── bigrams      the last words seen after a middle word
       └────── contexts     the first words seen before it
                  └─────── trigrams      the last words seen after both, by their rank among the middle's bigrams

Every node has a cost: the negative log10, quantized to integer steps, of its probability for a bigram or trigram,
and of its backoff weight otherwise.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from foldwise.functions import arrays
from foldwise.llm.elias_fano import EliasFano, PackedInts
from foldwise.llm.hashing import sizes_to_offsets, factorize, find_run_starts

NOT_FOUND = -1
# Lookups per vectorized batch. Larger batches would not fit in the CPU cache.
LOOKUPS_PER_BATCH = 1 << 14


class Nodes(NamedTuple):
    """The nodes of a trie level, sorted by ``parent`` and then by ``key``."""

    parent: np.ndarray
    key: np.ndarray

    @classmethod
    def of(
        cls, parents: np.ndarray | int, keys: np.ndarray
    ) -> tuple["Nodes", np.ndarray]:
        """Return the distinct (parent, key) pairs and the node index of each input pair."""
        key_bits = int(keys.max(initial=0)).bit_length()
        pairs, node_idx = factorize(parents << key_bits | keys)
        return cls(pairs >> key_bits, pairs & ((1 << key_bits) - 1)), node_idx


class TrieLevel:
    """A trie level stored as three sequences: the offset of each parent's children, their keys, and their costs.

    Each key is stored as key + 1 + the previous parent's last stored value, so the sequence is strictly increasing.
    """

    def __init__(self, words: np.ndarray):
        self.pointers = EliasFano(words)
        self.keys = EliasFano(words[self.pointers.n_words :])
        self.costs = PackedInts(words[self.pointers.n_words + self.keys.n_words :])
        self.n_words = self.pointers.n_words + self.keys.n_words + self.costs.n_words

    @staticmethod
    def encode(nodes: Nodes, n_parents: int, costs: np.ndarray) -> np.ndarray:
        deltas = np.diff(nodes.key, prepend=0)
        run_starts = find_run_starts(nodes.parent)
        deltas[run_starts] = nodes.key[run_starts] + 1
        pointers = sizes_to_offsets(np.bincount(nodes.parent, minlength=n_parents))
        keys = sizes_to_offsets(deltas)
        return np.concatenate(
            [
                EliasFano.encode(pointers),
                EliasFano.encode(keys),
                PackedInts.encode(costs),
            ]
        )

    def find(self, queries: Nodes) -> np.ndarray:
        """Look up sorted, distinct (parent, key) pairs and return three rows: node index, rank among siblings and cost.
        A missing child has `NOT_FOUND` as its index and rank, and a cost of 0. A parent may itself be `NOT_FOUND`.
        """
        result = np.repeat([[NOT_FOUND], [NOT_FOUND], [0]], len(queries.key), axis=1)
        n_skipped = queries.parent.searchsorted(0)
        for batch in arrays.chunk_slices(
            len(queries.key) - n_skipped, LOOKUPS_PER_BATCH
        ):
            parents, keys = (field[n_skipped:][batch] for field in queries)
            run_starts = find_run_starts(parents)
            start = self.pointers[parents[run_starts]]
            end = self.pointers[parents[run_starts] + 1]
            start, end, base = np.repeat(
                [start, end, self.keys[start]],
                np.diff(run_starts, append=len(keys)),
                axis=1,
            )
            # The key sequence has a leading 0, so the key of node i is at position i + 1.
            position, is_match = self.keys.successors(
                base + keys + 1, start + 1, end + 1
            )
            node = position[is_match] - 1
            for row, values in zip(
                result[:, n_skipped:], (node, node - start[is_match], self.costs[node])
            ):
                row[batch][is_match] = values
        return result


class Trie:
    """The four levels of a shard, read in place from its array of 64-bit ``words``."""

    def __init__(self, words: np.ndarray):
        levels = []
        for _ in range(4):
            levels.append(TrieLevel(words[sum(level.n_words for level in levels) :]))
        self.middles, self.bigrams, self.contexts, self.trigrams = levels

    @staticmethod
    def encode(levels: list[tuple[Nodes, np.ndarray]]) -> np.ndarray:
        """Serialize the middles, bigrams, contexts and trigrams, each given with its costs, to 64-bit words."""
        n_middles, _, n_contexts, _ = (len(costs) for _, costs in levels)
        n_parents = 1, n_middles, n_middles, n_contexts
        return np.concatenate(
            [
                TrieLevel.encode(nodes, n, costs)
                for (nodes, costs), n in zip(levels, n_parents)
            ]
        )

    def costs(
        self,
        first: np.ndarray,
        middle: np.ndarray,
        last: np.ndarray,
        unigram_cost: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Return the cost of each last word given its context, backing off to the bigram and then ``unigram_cost``.

        Lookups are deduplicated at each level.
        """
        middles, middle_idx = Nodes.of(0, middle)
        middle_node, _, middle_cost = self.middles.find(middles)
        # Renumber the middle words in node order so that the queries stay sorted, with missing parents first.
        order = np.argsort(middle_node)
        middle_idx = np.argsort(order).take(middle_idx)
        middle_node = middle_node[order]
        middle_cost = middle_cost[order]
        (bigrams, bigram_idx), (contexts, context_idx) = Nodes.of(
            middle_idx, last
        ), Nodes.of(middle_idx, first)
        _, rank, bigram_cost = self.bigrams.find(
            bigrams._replace(parent=middle_node.take(bigrams.parent))
        )
        unseen = np.flatnonzero(rank == NOT_FOUND)
        bigram_cost[unseen] = middle_cost[bigrams.parent[unseen]] + unigram_cost(
            bigrams.key[unseen]
        )
        context_node, _, context_cost = self.contexts.find(
            contexts._replace(parent=middle_node.take(contexts.parent))
        )
        parent = context_node.take(context_idx)
        rank = rank.take(bigram_idx)
        parent[rank == NOT_FOUND] = NOT_FOUND
        trigrams, trigram_idx = Nodes.of(parent, rank * (parent != NOT_FOUND))
        trigram_node, _, trigram_cost = self.trigrams.find(trigrams)
        costs = np.where(trigram_node == NOT_FOUND, NOT_FOUND, trigram_cost).take(
            trigram_idx
        )
        unseen = np.flatnonzero(costs == NOT_FOUND)
        costs[unseen] = (
            context_cost[context_idx[unseen]] + bigram_cost[bigram_idx[unseen]]
        )
        return costs
