"""Interpolated Kneser-Ney probabilities (Chen and Goodman 1999) for the trigrams of one shard.

``discount`` is subtracted from each observed trigram count and redistributed to bigrams, and likewise from bigrams
to unigrams. Bigrams use continuation counts: the number of distinct words that precede them.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from foldwise.llm.hashing import find_run_starts
from foldwise.llm.ngram_trie import Nodes


class Tally(NamedTuple):
    """The nodes of one trie level, each with the sum of its entries' counts (``total``) and its ``number`` of entries."""

    nodes: Nodes
    total: np.ndarray
    number: np.ndarray

    @classmethod
    def of(
        cls,
        nodes: Nodes,
        node_idx: np.ndarray,
        totals: np.ndarray | None,
        numbers: np.ndarray | None,
    ) -> "Tally":
        """Sum ``totals`` and ``numbers`` by node. Pass None for either to count the node's entries instead."""
        return cls(
            nodes,
            *(
                np.bincount(node_idx, weights, len(nodes.key)).astype(np.int64)
                for weights in (totals, numbers)
            )
        )


class TrigramCounts(NamedTuple):
    """The levels of a trie as plain arrays. Here each trigram is keyed by the node index of its suffix bigram."""

    middles: Tally
    bigrams: Tally
    contexts: Tally
    trigrams: Tally

    @classmethod
    def of(
        cls, first: np.ndarray, middle: np.ndarray, last: np.ndarray, count: np.ndarray
    ) -> "TrigramCounts":
        middles, middle_idx = Nodes.of(0, middle)
        (bigrams, bigram_idx), (contexts, context_idx) = Nodes.of(
            middle_idx, last
        ), Nodes.of(middle_idx, first)
        trigrams = Tally.of(*Nodes.of(context_idx, bigram_idx), count, None)
        bigrams = Tally.of(bigrams, trigrams.nodes.key, None, None)
        contexts = Tally.of(contexts, trigrams.nodes.parent, trigrams.total, None)
        return cls(
            Tally.of(middles, bigrams.nodes.parent, bigrams.total, None),
            bigrams,
            contexts,
            trigrams,
        )

    def among(self, middles: Tally, bigrams: Tally, contexts: Tally) -> "TrigramCounts":
        """Reindex these trigrams, which share one middle word, under levels counted over all trigrams of that word."""
        context_idx = contexts.nodes.key.searchsorted(self.contexts.nodes.key)[
            self.trigrams.nodes.parent
        ]
        bigram_idx = bigrams.nodes.key.searchsorted(self.bigrams.nodes.key)[
            self.trigrams.nodes.key
        ]
        return TrigramCounts(
            middles,
            bigrams,
            contexts,
            self.trigrams._replace(nodes=Nodes(context_idx, bigram_idx)),
        )

    def smoothed(
        self, unigram: Callable[[np.ndarray], np.ndarray], discount: float
    ) -> list[tuple[Nodes, np.ndarray]]:
        """Return the four levels in trie layout, with each node's probability or backoff weight."""

        def interpolate(
            ngrams: Tally, parents: Tally, lower_order_probs: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            backoff = discount * parents.number / parents.total
            parent = ngrams.nodes.parent
            return (
                backoff,
                (ngrams.total - discount) / parents.total[parent]
                + backoff[parent] * lower_order_probs,
            )

        middles, bigrams, contexts, trigrams = (tally.nodes for tally in self)
        middle_backoff, bigram_probs = interpolate(
            self.bigrams, self.middles, unigram(bigrams.key)
        )
        context_backoff, trigram_probs = interpolate(
            self.trigrams, self.contexts, bigram_probs[trigrams.key]
        )
        ranked = Nodes(
            trigrams.parent,
            trigrams.key
            - find_run_starts(bigrams.parent)[contexts.parent[trigrams.parent]],
        )
        return [
            (middles, middle_backoff),
            (bigrams, bigram_probs),
            (contexts, context_backoff),
            (ranked, trigram_probs),
        ]
