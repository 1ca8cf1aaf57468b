"""Order MinHash (Marçais et al., 2019): locality-sensitive hashing for edit distance.

Each word k-mer is tagged with its occurrence index. A signature lists the k-mers with the smallest values under one
hash function, in text order, so texts with the same phrases in a different order get different signatures.
"""

from dataclasses import dataclass
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from foldwise.llm.hashing import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    expand,
    hash_windows,
    hash_with_occurrence_index,
    mix64,
)
from foldwise.llm.texts import Words, to_list_array, records

_TAKEN_MASK = np.uint64(0xFFFFFFFF << 32)


class SamplingConfig(NamedTuple):
    """Sampling parameters: ``n_draws`` hash functions that each select ``depth`` k-mers of ``k`` words.

    Texts whose k-mers have Jaccard similarity J and appear in the same order collide with probability J ** depth per draw.
    """

    k: int
    depth: int
    n_draws: int

    def draw(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the signature and span for each text and draw.

        The span is the smallest fraction of the text that covers all selected k-mers, and may wrap around from the end
        to the start. The start and end boundaries count as words. Texts with no words or no k-mers have spans of 0.
        """
        kmer_counts = np.where(
            words.counts > 0, np.maximum(words.counts + 3 - self.k, 0), 0
        )
        text_idx, kmer_idx = expand(kmer_counts)
        window_hashes = hash_windows(np.insert(words.hashes, words.bounds, 0), self.k)
        kmers = hash_with_occurrence_index(
            window_hashes[words.bounds[text_idx] + text_idx + kmer_idx], text_idx
        )
        has_kmers = kmer_counts > 0
        offsets = sizes_to_offsets(kmer_counts)[:-1][has_kmers]
        sizes = kmer_counts[has_kmers, None]

        # Pack the permuted hash into the high bits and the position into the low bits, so the min also gives the argmin.
        hashes = kmers << 32
        positions = np.arange(len(kmers), dtype=np.uint64)
        packed = np.empty_like(kmers)
        selected = np.empty((self.depth, len(offsets), self.n_draws), np.int64)
        for draw_idx, multiplier in enumerate(mix64(np.arange(self.n_draws), 1) | 1):
            np.multiply(hashes, multiplier, out=packed)
            packed |= positions
            for min_positions in selected[:, :, draw_idx]:
                min_positions[:] = np.minimum.reduceat(packed, offsets) & ~_TAKEN_MASK
                packed[min_positions] |= _TAKEN_MASK
        selected.sort(axis=0)

        combined_hashes = mix64(np.arange(self.n_draws))
        for selected_kmers in kmers[selected]:
            combined_hashes = combined_hashes * GOLDEN_GAMMA + selected_kmers
        signatures, spans = (
            np.zeros((len(kmer_counts), self.n_draws), dtype)
            for dtype in (np.uint64, float)
        )
        max_gap = np.diff(selected, axis=0, append=selected[:1] + sizes).max(axis=0)
        signatures[has_kmers], spans[has_kmers] = (
            combined_hashes,
            (sizes - max_gap + 1) / sizes,
        )
        return signatures.view(np.int64), spans


@dataclass(frozen=True)
class OrderMinHash:
    """Computes Order MinHash signatures, applying the same ``samplings`` to every text.

    Five-word shingles find near duplicates whose edits leave long runs intact. Scattered edits break nearly all of
    those shingles, so bigrams are sampled too.

    Near duplicates match throughout, whereas k-mers that lie close together only indicate a shared passage. A draw
    therefore emits a signature only if it spans more than ``min_span`` of the text. A passage up to that length, or a
    header and footer, is never enough to put two texts in the same bucket, no matter how many texts contain it.
    """

    samplings: tuple[SamplingConfig, ...] = (
        SamplingConfig(k=5, depth=3, n_draws=64),
        SamplingConfig(k=2, depth=3, n_draws=160),
    )
    min_span: float = 0.5

    def sketch(self, texts: list[bytes]) -> pa.StructArray:
        """Return each text's word ``digest``, ``n_words`` and ``signatures``. Texts without words have no signatures."""
        words = Words(texts)
        signatures, spans = map(
            np.hstack, zip(*(sampling.draw(words) for sampling in self.samplings))
        )
        exceeds_min_span = spans > self.min_span
        contents = (
            hashes.tobytes() or b"#" + text
            for hashes, text in zip(np.split(words.hashes, words.bounds[1:]), texts)
        )
        return records(
            digest=[blake2b(content, digest_size=16).digest() for content in contents],
            n_words=words.counts,
            signatures=to_list_array(
                sizes_to_offsets(exceeds_min_span.sum(axis=1)),
                signatures[exceeds_min_span],
            ),
        )
