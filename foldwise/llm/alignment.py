"""Edit similarity of word sequences, computed with banded alignment."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from foldwise.llm.hashing import sizes_to_offsets, expand, hash_with_occurrence_index

STRIP_COLUMNS = 128
INITIAL_BAND_WIDTH = 128


def max_edit_distance(length: int | np.ndarray, threshold: float) -> int | np.ndarray:
    """Return the largest edit distance that meets the similarity threshold, given the longer sequence's length."""
    return np.int64((1 - threshold) * length + 1e-9)


def is_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Check whether 1 - edit distance / longer length is at least ``threshold``, widening the band only as needed."""
    max_distance = int(max_edit_distance(max(len(left), len(right)), threshold))
    length_diff = abs(len(left) - len(right))
    if length_diff > max_distance:
        return False
    band = min(max_distance, length_diff + INITIAL_BAND_WIDTH)
    while banded_edit_distance(left, right, band) > max_distance:
        if band == max_distance:
            return False
        band = min(max_distance, 4 * band)
    return True


def banded_edit_distance(rows: np.ndarray, columns: np.ndarray, band: int) -> int:
    """Return the edit distance if it is at most ``band``, else an upper bound. Lengths may differ by up to ``band``.

    Each column of the DP matrix is stored as two bit vectors, the positive (``vp``) and negative (``vn``) vertical
    deltas (Myers, 1999). Each strip of columns keeps only the rows within the band.
    """
    top_distance = low = high = vp = vn = 0
    for start in range(0, len(columns), STRIP_COLUMNS):
        strip = columns[start : start + STRIP_COLUMNS]
        new_low = max(0, start - band)
        new_high = min(len(rows), start + len(strip) + band)
        vp |= (1 << new_high - low) - (1 << high - low)
        dropped_mask = (1 << new_low - low) - 1
        top_distance += (
            (vp & dropped_mask).bit_count()
            - (vn & dropped_mask).bit_count()
            + len(strip)
        )
        vp = vp >> new_low - low
        vn = vn >> new_low - low
        low = new_low
        high = new_high
        band_mask = (1 << high - low) - 1
        for match_bits in np.packbits(
            strip[:, None] == rows[low:high], axis=1, bitorder="little"
        ):
            xv = int.from_bytes(match_bits, "little") | vn
            d0 = ((xv & vp) + vp ^ vp) | xv
            hp = (vn | ~(d0 | vp)) << 1 | 1
            vp = ((d0 & vp) << 1 | ~(d0 | hp)) & band_mask
            vn = hp & d0 & band_mask
    return top_distance + vp.bit_count() - vn.bit_count() + len(rows) - high


class CandidateText(NamedTuple):
    """A candidate text in a tile, with its current cluster root, its words and its bucket signatures."""

    root: int
    words: np.ndarray
    signatures: frozenset[int]


def link_similar_classes(
    texts: Sequence[CandidateText],
    n_probes: int,
    first_candidate: int,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Yield edges that merge the clusters of similar texts that share a bucket.

    The first ``n_probes`` texts are compared with those from index ``first_candidate`` on, using prefix filtering:
    texts that are d edits apart lack at most d of each other's words, so they share one of their d + 1 rarest words.
    Only those pairs are checked, and only while they belong to different clusters.
    """
    lengths = np.array([len(text.words) for text in texts])
    offsets, (text_idx, position) = sizes_to_offsets(lengths), expand(lengths)
    token_hashes = hash_with_occurrence_index(
        np.concatenate([text.words for text in texts]), text_idx
    )
    _, token_ids, counts = np.unique(
        token_hashes, return_inverse=True, return_counts=True
    )
    token_ranks = np.argsort(np.argsort(counts, kind="stable"))[token_ids]
    token_ranks = np.sort(text_idx * len(counts) + token_ranks) % len(counts)
    is_indexed = (position <= max_edit_distance(lengths, threshold)[text_idx]) & (
        text_idx >= first_candidate
    )
    order = np.argsort(token_ranks[is_indexed])
    index_tokens = token_ranks[is_indexed][order]
    postings = text_idx[is_indexed][order]

    roots = np.array([text.root for text in texts])
    in_probe = np.zeros(len(counts), bool)
    for i, text in enumerate(texts[:n_probes]):
        probe_tokens = token_ranks[offsets[i] : offsets[i + 1]]
        prefix = probe_tokens[: max_edit_distance(len(probe_tokens), threshold) + 1]
        posting_starts = index_tokens.searchsorted(prefix)
        prefix_idx, offset = expand(
            index_tokens.searchsorted(prefix, "right") - posting_starts
        )
        candidates = np.unique(postings[posting_starts[prefix_idx] + offset])
        candidates = candidates[(candidates > i) & (roots[candidates] != roots[i])]
        in_probe[probe_tokens] = True
        candidate_idx, offset = expand(lengths[candidates])
        overlaps = np.bincount(
            candidate_idx,
            in_probe[token_ranks[offsets[candidates][candidate_idx] + offset]],
            len(candidates),
        )
        in_probe[probe_tokens] = False
        max_lengths = np.maximum(lengths[candidates], len(probe_tokens))
        for j in candidates[
            max_lengths - overlaps <= max_edit_distance(max_lengths, threshold)
        ]:
            should_compare = roots[j] != roots[i] and not text.signatures.isdisjoint(
                texts[j].signatures
            )
            if should_compare and is_similar(text.words, texts[j].words, threshold):
                yield text.root, texts[j].root
                roots[roots == roots[j]] = roots[i]
