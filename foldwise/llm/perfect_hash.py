"""A minimal perfect hash function built from a cascade of bit arrays (BBHash; Limasset et al., 2017).

Each level allocates two bits per unassigned key. A key with no collision sets its bit, and colliding keys move on to
the next level. A key's slot is the rank of its bit (the number of set bits before it), so a lookup probes fewer than
two levels on average and reads one precomputed count.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from foldwise.llm.hashing import sizes_to_offsets, mix64

BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps the n keys it was built from to unique slots in the range 0 to n - 1, using about 3.3 bits per key."""

    level_words: np.ndarray
    words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        if len(np.unique(keys)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        levels = []
        while len(keys):
            n_words = -(-BITS_PER_KEY * len(keys) // 64)
            positions = _bit_positions(keys, len(levels), n_words)
            has_single_key = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").tobytes())
            keys = keys[~has_single_key[positions]]
        return cls(
            np.array([len(level) // 8 for level in levels], "<u8"),
            np.frombuffer(b"".join(levels), "<u8"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        values = np.frombuffer(data, "<u8")
        return cls(*np.split(values[1:], [int(values[0])]))

    def to_bytes(self) -> bytes:
        """Serialize the level count, the level sizes in words, and the words as little-endian 64-bit integers."""
        return (
            len(self.level_words).to_bytes(8, "little")
            + self.level_words.tobytes()
            + self.words.tobytes()
        )

    @cached_property
    def _set_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self.words))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys map to -1 or an arbitrary slot, so callers must check a stored fingerprint."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, n_words in enumerate(self.level_words.tolist()):
            if not len(pending):
                break
            positions = _bit_positions(keys[pending], level, n_words)
            word_idx = word_offset + (positions >> 6)
            bit_mask = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = (self.words[word_idx] & bit_mask).astype(bool)
            rank = self._set_before[word_idx] + np.bitwise_count(
                self.words[word_idx] & (bit_mask - 1)
            )
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + n_words
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (mix64(keys, level) % np.uint64(64 * n_words)).astype(np.int64)
