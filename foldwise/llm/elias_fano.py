"""Succinct integer sequences with vectorized random access directly on the encoded data.

Each sequence is a single array of 64-bit words with a size header, so it can be stored anywhere in a memory-mapped file.
"""

from functools import cached_property

import numpy as np

from foldwise.functions import arrays
from foldwise.llm.hashing import sizes_to_offsets, find_run_starts

VALUES_PER_BATCH = 1 << 14
# Lookup table from each byte value to the positions of its set bits, in ascending order.
_SET_BIT_POSITIONS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).astype(np.uint8)


class PackedInts:
    """Non-negative integers, bit-packed at the width of the largest value."""

    def __init__(self, words: np.ndarray):
        self.size, self.width = map(int, words[:2])
        self.n_words = 4 + self.size * self.width // 64
        self._words = words[2 : self.n_words]

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        width = int(values.max(initial=0)).bit_length()
        words = np.zeros(4 + len(values) * width // 64, np.uint64)
        words[:2] = len(values), width
        for chunk in arrays.chunk_slices(len(values), VALUES_PER_BATCH):
            bit_offset = 128 + np.arange(chunk.start, chunk.stop) * width
            chunk_values = values[chunk].astype(np.uint64)
            word_index = bit_offset >> 6
            shift = (bit_offset & 63).view(np.uint64)
            np.add.at(words, word_index, chunk_values << shift)
            np.add.at(words, word_index + 1, chunk_values >> 1 >> (63 - shift))
        return words

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offset = indices * self.width
        word_index = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        unmasked = self._words.take(word_index) >> shift | self._words.take(
            word_index + 1
        ) << 1 << (63 - shift)
        return (unmasked & np.uint64((1 << self.width) - 1)).view(np.int64)


class _SelectIndex:
    """Select index over a bit vector: finds the position of the n-th set bit."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.before = sizes_to_offsets(np.bitwise_count(words))

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        word_index = self.before.searchsorted(ranks, "right") - 1
        word = self.words.take(word_index)
        remaining = (ranks - self.before.take(word_index)).astype(np.uint8)
        bit_offset = np.zeros(len(word_index), np.uint8)
        for half_width in (32, 16, 8):
            low_popcount = np.bitwise_count(word & np.uint64((1 << half_width) - 1))
            in_upper_half = (remaining >= low_popcount).view(np.uint8)
            remaining -= low_popcount * in_upper_half
            bit_offset += half_width * in_upper_half
            word >>= half_width * in_upper_half
        return (
            64 * word_index
            + bit_offset
            + _SET_BIT_POSITIONS.take(8 * (word & 255).view(np.int64) + remaining)
        )


class EliasFano:
    """A non-empty, non-decreasing sequence in about 2 + log2(last / size) bits per value (Elias 1974; Vigna 2013).

    The low bits of each value are bit-packed. The high bits (its bucket) are unary-coded: value ``i`` sets bit
    ``bucket + i``.
    """

    def __init__(self, words: np.ndarray):
        self.last, self.low_bits = map(int, words[:2])
        self._low = PackedInts(words[2:])
        self.size, high_start = self._low.size, 2 + self._low.n_words
        self.n_words = high_start + ((self.last >> self.low_bits) + self.size) // 64 + 1
        self._high = words[high_start : self.n_words]

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        last = int(values[-1])
        low_bits = max(0, (last // len(values)).bit_length() - 1)
        high = np.zeros(64 * (((last >> low_bits) + len(values)) // 64 + 1), bool)
        high[(values >> low_bits) + np.arange(len(values))] = True
        low = PackedInts.encode(values & ((1 << low_bits) - 1))
        return np.concatenate(
            [
                np.uint64([last, low_bits]),
                low,
                np.packbits(high, bitorder="little").view("<u8"),
            ]
        )

    @cached_property
    def _ones(self) -> _SelectIndex:
        return _SelectIndex(self._high)

    @cached_property
    def _zeros(self) -> _SelectIndex:
        return _SelectIndex(~self._high)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones(indices) - indices) << self.low_bits | self._low[indices]

    def successors(
        self, targets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each target, return the first index in ``[start, end)`` whose value is >= the target (``end`` if there is
        none), and whether that value is an exact match."""
        buckets = np.minimum(targets, self.last) >> self.low_bits
        target_lows = targets - (buckets << self.low_bits)
        # Adjacent targets often share a bucket, so look up the bucket bounds once per run.
        run_starts = find_run_starts(buckets)
        run_buckets = buckets[run_starts]
        run_lengths = np.diff(run_starts, append=len(buckets))
        bucket_starts = np.where(
            run_buckets > 0, self._zeros((run_buckets - 1).clip(0)) - run_buckets + 1, 0
        )
        low, high = (
            bound.repeat(run_lengths).clip(starts, ends)
            for bound in (bucket_starts, self._zeros(run_buckets) - run_buckets)
        )
        # Binary search with decreasing power-of-two steps. The largest buckets sort first; smaller ones join in later.
        n_steps = np.frexp(high - low)[1].astype(np.uint8)
        order = np.argsort(~n_steps, kind="stable")
        cursor = low.take(order) - 1
        last_index = high.take(order) - 1
        search_keys = target_lows.take(order)
        for power, n_active in reversed(
            list(enumerate(len(order) - np.bincount(n_steps).cumsum()[:-1]))
        ):
            probe = np.minimum(cursor[:n_active] + (1 << power), last_index[:n_active])
            cursor[:n_active] += (probe - cursor[:n_active]) * (
                self._low[probe] < search_keys[:n_active]
            )
        low[order] = cursor + 1
        return low, (low < high) & (self._low[low] == target_lows)
