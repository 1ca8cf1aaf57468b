"""Vectorized 64-bit hashing of words and windows over batches of texts, deterministic across machines."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixing function. It is bijective, so distinct values never collide."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(int(GOLDEN_GAMMA) * (seed + 1) % 2**64)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the sizes of consecutive segments, return each element's segment index and position within the segment."""
    segment_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_indices,
        np.arange(len(segment_indices)) - sizes_to_offsets(sizes)[segment_indices],
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the rows that differ from the previous row, including the first row."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start.nonzero()[0]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique integers and each input value's index among them. May overwrite ``values``.

    When a value and its index fit in one 64-bit word, this uses a direct sort, which is much faster than an argsort.
    """
    index_bits = len(values).bit_length()
    if (
        int(max(-values.min(initial=0), values.max(initial=0))).bit_length()
        + index_bits
        > 63
    ):
        return np.unique(values, return_inverse=True)
    indices = np.arange(len(values))
    values <<= index_bits
    values |= indices
    values.sort()
    np.bitwise_and(values, (1 << index_bits) - 1, out=indices)
    values >>= index_bits
    is_new = np.ones(len(values), bool)
    codes = np.empty(len(values), np.int64)
    np.not_equal(values[1:], values[:-1], out=is_new[1:])
    uniques = values.compress(is_new)
    is_new[:1] = False
    codes.put(indices, np.cumsum(is_new, out=values))
    return uniques, codes


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view in which element ``i`` holds the eight bytes starting at offset ``i``."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]``. ``data`` must have eight bytes of padding after the last span."""
    uint64_view = sliding_uint64_view(data)
    sizes = ends - starts
    hashes = (
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64) * GOLDEN_GAMMA
    long_spans = np.flatnonzero(sizes > 8)
    segment_index, chunk_index = expand((sizes[long_spans] - 1) // 8)
    span = long_spans[segment_index]
    offset = 8 * chunk_index + 8
    tail_chunks = (
        uint64_view[starts[span] + offset]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span] - offset, 8)]
    )
    np.add.at(
        hashes, span, mix64(tail_chunks + offset.astype(np.uint64) * GOLDEN_GAMMA)
    )
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``length`` hashes."""
    n_windows = max(0, len(hashes) - length + 1)
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(length):
        window_hashes += hashes[offset : offset + n_windows]
        window_hashes *= GOLDEN_GAMMA
    return window_hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def find_duplicate_indices(keys: np.ndarray) -> np.ndarray:
    """Return the indices, in ascending order, of the keys that occur more than once."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    pair_starts = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[pair_starts]] = is_duplicate[order[pair_starts + 1]] = True
    return np.flatnonzero(is_duplicate)


def hash_with_occurrence_index(
    hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Rehash each value with its number of previous occurrences in the same text, turning multisets into sets."""
    keys = hashes + text_indices.astype(np.uint64) * GOLDEN_GAMMA
    duplicates = find_duplicate_indices(keys)
    duplicates = duplicates[np.argsort(keys[duplicates], kind="stable")]
    occurrence_index = np.zeros(len(keys), np.uint64)
    occurrence_index[duplicates] = expand(
        np.diff(find_run_starts(keys[duplicates]), append=len(duplicates))
    )[1]
    return mix64(hashes + occurrence_index * GOLDEN_GAMMA)
