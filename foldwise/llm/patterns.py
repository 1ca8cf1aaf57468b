"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

The planning cost depends only on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

MAX_LENGTH_BUCKETS = 256
MAX_PATTERN_DEPTH = 3
TOLERANCE = 1e-9


class Pack(NamedTuple):
    """A layout shared by ``repeats`` sequences, each with the (length, copies) ``contents`` and ``free`` unused tokens."""

    free: int
    contents: tuple[tuple[int, int], ...]
    repeats: int


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[Pack]:
    """Return packs that hold exactly the pieces in ``histogram``, which maps lengths to counts."""
    remaining = Counter(histogram)
    packs = []
    for pattern, repeats in fit_patterns(remaining, capacity):
        packs += _fill_pattern(pattern, repeats, remaining, capacity)
    return _best_fit_decreasing(remaining, packs, capacity)


def fit_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[tuple[int, ...], int]]:
    """Return patterns of slot sizes that fill a sequence, with the repeat counts that best match the histogram.

    Lengths are rounded up into at most ``MAX_LENGTH_BUCKETS`` slot sizes, and repeat counts are rounded to integers.
    """
    n_buckets = min(capacity, MAX_LENGTH_BUCKETS)
    bucket_counts = np.zeros(n_buckets + 1)
    for length, count in histogram.items():
        bucket_counts[-(-length * n_buckets // capacity)] += count
    patterns = list(_integer_partitions(n_buckets, MAX_PATTERN_DEPTH, n_buckets))
    pattern_matrix = np.array(
        [np.bincount(pattern, minlength=n_buckets + 1) for pattern in patterns], float
    )
    repeats = np.rint(non_negative_least_squares(pattern_matrix, bucket_counts))
    return [
        (
            tuple(size * capacity // n_buckets for size in patterns[idx]),
            int(repeats[idx]),
        )
        for idx in np.flatnonzero(repeats)
    ]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find weights >= 0 that minimize ``||weights @ matrix - target||`` using the Lawson-Hanson active-set method.

    The solution has at most ``len(target)`` positive weights, so rounding them introduces little error.
    """
    active, weights = np.zeros(0, int), np.zeros(0)
    residual = target
    min_gain = TOLERANCE * max(1.0, target.max())
    while (gains := matrix @ residual).max() > min_gain:
        active = np.append(active, gains.argmax())
        weights = np.append(weights, 0.0)
        while (
            unconstrained := np.linalg.solve(
                matrix[active] @ matrix[active].T, matrix[active] @ target
            )
        ).min() < 0:
            infeasible = np.flatnonzero(unconstrained < 0)
            step_sizes = weights[infeasible] / (
                weights[infeasible] - unconstrained[infeasible]
            )
            weights = np.maximum(
                0, weights + step_sizes.min() * (unconstrained - weights)
            )
            drop_idx = infeasible[step_sizes.argmin()]
            active = np.delete(active, drop_idx)
            weights = np.delete(weights, drop_idx)
        weights = unconstrained
        prev_residual = residual
        residual = target - unconstrained @ matrix[active]
        if residual @ residual >= prev_residual @ prev_residual:
            break
    return np.bincount(active, weights, len(matrix))


def _integer_partitions(
    total: int, max_terms: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield the partitions of ``total`` into at most ``max_terms`` descending terms up to ``max_value``, largest first."""
    if not total:
        yield ()
    elif max_terms:
        for first in range(min(total, max_value), (total - 1) // max_terms, -1):
            for rest in _integer_partitions(total - first, max_terms - 1, first):
                yield first, *rest


def _fill_pattern(
    pattern: tuple[int, ...], repeats: int, remaining: Counter, capacity: int
) -> Iterator[Pack]:
    """Fill a pattern with pieces removed from ``remaining``, while the padding stays within the bucket rounding error.

    Each slot takes the longest piece that fits, and its unused space carries over to the next slot.
    """
    max_padding = len(pattern) * (capacity // MAX_LENGTH_BUCKETS)
    while repeats:
        lengths, selected, free_space = sorted(+remaining), Counter(), 0
        for size in pattern:
            free_space += size
            if idx := bisect_right(lengths, free_space):
                length = lengths[idx - 1]
                selected[length] += 1
                free_space -= length
                if selected[length] == remaining[length]:
                    del lengths[idx - 1]
        if free_space > max_padding:
            return
        count = min(
            repeats,
            *(remaining[length] // copies for length, copies in selected.items()),
        )
        remaining.subtract(
            {length: count * copies for length, copies in selected.items()}
        )
        repeats -= count
        yield Pack(capacity - sum(selected.elements()), tuple(selected.items()), count)


def _best_fit_decreasing(
    remaining: Counter, packs: list[Pack], capacity: int
) -> list[Pack]:
    """Assign the remaining pieces, longest first, to the fullest sequences they fit in, adding sequences as needed."""
    packs = sorted(packs)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            idx = bisect_left(packs, length, key=lambda pack: pack.free)
            pack = packs.pop(idx) if idx < len(packs) else Pack(capacity, (), count)
            copies = min(pack.free // length, count)
            n_filled = min(pack.repeats, count // copies)
            insort(
                packs,
                Pack(
                    pack.free - copies * length,
                    (*pack.contents, (length, copies)),
                    n_filled,
                ),
            )
            if pack.contents and n_filled < pack.repeats:
                insort(packs, pack._replace(repeats=pack.repeats - n_filled))
            count -= n_filled * copies
    return packs
