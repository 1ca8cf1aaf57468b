"""Distance computations between a task's queries and its training rows.

A low-precision pass selects the candidate neighbours, with a margin for its own rounding error.
Only those candidates need double-precision distances for the result to be exact.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from foldwise.functions import arrays
from foldwise.functions.values import TIE_DECIMALS

EUCLIDEAN, MANHATTAN, GAP_EUCLIDEAN = METRICS = (
    "euclidean",
    "manhattan",
    "nan_euclidean",
)
# Two distances that round to the same value differ by no more than this.
TIE_WIDTH = 2 * 10.0**-TIE_DECIMALS

# Batch sizes that keep each step's working set in the CPU cache.
PAIRS_PER_BATCH = 1 << 18
TERMS_PER_PRODUCT = 1_000_000
SHORTLIST_PAIRS = 1 << 15
# Quantization steps across a bounding box. A distance plus its rounding margin still fits in 16 bits.
QUANTIZATION_LEVELS = 24_000
# The lookup table filter snaps queries to a coarser grid, moving them on average by this fraction of the median radius.
ROUNDING_ERROR_FRACTION = 1 / 32


def make_neighbor_dtype(n_values: int) -> np.dtype:
    """Return the dtype of a neighbour record: id, distance (NaN if there is no neighbour) and payload values."""
    return np.dtype(
        [
            ("id", np.int64),
            ("distance", np.float64),
            ("values", np.float64, (n_values,)),
        ]
    )


def closest(
    query_idx: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top k candidates by rounded distance, then id, as (query index, 0-based rank, candidate)."""
    distances = candidates["distance"].round(TIE_DECIMALS)
    min_query_idx = query_idx.min(initial=np.iinfo(query_idx.dtype).max)
    counts = np.bincount(query_idx - min_query_idx)
    position_bits = len(query_idx).bit_length()
    # Pack the query index, the leading bits of the distance and the position into one key for a single integer sort.
    distance_bits = 63 - len(counts).bit_length() - position_bits
    keys = (query_idx - min_query_idx) << distance_bits | distances.view(np.int64) >> (
        63 - distance_bits
    )
    keys = np.sort(keys << position_bits | np.arange(len(query_idx)))
    order = keys & ((1 << position_bits) - 1)
    keys = keys >> position_bits
    # Ties are rare, so apply the much slower three-key sort only to tied entries.
    is_duplicate = np.diff(keys, prepend=-1, append=-2) == 0
    tied = np.flatnonzero(is_duplicate[:-1] | is_duplicate[1:])
    order[tied] = order[tied][
        np.lexsort((candidates["id"][order[tied]], distances[order[tied]], keys[tied]))
    ]
    ranks = arrays.positions_within_runs(counts.clip(max=k))
    top_k_idx = order.take(
        (np.cumsum(counts) - counts).repeat(counts.clip(max=k)) + ranks
    )
    return query_idx.take(top_k_idx), ranks, candidates.take(top_k_idx)


def to_neighbor_matrix(
    results: Iterable[tuple[np.ndarray, ...]], n_queries: int, k: int, dtype: np.dtype
) -> np.ndarray:
    """Arrange `closest` results into a matrix with one row of k neighbours per query."""
    neighbors = np.zeros((n_queries, k), dtype)
    neighbors["distance"] = np.nan
    for query_idx, ranks, records in results:
        neighbors.put(query_idx * k + ranks, records)
    return neighbors


def compute_distance(differences: np.ndarray, metric: str) -> np.ndarray:
    """Return the norm of each row of differences. 'nan_euclidean' skips NaNs and rescales to the full feature count."""
    if metric == MANHATTAN:
        return np.einsum("ij->i", np.abs(differences))
    if metric == EUCLIDEAN:
        return np.sqrt(np.einsum("ij,ij->i", differences, differences))
    is_shared = ~np.isnan(differences)
    shared_diffs = np.where(is_shared, differences, 0.0)
    with np.errstate(invalid="ignore"):
        return np.sqrt(
            np.einsum("ij,ij->i", shared_diffs, shared_diffs)
            * differences.shape[1]
            / is_shared.sum(axis=1)
        )


def compute_box_distance(
    query_columns: np.ndarray, low: np.ndarray, high: np.ndarray, metric: str
) -> np.ndarray:
    """Return each query's minimum distance to a bounding box. ``query_columns`` has shape (n_features, n_queries)."""
    diffs = np.maximum(query_columns, low[:, None])
    np.minimum(diffs, high[:, None], out=diffs)
    diffs -= query_columns
    if metric == MANHATTAN:
        return np.abs(diffs, out=diffs).sum(axis=0)
    if metric == EUCLIDEAN:
        return np.sqrt(np.einsum("ij,ij->j", diffs, diffs))
    n_shared = len(query_columns) - np.isnan(diffs).sum(axis=0, dtype=np.int32)
    with np.errstate(invalid="ignore"):
        return np.sqrt(
            np.fmax(np.square(diffs, out=diffs), 0.0, out=diffs).sum(axis=0)
            * len(query_columns)
            / n_shared
        )


def find_queries_in_range(box_distances: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Return the indices of the queries whose radius reaches the bounding box, allowing for rounding and ties."""
    return np.flatnonzero(box_distances <= radius * (1 + 1e-12) + TIE_WIDTH)


class _DistanceFilter(NamedTuple):
    """A low-precision prefilter based on approximate scores that increase with distance.

    ``figures`` computes the scores for a subset of the queries and a slice of the points. ``limits`` holds the
    queries' radii as scores. ``widen`` adds the error margin: it returns the highest possible score for a row that
    is no farther away than a row with the given score.
    """

    figures: Callable[[slice | np.ndarray, slice], np.ndarray]
    limits: np.ndarray
    widen: Callable[[np.ndarray, slice], np.ndarray]


def _make_dot_product_fn(
    left: np.ndarray, right: np.ndarray
) -> Callable[[slice | np.ndarray, slice], np.ndarray]:
    """Return a function that computes dot products of selected ``left`` rows with a slice of ``right`` rows.

    The product is tiled because BLAS is fastest on small blocks.
    """
    left, right = left.astype(np.float32), np.ascontiguousarray(right.T, np.float32)

    def multiply(left_idx: slice | np.ndarray, right_slice: slice) -> np.ndarray:
        rows = (
            left[left_idx]
            if isinstance(left_idx, slice)
            else left.take(left_idx, axis=0)
        )
        columns = right[:, right_slice]
        result = np.empty((len(rows), columns.shape[1]), np.float32)
        for col_block in arrays.chunk_slices(
            columns.shape[1], TERMS_PER_PRODUCT // (6 * len(columns))
        ):
            for row_block in arrays.chunk_slices(
                len(rows), TERMS_PER_PRODUCT // columns[:, col_block].size
            ):
                np.matmul(
                    rows[row_block],
                    columns[:, col_block],
                    out=result[row_block, col_block],
                )
        return result

    return multiply


def _build_euclidean_filter(
    queries: np.ndarray, points: np.ndarray, radius: np.ndarray, allow_missing: bool
) -> _DistanceFilter:
    """Build a filter that computes squared distances as a single-precision matrix product."""
    center = np.median(np.nan_to_num(points[:: 1 + len(points) // 64]), axis=0)
    q, p = (
        centered if np.isfinite(centered).all() else np.nan_to_num(centered)
        for centered in (queries - center, points - center)
    )
    scale = max(np.abs(q).max(), np.abs(p).max(), 1.0)
    q, p = q / scale, p / scale
    q_norm = np.einsum("ij,ij->i", q, q)
    if allow_missing:
        q_present = ~np.isnan(queries)
        p_present = ~np.isnan(points)
        sum_squares = _make_dot_product_fn(
            np.c_[q * q, q_present, -2 * q], np.c_[p_present, p * p, p]
        )
        count_shared = _make_dot_product_fn(q_present, p_present)

        def compute_scores(
            query_idx: slice | np.ndarray, point_slice: slice
        ) -> np.ndarray:
            with np.errstate(invalid="ignore"):
                return sum_squares(query_idx, point_slice) / count_shared(
                    query_idx, point_slice
                )

    else:
        p_norm = np.einsum("ij,ij->i", p, p)
        compute_scores = _make_dot_product_fn(
            np.c_[q_norm, np.ones(len(q)), -2 * q], np.c_[np.ones(len(p)), p_norm, p]
        )
    rel_error = 10 * (3 * points.shape[1] + 4) * float(np.finfo(np.float32).eps)
    abs_error = (
        rel_error * q_norm + 10 * (TIE_WIDTH / scale) ** 2 / rel_error + 1e-30
    ).astype(np.float32)
    limits = np.minimum(radius / scale, 1e15) ** 2 / (
        points.shape[1] if allow_missing else 1
    )
    return _DistanceFilter(
        compute_scores,
        limits.astype(np.float32),
        lambda score, query_idx: np.abs(score) * (1 + rel_error) + abs_error[query_idx],
    )


def _quantize_inputs(
    queries: np.ndarray, points: np.ndarray, radius: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Quantize the queries, points and radii to int16. The points are transposed to (n_features, n_points).

    Clipping a query to the points' bounding box reduces all of its Manhattan distances by the same amount.
    """
    low, high = points.min(axis=0), points.max(axis=0)
    step = max((high - low).sum() / QUANTIZATION_LEVELS, TIE_WIDTH)
    clipped = queries.clip(low, high)
    limits = np.ceil(
        (radius * (1 + 1e-12) - np.abs(queries - clipped).sum(axis=1)) / step
    ).clip(-QUANTIZATION_LEVELS, QUANTIZATION_LEVELS)
    q = np.rint((clipped - low) / step).astype(np.int16)
    return (
        q,
        np.ascontiguousarray(np.rint((points - low) / step).T, np.int16),
        limits.astype(np.int16),
    )


def _compute_quantized_distances(
    queries: np.ndarray, point_columns: np.ndarray
) -> np.ndarray:
    result = np.zeros((len(queries), point_columns.shape[1]), np.int16)
    for batch in arrays.chunk_slices(
        len(queries), PAIRS_PER_BATCH // 4 // point_columns.shape[1]
    ):
        for query_values, point_values in zip(queries[batch].T, point_columns):
            diffs = query_values[:, None] - point_values
            result[batch] += np.abs(diffs, out=diffs)
    return result


def _build_manhattan_filter(
    queries: np.ndarray, points: np.ndarray, radius: np.ndarray
) -> _DistanceFilter:
    """Build a filter that computes Manhattan distances on coordinates quantized to int16."""
    q, p, limits = _quantize_inputs(queries, points, radius)

    def compute_scores(query_idx: slice | np.ndarray, point_slice: slice) -> np.ndarray:
        return _compute_quantized_distances(q[query_idx], p[:, point_slice])

    return _DistanceFilter(
        compute_scores,
        limits,
        lambda score, query_idx: score + np.int16(2 * len(p) + 1),
    )


def _build_lookup_table_filter(
    queries: np.ndarray, points: np.ndarray, radius: np.ndarray
) -> _DistanceFilter:
    """Build a variant of `_build_manhattan_filter` for many queries against a few points at a time.

    On a coarse grid, each feature has few distinct values. Their distances to the points are precomputed in a lookup
    table, so a query only sums one table row per feature.
    """
    q, p, limits = _quantize_inputs(queries, points, radius)
    step = max(1, int(4 * ROUNDING_ERROR_FRACTION * np.median(limits) / len(p)))
    levels = (q + step // 2) // step
    q_coarse = levels * step
    n_levels = levels.max(axis=0).astype(np.intp) + 1
    level_features = np.arange(len(p)).repeat(n_levels)
    level_values = (arrays.positions_within_runs(n_levels) * step).astype(np.int16)
    table_idx = np.ascontiguousarray((levels + (np.cumsum(n_levels) - n_levels)).T)
    rounding_error = np.abs(q_coarse - q).sum(axis=1, dtype=np.int16)

    @lru_cache(maxsize=1)
    def build_table(start: int, stop: int) -> np.ndarray:
        return np.abs(
            p[:, start:stop].take(level_features, axis=0) - level_values[:, None]
        )

    def compute_scores(query_idx: np.ndarray, point_slice: slice) -> np.ndarray:
        if len(query_idx) * len(p) < 2 * len(level_values):
            return _compute_quantized_distances(q_coarse[query_idx], p[:, point_slice])
        table = build_table(point_slice.start, point_slice.stop)
        lookup_idx = table_idx.take(query_idx, axis=1)
        result = np.zeros((len(query_idx), table.shape[1]), np.int16)
        for batch in arrays.chunk_slices(
            len(query_idx), PAIRS_PER_BATCH // 4 // table.shape[1]
        ):
            for row_idx in lookup_idx[:, batch]:
                result[batch] += table.take(row_idx, axis=0)
        return result

    return _DistanceFilter(
        compute_scores,
        limits - rounding_error,
        lambda score, query_idx: score
        + 2 * rounding_error[query_idx]
        + np.int16(2 * len(p) + 1),
    )


def _build_distance_filter(
    queries: np.ndarray, points: np.ndarray, metric: str, radius: np.ndarray
) -> _DistanceFilter:
    if metric == MANHATTAN:
        return _build_manhattan_filter(queries, points, radius)
    return _build_euclidean_filter(queries, points, radius, metric == GAP_EUCLIDEAN)


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Like ``flatnonzero``, but faster on very sparse masks because it skips eight entries at a time."""
    packed = np.packbits(mask)
    nonzero_bytes = np.flatnonzero(packed > 0)
    set_bits = np.flatnonzero(np.unpackbits(packed.take(nonzero_bytes)).view(bool))
    return nonzero_bytes.take(set_bits >> 3) << 3 | set_bits & 7


def find_radius_candidates(
    queries: np.ndarray,
    points: np.ndarray,
    patches: np.ndarray,
    metric: str,
    radius: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate (query, point) indices that include all points within each query's radius.

    The points of each patch must be contiguous. A query is only compared with patches whose bounding box is in range.
    """
    if not (len(queries) and len(points)):
        return
    starts = np.flatnonzero(np.diff(patches, prepend=-1))
    lows = np.fmin.reduceat(points, starts)
    highs = np.fmax.reduceat(points, starts)
    # A feature missing from some of a patch's rows may add zero distance for any query, so leave it unbounded.
    has_missing = np.logical_or.reduceat(np.isnan(points), starts) & ~np.isnan(lows)
    lows[has_missing], highs[has_missing] = -np.inf, np.inf
    use_lookup_table = metric == MANHATTAN
    prefilter = (
        _build_lookup_table_filter(queries, points, radius)
        if use_lookup_table
        else _build_distance_filter(queries, points, metric, radius)
    )
    max_scores = prefilter.widen(prefilter.limits, slice(None))
    query_columns = np.ascontiguousarray(queries.T)
    buffer = []
    n_buffered = 0
    for start, end, low, high in zip(starts, [*starts[1:], len(points)], lows, highs):
        in_range = find_queries_in_range(
            compute_box_distance(query_columns, low, high, metric), radius
        )
        for batch_idx in (
            in_range[batch]
            for batch in arrays.chunk_slices(
                len(in_range), PAIRS_PER_BATCH // (end - start)
            )
        ):
            is_candidate = (
                prefilter.figures(batch_idx, slice(start, end))
                <= max_scores.take(batch_idx)[:, None]
            )
            query_idx, point_idx = np.divmod(
                _sparse_flatnonzero(is_candidate), end - start
            )
            buffer.append((batch_idx.take(query_idx), point_idx + start))
            if (n_buffered := n_buffered + len(query_idx)) >= SHORTLIST_PAIRS:
                yield tuple(map(np.concatenate, zip(*buffer)))
                buffer, n_buffered = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def find_knn_candidates(
    queries: np.ndarray, points: np.ndarray, k: int, metric: str, radius: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate (query, point) indices that include each query's k nearest points within its radius, plus ties.

    Points are assigned to groups round-robin. The k-th smallest group minimum is an upper bound on the k-th smallest
    score, so only groups whose minimum is within that bound need to be scanned.
    """
    if not (len(queries) and len(points)):
        return
    group_size = max(1, math.isqrt(len(points) // (2 * k)))
    n_groups = -(-len(points) // group_size)
    padded_size = group_size * n_groups
    # Pad the last groups by repeating one of their own members, which leaves their minimum unchanged.
    padded = np.concatenate(
        [points, points[len(points) - n_groups : padded_size - n_groups]]
    )
    prefilter = _build_distance_filter(queries, padded, metric, radius)
    buffer = []
    for batch in arrays.chunk_slices(len(queries), PAIRS_PER_BATCH // padded_size):
        scores = prefilter.figures(batch, slice(None))
        group_minima = np.fmin.reduce(scores.reshape(-1, group_size, n_groups), axis=1)
        kth = min(k, n_groups) - 1
        max_scores = prefilter.widen(
            np.fmin(
                np.partition(group_minima, kth, axis=1)[:, kth], prefilter.limits[batch]
            ),
            batch,
        )
        query_idx, group_idx = np.divmod(
            np.flatnonzero(group_minima <= max_scores[:, None]), n_groups
        )
        member_idx = (query_idx * padded_size + group_idx)[:, None] + np.arange(
            0, padded_size, n_groups
        )
        buffer.append(
            member_idx[scores.take(member_idx) <= max_scores[query_idx, None]]
            + batch.start * padded_size
        )
        if sum(map(len, buffer)) >= SHORTLIST_PAIRS or batch.stop == len(queries):
            query_idx, point_idx = np.divmod(np.concatenate(buffer), padded_size)
            yield query_idx[point_idx < len(points)], point_idx[point_idx < len(points)]
            buffer = []
