import math
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm.clustering import Centroids, GapHeaps, cluster_vectors
from foldwise.llm.queries import heap_kmeans
from foldwise.sources.tables import create_small_df
from tests.llm.corpus import assert_rows, read_stored_rows, with_conflicting_columns


def _make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id long, embedding array<double>")
    )


def _reference_kmeans(rows, k, dimensions, rounds, scale, seed):
    """Run Lloyd's algorithm, comparing every vector with every centroid in each iteration."""
    valid_rows = [
        (vec_id, [math.floor(scale * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or ()) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    hashed = [
        (
            sha256(f"{seed}:{'' if vec_id is None else vec_id}".encode()).hexdigest(),
            point,
        )
        for vec_id, point in valid_rows
    ]
    points = np.array([point for _, point in valid_rows])
    centroids = np.array([point for _, point in sorted(hashed)[:k]])
    for iteration in range(rounds + 1):
        sq_dists = np.square(points[:, None] - centroids).sum(axis=2)
        nearest = sq_dists.argmin(axis=1)
        for cluster in set(nearest) if iteration < rounds else ():
            centroids[cluster] = (
                points[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
            )
    return [
        (vec_id, *assignment)
        for (vec_id, _), *assignment in zip(
            valid_rows, nearest.tolist(), sq_dists.min(axis=1).tolist()
        )
    ], centroids


def test_query_matches_lloyds_algorithm(spark, small_dir):
    assignments, centroids = _reference_kmeans(
        read_stored_rows(small_dir, "embeddings", "vec_id", "embedding"),
        8,
        64,
        10,
        1024,
        3,
    )
    inertia = [
        sum(distance for _, label, distance in assignments if label == cluster)
        for cluster in range(8)
    ]
    digests = [
        sha256(",".join(map(str, point)).encode()).hexdigest()
        for point in centroids.tolist()
    ]
    result_df = heap_kmeans(spark, small_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert_rows(
        result_df,
        [(*row, inertia[row[1]], sum(inertia), digests[row[1]]) for row in assignments],
    )


def test_recomputes_distances_only_for_expired_bounds(spark):
    rng = np.random.default_rng(0)
    rows = list(
        enumerate(
            (rng.normal(size=(3_000, 2)) + rng.integers(0, 2, (3_000, 2)) * 4).tolist()
        )
    )
    result = cluster_vectors(_make_vectors_df(spark, rows), k=5, dimensions=2, rounds=8)
    assert_rows(result.assignments, _reference_kmeans(rows, 5, 2, 8, 1024, 0)[0])
    assert (
        result.n_measured[0] == 3_000
        and result.n_measured[-1] < 600
        and len(result.n_measured) > 4
    )


@pytest.mark.parametrize("k", [1, 6, 400])
def test_handles_ties_duplicates_and_invalid_vectors(spark, k):
    grid = [
        (i, [float(i % 5), float(i % 3)] if i % 3 else [2.0, 1.0]) for i in range(120)
    ]
    invalid_rows = [
        (200, None),
        (201, []),
        (202, [1.0]),
        (203, [1.0, None]),
        (204, [math.nan, 0.0]),
        (205, [0.0, -math.inf]),
    ]
    rows = [
        *grid,
        *invalid_rows,
        grid[7],
        (7, [-9.5, 3.0]),
        (None, [4.0, 4.0]),
        (None, [-1.0, 0.0]),
        (2**62, [3e5, -3e5]),
    ]
    result = cluster_vectors(
        _make_vectors_df(spark, rows), k, dimensions=2, rounds=3, scale=1, seed=3
    )
    assignments, centroids = _reference_kmeans(rows, k, 2, 3, 1, 3)
    assert_rows(result.assignments, assignments)
    np.testing.assert_array_equal(result.centroids, centroids)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_returns_no_clusters_without_valid_vectors(spark, rows):
    result = cluster_vectors(_make_vectors_df(spark, rows), k=3, dimensions=2)
    assert not result.assignments.count() and not len(result.centroids)


def test_rejects_components_that_overflow_int64_distances(spark):
    with pytest.raises(ValueError, match="too large"):
        cluster_vectors(_make_vectors_df(spark, [(1, [1e30])]), k=1, dimensions=1)


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10**6), st.sampled_from([2, 50, 10**8]), st.integers(1, 5))
def test_heap_assignments_match_nearest_centroid_after_drift(seed, span, k):
    rng = np.random.default_rng(seed)
    points = rng.integers(-span, span, (200, 3))
    centroids = Centroids(points[:k], np.zeros(k, np.int64))
    heaps = GapHeaps([[] for _ in range(k)])
    heaps.push(np.arange(200), points, centroids)
    for _ in range(6):
        shifts = rng.integers(-1 - span // 20, 2 + span // 20, (k, 3)) * rng.integers(
            0, 2, (k, 1)
        )
        centroids = centroids.moved_to(centroids.points + shifts)
        heaps = GapHeaps.unpacked(heaps.packed())
        heaps.push(heaps.pop_expired(centroids.drift).members()[0], points, centroids)
        indices, clusters = heaps.members()
        nearest = (
            np.square(points[:, None] - centroids.points).sum(axis=2).argmin(axis=1)
        )
        assert sorted(zip(indices, clusters)) == list(enumerate(nearest))
