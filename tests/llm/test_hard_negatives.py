import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm.hard_negatives import mine_hard_negatives
from foldwise.llm.rtree import HIGHEST, LOWEST, QueryBatch, RTree, sort_tile_recursive
from foldwise.sources.tables import read_table, create_small_df
from tests.llm.corpus import (
    assert_rows,
    rank,
    read_stored_rows,
    with_conflicting_columns,
)


def _make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(
            spark, rows, "vec_id long, embedding array<double>, label string"
        )
    )


def _reference_triplets(rows, anchor_modulus, scale):
    """Yield the expected triplets by scoring every anchor against every valid row."""
    valid_rows = [
        (vec_id, [math.floor(scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (label, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for anchor_id, anchor_point, anchor_label in (
        row for row in valid_rows if row[0] is not None and row[0] % anchor_modulus == 0
    ):
        scored = [
            (
                sum(a * b for a, b in zip(anchor_point, point)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, point, label in valid_rows
        ]
        scored.sort(key=lambda row: (-row[0], rank(row[1])))
        for positive_score, positive_id in [
            (score, vec_id)
            for score, vec_id, same_label in scored
            if same_label and vec_id != anchor_id
        ][:5]:
            negatives = [
                row
                for row in scored
                if not row[2]
                and 50 * positive_score <= 100 * row[0] <= 95 * positive_score
            ]
            yield from (
                (
                    anchor_id,
                    positive_id,
                    negative_rank,
                    negative_id,
                    positive_score,
                    score,
                )
                for negative_rank, (score, negative_id, _) in enumerate(
                    negatives[:3], 1
                )
            )


def test_triplets_match_full_scan_on_stored_embeddings(spark, small_dir):
    triplets_df = mine_hard_negatives(
        read_table(spark, small_dir, "embeddings"), "vec_id % 50 = 0"
    )
    assert_rows(
        triplets_df,
        _reference_triplets(
            read_stored_rows(small_dir, "embeddings", "vec_id", "embedding", "label"),
            50,
            256,
        ),
    )


@pytest.mark.usefixtures("both_plans")
def test_handles_ties_duplicates_label_skew_and_invalid_rows(spark):
    rng = np.random.default_rng(1)
    points = rng.integers(-3, 4, (240, 3)).astype(float)
    labels = rng.choice(list("aaabcde"), 240)
    points[::3] = 2, 1, 1
    rows = list(zip(range(240), points.tolist(), labels.tolist()))
    invalid_rows = [
        (300, None, "a"),
        (305, [1.0, None, 1.0], "a"),
        (310, [math.inf] * 3, "b"),
        (315, [1.0] * 3, None),
    ]
    ragged_rows = [
        (320, [], "a"),
        (325, [3.0], "b"),
        (330, [3.0, 3.0, 3.0, 9.0], "a"),
        (335, [math.nan], "c"),
    ]
    rows += [
        *invalid_rows,
        *ragged_rows,
        rows[10],
        rows[11],
        (None, [9.0] * 3, "a"),
        (None, [3.0] * 3, "b"),
        (-5, [1.0], "z"),
    ]
    expected = list(_reference_triplets(rows, 5, 1))
    assert (
        len(expected) > 500
        and any(row[4] == 0 for row in expected)
        and any(row[1] is None for row in expected)
    )
    assert_rows(
        mine_hard_negatives(_make_vectors_df(spark, rows), "vec_id % 5 = 0", scale=1),
        expected,
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [1.0], "a")], [(0, [1.0], "a"), (1, [-1.0], "a"), (2, [-0.7], "b")]],
)
def test_returns_no_triplets_without_anchors_or_positive_scores(spark, rows):
    assert not mine_hard_negatives(_make_vectors_df(spark, rows), "vec_id = 0").count()


def test_tiles_are_full_and_do_not_overlap():
    points = np.random.default_rng(0).permutation(np.indices((12, 12)).reshape(2, -1).T)
    tiles = sort_tile_recursive(points, 16)
    assert sorted(np.concatenate(tiles)) == list(range(144))
    assert [np.ptp(points[tile], axis=0).tolist() for tile in tiles] == [[3, 3]] * 9


@settings(max_examples=40, deadline=None)
@given(
    st.integers(0, 10**6),
    st.sampled_from([2, 100, 10**8]),
    st.integers(1, 9),
    st.integers(1, 300),
    st.booleans(),
)
def test_rtree_search_matches_full_scan(seed, span, n_dims, n_points, same_label):
    rng = np.random.default_rng(seed)
    points = rng.integers(-span, span, (n_points, n_dims))
    query_points = rng.integers(-span, span, (7, n_dims))
    ids = rng.permutation(n_points)
    labels = rng.integers(0, 3, n_points)
    bounds = np.sort(rng.choice((query_points @ points.T).ravel(), (2, 7, 3)), axis=0)
    queries = QueryBatch(query_points, np.arange(7), np.arange(7) % 4, *bounds)
    result = RTree(points, ids, labels, leaf_points=4).search(
        queries, 3, same_label=same_label
    )
    for query, window in np.ndindex(7, 3):
        scores = points @ query_points[query]
        label_matches = labels == query % 4
        eligible = (
            label_matches & (ids != query) if same_label else ~label_matches
        ) & (scores == scores.clip(*bounds[:, query, window]))
        top_k = [
            pair
            for pair in zip(-result.scores[query, window], result.ids[query, window])
            if -pair[0] > LOWEST
        ]
        assert top_k == sorted(zip(-scores[eligible], ids[eligible]))[:3]


@pytest.mark.parametrize(
    "window",
    [(LOWEST + 1, HIGHEST), (0, 20_000)],
    ids=["below the k-th", "outside the window"],
)
def test_rtree_search_prunes_most_nodes_in_low_dimensions(window):
    points = np.random.default_rng(0).integers(-1_000, 1_000, (40_000, 2))
    queries = QueryBatch(
        np.array([[70, -40]]),
        np.array([-1]),
        np.array([1]),
        *np.reshape(window, (2, 1, 1)),
    )
    result = RTree(
        points, np.arange(40_000), np.zeros(40_000, int), leaf_points=16
    ).search(queries, 3, same_label=False)
    scores = np.sort(points @ [70, -40])
    assert (
        result.scores.ravel().tolist() == scores[scores <= window[1]][:-4:-1].tolist()
        and result.n_scored < 2_000
    )
