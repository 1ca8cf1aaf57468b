import random
import re
from collections import Counter
from itertools import batched, chain, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import near_duplicates, queries
from foldwise.llm.alignment import banded_edit_distance
from foldwise.llm.components import connected_components
from foldwise.llm.hashing import GOLDEN_GAMMA, hash_windows, mix64
from foldwise.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from foldwise.llm.order_minhash import OrderMinHash, SamplingConfig
from foldwise.llm.texts import Words
from foldwise.sources.tables import create_small_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_rows,
    make_documents_df,
    perturb_text,
    edge_case_documents,
    prose,
    read_stored_rows,
)
from tests.support import estimated_bytes


def edit_distance(first: np.ndarray, second: np.ndarray) -> int:
    row = offsets = np.arange(len(second) + 1)
    for i, word in enumerate(first, 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (second != word)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def reference_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def reference_duplicate_clusters(rows: list[tuple[int, str]]) -> list[tuple]:
    words = {
        doc_id: re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
        for doc_id, text in rows
    }
    hashes = {
        doc_id: np.array([hash(word) for word in doc_words])
        for doc_id, doc_words in words.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if 5 * len(set(words[a]) - set(words[b]))
        <= (max_length := max(len(words[a]), len(words[b])))
        and 5 * edit_distance(hashes[a], hashes[b]) <= max_length
    ]
    return [
        (doc_id, root, doc_id != root)
        for doc_id, root in reference_connected_components(list(hashes), edges).items()
    ]


@settings(deadline=None, database=None)
@given(st.integers(0, 10**6), st.integers(0, 600), st.integers(0, 90))
def test_banded_edit_distance_is_exact_within_band(seed, length, band_margin):
    rng = np.random.default_rng(seed)
    first = rng.integers(0, 4, length)
    second = np.repeat(
        np.where(rng.random(length) < 0.05, 9, first),
        rng.choice(3, length, p=[0.05, 0.9, 0.05]),
    )
    band = abs(len(first) - len(second)) + band_margin
    exact = edit_distance(first, second)
    actual = banded_edit_distance(first, second, band)
    assert actual == exact if exact <= band else actual >= exact


def compute_signatures(
    texts: list[str], minhash: OrderMinHash = OrderMinHash()
) -> list[set[int]]:
    return list(
        map(
            set,
            minhash.sketch([text.encode() for text in texts])
            .field("signatures")
            .to_pylist(),
        )
    )


def reference_signatures(text: str, k: int, depth: int, n_draws: int) -> set[int]:
    word_hashes = np.array([0, *Words([text.encode()]).hashes, 0], np.uint64)
    occurrences, kmers, signatures = Counter(), [], set()
    for kmer in hash_windows(word_hashes, k).tolist() if len(word_hashes) > 2 else []:
        kmers += mix64(
            np.array(
                [(kmer + occurrences[kmer] * int(GOLDEN_GAMMA)) % 2**64], np.uint64
            )
        ).tolist()
        occurrences[kmer] += 1
    for signature, multiplier in zip(
        mix64(np.arange(n_draws)).tolist(), (mix64(np.arange(n_draws), 1) | 1).tolist()
    ):
        selected = sorted(
            range(len(kmers)), key=lambda pos: kmers[pos] * multiplier % 2**32
        )[:depth]
        spans = [
            max((pos - start) % len(kmers) for pos in selected) + 1
            for start in selected
        ]
        if 2 * min(spans, default=0) > len(kmers):
            for pos in sorted(selected + [0] * (depth - len(selected))):
                signature = (signature * int(GOLDEN_GAMMA) + kmers[pos]) % 2**64
            signatures.add(signature - (signature >> 63 << 64))
    return signatures


def test_signatures_hash_smallest_labelled_kmers_in_text_order():
    texts = [
        "",
        "?!",
        *(prose(size, size) for size in (1, 2, 3, 4, 5, 9, 80)),
        "",
        "la la di " * 20,
    ]
    samplings = OrderMinHash().samplings
    assert compute_signatures(texts) == [
        set().union(*(reference_signatures(text, *config) for config in samplings))
        for text in texts
    ]
    assert [bool(signatures) for signatures in compute_signatures(texts)] == [
        text not in ("", "?!") for text in texts
    ]
    assert compute_signatures([]) == []


def test_signatures_are_sensitive_to_order_and_repetition():
    parts = [prose(seed, 300) for seed in range(8)]
    texts = [
        " ".join(variant)
        for variant in (parts, parts[::-1], parts * 2, [*parts, "one more"])
    ]
    original, *variants = compute_signatures(
        texts, OrderMinHash((SamplingConfig(k=5, depth=2, n_draws=400),), min_span=0)
    )
    reordered, doubled, extended = (
        len(original & variant) / 400 for variant in variants
    )
    assert reordered < 0.2 and 0.15 < doubled < 0.35 and extended > 0.98


EDIT_POSITION_SAMPLERS = {
    "scattered": lambda n_words, rng: rng.sample(range(n_words), n_words // 5),
    "evenly spaced": lambda n_words, rng: range(rng.randrange(5), n_words, 5),
    "at the start": lambda n_words, rng: range(n_words // 5),
    "in the middle": lambda n_words, rng: range(2 * n_words // 5, 3 * n_words // 5),
}


@pytest.mark.parametrize("n_words", [5, 10, 20, 50, 200, 1000])
@pytest.mark.parametrize("where", EDIT_POSITION_SAMPLERS)
@pytest.mark.parametrize("stand_in", ["new{}", ""], ids=["replaced", "dropped"])
def test_candidate_recall_at_threshold_exceeds_90_percent(n_words, where, stand_in):
    texts = []
    for seed in range(200):
        words, edit_positions = prose(seed, n_words).split(), set(
            EDIT_POSITION_SAMPLERS[where](n_words, random.Random(seed))
        )
        texts += [
            words,
            [
                stand_in.format(pos) if pos in edit_positions else word
                for pos, word in enumerate(words)
            ],
        ]
    signatures = compute_signatures([" ".join(words) for words in texts])
    assert (
        np.mean([bool(first & second) for first, second in batched(signatures, 2)])
        > 0.9
    )


@pytest.mark.parametrize(
    "layout", ["{0} {1} {2} {3}", "{2} {0} {1} {3}", "{0} {2} {3} {1}"]
)
def test_half_boilerplate_texts_have_no_bucket_collisions(layout):
    header = prose("header", 110)
    footer = prose("footer", 40)
    unique_parts = (" ".join(f"own{i}x{pos}" for pos in range(75)) for i in range(4000))
    texts = [layout.format(header, footer, *pair) for pair in batched(unique_parts, 2)]
    assert max(Counter(chain.from_iterable(compute_signatures(texts))).values()) == 1


def test_duplicates_at_threshold_agree_with_all_pairs_edit_distance(spark):
    texts = []
    for seed in range(200):
        words = prose(seed, (5, 10, 20, 50, 200)[seed % 5]).split()
        edit_positions = random.Random(seed).sample(range(len(words)), len(words) // 5)
        texts += [
            words,
            [
                f"new{seed}x{pos}" if pos in edit_positions else word
                for pos, word in enumerate(words)
            ],
        ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    expected = {row for row in reference_duplicate_clusters(rows) if row[2]}
    actual = set(
        map(
            tuple,
            near_duplicate_classes(make_documents_df(spark, rows))
            .filter("is_duplicate")
            .collect(),
        )
    )
    assert len(expected) == 200 and actual <= expected and len(actual) >= 190


def test_connected_components_of_path_and_star_graphs(spark, both_plans):
    nodes = random.Random(0).sample(range(400), 400)
    edges = [*zip(nodes[:40], nodes[1:40]), *((nodes[99], node) for node in nodes[99:])]
    expected = [
        (node, root)
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    ]
    assert_rows(
        connected_components(create_small_df(spark, edges, "a long, b long")), expected
    )


def test_connected_components_size_estimate_does_not_grow_with_iterations(
    spark, tiny_limits
):
    roots_df = connected_components(
        create_small_df(
            spark, [(node, node + 1) for node in range(12)], "a long, b long"
        )
    )
    assert_rows(roots_df, [(node, 0) for node in range(1, 13)])
    assert estimated_bytes(roots_df) < 100_000


def test_roots_are_not_broadcast_based_on_file_size(spark, capsys):
    roots_df = connected_components(
        spark.range(1, 500).selectExpr("id AS a", "0L AS b")
    )
    joined_df = near_duplicates._with_root(
        spark.range(10**7).toDF("node").filter("node < 600"), roots_df
    )
    assert sorted(joined_df.collect()) == [
        (node, 0 if node < 500 else node) for node in range(600)
    ]
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_skewed_buckets_miss_no_duplicates(spark, both_plans, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_WORDS", 6000)
    passage = prose("passage", 70)
    base = prose("base", 120)
    words = prose("limit", 100).split()
    non_duplicates = [f"{passage} {prose(seed, 30)}" for seed in range(90)]
    texts = non_duplicates + [
        perturb_text(text, 0.03, seed) for seed, text in enumerate(non_duplicates[:30])
    ]
    texts += [perturb_text(base, 0.03, seed) for seed in range(60)] + [
        base[:450],
        base.upper(),
        " ".join(words),
    ]
    texts += [
        " ".join(words[:80]),
        " ".join(words[21:]),
        " ".join(words[50:] + words[:50]),
    ]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    assert_rows(
        near_duplicate_classes(make_documents_df(spark, rows)),
        reference_duplicate_clusters(rows),
    )


def test_heavily_edited_copies_cluster_with_near_identical_copies(spark):
    base = prose("base", 300)
    rows = [
        (doc_id, perturb_text(base, 0.1 if doc_id >= 300 else 0.003, doc_id))
        for doc_id in range(340)
    ]
    assert_rows(
        near_duplicate_classes(make_documents_df(spark, rows)),
        [(doc_id, 0, doc_id > 0) for doc_id, _ in rows],
    )


def test_large_cluster_without_original_misses_no_duplicates(
    spark, both_plans, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_WORDS", 10_000)
    # Synthetic copies, perturbed so that pairs are barely similar and share only a few high-frequency signatures.
    texts = [perturb_text(prose("base", 100), 0.14, seed) for seed in range(200)]
    rows = list(enumerate(texts))
    assert_rows(
        near_duplicate_classes(make_documents_df(spark, rows)),
        reference_duplicate_clusters(rows),
    )


def test_keeps_one_row_per_cluster_of_edge_cases(spark):
    rows = edge_case_documents()
    long_text = dict(rows)[1001]
    duplicates = [
        (-2, ""),
        (None, None),
        (None, rows[3][1]),
        (1004, perturb_text(long_text, 0.001, 0)),
    ]
    expected = [(*row, *CONFLICTING_COLUMNS) for row in set(rows) - set(duplicates)]
    assert_rows(
        drop_near_duplicates(make_documents_df(spark, rows + duplicates)), expected
    )


def test_breaks_doc_id_ties_by_smallest_text_hash(spark):
    docs_df = make_documents_df(spark, [(5, prose(1, 100)), (5, prose(1, 101))])
    expected_row = docs_df.selectExpr("min_by(text, xxhash64(text))").first()
    assert_rows(drop_near_duplicates(docs_df).select("text"), [expected_row])


def test_order_minhash_dedup_query_matches_reference(spark, small_dir):
    expected = reference_duplicate_clusters(
        read_stored_rows(small_dir, "documents", "doc_id", "text")
    )
    assert_rows(queries.order_minhash_dedup(spark, small_dir), expected)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_tables(spark, rows):
    assert_rows(
        near_duplicate_classes(make_documents_df(spark, rows)),
        [(None, None, False)] * len(rows),
    )
