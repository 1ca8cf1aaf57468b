import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldwise.llm import queries
from foldwise.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from foldwise.llm.patterns import fit_patterns, non_negative_least_squares, plan_packs
from foldwise.sources.tables import create_small_df
from tests.llm.corpus import (
    assert_rows,
    make_documents_df,
    edge_case_documents,
    prose,
    read_stored_rows,
    tokenizer_file,
    with_conflicting_columns,
)


def reference_pieces(
    rows: list[tuple], capacity: int, tokenizer_path: str
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for i, piece_ids in enumerate(
            np.split(ids, range(capacity, len(ids), capacity))
        ):
            pieces.append(
                (doc_id, i, i * capacity, len(piece_ids), piece_ids.tobytes())
            )
    return pieces


def assert_tightly_packed(pieces: list, capacity: int) -> None:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    assert len(sequence_lengths) <= 1.02 * sum(sequence_lengths.values()) / capacity + 1


def test_non_negative_least_squares_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    matrix = rng.integers(0, 3, (200, 30)).astype(float)
    target = rng.random(30) ** 4 * 100
    weights = non_negative_least_squares(matrix, target)
    neg_gradient = matrix @ (target - weights @ matrix)
    assert (
        weights.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[weights > 0]).max() < 1e-6
    )


def test_fit_patterns_finds_packing_missed_by_best_fit():
    histogram = {51: 600, 27: 600, 22: 600, 46: 600, 31: 600, 23: 600}
    assert sorted(fit_patterns(histogram, 100)) == [
        ((46, 31, 23), 600),
        ((51, 27, 22), 600),
    ]
    assert sum(pack.repeats for pack in plan_packs(histogram, 100)) == 1200


@settings(max_examples=40, deadline=None, database=None)
@given(st.data(), st.sampled_from([1, 7, 64, 300]))
def test_plan_packs_assigns_each_piece_exactly_once(data, capacity):
    histogram = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 10**11))
    )
    assigned_counts = Counter()
    for pack in plan_packs(histogram, capacity):
        assert (
            0
            <= pack.free
            == capacity - sum(length * count for length, count in pack.contents)
            < capacity
        )
        for length, count in pack.contents:
            assigned_counts[length] += count * pack.repeats
    assert assigned_counts == Counter(histogram)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_round_trips_edge_cases_and_skewed_lengths(spark, name):
    rows = edge_case_documents() + [
        (i, prose(i % 2 * i, 3 + i % 2 * i % 50)) for i in range(300)
    ]
    packed_df = pack_pieces(
        with_conflicting_columns(
            tokenize_and_split(
                make_documents_df(spark, rows), tokenizer_file(name), 128
            )
        ),
        128,
    )
    expected = reference_pieces(rows, 128, tokenizer_file(name))
    assert_rows(packed_df.select("doc_id", "piece", "start", "length", "ids"), expected)
    assert_tightly_packed(pieces := packed_df.collect(), 128)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )


def test_pattern_packing_query_matches_reference(spark, small_dir):
    expected = reference_pieces(
        read_stored_rows(small_dir, "documents", "doc_id", "text"),
        2048,
        tokenizer_file(),
    )
    packed_df = queries.pattern_packing(spark, small_dir)
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*piece[:-1], zlib.crc32(piece[-1])) for piece in expected],
    )
    assert_tightly_packed(packed_df.collect(), 2048)


def test_accepts_empty_table_and_rejects_oversized_piece(spark):
    assert (
        pack_pieces(
            tokenize_and_split(make_documents_df(spark, []), tokenizer_file())
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(create_small_df(spark, [(9,)], "length long"), 8)
