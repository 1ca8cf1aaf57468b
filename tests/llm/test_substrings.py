import random
from hashlib import sha256
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import queries, substrings
from foldwise.llm.substrings import dedup_substrings
from foldwise.llm.suffix_array import LyndonGroups, suffix_array
from tests.llm.corpus import (
    assert_rows,
    make_documents_df,
    perturb_text,
    edge_case_documents,
    prose,
    rank,
    runs,
    read_stored_rows,
)

repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"ab", b"aab" * 9, b"\xff"]), max_size=90
).map(b"".join)


def reference_substring_dedup(rows: list[tuple], length: int = 50) -> list[tuple]:
    seen, results = set(), []
    for _, group in groupby(
        sorted(rows, key=lambda row: rank(row[0])), lambda row: row[0]
    ):
        group_windows = set()
        for doc_id, text in group:
            data = (text or "").encode()
            windows = [
                data[start : start + length] for start in range(len(data) - length + 1)
            ]
            removed_positions = {
                start + offset
                for start, window in enumerate(windows)
                if window in seen
                for offset in range(length)
            }
            deduplicated = bytes(
                byte for pos, byte in enumerate(data) if pos not in removed_positions
            )
            results.append((doc_id, len(data), runs(removed_positions), deduplicated))
            group_windows.update(windows)
        seen |= group_windows
    return results


@settings(max_examples=300, deadline=None, database=None)
@given(repetitive_bytes | st.binary(max_size=200))
def test_suffix_array_is_sorted(text):
    assert suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None, database=None)
@given(repetitive_bytes)
def test_groups_rank_suffixes_by_longest_lyndon_prefix(text):
    groups = LyndonGroups(text)
    groups.refine()
    positions = range(len(text) + 1)
    ends = [
        next(end for end in positions[start:] if text[end:] < text[start:])
        for start in positions[:-1]
    ]
    prefixes = [text[start:end] for start, end in enumerate(ends)]
    assert groups.group[:-1].tolist() == [
        sum(other < prefix for other in prefixes) for prefix in prefixes
    ]


@pytest.mark.parametrize("scatter_count", [3, 30_000])
def test_deduplicates_copies_shared_passages_and_edge_cases(
    spark, monkeypatch, scatter_count
):
    monkeypatch.setattr(substrings, "SCATTER_COUNTS", (scatter_count, scatter_count))
    base = prose(1, 400)
    shared_passage = prose(2, 25)
    ascii_text = prose(3, 60).encode("ascii", "ignore").decode()
    rows = [(i, perturb_text(base, 0.02 * (i % 4), i)) for i in range(12)]
    rows += [
        (20 + i, f"{prose(i + 20, i % 9)} {shared_passage} {prose(i + 200, i % 5)}")
        for i in range(150)
    ]
    rows += [
        (200, ascii_text),
        (201, f"<{ascii_text[5:54]}>"),
        (202, f"[{ascii_text[99:149]}]"),
        (203, ascii_text[:25]),
    ]
    rows += [
        (204, ascii_text[25:70]),
        (205, "ab" * 200),
        (206, "ba" * 25),
        (2000, "a" * 70 + "c"),
        *edge_case_documents(),
    ]
    rows += [(300 + i, "Over and over. " * (10 + i)) for i in range(12)]
    assert_rows(
        dedup_substrings(make_documents_df(spark, rows)),
        reference_substring_dedup(rows),
    )


@pytest.mark.parametrize(
    ("length", "scatter_count"), [(8, 30_000), (13, 30_000), (8, 9), (11, 20)]
)
def test_matches_reference_on_small_alphabet(spark, monkeypatch, length, scatter_count):
    monkeypatch.setattr(substrings, "SCATTER_COUNTS", (scatter_count, scatter_count))
    rng = random.Random(length)
    rows = [
        (i // 2, "".join(rng.choices("ab\n", [4, 4, 1], k=rng.randint(0, 90))))
        for i in range(150)
    ]
    assert_rows(
        dedup_substrings(make_documents_df(spark, rows), length),
        reference_substring_dedup(rows, length),
    )


def test_handles_duplicate_rows_exceeding_block_size(spark, monkeypatch):
    monkeypatch.setattr(substrings, "BLOCK_BYTES", 1000)
    rows = (
        [(5, prose(1, 40))] * 200
        + [(None, None)] * 200
        + [(i, prose(1, i)) for i in range(60)]
    )
    assert_rows(
        dedup_substrings(make_documents_df(spark, rows)),
        reference_substring_dedup(rows),
    )


def test_substring_dedup_query_shuffles_texts_once(spark, small_dir):
    reference_rows = reference_substring_dedup(
        read_stored_rows(small_dir, "documents", "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_rows
    ]
    actual_df = queries.substring_dedup(spark, small_dir)
    assert_rows(actual_df, expected)
    assert (
        actual_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_tables(spark, rows):
    assert_rows(
        dedup_substrings(make_documents_df(spark, rows)),
        reference_substring_dedup(rows),
    )
