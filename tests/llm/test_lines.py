import random

from foldwise.llm import queries
from foldwise.llm.lines import dedup_lines, drop_repeated_lines
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_rows,
    make_documents_df,
    edge_case_documents,
    rank,
    runs,
    read_stored_rows,
)


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: rank(row[0])):
        lines, duplicate_indices = (text or "").split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        for window_indices in zip(
            non_blank_indices, non_blank_indices[1:], non_blank_indices[2:]
        ):
            window = tuple(lines[i].strip(" \t\r") for i in window_indices)
            duplicate_indices.update(window_indices if window in seen else ())
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(lines),
            len(duplicate_indices),
            runs(duplicate_indices),
        )
    return [results[row] for row in rows]


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\n b\r\n\nc\nd\ny"),
        (3, "a\nb\nz\nc\nd"),
        (4, "a\nb\nc"),
        (5, ""),
    ]
    expected = [(1, "a\nb\nc\nd"), (2, "x\n\ny"), (3, "a\nb\nz\nc\nd"), (5, "")]
    assert_rows(
        drop_repeated_lines(make_documents_df(spark, rows)),
        [(*row, *CONFLICTING_COLUMNS) for row in expected],
    )


def test_handles_edge_cases_and_skewed_windows(spark, both_plans):
    rng = random.Random(0)
    lines = [*"abcdefg", ""]
    rows = [
        (i, "\n".join(rng.choices(lines, k=rng.randint(0, 14))) + "\nh\no\nt" * (i % 2))
        for i in range(300)
    ]
    rows += edge_case_documents()
    assert_rows(dedup_lines(make_documents_df(spark, rows)), reference_line_dedup(rows))


def test_breaks_doc_id_ties_by_smallest_text_hash(spark):
    docs_df = make_documents_df(spark, [(5, "a\nb\nc\nx"), (5, "a\nb\nc\ny")])
    first, second = (
        row.text
        for row in docs_df.selectExpr("text", "xxhash64(text) AS hash")
        .orderBy("hash")
        .collect()
    )
    assert_rows(dedup_lines(docs_df).select("text"), [(first,), (second[-1],)])


def test_query_matches_reference(spark, small_dir):
    expected = reference_line_dedup(
        read_stored_rows(small_dir, "documents", "doc_id", "text")
    )
    assert_rows(
        queries.line_dedup(spark, small_dir),
        [(*row[:-1], len(row[-1])) for row in expected],
    )


def test_handles_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).count() == 0
