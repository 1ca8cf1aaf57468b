import re
from collections import Counter

import numpy as np
import pytest

from foldwise.llm import queries
from foldwise.llm.quality import (
    COUNT_COLUMNS,
    fit_beta_prior,
    drop_low_quality,
    evaluate_document_quality,
)
from foldwise.sources.tables import create_small_df
from tests.llm.corpus import (
    assert_rows,
    make_documents_df,
    edge_case_documents,
    prose,
    read_stored_rows,
)


def reference_quality_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols, n_dup_lines = len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_quality_counts_match_reference_on_edge_cases(spark):
    phrase = prose(1, 15)
    borderline_rows = [
        (1, f"{phrase} {prose(2, 70)} {phrase}"),
        (2, f"{phrase} {prose(2, 69)} {phrase}"),
    ]
    rows = (
        edge_case_documents()
        + borderline_rows
        + [(3, "x " * 9), (4, "a | b\n \n \na | b\nA | b"), (5, prose(3, 20))]
    )
    quality_df = evaluate_document_quality(
        make_documents_df(spark, [(*row, None) for row in rows], ", source string")
    )
    expected = [(doc_id, *reference_quality_counts(text)) for doc_id, text in rows]
    assert_rows(quality_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected)
    assert not quality_df.filter("kept = base_failed").count()


def test_host_quality_query_computes_counts_over_full_text(spark, small_dir):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    actual_df = queries.host_quality(spark, small_dir).select(
        "doc_id", *COUNT_COLUMNS, "base_failed"
    )
    assert_rows(
        actual_df, [(doc_id, *reference_quality_counts(text)) for doc_id, text in rows]
    )


def test_drops_all_documents_of_low_quality_host_unless_sample_is_small(
    spark, both_plans
):
    host_counts = {f"good{i}": (20, 1 + i % 3) for i in range(70)} | {
        "hot": (700, 60),
        "bad": (40, 36),
        "tiny": (3, 2),
    }
    rows = [
        (prose(i, 30).replace(" ", " | ") if i < n_failing else prose(i, 30), host)
        for host, (n_docs, n_failing) in (host_counts | {None: (10, 9)}).items()
        for i in range(n_docs)
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], ", source string"
    )
    assert_rows(
        drop_low_quality(docs_df), docs_df.filter("NOT source <=> 'bad'").collect()
    )


def test_drop_low_quality_matches_kept_flag_with_many_rejected_hosts(spark, both_plans):
    rows = [(*row, host) for row in edge_case_documents() for host in ("host1", None)]
    rows += [
        (i, prose(i, 30 if i % 3 or i < 300 else 3), f"host{i % 300}")
        for i in range(2400)
    ]
    docs_df = make_documents_df(spark, rows, ", source string")
    quality_df = evaluate_document_quality(docs_df)
    assert quality_df.filter("host_rejected").select("host").distinct().count() == 100
    expected = quality_df.filter("kept").select("doc_id", "host").collect()
    assert_rows(drop_low_quality(docs_df).select("doc_id", "source"), expected)


def test_fit_beta_prior_recovers_distribution_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 40, 20_000)
    rows = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
    )
    assert fit_beta_prior(
        create_small_df(spark, rows, "n_docs long, n_failed long")
    ) == pytest.approx((2, 8), rel=0.08)


def test_empty_table(spark):
    docs_df = make_documents_df(spark, [], ", source string")
    assert (
        evaluate_document_quality(docs_df).count()
        == drop_low_quality(docs_df).count()
        == 0
    )
