import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from foldwise.llm import decontamination, queries
from foldwise.llm.decontamination import drop_contaminated, find_contamination
from foldwise.llm.joins import lookup_join
from foldwise.sources.tables import create_small_df
from tests.llm.corpus import (
    assert_rows,
    make_documents_df,
    edge_case_documents,
    prose,
    runs,
    read_stored_rows,
    with_conflicting_columns,
)


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(words := split_words(text)) - 9, bool(words))):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                runs(hit_positions),
                sorted(matched_ids - {None}),
            )
        )
    return results


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_small_df(spark, items, "item_id long, text string")
    )


def test_finds_shared_ngrams_at_every_offset(spark, both_plans):
    passage = prose(1, 90).split()
    items = [
        (1, " ".join(passage)),
        (10, " ".join(passage[:20])),
        (2, None),
        (3, "..."),
        (None, prose(2, 12)),
    ]
    items += [(20 + size, prose(size + 50, size)) for size in range(1, 11)] + [
        (21, prose(3, 14))
    ] * 2
    rows = [
        (i, f"{prose(i + 200, i % 7)} {', '.join(passage[i : i + 9 + i % 3]).upper()}!")
        for i in range(80)
    ]
    rows += [
        (i + 100, f"{prose(i + 400, 20)} {text} {prose(i, i % 3)}")
        for i, (_, text) in enumerate(items)
    ]
    rows += [
        (i + 200, " ".join(passage[i : i + 10])) for i in range(80)
    ] + edge_case_documents()
    assert_rows(
        find_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        ),
        reference_contamination(rows, items),
    )


@pytest.mark.parametrize("gram", [1, 6])
def test_handles_repetitive_texts(spark, gram):
    rng = random.Random(0)
    texts = [
        (i, " ".join(rng.choices("aab", k=rng.randint(7, 30)))) for i in range(130)
    ]
    rows, items = texts[10:], texts[:10]
    result_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), gram=gram
    )
    assert_rows(result_df, reference_contamination(rows, items))


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    phrase = prose("instruction", 15)
    join_row_counts = []
    items = [(i, f"{phrase} {prose(-i, 12)}") for i in range(1, 201)]
    rows = [(i, f"{prose(f'own {i}', 20)} {phrase}") for i in range(500)] + [
        (500, items[7][1])
    ]

    def spy_lookup_join(*args, **kwargs):
        join_row_counts.append((joined_df := lookup_join(*args, **kwargs)).count())
        return joined_df

    monkeypatch.setattr(decontamination, "lookup_join", spy_lookup_join)
    assert_rows(
        find_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        ),
        reference_contamination(rows, items),
    )
    assert max(join_row_counts) < 7 * len(rows)


def test_query_matches_reference(spark, medium_dir):
    rows = read_stored_rows(medium_dir, "documents", "doc_id", "text")
    items = read_stored_rows(medium_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, _, ids in reference_contamination(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert_rows(queries.winnowing_decontamination(spark, medium_dir), expected)


def test_drops_contaminated_documents_and_handles_empty_inputs(spark):
    docs_df = make_documents_df(spark, [(1, prose(1, 30)), (2, prose(2, 30))])
    benchmark_df = make_benchmark_df(spark, [(1, prose(1, 10))])
    assert_rows(
        drop_contaminated(docs_df, benchmark_df), docs_df.filter("doc_id = 2").collect()
    )
    assert_rows(
        drop_contaminated(docs_df, make_benchmark_df(spark, [])), docs_df.collect()
    )
    assert find_contamination(make_documents_df(spark, []), benchmark_df).count() == 0
