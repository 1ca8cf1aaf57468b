import zlib
from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from foldwise.llm import queries
from foldwise.llm.perfect_hash import PerfectHash
from foldwise.llm.token_store import (
    INDEX_ENTRY_DTYPE,
    TokenStore,
    read_index_entries,
    write_token_store,
)
from tests.llm.corpus import (
    assert_rows,
    make_documents_df,
    edge_case_documents,
    prose,
    rank,
    read_stored_rows,
    tokenizer_file,
)


def encode(rows: list[tuple]) -> list[tuple[int | None, np.ndarray]]:
    encodings = Tokenizer.from_file(tokenizer_file()).encode_batch(
        [text or "" for _, text in rows], False, False
    )
    return [
        (doc_id, np.array([*encoding.ids, 1], "<u4"))
        for (doc_id, _), encoding in zip(rows, encodings)
    ]


@pytest.mark.parametrize("n_keys", [0, 1, 33, 100_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.arange(n_keys, dtype=np.uint64) * 7
    serialized = PerfectHash.build(keys).to_bytes()
    assert np.array_equal(
        np.sort(PerfectHash.from_bytes(serialized).slots(keys)), np.arange(n_keys)
    )
    assert 8 * len(serialized) <= 3.5 * n_keys + 1000


@pytest.mark.parametrize(
    ("slots", "entries_per_read"),
    [
        ([], []),
        ([70_000], [1]),
        ([99_999, 5, 7, 5], [3, 1]),
        (range(100_000), [100_000]),
    ],
)
def test_reads_only_requested_index_ranges(slots, entries_per_read):
    entries = np.zeros(100_000, INDEX_ENTRY_DTYPE)
    entries["offset"] = np.arange(len(entries))
    mock_file = Mock(wraps=pa.BufferReader(b"head" + entries.tobytes()))
    assert read_index_entries(mock_file, 4, np.array(slots, np.int64))[
        "offset"
    ].tolist() == list(slots)
    assert [
        call.args[0] // INDEX_ENTRY_DTYPE.itemsize
        for call in mock_file.read_at.call_args_list
    ] == entries_per_read


def test_edge_cases_round_trip_by_key_and_are_stored_in_id_order(spark, tmp_path):
    rows = edge_case_documents() + [(3 * i, prose(i, i)) for i in range(200)]
    store_dir = tmp_path / "my 100% store"
    store = write_token_store(
        make_documents_df(spark, rows), str(store_dir), tokenizer_file(), end_id=1
    )
    tokens_df = store.read_all(spark)
    assert_rows(
        tokens_df.select("doc_id", "ids"),
        [(doc_id, ids.tobytes()) for doc_id, ids in encode(rows)],
    )

    sorted_rows = sorted(
        tokens_df.collect(), key=lambda row: (rank(row.doc_id), row.copy)
    )
    assert [row.start for row in sorted_rows] == [
        0,
        *accumulate(row.n_tokens for row in sorted_rows),
    ][:-1]
    stored_ids = np.concatenate(
        [np.fromfile(shard, "<u2") for shard in sorted(store_dir.glob("shard-*.ids"))]
    )
    assert stored_ids.astype("<u4").tobytes() == b"".join(
        row.ids for row in sorted_rows
    )

    reopened_store = TokenStore(str(store_dir))
    assert all(
        reopened_store.get(row.doc_id, row.copy).astype("<u4").tobytes() == row.ids
        for row in sorted_rows
    )
    for missing_key in [(doc_id, 0) for doc_id in range(1, 200, 3)] + [
        (1000, 3),
        (0, 1),
    ]:
        with pytest.raises(KeyError):
            reopened_store.get(*missing_key)
    assert_rows(
        store.fetch(spark.range(10).toDF("doc_id")).select("doc_id"),
        [(0,), (3,), (6,), (9,)],
    )


def test_token_store_query_matches_reference(spark, small_dir):
    encoded = encode(sorted(read_stored_rows(small_dir, "documents", "doc_id", "text")))
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(encoded, starts)
    ]
    assert_rows(queries.token_store(spark, small_dir), expected)


def test_writes_empty_store_and_refuses_to_overwrite(spark, tmp_path):
    store = write_token_store(
        make_documents_df(spark, []), str(tmp_path), tokenizer_file(), end_id=70_000
    )
    assert store.read_all(spark).count() == 0 and store.manifest.id_type == "<u4"
    with pytest.raises(KeyError):
        store.get(1)
    with pytest.raises(Exception, match="already exists"):
        write_token_store(
            make_documents_df(spark, []), str(tmp_path), tokenizer_file(), end_id=1
        )
