import gzip
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1

import pytest

from foldwise.llm import queries
from foldwise.llm.revisits import resolve_revisits, write_deduplicated
from foldwise.llm.warc import read_archives
from foldwise.sources.tables import create_small_df
from tests.llm.corpus import (
    assert_rows,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)

OUTPUT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, url string, html string")
    )


def reference_records(rows: list[tuple], min_bytes: int = 0) -> list[tuple]:
    original_ids, records = {}, []
    for page_id, _, html in sorted(
        rows, key=lambda row: (row[0] is not None, row[0]), reverse=True
    ):
        payload = (html or "").encode()
        is_revisit = payload in original_ids and len(payload) >= min_bytes
        type_and_reference = (
            ("revisit", original_ids[payload]) if is_revisit else ("response", None)
        )
        records.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
        original_ids.setdefault(payload, page_id)
    return records


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_archives_round_trip_edge_cases_and_skewed_payloads(
    spark, tmp_path, both_plans, min_bytes
):
    rows = [
        (i, f"http://a.example/{i}", prose(i % 2 * (i % 170), 9)) for i in range(340)
    ]
    # Synthetic CRLF injection attempts against a header and a record boundary.
    rows += [
        (
            400,
            "http://a.example/é x\r\nWARC-Type: revisit",
            "\r\n\r\nWARC/1.1\r\n\r\n\x00😀",
        )
    ]
    rows += [
        (401, None, None),
        (402, "", ""),
        (None, None, "abc"),
        (None, "u", "long enough"),
        (-1, "v", "abc"),
    ]
    rows += (
        [(403, "w", prose(1, 200_000))]
        + [(404, "x", "repeated")] * 3
        + [(405, "y", "ab")] * 2
        + [rows[2]]
    )
    write_deduplicated(
        make_pages_df(spark, rows), str(tmp_path / "my crawl"), min_bytes
    )

    records_df = read_archives(spark, str(tmp_path / "my crawl"))
    resolved_df = resolve_revisits(records_df)
    assert_rows(resolved_df.select(*OUTPUT_COLUMNS), reference_records(rows, min_bytes))
    assert not resolved_df.filter("NOT refers_to_record <=> original_record").count()
    payloads = {row.record_id: row.payload for row in records_df.collect()}
    restored = [
        (row.page_id, payloads[row.original_record or row.record_id].decode())
        for row in resolved_df.collect()
    ]
    assert len(payloads) == len(rows)
    assert sorted(restored, key=repr) == sorted(
        ((page_id, html or "") for page_id, _, html in rows), key=repr
    )


def test_warc_format_and_corrupt_archive_handling(spark, tmp_path):
    rows = [
        (1, "http://a.example/1", "<p>same</p>"),
        (2, "http://a.example/2", "<p>same</p>"),
    ]
    write_deduplicated(
        make_pages_df(spark, rows), str(tmp_path), date=datetime(2024, 5, 6, tzinfo=UTC)
    )
    contents = {
        path: gzip.decompress(path.read_bytes())
        for path in sorted(tmp_path.glob("*.warc.gz"))
    }
    (path, response), (_, revisit) = contents.items()
    assert response.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) and response.endswith(b"<p>same</p>\r\n\r\n")
    assert (
        b"WARC-Refers-To-Target-URI: http://a.example/2\r\nWARC-Refers-To-Date: 2024-05-06T00:00:00Z"
        in revisit
    )
    assert b"same" not in revisit

    path.write_bytes(gzip.compress(b""))
    unresolved_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert_rows(
        unresolved_df.select("page_id", "refers_to", "payload_bytes"), [(1, None, None)]
    )
    # Deliberately corrupt the payload to trigger a digest mismatch.
    path.write_bytes(gzip.compress(response.replace(b"same", b"sane")))
    with pytest.raises(Exception, match="does not match its digest"):
        read_archives(spark, str(tmp_path)).count()


def test_warc_revisits_query_matches_reference(spark, small_dir):
    expected = reference_records(
        read_stored_rows(small_dir, "pages", "page_id", "url", "html")
    )
    assert_rows(queries.warc_revisits(spark, small_dir), expected)


def test_empty_table(spark, tmp_path):
    assert write_deduplicated(make_pages_df(spark, []), str(tmp_path)).count() == 0
    assert resolve_revisits(read_archives(spark, str(tmp_path))).count() == 0
