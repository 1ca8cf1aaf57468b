"""Read and write WARC 1.1 archives of HTTP response and revisit records, with one gzip member per record."""

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from foldwise.llm.storage import claim_folder, open_file, publish
from foldwise.llm.texts import flat_map_rows, batches_to_rows
from foldwise.runtime import map_batches, materialize

# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
UNKNOWN_URL = "about:blank"
COMPRESSION_LEVEL = 4
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_RECORD_SCHEMA = """page_id long, url string, record_id string, record_type string, refers_to_record string,
    payload_digest string, payload_bytes long, archive string, payload binary"""


def write_archives(
    records_df: DataFrame, output_dir: str, date: datetime | None = None
) -> DataFrame:
    """Write one archive per partition to a new ``output_dir``, and return each ``archive`` path with its ``n_records``.

    Each row has ``page_id``, ``url``, ``record_id``, and its payload's ``sha1`` and ``payload_bytes``. It is written as
    a response with its ``payload``, or as a revisit if ``original`` holds another record's ``record_id`` and ``url``.
    All records are timestamped with ``date``, which defaults to the current time.
    """
    output_path = claim_folder(records_df.sparkSession, output_dir)
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = batches_to_rows(batches)
        if first_row := next(rows, None):
            archive_path = (
                f"{output_path}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
            )
            with publish(archive_path) as stream:
                for n_records, row in enumerate(chain([first_row], rows), 1):
                    stream.write(
                        gzip.compress(
                            _serialize_record(row, timestamp),
                            COMPRESSION_LEVEL,
                            mtime=0,
                        )
                    )
            yield pa.record_batch({"archive": [archive_path], "n_records": [n_records]})

    return materialize(
        map_batches(records_df, write_partition, "archive string, n_records long")
    )


def read_archives(
    spark: SparkSession, input_dir: str, *, payloads: bool = True
) -> DataFrame:
    """Read the responses and revisits from the ``.warc.gz`` files in ``input_dir``, streaming one record at a time.

    A response's digest and size are computed from its payload. A revisit has its declared digest and a null size.
    A truncated record or a SHA-1 digest mismatch raises an error.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(input_dir)
    )
    records_df = flat_map_rows(
        files_df.select("path"),
        partial(_read_archive, payloads=payloads),
        _RECORD_SCHEMA,
    )
    return records_df if payloads else records_df.drop("payload")


def _encode_target_uri(url: str | None) -> str:
    return quote(url, _URL_SAFE_CHARS) if url else UNKNOWN_URL


def _serialize_record(row: dict, timestamp: str) -> bytes:
    original = row["original"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}"
    block = http_header.encode() + b"\r\n\r\n" + (b"" if original else row["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": timestamp,
        "WARC-Target-URI": _encode_target_uri(row["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(row['sha1']).decode()}",
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": timestamp,
        }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (warc_header.encode(), block)


def _parse_records(
    stream: BinaryIO, path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    for version_line in filter(bytes.strip, stream):
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"{path}: expected a record, found {version_line[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        content_length = int(fields.get("content-length", -1))
        if (
            content_length < 0
            or len(block := stream.read(content_length)) < content_length
        ):
            raise ValueError(f"{path}: a record is cut off")
        yield fields, block


def _read_archive(path: str, payloads: bool) -> Iterator[dict]:
    with open_file(path) as file, gzip.open(file) as stream:
        for fields, block in _parse_records(stream, path):
            record_type, declared_digest = fields.get("warc-type"), fields.get(
                "warc-payload-digest", ""
            )
            if record_type not in ("response", "revisit"):
                continue
            record = {
                "page_id": int(fields["page-id"]) if "page-id" in fields else None,
                "url": fields.get("warc-target-uri"),
                "record_id": fields["warc-record-id"].strip("<>"),
                "record_type": record_type,
                "refers_to_record": fields.get("warc-refers-to", "").strip("<>")
                or None,
                "payload_digest": declared_digest.removeprefix("sha1:"),
                "archive": path,
            }
            if record_type == "response":
                payload = block.partition(b"\r\n\r\n")[2]
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                if (
                    declared_digest.startswith("sha1:")
                    and digest != record["payload_digest"]
                ):
                    raise ValueError(
                        f"{path}: the payload of {record['record_id']} does not match its digest"
                    )
                record.update(
                    payload_digest=digest,
                    payload_bytes=len(payload),
                    payload=payload if payloads else None,
                )
            yield record
