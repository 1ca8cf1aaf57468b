"""Deduplicated web archives: each payload is stored once, and its other captures are written as revisit records.

Originals are selected and resolved by shuffling headers by payload digest. Payloads are excluded from that shuffle,
so a page that makes up a third of a crawl costs only a few bytes per capture.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, lit, sha1, unhex

from foldwise.llm.joins import lookup_join, materialize_with_aggregates, repeat_rows
from foldwise.llm.warc import write_archives
from foldwise.runtime import broadcast_if_small, materialize

# Use a deterministic, name-based UUID so that a retried task writes the same records.
_RECORD_ID_SQL = """regexp_replace(
    sha1(concat(binary(to_json(struct(collection, page_id, url))), sha1)),
    '(.{8})(.{4}).(.{3}).(.{3})(.{12}).*', 'urn:uuid:$1-$2-5$3-8$4-$5')"""


def write_deduplicated(
    pages: DataFrame, folder: str, min_bytes: int = 0, date: datetime | None = None
) -> DataFrame:
    """Write one record per row of ``pages`` to a new ``folder`` and return a DataFrame of the archives.

    The payload is the UTF-8 encoded HTML. Among payloads of at least ``min_bytes`` with the same SHA-1, the row with
    the largest ``page_id`` becomes the response and the others become revisits. Null IDs sort lowest, ties go to the
    largest URL, and only one of a set of identical rows becomes the response. A null URL is written as
    ``about:blank``, and characters that are invalid in a URI are percent-encoded.
    """
    captures = (
        pages.selectExpr(
            "bigint(page_id)",
            "string(url)",
            "binary(coalesce(string(html), '')) AS payload",
        )
        .withColumns(
            {
                "sha1": unhex(sha1("payload")),
                "payload_bytes": length("payload").cast("long"),
            }
        )
        .withColumn("collection", lit(folder))
        .withColumn("record_id", expr(_RECORD_ID_SQL))
        .drop("collection")
    )
    headers = captures.drop("payload")
    headers = materialize(
        headers.groupBy(*headers.columns).agg(expr("count(*) AS copies"))
    )
    is_revisit = "record_id != original.record_id"
    duplicates, (n_revisits, n_repeated_responses) = materialize_with_aggregates(
        _with_originals(headers, min_bytes),
        f"count_if({is_revisit})",
        f"count_if(copies > 1 AND NOT {is_revisit})",
    )

    revisit_ids = broadcast_if_small(
        duplicates.filter(is_revisit).select("record_id"), n_revisits
    )
    responses = captures.join(revisit_ids, "record_id", "left_anti")
    if n_repeated_responses:
        responses = _deduplicate_responses(responses, min_bytes)
    revisits = _expand_copies(
        duplicates.filter(f"payload_bytes >= {min_bytes}")
    ).filter(is_revisit)
    return write_archives(
        responses.unionByName(revisits, allowMissingColumns=True), folder, date
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit in the output of ``read_archives`` to the response with the same payload digest.

    Revisits get that response's ``payload_bytes``, its page ID as ``refers_to``, and its ``original_record`` and
    ``original_archive``. These columns are null if the response is missing. If several responses match, the one with
    the largest page ID is used. The payload column is dropped.
    """
    headers = materialize(records.drop("payload"))
    response_sql = "if(record_type = 'response', struct(page_id, record_id, archive, payload_bytes), NULL)"
    originals = (
        headers.groupBy("payload_digest")
        .agg(
            expr(f"max({response_sql}) AS original"),
            expr("count_if(record_type = 'revisit') AS n_revisits"),
        )
        .filter("n_revisits > 0")
    )
    revisits = headers.filter("record_type = 'revisit'")
    joined = lookup_join(
        revisits, originals, ["payload_digest"], salt="record_id", uses="n_revisits"
    )
    resolved = joined.withColumns(
        {
            "payload_bytes": col("original.payload_bytes"),
            "refers_to": col("original.page_id"),
            "original_record": col("original.record_id"),
            "original_archive": col("original.archive"),
        }
    )
    responses = headers.filter("record_type = 'response'")
    return resolved.drop("original", "n_revisits").unionByName(
        responses, allowMissingColumns=True
    )


def _with_originals(headers: DataFrame, min_bytes: int) -> DataFrame:
    """Return headers with duplicate payloads, adding ``original``. Records under ``min_bytes`` refer to themselves."""
    record_sql = "struct(page_id, url, record_id)"
    originals = (
        headers.groupBy("sha1")
        .agg(expr(f"max({record_sql}) AS original"), expr("sum(copies) AS n_captures"))
        .filter("n_captures > 1")
    )
    duplicates = lookup_join(
        headers, originals, ["sha1"], salt="record_id", uses="n_captures"
    ).drop("n_captures")
    return duplicates.withColumn(
        "original", expr(f"if(payload_bytes >= {min_bytes}, original, {record_sql})")
    )


def _deduplicate_responses(responses: DataFrame, min_bytes: int) -> DataFrame:
    """Deduplicate identical rows. Rows with payloads under ``min_bytes`` are all kept and given unique record IDs."""
    copies = expr(f"if(payload_bytes >= {min_bytes}, 1, count(*)) AS copies")
    return _expand_copies(responses.groupBy(*responses.columns).agg(copies))


def _expand_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, regenerating the last UUID group of the record ID for all but the first."""
    new_id_sql = "concat(left(record_id, length(record_id) - 12), left(sha1(concat(record_id, copy)), 12))"
    return (
        repeat_rows(df)
        .withColumn("record_id", expr(f"if(copy = 1, record_id, {new_id_sql})"))
        .drop("copy")
    )
