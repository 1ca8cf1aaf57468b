"""Exact substring deduplication: use suffix arrays to remove long byte strings that occur in an earlier document.

A suffix array over the whole corpus would not fit on one machine, so the corpus is split into pieces, routed so that
all copies of a substring land in the same small array. Texts are shuffled once, into blocks, which Spark reads three
times: to report their anchors, to extract the non-unique pieces, and to remove the duplicate spans that were found.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from foldwise.llm.anchors import SCATTERED, Block, choose_routes
from foldwise.llm.hashing import sizes_to_offsets, expand, find_run_starts
from foldwise.llm.joins import repeat_rows
from foldwise.llm.spans import merge_spans
from foldwise.llm.suffix_array import suffix_array
from foldwise.llm.texts import DOC_RANK_SQL, to_list_array, records
from foldwise.runtime import map_batches, ship_package, get_shuffle_partitions

BLOCK_BYTES = 4 << 20
ROW_BYTES = 64
SCATTER_COUNTS = (256, 30_000)
SUFFIX_ARRAY_BYTES = 1 << 18
COPIES_PER_BATCH = 1 << 12
COMPARISONS_PER_BATCH = 1 << 16
_PIECES_SCHEMA = (
    "route long, text binary, rank long, block long, size long, starts array<int>"
)
_SPANS_SCHEMA = "block long, starts array<int>, ends array<int>"
_DEDUPED_SCHEMA = "doc_id long, copies long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


class Piece(NamedTuple):
    """A substring of one document that occurs at the offsets ``starts`` within its block.

    ``text`` is None if the whole piece is already known to occur in an earlier document.
    """

    route: int
    text: bytes | None
    rank: int
    block: int
    size: int
    starts: list[int]


def dedup_substrings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove duplicate substrings. Return each row's UTF-8 ``n_bytes``, maximal removed ``spans`` and ``kept`` bytes.

    A byte is removed if it lies in a substring of ``length`` bytes that also occurs in a document with a smaller
    ``doc_id``. Substrings are matched against the original input and never cross document boundaries. Rows with the
    same ID, or both with a null ID, are not deduplicated against each other. A span boundary may fall inside a
    multi-byte character, so ``kept`` is binary.
    """
    if length < 8:
        raise ValueError("strings need at least 8 bytes")
    spark = docs.sparkSession
    ship_package(spark)
    rows, n_bytes = _collapse_duplicate_rows(docs)
    n_blocks = max(get_shuffle_partitions(spark), n_bytes // BLOCK_BYTES)
    # Limit one anchor's pieces, each under 2 * length bytes, to the size of a block. This does not affect the result.
    scatter_count = np.clip(n_bytes // n_blocks // (2 * length), *SCATTER_COUNTS)

    def group_by_block():
        return rows.withColumn(
            "block", expr(f"pmod(xxhash64(rank, text), {n_blocks})")
        ).groupBy("block")

    anchors = group_by_block().applyInArrow(
        lambda block_rows: Block(block_rows, length).report(n_blocks),
        "bucket long, block long, anchors binary",
    )
    routes = anchors.groupBy("bucket").applyInArrow(
        lambda bucket_rows: choose_routes(bucket_rows, scatter_count),
        "block long, bucket long, routes binary",
    )
    pieces = (
        group_by_block()
        .cogroup(routes.groupBy("block"))
        .applyInArrow(
            lambda block_rows, block_routes: _split_into_pieces(
                Block(block_rows, length), block_routes
            ),
            _PIECES_SCHEMA,
        )
    )
    by_route = (
        pieces.withColumn(
            "shard", expr(f"if(route = {SCATTERED}, xxhash64(text), route)")
        )
        .repartition(get_shuffle_partitions(spark), "shard")
        .sortWithinPartitions("route", "text", "rank")
    )
    spans = map_batches(by_route, partial(_find_repeats, length=length), _SPANS_SCHEMA)
    deduped = (
        group_by_block()
        .cogroup(spans.groupBy("block"))
        .applyInArrow(
            lambda block_rows, block_spans: _remove_spans(
                Block(block_rows, length), block_spans
            ),
            _DEDUPED_SCHEMA,
        )
    )
    return repeat_rows(deduped).drop("copy")


def _collapse_duplicate_rows(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with binary text and a ``copies`` count, along with their estimated deduplicated size in bytes.

    Rows with the same ID and text hash to the same block, so they are collapsed first if they could overflow it.
    """
    rows = docs.selectExpr(
        "bigint(doc_id)",
        f"{DOC_RANK_SQL} AS rank",
        "binary(coalesce(string(text), '')) AS text",
    )
    row_counts = rows.groupBy(
        xxhash64("rank", "text"), expr(f"length(text) + {ROW_BYTES}L AS size")
    ).count()
    n_bytes, max_duplicate_bytes = row_counts.selectExpr(
        "nvl(sum(size), 0)", "nvl(max(size * (count - 1)), 0)"
    ).first()
    if max_duplicate_bytes > BLOCK_BYTES:
        return rows.groupBy(*rows.columns).agg(expr("count(*) AS copies")), n_bytes
    return rows.withColumn("copies", expr("1L")), n_bytes


def _split_into_pieces(block: Block, block_routes: pa.Table) -> pa.Table:
    """Split a block into pieces. Identical pieces are shuffled once, for the block's earliest document with them."""
    routes, starts, ends = block.pieces(block_routes)
    ranks, seen = block.ranks_at(starts), {}
    texts = (block.data[start:end] for start, end in zip(starts, ends))
    first_idx = np.fromiter(
        (seen.setdefault(text, i) for i, text in enumerate(texts)), int, len(starts)
    )
    is_duplicate = ranks > ranks[first_idx]
    originals = np.flatnonzero(~is_duplicate)[
        np.argsort(first_idx[~is_duplicate], kind="stable")
    ]
    run_starts = find_run_starts(first_idx[originals])
    distinct, (dup_starts, dup_ends) = originals[run_starts], merge_spans(
        starts[is_duplicate], ends[is_duplicate]
    )
    offsets = np.append(run_starts, len(originals) + np.arange(len(dup_starts) + 1))
    return pa.table(
        {
            "route": np.append(
                routes[distinct], np.full(len(dup_starts), -block.number)
            ),
            "text": pa.array([*seen, *[None] * len(dup_starts)], pa.binary()),
            "rank": np.append(ranks[distinct], block.ranks_at(dup_starts)),
            "block": np.full(len(offsets) - 1, block.number),
            "size": np.append(ends[distinct] - starts[distinct], dup_ends - dup_starts),
            "starts": to_list_array(
                offsets, np.append(starts[originals], dup_starts).astype(np.int32)
            ),
        }
    )


def _find_repeats(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans, buffering whole routes until there is enough text to build a suffix array.

    Later copies of a piece bypass the suffix array, as does any route that is then left with a single document.
    """
    pieces = (
        Piece(*row)
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in Piece._fields))
    )
    buffered, buffered_bytes, duplicates = [], 0, []
    for route, route_pieces in groupby(pieces, attrgetter("route")):
        first, distinct = None, []
        for piece in route_pieces:
            first = first if first and first.text == piece.text else piece
            if piece.text is None or piece.rank > first.rank:
                duplicates.append(piece)
                if len(duplicates) == COPIES_PER_BATCH:
                    yield _full_piece_spans(duplicates)
                    duplicates = []
            elif route != SCATTERED:
                distinct.append(piece)
        if any(piece.rank != distinct[0].rank for piece in distinct):
            buffered += distinct
            buffered_bytes += sum(len(piece.text) for piece in distinct)
        if buffered_bytes >= SUFFIX_ARRAY_BYTES:
            yield _find_duplicate_spans(buffered, length)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield _find_duplicate_spans(buffered, length)
    if duplicates:
        yield _full_piece_spans(duplicates)


def _find_duplicate_spans(pieces: list[Piece], length: int) -> pa.RecordBatch:
    """Find spans that also occur in an earlier document's piece. Equal substrings are adjacent in the suffix array."""
    _, texts, ranks, *_ = zip(*pieces)
    data = b"\n".join(texts)
    offsets = sizes_to_offsets([len(text) + 1 for text in texts])
    piece_at = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    suffixes = suffix_array(data)
    suffixes = suffixes[suffixes + length < offsets[1:][piece_at[suffixes]]]

    substrings = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
    is_run_start = np.ones(len(suffixes), bool)
    for i in range(1, len(suffixes), COMPARISONS_PER_BATCH):
        chunk = substrings[suffixes[i - 1 : i + COMPARISONS_PER_BATCH]]
        is_run_start[i : i + COMPARISONS_PER_BATCH] = chunk[1:] != chunk[:-1]
    run_starts = np.flatnonzero(is_run_start)
    doc_ranks = np.array(ranks)[piece_at[suffixes]]
    dup_starts = suffixes[
        doc_ranks
        > np.repeat(
            np.minimum.reduceat(doc_ranks, run_starts),
            np.diff(run_starts, append=len(doc_ranks)),
        )
    ]

    starts, ends = merge_spans(dup_starts, dup_starts + length)
    piece_idx = piece_at[starts]
    return _to_block_spans(
        pieces, piece_idx, starts - offsets[piece_idx], ends - offsets[piece_idx]
    )


def _full_piece_spans(pieces: list[Piece]) -> pa.RecordBatch:
    sizes = np.array([piece.size for piece in pieces])
    return _to_block_spans(pieces, np.arange(len(pieces)), np.zeros_like(sizes), sizes)


def _to_block_spans(
    pieces: list[Piece], piece_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Map piece-relative spans to block offsets for every occurrence of each piece, merged into one row per block."""
    counts, blocks = np.array([(len(piece.starts), piece.block) for piece in pieces]).T
    piece_starts = np.fromiter(
        chain.from_iterable(piece.starts for piece in pieces), np.int64
    )
    span_idx, copy_idx = expand(counts[piece_idx])
    base = (
        blocks[piece_idx[span_idx]] << 32
        | piece_starts[sizes_to_offsets(counts)[piece_idx[span_idx]] + copy_idx]
    )
    starts, ends = merge_spans(base + starts[span_idx], base + ends[span_idx])
    run_starts = find_run_starts(starts >> 32)
    columns = (
        to_list_array(np.append(run_starts, len(starts)), values.astype(np.int32))
        for values in (starts, ends)
    )
    return pa.record_batch(
        [starts[run_starts] >> 32, *columns], ["block", "starts", "ends"]
    )


def _remove_spans(block: Block, spans: pa.Table) -> pa.Table:
    starts, ends = merge_spans(
        *(pc.list_flatten(spans[name]).to_numpy() for name in ("starts", "ends"))
    )
    span_offsets = np.searchsorted(starts, block.text_starts)
    doc_starts = np.repeat(block.text_starts[:-1], np.diff(span_offsets))
    deduped_texts = [
        b"".join(
            block.data[start:end]
            for start, end in zip(
                [doc_start, *ends[low:high]], [*starts[low:high], doc_end - 1]
            )
        )
        for (doc_start, doc_end), (low, high) in zip(
            pairwise(block.text_starts), pairwise(span_offsets)
        )
    ]
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "copies": block.rows["copies"],
            "n_bytes": np.diff(block.text_starts) - 1,
            "spans": to_list_array(
                span_offsets, records(start=starts - doc_starts, end=ends - doc_starts)
            ),
            "kept": deduped_texts,
        }
    )
