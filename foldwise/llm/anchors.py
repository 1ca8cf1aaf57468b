"""Partition a corpus for suffix array construction, skipping substrings that are known to be unique.

A string's anchor is its minimizer, the smallest hash among its k-grams. Equal strings have equal anchors, so a string
whose anchor occurs once is unique, and partitioning by any function of the anchor co-locates all copies of a string.
That partition key is the route. A rare anchor is routed by one of the text spans that contain it, which keeps a shared
passage contiguous. A common anchor gets its own route, and the strings of a hot anchor are distributed individually.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa

from foldwise.llm.hashing import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    sliding_uint64_view,
    expand,
    mix64,
    find_run_starts,
    sliding_minimum,
)

UNIQUE, SCATTERED, FIRST_ROUTE = 0, 1, 2
SEGMENT_BYTES = 2048
# Rare anchors route entire spans, so they must be this many times less frequent than the scatter threshold.
ANCHOR_SAMPLING_INTERVAL = 64
SCAN_BYTES = 1 << 15
# The record that a block emits for each anchor. The destination bucket implicitly encodes additional hash bits.
REPORT_DTYPE = np.dtype([("anchor", "<u4"), ("count", "<u2"), ("stretch", "<u2")])
ROUTE_DTYPE = np.dtype("<u4")


class Block:
    """Documents concatenated in id order with a one-byte separator. The same rows always produce the same block.

    A segment is a run of consecutive positions whose substrings of ``length`` bytes share an anchor.
    """

    def __init__(self, rows: pa.Table, length: int):
        self.rows = rows = rows.sort_by([("rank", "ascending"), ("text", "ascending")])
        texts = rows["text"].to_pylist()
        self.number = rows["block"][0].as_py()
        self.length = length
        self.data = b"\n".join([*texts, b" " * 8])
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts])

    def ranks_at(self, positions: np.ndarray) -> np.ndarray:
        return self.rows["rank"].to_numpy()[
            np.searchsorted(self.text_starts, positions, "right") - 1
        ]

    def report(self, n_buckets: int) -> pa.Table:
        """Return the block's distinct anchors, packed into one row per non-empty bucket."""
        starts, _, anchors = self._segments
        order, group_starts = self._by_anchor
        distinct_anchors = anchors[order[group_starts]]
        reports = np.empty(len(group_starts), REPORT_DTYPE)
        reports["anchor"] = distinct_anchors
        reports["count"] = np.minimum(np.diff(group_starts, append=len(order)), 0xFFFF)
        reports["stretch"] = np.minimum.reduceat(
            mix64(starts[order] // SEGMENT_BYTES, self.number) >> 48, group_starts
        )
        buckets = ((distinct_anchors >> 32) * np.uint64(n_buckets) >> 32).astype(
            np.int64
        )
        bucket_starts = find_run_starts(buckets)
        payloads = pa.array(
            [chunk.tobytes() for chunk in np.split(reports, bucket_starts)[1:]],
            pa.binary(),
        )
        return pa.table(
            {
                "bucket": buckets[bucket_starts],
                "block": np.full(len(bucket_starts), self.number),
                "anchors": payloads,
            }
        )

    def pieces(
        self, route_table: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the route, start and end of the chunks covering all non-unique strings, given each bucket's routes."""
        starts, ends, anchors = self._segments
        order, group_starts = self._by_anchor
        routes = np.empty(len(order), ROUTE_DTYPE)
        anchor_routes = np.frombuffer(
            b"".join(route_table.sort_by("bucket")["routes"].to_pylist()), ROUTE_DTYPE
        )
        routes[order] = np.repeat(
            anchor_routes, np.diff(group_starts, append=len(order))
        )

        is_boundary = np.ones(len(routes) + 1, bool)
        is_boundary[1:-1] = (
            (routes[1:] != routes[:-1])
            | (starts[1:] != ends[:-1])
            | (anchors[1:] == anchors[:-1])
        )
        routes = routes[is_boundary[:-1]]
        starts = starts[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]
        run_idx, offset = expand(
            np.where(routes == SCATTERED, ends - starts, routes != UNIQUE)
        )
        routes = routes[run_idx]
        starts = starts[run_idx] + offset
        return (
            routes,
            starts,
            np.where(routes == SCATTERED, starts + 1, ends[run_idx]) + self.length - 1,
        )

    @cached_property
    def _segments(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The start position, exclusive end position and anchor of each segment."""
        gram_size = max(8, self.length * 2 // 5)
        window_size = self.length - gram_size + 1
        uint64_view = sliding_uint64_view(self.data)
        boundaries = [np.zeros(1, int)]
        minimizers = [np.zeros(1, np.uint64)]
        for offset in range(0, len(self.data) - self.length + 1, SCAN_BYTES):
            min_hashes = sliding_minimum(
                _hash_ngrams(
                    uint64_view[offset : offset + SCAN_BYTES + self.length - 8],
                    gram_size,
                ),
                window_size,
            )
            run_starts = find_run_starts(min_hashes)[
                int(min_hashes[0] == minimizers[-1][-1]) :
            ]
            if len(run_starts):
                boundaries.append(offset + run_starts)
                minimizers.append(min_hashes[run_starts])
        boundaries = np.concatenate([*boundaries, [len(self.data)]])
        minimizers = np.concatenate(minimizers)

        text_starts = self.text_starts[:-1]
        text_limits = self.text_starts[1:] - self.length
        first_run = np.searchsorted(boundaries, text_starts, "right") - 1
        text_idx, run_offset = expand(
            np.where(
                text_limits > text_starts,
                np.searchsorted(boundaries, text_limits) - first_run,
                0,
            )
        )
        run_idx = first_run[text_idx] + run_offset
        starts = np.maximum(boundaries[run_idx], text_starts[text_idx])
        ends = np.minimum(boundaries[run_idx + 1], text_limits[text_idx])
        # Only periodic text keeps an anchor for more than one window. Split such runs so that counts reflect data size.
        segment_idx, split_idx = expand(-((starts - ends) // window_size))
        starts = starts[segment_idx] + split_idx * window_size
        return (
            starts,
            np.minimum(starts + window_size, ends[segment_idx]),
            mix64(minimizers[run_idx[segment_idx]]),
        )

    @cached_property
    def _by_anchor(self) -> tuple[np.ndarray, np.ndarray]:
        """The segment indices sorted by anchor, and the start of each anchor's group in that order."""
        anchors = self._segments[2]
        order = np.argsort(anchors)
        return order, find_run_starts(anchors[order])


def choose_routes(rows: pa.Table, scatter_threshold: int) -> pa.Table:
    """Assign a route to every anchor reported to a bucket, returning one row per reporting block."""
    payloads = rows["anchors"].to_pylist()
    sizes = [len(payload) // REPORT_DTYPE.itemsize for payload in payloads]
    reports = np.frombuffer(b"".join(payloads), REPORT_DTYPE)
    order = np.argsort(reports["anchor"])
    group_starts = find_run_starts(reports["anchor"][order])
    counts = np.add.reduceat(reports["count"][order].astype(np.int64), group_starts)
    span_keys = reports["stretch"].astype(np.int64) << 40 | np.repeat(
        rows["block"].to_numpy(), sizes
    )
    min_span_keys = np.minimum.reduceat(span_keys[order], group_starts)
    routing_keys = np.where(
        counts * ANCHOR_SAMPLING_INTERVAL <= scatter_threshold,
        min_span_keys,
        reports["anchor"][order[group_starts]],
    )
    anchor_routes = np.maximum(mix64(routing_keys) >> 32, FIRST_ROUTE)
    anchor_routes[counts > scatter_threshold] = SCATTERED
    anchor_routes[counts == 1] = UNIQUE
    routes = np.empty(len(order), ROUTE_DTYPE)
    routes[order] = np.repeat(anchor_routes, np.diff(group_starts, append=len(order)))
    route_payloads = [
        block_routes.tobytes()
        for block_routes in np.split(routes, sizes_to_offsets(sizes)[1:-1])
    ]
    return pa.table(
        {"block": rows["block"], "bucket": rows["bucket"], "routes": route_payloads}
    )


def _hash_ngrams(uint64_view: np.ndarray, gram_size: int) -> np.ndarray:
    uint64_view, n_grams = uint64_view.copy(), len(uint64_view) - (gram_size - 8)
    hashes = np.zeros(n_grams, np.uint64)
    for offset in (*range(0, gram_size - 8, 8), gram_size - 8):
        hashes ^= hashes >> 32
        hashes += uint64_view[offset : offset + n_grams]
        hashes *= GOLDEN_GAMMA
    return hashes
