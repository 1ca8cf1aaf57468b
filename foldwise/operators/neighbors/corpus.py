"""In-memory neighbour search over the training rows assigned to one task."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np

from foldwise.functions import arrays
from foldwise.operators.neighbors.cells import CellMap, CellTree
from foldwise.operators.neighbors.kernel import (
    TIE_WIDTH,
    to_neighbor_matrix,
    closest,
    compute_distance,
    make_neighbor_dtype,
    find_radius_candidates,
    find_knn_candidates,
)

# Minimum row and query counts at which it is worth splitting a task's rows into small cells to prune distant ones.
MIN_ROWS_TO_SPLIT = 12_000
MIN_QUERIES_TO_SPLIT = 500
LEAF_ROWS = 6_000
# Target rows per patch (a subdivision of a cell), and the minimum query count at which pruning patches pays off.
PATCH_ROWS = 256
MIN_QUERIES_TO_PRUNE = 64
QUERIES_PER_BATCH = 1 << 15
MAX_CANDIDATES_PER_NEIGHBOR = 3
# Sorting candidates takes several times their size in memory, so they are sorted in batches of about this many.
CANDIDATES_PER_SORT = 1 << 17


@dataclass(frozen=True)
class Corpus:
    """Training rows, stored as coordinates, neighbour records and patch ids, in ascending patch order."""

    points: np.ndarray
    records: np.ndarray
    patches: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, points: np.ndarray, values: np.ndarray, k: int
    ) -> "Corpus":
        """Build a corpus, keeping the k smallest ids per distinct point, as other duplicates cannot be neighbours."""
        group_ids = arrays.unique_rows(points)[1]
        retained_idx = np.lexsort((ids, group_ids))[
            arrays.positions_within_runs(np.bincount(group_ids)) < k
        ]
        records = np.zeros(len(retained_idx), make_neighbor_dtype(values.shape[1]))
        records["id"], records["values"] = ids[retained_idx], values[retained_idx]
        return cls(points[retained_idx], records, np.zeros(len(retained_idx), np.int32))

    def in_patches(self) -> "Corpus":
        """Return a copy with nearby rows grouped into small contiguous patches."""
        tree = CellTree.grow(
            {0: self.points[::4]}, self.points.shape[1], PATCH_ROWS // 4
        )
        patches = tree.locate(0, self.points).astype(np.int32)
        return replace(self, patches=patches)._subset(patches.argsort(kind="stable"))

    def cut(self) -> "CutCorpus":
        """Partition the rows into small cells."""
        cell_map, shard_ids = CellMap.over(self.points, LEAF_ROWS)
        shards = {
            shard: self._subset(indices).in_patches()
            for shard, indices in arrays.groups(shard_ids)
        }
        return CutCorpus(cell_map, shards.get, self.records.dtype)

    def having(self, feature: int) -> "Corpus":
        """Filter to the rows where ``feature`` is not missing."""
        return self._subset(np.flatnonzero(~np.isnan(self.points[:, feature])))

    def _subset(self, indices: np.ndarray) -> "Corpus":
        return Corpus(
            self.points.take(indices, axis=0),
            self.records.take(indices),
            self.patches.take(indices),
        )

    def nearest(
        self, queries: np.ndarray, k: int, metric: str, radius: np.ndarray | None = None
    ) -> np.ndarray:
        """Return one row of k neighbours per query, nearest first, limited to the query's ``radius`` if given."""
        radius = np.full(len(queries), np.inf) if radius is None else radius
        if len(self.points) < MIN_ROWS_TO_SPLIT or len(queries) < MIN_QUERIES_TO_SPLIT:
            return to_neighbor_matrix(
                self.scan(queries, k, metric, radius),
                len(queries),
                k,
                self.records.dtype,
            )
        return self.cut().nearest(queries, k, metric, radius)

    def scan(
        self, queries: np.ndarray, k: int, metric: str, radius: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Scan all rows and yield the `closest` result for each batch of queries."""
        for pairs in find_knn_candidates(queries, self.points, k, metric, radius):
            yield closest(*self._measured(queries, *pairs, metric, radius), k)

    def within(
        self, queries: np.ndarray, metric: str, radius: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield unordered (query indices, records) of the rows within each query's radius, pruning distant patches."""
        for pairs in find_radius_candidates(
            queries, self.points, self.patches, metric, radius
        ):
            yield self._measured(queries, *pairs, metric, radius)

    def _measured(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        point_idx: np.ndarray,
        metric: str,
        radius: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        distances = compute_distance(
            queries.take(query_idx, axis=0) - self.points.take(point_idx, axis=0),
            metric,
        )
        in_range = np.flatnonzero(distances <= radius.take(query_idx) + TIE_WIDTH)
        candidates = self.records.take(point_idx.take(in_range))
        candidates["distance"] = distances.take(in_range)
        return query_idx.take(in_range), candidates


@dataclass(frozen=True)
class CutCorpus:
    """The training rows of one ``fit``, partitioned into cells and looked up by ``shard``.

    If ``needs`` is set, only rows where that feature is not missing are searched.
    """

    cells: CellMap
    shard: Callable[[int], Corpus | None]
    record_type: np.dtype
    fit: int = 0
    reach: float = 1.0
    needs: int | None = None

    def having(self, feature: int) -> "CutCorpus":
        return replace(self, needs=feature)

    def nearest(
        self, queries: np.ndarray, k: int, metric: str, radius: np.ndarray | None = None
    ) -> np.ndarray:
        """Search each query's home shard, then the other shards within ``reach`` times the k-th distance found there.

        With a reach of 1, the result is the same as a full scan.
        """
        radius = np.full(len(queries), np.inf) if radius is None else radius
        batches = arrays.chunk_slices(len(queries), QUERIES_PER_BATCH)
        return np.concatenate(
            [
                self._search(queries[batch], k, metric, radius[batch].copy())
                for batch in batches
            ]
        )

    def _search(
        self, queries: np.ndarray, k: int, metric: str, radius: np.ndarray
    ) -> np.ndarray:
        buffer = _CandidateBuffer(radius, k)
        home_shards = self.cells.home_shards(self.fit, queries, k, self.needs)

        def search_shard(shard: int, query_idx: np.ndarray) -> None:
            if not (len(query_idx) and (corpus := self.shard(shard))):
                return
            corpus = corpus if self.needs is None else corpus.having(self.needs)
            if (
                len(bounded_idx := query_idx[buffer.has_enough[query_idx]])
                >= MIN_QUERIES_TO_PRUNE
            ):
                query_idx = query_idx[~buffer.has_enough[query_idx]]
                for local_idx, records in corpus.within(
                    queries.take(bounded_idx, axis=0), metric, radius[bounded_idx]
                ):
                    buffer.add(bounded_idx.take(local_idx), records)
            for local_idx, ranks, records in corpus.scan(
                queries.take(query_idx, axis=0), k, metric, radius[query_idx]
            ):
                buffer.add_closest(query_idx[local_idx], ranks, records)

        for shard, query_idx in arrays.groups(home_shards):
            search_shard(shard, query_idx)
        search_radius = self.reach * radius
        for shard, query_idx in self.cells.shards_within(
            self.fit, queries, search_radius, metric, self.needs
        ):
            search_shard(shard, query_idx[home_shards[query_idx] != shard])
            search_radius[query_idx] = np.minimum(
                search_radius[query_idx], radius[query_idx]
            )
        return to_neighbor_matrix(buffer.closest(), len(queries), k, self.record_type)


class _CandidateBuffer:
    """Candidate neighbours, bounded to a small multiple of k per query regardless of how many shards are searched.

    Each compaction shrinks the ``radius`` of every query with k candidates (``has_enough``) to its k-th distance.
    """

    def __init__(self, radius: np.ndarray, k: int):
        self._radius = radius
        self._k = k
        self.has_enough = np.zeros(len(radius), bool)
        self._run_length = max(
            1, CANDIDATES_PER_SORT // (MAX_CANDIDATES_PER_NEIGHBOR * k)
        )
        # Candidates are buffered and compacted separately for each batch of consecutive queries.
        self._held = defaultdict(list)
        self._n_held = Counter()

    def add(self, query_idx: np.ndarray, records: np.ndarray) -> None:
        for batch_id, indices in arrays.groups(query_idx // self._run_length):
            self._held[batch_id].append(
                (query_idx.take(indices), records.take(indices))
            )
            self._n_held[batch_id] += len(indices)
            if self._n_held[batch_id] > MAX_CANDIDATES_PER_NEIGHBOR * self._k * min(
                self._run_length, len(self._radius)
            ):
                self.add_closest(*self._take_closest(batch_id))

    def add_closest(
        self, query_idx: np.ndarray, ranks: np.ndarray, records: np.ndarray
    ) -> None:
        """Add a `closest` result and shrink the radius of the queries that have k candidates."""
        kth = np.flatnonzero(ranks == self._k - 1)
        self._radius[query_idx[kth]] = np.minimum(
            self._radius[query_idx[kth]], records["distance"][kth] + TIE_WIDTH
        )
        self.has_enough[query_idx[kth]] = True
        self.add(query_idx, records)

    def closest(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Drain the buffer, yielding the `closest` result for each batch of queries."""
        return map(self._take_closest, list(self._held))

    def _take_closest(self, batch_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        del self._n_held[batch_id]
        return closest(*map(np.concatenate, zip(*self._held.pop(batch_id))), self._k)
