"""Exact k-means that only recomputes distances for vectors whose cluster may have changed (Hamerly and Drake 2015).

A vector's gap is the distance to its second-nearest centroid minus the distance to its nearest. In one iteration the
gap shrinks by at most the cluster's drift: the displacement of its own centroid plus the largest displacement of any
other. Each cluster keeps a min-heap of its vectors, keyed by their gap plus the cumulative drift at the time they
were evaluated. Keys never need updating; only vectors whose key the drift has reached are popped and re-evaluated.

Vectors are packed into blocks that stay on their executors. Each block holds its own part of every cluster's heap, at
eight bytes per vector, and only the heaps are shuffled and stored per iteration. No cluster is ever collected on a
single node.
"""

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from foldwise.functions import arrays
from foldwise.llm.hashing import sizes_to_offsets
from foldwise.llm.vectors import (
    IS_FINITE_SQL,
    NULL_ID_SENTINEL,
    VECTOR_RANK_SQL,
    select_exact_dtype,
    quantize_embeddings,
)
from foldwise.runtime import broadcast_value, map_batches, materialize, pinned
from foldwise.sources.tables import create_small_df

# A heap entry is a single integer: the key in the high bits, and the vector's index within its block in these low bits.
INDEX_BITS = 15
MAX_BLOCK_VECTORS = 1 << INDEX_BITS
MAX_BLOCK_COMPONENTS = 1 << 21
DISTANCES_PER_STEP = 1 << 20
# Fixed-point resolution. Gaps are rounded down and drifts up, so rounding can only cause a vector to be popped early.
TICKS_PER_UNIT = 16
NEVER_EXPIRES = 1 << 46

_BLOCK_SCHEMA = "block int, ids binary, points binary"
_STATE_SCHEMA = "block int, entries binary, sizes binary, changes array<bigint>"
_RESULT_SCHEMA = "vec_id bigint, cluster int, distance bigint"


@dataclass(frozen=True)
class Centroids:
    """Integer centroid coordinates (``points``) and each cluster's cumulative ``drift``, in ticks."""

    points: np.ndarray
    drift: np.ndarray

    def moved_to(self, points: np.ndarray) -> "Centroids":
        sq_distances = np.square(points - self.points).sum(axis=1)
        shifts = np.where(
            sq_distances > 0, np.ceil(TICKS_PER_UNIT * np.sqrt(sq_distances)) + 1, 0
        ).astype(np.int64)
        second_largest, largest = np.sort(np.r_[0, shifts])[-2:]
        return Centroids(
            points,
            self.drift + shifts + np.where(shifts == largest, second_largest, largest),
        )

    def measure(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid (lowest index on ties) and its key in that cluster's heap."""
        dtype = select_exact_dtype(points, self.points)
        points_int64 = points.astype(np.int64)
        dot_products = (points.astype(dtype) @ self.points.T.astype(dtype)).astype(
            np.int64
        )
        sq_distances = (
            np.square(points_int64).sum(axis=1)[:, None]
            - 2 * dot_products
            + np.square(self.points).sum(axis=1)
        )
        nearest = sq_distances.argmin(axis=1)
        if len(self.points) == 1:
            return nearest, np.full(len(points), NEVER_EXPIRES)
        upper, lower = np.sqrt(np.partition(sq_distances, 1, axis=1)[:, :2].T)
        return (
            nearest,
            np.floor(TICKS_PER_UNIT * (lower - upper)).astype(np.int64)
            - 1
            + self.drift[nearest],
        )


class GapHeaps:
    """Per-cluster binary min-heaps over the vectors of one block."""

    def __init__(self, heaps: list[list[int]]):
        self.heaps = heaps

    @classmethod
    def unpacked(cls, row: dict) -> "GapHeaps":
        entries = np.frombuffer(row["entries"], np.int64)
        offsets = sizes_to_offsets(np.frombuffer(row["sizes"], np.int32))
        return cls([heap.tolist() for heap in np.split(entries, offsets[1:-1])])

    def packed(self) -> dict[str, bytes]:
        entries = b"".join(np.array(heap, np.int64).tobytes() for heap in self.heaps)
        return {
            "entries": entries,
            "sizes": np.array([len(heap) for heap in self.heaps], np.int32).tobytes(),
        }

    def members(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's index within the block and its cluster."""
        indices = np.concatenate([np.array(heap, np.int64) for heap in self.heaps]) & (
            MAX_BLOCK_VECTORS - 1
        )
        return indices, np.repeat(
            np.arange(len(self.heaps)), [len(heap) for heap in self.heaps]
        )

    def pop_expired(self, drift: np.ndarray) -> "GapHeaps":
        """Remove and return the vectors whose gap may have been closed by their cluster's drift."""
        expired = [[] for _ in self.heaps]
        for heap, popped, threshold in zip(
            self.heaps, expired, ((drift + 1) << INDEX_BITS).tolist()
        ):
            while heap and heap[0] < threshold:
                popped.append(heapq.heappop(heap))
        return GapHeaps(expired)

    def push(
        self, indices: np.ndarray, points: np.ndarray, centroids: Centroids
    ) -> np.ndarray:
        """Push each point at ``indices`` onto the heap of its nearest centroid and return the assigned clusters."""
        clusters = np.empty(len(indices), np.int64)
        for chunk in arrays.chunk_slices(
            len(indices), DISTANCES_PER_STEP // len(self.heaps)
        ):
            clusters[chunk], keys = centroids.measure(points[indices[chunk]])
            for cluster, entry in zip(
                clusters[chunk].tolist(), (keys << INDEX_BITS | indices[chunk]).tolist()
            ):
                heapq.heappush(self.heaps[cluster], entry)
        return clusters


@dataclass(frozen=True)
class ClusteringResult:
    """Cluster assignments (``vec_id``, ``cluster`` and squared ``distance``), the final centroids, and the number of
    vectors evaluated in each assignment step."""

    assignments: DataFrame
    centroids: np.ndarray
    n_measured: list[int]


def cluster_vectors(
    vectors: DataFrame,
    k: int,
    dimensions: int,
    *,
    rounds: int = 10,
    scale: int = 1024,
    seed: int = 0,
) -> ClusteringResult:
    """Cluster the quantized points ``floor(scale * embedding)``, matching Lloyd's algorithm in integer arithmetic.

    Centroids are initialized to the k vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each round assigns
    every vector to its nearest centroid (lowest index on ties) and updates each centroid to the floor of its cluster's
    mean; the centroid of an empty cluster is unchanged. A final assignment step follows the last round.

    Vectors that are null, do not match ``dimensions`` or contain a null or non-finite component are excluded.
    Duplicate rows are counted separately. A null id is hashed as an empty string, and equal ids are ordered by their
    components during initialization. With fewer than k vectors there is one cluster per vector, and with none the
    result is empty. Components too large for 64-bit distances raise an error.
    """
    if min(k, dimensions) < 1 or rounds < 0:
        raise ValueError("k and dimensions must be positive, and rounds not negative")
    spark = vectors.sparkSession
    valid_df = vectors.select("vec_id", "embedding").filter(
        f"size(embedding) = {dimensions} AND {IS_FINITE_SQL}"
    )
    sort_keys = (
        expr(f"sha2(concat('{int(seed)}:', nvl(string(vec_id), '')), 256)"),
        "embedding",
    )
    initial_points = quantize_embeddings(
        valid_df.orderBy(*sort_keys).limit(k).toArrow()["embedding"], scale, dimensions
    )
    centroids = Centroids(
        initial_points.astype(np.int64), np.zeros(len(initial_points), np.int64)
    )
    if not len(initial_points):
        return ClusteringResult(
            create_small_df(spark, [], _RESULT_SCHEMA), centroids.points, []
        )

    n_partitions = valid_df.rdd.getNumPartitions()
    totals = np.zeros((len(initial_points), dimensions + 2), np.int64)
    n_measured = []
    with pinned(
        materialize(_pack_blocks(valid_df, scale, dimensions, n_partitions)),
        "block",
        n_partitions,
    ) as blocks:
        current_df = blocks.rows
        for iteration in range(rounds + 1):
            state_df = materialize(
                _map_blocks(current_df, _reassign_clusters, centroids, _STATE_SCHEMA)
            )
            current_df = blocks.rows.join(
                blocks.beside(state_df.drop("changes")), "block"
            )
            totals += _sum_cluster_deltas(state_df, totals.shape)
            sums, sizes = totals[:, :-2], totals[:, -2:-1]
            n_measured.append(int(totals[:, -1].sum()) - sum(n_measured))
            means = np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids.points)
            if iteration == rounds or np.array_equal(means, centroids.points):
                break
            centroids = centroids.moved_to(means)
        assignments = materialize(
            _map_blocks(current_df, _get_assignments, centroids, _RESULT_SCHEMA)
        )
    return ClusteringResult(assignments, centroids.points, n_measured)


def _pack_blocks(
    valid_df: DataFrame, scale: int, dimensions: int, n_partitions: int
) -> DataFrame:
    block_size = min(MAX_BLOCK_VECTORS, max(1, MAX_BLOCK_COMPONENTS // dimensions))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            table[span]
            for table in arrays.coalesce_batches(batches, block_size)
            for span in arrays.chunk_slices(len(table), block_size)
        )
        for chunk_index, chunk in enumerate(chunks):
            block_id = np.int32(
                [chunk_index * n_partitions + TaskContext.get().partitionId()]
            )
            ids = arrays.column(chunk, "id")
            points = quantize_embeddings(chunk["embedding"], scale, dimensions)
            yield pa.record_batch(
                {
                    "block": block_id,
                    "ids": [ids.tobytes()],
                    "points": [points.tobytes()],
                }
            )

    return map_batches(
        valid_df.selectExpr(f"{VECTOR_RANK_SQL} AS id", "embedding"),
        pack_partition,
        _BLOCK_SCHEMA,
    )


def _map_blocks(
    blocks_df: DataFrame,
    block_fn: Callable[..., dict],
    centroids: Centroids,
    schema: str,
) -> DataFrame:
    centroids_bc = broadcast_value(blocks_df.sparkSession, centroids)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            shape = len(row["ids"]) // 8, centroids_bc.value.points.shape[1]
            points = np.frombuffer(
                row["points"], f"<i{len(row['points']) // (shape[0] * shape[1])}"
            ).reshape(shape)
            yield pa.record_batch(block_fn(row, points, centroids_bc.value))

    return map_batches(blocks_df, process_partition, schema)


def _reassign_clusters(row: dict, points: np.ndarray, centroids: Centroids) -> dict:
    """Return a block's updated heaps and, per cluster, its sum and size deltas and its count of evaluated vectors."""
    aggregate = partial(_aggregate_by_cluster, n_clusters=len(centroids.points))
    if "entries" in row:
        heaps = GapHeaps.unpacked(row)
        indices, old_clusters = heaps.pop_expired(centroids.drift).members()
        clusters = heaps.push(indices, points, centroids)
        moved = clusters != old_clusters
        deltas = aggregate(points[indices[moved]], clusters[moved]) - aggregate(
            points[indices[moved]], old_clusters[moved]
        )
    else:
        heaps = GapHeaps([[] for _ in centroids.points])
        clusters = heaps.push(np.arange(len(points)), points, centroids)
        deltas = aggregate(points, clusters)
    state = heaps.packed() | {
        "changes": np.c_[deltas, np.bincount(clusters, minlength=len(deltas))].ravel()
    }
    return {"block": np.int32([row["block"]])} | {
        name: [value] for name, value in state.items()
    }


def _aggregate_by_cluster(
    points: np.ndarray, clusters: np.ndarray, n_clusters: int
) -> np.ndarray:
    sums = np.zeros((n_clusters, points.shape[1] + 1), np.int64)
    for cluster, indices in arrays.groups(clusters):
        sums[cluster, :-1], sums[cluster, -1] = points[indices].sum(
            axis=0, dtype=np.int64
        ), len(indices)
    return sums


def _sum_cluster_deltas(state_df: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    cells_df = state_df.selectExpr("posexplode(changes) AS (cell, change)").filter(
        "change != 0"
    )
    cell_sums = cells_df.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()
    deltas = np.zeros(shape, np.int64)
    deltas.put(arrays.column(cell_sums, "cell"), arrays.column(cell_sums, "change"))
    return deltas


def _get_assignments(row: dict, points: np.ndarray, centroids: Centroids) -> dict:
    indices, clusters = GapHeaps.unpacked(row).members()
    ids = np.frombuffer(row["ids"], np.int64)[indices]
    distances = np.square(points[indices] - centroids.points[clusters]).sum(axis=1)
    return {
        "vec_id": pa.array(ids, mask=ids == NULL_ID_SENTINEL),
        "cluster": clusters.astype(np.int32),
        "distance": distances,
    }
