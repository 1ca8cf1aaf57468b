"""Rows packed into matrix blocks, for iterative algorithms that scan the same data many times.

Packing once avoids per-value conversion on every later pass. Each pass sums small arrays (gradients,
histograms, moments) within each task, and only those partial sums leave the executors.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from foldwise.functions import arrays
from foldwise.functions.values import quoted
from foldwise.operators.fits import with_fit
from foldwise.runtime import get_parallelism, map_batches, materialize

BLOCK_SCHEMA = "fit int, ids binary, values binary"
BLOCK_ROWS = 1 << 16
# Limit on the rows a task buffers, across all fits, while coalescing small blocks.
MAX_BUFFERED_ROWS = 2 * BLOCK_ROWS
SUM_SCHEMA = "key bigint, task int, total binary"
# Partial sums exceeding this many bytes are pre-aggregated with a shuffle before being collected to the driver.
MAX_COLLECTED_BYTES = 32 << 20
# Maximum partial sums per key that one task merges. Above this, they are first pre-aggregated by salted key.
MAX_FAN_IN = 256


class Block(NamedTuple):
    """A batch of rows from one fit: their ids and a matrix with one row per id."""

    fit: int
    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> "Block":
        """Deserialize a ``BLOCK_SCHEMA`` batch into a single block. All rows must belong to the same fit."""
        ids = arrays.unpacked(batch["ids"], np.int64)
        values = arrays.unpacked(batch["values"], np.float64)
        return cls(batch["fit"][0].as_py(), ids, values.reshape(len(ids), -1))

    @classmethod
    def joined(cls, blocks: Iterable["Block"]) -> "Block":
        """Concatenate blocks that belong to the same fit."""
        fits, ids, values = zip(*blocks)
        return cls(fits[0], np.concatenate(ids), np.concatenate(values))

    def packed(self, sizes: Sequence[int] | None = None) -> pa.RecordBatch:
        """Serialize the block as one ``BLOCK_SCHEMA`` row, or as one row per chunk if ``sizes`` is given."""
        sizes = [len(self.ids)] if sizes is None else sizes
        ids = arrays.packed(self.ids, sizes)
        values = arrays.packed(self.values, sizes)
        return pa.record_batch(
            {
                "fit": np.full(len(sizes), self.fit, np.int32),
                "ids": ids,
                "values": values,
            }
        )


def full_blocks(blocks: Iterable[Block]) -> Iterator[Block]:
    """Coalesce each fit's small blocks to amortize per-block overhead. Blocks get small when there are many fits."""
    buffers, row_counts = defaultdict(list), Counter()
    for block in blocks:
        buffers[block.fit].append(block)
        row_counts[block.fit] += len(block.ids)
        while row_counts and (
            max(row_counts.values()) >= BLOCK_ROWS
            or row_counts.total() >= MAX_BUFFERED_ROWS
        ):
            del row_counts[largest_fit := max(row_counts, key=row_counts.get)]
            yield Block.joined(buffers.pop(largest_fit))
    yield from map(Block.joined, buffers.values())


# Maps a block to the (key, array) pairs it contributes to a sum by key.
PartialSumFn = Callable[[Block], Iterable[tuple[int, np.ndarray]]]


def _sum_by_key(pairs: Iterable[tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    totals = {}
    for key, value in pairs:
        totals[key] = (
            totals[key] + value if key in totals else np.asarray(value, np.float64)
        )
    return totals


def _serialize_partial_sums(
    pairs: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    totals = _sum_by_key(pairs)
    if totals:
        partition_ids = np.full(len(totals), TaskContext.get().partitionId(), np.int32)
        yield pa.record_batch(
            {
                "key": list(totals),
                "task": partition_ids,
                "total": [t.tobytes() for t in totals.values()],
            }
        )


def _deserialize_partial_sums(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for key, total in zip(batch["key"], batch["total"]):
            yield key.as_py(), np.frombuffer(total.as_py())


@dataclass(frozen=True)
class Blocks:
    """A DataFrame of serialized blocks. Tasks call ``read`` to deserialize each row into a `Block`."""

    table: DataFrame
    partitions: int | None = None
    read: Callable[[pa.RecordBatch], Block] = Block.of

    @classmethod
    def pack(cls, df: DataFrame, columns: Sequence[str]) -> "Blocks":
        """Pack each partition's rows into blocks by fit, without a shuffle. Nulls become NaN."""

        def pack_partition(batches):
            for table in arrays.coalesce_batches(batches):
                ids = arrays.column(table, "row_id")
                values = arrays.to_matrix(table, columns)
                for fit, row_idx in arrays.groups(arrays.column(table, "fit")):
                    sizes = [
                        chunk.stop - chunk.start
                        for chunk in arrays.chunk_slices(len(row_idx), BLOCK_ROWS)
                    ]
                    yield Block(
                        fit, ids[row_idx].astype(np.int64), values[row_idx]
                    ).packed(sizes)

        return cls(
            map_batches(
                with_fit(df).select("fit", "row_id", *map(quoted, columns)),
                pack_partition,
                BLOCK_SCHEMA,
            )
        )

    def of_fits(self, fits: Iterable[int]) -> "Blocks":
        """Filter to the given fits. The filter runs in the JVM, so other blocks never reach the Python workers."""
        return replace(
            self,
            table=self.table.filter(
                f"fit IN ({', '.join(map(str, sorted(set(fits))))})"
            ),
        )

    def mapped(self, transform: Callable[[Block], Block]) -> "Blocks":
        """Return blocks with ``transform`` applied lazily on read, after any existing transforms."""
        base_read = self.read
        return replace(self, read=lambda row: transform(base_read(row)))

    def scan(
        self,
        partition_fn: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``partition_fn`` to the non-empty blocks of each partition."""
        return Blocks.scan_together(
            [self],
            lambda indexed_blocks: partition_fn(block for _, block in indexed_blocks),
            schema,
        )

    @staticmethod
    def scan_together(
        sources: Sequence["Blocks"],
        partition_fn: Callable[[Iterator[tuple[int, Block]]], Iterator[pa.RecordBatch]],
        schema: str,
        fits: Collection[int] | None = None,
    ) -> DataFrame:
        """Like `scan`, but over (source index, block) pairs. Sources backed by the same table share one scan."""

        def scan_table(table: DataFrame) -> DataFrame:
            readers = {
                i: source.read
                for i, source in enumerate(sources)
                if source.table is table
            }

            def read_blocks(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[tuple[int, Block]]:
                for row in (
                    batch.slice(offset, 1)
                    for batch in batches
                    for offset in range(batch.num_rows)
                ):
                    yield from (
                        (i, block)
                        for i, read in readers.items()
                        if len((block := read(row)).ids)
                    )

            filtered_df = table if fits is None else Blocks(table).of_fits(fits).table
            return map_batches(
                filtered_df, lambda batches: partition_fn(read_blocks(batches)), schema
            )

        return reduce(
            DataFrame.union,
            map(
                scan_table,
                {id(source.table): source.table for source in sources}.values(),
            ),
        )

    def applied(self) -> "Blocks":
        """Return blocks with any pending read transforms applied to the underlying table."""
        if self.read == Block.of:
            return self
        table = self.scan(
            lambda blocks: (block.packed() for block in blocks), BLOCK_SCHEMA
        )
        return Blocks(table, self.partitions)

    def materialized(self) -> "Blocks":
        """Materialize the blocks to shared storage, truncating their lineage."""
        table = materialize(self.applied().table)
        return Blocks(table, self.partitions or table.rdd.getNumPartitions())

    @contextmanager
    def cached(self) -> Iterator["Blocks"]:
        """Persist the blocks on the executors for the duration of the context. Lost partitions are recomputed."""
        table = self.applied().table.persist()
        try:
            yield Blocks(table, self.partitions or table.rdd.getNumPartitions())
        finally:
            table.unpersist()

    def total(
        self, partial_sum_fn: PartialSumFn, result_size: int
    ) -> dict[int, np.ndarray]:
        """Sum the arrays that ``partial_sum_fn`` yields for each block by key, and collect them as flat arrays.

        ``result_size`` is the total number of elements across all sums; it must not grow with the row count.
        """
        sums_df = self._partial_sums(partial_sum_fn)
        max_partials = max(1, MAX_COLLECTED_BYTES // max(1, 8 * result_size))
        if self.partitions is None or self.partitions > max_partials:
            sums_df = self._in_lanes(sums_df, max_partials)
        return _sum_by_key(_deserialize_partial_sums(sums_df.toArrow().to_batches()))

    def decided(
        self,
        partial_sum_fn: PartialSumFn,
        n_keys: int,
        finalize_fn: Callable[[int, np.ndarray], bytes],
    ) -> dict[int, bytes]:
        """Like `total` for zero-based keys, but run ``finalize_fn`` on the executors and collect only its results."""

        def finalize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if totals := _sum_by_key(_deserialize_partial_sums(batches)):
                yield pa.record_batch(
                    {
                        "key": list(totals),
                        "decision": list(map(finalize_fn, totals, totals.values())),
                    }
                )

        sums_df = self._partial_sums(partial_sum_fn, full_blocks)
        if self.partitions is None or self.partitions > MAX_FAN_IN:
            sums_df = self._in_lanes(sums_df, MAX_FAN_IN)
        repartitioned_df = sums_df.repartitionById(
            min(n_keys, get_parallelism(sums_df.sparkSession)), col("key").cast("int")
        )
        return dict(
            map_batches(
                repartitioned_df, finalize_partition, "key bigint, decision binary"
            ).collect()
        )

    def _partial_sums(
        self,
        partial_sum_fn: PartialSumFn,
        rebatch_fn: Callable[[Iterator[Block]], Iterator[Block]] = iter,
    ) -> DataFrame:
        def sum_partition(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
            return _serialize_partial_sums(
                pair for block in rebatch_fn(blocks) for pair in partial_sum_fn(block)
            )

        return self.scan(sum_partition, SUM_SCHEMA)

    def _in_lanes(self, sums_df: DataFrame, max_buckets: int) -> DataFrame:
        """Pre-aggregate partial sums by salted key, leaving at most one per key and salt bucket."""
        n_partitions = get_parallelism(sums_df.sparkSession)
        n_buckets = min(max_buckets, math.isqrt(self.partitions or n_partitions))
        repartitioned_df = sums_df.repartition(
            n_partitions, "key", expr(f"task % {n_buckets}")
        )
        return map_batches(
            repartitioned_df,
            lambda batches: _serialize_partial_sums(_deserialize_partial_sums(batches)),
            SUM_SCHEMA,
        )
