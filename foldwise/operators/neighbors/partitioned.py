"""Nearest-neighbour search that scales to training sets of any size.

Training rows are spatially partitioned into cells and written to shared storage. Queries are shuffled at most once, so
that each task handles one region and reads the cells within its queries' search radius, one at a time. Queries are
therefore never replicated, and a search's disk usage does not depend on how many cells it visits.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from foldwise.files import resolve_arrow_path, qualify_path
from foldwise.functions import arrays
from foldwise.functions.values import quoted
from foldwise.limits import BROADCAST_NEIGHBORS, READ_NEIGHBORS
from foldwise.operators.neighbors.cells import CellMap
from foldwise.operators.neighbors.corpus import Corpus, CutCorpus
from foldwise.operators.neighbors.index import (
    NeighborIndex,
    SearchSpace,
    NeighborAggregation,
)
from foldwise.operators.neighbors.placement import Placement
from foldwise.runtime import (
    broadcast_value,
    map_batches,
    scratch_path,
    get_shuffle_partitions,
    estimate_num_tasks,
)

# Size budget for the neighbour records that a task retrieves per chunk of queries.
RESULT_BUFFER_BYTES = 12 << 20


@dataclass(frozen=True)
class _StoredShards:
    """Shards stored as record batches in Arrow files. ``places`` maps each shard to its file name and batch index."""

    space: SearchSpace
    folder: str
    places: dict[int, tuple[str, int]]

    @classmethod
    def write(cls, space: SearchSpace, df: DataFrame, n_rows: int) -> "_StoredShards":
        """Write the shards. Each task attempt writes its own file, so only complete files are ever read."""
        spark = df.sparkSession
        folder = qualify_path(spark, scratch_path(spark, "neighbors"))

        def write_partition(batches):
            (fs, path), file_name, shard_ids = (
                resolve_arrow_path(folder),
                f"{uuid.uuid4().hex}.arrow",
                [],
            )
            fs.create_dir(path)
            schema = pa.schema(
                dict.fromkeys(["points", "records", "patches"], pa.large_binary())
            )
            chunks = (
                (shard_id, batch.take(indices))
                for batch in batches
                for shard_id, indices in arrays.groups(batch["_shard"].to_numpy())
            )
            with fs.open_output_stream(f"{path}/{file_name}") as file, pa.ipc.new_file(
                file, schema
            ) as writer:
                for shard_id, shard_chunks in groupby(
                    chunks, key=lambda chunk: chunk[0]
                ):
                    corpus = space.corpus(
                        pa.Table.from_batches([batch for _, batch in shard_chunks])
                    ).in_patches()
                    writer.write(
                        pa.record_batch(
                            [
                                [getattr(corpus, field).tobytes()]
                                for field in schema.names
                            ],
                            schema,
                        )
                    )
                    shard_ids.append(shard_id)
            if shard_ids:
                yield pa.record_batch({"name": [file_name], "shards": [shard_ids]})

        partitioned_df = df.repartitionById(
            estimate_num_tasks(spark, n_rows), "_shard"
        ).sortWithinPartitions("_shard")
        manifest = map_batches(
            partitioned_df, write_partition, "name string, shards array<bigint>"
        ).collect()
        return cls(
            space,
            folder,
            {
                shard_id: (file_name, i)
                for file_name, shard_ids in manifest
                for i, shard_id in enumerate(shard_ids)
            },
        )

    def read(self, shard_id: int) -> Corpus | None:
        if shard_id not in self.places:
            return None
        (fs, path), (file_name, batch_index) = (
            resolve_arrow_path(self.folder),
            self.places[shard_id],
        )
        with fs.open_input_file(f"{path}/{file_name}") as file:
            points, records, patches = (
                column[0].as_buffer()
                for column in pa.ipc.open_file(file).get_batch(batch_index)
            )
        points = np.frombuffer(points).reshape(-1, len(self.space.features))
        return Corpus(
            points,
            np.frombuffer(records, self.space.record_type),
            np.frombuffer(patches, np.int32),
        )


def _get_primary_shards(
    space: SearchSpace, cells: CellMap, queries: pa.Table
) -> np.ndarray:
    """Return each query's primary shard, which is the one it searches first."""
    shard_ids = np.empty(queries.num_rows, np.int32)
    for request in space.requests(queries):
        shard_ids[request.positions] = cells.home_shards(
            request.fit, request.points, space.k, request.needs
        )
    return shard_ids


class PartitionedIndex(NeighborIndex):
    """Training rows partitioned by ``_shard`` (a cell or a size-bounded part of one), with a broadcast cell map."""

    def __init__(self, space: SearchSpace, fits: Sequence[int], placement: Placement):
        super().__init__(space, fits)
        train_df, cells = placement
        self._n_rows = int(cells.n_rows[cells.n_shards > 0].sum())
        self._largest_fit = int(cells.n_rows.max())
        self._cells = broadcast_value(train_df.sparkSession, cells)
        self._shards = broadcast_value(
            train_df.sparkSession, _StoredShards.write(space, train_df, self._n_rows)
        )

    def _search(
        self, queries: DataFrame, aggregation: NeighborAggregation, in_place: bool
    ) -> DataFrame:
        spark = queries.sparkSession
        space = self.space
        cells = self._cells
        shards = self._shards
        chunk_size = min(
            arrays.TARGET_TABLE_ROWS,
            RESULT_BUFFER_BYTES // (space.k * space.record_type.itemsize),
        )

        def get_corpus(fit: int) -> CutCorpus:
            return CutCorpus(
                cells.value, shards.value.read, space.record_type, fit, space.reach
            )

        def search_partition(batches):
            chunks = (
                batch[row_slice]
                for batch in batches
                for row_slice in arrays.chunk_slices(batch.num_rows, chunk_size)
            )
            for table in arrays.coalesce_batches(chunks, chunk_size):
                yield from aggregation.table(
                    table, space.nearest(table, get_corpus)
                ).to_batches()

        def search_partition_in_place(batches):
            """Chunk queries by primary shard so that each chunk reads few shards. Results keep the input order."""
            for table in arrays.coalesce_batches(batches):
                order = _get_primary_shards(space, cells.value, table).argsort(
                    kind="stable"
                )
                chunks = (
                    table.take(order[row_slice])
                    for row_slice in arrays.chunk_slices(len(order), chunk_size)
                )
                results = pa.concat_tables(
                    aggregation.table(chunk, space.nearest(chunk, get_corpus))
                    for chunk in chunks
                )
                yield from results.take(order.argsort()).to_batches()

        if in_place and self._largest_fit <= READ_NEIGHBORS.of(spark):
            return map_batches(
                queries, search_partition_in_place, aggregation.full_schema(queries)
            )
        # Skip shuffling the queries if the index is small enough for any task to read in full.
        is_small_index = self._n_rows <= BROADCAST_NEIGHBORS.of(spark)
        return map_batches(
            queries if is_small_index else self._by_region(queries),
            search_partition,
            aggregation.full_schema(queries),
        )

    def _by_region(self, queries: DataFrame) -> DataFrame:
        """Range-partition the queries by primary shard, with a salt that spreads a hot shard over several tasks."""
        salt = xxhash64(
            *(quoted(name) for name, dtype in queries.dtypes if "map<" not in dtype)
        )
        partitioned_df = self._with_home(queries).repartitionByRange(
            get_shuffle_partitions(queries.sparkSession), "_shard", salt
        )
        return partitioned_df.sortWithinPartitions("_metric", "_needs", "_shard").drop(
            "_shard"
        )

    def _with_home(self, queries: DataFrame) -> DataFrame:
        """Add a ``_shard`` column with each query's primary shard."""
        space, cells = self.space, self._cells

        def assign_primary_shards(batches):
            for table in arrays.coalesce_batches(batches):
                yield from table.append_column(
                    "_shard", [_get_primary_shards(space, cells.value, table)]
                ).to_batches()

        return map_batches(
            queries,
            assign_primary_shards,
            arrays.build_appended_schema(queries, queries.columns, "_shard int"),
        )
