"""Apply a forest that is too large to broadcast, for outputs where only the leaves a row reaches contribute.

Each row is sent only to the shards whose parts contain those leaves. The routing nodes (each part's root and ancestors)
also grow with the forest, so they are counted and the parts are processed in batches whose routing nodes can be
broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from foldwise.functions import arrays
from foldwise.limits import BROADCAST_NODES, TASK_ROWS
from foldwise.models.forest.large import (
    TraversalSpec,
    sum_partial_results,
    with_row_index,
)
from foldwise.models.forest.splits import MAX_DEPTH, create_leaves
from foldwise.models.forest.trees import (
    LEAF,
    Trees,
    encode_missing_for_splits,
    to_node_records,
)
from foldwise.operators.ordering import RangedOrder
from foldwise.operators.tiles import tiled_cogroup
from foldwise.runtime import (
    broadcast_if_small,
    broadcast_value,
    map_batches,
    materialize,
    scratch_path,
)

NO_SHARD = -1
# Number of replicated rows that a task packs per batch.
ROW_COPIES_PER_BATCH = 1 << 22
# Minimum number of bundles per task, so that hash partitioning is roughly balanced.
BUNDLES_PER_TASK = 16
_PART_KEY = ["fit", "tree", "part"]


def apply_routed(df: DataFrame, nodes_df: DataFrame, spec: TraversalSpec) -> DataFrame:
    """Apply the forest in node batches, adding each to the row sums before collecting the next one's routing nodes."""
    df, sums_df = with_row_index(df), None
    for node_batch_df in _iter_node_batches(nodes_df):
        partials_df = _apply_node_batch(spec.visitors(df), node_batch_df, spec)
        sums_df = sum_partial_results(
            partials_df if sums_df is None else partials_df.union(materialize(sums_df))
        )
    return spec.result(df, sums_df)


def _iter_node_batches(nodes_df: DataFrame) -> Iterator[DataFrame]:
    """Return batches of whole parts, assigning each part a ``_shard`` that holds about one task's nodes from one fit.

    A batch exceeds the broadcast limit by at most one part's routing nodes.
    """
    spark = nodes_df.sparkSession
    count_exprs = expr("count(*) AS n_nodes"), expr(
        "count_if(node <= part) AS n_signposts"
    )
    parts_df = materialize(nodes_df.groupBy(*_PART_KEY).agg(*count_exprs))
    # Within a fit, the sort key increases by tree and then by part, and stays below the next fit's keys.
    order = RangedOrder.by_value(
        parts_df, [], f"fit + atan((tree + part / {2**31}D) / 1024) / 4"
    )
    parts_df = materialize(
        order.running_sums(
            parts_df, {"nodes": "n_nodes", "signposts": "n_signposts"}
        ).selectExpr(
            *_PART_KEY,
            f"(signposts_so_far - n_signposts) DIV {max(BROADCAST_NODES.of(spark), MAX_DEPTH + 1)} AS _wave",
            f"(nodes_so_far - n_nodes) DIV {TASK_ROWS.of(spark)} + fit AS _shard",
        )
    )
    n_parts, last_batch_idx = parts_df.selectExpr("count(*)", "max(_wave)").first()
    sharded_df = nodes_df.join(broadcast_if_small(parts_df, n_parts), _PART_KEY)
    if last_batch_idx:
        forest_dir = scratch_path(spark, "forest")
        sharded_df.write.partitionBy("_wave").parquet(forest_dir)
        sharded_df = spark.read.schema(sharded_df.schema).parquet(forest_dir)
    return (
        sharded_df.filter(f"_wave = {batch_idx}").drop("_wave")
        for batch_idx in range(last_batch_idx + 1)
    )


def _apply_node_batch(
    df: DataFrame, nodes_df: DataFrame, spec: TraversalSpec
) -> DataFrame:
    """Compute the partial results that one batch of parts contributes to each ``_row``."""
    spark = df.sparkSession
    routing_nodes = nodes_df.filter("node <= part").toArrow()
    first_shard = arrays.column(routing_nodes, "_shard").min()
    indices_by_fit = dict(arrays.groups(arrays.column(routing_nodes, "fit")))
    routers_bc = broadcast_value(
        spark,
        {
            fit: _ShardRouter(routing_nodes.take(indices), first_shard)
            for fit, indices in indices_by_fit.items()
        },
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fit, indices in arrays.groups(arrays.column(batch, "fit")):
                for chunk, shards in routers_bc.value[fit].shards(
                    arrays.to_matrix(batch, spec.features)[indices]
                ):
                    yield batch.take(indices[chunk]).append_column("_shard", shards)

    df = df.filter(col("fit").isin(list(indices_by_fit)))
    routed_df = map_batches(
        df,
        assign_shards,
        arrays.build_appended_schema(df, df.columns, "_shard array<int>"),
    )
    matched_df = materialize(routed_df.filter("size(_shard) > 0"))
    routers_bc.destroy()
    shard_counts = (
        matched_df.select(explode("_shard").alias("_shard"))
        .groupBy("_shard")
        .count()
        .collect()
    )
    tiles = {
        shard: (-(-n_rows // TASK_ROWS.of(spark)), 1) for shard, n_rows in shard_counts
    }

    def traverse_shard(row_bundles: pa.Table, node_bundles: pa.Table) -> pa.Table:
        table = _deserialize_bundles(row_bundles)
        trees = Trees.of_parts(_deserialize_bundles(node_bundles))
        return arrays.append_columns(
            table, ["_row"], spec.figures(table["fit"][0].as_py(), trees, table)
        )

    row_bundles_df = _pack_rows_by_shard(
        matched_df, most_copies=len(routing_nodes["tree"].unique())
    )
    node_bundles_df = _pack_rows_by_shard(
        nodes_df.withColumn("_shard", expr(f"array(int(_shard - {first_shard}))")),
        most_copies=1,
    )
    return tiled_cogroup(
        row_bundles_df,
        node_bundles_df,
        "_shard",
        tiles,
        ("bundle", "bundle"),
        traverse_shard,
        f"_row bigint, {spec.added}",
    )


def _pack_rows_by_shard(df: DataFrame, most_copies: int) -> DataFrame:
    """Pack rows into a few compressed columnar bundles for each shard listed in their ``_shard`` array."""
    rows_per_bundle = TASK_ROWS.of(df.sparkSession) // BUNDLES_PER_TASK

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in arrays.coalesce_batches(
            batches, min(arrays.TARGET_TABLE_ROWS, ROW_COPIES_PER_BATCH // most_copies)
        ):
            parent_indices, payload = pc.list_parent_indices(
                table["_shard"]
            ).to_numpy(), table.drop_columns("_shard")
            for shard, indices in arrays.groups(
                pc.list_flatten(table["_shard"]).to_numpy()
            ):
                bundles = [
                    _serialize_bundle(payload.take(parent_indices[indices[chunk]]))
                    for chunk in arrays.chunk_slices(len(indices), rows_per_bundle)
                ]
                yield pa.record_batch(
                    {
                        "_shard": np.full(len(bundles), shard, np.int32),
                        "bundle": bundles,
                    }
                )

    return map_batches(df, pack_partition, "_shard int, bundle binary")


def _serialize_bundle(table: pa.Table) -> bytes:
    """Serialize a table to Parquet bytes.

    Thresholds and feature values repeat, so they use dictionary encoding. Integers use byte stream split encoding.
    """
    integer_cols = [
        field.name for field in table.schema if pa.types.is_integer(field.type)
    ]
    other_cols = [name for name in table.column_names if name not in integer_cols]
    sink = pa.BufferOutputStream()
    encodings = {"use_dictionary": other_cols, "use_byte_stream_split": integer_cols}
    pq.write_table(
        table,
        sink,
        compression="zstd",
        write_statistics=False,
        store_schema=False,
        **encodings,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_bundles(bundles: pa.Table) -> pa.Table:
    tables = (
        pq.ParquetFile(pa.BufferReader(bundle.as_py())).read(use_threads=False)
        for bundle in bundles["bundle"]
    )
    return pa.concat_tables(tables).combine_chunks()


class _ShardRouter:
    """Maps rows to the shards that may contain their leaves, using the routing nodes of a batch of parts."""

    def __init__(self, table: pa.Table, first_shard: int):
        nodes = to_node_records(table)
        is_root = nodes["node"] == arrays.column(table, "part")
        splits, roots = nodes[~is_root], nodes[is_root]
        roots["feature"] = LEAF
        # A part's root may be an ancestor of other parts, in which case deduplication keeps it as a split.
        # Both children of every split are added as placeholder leaves.
        nodes = np.r_[
            splits,
            roots,
            *(
                create_leaves(splits["tree"], splits[side])
                for side in ("left", "right")
            ),
        ]
        keys = nodes["tree"].astype(np.int64) << 32 | nodes["node"]
        _, unique_idx, inverse = np.unique(keys, return_index=True, return_inverse=True)
        self.trees = Trees(nodes[unique_idx])
        self.shard_at = np.full(len(unique_idx), NO_SHARD, np.int32)
        self.shard_at[inverse[len(splits) :][: len(roots)]] = (
            arrays.column(table, "_shard")[is_root] - first_shard
        )
        for level in self.trees.levels():
            child_shards = self.shard_at[self.trees.children[level]]
            self.shard_at[self.trees.children[level]] = np.where(
                child_shards == NO_SHARD, self.shard_at[level, None], child_shards
            )

    def shards(self, values: np.ndarray) -> Iterator[tuple[slice, pa.ListArray]]:
        """Yield successive row slices with each row's distinct shards (at most one per tree)."""
        for chunk, leaves in self.trees.descend(encode_missing_for_splits(values)):
            sorted_shards = np.sort(self.shard_at[leaves].T, axis=1)
            is_distinct = np.diff(sorted_shards, axis=1, prepend=NO_SHARD) > 0
            yield chunk, pa.ListArray.from_arrays(
                arrays.offsets(is_distinct.sum(axis=1)), sorted_shards[is_distinct]
            )
