"""Apply a forest that is too large to broadcast, for outputs where every leaf contributes to every row.

The forest is stored in shards. Each task holds rows up to its limit and streams each of its shards over them once, so
shuffle size grows with the row count and the node count but not with their product.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from foldwise.files import resolve_arrow_path, qualify_path
from foldwise.functions import arrays
from foldwise.functions.values import int_at, quoted
from foldwise.limits import TASK_ROWS
from foldwise.models.forest.trees import Trees
from foldwise.operators.fits import count_rows_per_fit
from foldwise.runtime import get_parallelism, map_batches, materialize, scratch_path


class TraversalSpec(NamedTuple):
    """The output of a forest traversal: the passthrough columns ``keep`` and new columns with the schema ``added``.

    ``figures`` computes what a set of trees, or tree parts, contributes to the new columns for a table of rows from
    a single fit.
    """

    features: Sequence[str]
    keep: Sequence[str]
    added: str
    figures: Callable[[int, Trees, pa.Table], dict[str, np.ndarray]]

    def visitors(self, indexed_df: DataFrame) -> DataFrame:
        """Select the columns needed for traversal from the output of `with_row_index`."""
        return indexed_df.select("_row", "fit", *map(quoted, self.features))

    def result(self, indexed_df: DataFrame, sums_df: DataFrame) -> DataFrame:
        return (
            indexed_df.select("_row", *map(quoted, self.keep))
            .join(sums_df, "_row")
            .drop("_row")
        )


def with_row_index(df: DataFrame) -> DataFrame:
    """Add a stable ``_row`` ID, used as the key for combining partial results from different tasks."""
    return materialize(df.withColumn("_row", monotonically_increasing_id()))


def sum_partial_results(partials_df: DataFrame) -> DataFrame:
    return partials_df.groupBy("_row").agg(
        *(F.sum(quoted(name)).alias(name) for name in partials_df.columns[1:])
    )


def apply_streamed(
    df: DataFrame, nodes_df: DataFrame, n_nodes: Mapping[int, int], spec: TraversalSpec
) -> DataFrame:
    """Stream the forest's shards over the rows.

    If the rows yield too few tasks to saturate the cluster, they are replicated across lanes, each of which reads a
    disjoint subset of the shards.
    """
    spark = df.sparkSession
    df = with_row_index(df.filter(col("fit").isin(list(n_nodes))))
    fits = range(max(n_nodes) + 1)
    row_counts = count_rows_per_fit(df)
    task_rows = TASK_ROWS.of(spark)
    n_tiles = np.array([-(-row_counts.get(fit, 0) // task_rows) for fit in fits])
    n_lanes = -(-get_parallelism(spark) // max(1, int(n_tiles.sum())))
    n_shards = [
        n_lanes * max(1, -(-n_nodes.get(fit, 0) // (n_lanes * task_rows)))
        for fit in fits
    ]
    forest_dir = qualify_path(spark, scratch_path(spark, "forest"))
    sharded_df = nodes_df.withColumn(
        "_shard", expr(f"pmod(tree + bigint(hash(part)), {int_at(n_shards, 'fit')})")
    )
    sharded_df.repartition("fit", "_shard").write.partitionBy("fit", "_shard").parquet(
        forest_dir
    )

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in arrays.coalesce_batches(batches, rows=2**62):
            fit, lane, sums = table["fit"][0].as_py(), table["_lane"][0].as_py(), {}
            for trees in _shards(f"{forest_dir}/fit={fit}", slice(lane, None, n_lanes)):
                sums = {
                    name: sums.get(name, 0) + partial
                    for name, partial in spec.figures(fit, trees, table).items()
                }
            yield from (
                arrays.append_columns(table, ["_row"], sums).to_batches()
                if sums
                else ()
            )

    tile_sql = f"{int_at(n_tiles.cumsum() - n_tiles, 'fit')} + pmod(hash(_row), {int_at(n_tiles, 'fit')})"
    replicated_df = spec.visitors(df).withColumn(
        "_lane", expr(f"explode(sequence(0, {n_lanes - 1}))")
    )
    partitioned_df = replicated_df.repartitionById(
        max(1, int(n_tiles.sum())) * n_lanes, expr(f"({tile_sql}) * {n_lanes} + _lane")
    )
    return spec.result(
        df,
        sum_partial_results(
            map_batches(
                partitioned_df, traverse_partition, f"_row bigint, {spec.added}"
            )
        ),
    )


def _shards(fit_dir: str, shard_slice: slice) -> Iterator[Trees]:
    filesystem, path = resolve_arrow_path(fit_dir)
    for shard_path in sorted(
        entry.path for entry in filesystem.get_file_info(FileSelector(path))
    )[shard_slice]:
        yield Trees.of_parts(
            pq.read_table(shard_path, filesystem=filesystem, use_threads=False)
        )
