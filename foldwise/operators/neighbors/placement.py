"""Assign training rows to spatial cells, based only on the data and the cell and shard sizes, never on partitioning."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, row_number

from foldwise.functions import arrays
from foldwise.functions.seeded import DEFAULT_SEED, random_fraction_sql
from foldwise.functions.values import int_at, number, quoted
from foldwise.operators.neighbors.cells import SAMPLED_ROWS_PER_CELL, CellMap, CellTree
from foldwise.runtime import broadcast_value, map_batches, materialize_compressed

# The cell map is broadcast, so the cell count is capped. Beyond the cap, cells grow and are split into shards.
MAX_CELLS = 1 << 15


def fits_in_one_cell(n_rows: int, rows_per_cell: int) -> bool:
    """Return whether a fit is too small to be worth splitting, since most queries would visit both halves."""
    return n_rows <= 1.5 * rows_per_cell


class Placement(NamedTuple):
    """Candidate neighbour ``rows``, each assigned a ``_shard`` (a cell or a size-bounded part of one), and the cell map."""

    rows: DataFrame
    cells: CellMap

    @classmethod
    def of(
        cls,
        train: DataFrame,
        features: Sequence[str],
        k: int,
        rows_per_fit: Mapping[int, int],
        rows_per_cell: int,
        rows_per_shard: int,
    ) -> "Placement":
        feature_cols = [quoted(name) for name in features]
        tree = _build_cell_tree(train, features, rows_per_fit, rows_per_cell)
        # Ties are broken by smallest id, so only the first k duplicates of a point can be neighbours. Spark also
        # applies this limit before the shuffle, which prevents a heavily duplicated point from skewing one task.
        duplicate_rank = row_number().over(
            Window.partitionBy("fit", *feature_cols).orderBy("row_id")
        )
        candidates_df = (
            train.withColumn("_copy", duplicate_rank)
            .filter(f"_copy <= {k}")
            .drop("_copy")
        )
        assigned_df = materialize_compressed(_with_cell(candidates_df, features, tree))
        cell_stats = [
            array(*map(agg_func, feature_cols)) for agg_func in (count, F.min, F.max)
        ]
        cells = CellMap.of(
            tree,
            assigned_df.groupBy("_cell").agg(count("*"), *cell_stats).collect(),
            rows_per_shard,
        )
        shard_sql = f"{int_at(cells.first_shard, '_cell')} + pmod(hash(row_id), {int_at(cells.n_shards, '_cell')})"
        return cls(
            assigned_df.withColumn("_shard", expr(shard_sql)).drop("_cell"), cells
        )


def _build_cell_tree(
    train: DataFrame,
    features: Sequence[str],
    rows_per_fit: Mapping[int, int],
    rows_per_cell: int,
) -> CellTree:
    """Choose the split points from a sample of bounded size, as a range partitioner does."""
    rows_per_cell = max(rows_per_cell, sum(rows_per_fit.values()) // MAX_CELLS)
    samples_per_cell = min(SAMPLED_ROWS_PER_CELL, rows_per_cell)
    sample_filter = f"{random_fraction_sql(DEFAULT_SEED, 'cells', 'row_id')} < {number(samples_per_cell / rows_per_cell)}"
    fits_to_split = [
        fit
        for fit, n_rows in rows_per_fit.items()
        if not fits_in_one_cell(n_rows, rows_per_cell)
    ]
    sample = (
        train.filter(col("fit").isin(fits_to_split))
        .filter(sample_filter)
        .toArrow()
        .sort_by("row_id")
    )
    fits = arrays.column(sample, "fit")
    points = arrays.to_matrix(sample, features)
    return CellTree.grow(
        {fit: points[fits == fit] for fit in sorted(rows_per_fit)},
        points.shape[1],
        samples_per_cell,
    )


def _with_cell(df: DataFrame, features: Sequence[str], tree: CellTree) -> DataFrame:
    broadcast_tree = broadcast_value(df.sparkSession, tree)

    def assign_cells(batches):
        for table in arrays.coalesce_batches(batches):
            points = arrays.to_matrix(table, features)
            cell_ids = np.empty(table.num_rows, np.int32)
            for fit, indices in arrays.groups(arrays.column(table, "fit")):
                cell_ids[indices] = broadcast_tree.value.locate(fit, points[indices])
            yield from table.append_column("_cell", [cell_ids]).to_batches()

    return map_batches(
        df, assign_cells, arrays.build_appended_schema(df, df.columns, "_cell int")
    )
