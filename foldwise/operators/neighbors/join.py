"""A k-nearest-neighbour join between query rows and training rows.

Neighbours are ordered by distance rounded to 9 decimals, then by ascending ``row_id``. A query only matches training
rows of the same fit. Small training sets are broadcast and large ones are partitioned; the result is the same.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foldwise.functions import arrays
from foldwise.functions.values import quoted
from foldwise.limits import BROADCAST_NEIGHBORS, CELL_ROWS
from foldwise.operators.fits import (
    get_non_feature_columns,
    count_rows_per_fit,
    with_fit,
)
from foldwise.operators.neighbors.corpus import LEAF_ROWS
from foldwise.operators.neighbors.index import (
    APPROXIMATE_CELL_ROWS,
    EXACT_REACH,
    BroadcastIndex,
    NeighborIndex,
    SearchSpace,
    NeighborAggregation,
)
from foldwise.operators.neighbors.kernel import EUCLIDEAN, GAP_EUCLIDEAN, TIE_WIDTH
from foldwise.operators.neighbors.partitioned import PartitionedIndex
from foldwise.operators.neighbors.placement import Placement, fits_in_one_cell

# In an approximate search, oversized cells are split into shards of at most this many rows.
APPROXIMATE_SHARD_ROWS = 200_000

_NEIGHBORS_SCHEMA = (
    "_neighbors array<struct<neighbor_id: bigint, n_shared: int, distance: double>>"
)


def build_index(
    train: DataFrame,
    features: Sequence[str],
    k: int,
    carry: Sequence[str] = (),
    reach: float = EXACT_REACH,
    cell_rows: int = APPROXIMATE_CELL_ROWS,
) -> NeighborIndex:
    """Count the training rows and build a suitable index for finding k neighbours with their ``carry`` columns."""
    spark = train.sparkSession
    space = SearchSpace(tuple(features), tuple(carry), k, reach, cell_rows)
    train_df = with_fit(train).select(
        "fit", "row_id", *map(quoted, dict.fromkeys([*features, *carry]))
    )
    fit_sizes = count_rows_per_fit(train_df)
    shard_rows = APPROXIMATE_SHARD_ROWS
    can_broadcast = sum(fit_sizes.values()) <= BROADCAST_NEIGHBORS.of(spark)
    if reach == EXACT_REACH:
        # Cell size does not affect exact results, so size the cells to suit the executors.
        cell_rows = CELL_ROWS.of(spark)
        shard_rows = 2 * CELL_ROWS.of(spark)
    max_fit_size = max(fit_sizes.values(), default=0)
    if (
        can_broadcast
        and fits_in_one_cell(max_fit_size, cell_rows)
        and max_fit_size <= shard_rows
    ):
        return BroadcastIndex(space, list(fit_sizes), train_df)
    if reach == EXACT_REACH:
        # Stored cells are scanned in full, so cap them at the leaf size that a task uses to split its own rows.
        cell_rows = min(cell_rows, LEAF_ROWS)
    placement = Placement.of(train_df, features, k, fit_sizes, cell_rows, shard_rows)
    if can_broadcast and reach != EXACT_REACH:
        return BroadcastIndex(space, list(fit_sizes), *placement)
    return PartitionedIndex(space, list(fit_sizes), placement)


def drop_self_matches(query_ids: np.ndarray, neighbors: np.ndarray) -> np.ndarray:
    """Reduce k + 1 neighbours to k by dropping the query's own row if present, otherwise the farthest."""
    order = np.argsort(neighbors["id"] == query_ids[:, None], axis=1, kind="stable")
    return np.take_along_axis(neighbors, order[:, :-1], axis=1)


def knn_join(
    queries: DataFrame,
    train: DataFrame,
    features: Sequence[str],
    k: int = 5,
    metric: str = EUCLIDEAN,
    *,
    exclude_self: bool = False,
    reach: float = EXACT_REACH,
    cell_rows: int = APPROXIMATE_CELL_ROWS,
) -> DataFrame:
    """Return one row per query and neighbour, with ``neighbor_rank``, ``neighbor_id``, ``n_shared`` and ``distance``.

    See `NeighborIndex.search` for ``metric``, and `SearchSpace` for ``reach`` and ``cell_rows``. Only the
    'nan_euclidean' metric allows missing values. ``n_shared`` counts the features present in both rows; rows that share
    none are not neighbours. Use ``exclude_self`` for self-joins.
    """
    allow_missing = metric == GAP_EUCLIDEAN
    index = build_index(
        train,
        features,
        k + exclude_self,
        features if allow_missing else (),
        reach,
        cell_rows,
    )

    def build_neighbor_lists(table: pa.Table, neighbors: np.ndarray) -> dict:
        if exclude_self:
            neighbors = drop_self_matches(arrays.column(table, "row_id"), neighbors)
        n_shared = np.full(neighbors.shape, len(features))
        if allow_missing:
            n_shared -= np.isnan(
                arrays.to_matrix(table, features)[:, None] + neighbors["values"]
            ).sum(axis=2)
        is_valid = ~np.isnan(neighbors["distance"])
        fields = {
            "neighbor_id": neighbors["id"],
            "n_shared": n_shared.astype(np.int32),
            "distance": neighbors["distance"],
        }
        structs = pa.StructArray.from_arrays(
            [field[is_valid] for field in fields.values()], list(fields)
        )
        return {
            "_neighbors": pa.ListArray.from_arrays(
                arrays.offsets(is_valid.sum(axis=1)), structs
            )
        }

    passthrough_cols = get_non_feature_columns(queries, features)
    return (
        index.search(
            queries,
            NeighborAggregation(
                passthrough_cols, _NEIGHBORS_SCHEMA, build_neighbor_lists
            ),
            metric,
        )
        .selectExpr("*", "posexplode(_neighbors) AS (_position, _neighbor)")
        .selectExpr(
            *map(quoted, passthrough_cols),
            "_position + 1 AS neighbor_rank",
            "_neighbor.*",
        )
    )


def neighbor_recall(
    approx_df: DataFrame, exact_df: DataFrame, key: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Compare an approximate `knn_join` with the exact result. ``key`` names the columns that identify a query.

    Returns one row per ``neighbor_rank`` with ``n_found`` (neighbours returned), ``n_hits`` (those no farther than
    their query's farthest exact neighbour), ``recall`` (the hit rate), and the ``mean_excess`` and ``max_excess`` of
    the approximate distance over the exact one.
    """
    exact_distances = expr(
        "sort_array(collect_list(struct(neighbor_rank, distance))).distance AS _true"
    )
    comparison_df = approx_df.join(
        exact_df.groupBy(*key).agg(exact_distances), list(key)
    ).selectExpr(
        "neighbor_rank",
        f"distance <= array_max(_true) + {TIE_WIDTH / 2} AS is_hit",
        "distance - element_at(_true, neighbor_rank) AS excess",
    )
    agg_exprs = {
        "n_found": "count(*)",
        "n_hits": "count_if(is_hit)",
        "recall": "avg(double(is_hit))",
        "mean_excess": "avg(excess)",
        "max_excess": "max(excess)",
    }
    return comparison_df.groupBy("neighbor_rank").agg(
        *(expr(sql).alias(name) for name, sql in agg_exprs.items())
    )
