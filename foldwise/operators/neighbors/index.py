"""The neighbour search interface, and its broadcast implementation for small training sets."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.functions import arrays
from foldwise.operators.fits import with_fit
from foldwise.operators.neighbors.cells import CellMap
from foldwise.operators.neighbors.corpus import MIN_ROWS_TO_SPLIT, Corpus, CutCorpus
from foldwise.operators.neighbors.kernel import (
    METRICS,
    to_neighbor_matrix,
    make_neighbor_dtype,
)
from foldwise.runtime import broadcast_value, map_batches

EXACT_REACH = 1.0
# Searching only the cells within this fraction of the k-th distance still finds nearly all true neighbours.
APPROXIMATE_REACH = 0.6
# Target rows per cell in an approximate search. Unlike a memory limit, this affects the results.
APPROXIMATE_CELL_ROWS = 4_000


class NeighborAggregation(NamedTuple):
    """The output of a search for each query: the ``keep`` columns plus the new columns defined by ``schema``.

    ``compute`` builds the new columns from a table of queries and their neighbours, one row of k records per query.
    """

    keep: Sequence[str]
    schema: str
    compute: Callable[[pa.Table, np.ndarray], dict]

    def full_schema(self, queries: DataFrame) -> str:
        return arrays.build_appended_schema(queries, self.keep, self.schema)

    def table(self, queries: pa.Table, neighbors: np.ndarray) -> pa.Table:
        return arrays.append_columns(
            queries, self.keep, self.compute(queries, neighbors)
        )


class QueryGroup(NamedTuple):
    """Queries with the same fit, metric and required feature, and their row positions in the source table."""

    fit: int
    metric: str
    needs: int | None
    positions: np.ndarray
    points: np.ndarray


@dataclass(frozen=True)
class SearchSpace:
    """Search configuration: the features, the columns returned with each neighbour, k, and the search extent.

    A ``reach`` below 1 makes the search approximate. The training rows are partitioned into cells of about
    ``cell_rows``, and a query searches its own cell and then only those within ``reach`` times the k-th distance found
    there. Results depend on these two parameters, but not on the execution plan, session limits or other queries.
    """

    features: tuple[str, ...]
    carry: tuple[str, ...]
    k: int
    reach: float = EXACT_REACH
    cell_rows: int = APPROXIMATE_CELL_ROWS

    def __post_init__(self):
        if min(self.k, self.cell_rows) < 1 or not 0 < self.reach <= EXACT_REACH:
            raise ValueError(
                "k and cell_rows must be at least 1, and the reach above 0 and at most 1"
            )

    @property
    def record_type(self) -> np.dtype:
        return make_neighbor_dtype(len(self.carry))

    def corpus(self, table: pa.Table) -> Corpus:
        points = arrays.to_matrix(table, self.features)
        values = arrays.to_matrix(table, self.carry)
        return Corpus.of(arrays.column(table, "row_id"), points, values, self.k)

    def requests(self, queries: pa.Table) -> Iterator[QueryGroup]:
        points = arrays.to_matrix(queries, self.features)
        group_keys = queries.select(["fit", "_metric", "_needs"]).to_pandas()
        for (fit, metric, needs), indices in group_keys.groupby(
            list(group_keys)
        ).indices.items():
            yield QueryGroup(
                int(fit),
                METRICS[metric],
                None if needs < 0 else int(needs),
                indices,
                points[indices],
            )

    def nearest(
        self, queries: pa.Table, get_corpus: Callable[[int], Corpus | CutCorpus | None]
    ) -> np.ndarray:
        """Find each query's neighbours in the corpus of its fit."""
        neighbors = to_neighbor_matrix([], queries.num_rows, self.k, self.record_type)
        for group in self.requests(queries):
            if corpus := get_corpus(group.fit):
                eligible = corpus if group.needs is None else corpus.having(group.needs)
                unique_points, inverse = arrays.unique_rows(group.points)
                neighbors[group.positions] = eligible.nearest(
                    unique_points, self.k, group.metric
                ).take(inverse, axis=0)
        return neighbors


class NeighborIndex(ABC):
    """A reusable nearest-neighbour index over the training rows."""

    def __init__(self, space: SearchSpace, fits: Sequence[int]):
        self.space = space
        self.fits = frozenset(fits)

    def search(
        self,
        queries: DataFrame,
        aggregation: NeighborAggregation,
        metric: str,
        *,
        needs: str = "-1",
        in_place: bool = False,
    ) -> DataFrame:
        """Return one row per query, with ``aggregation`` applied to its neighbours.

        ``metric`` is a name from `METRICS`, or a SQL expression that gives one per query. ``needs`` is a SQL expression
        for the index of a feature that neighbours must have. Use ``in_place`` when queries are grouped by fit and far
        outnumber the training rows: it avoids shuffling them unless a fit is too large for every task to read.
        """
        metric_expr = f"'{metric}'" if metric in METRICS else metric
        cases = " ".join(
            f"WHEN '{name}' THEN {code}" for code, name in enumerate(METRICS)
        )
        prepared_queries = with_fit(queries).selectExpr(
            "*",
            f"CASE {metric_expr} {cases} ELSE raise_error(concat('unknown distance metric: ', {metric_expr})) END AS _metric",
            f"{needs} AS _needs",
        )
        return self._search(prepared_queries, aggregation, in_place)

    @abstractmethod
    def _search(
        self, queries: DataFrame, aggregation: NeighborAggregation, in_place: bool
    ) -> DataFrame: ...


class BroadcastIndex(NeighborIndex):
    """An index that broadcasts the training rows to avoid shuffling the queries. The caller checks the row count.

    If ``cell_map`` is given, the rows come from a `Placement` and are searched by shard.
    """

    def __init__(
        self,
        space: SearchSpace,
        fits: Sequence[int],
        train: DataFrame,
        cell_map: CellMap | None = None,
    ):
        super().__init__(space, fits)
        train_table = train.toArrow().combine_chunks()
        groups = arrays.groups(
            arrays.column(train_table, "_shard" if cell_map else "fit")
        )
        corpora = {
            key: space.corpus(train_table.take(indices)) for key, indices in groups
        }
        if cell_map:
            shards = {shard: corpus.in_patches() for shard, corpus in corpora.items()}
            corpora = {
                fit: CutCorpus(
                    cell_map, shards.get, space.record_type, fit, space.reach
                )
                for fit in fits
            }
        else:
            corpora = {
                fit: corpus.cut() if len(corpus.points) >= MIN_ROWS_TO_SPLIT else corpus
                for fit, corpus in corpora.items()
            }
        self._corpora = broadcast_value(train.sparkSession, corpora)

    def _search(
        self, queries: DataFrame, aggregation: NeighborAggregation, in_place: bool
    ) -> DataFrame:
        space, corpora = self.space, self._corpora

        def search_batches(batches):
            for table in arrays.coalesce_batches(batches):
                yield from aggregation.table(
                    table, space.nearest(table, corpora.value.get)
                ).to_batches()

        return map_batches(queries, search_batches, aggregation.full_schema(queries))
