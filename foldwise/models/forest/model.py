"""A random forest model stored as a table of nodes, and its inference logic.

The table has ``tree_no``, ``node_no`` (0 is the root), ``left_no`` and ``right_no`` (-1 for leaves), ``feature``,
``threshold``, ``missing_left``, ``n_samples`` and the class weights ``weight_0`` and ``weight_1``. A row goes
left if its value is at most the threshold. A tree too large for one task is split into several ``part``s, each of
which also includes its ancestor nodes.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit

from foldwise.functions import arrays
from foldwise.functions.values import quoted, string_array_sql
from foldwise.limits import BROADCAST_NODES
from foldwise.models.base import Model
from foldwise.models.forest.large import TraversalSpec, apply_streamed
from foldwise.models.forest.masks import MAX_MASKED_NODES, LeafMasks
from foldwise.models.forest.routing import apply_routed
from foldwise.models.forest.trees import LEAF, Trees
from foldwise.operators.fits import get_non_feature_columns, with_fit
from foldwise.runtime import broadcast_value, map_batches, materialize

NODE_COLUMNS = (
    "tree_no",
    "node_no",
    "left_no",
    "right_no",
    "feature",
    "threshold",
    "missing_left",
    "n_samples",
    "weight_0",
    "weight_1",
)

# Returns one output row per input row. The outputs must be additive across trees and across the parts of a tree.
TreeAggregator = Callable[[Trees, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ForestModel(Model):
    """One forest per fit. Missing feature values are supported. Rows whose fit has no forest are dropped."""

    features: tuple[str, ...]
    nodes: DataFrame

    @classmethod
    def of_parts(cls, features: Sequence[str], parts_df: DataFrame) -> "ForestModel":
        """Build a model from stored node records."""
        named_df = parts_df.withColumn(
            "feature", coalesce(get(lit(list(features)), "feature"), lit(""))
        )
        nodes_df = named_df.selectExpr(
            "fit",
            "part",
            "tree AS tree_no",
            "node AS node_no",
            "left AS left_no",
            "right AS right_no",
            "feature",
            "threshold",
            "missing_left > 0 AS missing_left",
            "rows AS n_samples",
            "weight - total AS weight_0",
            "total AS weight_1",
        )
        return cls(tuple(features), nodes_df)

    def predict(self, df: DataFrame) -> DataFrame:
        """Score rows by averaging the leaf's weighted class 1 fraction across trees (soft voting, not hard voting)."""
        keep_cols = get_non_feature_columns(df, self.features)
        scored_df = self.mean_over_trees(
            df, keep_cols, ["score"], lambda trees, values: trees.total(values)[:, None]
        )
        return scored_df.withColumn("prediction", expr("int(score > 0.5)"))

    def node_table(self) -> DataFrame:
        """Return the deduplicated nodes, for inspection and storage."""
        columns = [
            name for name in ("fit", *NODE_COLUMNS) if name in self.nodes.columns
        ]
        deduplicated_df = (
            self.nodes.filter("node_no >= part")
            if "part" in self.nodes.columns
            else self.nodes
        )
        return deduplicated_df.select(*columns)

    def tree_view(self, tree_no: int = 0, max_depth: int = 3) -> DataFrame:
        """Return the top levels of one tree, with each node's ``depth`` and Gini ``impurity``, for plotting."""
        tree_df = with_fit(self.node_table()).filter(col("tree_no") == tree_no)
        tree_df = materialize(
            tree_df.withColumn(
                "impurity",
                expr("2 * weight_0 * weight_1 / pow(weight_0 + weight_1, 2)"),
            )
        )
        view_df = level_df = tree_df.filter("node_no = 0").withColumn("depth", lit(0))
        for depth in range(1, max_depth + 1):
            children_df = level_df.selectExpr(
                "fit", "explode(array(left_no, right_no)) AS node_no"
            )
            level_df = tree_df.join(children_df, ["fit", "node_no"], "semi").withColumn(
                "depth", lit(depth)
            )
            view_df = view_df.unionByName(level_df)
        return view_df

    def _numbered_nodes(self) -> DataFrame:
        """Return the nodes in the schema that tasks read: ``fit``, ``part`` and the node record fields."""
        feature_idx_sql = (
            f"nullif(array_position({string_array_sql(self.features)}, feature), 0) - 1"
        )
        return with_fit(self.nodes).selectExpr(
            "fit",
            "part" if "part" in self.nodes.columns else "0 AS part",
            "tree_no AS tree",
            "node_no AS node",
            "left_no AS left",
            "right_no AS right",
            f"if(left_no = -1, {LEAF}, {feature_idx_sql}) AS feature",
            "missing_left",
            "threshold",
            "n_samples AS rows",
            "weight_0 + weight_1 AS weight",
            "weight_1 AS total",
        )

    def _sizes(self) -> tuple[dict[int, int], dict[int, int]]:
        """Return the node count and the tree count for each fit."""
        count_exprs = (
            "count(*) AS n_nodes",
            "count_if(node = 0 AND part = 0) AS n_trees",
            "count(feature) AS n_known",
        )
        sizes = (
            self._numbered_nodes().groupBy("fit").agg(*map(expr, count_exprs)).collect()
        )
        if any(size.n_known < size.n_nodes for size in sizes):
            raise ValueError(
                f"the forest splits on a feature other than {', '.join(self.features)}"
            )
        return {size.fit: size.n_nodes for size in sizes}, {
            size.fit: size.n_trees for size in sizes
        }

    def leaf_masks(self) -> dict[int, LeafMasks] | None:
        """Build each fit's bitmasks for fast scoring of row variants, or return None if there are too many nodes."""
        n_nodes, n_trees = self._sizes()
        if sum(n_nodes.values()) > min(
            MAX_MASKED_NODES, BROADCAST_NODES.of(self.nodes.sparkSession)
        ):
            return None
        forests = _collect_trees(self._numbered_nodes())
        return {
            fit: LeafMasks(trees, n_trees[fit], len(self.features))
            for fit, trees in forests.items()
        }

    def mean_over_trees(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        output_cols: Sequence[str],
        aggregator: TreeAggregator,
        *,
        every_leaf: bool = False,
    ) -> DataFrame:
        """Return ``keep_cols`` and the ``output_cols`` of ``aggregator``, averaged over the trees of each row's fit.

        The forest is broadcast if its node count is within the limit. Otherwise each row is routed only to the parts
        it reaches, unless ``every_leaf`` indicates that all leaves contribute to its outputs.
        """
        nodes_df = self._numbered_nodes()
        features = self.features
        n_nodes, n_trees = self._sizes()

        def compute_outputs(fit: int, trees: Trees, table: pa.Table) -> dict:
            values = arrays.to_matrix(table, features)
            distinct, inverse = (
                arrays.unique_rows(values) if every_leaf else (values, slice(None))
            )
            return dict(
                zip(output_cols, aggregator(trees, distinct)[inverse].T / n_trees[fit])
            )

        spec = TraversalSpec(
            features,
            keep_cols,
            ", ".join(f"{quoted(name)} double" for name in output_cols),
            compute_outputs,
        )
        if sum(n_nodes.values()) <= BROADCAST_NODES.of(df.sparkSession):
            return _apply_broadcast(with_fit(df), nodes_df, spec)
        if every_leaf:
            return apply_streamed(with_fit(df), nodes_df, n_nodes, spec)
        return apply_routed(with_fit(df), nodes_df, spec)


def _collect_trees(nodes_df: DataFrame) -> dict[int, Trees]:
    table = nodes_df.toArrow()
    return {
        fit: Trees.of_parts(table.take(indices))
        for fit, indices in arrays.groups(arrays.column(table, "fit"))
    }


def _apply_broadcast(
    df: DataFrame, nodes_df: DataFrame, spec: TraversalSpec
) -> DataFrame:
    _, keep_cols, added_schema, compute_outputs = spec
    forests_bc = broadcast_value(df.sparkSession, _collect_trees(nodes_df))

    def traverse_partition(batches):
        for table in arrays.coalesce_batches(batches):
            for fit, indices in arrays.groups(arrays.column(table, "fit")):
                if fit in forests_bc.value:
                    fit_table = table.take(indices)
                    yield from arrays.append_columns(
                        fit_table,
                        keep_cols,
                        compute_outputs(fit, forests_bc.value[fit], fit_table),
                    ).to_batches()

    return map_batches(
        df,
        traverse_partition,
        arrays.build_appended_schema(df, keep_cols, added_schema),
    )
