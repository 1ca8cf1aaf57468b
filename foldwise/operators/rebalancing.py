"""Handle class imbalance with class weights or SMOTE oversampling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, struct

from foldwise.functions import arrays
from foldwise.functions.seeded import DEFAULT_SEED, random_int_sql, random_fraction_sql
from foldwise.functions.values import quoted
from foldwise.limits import BROADCAST_ROWS
from foldwise.operators.chain import Transform
from foldwise.operators.fits import (
    count_classes_per_fit,
    build_fit_lookup_sql,
    build_fit_vector_lookup_sql,
    with_fit,
)
from foldwise.operators.neighbors.index import NeighborAggregation
from foldwise.operators.neighbors.join import build_index, drop_self_matches
from foldwise.operators.neighbors.kernel import EUCLIDEAN
from foldwise.operators.ordering import RangedOrder
from foldwise.operators.profile import class_counts
from foldwise.runtime import materialize, get_shuffle_partitions, estimate_num_tasks


def compute_class_weights(class_sizes: np.ndarray) -> np.ndarray:
    """Return each class's row weight, n / (2 * class size), which gives both classes the same total weight."""
    return class_sizes.sum() / (2 * np.maximum(class_sizes, 1))


def build_class_weight_sql(class_sizes_by_fit: Mapping[int, np.ndarray]) -> str:
    """Build the SQL expression for a row's class weight within its fit. See `compute_class_weights`."""
    weights = {
        fit: compute_class_weights(class_sizes)
        for fit, class_sizes in class_sizes_by_fit.items()
    }
    return f"if(label = 1, {build_fit_vector_lookup_sql(weights, 1)}, {build_fit_vector_lookup_sql(weights, 0)})"


def with_balanced_weights(
    df: DataFrame, by: Sequence[str] = (), weight_col: str = "weight"
) -> DataFrame:
    """Add the weight n / (2 * class size), computed within each group. Null keys form their own group.

    The group counts are broadcast if there are few enough. Otherwise the join is salted to avoid skew from large groups.
    """
    spark = df.sparkSession
    if not by:
        return df.withColumn(
            weight_col, expr(build_class_weight_sql(count_classes_per_fit(df)))
        )
    keyed_df = df.withColumn("_group", struct(*by))
    counts_df = materialize(class_counts(keyed_df, ["_group"]))
    if counts_df.count() <= BROADCAST_ROWS.of(spark):
        joined_df = keyed_df.join(broadcast(counts_df), "_group")
    else:
        salted_df = keyed_df.withColumn(
            "_salt", expr(f"pmod(hash(row_id), {get_shuffle_partitions(spark)})")
        )
        joined_df = salted_df.join(
            salted_df.select("_group", "_salt").distinct().join(counts_df, "_group"),
            ["_group", "_salt"],
        )
    weight_sql = (
        "(n_negative + n_positive) / (2 * if(label = 1, n_positive, n_negative))"
    )
    return joined_df.selectExpr(
        *map(quoted, df.columns), f"{weight_sql} AS {quoted(weight_col)}"
    )


def generate_smote_rows(
    train: DataFrame, features: Sequence[str], k: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate the synthetic minority rows that balance each fit's classes, using SMOTE (Chawla et al. 2002).

    Row ``synthetic_no`` is interpolated a fraction ``gap`` of the way from a sampled minority row, ``base_id``, to one
    of that row's k nearest minority neighbours, ``neighbor_id``. Fits with k or fewer minority rows are skipped.
    """
    spark = train.sparkSession
    class_sizes_by_fit = {
        fit: sizes
        for fit, sizes in count_classes_per_fit(train).items()
        if sizes.min() > k
    }
    n_synthetic_by_fit = {
        fit: int(sizes.max() - sizes.min()) for fit, sizes in class_sizes_by_fit.items()
    }
    minority_df = with_fit(train).filter(
        f"label = {build_fit_lookup_sql({fit: sizes.argmin() for fit, sizes in class_sizes_by_fit.items()})}"
    )
    minority_df = minority_df.filter(col("fit").isin(list(class_sizes_by_fit))).select(
        "fit", "row_id", "label", *map(quoted, features)
    )

    def random_index_sql(bound: str | int, purpose: str) -> str:
        return random_int_sql(bound, seed, purpose, "fit", "synthetic_no")

    n_minority_sql = f"bigint({build_fit_lookup_sql({fit: sizes.min() for fit, sizes in class_sizes_by_fit.items()})})"
    samples_df = (
        spark.range(1, max(n_synthetic_by_fit.values(), default=0) + 1)
        .selectExpr(
            "id AS synthetic_no",
            f"explode(cast(array({', '.join(map(str, class_sizes_by_fit))}) AS array<int>)) AS fit",
        )
        .filter(f"synthetic_no <= {build_fit_lookup_sql(n_synthetic_by_fit)}")
        .selectExpr(
            "*",
            f"{random_index_sql(n_minority_sql, 'base')} + 1 AS base_so_far",
            f"{random_index_sql(k, 'neighbor')} AS choice",
            f"{random_fraction_sql(seed, 'gap', 'fit', 'synthetic_no')} AS gap",
        )
    )
    numbered_df = RangedOrder.shuffled(
        minority_df, ["fit"], seed, "minority"
    ).running_sums(minority_df, {"base": "1"})
    n_tasks = estimate_num_tasks(spark, sum(n_synthetic_by_fit.values()))
    base_df = samples_df.join(numbered_df, ["fit", "base_so_far"]).repartition(
        n_tasks, "synthetic_no"
    )

    def interpolate(table: pa.Table, matches: np.ndarray) -> dict:
        neighbors = drop_self_matches(arrays.column(table, "row_id"), matches)
        selected = neighbors[np.arange(len(neighbors)), arrays.column(table, "choice")]
        base_points = arrays.to_matrix(table, features)
        points = base_points + arrays.column(table, "gap")[:, None] * (
            selected["values"] - base_points
        )
        return {"neighbor_id": selected["id"], **dict(zip(features, points.T))}

    schema = ", ".join(
        ["neighbor_id bigint", *(f"{quoted(name)} double" for name in features)]
    )
    aggregation = NeighborAggregation(
        ["fit", "synthetic_no", "row_id", "gap", "label"], schema, interpolate
    )
    index = build_index(minority_df, features, k + 1, carry=features)
    return index.search(base_df, aggregation, EUCLIDEAN).withColumnRenamed(
        "row_id", "base_id"
    )


@dataclass(frozen=True)
class Oversampling(Transform):
    """Appends synthetic rows to the training data and leaves scoring data unchanged."""

    synthetic: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        return df

    def balanced(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the synthetic rows, which are flagged ``is_synthetic`` and get negative ids below all real ids.

        Only the synthetic rows are materialized.
        """
        id_offset = df.agg(expr("least(0, min(row_id))")).scalar()
        synthetic_df = self.synthetic.withColumn(
            "row_id", id_offset - col("synthetic_no")
        )
        synthetic_df = (
            synthetic_df.withColumn("is_train", lit(True))
            if "is_train" in df.columns
            else synthetic_df
        )
        synthetic_df = materialize(synthetic_df).withColumn("is_synthetic", lit(True))
        return (
            with_fit(df)
            .withColumn("is_synthetic", lit(False))
            .unionByName(synthetic_df, allowMissingColumns=True)
        )

    def transform_training(self, df: DataFrame) -> DataFrame:
        return self.balanced(df).select(*map(quoted, df.columns), "is_synthetic")


def smote(
    train: DataFrame, features: Sequence[str], k: int = 5, seed: int = DEFAULT_SEED
) -> Oversampling:
    """Wrap `generate_smote_rows` as a pipeline step. The features must have no missing values."""
    return Oversampling(generate_smote_rows(train, features, k, seed))
