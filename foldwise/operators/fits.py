"""Helpers for the ``fit`` column, which lets one Spark job process every training set of a cross-validation.

The number of fits depends on the fold design, not the data size, so per-fit statistics are safe to collect.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from foldwise.functions.values import number, double_array_sql, quoted


def with_fit(df: DataFrame) -> DataFrame:
    """Add a ``fit`` column set to 0 if the column is missing."""
    return df if "fit" in df.columns else df.withColumn("fit", lit(0))


def get_training_rows(df: DataFrame) -> DataFrame:
    """Filter on ``is_train``, or return all rows if that column is absent."""
    return df.filter("is_train") if "is_train" in df.columns else df


def get_non_feature_columns(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the names of the non-feature columns, such as identifiers and metadata."""
    return [name for name in df.columns if name not in features]


def build_fit_lookup_sql(values_by_fit: Mapping[int, float]) -> str:
    """Build a SQL expression that looks up a double by the row's fit, or null if the fit has no value."""
    if set(values_by_fit) <= {0}:
        return number(values_by_fit.get(0))
    return f"get({double_array_sql(values_by_fit.get(fit) for fit in range(max(values_by_fit) + 1))}, fit)"


def build_fit_vector_lookup_sql(
    vectors_by_fit: Mapping[int, np.ndarray], index: int
) -> str:
    """Build a SQL expression that looks up element ``index`` of the vector for the row's fit."""
    return build_fit_lookup_sql(
        {fit: vector[index] for fit, vector in vectors_by_fit.items()}
    )


def count_rows_per_fit(df: DataFrame) -> dict[int, int]:
    """Return the row count of each fit."""
    return dict(with_fit(df).groupBy("fit").count().collect())


def count_classes_per_fit(df: DataFrame) -> dict[int, np.ndarray]:
    """Return the row counts for label 0 and label 1 in each fit."""
    counts_df = (
        with_fit(df)
        .groupBy("fit")
        .agg(expr("array(count_if(label = 0), count_if(label = 1))"))
    )
    return {
        fit: np.array(class_counts) for fit, class_counts in sorted(counts_df.collect())
    }


@dataclass(frozen=True)
class Moments:
    """Per-feature statistics of one fit's non-null values. ``std`` is the population standard deviation."""

    n_rows: int
    present: np.ndarray
    mean: np.ndarray
    std: np.ndarray
    low: np.ndarray
    high: np.ndarray


def compute_feature_moments(
    df: DataFrame, features: Sequence[str]
) -> dict[int, Moments]:
    """Compute the moments of every fit in a single aggregation. All-null features yield NaN."""
    agg_exprs = [
        expr(f"array({', '.join(f'{agg_func}({quoted(name)})' for name in features)})")
        for agg_func in ("count", "avg", "stddev_pop", "min", "max")
    ]
    stats_rows = with_fit(df).groupBy("fit").agg(count("*"), *agg_exprs).collect()
    return {
        fit: Moments(n_rows, *np.array(stats, dtype=float))
        for fit, n_rows, *stats in stats_rows
    }
