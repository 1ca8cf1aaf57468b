"""Per-feature preprocessing steps: median imputation and standardization.

The fitted parameters are a few numbers per fit and feature. They are inlined as literals in the query plan, so
applying a step is a projection that needs no join and also works on streams.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from foldwise.functions.values import quoted
from foldwise.operators.chain import StorableTransform
from foldwise.operators.distribution import ValueCounts
from foldwise.operators.fits import (
    compute_feature_moments,
    build_fit_vector_lookup_sql,
    with_fit,
)
from foldwise.sources.tables import create_small_df

VectorsByFit = dict[int, np.ndarray]


@dataclass(frozen=True)
class Rescaling(StorableTransform):
    """Imputes missing values with ``fill``, then scales to ``(value - center) / spread``. Both steps are optional."""

    features: tuple[str, ...]
    fill: VectorsByFit | None = None
    center: VectorsByFit | None = None
    spread: VectorsByFit | None = None

    def transform(self, df: DataFrame) -> DataFrame:
        columns = {}
        for i, name in enumerate(self.features):
            value_sql = quoted(name)
            if self.fill is not None:
                value_sql = f"coalesce({value_sql}, {build_fit_vector_lookup_sql(self.fill, i)}, 0D)"
            if self.center is not None:
                value_sql = f"({value_sql} - {build_fit_vector_lookup_sql(self.center, i)}) / {build_fit_vector_lookup_sql(self.spread, i)}"
            columns[name] = expr(value_sql)
        return df.withColumns(columns)

    def rescale(self, fit: int, feature_matrix: np.ndarray) -> None:
        """Apply `transform` in place within a task, to an array with one row per feature and NaN for missing values."""
        if self.fill is not None:
            for values, fill_value in zip(
                feature_matrix, np.nan_to_num(self.fill[fit])
            ):
                values[np.flatnonzero(np.isnan(values))] = fill_value
        if self.center is not None:
            feature_matrix -= self.center[fit][:, None]
            feature_matrix /= self.spread[fit][:, None]

    def to_table(self, spark: SparkSession) -> DataFrame:
        params = {"fill": self.fill, "center": self.center, "spread": self.spread}
        rows = [
            (
                name,
                self.features,
                {fit: vector.tolist() for fit, vector in vectors.items()},
            )
            for name, vectors in params.items()
            if vectors is not None
        ]
        return create_small_df(
            spark,
            rows,
            "part string, features array<string>, vectors map<int, array<double>>",
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "Rescaling":
        rows = df.collect()
        fitted_params = {
            row.part: {fit: np.array(vector) for fit, vector in row.vectors.items()}
            for row in rows
        }
        return cls(tuple(rows[0].features), **fitted_params)

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters, with one row per ``fit`` and ``feature``."""
        params = {"fill": self.fill, "center": self.center, "spread": self.spread}
        fitted_params = {
            name: vectors for name, vectors in params.items() if vectors is not None
        }
        rows = [
            (fit, feature, *(vectors[fit][i] for vectors in fitted_params.values()))
            for fit in next(iter(fitted_params.values()))
            for i, feature in enumerate(self.features)
        ]
        return create_small_df(
            spark,
            rows,
            "fit int, feature string, "
            + ", ".join(f"{name} double" for name in fitted_params),
        )


def _compute_feature_stats(
    train: DataFrame, features: Sequence[str], stat_names: Sequence[str]
) -> dict[int, np.ndarray]:
    """Return a (statistic, feature) matrix of the named exact statistics for each fit, with 0 where undefined."""
    summary_df = ValueCounts.of(with_fit(train), features, ["fit"]).summary()
    stats_by_fit = {}
    for fit, name, *values in summary_df.select(
        "fit", "column_name", *stat_names
    ).collect():
        stats = stats_by_fit.setdefault(fit, np.zeros((len(stat_names), len(features))))
        stats[:, features.index(name)] = [value or 0.0 for value in values]
    return stats_by_fit


def impute_median(train: DataFrame, features: Sequence[str]) -> Rescaling:
    """Impute missing values with the exact training median, or with 0 if a feature has no values."""
    medians = _compute_feature_stats(train, features, ["median"])
    return Rescaling(
        tuple(features), fill={fit: median for fit, (median,) in medians.items()}
    )


def standardize(train: DataFrame, features: Sequence[str]) -> Rescaling:
    """Scale by the training mean and population standard deviation (1 for a constant feature). Nulls are preserved."""
    center, spread = {}, {}
    for fit, moments in compute_feature_moments(train, features).items():
        has_variance = (moments.low < moments.high) & (moments.std > 0)
        center[fit], spread[fit] = np.where(
            has_variance, moments.mean, moments.low
        ), np.where(has_variance, moments.std, 1.0)
    return Rescaling(tuple(features), center=center, spread=spread)


def impute_median_and_standardize(
    train: DataFrame, features: Sequence[str]
) -> Rescaling:
    """Fit `impute_median` followed by `standardize` in one scan, deriving the post-imputation moments analytically."""
    stat_names = ["n", "n_missing", "mean", "std", "median"]
    fill, center, spread = {}, {}, {}
    for fit, (n, n_missing, mean, std, median) in _compute_feature_stats(
        train, features, stat_names
    ).items():
        n_rows = n + n_missing
        variance = (
            std**2 * np.maximum(n - 1, 0)
            + (median - mean) ** 2 * n * n_missing / n_rows
        ) / n_rows
        fill[fit] = median
        center[fit] = mean + (median - mean) * n_missing / n_rows
        spread[fit] = np.where(variance > 0, np.sqrt(variance), 1.0)
    return Rescaling(tuple(features), fill, center, spread)
