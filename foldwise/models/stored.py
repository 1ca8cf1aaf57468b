"""Linear models and their preprocessing parameters, stored as a table of terms.

The table has one row per model and ``feature``. Missing values are imputed with ``fill`` and features are scaled
as ``(value - center) / spread``. The margin is the ``intercept`` plus the sum of ``weight`` times the scaled values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    expr,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from foldwise.functions.values import quoted
from foldwise.models.linear import LinearModel, with_margin_predictions
from foldwise.operators.fits import get_non_feature_columns
from foldwise.operators.scaling import Rescaling
from foldwise.operators.summaries import union_results
from foldwise.runtime import broadcast_if_small, materialize
from foldwise.sources.tables import create_small_df

TERM_SCHEMA = "feature string, fill double, center double, spread double, weight double, intercept double"
# Approximate number of models sent to the executors at once. Additional models require extra passes over the data.
MODELS_PER_PASS = 2_000


def linear_terms(
    spark: SparkSession, scaling: Rescaling, model: LinearModel
) -> DataFrame:
    """Convert a single fitted model and its scaling parameters to a DataFrame with `TERM_SCHEMA`."""
    *weights, intercept = model.weights[0]
    terms = zip(
        model.features, scaling.fill[0], scaling.center[0], scaling.spread[0], weights
    )
    return create_small_df(spark, [(*term, intercept) for term in terms], TERM_SCHEMA)


def restore_linear_model(
    terms: DataFrame, features: Sequence[str]
) -> tuple[Rescaling, LinearModel]:
    """Rebuild a single model and its preprocessing from the stored terms."""
    terms_by_feature = {
        term.feature: term for term in terms.limit(len(features) + 1).collect()
    }
    if sorted(terms_by_feature) != sorted(features):
        raise ValueError(
            f"the stored model has the features {sorted(terms_by_feature)}, not {sorted(features)}"
        )
    fill, center, spread, weights = (
        np.array([terms_by_feature[name][field] for name in features])
        for field in ("fill", "center", "spread", "weight")
    )
    model = LinearModel(
        tuple(features),
        {0: np.append(weights, terms_by_feature[features[0]].intercept)},
    )
    return Rescaling(tuple(features), {0: fill}, {0: center}, {0: spread}), model


@dataclass(frozen=True)
class StoredLinearModels:
    """Any number of stored models, one per row of ``table``. Array columns follow the order of ``features``."""

    key: tuple[str, ...]
    features: tuple[str, ...]
    table: DataFrame
    count: int

    @classmethod
    def of(
        cls, terms: DataFrame, key: Sequence[str], features: Sequence[str]
    ) -> "StoredLinearModels":
        indexed_df = terms.withColumn(
            "position", array_position(lit(list(features)), col("feature")) - 1
        )
        array_cols = [
            expr(
                f"array({', '.join(f'max(if(position = {i}, {field}, null))' for i in range(len(features)))})"
            ).alias(f"{field}s")
            for field in ("fill", "center", "spread", "weight")
        ]
        models_df = materialize(
            indexed_df.groupBy(*key).agg(
                *array_cols, expr("max(intercept) AS intercept")
            )
        )
        return cls(tuple(key), tuple(features), models_df, models_df.count())

    def joined(self, rows: DataFrame, per_model_df: DataFrame) -> DataFrame:
        """Join ``rows`` on the model key to a DataFrame with one row per model, broadcasting it if small."""
        return rows.join(broadcast_if_small(per_model_df, self.count), list(self.key))

    def standardized(self, joined_df: DataFrame) -> DataFrame:
        """Impute and scale the features of rows already joined to their model's parameter arrays."""
        return joined_df.withColumns(
            {
                name: expr(
                    f"(coalesce({quoted(name)}, fills[{i}]) - centers[{i}]) / spreads[{i}]"
                )
                for i, name in enumerate(self.features)
            }
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Compute ``margin``, ``score`` and ``prediction`` for every row and model, without shuffling ``rows``."""
        n_passes = max(1, -(-self.count // MODELS_PER_PASS))
        margin = "intercept + " + " + ".join(
            f"weights[{i}] * {quoted(name)}" for i, name in enumerate(self.features)
        )
        results = []
        for pass_idx in range(n_passes):
            model_batch_df = self.table.filter(
                pmod(xxhash64(*self.key), lit(n_passes)) == pass_idx
            )
            with_models_df = rows.withColumn(
                "_models", model_batch_df.agg(collect_list(struct("*"))).scalar()
            )
            scaled_df = self.standardized(
                with_models_df.select(*map(quoted, rows.columns), inline("_models"))
            )
            results.append(
                with_margin_predictions(
                    scaled_df,
                    [*self.key, *get_non_feature_columns(rows, self.features)],
                    margin,
                )
            )
        return union_results(results)
