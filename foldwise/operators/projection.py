"""Principal component analysis (PCA) for visualizing many features in a few dimensions."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foldwise.functions.values import quoted
from foldwise.operators.chain import Transform
from foldwise.operators.fits import build_fit_vector_lookup_sql, with_fit


@dataclass(frozen=True)
class PrincipalComponents(Transform):
    """Adds ``pc1``, ``pc2``, ...: the centred features projected onto unit-length components, without whitening."""

    features: tuple[str, ...]
    means: dict[int, np.ndarray]
    components: list[dict[int, np.ndarray]]

    def transform(self, df: DataFrame) -> DataFrame:
        projections = {}
        for component_no, component in enumerate(self.components, start=1):
            terms = [
                f"({quoted(name)} - {build_fit_vector_lookup_sql(self.means, i)}) * {build_fit_vector_lookup_sql(component, i)}"
                for i, name in enumerate(self.features)
            ]
            projections[f"pc{component_no}"] = expr(" + ".join(terms))
        return df.withColumns(projections)


def principal_components(
    train: DataFrame, features: Sequence[str], k: int = 3
) -> PrincipalComponents:
    """Fit the top k principal components in a single aggregation. The features must have no missing values.

    Each component's sign is chosen so that its largest-magnitude entry is positive.
    """
    feature_cols = [quoted(name) for name in features]
    lower_indices = np.tril_indices(len(feature_cols))
    moments_df = (
        with_fit(train)
        .groupBy("fit")
        .agg(
            expr(f"array({', '.join(f'avg({name})' for name in feature_cols)})"),
            expr(
                f"array({', '.join(f'covar_pop({feature_cols[i]}, {feature_cols[j]})' for i, j in zip(*lower_indices))})"
            ),
        )
    )
    means = {}
    components = [{} for _ in range(min(k, len(feature_cols)))]
    for fit, mean, covariances in moments_df.collect():
        cov_matrix = np.zeros((len(feature_cols), len(feature_cols)))
        cov_matrix[lower_indices] = covariances
        means[fit] = np.array(mean)
        for component, eigenvector in zip(
            components, np.linalg.eigh(cov_matrix).eigenvectors.T[::-1]
        ):
            component[fit] = eigenvector * np.sign(
                eigenvector[np.abs(eigenvector).argmax()]
            )
    return PrincipalComponents(tuple(features), means, components)
