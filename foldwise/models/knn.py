"""K-nearest neighbors classification.

One search per distance metric, using the grid's largest k, is reused for every k and both weighting schemes.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode

from foldwise.functions import arrays
from foldwise.functions.values import TIE_DECIMALS, quoted
from foldwise.models.base import SCORED_KEY, Candidate, FittedGrid, Model
from foldwise.operators.fits import get_non_feature_columns, with_fit
from foldwise.operators.neighbors.index import NeighborIndex, NeighborAggregation
from foldwise.operators.neighbors.join import build_index
from foldwise.operators.neighbors.kernel import EUCLIDEAN, MANHATTAN

VOTE_METRICS = (EUCLIDEAN, MANHATTAN)
VOTE_WEIGHTS = ("uniform", "distance")


@dataclass(frozen=True)
class NeighborVote(Candidate):
    """KNN hyperparameters. Neighbors are weighted equally ('uniform') or by inverse 'distance'. Ties predict 0."""

    metric: str = EUCLIDEAN
    k: int = 5
    weights: str = "uniform"

    def __post_init__(self):
        if (
            self.metric not in VOTE_METRICS
            or self.weights not in VOTE_WEIGHTS
            or self.k < 1
        ):
            raise ValueError(
                f"{self} needs a metric of {VOTE_METRICS}, weights of {VOTE_WEIGHTS} and a positive k"
            )

    @classmethod
    def fit_grid(
        cls, train: DataFrame, features: Sequence[str], grid: Sequence["NeighborVote"]
    ) -> "NeighborGrid":
        return NeighborGrid(tuple(features), with_fit(train), tuple(grid))

    def share(self, neighbors: np.ndarray) -> np.ndarray:
        """Return the weighted fraction of each query's neighbors with label 1, or NaN if it has no neighbors."""
        distances = neighbors["distance"][:, : self.k]
        labels = neighbors["values"][:, : self.k, 0]
        with np.errstate(divide="ignore", invalid="ignore"):
            vote_weights = ~np.isnan(distances)
            if self.weights == "distance":
                distances = distances.round(TIE_DECIMALS)
                # If any neighbors are at distance 0, they get all the weight.
                vote_weights = np.where(
                    distances[:, :1] == 0,
                    distances == 0,
                    np.where(vote_weights, 1 / distances, 0.0),
                )
            return (
                (vote_weights * labels).sum(axis=1) / vote_weights.sum(axis=1)
            ).round(TIE_DECIMALS)


@dataclass(frozen=True)
class NeighborModel(Model):
    """A neighbor index with one KNN candidate per fit. Predictions omit rows whose fit has no training data."""

    features: tuple[str, ...]
    index: NeighborIndex
    votes: dict[int, NeighborVote]

    def predict(self, rows: DataFrame) -> DataFrame:
        return self._predict(rows, in_place=False)

    def predict_variants(self, variants: DataFrame) -> DataFrame:
        return self._predict(variants, in_place=True)

    def _predict(self, rows: DataFrame, *, in_place: bool) -> DataFrame:
        votes = self.votes

        def compute_scores(table: pa.Table, neighbors: np.ndarray) -> dict:
            score = np.full(len(neighbors), np.nan)
            for fit, row_idx in arrays.groups(arrays.column(table, "fit")):
                score[row_idx] = (
                    votes[fit].share(neighbors[row_idx]) if fit in votes else np.nan
                )
            return {"score": score}

        when_clauses = "".join(
            f"WHEN {fit} THEN '{candidate.metric}' " for fit, candidate in votes.items()
        )
        metric = (
            f"CASE fit {when_clauses} ELSE '{EUCLIDEAN}' END" if votes else EUCLIDEAN
        )
        aggregation = NeighborAggregation(
            get_non_feature_columns(rows, self.features), "score double", compute_scores
        )
        scored_df = self.index.search(rows, aggregation, metric, in_place=in_place)
        return scored_df.filter("NOT isnan(score)").withColumn(
            "prediction", expr("int(score > 0.5)")
        )


@dataclass(frozen=True)
class NeighborGrid(FittedGrid):
    """Training data and the grid of KNN candidates to evaluate."""

    features: tuple[str, ...]
    train: DataFrame
    grid: tuple[NeighborVote, ...]

    threshold = 0.5

    def _index(
        self, train: DataFrame, candidates: Iterable[NeighborVote]
    ) -> NeighborIndex:
        return build_index(
            train,
            self.features,
            max((candidate.k for candidate in candidates), default=1),
            carry=["label"],
        )

    def decisions(self, rows: DataFrame) -> DataFrame:
        grid = self.grid
        metrics = list(dict.fromkeys(candidate.metric for candidate in grid))

        def compute_decisions(table: pa.Table, neighbors: np.ndarray) -> dict:
            score_maps, positions = [], []
            for metric_no, row_idx in arrays.groups(arrays.column(table, "_metric_no")):
                candidate_nos = [
                    i
                    for i, candidate in enumerate(grid)
                    if candidate.metric == metrics[metric_no]
                ]
                metric_neighbors = neighbors[row_idx]
                score_maps.append(
                    arrays.build_map_column(
                        candidate_nos,
                        np.column_stack(
                            [grid[i].share(metric_neighbors) for i in candidate_nos]
                        ),
                    )
                )
                positions.append(row_idx)
            return {
                "decisions": pa.concat_arrays(score_maps).take(
                    np.argsort(np.concatenate(positions))
                )
            }

        queries_df = rows.select(
            *SCORED_KEY,
            *map(quoted, self.features),
            posexplode(lit(metrics)).alias("_metric_no", "_metric_name"),
        )
        aggregation = NeighborAggregation(
            SCORED_KEY, "decisions map<int, double>", compute_decisions
        )
        return self._index(self.train, grid).search(
            queries_df, aggregation, "_metric_name"
        )

    def choose(self, winners: Mapping[int, int]) -> NeighborModel:
        votes = {fit: self.grid[candidate_no] for fit, candidate_no in winners.items()}
        train_df = self.train.filter(col("fit").isin(list(votes)))
        return NeighborModel(
            self.features, self._index(train_df, votes.values()), votes
        )
