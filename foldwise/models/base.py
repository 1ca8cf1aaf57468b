"""Base classes shared by all classifier families."""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict
from itertools import product
from typing import Self

from pyspark.sql import DataFrame

from foldwise.operators.summaries import union_results

# Key columns of a scored cross-validation row.
SCORED_KEY = ("fit", "row_id", "label", "is_train")
SCORED_KEY_SCHEMA = "fit int, row_id bigint, label int, is_train boolean"


class Model(ABC):
    """A collection of fitted classifiers, one per fit."""

    features: tuple[str, ...]

    @abstractmethod
    def predict(self, df: DataFrame) -> DataFrame:
        """Replace the features with ``score`` (probability of class 1) and ``prediction``, keeping other columns."""

    def predict_variants(self, variants_df: DataFrame) -> DataFrame:
        """Like `predict`, for many variants of each row. The input is grouped by fit; avoid shuffling it."""
        return self.predict(variants_df)


class FittedGrid(ABC):
    """All candidates of a hyperparameter grid, fitted on the training rows of each fit."""

    # Decision values above this threshold predict class 1.
    threshold: float

    @abstractmethod
    def decisions(self, df: DataFrame) -> DataFrame:
        """Return the `SCORED_KEY` columns and ``decisions``, a map from candidate index to decision value.

        The candidates for one input row may be spread across several output rows.
        """

    @abstractmethod
    def choose(self, best_candidates: Mapping[int, int]) -> Model:
        """Return the model that uses the given candidate index for each fit."""


class LazyGrid(FittedGrid):
    """A grid that fits candidates only when their decisions are requested, so requesting fewer saves work."""

    @abstractmethod
    def only(self, fits: Iterable[int], candidate_idx: int | None = None) -> Self:
        """Restrict the grid to the given fits and, optionally, one candidate. Rows of other fits get no decisions."""

    def decisions_of(
        self, best_candidates: Mapping[int, int], df: DataFrame
    ) -> DataFrame:
        """Like `decisions`, but restricted to the given fits and the selected candidate for each."""
        return union_results(
            self.only(fits, idx).decisions(df)
            for idx, fits in group_fits_by_winner(best_candidates).items()
        )


def group_fits_by_winner(best_candidates: Mapping[int, int]) -> dict[int, list[int]]:
    """Map each selected candidate index to the sorted list of fits that selected it."""
    return {
        idx: sorted(fit for fit in best_candidates if best_candidates[fit] == idx)
        for idx in sorted(set(best_candidates.values()))
    }


class Candidate(ABC):
    """One hyperparameter configuration. Subclasses are frozen dataclasses whose fields are the hyperparameters."""

    @classmethod
    def grid(cls, **param_values: Iterable) -> tuple[Self, ...]:
        """Return all value combinations, the last parameter varying fastest. Candidates are indexed in this order."""
        return tuple(
            cls(**dict(zip(param_values, combination)))
            for combination in product(*param_values.values())
        )

    @classmethod
    @abstractmethod
    def fit_grid(
        cls, train_df: DataFrame, features: Sequence[str], grid: Sequence[Self]
    ) -> FittedGrid:
        """Fit all candidates on all fits of ``train_df``, sharing computation where possible."""

    def fit(
        self, train_df: DataFrame, features: Sequence[str], fits: Iterable[int] = (0,)
    ) -> Model:
        """Fit only this candidate."""
        return self.fit_grid(train_df, features, [self]).choose(dict.fromkeys(fits, 0))

    @property
    def params(self) -> str:
        """The hyperparameters serialized as JSON."""
        return json.dumps(asdict(self))
