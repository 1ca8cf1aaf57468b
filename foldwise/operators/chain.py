"""Preprocessing pipelines whose steps are fitted sequentially on training rows only."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators.fits import get_training_rows
from foldwise.runtime import materialize_rebalanced


class Transform(ABC):
    """A fitted step that transforms each row using the parameters learned for that row's fit."""

    # Whether the output is more expensive to recompute than to materialize.
    is_costly = False

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the step to rows that will be scored."""

    def transform_training(self, df: DataFrame) -> DataFrame:
        """Apply the step to the data used to fit the next step. Differs from `transform` only for resampling."""
        return self.transform(df)


class StorableTransform(Transform):
    """A fitted step that can be saved as a single table and restored in a later run without refitting."""

    @abstractmethod
    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the fitted state to a DataFrame."""

    @classmethod
    @abstractmethod
    def from_table(cls, df: DataFrame) -> Self:
        """Restore a fitted step from the output of `to_table`."""


# An unfitted step: a callable that takes the training rows and the feature column names.
Step = Callable[[DataFrame, Sequence[str]], Transform]


class JointStep(ABC):
    """A step for which fitting and transforming together is cheaper than doing so separately."""

    @abstractmethod
    def fit_transform(
        self, df: DataFrame, features: Sequence[str]
    ) -> tuple[Transform, DataFrame]:
        """Fit on the training rows in ``df`` and return the fitted step and all transformed rows."""

    def __call__(self, train: DataFrame, features: Sequence[str]) -> Transform:
        return self.fit_transform(train, features)[0]

    def without_replay(self) -> "JointStep":
        """Return a variant that may discard its fitted state, for callers that will not transform new data."""
        return self


def without_replay(step: Step) -> Step:
    """Return the cheapest variant of a step that will only transform the DataFrame it is fitted on."""
    return step.without_replay() if isinstance(step, JointStep) else step


@dataclass(frozen=True)
class Prepared:
    """Preprocessed rows and the fitted pipeline steps, which can be reapplied to new data."""

    rows: DataFrame
    features: tuple[str, ...]
    steps: tuple[Transform, ...] = ()

    @property
    def train(self) -> DataFrame:
        """The preprocessed training rows, including synthetic rows."""
        return get_training_rows(self.rows)

    @property
    def real(self) -> DataFrame:
        """The preprocessed rows excluding synthetic rows, which must never be scored."""
        if "is_synthetic" not in self.rows.columns:
            return self.rows
        return self.rows.filter("NOT is_synthetic").drop("is_synthetic")

    def then(self, *steps: Step) -> "Prepared":
        """Append steps to the pipeline, fitting each on the training rows and applying it to all rows."""
        prepared = self
        for step in steps:
            if isinstance(step, JointStep):
                fitted_step, df = step.fit_transform(prepared.rows, self.features)
            else:
                fitted_step = step(prepared.train, self.features)
                df = fitted_step.transform_training(prepared.rows)
            df = (
                materialize_rebalanced(df, n_rows=prepared.rows.count())
                if fitted_step.is_costly
                else df
            )
            prepared = Prepared(df, self.features, (*prepared.steps, fitted_step))
        return prepared

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the fitted steps to new data."""
        for step in self.steps:
            df = step.transform(df)
        return df


def prepare(df: DataFrame, features: Sequence[str], *steps: Step) -> Prepared:
    """Fit a preprocessing pipeline on the training rows of every fit in ``df``."""
    return Prepared(df, tuple(features)).then(*steps)
