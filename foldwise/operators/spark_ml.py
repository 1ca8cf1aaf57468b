"""Adapter for using a ``pyspark.ml`` stage as a pipeline step."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame

from foldwise.operators.chain import Step, Transform
from foldwise.operators.fits import count_rows_per_fit, with_fit
from foldwise.operators.summaries import union_results
from foldwise.runtime import run_concurrently


@dataclass(frozen=True)
class FittedStages(Transform):
    """Applies each fit's fitted stage to the rows of that fit."""

    stages: dict[int, Transformer]

    is_costly = True

    def transform(self, df: DataFrame) -> DataFrame:
        if "fit" not in df.columns:
            return self.stages[0].transform(df)
        return union_results(
            stage.transform(df.filter(f"fit = {fit}"))
            for fit, stage in self.stages.items()
        )


def spark_ml_step(stage: Estimator | Transformer) -> Step:
    """Return a step that fits ``stage`` on each fit's training rows. The stage must overwrite the feature columns.

    Unlike the built-in steps, it runs separate Spark jobs for each fit.
    """

    def fit_stages(train: DataFrame, _: Sequence[str]) -> FittedStages:
        fits = list(count_rows_per_fit(train))
        if not isinstance(stage, Estimator):
            return FittedStages(dict.fromkeys(fits, stage))
        jobs = [
            partial(stage.copy().fit, with_fit(train).filter(f"fit = {fit}"))
            for fit in fits
        ]
        return FittedStages(dict(zip(fits, run_concurrently(train.sparkSession, jobs))))

    return fit_stages
