"""Model selection metrics: built-in metrics referenced by name, and custom metrics defined as SQL aggregates."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from foldwise.functions.values import finite_or_null
from foldwise.operators.curves import threshold_counts
from foldwise.operators.metrics import RATES, ScoreCounts, confusion_counts, with_rates
from foldwise.operators.ordering import RangedOrder
from foldwise.operators.summaries import union_results
from foldwise.sources.tables import create_small_df

BUILT_IN_METRICS = (*RATES, "roc_auc")


@dataclass(frozen=True)
class Scorer:
    """A custom metric, defined as a SQL aggregate over ``label``, ``prediction`` and ``score``. Higher is better.

    The score is the decision value: the margin for linear models and the probability for all others.
    """

    name: str
    aggregate: str

    def __post_init__(self):
        if not (self.name.isascii() and self.name.isidentifier()):
            raise ValueError(f"a scorer needs a plain name, not {self.name!r}")

    def __str__(self) -> str:
        return self.name


class CurveScorer(Scorer):
    """A ranking metric, defined as a SQL aggregate over the output of `threshold_counts` instead of the scored rows.

    Each threshold comes with its cumulative counts, so the aggregate never has to collect or sort a fold's scores.
    """


# A name from `BUILT_IN_METRICS`, or a custom scorer.
Metric = str | Scorer


def compute_metric_values(
    scored_df: DataFrame, by: Sequence[str], metrics: Sequence[Metric]
) -> DataFrame:
    """Return one row per group and ``metric`` with its ``value``, which is null if undefined or infinite.

    Scores are sorted only for ROC AUC and curve scorers, which share one pass over the rows.
    """
    built_in_metrics = [metric for metric in metrics if isinstance(metric, str)]
    curve_scorers = [metric for metric in metrics if isinstance(metric, CurveScorer)]
    row_scorers = [
        metric
        for metric in metrics
        if metric not in (*built_in_metrics, *curve_scorers)
    ]
    metric_dfs = (
        [_compute_custom_metrics(scored_df, by, row_scorers)] if row_scorers else []
    )
    score_counts = ScoreCounts.stored(scored_df, by) if curve_scorers else None
    if curve_scorers:
        metric_dfs.append(
            _compute_custom_metrics(threshold_counts(score_counts), by, curve_scorers)
        )
    if "roc_auc" in built_in_metrics:
        metric_dfs.append(
            (score_counts or ScoreCounts.of(scored_df, by))
            .metrics()
            .unpivot(list(by), built_in_metrics, "metric", "value")
        )
    elif built_in_metrics:
        metric_dfs.append(
            with_rates(confusion_counts(scored_df, by)).unpivot(
                list(by), built_in_metrics, "metric", "value"
            )
        )
    return union_results(metric_dfs)


def _compute_custom_metrics(
    df: DataFrame, by: Sequence[str], scorers: Sequence[Scorer]
) -> DataFrame:
    agg_exprs = [
        expr(scorer.aggregate).alias(f"_figure{i}") for i, scorer in enumerate(scorers)
    ]
    stack_args = ", ".join(
        f"'{scorer}', {finite_or_null(f'_figure{i}')}"
        for i, scorer in enumerate(scorers)
    )
    return (
        df.groupBy(*by)
        .agg(*agg_exprs)
        .selectExpr(*by, f"stack({len(scorers)}, {stack_args}) AS (metric, value)")
    )


def validate_metrics(spark: SparkSession, metrics: Sequence[Metric]) -> None:
    """Reject unknown or duplicate metric names and invalid SQL. Runs no Spark job, so it can be called before fitting."""
    if not metrics or len(set(map(str, metrics))) < len(metrics):
        raise ValueError(
            "at least one scorer is needed, and each must have a name of its own"
        )
    empty_df = create_small_df(spark, [], "label int, prediction int, score double")
    thresholds_df = threshold_counts(
        ScoreCounts(confusion_counts(empty_df, ["score"]), RangedOrder((), "-score"))
    )
    for metric in metrics:
        if isinstance(metric, Scorer):
            try:
                _compute_custom_metrics(
                    thresholds_df if isinstance(metric, CurveScorer) else empty_df,
                    [],
                    [metric],
                )
            except AnalysisException as error:
                reason = str(error).strip().splitlines()[0]
                raise ValueError(
                    f"scorer {metric} is no valid aggregate: {reason}"
                ) from None
        elif metric not in BUILT_IN_METRICS:
            raise ValueError(
                f"a metric to refit by must be a scorer or one of {BUILT_IN_METRICS}, not {metric!r}"
            )
