"""Rank grid search candidates by their inner-fold results.

A trial is one candidate's result on one inner fold. The ``by`` columns identify a search, for example by outer fold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from foldwise.functions.values import finite_or_null, round_for_ties
from foldwise.operators.metrics import METRICS


def summarize_candidates(
    trials_df: DataFrame,
    by: Sequence[str],
    metrics: Sequence[str] = METRICS,
    describe: Sequence[str] = (),
) -> DataFrame:
    """Compute each candidate's ``<metric>_mean`` and population ``<metric>_std``, null if any of its trials failed.

    The ``describe`` columns, such as the hyperparameters, are passed through; the minimum is used if values differ.
    """
    metric_aggs = [
        expr(
            f"if(count({finite_or_null(metric)}) = count(*), {agg_func}({finite_or_null(metric)}), null) AS {metric}_{suffix}"
        )
        for metric in metrics
        for suffix, agg_func in (("mean", "avg"), ("std", "stddev_pop"))
    ]
    passthrough_aggs = [F.min(name).alias(name) for name in describe]
    return trials_df.groupBy(*by, "candidate_no").agg(
        *passthrough_aggs, expr("count(*) AS n_inner_folds"), *metric_aggs
    )


def leaderboard(
    summary_df: DataFrame, by: Sequence[str], metric: str = "f1", n: int = 5
) -> DataFrame:
    """Return each search's top ``n`` candidates, ranked by ``place``. Failed ones rank last; ``candidate_no`` breaks ties."""
    search_window = Window.partitionBy(*by)
    rank_window = search_window.orderBy(
        expr(round_for_ties(f"{metric}_mean")).desc_nulls_last(), "candidate_no"
    )
    return summary_df.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= n
    )


def select_best_candidates(
    summary_df: DataFrame, by: Sequence[str], refit_metrics: Sequence[str]
) -> DataFrame:
    """Return each search's best candidate for each ``refit`` metric, with all of its metric means."""
    stack_args = ", ".join(f"'{metric}', {metric}_mean" for metric in refit_metrics)
    stacked_df = summary_df.selectExpr(
        "*", f"stack({len(refit_metrics)}, {stack_args}) AS (refit, judged_mean)"
    )
    return leaderboard(stacked_df, [*by, "refit"], "judged", n=1).drop(
        "judged_mean", "place"
    )
