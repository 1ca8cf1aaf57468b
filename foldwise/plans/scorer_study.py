"""Measure how the tuning metric affects model selection and out-of-sample performance."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from foldwise.functions.values import safe_divide, round_for_ties
from foldwise.layout import Layout
from foldwise.models.base import Candidate
from foldwise.operators.cleaning import get_labeled_rows, restore_column_names
from foldwise.operators.metrics import summarize_metric_values
from foldwise.operators.scaling import impute_median_and_standardize
from foldwise.operators.scorers import (
    CurveScorer,
    Metric,
    Scorer,
    validate_metrics,
    compute_metric_values,
)
from foldwise.operators.selection import leaderboard
from foldwise.operators.splits import FoldDesign
from foldwise.plans import grids
from foldwise.plans.search import Folds, compute_out_of_fold_scores, with_params
from foldwise.runtime import materialize
from foldwise.sources.reports import write_report
from foldwise.sources.tables import create_small_df

SPECIFICITY = Scorer(
    "specificity",
    safe_divide("count_if(label = 0 AND prediction = 0)", "count_if(label = 0)"),
)
AVERAGE_PRECISION = CurveScorer(
    "average_precision", "try_divide(sum(tp / (tp + fp) * positives), sum(positives))"
)
SCORERS = ("f1", "recall", "precision", "roc_auc", SPECIFICITY, AVERAGE_PRECISION)


def tune_with_scorers(
    table: DataFrame,
    layout: Layout,
    output: str,
    scorers: Sequence[Metric] = SCORERS,
    design: FoldDesign = FoldDesign(outer=5, inner=3, shuffle_inner=False),
    grid: Sequence[Candidate] = grids.SMALL_K_KNN_GRID,
) -> DataFrame:
    """Tune on several metrics in a single nested cross-validation and compare their best candidates.

    Returns every row's out-of-fold score per ``scorer``, with its fold's best candidate and that candidate's
    ``inner_mean`` over the folds where the scorer is defined. Also writes each best candidate's inner mean for
    every ``metric``, its test values per fold, and their mean and std. All scorers share the same folds and fits,
    so adding a scorer costs one more aggregation rather than another search.
    """
    spark = table.sparkSession
    validate_metrics(spark, scorers)
    if not design.inner:
        raise ValueError("a nested cross-validation needs inner folds")
    folds = Folds.of(get_labeled_rows(table, layout), layout.features, design).prepare(
        impute_median_and_standardize
    )
    scores_df = compute_out_of_fold_scores(folds, grid)
    metrics_df = design.with_fold_numbers(
        materialize(compute_metric_values(scores_df, ["fit", "candidate_no"], scorers))
    )
    join_keys = ["fold", "candidate_no"]
    inner_mean = expr(f"{round_for_ties('avg(value)')} AS inner_mean")
    inner_means_df = (
        metrics_df.filter("inner_fold > 0")
        .groupBy(*join_keys, "metric")
        .agg(inner_mean)
    )
    winners_df = broadcast(_select_winners(inner_means_df, scorers, design))

    predictions_df = design.with_fold(design.refits(scores_df)).join(
        winners_df, join_keys
    )
    columns = [
        "scorer",
        "row_id",
        "label",
        *join_keys,
        "inner_mean",
        "score",
        "prediction",
    ]
    test_metrics_df = (
        metrics_df.filter("inner_fold = 0")
        .join(winners_df, join_keys)
        .select("scorer", *join_keys, "metric", "value")
    )
    tables = {
        "predictions": restore_column_names(predictions_df.select(*columns), layout),
        "winners": with_params(winners_df, grid).select(
            "scorer", *join_keys, "params", "inner_mean"
        ),
        "inner_means": winners_df.drop("inner_mean")
        .join(inner_means_df, join_keys)
        .select("scorer", *inner_means_df.columns),
        "fold_metrics": test_metrics_df,
        "summary": summarize_metric_values(test_metrics_df, ["scorer"]),
    }
    return write_report(spark, output, tables)["predictions"]


def _select_winners(
    inner_means_df: DataFrame, scorers: Sequence[Metric], design: FoldDesign
) -> DataFrame:
    """Return the best candidate per ``scorer`` and ``fold``, falling back to the first if none has a mean."""
    best_rows = leaderboard(inner_means_df, ["metric", "fold"], "inner", n=1).collect()
    best_by_key = {
        (row.metric, row.fold): (row.candidate_no, row.inner_mean) for row in best_rows
    }
    rows = [
        (*key, *best_by_key.get(key, (0, None)))
        for key in product(map(str, scorers), design.test_folds)
    ]
    return create_small_df(
        inner_means_df.sparkSession,
        rows,
        "scorer string, fold int, candidate_no int, inner_mean double",
    )
