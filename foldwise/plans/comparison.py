"""Jobs that compare classifier families, or imputers, on shared folds."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, broadcast, col, stddev_pop

from foldwise.explain.agnostic import DEFAULT_PROBES, DEFAULT_TOLERANCE
from foldwise.explain.dispatch import explain
from foldwise.explain.importance import shap_importance, shap_summary
from foldwise.layout import Layout
from foldwise.models.base import Candidate
from foldwise.models.linear import Logistic
from foldwise.operators.chain import Step, without_replay
from foldwise.operators.cleaning import get_labeled_rows, restore_column_names
from foldwise.operators.curves import pr_areas, pr_curve
from foldwise.operators.imputation import impute_knn
from foldwise.operators.iterative.forest import ForestImputation
from foldwise.operators.iterative.ridge import impute_iterative_ridge
from foldwise.operators.metrics import (
    CONFUSION_CELLS,
    METRICS,
    ScoreCounts,
    summarize_folds,
)
from foldwise.operators.rebalancing import smote
from foldwise.operators.scaling import impute_median, standardize
from foldwise.operators.scorers import Metric
from foldwise.operators.splits import FoldDesign
from foldwise.operators.summaries import union_named_tables
from foldwise.plans import grids
from foldwise.plans.evaluation import comparison_table, curve_tables
from foldwise.plans.search import Folds, NestedSearch, cross_validate, nested_cv
from foldwise.runtime import run_concurrently, materialize
from foldwise.sources.reports import write_report

NESTED_DESIGN = FoldDesign(outer=5, inner=5)


class Family(NamedTuple):
    """A hyperparameter grid and the preprocessing steps to apply after the shared imputer."""

    grid: Sequence[Candidate]
    steps: tuple[Step, ...] = (standardize,)


# KNN does not support class weights, so oversample the minority class with SMOTE instead.
OVERSAMPLING_STEPS = (smote, standardize)
MAIN_FAMILIES = {
    "LogisticRegression": Family(grids.FINE_LOGISTIC_GRID),
    "SVC": Family(grids.WIDE_SVM_GRID),
    "KNN": Family(grids.LARGE_K_KNN_GRID, OVERSAMPLING_STEPS),
    "RandomForest": Family(grids.SHALLOW_FOREST_GRID),
}
LIGHT_FAMILIES = {
    "LogisticRegression": Family(grids.LIGHT_LOGISTIC_GRID),
    "SVC": Family(grids.WIDE_SVM_GRID),
    "KNN": Family(grids.LIGHT_KNN_GRID),
    "RandomForest": Family(grids.SHALLOW_FOREST_GRID),
}
PRECISION_RECALL_FAMILIES = {
    "KNN": Family(grids.SMALL_K_KNN_GRID, OVERSAMPLING_STEPS),
    "SVM": Family(grids.NARROW_SVM_GRID),
    "LogReg": Family(grids.WIDE_LOGISTIC_GRID),
    "RandomForest": Family(grids.DEEP_FOREST_GRID),
}
IMPUTERS = {
    "impute_median": impute_median,
    "impute_knn": impute_knn,
    "impute_iterative_ridge": impute_iterative_ridge,
    "impute_iterative_forest": ForestImputation(),
}
# Baseline model used to compare imputers.
BASELINE_CLASSIFIER = Logistic(1.0, "l2", balanced=False)


def tune_families(
    table: DataFrame,
    layout: Layout,
    design: FoldDesign,
    imputer: Step,
    families: Mapping[str, Family],
    refit: Metric,
    *,
    train_scores: bool = False,
) -> dict[str, NestedSearch]:
    """Tune the model families concurrently, sharing the folds and any common preprocessing."""
    spark = table.sparkSession
    imputed_folds = Folds.of(
        get_labeled_rows(table, layout), layout.features, design
    ).prepare(imputer)

    def tune_families_with_steps(steps: tuple[Step, ...]) -> dict[str, NestedSearch]:
        folds = imputed_folds.prepare(*steps)
        names = [name for name, family in families.items() if family.steps == steps]
        jobs = [
            partial(
                nested_cv, folds, families[name].grid, refit, train_scores=train_scores
            )
            for name in names
        ]
        return dict(zip(names, run_concurrently(spark, jobs)))

    unique_pipelines = dict.fromkeys(family.steps for family in families.values())
    results = run_concurrently(
        spark, [partial(tune_families_with_steps, steps) for steps in unique_pipelines]
    )
    return {name: search for searches in results for name, search in searches.items()}


def _union_search_tables(
    searches: Mapping[str, NestedSearch], table_of: Callable[[NestedSearch], DataFrame]
) -> DataFrame:
    spark = next(iter(searches.values())).metrics.sparkSession
    tables = run_concurrently(
        spark, [partial(table_of, search) for search in searches.values()]
    )
    return union_named_tables(dict(zip(searches, tables)), "model")


def _get_winner_metrics(search: NestedSearch) -> DataFrame:
    return search.winner_table().select(
        "fold", "candidate_no", "params", *(f"{name}_mean" for name in METRICS)
    )


def _compute_test_fold_attributions(
    search: NestedSearch, probes: int, tolerance: float
) -> DataFrame:
    """Compute Shapley values and feature ranks, using each test fold's own model and the fold as background data."""
    test_data = search.folds.outer_test
    attributions_df = explain(search.refit(), test_data, test_data, probes, tolerance)
    return shap_summary(materialize(search.folds.design.with_fold(attributions_df)))


def compare_models(
    table: DataFrame,
    layout: Layout,
    output: str,
    families: Mapping[str, Family] = MAIN_FAMILIES,
    design: FoldDesign = NESTED_DESIGN,
    refit: Metric = "recall",
    probes: int = DEFAULT_PROBES,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Tune, compare and explain classifier families using nested cross-validation and KNN imputation.

    Returns the mean and std over outer folds per ``model``, ``split`` and ``metric``. Also writes the best
    candidates, out-of-fold scores, curves, confusion matrix percentages, Shapley values and a comparison table
    with display names.
    """
    searches = tune_families(
        table, layout, design, impute_knn, families, refit, train_scores=True
    )
    scores_df = _union_search_tables(searches, lambda search: search.out_of_fold)
    metrics_df = _union_search_tables(searches, lambda search: search.metrics)
    test_metrics_df = metrics_df.filter("split = 'test'").drop("split")
    compute_attributions = partial(
        _compute_test_fold_attributions, probes=probes, tolerance=tolerance
    )
    tables = {
        "shapley_values": lambda: restore_column_names(
            _union_search_tables(searches, compute_attributions), layout
        ),
        "winners": partial(_union_search_tables, searches, _get_winner_metrics),
        "summary": summarize_folds(metrics_df, ["model", "split"]).drop("n_folds"),
        "out_of_fold_scores": restore_column_names(scores_df, layout),
        "comparison": comparison_table(summarize_folds(test_metrics_df, ["model"])),
        **curve_tables(
            ScoreCounts.stored(scores_df, ["model", "fold"]), test_metrics_df, ["model"]
        ),
    }
    return write_report(table.sparkSession, output, tables)["summary"]


def compare_models_median(
    table: DataFrame,
    layout: Layout,
    output: str,
    families: Mapping[str, Family] = LIGHT_FAMILIES,
    design: FoldDesign = NESTED_DESIGN,
    refit: Metric = "recall",
) -> DataFrame:
    """Run a lightweight model comparison with median imputation and no oversampling or explanations.

    Returns the best candidate per model and fold, with its inner recall, test confusion counts and ROC AUC. Also
    writes the five metrics as inner-fold means for the best candidates, and on the outer train and test sets.
    """
    searches = tune_families(
        table, layout, design, impute_median, families, refit, train_scores=True
    )
    metrics_df = _union_search_tables(searches, lambda search: search.metrics)
    winners_df = materialize(_union_search_tables(searches, _get_winner_metrics))
    fold_results_df = metrics_df.filter("split = 'test'").join(
        broadcast(winners_df), ["model", "fold"], "left"
    )
    tables = {
        "folds": fold_results_df.selectExpr(
            "model",
            "fold",
            "params",
            "recall_mean AS inner_recall",
            *CONFUSION_CELLS,
            "roc_auc",
        ),
        "winners": winners_df,
        "summary": summarize_folds(metrics_df, ["model", "split"]),
    }
    return write_report(table.sparkSession, output, tables)["folds"]


def explain_fold_models(
    table: DataFrame,
    layout: Layout,
    output: str,
    families: Mapping[str, Family] = MAIN_FAMILIES,
    design: FoldDesign = NESTED_DESIGN,
    refit: Metric = "recall",
    probes: int = DEFAULT_PROBES,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Tune the model families and explain every test fold with the appropriate explainer for its model.

    Returns the Shapley values for all models, with each model's ``feature_rank``. Also writes the mean absolute
    Shapley value per feature.
    """
    searches = tune_families(table, layout, design, impute_knn, families, refit)
    attributions_df = _union_search_tables(
        searches,
        partial(_compute_test_fold_attributions, probes=probes, tolerance=tolerance),
    )
    columns = [
        "model",
        "row_id",
        "feature",
        "fold",
        "value",
        "phi",
        "base_value",
        "feature_rank",
        "std_error",
    ]
    tables = {
        "shapley_values": restore_column_names(
            attributions_df.select(*columns), layout
        ),
        "importance": shap_importance(attributions_df, ["model"]),
    }
    return write_report(table.sparkSession, output, tables)["shapley_values"]


def pr_curve_study(
    table: DataFrame,
    layout: Layout,
    output: str,
    families: Mapping[str, Family] = PRECISION_RECALL_FAMILIES,
    design: FoldDesign = FoldDesign(outer=5, inner=3, shuffle_inner=False),
    refit: Metric = "recall",
) -> DataFrame:
    """Compare tuned model families by their precision-recall curves.

    Returns the trapezoidal PR AUC per model and fold, and writes each model's curves to a separate table.
    """
    searches = tune_families(table, layout, design, impute_median, families, refit)
    score_counts = ScoreCounts.stored(
        _union_search_tables(searches, lambda search: search.out_of_fold),
        ["model", "fold"],
    )
    curves_df = pr_curve(score_counts)
    tables = {
        "areas": pr_areas(score_counts, ["model"]).selectExpr(
            "model", "fold", "n AS n_test", "n_positive", "pr_auc"
        ),
        **{
            f"pr_curves/{name}": curves_df.filter(col("model") == name).drop("model")
            for name in searches
        },
    }
    return write_report(table.sparkSession, output, tables)["areas"]


def compare_imputers(
    table: DataFrame,
    layout: Layout,
    imputers: Mapping[str, Step] = IMPUTERS,
    design: FoldDesign = FoldDesign(),
) -> DataFrame:
    """Compare imputers by the cross-validated ROC AUC of a baseline logistic regression on the imputed data.

    Returns the test size and ROC AUC per ``imputer`` and ``fold``, plus each imputer's mean and std over folds.
    Test rows are imputed during fitting, so no fitted imputer state is stored.
    """
    folds = Folds.of(get_labeled_rows(table, layout), layout.features, design)

    def evaluate_imputer(imputer: Step) -> DataFrame:
        return materialize(
            cross_validate(
                folds.prepare(without_replay(imputer), standardize), BASELINE_CLASSIFIER
            )
        )

    results = run_concurrently(
        table.sparkSession,
        [partial(evaluate_imputer, imputer) for imputer in imputers.values()],
    )
    imputer_window = Window.partitionBy("imputer")
    return union_named_tables(dict(zip(imputers, results)), "imputer").select(
        "imputer",
        "fold",
        col("n").alias("n_test"),
        "n_positive",
        "roc_auc",
        avg("roc_auc").over(imputer_window).alias("mean_auc"),
        stddev_pop("roc_auc").over(imputer_window).alias("std_auc"),
    )
