"""Jobs that each evaluate one classifier family with nested cross-validation.

Every job writes the out-of-fold ``predictions``, the per-fold ``winners`` and ``fold_metrics``, ``roc_curves``,
confusion matrices and a wide-format ``summary.csv``, in addition to the outputs listed in its docstring.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, explode, expr, lit

from foldwise.explain.agnostic import DEFAULT_PROBES, DEFAULT_TOLERANCE, kernel_shap
from foldwise.explain.dispatch import explain
from foldwise.explain.importance import (
    coef_importance,
    impurity_importance,
    shap_importance,
    shap_summary,
    with_ranks,
)
from foldwise.explain.permutation import permutation_importance
from foldwise.explain.tree import tree_shap
from foldwise.functions.values import quoted
from foldwise.layout import Layout
from foldwise.models.base import Candidate, Model
from foldwise.models.mesh import decision_grid, probability_grid
from foldwise.operators.background import background_kmeans, background_sample
from foldwise.operators.chain import Step, prepare
from foldwise.operators.cleaning import (
    get_labeled_rows,
    get_raw_labeled_rows,
    restore_column_names,
)
from foldwise.operators.curves import interpolate_roc, mean_roc, roc_curve
from foldwise.operators.metrics import (
    ScoreCounts,
    classification_report,
    confusion_across_folds,
    confusion_matrix,
)
from foldwise.operators.projection import principal_components
from foldwise.operators.rebalancing import smote
from foldwise.operators.scaling import (
    impute_median,
    impute_median_and_standardize,
    standardize,
)
from foldwise.operators.scorers import Metric
from foldwise.operators.splits import HOLDOUT_FOLD, FoldDesign
from foldwise.operators.summaries import build_wide_summary
from foldwise.plans import grids
from foldwise.plans.search import Folds, NestedSearch, nested_cv, with_params
from foldwise.runtime import materialize
from foldwise.sources.reports import Output, write_report
from foldwise.sources.tables import create_small_df

Grid = Sequence[Candidate]

NESTED_DESIGN = FoldDesign(outer=5, inner=5)
NESTED_UNSHUFFLED_DESIGN = FoldDesign(outer=5, inner=5, shuffle_inner=False)
NESTED_HOLDOUT_DESIGN = FoldDesign(outer=5, inner=5, test_size=0.2)
OVERSAMPLING_STEPS = (impute_median, smote, standardize)
# Build the SHAP background set from a fold's training rows. Each background row is weighted by ``n_rows``.
BACKGROUND_SAMPLERS = {
    "kmeans": lambda rows, features: background_kmeans(
        rows, features, k=30
    ).withColumnRenamed("cluster_no", "row_id"),
    "sample": lambda rows, features: background_sample(rows, n=100).withColumn(
        "n_rows", lit(1)
    ),
    "all": lambda rows, features: rows.withColumn("n_rows", lit(1)),
}

_IS_HOLDOUT = f"fold = {HOLDOUT_FOLD}"


def _prepare_folds(
    table: DataFrame, layout: Layout, design: FoldDesign, *steps: Step
) -> Folds:
    return Folds.of(get_labeled_rows(table, layout), layout.features, design).prepare(
        *steps
    )


def _get_out_of_fold_predictions(search: NestedSearch, *columns: str) -> DataFrame:
    return with_params(search.out_of_fold, search.grid).selectExpr(
        "row_id", "label", *columns
    )


def _summarize_model_metrics(metrics: DataFrame, model_name: str) -> DataFrame:
    return build_wide_summary(metrics.withColumn("model", lit(model_name)), ["model"])


def _build_fold_tables(search: NestedSearch, model_name: str) -> dict[str, Output]:
    scores = search.out_of_fold.filter(f"NOT {_IS_HOLDOUT}")
    metrics = search.test_metrics
    return {
        "winners": search.winner_table,
        "roc_curves": lambda: roc_curve(ScoreCounts.of(scores, ["fold"])),
        "fold_metrics": metrics,
        "confusion_by_fold": confusion_matrix(metrics, ["fold"]),
        "confusion": confusion_across_folds(metrics),
        "summary.csv": _summarize_model_metrics(metrics, model_name),
    }


def _write_study_tables(
    search: NestedSearch,
    layout: Layout,
    output: str,
    model_name: str,
    tables: dict[str, Output],
) -> DataFrame:
    """Write the study-specific ``tables`` and the common fold tables, and return the first table as written."""

    def resolve_table(table: Output) -> DataFrame:
        return restore_column_names(table() if callable(table) else table, layout)

    all_tables = {
        name: partial(resolve_table, table)
        for name, table in (tables | _build_fold_tables(search, model_name)).items()
    }
    return write_report(search.metrics.sparkSession, output, all_tables)[
        next(iter(tables))
    ]


def _build_linear_tables(search: NestedSearch) -> dict[str, Output]:
    """Build the cross-fold coefficient summary and the test rows' SHAP values, using the training mean as baseline."""
    folds, model = search.folds, search.refit()
    weights = [
        feature_weight
        for fold_weights in model.weights.values()
        for feature_weight in zip(model.features, fold_weights)
    ]
    attributions = folds.design.with_fold(
        explain(model, folds.outer_test, folds.outer_train)
    )
    return {
        "weights": coef_importance(
            create_small_df(
                attributions.sparkSession, weights, "feature string, weight double"
            )
        ),
        "shapley_values": attributions,
        "shapley_importance": shap_importance(attributions),
    }


def logistic_study(
    table: DataFrame,
    layout: Layout,
    output: str,
    grid: Grid = grids.WIDE_LOGISTIC_GRID,
    design: FoldDesign = NESTED_DESIGN,
    refit: Metric = "recall",
) -> DataFrame:
    """Evaluate class-weighted logistic regression tuned on recall, and return the out-of-fold predictions.

    Also writes the per-fold ROC curves interpolated on a shared grid, their mean, the coefficients and SHAP values.
    """
    search = nested_cv(
        _prepare_folds(table, layout, design, impute_median_and_standardize),
        grid,
        refit,
    )
    interpolated_roc = interpolate_roc(ScoreCounts.of(search.out_of_fold, ["fold"]))
    tables = {
        "predictions": _get_out_of_fold_predictions(
            search, "fold", "c", "penalty", "score", "prediction"
        ),
        "roc_on_grid": interpolated_roc,
        "mean_roc": mean_roc(interpolated_roc),
        **_build_linear_tables(search),
    }
    return _write_study_tables(search, layout, output, "LogisticRegression", tables)


def svm_study(
    table: DataFrame,
    layout: Layout,
    output: str,
    grid: Grid = grids.NARROW_SVM_GRID,
    design: FoldDesign = NESTED_DESIGN,
    refit: Metric = "recall",
) -> DataFrame:
    """Evaluate a class-weighted linear SVM tuned on recall, and return out-of-fold margins and calibrated scores.

    Also writes each fold's candidates ranked by inner-fold F1, the coefficients and SHAP values.
    """
    search = nested_cv(
        _prepare_folds(table, layout, design, impute_median_and_standardize),
        grid,
        refit,
    )
    tables = {
        "predictions": _get_out_of_fold_predictions(
            search, "fold", "c", "margin", "prediction", "score"
        ),
        "leaderboard": partial(search.leaderboard, "f1", ["f1", "recall", "precision"]),
        **_build_linear_tables(search),
    }
    return _write_study_tables(search, layout, output, "SVM", tables)


def _build_holdout_tables(search: NestedSearch) -> dict[str, Output]:
    """Build the holdout report and diagnostics for the final forest, which is tuned on all non-holdout rows."""
    final_model = search.refit([HOLDOUT_FOLD])
    scores = search.out_of_fold.filter(_IS_HOLDOUT)
    metrics = search.metrics.filter(_IS_HOLDOUT)
    return {
        "final_forest/first_tree": lambda: final_model.tree_view(0, max_depth=3).drop(
            "fit"
        ),
        "final_forest/importance": impurity_importance(
            final_model.node_table(), final_model.features
        ),
        "holdout/roc_curve": lambda: roc_curve(ScoreCounts.of(scores, ["fold"])).drop(
            "fold"
        ),
        "holdout/summary.csv": _summarize_model_metrics(
            metrics, "RandomForest_FinalTest"
        ),
        "holdout/classification_report": classification_report(metrics),
        "holdout/confusion": confusion_matrix(metrics),
    }


def forest_holdout_study(
    table: DataFrame,
    layout: Layout,
    output: str,
    grid: Grid = grids.DEEP_FOREST_GRID,
    design: FoldDesign = NESTED_HOLDOUT_DESIGN,
    refit: Metric = "recall",
) -> DataFrame:
    """Cross-validate a random forest tuned on recall on the training split, then evaluate it once on the holdout.

    Returns a score for every row: out-of-fold for the 'train' split, and from the final forest for the 'test'
    split. Also writes the holdout report, and the final forest's first tree and impurity-based feature importance.
    """
    search = nested_cv(
        _prepare_folds(table, layout, design, impute_median), grid, refit
    )
    split_expr = f"if({_IS_HOLDOUT}, 'test', 'train') AS split"
    fold_expr = f"nullif(fold, {HOLDOUT_FOLD}) AS fold"
    tables = {
        "predictions": _get_out_of_fold_predictions(
            search, split_expr, fold_expr, "params", "score", "prediction"
        ),
        **_build_holdout_tables(search),
    }
    return _write_study_tables(search, layout, output, "RandomForest_CV", tables)


def forest_shap_study(
    table: DataFrame,
    layout: Layout,
    output: str,
    grid: Grid = grids.EXTENDED_DEEP_FOREST_GRID,
    design: FoldDesign = NESTED_HOLDOUT_DESIGN,
    refit: Metric = "roc_auc",
) -> DataFrame:
    """Like `forest_holdout_study`, but tune on ROC AUC and compute SHAP values for every out-of-fold score.

    Returns the SHAP values per row and feature. Holdout rows are included with null values.
    """
    folds = _prepare_folds(table, layout, design, impute_median)
    search = nested_cv(folds, grid, refit)

    def compute_shap_values() -> DataFrame:
        forests = search.refit(
            fold for fold in design.test_folds if fold != HOLDOUT_FOLD
        )
        shap_df = design.with_fold(tree_shap(forests, folds.outer_test))
        holdout_df = folds.assigned.filter(_IS_HOLDOUT).withColumn(
            "feature", explode(lit(list(layout.features)))
        )
        return shap_df.select(
            "row_id", "feature", "fold", "value", "phi", "base_value", "score"
        ).unionByName(holdout_df.select("row_id", "feature"), allowMissingColumns=True)

    tables = {
        "shapley_values": compute_shap_values,
        "predictions": _get_out_of_fold_predictions(
            search, "fold", "params", "score", "prediction"
        ),
        **_build_holdout_tables(search),
    }
    return _write_study_tables(search, layout, output, "RandomForest_CV", tables)


def _get_knn_predictions(search: NestedSearch) -> DataFrame:
    return _get_out_of_fold_predictions(
        search, "fold", "metric", "k", "weights", "score", "prediction"
    )


def refit_on_holdout(
    table: DataFrame, layout: Layout, candidate: Candidate, seed: int, *steps: Step
) -> tuple[Model, Folds]:
    """Fit the preprocessing steps and one candidate on a stratified 80% training split.

    Returns the model and the folds holding the preprocessed train and test splits.
    """
    folds = _prepare_folds(
        table, layout, FoldDesign(outer=0, test_size=0.2, seed=seed), *steps
    )
    return candidate.fit(folds.outer_train, layout.features), folds


def knn_smote_study(
    table: DataFrame,
    layout: Layout,
    output: str,
    grid: Grid = grids.SMALL_K_KNN_GRID,
    design: FoldDesign = NESTED_UNSHUFFLED_DESIGN,
    refit: Metric = "f1",
    probes: int = DEFAULT_PROBES,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Evaluate KNN with SMOTE, tuned on F1, and return the out-of-fold predictions with the best fold flagged.

    Also refits the best fold's candidate on 80% of the rows and writes SHAP values for the remaining 20%.
    """
    search = nested_cv(
        _prepare_folds(table, layout, design, *OVERSAMPLING_STEPS), grid, refit
    )

    def compute_final_shap_values() -> DataFrame:
        model, final_folds = refit_on_holdout(
            table,
            layout,
            search.best_fold_candidate(),
            design.seed,
            *OVERSAMPLING_STEPS,
        )
        return explain(
            model, final_folds.outer_test, final_folds.outer_train, probes, tolerance
        ).drop("fit")

    predictions = _get_knn_predictions(search)
    best_fold_flags = broadcast(search.test_metrics.select("fold", "is_best_fold"))
    tables = {
        "predictions": predictions.join(best_fold_flags, "fold").select(
            *predictions.columns, "is_best_fold"
        ),
        "final_model/shapley_values": compute_final_shap_values,
    }
    return _write_study_tables(search, layout, output, "KNN", tables)


def knn_shap_study(
    table: DataFrame,
    layout: Layout,
    output: str,
    grid: Grid = grids.SMALL_K_KNN_GRID,
    design: FoldDesign = NESTED_UNSHUFFLED_DESIGN,
    background: str = "kmeans",
    refit: Metric = "f1",
    probes: int = DEFAULT_PROBES,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Evaluate KNN with SMOTE, tuned on F1, and compute Kernel SHAP values for every test fold.

    ``background`` selects the background set built from each fold's training rows: 30 weighted centroids ('kmeans'),
    100 sampled rows ('sample') or every row ('all'). Returns the SHAP values per row and feature, with feature ranks.
    """
    if background not in BACKGROUND_SAMPLERS:
        raise ValueError(
            f"background must be one of {tuple(BACKGROUND_SAMPLERS)}, not {background!r}"
        )
    folds = _prepare_folds(table, layout, design, *OVERSAMPLING_STEPS)
    search = nested_cv(folds, grid, refit)

    def compute_shap_values() -> DataFrame:
        background_df = BACKGROUND_SAMPLERS[background](
            folds.outer_train, layout.features
        )
        shap_df = kernel_shap(
            search.refit(),
            folds.outer_test,
            background_df,
            probes,
            tolerance,
            weight="n_rows",
        )
        columns = [
            "row_id",
            "feature",
            "fold",
            "value",
            "phi",
            "base_value",
            "score",
            "feature_rank",
            "std_error",
        ]
        return shap_summary(materialize(design.with_fold(shap_df))).select(*columns)

    tables = {
        "shapley_values": compute_shap_values,
        "predictions": _get_knn_predictions(search),
    }
    return _write_study_tables(search, layout, output, "KNN", tables)


def knn_auc_study(
    table: DataFrame,
    layout: Layout,
    output: str,
    grid: Grid = grids.ODD_K_KNN_GRID,
    design: FoldDesign = FoldDesign(outer=5, inner=3),
    refit: Metric = "roc_auc",
) -> DataFrame:
    """Evaluate KNN on standardized raw values, tuned on ROC AUC, and return the out-of-fold predictions.

    Also writes the first three principal components of each row.
    """
    rows = get_raw_labeled_rows(table, layout)
    search = nested_cv(
        Folds.of(rows, layout.features, design).prepare(standardize), grid, refit
    )

    def compute_components() -> DataFrame:
        return prepare(
            rows, layout.features, standardize, principal_components
        ).rows.drop(*layout.features)

    tables = {
        "predictions": _get_knn_predictions(search),
        "components": compute_components,
    }
    return _write_study_tables(search, layout, output, "KNN", tables)


def knn_permutation_study(
    table: DataFrame,
    layout: Layout,
    output: str,
    grid: Grid = grids.SMALL_K_KNN_GRID,
    design: FoldDesign = NESTED_UNSHUFFLED_DESIGN,
    refit: Metric = "f1",
) -> DataFrame:
    """Evaluate KNN on unscaled raw values, tuned on F1, and return the features ranked by permutation importance.

    Also writes the test scores joined with the features and, for the best fold's candidate, a decision grid over
    the top two features and a probability grid over the top three.
    """
    rows = get_raw_labeled_rows(table, layout)
    folds = Folds.of(rows, layout.features, design)
    search = nested_cv(folds, grid, refit)
    importance_by_feature = permutation_importance(
        search.refit(), folds.outer_test
    ).groupBy("feature")
    ranked_df = with_ranks(
        importance_by_feature.agg(avg("importance").alias("importance")),
        [],
        {"importance_rank": "importance"},
    )
    importance = materialize(
        ranked_df.withColumn("is_top", expr("importance_rank <= 3"))
    )
    top_features = [
        row.feature
        for row in importance.filter("is_top").orderBy("importance_rank").collect()
    ] or layout.features
    candidate = search.best_fold_candidate()

    def build_mesh(mesh_fn, features: Sequence[str]) -> DataFrame:
        scaled_df = prepare(
            rows.select("row_id", "label", *map(quoted, features)),
            features,
            standardize,
        ).rows
        return mesh_fn(candidate.fit(scaled_df, features), scaled_df)

    tables = {
        "importance": importance,
        "decision_grid": partial(build_mesh, decision_grid, top_features[:2]),
        "probability_grid": partial(build_mesh, probability_grid, top_features[:3]),
        "predictions": _get_knn_predictions(search).join(rows.drop("label"), "row_id"),
    }
    return _write_study_tables(search, layout, output, "KNN", tables)
