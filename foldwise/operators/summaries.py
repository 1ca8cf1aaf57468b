"""Helpers to union, rename and reshape small result tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from foldwise.functions.values import finite_or_null

# Metric display names, in the order used by comparison charts.
METRIC_DISPLAY_NAMES = {
    "recall": "Recall",
    "precision": "Precision",
    "f1": "F1 Score",
    "roc_auc": "ROC AUC",
    "accuracy": "Accuracy",
}
# Model display names for cross-validation runs and for saved summaries.
MODEL_DISPLAY_NAMES = {
    "LogisticRegression": "Logistic Regression",
    "SVC": "SVM",
    "KNN": "K-Nearest Neighbors",
    "RandomForest": "Random Forest",
}
SAVED_MODEL_DISPLAY_NAMES = {
    "RandomForest_CV": "Random Forest",
    "LogisticRegression": "Logistic Regression",
}
# Metrics in a saved summary, in column order.
SUMMARY_METRICS = ("f1", "recall", "precision", "accuracy", "roc_auc")
SUMMARY_STAT_COLUMNS = tuple(
    f"{metric}_{stat}" for metric in SUMMARY_METRICS for stat in ("mean", "std")
)


def union_results(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_named_tables(
    dfs_by_name: Mapping[str, DataFrame], name_column: str
) -> DataFrame:
    """Union DataFrames, adding each one's name as a leading ``name_column``."""
    return union_results(
        df.select(lit(name).alias(name_column), "*") for name, df in dfs_by_name.items()
    )


def apply_display_names(
    df: DataFrame,
    value_mappings: Mapping[str, Mapping[str, str]],
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace values and column names with their display names. Anything unmapped is left unchanged."""
    for column, display_names in value_mappings.items():
        df = df.replace(dict(display_names), subset=[column])
    return df.withColumnsRenamed(dict(column_mapping or {}))


def build_wide_summary(
    fold_metrics_df: DataFrame,
    by: Sequence[str],
    metrics: Sequence[str] = SUMMARY_METRICS,
) -> DataFrame:
    """Compute ``<metric>_mean`` and ``<metric>_std`` per group, over the folds where the metric is defined."""
    agg_exprs = [
        expr(f"{agg_func}({metric}) AS {metric}_{stat}")
        for metric in metrics
        for stat, agg_func in (("mean", "avg"), ("std", "stddev_pop"))
    ]
    return fold_metrics_df.groupBy(*by).agg(*agg_exprs)


def unpivot_summary(wide_df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot each summary row to one row per ``metric``, numbered in display order. Non-finite values become null."""
    stack_args = ", ".join(
        f"'{metric}', {metric_no}, {finite_or_null(f'{metric}_mean')}, {finite_or_null(f'{metric}_std')}"
        for metric_no, metric in enumerate(METRIC_DISPLAY_NAMES, start=1)
    )
    return wide_df.selectExpr(
        *id_columns,
        f"stack({len(METRIC_DISPLAY_NAMES)}, {stack_args}) AS (metric, metric_no, mean, std)",
    )
