"""Classification metrics for scored rows with ``label``, ``prediction`` and, for ROC AUC, ``score`` columns.

Class 1 is the positive class, and a ratio with a zero denominator is 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number, try_divide

from foldwise.functions.values import double_array_sql, safe_divide
from foldwise.operators.ordering import RangedOrder
from foldwise.runtime import materialize

# The cells of a confusion matrix, as (actual, predicted).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
RATES = {
    "accuracy": safe_divide("tp + tn", "tp + fp + fn + tn"),
    "precision": safe_divide("tp", "tp + fp"),
    "recall": safe_divide("tp", "tp + fn"),
    "f1": safe_divide("2 * tp", "2 * tp + fp + fn"),
    "specificity": safe_divide("tn", "tn + fp"),
}
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")


def confusion_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group. All prediction-based metrics derive from these counts."""
    agg_exprs = [
        expr(f"count_if(label = {actual} AND prediction = {predicted}) AS {cell}")
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return scored_df.groupBy(*by).agg(*agg_exprs)


def with_rates(counts_df: DataFrame) -> DataFrame:
    """Add ``n``, ``n_positive``, ``n_negative``, accuracy, precision, recall, F1 and specificity to the counts."""
    count_exprs = [
        "tp + fp + fn + tn AS n",
        "tp + fn AS n_positive",
        "fp + tn AS n_negative",
    ]
    return counts_df.selectExpr(
        "*", *count_exprs, *(f"{rate} AS {name}" for name, rate in RATES.items())
    )


def with_best_fold(
    per_fold_df: DataFrame, by: Sequence[str] = (), metric: str = "f1"
) -> DataFrame:
    """Add ``is_best_fold`` to flag each group's fold with the highest metric. Ties go to the lowest fold number."""
    window = Window.partitionBy(*by).orderBy(desc(metric), "fold")
    return per_fold_df.withColumn("is_best_fold", row_number().over(window) == 1)


def confusion_matrix(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts to four rows per group, each with its ``percent`` of the actual class."""
    stack_args = ", ".join(
        f"{actual}, {predicted}, {cell}"
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return counts_df.selectExpr(
        *by, *CONFUSION_CELLS, f"stack(4, {stack_args}) AS (actual, predicted, n)"
    ).selectExpr(
        *by,
        "actual",
        "predicted",
        "n",
        "try_divide(100D * n, if(actual = 1, tp + fn, fp + tn)) AS percent",
    )


def confusion_across_folds(
    fold_counts_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Average each group's confusion matrix across folds in two ways, which differ when folds are unequal.

    ``fold_mean_percent`` normalizes each fold and then averages; ``pooled_percent`` sums and then normalizes.
    """
    cells_df = (
        confusion_matrix(fold_counts_df, by)
        .groupBy(*by, "actual", "predicted")
        .agg(
            expr("avg(n) AS mean_count"),
            expr("avg(percent) AS fold_mean_percent"),
            expr("100D * sum(n) AS pooled"),
        )
    )
    class_size = F.sum("pooled").over(Window.partitionBy(*by, "actual")) / 100
    return cells_df.withColumn("pooled_percent", try_divide("pooled", class_size)).drop(
        "pooled"
    )


def classification_report(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support per class, with their macro and support-weighted averages."""

    def build_class_metrics(
        true_positives: str, false_positives: str, false_negatives: str
    ) -> list[str]:
        return [
            safe_divide(true_positives, f"{true_positives} + {false_positives}"),
            safe_divide(true_positives, f"{true_positives} + {false_negatives}"),
            safe_divide(f"2 * {true_positives}", f"2 * {true_positives} + fp + fn"),
        ]

    n = "tp + fp + fn + tn"
    negative = build_class_metrics("tn", "fn", "fp")
    positive = build_class_metrics("tp", "fp", "fn")
    entries = {
        "0": [*negative, "tn + fp"],
        "1": [*positive, "tp + fn"],
        "macro avg": [*(f"({a} + {b}) / 2" for a, b in zip(negative, positive)), n],
        "weighted avg": [
            *(
                safe_divide(f"{a} * (tn + fp) + {b} * (tp + fn)", n)
                for a, b in zip(negative, positive)
            ),
            n,
        ],
    }
    stack_args = ", ".join(
        f"'{entry}', {', '.join(metric_exprs)}"
        for entry, metric_exprs in entries.items()
    )
    return counts_df.selectExpr(
        *by,
        f"stack(4, {stack_args}) AS (entry, precision, recall, f1, support)",
        f"{RATES['accuracy']} AS accuracy",
    )


def _aggregate_pairwise_wins(
    counts_df: DataFrame, by: Sequence[str], order_column: str, row_wins_sql: str
) -> DataFrame:
    """Sum each group's counts and ``wins``: wins within each row, plus earlier positives over later negatives."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        counts_df.withColumn("above", F.sum(expr("tp + fn")).over(preceding_window))
        .groupBy(*by)
        .agg(
            *(expr(f"coalesce(sum({cell}), 0) AS {cell}") for cell in CONFUSION_CELLS),
            expr(f"sum({row_wins_sql} + double(fp + tn) * coalesce(above, 0)) AS wins"),
        )
    )


@dataclass(frozen=True)
class ScoreCounts:
    """Confusion counts per group and distinct ``score``, with their ordering by descending score.

    Tied scores are aggregated before sorting, so even a heavily repeated score takes only one row.
    """

    counts: DataFrame
    order: RangedOrder

    @classmethod
    def of(
        cls,
        scored_df: DataFrame,
        by: Sequence[str] = (),
        spread_like: DataFrame | None = None,
    ) -> "ScoreCounts":
        """Build single-use counts. ``spread_like`` is a cheaper DataFrame with similar scores, for range boundaries."""
        order = RangedOrder.by_value(
            scored_df if spread_like is None else spread_like, by, "-score"
        )
        return cls(confusion_counts(scored_df, [*by, "score"]), order)

    @classmethod
    def stored(cls, scored_df: DataFrame, by: Sequence[str] = ()) -> "ScoreCounts":
        """Build materialized counts so that multiple curves and areas share a single scan of the input."""
        counts_df = materialize(confusion_counts(scored_df, [*by, "score"]))
        return cls(counts_df, RangedOrder.by_value(counts_df, by, "-score"))

    def metrics(self) -> DataFrame:
        """Compute the confusion counts, their rates and the exact ``roc_auc`` per group.

        ROC AUC is the fraction of (positive, negative) pairs in which the positive scores higher (a win), with
        ties counting as half. It is null unless both classes are present. Wins are counted within each score
        range and then across ranges, which avoids sorting a whole group in a single task.
        """
        by = self.order.by
        per_score_df = self.order.with_range(self.counts)
        tie_credit = "0.5D * (tp + fn) * (fp + tn)"
        if self.order.range_no is None:
            totals_df = _aggregate_pairwise_wins(per_score_df, by, "_key", tie_credit)
        else:
            per_range_df = _aggregate_pairwise_wins(
                per_score_df, [*by, "_range"], "_key", tie_credit
            )
            totals_df = _aggregate_pairwise_wins(per_range_df, by, "_range", "wins")
        roc_auc = expr("try_divide(wins, double(n_positive) * n_negative)")
        return with_rates(totals_df).withColumn("roc_auc", roc_auc).drop("wins")


def binary_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `ScoreCounts.metrics` for scored rows. Scans the input twice."""
    return ScoreCounts.of(scored_df, by).metrics()


def approx_roc_auc(
    scored_df: DataFrame, by: Sequence[str] = (), max_error: float = 0.002
) -> DataFrame:
    """Approximate ROC AUC to within ``max_error``, using one aggregation over the input and without sorting it.

    Each class's scores are replaced by evenly spaced quantiles from a sketch. This shifts each class's CDF,
    and therefore the area, by less than half of ``max_error``, regardless of ties.
    """
    n_quantiles = int(np.ceil(2 / max_error))
    probabilities = double_array_sql((np.arange(n_quantiles) + 0.5) / n_quantiles)
    sketches_df = scored_df.groupBy(*by, "label").agg(
        expr("count(*) AS size"),
        expr(f"approx_percentile(score, {probabilities}, {5 * n_quantiles}) AS scores"),
    )
    per_score_df = (
        sketches_df.selectExpr(*by, "label", "size", "explode(scores) AS score")
        .groupBy(*by, "score")
        .agg(
            expr("sum(label) AS positives"),
            expr("sum(1 - label) AS negatives"),
            expr("max(label * size) AS n_positive"),
            expr("max((1 - label) * size) AS n_negative"),
        )
    )
    cumulative_window = Window.partitionBy(*by).orderBy(desc("score"))
    return (
        per_score_df.withColumn("reached", F.sum("positives").over(cumulative_window))
        .groupBy(*by)
        .agg(
            expr("max(n_positive) AS n_positive"),
            expr("max(n_negative) AS n_negative"),
            expr(
                "try_divide(sum(negatives * (reached - 0.5D * positives)), sum(positives) * sum(negatives)) roc_auc"
            ),
        )
    )


def summarize_folds(
    per_fold_df: DataFrame, by: Sequence[str] = (), metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute the mean and population std per group and ``metric`` over the ``n_folds`` folds where it is non-null."""
    return summarize_metric_values(
        per_fold_df.unpivot(list(by), list(metrics), "metric", "value"), by
    )


def summarize_metric_values(values_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Like `summarize_folds`, but for long-format input with one ``value`` per fold and ``metric``."""
    return values_df.groupBy(*by, "metric").agg(
        expr("count(value) AS n_folds"),
        expr("avg(value) AS mean"),
        expr("stddev_pop(value) AS std"),
    )
