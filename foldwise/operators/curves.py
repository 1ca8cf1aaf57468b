"""Compute ROC and precision-recall curves of scored rows as DataFrames.

Each distinct score is a threshold, and rows scoring at or above it are predicted positive. One curve is computed
per group in the score counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

from foldwise.operators.metrics import ScoreCounts

_INCREMENT_COLUMNS = {"tp": "positives", "fp": "negatives"}


def _get_score_increments(scores: ScoreCounts) -> DataFrame:
    return scores.counts.selectExpr(
        *scores.order.by, "score", "tp + fn AS positives", "fp + tn AS negatives"
    )


def _prepend_start_point(points_df: DataFrame) -> DataFrame:
    """Add ``point_no`` and prepend a starting point numbered 0 to each curve."""
    return points_df.selectExpr(
        "*",
        "explode(if(point_so_far = 1, array(0L, 1L), array(point_so_far))) AS point_no",
    )


def threshold_counts(scores: ScoreCounts) -> DataFrame:
    """Return the ``positives`` and ``negatives`` at each distinct ``score``, along with ``tp``, ``fp``, ``fn`` and
    ``tn`` using that score as the threshold."""
    return scores.order.running_sums(
        _get_score_increments(scores), _INCREMENT_COLUMNS
    ).selectExpr(
        *scores.order.by,
        "score",
        "positives",
        "negatives",
        "tp_so_far AS tp",
        "fp_so_far AS fp",
        "tp_total - tp_so_far AS fn",
        "fp_total - fp_so_far AS tn",
    )


def roc_curve(scores: ScoreCounts, *, drop_intermediate: bool = True) -> DataFrame:
    """Compute FPR and TPR per threshold, starting at the origin. A rate is null if its class is absent.

    ``drop_intermediate`` drops interior points whose incoming and outgoing increments are equal.
    """
    increments_df = _get_score_increments(scores)
    keep_condition = "true"
    if drop_intermediate:
        increments_df = scores.order.look_ahead(
            increments_df, ["positives", "negatives"]
        )
        keep_condition = "is_first OR NOT (positives <=> next_positives AND negatives <=> next_negatives)"
    points_df = scores.order.running_sums(
        increments_df, {**_INCREMENT_COLUMNS, "point": f"int({keep_condition})"}
    ).filter(keep_condition)
    return _prepend_start_point(points_df).selectExpr(
        *scores.order.by,
        "point_no",
        "if(point_no = 0, null, score) AS threshold",
        "try_divide(if(point_no = 0, 0, fp_so_far), fp_total) AS fpr",
        "try_divide(if(point_no = 0, 0, tp_so_far), tp_total) AS tpr",
    )


def pr_curve(scores: ScoreCounts) -> DataFrame:
    """Compute precision and recall per threshold, from recall 0 and precision 1. Omits groups without positives."""
    points_df = scores.order.running_sums(
        _get_score_increments(scores), {**_INCREMENT_COLUMNS, "point": "1"}
    ).filter("tp_total > 0")
    return _prepend_start_point(points_df).selectExpr(
        *scores.order.by,
        "point_no",
        "if(point_no = 0, null, score) AS threshold",
        "if(point_no = 0, 1D, tp_so_far / (tp_so_far + fp_so_far)) AS precision",
        "if(point_no = 0, 0D, tp_so_far / tp_total) AS recall",
    )


def pr_areas(scores: ScoreCounts, baseline_by: Sequence[str] = ()) -> DataFrame:
    """Compute the area under each precision-recall curve and its no-skill baseline.

    ``average_precision`` is the step-wise sum and ``pr_auc`` uses the trapezoidal rule; both are null without
    positives. ``no_skill_rate`` is the positive rate pooled over all curves with the same ``baseline_by`` values.
    """
    preceding_count = "tp_so_far + fp_so_far - positives - negatives"
    points_df = scores.order.running_sums(
        _get_score_increments(scores), _INCREMENT_COLUMNS
    ).selectExpr(
        "*",
        "tp_so_far / (tp_so_far + fp_so_far) AS precision",
        f"coalesce(try_divide(tp_so_far - positives, {preceding_count}), 1D) AS precision_before",
    )
    areas_df = points_df.groupBy(*scores.order.by).agg(
        expr("sum(positives + negatives) AS n"),
        expr("sum(positives) AS n_positive"),
        expr(
            "try_divide(sum(positives * precision), sum(positives)) AS average_precision"
        ),
        expr(
            "try_divide(sum(positives * (precision + precision_before) / 2), sum(positives)) AS pr_auc"
        ),
    )
    window = Window.partitionBy(*baseline_by)
    return areas_df.withColumn(
        "no_skill_rate",
        try_divide(F.sum("n_positive").over(window), F.sum("n").over(window)),
    )


def interpolate_roc(scores: ScoreCounts, n_points: int = 100) -> DataFrame:
    """The height ``tpr`` of each two-class ROC curve at evenly spaced ``fpr``; on a vertical step, the highest.

    Each segment emits the grid points that it spans. They are found in integers, so none is lost to rounding.
    """
    last_index = n_points - 1
    segments_df = (
        scores.order.running_sums(_get_score_increments(scores), _INCREMENT_COLUMNS)
        .filter("tp_total > 0 AND fp_total > 0")
        .selectExpr(
            "*",
            f"(fp_so_far - negatives) * {last_index} AS start",
            "nullif(fp_total, 0) AS width",
        )
        .selectExpr(
            "*",
            "int((start + width - 1) div width) AS first_point",
            f"int((fp_so_far * {last_index} + width - 1) div width)"
            " - int(tp_so_far < tp_total OR fp_so_far < fp_total) AS last_point",
        )
        .filter("first_point <= last_point")
    )
    interpolated_tp = f"tp_so_far - positives + positives * ((point_no * fp_total - start) / (negatives * {last_index}))"
    return segments_df.selectExpr(
        "*", "explode(sequence(first_point, last_point)) AS point_no"
    ).selectExpr(
        *scores.order.by,
        "point_no",
        f"point_no / {last_index} AS fpr",
        f"if(point_no = {last_index}, 1D, ({interpolated_tp}) / tp_total) AS tpr",
    )


def mean_roc(interpolated_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the pointwise mean and population std of curves on a shared grid. ``pinned_mean_tpr`` starts at 0."""
    means_df = interpolated_df.groupBy(*by, "point_no", "fpr").agg(
        expr("count(*) AS n_folds"),
        expr("avg(tpr) AS mean_tpr"),
        expr("stddev_pop(tpr) AS std_tpr"),
    )
    return means_df.withColumn(
        "pinned_mean_tpr", expr("if(point_no = 0, 0D, mean_tpr)")
    )
