"""Metrics, curves and rankings computed from the logs and saved outputs of earlier cross-validation runs."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.values import finite_or_null
from foldwise.operators import curves, metrics, selection
from foldwise.operators.cleaning import (
    outer_join_tables,
    non_finite_to_null,
    sentinel_to_null,
)
from foldwise.plans import evaluation
from foldwise.runtime import scratch_path
from foldwise.sources import logs
from foldwise.sources.logs import FOLD_KEY, SEARCH_KEY
from foldwise.sources.reports import write_table
from foldwise.sources.tables import read_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.get_unique_valid_scores(read_table(spark, data_dir, "fold_scores"))


def _load_score_counts(spark: SparkSession, data_dir: str) -> metrics.ScoreCounts:
    return logs.fold_score_counts(read_table(spark, data_dir, "fold_scores"))


def _load_fold_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(_scores(spark, data_dir), FOLD_KEY)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's confusion matrix as counts and row percentages."""
    return metrics.confusion_matrix(
        _load_fold_confusion_counts(spark, data_dir), FOLD_KEY
    )


def confusion_across_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's average confusion matrix, both as the mean of fold percentages and from pooled counts."""
    return metrics.confusion_across_folds(
        _load_fold_confusion_counts(spark, data_dir), ["run_id"]
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy, precision, recall, F1 and specificity per fold, with each run's best fold flagged."""
    rates = metrics.with_rates(_load_fold_confusion_counts(spark, data_dir)).select(
        *FOLD_KEY, "n", *metrics.RATES
    )
    return metrics.with_best_fold(rates, ["run_id"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's per-class precision, recall, F1 and support, with macro and weighted averages."""
    return metrics.classification_report(
        _load_fold_confusion_counts(spark, data_dir), FOLD_KEY
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC AUC of each fold."""
    return (
        _load_score_counts(spark, data_dir)
        .metrics()
        .select(*FOLD_KEY, "n_positive", "n_negative", "roc_auc")
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's approximate ROC AUC pooled across folds, accurate to within 0.002."""
    return metrics.approx_roc_auc(_scores(spark, data_dir), ["run_id"])


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's mean and standard deviation across folds for six metrics, including specificity."""
    fold_metrics = _load_score_counts(spark, data_dir).metrics()
    return metrics.summarize_folds(
        fold_metrics, ["run_id"], [*metrics.METRICS, "specificity"]
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's exact ROC curve, with redundant points dropped."""
    return curves.roc_curve(_load_score_counts(spark, data_dir))


def interpolate_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each fold's ROC curve on a shared grid of 100 false positive rates."""
    return curves.interpolate_roc(_load_score_counts(spark, data_dir))


def mean_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's mean ROC curve and its standard deviation across folds. Also writes the per-fold curves."""
    fold_curves = write_table(
        interpolate_roc(spark, data_dir), scratch_path(spark, "roc"), "fold_curves"
    )
    return curves.mean_roc(fold_curves, ["run_id"])


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's exact precision-recall curve."""
    return curves.pr_curve(_load_score_counts(spark, data_dir))


def pr_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's average precision and trapezoidal PR AUC, with the run's no-skill baseline."""
    return curves.pr_areas(_load_score_counts(spark, data_dir), ["run_id"]).drop(
        "n", "n_positive"
    )


def site_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recall, precision and ROC AUC per run and site. Unmatched scores are grouped under a null ``site_id``."""
    score_log = read_table(spark, data_dir, "fold_scores")
    sites = read_table(spark, data_dir, "screenings").select("screening_id", "site_id")
    # After deduplication, a screening has at most one score per run and fold, so the join key is not skewed.
    scores = logs.get_unique_valid_scores(score_log).join(sites, "screening_id", "left")
    metrics_by_site = metrics.ScoreCounts.of(
        scores, ["run_id", "site_id"], spread_like=logs.filter_valid_scores(score_log)
    ).metrics()
    return metrics_by_site.select(
        "run_id", "site_id", "n", "n_positive", "recall", "precision", "roc_auc"
    )


def scores_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the logged scores with each screening's glucose and outcome."""
    scores = logs.deduplicate_scores(
        read_table(spark, data_dir, "fold_scores"), "score", "prediction"
    )
    screenings = sentinel_to_null(
        non_finite_to_null(read_table(spark, data_dir, "screenings"), ["glucose"]),
        ["glucose"],
    )
    return outer_join_tables(
        scores, screenings, "screening_id", ("scores", "screenings")
    ).selectExpr(
        "screening_id",
        *FOLD_KEY,
        "found_in",
        f"{finite_or_null('score')} AS score",
        "prediction",
        "glucose",
        "outcome",
    )


def _load_candidate_means(spark: SparkSession, data_dir: str) -> DataFrame:
    trials = logs.deduplicate_trials(read_table(spark, data_dir, "search_trials"))
    return selection.summarize_candidates(
        trials, SEARCH_KEY, describe=["model", "params"]
    )


def search_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five candidates of each logged grid search, ranked by mean inner-fold F1."""
    stat_columns = [
        f"{metric}_{stat}"
        for metric in ("f1", "recall", "precision")
        for stat in ("mean", "std")
    ]
    top_candidates = selection.leaderboard(
        _load_candidate_means(spark, data_dir), SEARCH_KEY, "f1", n=5
    )
    return top_candidates.select(
        *SEARCH_KEY, "place", "candidate_no", "params", "n_inner_folds", *stat_columns
    )


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged search's best candidate by recall, by F1 and by ROC AUC, with all inner-fold metric means."""
    best_candidates = selection.select_best_candidates(
        _load_candidate_means(spark, data_dir), SEARCH_KEY, ["recall", "f1", "roc_auc"]
    )
    mean_columns = [f"{metric}_mean" for metric in metrics.METRICS]
    return best_candidates.select(
        *SEARCH_KEY, "refit", "candidate_no", "model", "params", *mean_columns
    )


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logged runs' curves and confusion matrices, and return their comparison table."""
    score_log = read_table(spark, data_dir, "fold_scores")
    runs = read_table(spark, data_dir, "cv_runs")
    return evaluation.evaluation_report(
        score_log, runs, scratch_path(spark, "evaluation")
    )


def export_metric_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each logged run's wide-format summary to CSV, then read the summaries back and return them."""
    score_log = read_table(spark, data_dir, "fold_scores")
    runs = read_table(spark, data_dir, "cv_runs")
    return evaluation.export_metric_summaries(
        score_log, runs, scratch_path(spark, "summaries")
    )


def compare_metric_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the saved summaries into a long-format comparison table with display names."""
    summaries = [read_table(spark, data_dir, "metric_summaries")]
    return evaluation.compare_metric_summaries(
        summaries, scratch_path(spark, "comparison")
    )
