"""End-to-end jobs that run on a data directory and write reports to a new subdirectory of the shared directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from foldwise.layout import COHORT_LAYOUT, REFERRALS_LAYOUT, SCREENINGS_LAYOUT, Layout
from foldwise.plans import comparison, deployment, preparation, scorer_study, studies
from foldwise.runtime import scratch_path
from foldwise.sources.tables import read_table


def _run_on_cohort(
    job: Callable[[DataFrame, Layout, str], DataFrame],
    spark: SparkSession,
    data_dir: str,
) -> DataFrame:
    return job(
        read_table(spark, data_dir, "cohort"),
        COHORT_LAYOUT,
        scratch_path(spark, job.__name__),
    )


def profile_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the cohort, write its full profile and return per-column statistics."""
    return _run_on_cohort(preparation.profile_and_clean, spark, data_dir)


def write_holdout_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the screenings, write the train and test splits and return their class balance."""
    screenings = read_table(spark, data_dir, "screenings")
    return preparation.write_holdout_files(
        screenings, SCREENINGS_LAYOUT, scratch_path(spark, "holdout")
    )


def compare_imputers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four imputers by the cross-validated ROC AUC of a downstream logistic regression."""
    return comparison.compare_imputers(
        read_table(spark, data_dir, "cohort"), COHORT_LAYOUT
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: tune, compare and explain four classifier families with nested cross-validation."""
    return _run_on_cohort(comparison.compare_models, spark, data_dir)


def compare_models_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lightweight comparison of the four classifier families and return results per model and fold."""
    return _run_on_cohort(comparison.compare_models_median, spark, data_dir)


def explain_fold_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Shapley values for each tuned model family on its test folds."""
    return _run_on_cohort(comparison.explain_fold_models, spark, data_dir)


def deploy_final_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each family's final model on the cohort, save and reload it, then score and explain the referrals."""
    cohort, referrals = (
        read_table(spark, data_dir, name) for name in ("cohort", "referrals")
    )
    return deployment.deploy_final_models(
        cohort,
        COHORT_LAYOUT,
        referrals,
        REFERRALS_LAYOUT.id_column,
        scratch_path(spark, "final"),
    )


def deploy_fitted_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a pipeline on the cohort for each of the four imputers, save and reload it, then impute and score the referrals."""
    cohort, referrals = (
        read_table(spark, data_dir, name) for name in ("cohort", "referrals")
    )
    output = scratch_path(spark, "chains")
    return deployment.deploy_fitted_chains(
        cohort, COHORT_LAYOUT, referrals, REFERRALS_LAYOUT.id_column, output
    )


def tune_with_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions from k-NN models tuned on each of six metrics."""
    return _run_on_cohort(scorer_study.tune_with_scorers, spark, data_dir)


def pr_curve_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four tuned model families by area under the precision-recall curve."""
    return _run_on_cohort(comparison.pr_curve_study, spark, data_dir)


def logistic_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions from a tuned logistic regression."""
    return _run_on_cohort(studies.logistic_study, spark, data_dir)


def svm_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold margins and calibrated scores from a tuned linear SVM."""
    return _run_on_cohort(studies.svm_study, spark, data_dir)


def forest_holdout_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold and holdout scores from a tuned random forest."""
    return _run_on_cohort(studies.forest_holdout_study, spark, data_dir)


def forest_shap_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Shapley values for every out-of-fold score of a random forest tuned on ROC AUC."""
    return _run_on_cohort(studies.forest_shap_study, spark, data_dir)


def knn_smote_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions from a tuned k-NN model with SMOTE oversampling."""
    return _run_on_cohort(studies.knn_smote_study, spark, data_dir)


def knn_shap_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Shapley values on every test fold for a tuned k-NN model with oversampling."""
    return _run_on_cohort(studies.knn_shap_study, spark, data_dir)


def knn_auc_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions from a k-NN model on raw feature values, tuned on ROC AUC."""
    return _run_on_cohort(studies.knn_auc_study, spark, data_dir)


def knn_permutation_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by permutation importance for a tuned k-NN model."""
    return _run_on_cohort(studies.knn_permutation_study, spark, data_dir)
