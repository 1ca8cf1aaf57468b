"""Queries that fit individual models on the large screenings table and score rows with stored models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from foldwise.layout import FEATURES, REFERRALS_LAYOUT, SCREENINGS_LAYOUT
from foldwise.models import calibration
from foldwise.models.base import Candidate
from foldwise.models.forest.model import ForestModel
from foldwise.models.stored import StoredLinearModels
from foldwise.operators.chain import Prepared, prepare
from foldwise.operators.cleaning import restore_column_names
from foldwise.operators.metrics import METRICS
from foldwise.operators.scaling import impute_median, impute_median_and_standardize
from foldwise.operators.splits import FoldDesign
from foldwise.plans import grids
from foldwise.plans.search import Folds, cross_validate, with_params
from foldwise.queries.inputs import (
    load_referrals,
    load_screenings,
    load_labeled_screenings,
    standardized,
)
from foldwise.runtime import spread
from foldwise.sources.logs import FOLD_KEY, get_unique_valid_margins
from foldwise.sources.tables import read_table


def _fit_linear_terms(
    spark: SparkSession, data_dir: str, grid: Sequence[Candidate]
) -> DataFrame:
    """Fit each candidate on the labeled screenings and return its terms, hyperparameters and scaling statistics."""
    train = standardized(load_labeled_screenings(spark, data_dir))
    terms_df = grid[0].fit_grid(spread(train.rows), FEATURES, grid).terms(spark)
    scaling_df = train.steps[0].statistics(spark).withColumnRenamed("feature", "term")
    return with_params(terms_df, grid).join(
        broadcast(scaling_df), ["fit", "term"], "left"
    )


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-weighted L2 logistic regression on the screenings and return its weights and preprocessing stats."""
    return _fit_linear_terms(spark, data_dir, [grids.DEFAULT_LOGISTIC]).select(
        "term", "fill", "center", "spread", "weight"
    )


def logistic_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L1 and L2 regularization paths by fitting 31 logistic regressions in shared passes over the data."""
    path_df = _fit_linear_terms(spark, data_dir, grids.LOGISTIC_PATH)
    return path_df.select("candidate_no", "term", "c", "penalty", "weight", "objective")


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-weighted linear SVM on the screenings and return its weights and final objective value."""
    return _fit_linear_terms(spark, data_dir, [grids.DEFAULT_SVM]).select(
        "term", "weight", "objective"
    )


def platt_calibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Platt scaling sigmoid that maps each logged run's out-of-fold margins to probabilities."""
    return calibration.platt_calibrate(
        get_unique_valid_margins(read_table(spark, data_dir, "fold_scores")), ["run_id"]
    )


def cross_validate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test metrics for an imputer, scaler and logistic regression on five unshuffled folds."""
    folds = Folds.of(
        load_labeled_screenings(spark, data_dir),
        FEATURES,
        FoldDesign(shuffle_outer=False),
    )
    metrics_df = cross_validate(
        folds.prepare(impute_median_and_standardize),
        grids.DEFAULT_LOGISTIC,
        train_scores=True,
    )
    return metrics_df.selectExpr("fold", "split", "n AS n_rows", "n_positive", *METRICS)


def _fit_screening_forest(
    spark: SparkSession, data_dir: str
) -> tuple[Prepared, ForestModel]:
    train = prepare(load_labeled_screenings(spark, data_dir), FEATURES, impute_median)
    return train, grids.DEFAULT_FOREST.fit(spread(train.rows), FEATURES)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-weighted random forest of 100 trees on the screenings and score the referrals."""
    train, forest = _fit_screening_forest(spark, data_dir)
    return restore_column_names(
        forest.predict(train.transform(load_referrals(spark, data_dir))),
        REFERRALS_LAYOUT,
    )


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of the forest used by `random_forest`, in the stored forest schema."""
    return _fit_screening_forest(spark, data_dir)[1].node_table().drop("fit")


def load_linear_models(spark: SparkSession, data_dir: str) -> StoredLinearModels:
    return StoredLinearModels.of(
        read_table(spark, data_dir, "linear_terms"), FOLD_KEY, FEATURES
    )


def load_forest(spark: SparkSession, data_dir: str) -> ForestModel:
    return ForestModel(FEATURES, read_table(spark, data_dir, "forest_nodes"))


def predict_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the referrals with every stored linear model, applying each model's stored preprocessing."""
    return restore_column_names(
        load_linear_models(spark, data_dir).predict(load_referrals(spark, data_dir)),
        REFERRALS_LAYOUT,
    )


def predict_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the screenings with the stored forest."""
    features_df = spread(load_screenings(spark, data_dir).drop("label"))
    return restore_column_names(
        load_forest(spark, data_dir).predict(features_df), SCREENINGS_LAYOUT
    )
