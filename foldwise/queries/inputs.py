"""Shared helpers that load and prepare the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.layout import COHORT_LAYOUT, FEATURES, REFERRALS_LAYOUT, SCREENINGS_LAYOUT
from foldwise.operators.chain import Prepared, prepare
from foldwise.operators.cleaning import get_feature_rows, get_labeled_rows
from foldwise.operators.scaling import impute_median_and_standardize
from foldwise.sources.tables import read_table


def load_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_feature_rows(
        read_table(spark, data_dir, "screenings"), SCREENINGS_LAYOUT
    )


def load_labeled_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labeled_rows(
        read_table(spark, data_dir, "screenings"), SCREENINGS_LAYOUT
    )


def load_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_feature_rows(read_table(spark, data_dir, "cohort"), COHORT_LAYOUT)


def load_labeled_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labeled_rows(read_table(spark, data_dir, "cohort"), COHORT_LAYOUT)


def load_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the referrals to score, dropping the label to prevent target leakage."""
    return get_feature_rows(
        read_table(spark, data_dir, "referrals"), REFERRALS_LAYOUT
    ).drop("label")


def standardized(train_df: DataFrame, features: tuple[str, ...] = FEATURES) -> Prepared:
    """Impute missing values in the training rows with the median, then standardize the features."""
    return prepare(train_df, features, impute_median_and_standardize)
