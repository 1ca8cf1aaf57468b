"""Queries that split, weight and sample labeled rows."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.layout import COHORT_LAYOUT, FEATURES, SCREENINGS_LAYOUT
from foldwise.operators import background, rebalancing, splits
from foldwise.operators.chain import prepare
from foldwise.operators.cleaning import get_labeled_rows, restore_column_names
from foldwise.operators.scaling import impute_median
from foldwise.operators.summaries import union_named_tables
from foldwise.queries.inputs import (
    load_labeled_screenings,
    load_labeled_subjects,
    standardized,
)
from foldwise.runtime import materialize, scratch_path
from foldwise.sources.reports import write_table
from foldwise.sources.tables import read_table


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_labeled_screenings(spark, data_dir).select("row_id", "label")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a shuffled, stratified 80/20 train/test split of the screenings with exact class counts."""
    return restore_column_names(
        splits.stratified_split(_load_labels(spark, data_dir)), SCREENINGS_LAYOUT
    )


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the screenings to five shuffled, stratified folds."""
    return restore_column_names(
        splits.stratified_kfold(_load_labels(spark, data_dir)), SCREENINGS_LAYOUT
    )


def ordered_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the screenings to five unshuffled folds, splitting each class into contiguous blocks in ID order."""
    return restore_column_names(
        splits.stratified_kfold(_load_labels(spark, data_dir), shuffle=False),
        SCREENINGS_LAYOUT,
    )


def fold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned screenings tagged as 'train' or 'test' for the first unshuffled fold."""
    folds_df = materialize(
        splits.stratified_kfold(load_labeled_screenings(spark, data_dir), shuffle=False)
    )
    train_test_df = union_named_tables(
        {part: splits.get_fold_rows(folds_df, 1, part) for part in ("train", "test")},
        "part",
    )
    return restore_column_names(
        train_test_df.select("part", "row_id", *FEATURES, "label"), SCREENINGS_LAYOUT
    )


def nested_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five outer folds, then split each outer training set into five inner folds."""
    nested_folds_df = splits.assign_nested_folds(_load_labels(spark, data_dir))
    return restore_column_names(
        nested_folds_df.select("row_id", "outer_fold", "label", "role", "inner_fold"),
        SCREENINGS_LAYOUT,
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample weights that give both classes the same total weight, overall and within each site."""
    labeled_df = get_labeled_rows(
        read_table(spark, data_dir, "screenings"), SCREENINGS_LAYOUT, ["site_id"]
    )
    weighted_df = rebalancing.with_balanced_weights(
        rebalancing.with_balanced_weights(labeled_df), ["site_id"], "site_weight"
    )
    return restore_column_names(
        weighted_df.select("row_id", "label", "weight", "site_weight"),
        SCREENINGS_LAYOUT,
    )


def smote_balanced_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the cohort with SMOTE and return all imputed training rows plus the flagged synthetic rows."""
    imputed_df = prepare(
        load_labeled_subjects(spark, data_dir), FEATURES, impute_median
    ).rows
    return restore_column_names(
        rebalancing.smote(imputed_df, FEATURES).balanced(imputed_df).drop("fit"),
        COHORT_LAYOUT,
    )


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the balanced cohort and return its synthetic rows, each with the IDs of the two rows it interpolates."""
    balanced_df = write_table(
        smote_balanced_table(spark, data_dir), scratch_path(spark, "smote"), "balanced"
    )
    return balanced_df.filter("is_synthetic").select(
        "synthetic_no", "base_id", "neighbor_id", "gap", *COHORT_LAYOUT.measured
    )


def background_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 100 labeled screenings."""
    sample_df = background.background_sample(load_labeled_screenings(spark, data_dir))
    return restore_column_names(
        sample_df.select("draw_no", "row_id", *FEATURES), SCREENINGS_LAYOUT
    )


def background_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the standardized, labeled screenings as 30 weighted k-means centroids."""
    centroids_df = background.background_kmeans(
        standardized(load_labeled_screenings(spark, data_dir)).rows, FEATURES
    )
    return centroids_df.withColumnRenamed("share", "weight").drop("fit")
