"""Queries that profile the screenings before and after cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foldwise.layout import FEATURES, SCREENINGS_LAYOUT
from foldwise.operators import cleaning, distribution, normality, profile
from foldwise.operators.distribution import Distributions, ValueCounts
from foldwise.plans import preparation
from foldwise.runtime import scratch_path, spread
from foldwise.sources.reports import write_table
from foldwise.sources.tables import read_table

COLUMNS = SCREENINGS_LAYOUT.measured


def _load_raw_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "screenings")


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modeling table: cast features to double, replace sentinel zeros with nulls and validate the label."""
    return cleaning.clean_table(
        _load_raw_screenings(spark, data_dir), SCREENINGS_LAYOUT
    )


def labeled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned screenings that have a valid label and can be used for training."""
    labeled_df = cleaning.get_labeled_rows(
        _load_raw_screenings(spark, data_dir), SCREENINGS_LAYOUT
    )
    return cleaning.restore_column_names(
        labeled_df.select("row_id", *FEATURES, "label"), SCREENINGS_LAYOUT
    )


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the raw screenings."""
    return cleaning.select_numeric(_load_raw_screenings(spark, data_dir))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete cases: cleaned screenings with all eight features present."""
    return cleaning.drop_missing(sentinel_to_null(spark, data_dir), FEATURES)


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned screenings to CSV and return the rows read back from the output."""
    return write_table(
        sentinel_to_null(spark, data_dir),
        scratch_path(spark, "handover"),
        "screenings.csv",
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five screenings ordered by ID."""
    return profile.preview(
        _load_raw_screenings(spark, data_dir), SCREENINGS_LAYOUT.id_column
    )


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's shape and each column's data type and null or NaN count."""
    return profile.overview(_load_raw_screenings(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null or non-finite values and sentinel zeros for each feature that has missing values."""
    return profile.missing_counts(
        _load_raw_screenings(spark, data_dir), SCREENINGS_LAYOUT, only_missing=True
    )


def missing_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per site and feature to identify sites that never record a given measurement."""
    return profile.missing_counts(
        _load_raw_screenings(spark, data_dir), SCREENINGS_LAYOUT, ["site_id"]
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of the raw values. Sentinel zeros show up as a minimum of 0."""
    return distribution.describe(_load_raw_screenings(spark, data_dir), COLUMNS)


def describe_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of the cleaned features per site."""
    cleaned_df = cleaning.invalid_to_null(
        _load_raw_screenings(spark, data_dir), SCREENINGS_LAYOUT
    )
    return distribution.describe(cleaned_df, FEATURES, ["site_id"]).withColumnRenamed(
        "column_name", "feature"
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and proportions for the whole table (scope 'all') and for each site."""
    site_counts_df = profile.class_counts(
        cleaning.get_labeled_rows(
            _load_raw_screenings(spark, data_dir), SCREENINGS_LAYOUT, ["site_id"]
        ),
        ["site_id"],
    )
    total_counts_df = site_counts_df.selectExpr(
        "'all'", "null", "coalesce(sum(n_negative), 0)", "coalesce(sum(n_positive), 0)"
    )
    counts_df = site_counts_df.select(lit("site").alias("scope"), "*").union(
        total_counts_df
    )
    return cleaning.restore_column_names(
        profile.class_shares(counts_df, ["scope", "site_id"]), SCREENINGS_LAYOUT
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every pair of cleaned columns, using rows where both are non-null."""
    return profile.correlation_matrix(
        spread(sentinel_to_null(spark, data_dir)), COLUMNS
    )


def histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram for each cleaned column."""
    return Distributions.of(sentinel_to_null(spark, data_dir), COLUMNS).histogram()


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate for each cleaned column."""
    return Distributions.of(sentinel_to_null(spark, data_dir), COLUMNS).density()


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics (quartiles, IQR fences and whiskers) for each cleaned column."""
    box_stats_df = Distributions.of(
        sentinel_to_null(spark, data_dir), COLUMNS
    ).box_stats()
    return box_stats_df.select("column_name", *distribution.BOX_COLUMNS)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned values that fall outside their column's IQR fences."""
    return distribution.iqr_outliers(
        sentinel_to_null(spark, data_dir), COLUMNS, SCREENINGS_LAYOUT.id_column
    )


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers per column before and after cleaning to show how sentinel zeros mask outliers."""
    return preparation.count_outliers(
        preparation.compute_stage_distributions(
            _load_raw_screenings(spark, data_dir), SCREENINGS_LAYOUT
        )
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for each cleaned column, and the outliers based on the resulting IQR fences."""
    return distribution.approx_quartiles(sentinel_to_null(spark, data_dir), COLUMNS)


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points and the fitted line for each cleaned column."""
    return normality.qq_points(
        ValueCounts.of(sentinel_to_null(spark, data_dir), COLUMNS)
    )


def shapiro_wilk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk normality test on each cleaned column, without sampling."""
    return normality.shapiro_wilk(
        ValueCounts.of(sentinel_to_null(spark, data_dir), COLUMNS)
    )
