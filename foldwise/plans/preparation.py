"""Jobs that profile raw data and write the cleaned tables used by the studies."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from foldwise.functions.values import quoted
from foldwise.layout import Layout
from foldwise.operators.chain import Step
from foldwise.operators.cleaning import (
    validate_layout,
    clean_table,
    non_finite_to_null,
    get_labeled_rows,
    restore_column_names,
)
from foldwise.operators.distribution import BOX_COLUMNS, SUMMARY_COLUMNS, Distributions
from foldwise.operators.normality import qq_points, shapiro_wilk
from foldwise.operators.profile import (
    class_counts,
    class_distribution,
    class_shares,
    correlation_matrix,
    overview,
    aggregate_per_column,
    preview,
)
from foldwise.operators.scaling import impute_median_and_standardize
from foldwise.operators.splits import stratified_split
from foldwise.operators.summaries import union_named_tables
from foldwise.plans.comparison import IMPUTERS, compare_imputers
from foldwise.plans.search import Folds
from foldwise.runtime import run_concurrently, materialize, spread
from foldwise.sources.exports import (
    get_accepted_rows,
    validate_lines_and_headers,
    get_rejected_lines,
)
from foldwise.sources.reports import Output, write_report, write_table
from foldwise.sources.tables import create_small_df


def clean_export(lines: DataFrame, layout: Layout, output: str) -> DataFrame:
    """Validate raw CSV exports, write the accepted lines as a cleaned CSV table and return it as written.

    Rejected lines, including every line of a file with an invalid header, go to ``quarantine`` with a reason.
    """
    validated_df = materialize(validate_lines_and_headers(lines, layout))
    tables = {
        "cleaned.csv": get_accepted_rows(validated_df, layout),
        "quarantine": get_rejected_lines(validated_df),
    }
    return write_report(lines.sparkSession, output, tables)["cleaned.csv"]


def _build_distribution_tables(distributions: Distributions) -> dict[str, Output]:
    """Build the tables for each column's histogram, box plot, Q-Q plot and normality test."""
    return {
        "histogram_bins": distributions.histogram(),
        "density_curves": distributions.density(),
        "box_stats": distributions.box_stats().select("column_name", *BOX_COLUMNS),
        "qq_points": partial(qq_points, distributions.values),
        "shapiro_wilk": shapiro_wilk(distributions.values),
    }


def profile_and_clean(
    table: DataFrame,
    layout: Layout,
    output: str,
    imputers: Mapping[str, Step] = IMPUTERS,
) -> DataFrame:
    """Write the cleaned table with its full profile, and return one row of statistics per column.

    The profile covers shape, first rows, correlations, distributions, normality, a comparison of imputers and
    the class balance of a holdout split. Outliers are reported but not removed.
    """
    cleaned_df = clean_table(table, layout)
    distributions = Distributions.of(cleaned_df, layout.measured)
    zero_counts_df = aggregate_per_column(
        table,
        [],
        {name: f"count_if({quoted(name)} = 0) AS n_zero" for name in layout.measured},
    )
    profile_df = zero_counts_df.join(distributions.box_stats(), "column_name")
    split_df = stratified_split(
        get_labeled_rows(table, layout).select("row_id", "label")
    )
    tables = {
        "imputers": partial(compare_imputers, table, layout, imputers),
        "profile": profile_df.select(
            "column_name", "n_zero", "n_missing", *SUMMARY_COLUMNS, "n_outliers"
        ),
        "cleaned.csv": cleaned_df,
        "column_overview": overview(table),
        "first_rows": preview(table, layout.id_column),
        "correlation_matrix": correlation_matrix(cleaned_df, layout.measured),
        "split_balance": restore_column_names(
            class_distribution(split_df, ["split"]), layout
        ),
        **_build_distribution_tables(distributions),
    }
    return write_report(table.sparkSession, output, tables)["profile"]


def get_cleaning_stages(table: DataFrame, layout: Layout) -> dict[str, DataFrame]:
    """Return the table before and after cleaning. The 'raw' stage retains invalid zeros and invalid labels."""
    validate_layout(table, layout)
    return {
        "raw": non_finite_to_null(table, layout.measured),
        "cleaned": clean_table(table, layout),
    }


def compute_stage_distributions(
    table: DataFrame, layout: Layout
) -> dict[str, Distributions]:
    """Compute the column distributions for both stages from `get_cleaning_stages`."""
    stages = get_cleaning_stages(table, layout)
    jobs = [
        partial(Distributions.of, stage_df, layout.measured)
        for stage_df in stages.values()
    ]
    return dict(zip(stages, run_concurrently(table.sparkSession, jobs)))


def count_outliers(stage_distributions: dict[str, Distributions]) -> DataFrame:
    """Count the values and the outliers (values outside the box plot fences) per ``stage`` and column."""
    box_stats_df = union_named_tables(
        {name: dist.box_stats() for name, dist in stage_distributions.items()}, "stage"
    )
    return box_stats_df.select("stage", "column_name", "n", "n_outliers")


def write_holdout_files(
    table: DataFrame, layout: Layout, output: str, test_size: float = 0.2
) -> DataFrame:
    """Profile a raw table, and write its cleaned, labelled rows as stratified train and test CSV tables.

    Rows without a valid label are written to ``unlabelled``. Returns the class balance of the written files.
    """
    distributions = compute_stage_distributions(table, layout)
    split_df = restore_column_names(
        materialize(stratified_split(get_labeled_rows(table, layout), test_size)),
        layout,
    )
    columns = [quoted(name) for name in (layout.id_column, *layout.measured)]
    stages = get_cleaning_stages(spread(table), layout)
    correlations = {
        name: correlation_matrix(stage_df, layout.measured)
        for name, stage_df in stages.items()
    }
    tables = {
        "train.csv": split_df.filter("split = 'train'").select(*columns),
        "test.csv": split_df.filter("split = 'test'").select(*columns),
        "unlabelled": table.filter(f"({quoted(layout.label)} IN (0, 1)) IS NOT TRUE"),
        "correlation_matrix": union_named_tables(correlations, "stage"),
        "outlier_counts": count_outliers(distributions),
        "raw/summary": distributions["raw"].summary,
        **{
            f"raw/{name}": result
            for name, result in _build_distribution_tables(distributions["raw"]).items()
        },
    }
    written_tables = write_report(table.sparkSession, output, tables)
    labels_by_split = {
        name: written_tables[f"{name}.csv"].selectExpr(
            f"{quoted(layout.label)} AS label"
        )
        for name in ("train", "test")
    }
    counts_df = union_named_tables(
        {name: class_counts(labels_df) for name, labels_df in labels_by_split.items()},
        "split",
    )
    totals_df = (
        counts_df.rollup("split")
        .sum()
        .toDF(*counts_df.columns)
        .fillna("all", ["split"])
    )
    return write_table(
        restore_column_names(class_shares(totals_df, ["split"]), layout),
        output,
        "class_balance",
    )


def summarize_preprocessing_by_fold(folds: Folds) -> DataFrame:
    """Return the training median, mean and standard deviation per fold and feature, along with the test mean
    after imputing and scaling with those values. Statistics over empty sets are null.
    """
    spark = folds.assigned.sparkSession
    design = folds.design
    features = folds.prepared.features
    prepared = folds.prepare(impute_median_and_standardize).prepared
    counts_sql = "count_if(is_train) AS n_train, count_if(NOT is_train) AS n_test"
    agg_exprs = {
        name: f"{counts_sql}, avg(if(is_train, null, {quoted(name)})) AS test_mean"
        for name in features
    }
    scaled_stats_df = aggregate_per_column(
        prepared.rows, ["fit"], agg_exprs
    ).withColumnRenamed("column_name", "feature")
    fit_feature_pairs = [
        (design.refit_no(fold), name) for fold in design.test_folds for name in features
    ]
    summary_df = create_small_df(spark, fit_feature_pairs, "fit int, feature string")
    for stats_df in (scaled_stats_df, prepared.steps[-1].statistics(spark)):
        summary_df = summary_df.join(broadcast(stats_df), ["fit", "feature"], "left")
    columns = [
        "fold",
        "feature",
        "n_train",
        "n_test",
        "fill",
        "center",
        "spread",
        "test_mean",
    ]
    return (
        design.with_fold(summary_df)
        .fillna(0, ["n_train", "n_test", "fill"])
        .select(*columns)
    )
