"""Append-only streaming jobs with exactly-once output through Spark's transactional file sink."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foldwise.files import iter_completed_folders
from foldwise.functions.values import quoted
from foldwise.layout import Layout
from foldwise.models.linear import Logistic
from foldwise.models.stored import TERM_SCHEMA, linear_terms, restore_linear_model
from foldwise.operators.cleaning import (
    get_feature_rows,
    get_labeled_rows,
    restore_column_names,
)
from foldwise.operators.scaling import impute_median_and_standardize
from foldwise.plans.grids import DEFAULT_LOGISTIC
from foldwise.sources.exports import LINE_KEY, validate_lines, with_typed_fields
from foldwise.sources.reports import write_table
from foldwise.streaming.inbox import run_available_now


def _append(
    rows: DataFrame, output: str, table_name: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    path = f"{output}/{table_name}"
    run_available_now(
        rows.sparkSession,
        rows.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path),
        output,
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def clean_export_stream(lines: DataFrame, layout: Layout, output: str) -> DataFrame:
    """Clean a stream of CSV lines, handling late and duplicate lines, and return all rows accepted so far.

    Each line is validated independently, since its header may arrive later. The ``lines`` table has two partitions,
    written in one transaction: ``status=accepted``, and ``status=quarantined`` with each rejected line and its reason.
    """
    validated_df = with_typed_fields(validate_lines(lines, layout), layout).withColumns(
        {
            "line": expr("if(reason IS NULL, null, line)"),
            "status": expr("if(reason IS NULL, 'accepted', 'quarantined')"),
        }
    )
    stored_df = _append(validated_df, output, "lines", ("status",))
    return stored_df.filter("status = 'accepted'").select(
        *LINE_KEY, *map(quoted, layout.measured)
    )


def save_scoring_model(
    df: DataFrame, layout: Layout, output: str, candidate: Logistic = DEFAULT_LOGISTIC
) -> None:
    """Fit median imputation, scaling and a logistic regression, and save them as ``model`` unless it already exists.

    A restarted stream must keep using the model that scored its earlier rows.
    """
    spark = df.sparkSession
    if "model" in iter_completed_folders(spark, output):
        return
    train_df = get_labeled_rows(df, layout)
    scaler = impute_median_and_standardize(train_df, layout.features)
    fitted_grid = candidate.fit_grid(
        scaler.transform(train_df), layout.features, [candidate]
    )
    if not fitted_grid.objectives:
        raise ValueError("the training rows must hold both classes")
    write_table(
        linear_terms(spark, scaler, fitted_grid.choose({0: 0})), output, "model"
    )


def score_stream(
    rows: DataFrame, layout: Layout, output: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Score a stream with the model that `save_scoring_model` wrote to ``output``, and return all scores so far."""
    terms = rows.sparkSession.read.schema(TERM_SCHEMA).parquet(f"{output}/model")
    scaler, model = restore_linear_model(terms, layout.features)
    scored_df = model.predict(scaler.transform(get_feature_rows(rows, layout, keep)))
    return _append(
        restore_column_names(
            scored_df.select("row_id", *keep, "score", "prediction"), layout
        ),
        output,
        "scores",
    )
