"""DuckDB SQL fragments shared by the other ``*_sql`` modules, written for readability rather than speed."""

from collections.abc import Sequence

from foldwise.layout import FEATURES, ZERO_IS_MISSING

COLUMNS = (*FEATURES, "outcome")


def expand_template(
    template: str, names: Sequence[str] = FEATURES, separator: str = ", "
) -> str:
    """Render the template once per name, substituting the name for ``#``, and join the results."""
    return separator.join(template.replace("#", name) for name in names)


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def cleaned_sql(table: str) -> str:
    """Build a subquery that replaces missing feature values and invalid outcomes with nulls."""
    feature_exprs = [
        f"nullif({finite_or_null(name)}, {0 if name in ZERO_IS_MISSING else 'NULL'}) AS {name}"
        for name in FEATURES
    ]
    return f"(SELECT * REPLACE ({', '.join(feature_exprs)}, if(outcome IN (0, 1), outcome, NULL) AS outcome) FROM {table})"


def labeled_sql(table: str) -> str:
    return f"(SELECT * FROM {cleaned_sql(table)} WHERE outcome IS NOT NULL)"


def cells(
    relation: str, id_columns: str = "", value_columns: Sequence[str] = COLUMNS
) -> str:
    """Unpivot to long format: the ``id_columns``, ``column_name`` and ``value`` (null unless finite)."""
    select_template = f"SELECT {id_columns and id_columns + ','} '#' AS column_name, {finite_or_null('#')} AS value FROM source"
    return f"(WITH source AS (SELECT * FROM {relation}) {expand_template(select_template, value_columns, ' UNION ALL ')})"


def ordered_folds_sql(table: str, id_column: str) -> str:
    """Split labeled rows into five unshuffled folds, assigning fold numbers round-robin and sorting them per class."""
    return f"""(
        WITH numbered AS (
            SELECT *, row_number() OVER (PARTITION BY outcome ORDER BY {id_column}) AS place,
                   (row_number() OVER (ORDER BY outcome, {id_column}) - 1) % 5 + 1 AS dealt
            FROM {labeled_sql(table)}),
        runs AS (
            SELECT outcome, dealt::INT AS fold, row_number() OVER (PARTITION BY outcome ORDER BY dealt) AS place
            FROM numbered)
        SELECT * EXCLUDE (place, dealt) FROM numbered JOIN runs USING (outcome, place))"""


def standardized(relation: str) -> str:
    """Median-impute and standardize the features of each ``fit`` using statistics from its ``is_train`` rows."""
    train_window = "FILTER (is_train) OVER (PARTITION BY fit)"
    imputed_sql = f"SELECT * REPLACE ({expand_template(f'coalesce(#, median(#) {train_window}, 0) AS #')}) FROM {relation}"
    scale_expr = f"if(min(#) {train_window} < max(#) {train_window}, stddev_pop(#) {train_window}, 1)"
    return f"(SELECT * REPLACE ({expand_template(f'(# - avg(#) {train_window}) / {scale_expr} AS #')}) FROM ({imputed_sql}))"


def metrics(predictions: str, group_by: str) -> str:
    """Compute confusion counts, classification metrics and ROC AUC per group. AUC uses the positive rows' midranks."""
    return f"""(
        SELECT {group_by}, count(*) AS n,
               count(*) FILTER (label = 1 AND prediction = 1) AS tp,
               count(*) FILTER (label = 0 AND prediction = 1) AS fp,
               count(*) FILTER (label = 1 AND prediction = 0) AS fn,
               count(*) FILTER (label = 0 AND prediction = 0) AS tn,
               tp + fn AS n_positive, fp + tn AS n_negative, (tp + tn) / n AS accuracy,
               coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
               coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
               coalesce(tn / nullif(tn + fp, 0), 0) AS specificity,
               (sum(midrank * label) - n_positive * (n_positive + 1) / 2)
                   / nullif(n_positive * n_negative, 0) AS roc_auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                            + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS midrank
              FROM {predictions})
        GROUP BY {group_by})"""
