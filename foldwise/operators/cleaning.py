"""Validate and clean source tables for profiling and modelling."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegralType, NumericType

from foldwise.functions.values import finite_or_null, number, quoted
from foldwise.layout import Layout


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def select_numeric(df: DataFrame) -> DataFrame:
    """Select only the numeric columns."""
    return df.select(*map(quoted, get_numeric_columns(df)))


def validate_layout(df: DataFrame, layout: Layout, *, needs_label: bool = True) -> None:
    """Raise ``ValueError`` if the layout's id, feature or label columns are missing or have the wrong type."""
    required = {
        "label": [layout.label] if needs_label else [],
        "feature": layout.features,
        "id": [layout.id_column],
    }
    for role, names in required.items():
        for name in names:
            if name not in df.columns:
                raise ValueError(
                    f"{role} column {name!r} not found; available columns: {', '.join(df.columns)}"
                )
            data_type = df.schema[name].dataType
            if not isinstance(data_type, IntegralType if role == "id" else NumericType):
                expected = "an integer" if role == "id" else "numeric"
                raise ValueError(
                    f"{role} column {name!r} must be {expected}, not {data_type.simpleString()}"
                )


def sentinel_to_null(
    df: DataFrame, columns: Sequence[str], sentinel: float = 0
) -> DataFrame:
    """Replace a missing-value sentinel with null in the given columns."""
    return df.withColumns(
        {
            name: F.expr(f"nullif({quoted(name)}, {number(sentinel)})")
            for name in columns
        }
    )


def non_finite_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given columns to double and replace NaN and infinite values with null."""
    return df.withColumns(
        {name: F.expr(finite_or_null(quoted(name))) for name in columns}
    )


def invalid_to_null(df: DataFrame, layout: Layout) -> DataFrame:
    """Replace missing feature values and labels other than 0 or 1 with null. No rows or columns are dropped."""
    column_exprs = {}
    for name in layout.features:
        expr = finite_or_null(quoted(name))
        column_exprs[name] = (
            f"if({quoted(name)} = 0, null, {expr})"
            if name in layout.zero_is_missing
            else expr
        )
    if layout.label in df.columns:
        column_exprs[layout.label] = (
            f"CASE {quoted(layout.label)} WHEN 0 THEN 0 WHEN 1 THEN 1 END"
        )
    return df.withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})


def clean_table(df: DataFrame, layout: Layout) -> DataFrame:
    """Validate and select the id, features and label under their original names, with missing values as null."""
    validate_layout(df, layout)
    return invalid_to_null(df, layout).select(
        quoted(layout.id_column), *map(quoted, layout.measured)
    )


def get_feature_rows(
    df: DataFrame, layout: Layout, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_id``, ``label`` and cleaned features for every row. The label column is optional for scoring."""
    validate_layout(df, layout, needs_label=False)
    label = quoted(layout.label) if layout.label in df.columns else "int(null)"
    return invalid_to_null(df, layout).selectExpr(
        f"bigint({quoted(layout.id_column)}) AS row_id",
        f"{label} AS label",
        *map(quoted, (*layout.features, *keep_columns)),
    )


def get_labeled_rows(
    df: DataFrame, layout: Layout, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the rows usable for training: the output of `get_feature_rows` where the label is 0 or 1."""
    validate_layout(df, layout)
    return get_feature_rows(
        df.filter(f"{quoted(layout.label)} IN (0, 1)"), layout, keep_columns
    )


def get_raw_labeled_rows(df: DataFrame, layout: Layout) -> DataFrame:
    """Like `get_labeled_rows`, but keep zeros and fill null or non-finite feature values with 0."""
    labeled_df = get_labeled_rows(df, replace(layout, zero_is_missing=()))
    return labeled_df.withColumns(
        {name: F.expr(f"coalesce({quoted(name)}, 0D)") for name in layout.features}
    )


def restore_column_names(df: DataFrame, layout: Layout) -> DataFrame:
    """Rename ``row_id`` and ``label`` back to their names in the source table."""
    return df.withColumnsRenamed({"row_id": layout.id_column, "label": layout.label})


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of the given columns."""
    return df.dropna(subset=[quoted(name) for name in columns])


def outer_join_tables(
    left: DataFrame, right: DataFrame, join_key: str, source_names: tuple[str, str]
) -> DataFrame:
    """Full outer join two tables on ``join_key``.

    ``found_in`` is 'both' for matched rows; otherwise it is the source table's name from ``source_names``.
    """
    joined_df = left.withColumn("_left", lit(source_names[0])).join(
        right.withColumn("_right", lit(source_names[1])), join_key, "full"
    )
    found_in = F.expr(
        "if(_left IS NOT NULL AND _right IS NOT NULL, 'both', coalesce(_left, _right))"
    )
    return joined_df.withColumn("found_in", found_in).drop("_left", "_right")
