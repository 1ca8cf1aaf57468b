"""Data profiling: a table's shape, missing values, class balance and correlations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from foldwise.functions.values import finite_or_null, quoted, string_array_sql
from foldwise.layout import Layout
from foldwise.operators.cleaning import get_numeric_columns


def get_name_at(names: Sequence[str], index_sql: str) -> Column:
    """Return a column that looks up ``names`` at the 0-based index given by a SQL expression."""
    return F.expr(f"get({string_array_sql(names)}, {index_sql})")


def aggregate_per_column(
    df: DataFrame, by: Sequence[str], agg_exprs: dict[str, str]
) -> DataFrame:
    """Return one row per group and ``column_name``, computed in a single aggregation over the wide table.

    ``agg_exprs`` maps each column name to a SQL select list of aggregates. All lists must use the same aliases.
    """
    structs = ", ".join(f"struct({aggregates})" for aggregates in agg_exprs.values())
    wide_df = df.groupBy(*by).agg(F.expr(f"array({structs}) AS _figures"))
    long_df = wide_df.selectExpr(*by, "posexplode(_figures) AS (_position, _figure)")
    return long_df.select(
        *by, get_name_at(agg_exprs, "_position").alias("column_name"), "_figure.*"
    )


def overview(df: DataFrame) -> DataFrame:
    """Return the table's shape, and each column's type and number of null or NaN values."""
    numeric_cols = get_numeric_columns(df)
    agg_exprs = {}
    for position, field in enumerate(df.schema):
        col_sql = quoted(field.name)
        nan_as_null_sql = (
            f"nanvl({col_sql}, null)"
            if isinstance(field.dataType, (DoubleType, FloatType))
            else col_sql
        )
        agg_exprs[field.name] = (
            f"{position} AS position, {field.name in numeric_cols} AS is_numeric, "
            f"count(*) AS n_rows, count({nan_as_null_sql}) AS n_present"
        )
    data_type_col = get_name_at([dtype for _, dtype in df.dtypes], "position")
    return (
        aggregate_per_column(df, [], agg_exprs)
        .withColumn("data_type", data_type_col)
        .selectExpr(
            "column_name",
            "position + 1 AS column_no",
            "data_type",
            "is_numeric",
            "n_rows",
            f"{len(agg_exprs)} AS n_columns",
            "n_present",
            "n_rows - n_present AS n_missing",
        )
    )


def preview(df: DataFrame, id_column: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows ordered by id."""
    return df.orderBy(quoted(id_column)).limit(n)


def missing_counts(
    df: DataFrame, layout: Layout, by: Sequence[str] = (), *, only_missing: bool = False
) -> DataFrame:
    """Count missing values per feature, separating null or non-finite values from sentinel zeros ("not measured")."""
    agg_exprs = {}
    for name in layout.features:
        sentinel_count_sql = (
            f"count_if({quoted(name)} = 0)" if name in layout.zero_is_missing else "0L"
        )
        agg_exprs[name] = (
            f"count(*) AS n_rows, count(*) - count({finite_or_null(quoted(name))}) AS n_absent, {sentinel_count_sql} AS n_sentinel"
        )
    counts_df = (
        aggregate_per_column(df, by, agg_exprs)
        .withColumnRenamed("column_name", "feature")
        .withColumn("n_missing", F.expr("n_absent + n_sentinel"))
        .withColumn("missing_share", F.expr("try_divide(n_missing, n_rows)"))
    )
    return counts_df.filter("n_missing > 0") if only_missing else counts_df


def class_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each group's labels as ``n_negative`` and ``n_positive``."""
    return df.groupBy(*by).agg(
        F.expr("count_if(label = 0) AS n_negative"),
        F.expr("count_if(label = 1) AS n_positive"),
    )


def class_shares(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot `class_counts` to ``label``, ``n_rows`` and ``share``, with two rows per group even if a class is absent."""
    return counts_df.selectExpr(
        *by,
        "n_negative + n_positive AS n",
        "stack(2, 0, n_negative, 1, n_positive) AS (label, n_rows)",
    ).selectExpr(*by, "label", "n_rows", "try_divide(n_rows, n) AS share")


def class_distribution(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count and proportion of each class per group."""
    return class_shares(class_counts(df, by), by)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for every ordered pair of columns, over the rows where both are non-null.

    r is null where either column is constant on those rows. Only one triangle of the matrix is aggregated, and
    only its partial aggregates are shuffled.
    """

    def explode_pairs(source_df: DataFrame, exprs: Sequence[str]) -> DataFrame:
        vectors_df = source_df.selectExpr(
            f"array({', '.join(f'double({expr})' for expr in exprs)}) AS line"
        )
        exploded_df = vectors_df.selectExpr("line", "posexplode(line) AS (a, x)")
        return exploded_df.selectExpr("a", "x", "posexplode(line) AS (b, y)").filter(
            "a <= b"
        )

    non_null_pairs_df = explode_pairs(df, [quoted(name) for name in columns]).filter(
        "x IS NOT NULL AND y IS NOT NULL"
    )
    placeholder_pairs_df = explode_pairs(
        df.sparkSession.range(0, 1, 1, 1), ["null"] * len(columns)
    )
    pair_stats_df = (
        non_null_pairs_df.union(placeholder_pairs_df)
        .groupBy("a", "b")
        .agg(
            F.expr("count(x) AS n"),
            F.expr("min(x) < max(x) AND min(y) < max(y) AS varies"),
            F.expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS r"),
        )
    )
    symmetric_df = pair_stats_df.selectExpr(
        "*", "explode(array_distinct(array(a, b))) AS first"
    )
    return symmetric_df.select(
        get_name_at(columns, "first").alias("column_a"),
        get_name_at(columns, "a + b - first").alias("column_b"),
        "n",
        F.expr(
            "CASE WHEN NOT varies THEN null WHEN abs(r) > 1 THEN signum(r) ELSE r END AS r"
        ),
    )
