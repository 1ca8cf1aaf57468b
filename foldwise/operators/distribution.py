"""Exact distributions of numeric columns.

A single scan aggregates the table into value counts. Quantiles, box plots, histograms and densities are then
computed from those counts, so even a heavily repeated value takes only one row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from foldwise.functions.values import finite_or_null, number, quoted, round_for_ties
from foldwise.operators.ordering import RangedOrder
from foldwise.operators.profile import get_name_at, aggregate_per_column
from foldwise.runtime import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SUMMARY_COLUMNS = ("n", "mean", "std", "min_value", *QUARTILES, "max_value")
BOX_COLUMNS = (
    "n",
    *QUARTILES,
    "fence_low",
    "fence_high",
    "whisker_low",
    "whisker_high",
)
# Tukey's rule: outliers lie more than this many interquartile ranges beyond a quartile.
IQR_MULTIPLIER = 1.5
# A Gaussian kernel is below 1e-31 of its peak beyond this many bandwidths.
KERNEL_CUTOFF = 12


def _unpivot_by_position(
    df: DataFrame, columns: Sequence[str], keep_columns: Sequence[str]
) -> DataFrame:
    values_sql = ", ".join(finite_or_null(quoted(name)) for name in columns)
    return df.selectExpr(
        *map(quoted, keep_columns),
        f"posexplode(array({values_sql})) AS (_position, value)",
    )


def unpivot_values(
    df: DataFrame, columns: Sequence[str], keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format: ``keep_columns``, ``column_name`` and ``value``. Non-finite values become null."""
    name_col = get_name_at(columns, "_position").alias("column_name")
    return _unpivot_by_position(df, columns, keep_columns).select(
        *map(quoted, keep_columns), name_col, "value"
    )


def _build_quantile_sql(quantile: float) -> str:
    position = f"{quantile}D * (n_total - 1)"

    def value_at(index: str) -> str:
        return f"min(if(n > 0 AND n_so_far > {index}, value, null))"

    lower = value_at(f"floor({position})")
    upper = value_at(f"ceil({position})")
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


def with_fences(
    summary_df: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add the Tukey fences ``fence_low`` and ``fence_high`` to a DataFrame of quartiles."""
    return summary_df.selectExpr(
        "*",
        f"{round_for_ties(f'q1 - {number(iqr_multiplier)} * (q3 - q1)')} AS fence_low",
        f"{round_for_ties(f'q3 + {number(iqr_multiplier)} * (q3 - q1)')} AS fence_high",
    )


@dataclass(frozen=True)
class ValueCounts:
    """The frequency ``n`` of each ``value`` per group and ``column_name``. Missing values are counted under null."""

    counts: DataFrame
    order: RangedOrder

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> "ValueCounts":
        """Count the values of all ``columns`` in one scan."""
        counts_df = (
            _unpivot_by_position(df, columns, by)
            .groupBy(*by, "_position", "value")
            .agg(expr("count(*) AS n"))
        )
        if not by:
            positions_df = df.sparkSession.range(0, len(columns), 1, 1)
            counts_df = counts_df.union(
                positions_df.selectExpr("int(id)", "double(null)", "0L")
            )
        counts_df = materialize(
            counts_df.select(
                *by,
                get_name_at(columns, "_position").alias("column_name"),
                "value",
                "n",
            )
        )
        return cls(
            counts_df, RangedOrder.by_value(counts_df, [*by, "column_name"], "value")
        )

    def ranked(self) -> DataFrame:
        """Return the counts with the cumulative count ``n_so_far`` and each column's ``n_total`` and ``mean``."""
        counts_df = self.counts.withColumns(
            {
                "n": expr("if(value IS NULL, 0, n)"),
                "n_missing": expr("if(value IS NULL, n, 0)"),
            }
        )
        cumulative_df = self.order.running_sums(
            counts_df, {"n": "n", "sum": "n * value"}
        )
        return cumulative_df.withColumn(
            "mean", expr("try_divide(sum_total, n_total)")
        ).drop("sum_so_far", "sum_total")

    def summary(self) -> DataFrame:
        """Compute ``n_missing``, ``n``, mean, sample std, min, max and linearly interpolated quartiles per column."""
        sum_of_squares = "sum(n * (value - mean) * (value - mean))"
        agg_exprs = {
            "n_missing": "sum(n_missing)",
            "n": "sum(n)",
            "mean": "if(min(value) = max(value), min(value), max(mean))",
            "std": f"if(sum(n) < 2, null, if(min(value) = max(value), 0D, sqrt({sum_of_squares} / (sum(n) - 1))))",
            "min_value": "min(value)",
            **{
                name: _build_quantile_sql(quantile)
                for name, quantile in QUARTILES.items()
            },
            "max_value": "max(value)",
        }
        summary_df = (
            self.ranked().groupBy(*self.order.by).agg(*map(expr, agg_exprs.values()))
        )
        return summary_df.toDF(*self.order.by, *agg_exprs)


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact summary statistics per group and column, excluding only null and non-finite values."""
    return (
        ValueCounts.of(df, columns, by)
        .summary()
        .select(*by, "column_name", *SUMMARY_COLUMNS)
    )


@dataclass(frozen=True)
class Distributions:
    """Ungrouped value counts and their summary. The summary has one row per column, so it is safe to broadcast."""

    values: ValueCounts
    summary: DataFrame

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Distributions":
        value_counts = ValueCounts.of(df, columns)
        return cls(value_counts, materialize(value_counts.summary()))

    def _beside_counts(self, stats_df: DataFrame) -> DataFrame:
        return self.values.counts.withColumnRenamed("n", "occurrences").join(
            broadcast(stats_df), "column_name"
        )

    def box_stats(self, iqr_multiplier: float = IQR_MULTIPLIER) -> DataFrame:
        """Return the summary with fences, whiskers (the min and max within the fences) and ``n_outliers``."""
        fences_df = with_fences(self.summary, iqr_multiplier)
        within_fences = "value BETWEEN fence_low AND fence_high"
        return (
            self._beside_counts(fences_df)
            .groupBy(*fences_df.columns)
            .agg(
                expr(f"min(if({within_fences}, value, null)) AS whisker_low"),
                expr(f"max(if({within_fences}, value, null)) AS whisker_high"),
                expr(f"sum(if(NOT {within_fences}, occurrences, 0)) AS n_outliers"),
            )
        )

    def histogram(self, bins: int = 30) -> DataFrame:
        """Count values in equal-width bins from min to max, including empty bins. The last bin is right-inclusive."""
        padding = "if(min_value = max_value, 0.5D, 0D)"
        bounds_df = self.summary.filter("n > 0").selectExpr(
            "column_name",
            f"min_value - {padding} AS low",
            f"max_value + {padding} AS high",
        )
        bin_no = f"int(least({bins - 1}, floor(try_divide({bins} * (value - low), high - low) + 1e-9)))"
        binned_df = (
            self._beside_counts(bounds_df)
            .filter("value IS NOT NULL")
            .withColumn("bin_no", expr(bin_no))
        )
        all_bins_df = bounds_df.selectExpr(
            "*", f"explode(sequence(0, {bins - 1})) AS bin_no", "0L AS occurrences"
        )
        return (
            binned_df.drop("value")
            .unionByName(all_bins_df)
            .groupBy("column_name", "low", "high", "bin_no")
            .agg(expr("sum(occurrences) AS n"))
            .selectExpr(
                "column_name",
                "bin_no",
                f"low + bin_no * (high - low) / {bins} AS bin_start",
                f"low + (bin_no + 1) * (high - low) / {bins} AS bin_end",
                "n",
            )
        )

    def density(self, n_points: int = 200) -> DataFrame:
        """Compute a Gaussian kernel density estimate with Scott's bandwidth on a grid from min to max.

        Each value is paired only with the grid points within the kernel cutoff. Constant columns are omitted.
        """
        last_index = n_points - 1
        grids_df = self.summary.filter("min_value < max_value").selectExpr(
            "column_name",
            "n",
            "min_value AS low",
            "max_value - min_value AS span",
            "std * pow(n, -0.2D) AS bandwidth",
        )
        x = f"low + point_no * span / {last_index}"
        first_point = f"int(greatest(0, floor((value - {KERNEL_CUTOFF} * bandwidth - low) / span * {last_index})))"
        last_point = f"int(least({last_index}, ceil((value + {KERNEL_CUTOFF} * bandwidth - low) / span * {last_index})))"
        kernel_sql = f"occurrences * exp(-0.5D * pow(({x} - value) / bandwidth, 2)) / (n * bandwidth * sqrt(2D * pi()))"
        density_df = (
            self._beside_counts(grids_df)
            .filter("value IS NOT NULL")
            .selectExpr(
                "*", f"explode(sequence({first_point}, {last_point})) AS point_no"
            )
            .groupBy("column_name", "point_no")
            .agg(expr(f"sum({kernel_sql}) AS height"))
        )
        return (
            grids_df.selectExpr("*", f"explode(sequence(0, {last_index})) AS point_no")
            .join(broadcast(density_df), ["column_name", "point_no"], "left")
            .selectExpr(
                "column_name",
                "point_no",
                f"{x} AS x",
                "bandwidth",
                "if(height >= 1e-12, height, 0D) density",
            )
        )


def iqr_outliers(
    df: DataFrame,
    columns: Sequence[str],
    id_column: str,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Report each value strictly outside its column's fences and its ``side``. Does not remove the outliers."""
    fences_df = with_fences(ValueCounts.of(df, columns).summary(), iqr_multiplier)
    return (
        unpivot_values(df, columns, [id_column])
        .join(broadcast(fences_df), "column_name")
        .filter("value < fence_low OR value > fence_high")
        .selectExpr(
            "column_name",
            quoted(id_column),
            "value",
            "if(value < fence_low, 'low', 'high') AS side",
        )
    )


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0002
) -> DataFrame:
    """Compute approximate quartiles and the exact outlier count for their fences, using two scans and no sort.

    ``rank_error`` is the maximum error in a quartile's rank, as a fraction of the column's value count.
    """
    agg_exprs = {}
    for name in columns:
        value = finite_or_null(quoted(name))
        sketch = f"approx_percentile({value}, array(0.25D, 0.5D, 0.75D), {int(1 / rank_error)})"
        agg_exprs[name] = (
            f"count({value}) AS n, min({value}) AS low, {sketch} AS quartiles, max({value}) AS high"
        )
    quartiles = [
        f"quartiles[{position}] AS {name}" for position, name in enumerate(QUARTILES)
    ]
    summary_df = aggregate_per_column(df, [], agg_exprs)
    summary_df = materialize(
        summary_df.selectExpr(
            "column_name", "n", "low AS min_value", *quartiles, "high AS max_value"
        )
    )
    outlier_counts_df = (
        unpivot_values(df, columns)
        .join(broadcast(with_fences(summary_df)), "column_name")
        .filter("value < fence_low OR value > fence_high")
        .groupBy("column_name")
        .agg(expr("count(*) AS n_outliers"))
    )
    return summary_df.join(broadcast(outlier_counts_df), "column_name", "left").fillna(
        0, ["n_outliers"]
    )
