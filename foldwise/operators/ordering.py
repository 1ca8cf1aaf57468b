"""Ranks and running sums within groups of any size.

A window partitioned by group sorts each group in a single task. Here the sort key is split into ranges, each
(group, range) is sorted independently, and one extra carry row per range holds the sums from the other ranges.
Ranges depend only on the key's value, so they are deterministic across task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_first, expr, lag, lead

from foldwise.functions.seeded import draw
from foldwise.functions.values import double_array_sql
from foldwise.limits import RANGE_ROWS
from foldwise.runtime import get_shuffle_partitions

RANGES_PER_TASK = 4


@dataclass(frozen=True)
class RangedOrder:
    """An ascending order by the SQL expression ``key``, then by ``ties``, within the groups of ``by``.

    ``range_no`` is a SQL expression that is non-decreasing in the key, or None if each group is known to be small.
    """

    by: tuple[str, ...]
    key: str
    range_no: str | None = None
    ties: tuple[str, ...] = ()

    @classmethod
    def by_value(cls, df: DataFrame, by: Sequence[str], key: str) -> "RangedOrder":
        """Split at the key's approximate quantiles, so that the rows of ``df`` are spread evenly over the ranges.

        Equal keys fall in the same range; aggregate them into one row per group before using the order.
        """
        max_ranges = RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)
        probabilities_sql = double_array_sql(np.arange(1, max_ranges) / max_ranges)
        # approx_percentile would interpret the whole key expression for every row. Inside a generator it is compiled.
        keys_df = df.selectExpr(f"explode(array(double({key}))) AS _key")
        quantiles_sql = (
            f"approx_percentile(_key, {probabilities_sql}, {max(100, 4 * max_ranges)})"
        )
        n_rows, quantiles = keys_df.selectExpr("count(*)", quantiles_sql).collect()[0]
        n_ranges = min(max_ranges, n_rows // RANGE_ROWS.of(df.sparkSession))
        if n_ranges < 2 or not quantiles:
            return cls(tuple(by), key)
        boundaries = sorted(
            {quantiles[max_ranges * i // n_ranges - 1] for i in range(1, n_ranges)}
        )
        strides = ", ".join(
            str(1 << bit) for bit in reversed(range(len(boundaries).bit_length()))
        )
        bisect_sql = f"(at, stride) -> if(get({double_array_sql(boundaries)}, at + stride - 1) < double({key}), at + stride, at)"
        return cls(tuple(by), key, f"aggregate(array({strides}), 0, {bisect_sql})")

    @classmethod
    def shuffled(
        cls, df: DataFrame, by: Sequence[str], seed: int, purpose: str
    ) -> "RangedOrder":
        """Return a pseudo-random order of ``row_id``. Keys are uniform, so their leading bits give balanced ranges."""
        key = draw(seed, purpose, "row_id")
        n_bits = (
            RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession) - 1
        ).bit_length()
        return cls(tuple(by), key, f"shiftright({key}, {64 - n_bits})", ("row_id",))

    def within(self, by: Sequence[str]) -> "RangedOrder":
        """Return the same order and ranges with different grouping columns."""
        return replace(self, by=tuple(by))

    def with_range(self, df: DataFrame) -> DataFrame:
        """Add each row's ``_key`` and ``_range``."""
        return df.selectExpr(
            "*", f"{self.key} AS _key", f"{self.range_no or 0} AS _range"
        )

    def running_sums(self, df: DataFrame, value_exprs: Mapping[str, str]) -> DataFrame:
        """For each named SQL expression, add the inclusive running sum ``<name>_so_far`` and the group's ``<name>_total``."""
        ranged_df = self.with_range(df).selectExpr(
            "*", *(f"{sql} AS _{name}" for name, sql in value_exprs.items())
        )
        if self.range_no is None:
            group_window = Window.partitionBy(*self.by, "_range")
            running_window = group_window.orderBy("_key", *self.ties).rowsBetween(
                Window.unboundedPreceding, 0
            )
            totals = {
                f"{name}_total": F.sum(f"_{name}").over(group_window)
                for name in value_exprs
            }
        else:
            ranged_df = ranged_df.unionByName(
                self._carried_sums(ranged_df, list(value_exprs)),
                allowMissingColumns=True,
            )
            range_window = Window.partitionBy(*self.by, "_range").orderBy(
                desc("_carried"), "_key", *self.ties
            )
            running_window = range_window.rowsBetween(Window.unboundedPreceding, 0)
            totals = {
                f"{name}_total": F.max(f"{name}_total").over(running_window)
                for name in value_exprs
            }
        summed_df = ranged_df.withColumns(
            {
                f"{name}_so_far": F.sum(f"_{name}").over(running_window)
                for name in value_exprs
            }
            | totals
        )
        return self._own_rows(summed_df).drop(*(f"_{name}" for name in value_exprs))

    def _carried_sums(self, ranged_df: DataFrame, names: list[str]) -> DataFrame:
        group_window = Window.partitionBy(*self.by)
        preceding_window = group_window.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1
        )
        range_sums_df = ranged_df.groupBy(*self.by, "_range").agg(
            *(expr(f"sum(_{name}) AS _{name}") for name in names)
        )
        return range_sums_df.select(
            *self.by,
            "_range",
            expr("true AS _carried"),
            *(
                F.sum(f"_{name}").over(group_window).alias(f"{name}_total")
                for name in names
            ),
            *(
                F.sum(f"_{name}").over(preceding_window).alias(f"_{name}")
                for name in names
            ),
        )

    def look_ahead(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``is_first`` and, for each column, ``next_<column>``, which is null in a group's last row.

        Keys must be unique within a group.
        """
        ranged_df = self.with_range(df)
        range_window = Window.partitionBy(*self.by, "_range")
        descending_window = range_window.orderBy(desc_nulls_first("_key"))
        if self.range_no is None:
            is_first = lead("_key").over(descending_window).isNull()
        else:
            group_window = Window.partitionBy(*self.by).orderBy("_range")
            first_rows_df = ranged_df.groupBy(*self.by, "_range").agg(
                expr("min(_key) AS _head"),
                *(expr(f"min_by({name}, _key) AS {name}") for name in columns),
            )
            carry_df = first_rows_df.select(
                *self.by,
                "_range",
                expr("true AS _carried"),
                F.min("_head").over(group_window).alias("_first_key"),
                *(lead(name).over(group_window).alias(name) for name in columns),
            )
            ranged_df = ranged_df.unionByName(carry_df, allowMissingColumns=True)
            is_first = col("_key") == F.max("_first_key").over(descending_window)
        next_cols = {
            f"next_{name}": lag(name).over(descending_window) for name in columns
        }
        return self._own_rows(
            ranged_df.withColumns({"is_first": is_first, **next_cols})
        ).drop("_first_key")

    def _own_rows(self, df: DataFrame) -> DataFrame:
        filtered_df = df if self.range_no is None else df.filter("_carried IS NULL")
        return filtered_df.drop("_key", "_range", "_carried")
