"""Skew-resistant joins and filters that stay balanced when one key accounts for a large fraction of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, expr

from foldwise.limits import BROADCAST_ROWS
from foldwise.runtime import materialize, get_shuffle_partitions

SHARES_PER_TASK = 4
COPIES_PER_STEP = 1 << 20
WORDS_PER_KEY = 4
MAX_BITMAP_WORDS = 1 << 22
# A hash's lowest bits select a bitmap word, and its 6-bit fields at these offsets select the bits to set in that word.
BIT_SHIFTS = (24, 30, 36, 42)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salt: str,
    uses: str | None = None,
    weight: str = "1",
) -> DataFrame:
    """Join ``rows`` to a lookup ``table``, which is materialized once and broadcast only if it is small enough.

    ``weight`` is a SQL expression for the size of a table row, measured in ordinary rows. In a shuffle join, rows with
    a null key or a hot key are spread across tasks using the SQL expression ``salt``. ``uses`` names a table column
    holding the number of rows with each key; if it is omitted, the counts are computed from ``rows``.
    """
    spark, keys = rows.sparkSession, list(keys)
    table, (table_size, total_rows) = materialize_with_aggregates(
        table, f"nvl(sum({weight}), 0)", f"nvl(sum({uses or 0}), 0)"
    )
    if table_size <= BROADCAST_ROWS.of(spark):
        return rows.join(broadcast(table), keys, how)
    if uses:
        key_counts = table.select(*keys, col(uses).alias("count"))
    else:
        key_counts, (total_rows,) = materialize_with_aggregates(
            rows.groupBy(*keys).count(), "nvl(sum(count), 0)"
        )
    skew_threshold = 1 + total_rows // (SHARES_PER_TASK * get_shuffle_partitions(spark))
    # Safe to broadcast at any data size: fewer than SHARES_PER_TASK * shuffle partitions keys can exceed the threshold.
    hot_keys = broadcast(
        key_counts.filter(f"count > {skew_threshold}").selectExpr(
            *keys, f"ceil(count / {skew_threshold}) AS _salts"
        )
    )
    salt_sql = f"if({keys[0]} IS NULL, xxhash64({salt}), pmod(xxhash64({salt}), nvl(_salts, 1)))"
    salted_df = rows.join(hot_keys, keys, "left").withColumn("_salt", expr(salt_sql))
    replicated_df = table.join(hot_keys, keys, "left").withColumn(
        "_salt", expr("explode(sequence(0, nvl(_salts, 1) - 1))")
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def materialize_with_aggregates(
    rows: DataFrame, *agg_exprs: str
) -> tuple[DataFrame, Row]:
    """Materialize ``rows`` and compute the given SQL aggregates over the whole DataFrame."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.selectExpr(*agg_exprs).first()


def repeat_rows(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` index. Scales to billions of copies."""
    chunk_starts_sql = f"explode(sequence(1L, copies, {COPIES_PER_STEP})) AS copy"
    copy_index_sql = (
        f"explode(sequence(copy, least(copies, copy + {COPIES_PER_STEP - 1})))"
    )
    return (
        rows.selectExpr("*", chunk_starts_sql)
        .withColumn("copy", expr(copy_index_sql))
        .drop("copies")
    )


@dataclass(frozen=True)
class Bitmap:
    """A Bloom filter of hashes, capped at 32 MB, with no false negatives and few false positives.

    It is only a prefilter to reduce shuffling: an exact join must follow, and does more work as the filter saturates.
    """

    words: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> "Bitmap":
        """Build a filter from the 64-bit hashes produced by the SQL expression ``key``."""
        n_words = min(MAX_BITMAP_WORDS, WORDS_PER_KEY << rows.count().bit_length())
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in BIT_SHIFTS
        )
        hashes_by_word = rows.selectExpr(f"{key} AS hash").groupBy(
            expr(f"hash & {n_words - 1} AS word")
        )
        nonzero_words = hashes_by_word.agg(
            expr(f"bit_or({bitmask_sql}) AS bits")
        ).toArrow()
        words = np.zeros(n_words, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        hashes = hashes.view(np.int64)
        words = self.words[hashes & (len(self.words) - 1)]
        indices = np.flatnonzero(words)
        for shift in BIT_SHIFTS:
            indices = indices[
                words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
            ]
        return indices
