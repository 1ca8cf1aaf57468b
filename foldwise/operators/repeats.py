"""Deduplicate rows that were delivered more than once."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from foldwise.runtime import map_batches


def deduplicate(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one row per key. Rows that share a key must be identical. Also supports streams, where state never expires.

    In a batch job Spark partially deduplicates before the shuffle. In a stream it does not, so that is done here;
    otherwise all copies of a heavily duplicated row would go to one task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.take(
                np.flatnonzero(~batch.select(list(key_cols)).to_pandas().duplicated())
            )

    return (
        map_batches(df, deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates(list(key_cols))
