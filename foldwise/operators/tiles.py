"""A salted cogroup that shards both sides, so that a skewed key cannot overload a single task."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.functions.values import int_at, quoted
from foldwise.runtime import with_positional_names, ship_package, get_shuffle_partitions


def tiled_cogroup(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    shards_by_key: Mapping[int, tuple[int, int]],
    salt_columns: tuple[str, str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to every tile, i.e. every pair of a left and a right shard with the same key.

    ``shards_by_key`` maps each key to its left and right shard counts; keys not in it are skipped. Rows are
    assigned to shards by hashing their side's ``salt_columns``. Tiles with no left rows produce no output.
    """
    spark = left_df.sparkSession
    ship_package(spark)
    shard_counts = np.zeros((max(shards_by_key, default=0) + 1, 2), int)
    shard_counts[list(shards_by_key)] = np.reshape(
        list(shards_by_key.values()), (-1, 2)
    )
    n_tiles = shard_counts.prod(axis=1)
    tile_layout = {
        "_lefts": shard_counts[:, 0],
        "_rights": shard_counts[:, 1],
        "_first": n_tiles.cumsum() - n_tiles,
    }
    n_partitions = max(1, min(int(n_tiles.sum()), get_shuffle_partitions(spark)))

    def group_by_tile(
        df: DataFrame, left_shard: str, right_shard: str, n_replicas: str
    ) -> GroupedData:
        replicated_df = (
            df.selectExpr(
                "*",
                *(
                    f"{int_at(values, key)} AS {name}"
                    for name, values in tile_layout.items()
                ),
            )
            .selectExpr(
                "*",
                f"explode(if({n_replicas} > 0, sequence(0, {n_replicas} - 1), null)) AS _copy",
            )
            .selectExpr(
                *map(quoted, df.columns),
                f"int(_first + {left_shard} * _rights + {right_shard})",
            )
        )
        tile_column = with_positional_names(replicated_df).columns[-1]
        return (
            with_positional_names(replicated_df)
            .repartitionById(n_partitions, tile_column)
            .groupBy(tile_column)
        )

    left_grouped = group_by_tile(
        left_df, f"pmod(xxhash64({salt_columns[0]}), _lefts)", "_copy", "_rights"
    )
    right_grouped = group_by_tile(
        right_df, "_copy", f"pmod(xxhash64({salt_columns[1]}), _rights)", "_lefts"
    )
    left_columns = [*left_df.columns, "_tile"]
    right_columns = [*right_df.columns, "_tile"]
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def process_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return (
            func(left.rename_columns(left_columns), right.rename_columns(right_columns))
            if left.num_rows
            else empty_result
        )

    return left_grouped.cogroup(right_grouped).applyInArrow(process_tile, schema)
