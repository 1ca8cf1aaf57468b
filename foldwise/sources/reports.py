"""Writers for a job's output directory: one subdirectory per table, overwritten on rerun."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foldwise.files import check_safe_to_overwrite
from foldwise.runtime import run_concurrently
from foldwise.sources.tables import read_csv, write_csv

Output = DataFrame | Callable[[], DataFrame]


def write_table(table: Output, folder: str, name: str) -> DataFrame:
    """Write ``<folder>/<name>`` and read it back. Uses CSV if the name ends in ``.csv``, otherwise Parquet."""
    table = table() if callable(table) else table
    path = f"{folder}/{name}"
    check_safe_to_overwrite(table.sparkSession, path)
    if name.endswith(".csv"):
        write_csv(table, path, mode="overwrite")
        return read_csv(table.sparkSession, path, table.schema)
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_report(
    spark: SparkSession, folder: str, tables: Mapping[str, Output]
) -> dict[str, DataFrame]:
    """Write independent tables concurrently. Pass a callable for any table whose construction triggers Spark jobs."""
    written_dfs = run_concurrently(
        spark,
        [partial(write_table, table, folder, name) for name, table in tables.items()],
    )
    return dict(zip(tables, written_dfs))
