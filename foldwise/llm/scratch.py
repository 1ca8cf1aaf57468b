"""Scratch tables for jobs whose intermediate data would not all fit on disk at once."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from foldwise.files import resolve_arrow_path, qualify_path
from foldwise.runtime import scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be several megabytes, so the Parquet writer must not buffer 100 of them before checking the page size.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def _write_scratch(rows: DataFrame, name: str) -> tuple[DataFrame, str]:
    spark = rows.sparkSession
    folder = qualify_path(spark, scratch_path(spark, name))
    rows.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder), folder


def write_scratch_table(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` in the shared scratch folder. Unlike a checkpoint, the table is compressed and columnar."""
    return _write_scratch(rows, name)[0]


@contextmanager
def temporary_table(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """Write a table to a new folder, as `write_scratch_table` does, and delete the folder on exit."""
    table, folder = _write_scratch(rows, name)
    try:
        yield table
    finally:
        fs, path = resolve_arrow_path(folder)
        fs.delete_dir(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files when the query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
