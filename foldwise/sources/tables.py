"""Readers and writers for Parquet and CSV tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from foldwise.functions.values import quoted
from foldwise.runtime import materialize

# RFC 4180 with a header row. Empty fields are null, and leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _load(reader: DataFrameReader, path: str) -> DataFrame:
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"input not found: {path}") from None
        raise


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory. Raises `FileNotFoundError` if the path does not exist."""
    return _load(spark.read.format("parquet"), path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header. Empty fields and NaN become null; a missing path or malformed line raises.

    Without a schema, type inference takes an extra pass over the data. ``multi_line`` allows line breaks in
    quoted fields, but prevents files from being split across tasks.
    """
    reader = spark.read.format("csv").options(**CSV_OPTIONS, mode="FAILFAST")
    if multi_line:
        reader = reader.options(multiLine=True, lineSep="\n")
    df = _load(
        reader.schema(schema) if schema else reader.option("inferSchema", True), path
    )
    double_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns(
        {name: expr(f"nanvl({quoted(name)}, null)") for name in double_columns}
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV files with a header and empty fields for missing values."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def write_partitioned_csv(df: DataFrame, path: str, partition_column: str) -> None:
    """Write CSV partitioned by ``partition_column``, overwriting only the partitions present in ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_column).options(**CSV_OPTIONS).csv(path)


def with_row_numbers(df: DataFrame, id_column: str) -> DataFrame:
    """Add a surrogate key that increases within each file. The result is checkpointed to keep the IDs stable."""
    return materialize(df.withColumn(id_column, monotonically_increasing_id()))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, e.g. of settings or fitted parameters. Uses Arrow to bypass the Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
