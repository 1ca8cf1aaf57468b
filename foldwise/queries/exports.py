"""Queries that validate and clean raw CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.layout import EXPORTS_LAYOUT
from foldwise.plans import preparation
from foldwise.runtime import scratch_path
from foldwise.sources.exports import infer_schemas, validate_files
from foldwise.sources.tables import read_table


def clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines of all exports with a valid header, read back from the cleaned CSV table."""
    lines_df = read_table(spark, data_dir, "export_lines")
    return preparation.clean_export(
        lines_df, EXPORTS_LAYOUT, scratch_path(spark, "exports")
    )


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export's header and count its lines by error type."""
    return validate_files(read_table(spark, data_dir, "export_lines"), EXPORTS_LAYOUT)


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's columns with their inferred types and missing value counts."""
    return infer_schemas(read_table(spark, data_dir, "export_lines"))
