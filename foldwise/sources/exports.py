"""Parsing and validation of raw CSV exports, stored as a table of ``file_id``, ``line_no`` and ``line``.

Fields are unquoted. Lines may be duplicated and arrive out of order. File sizes can be heavily skewed,
so no operation here sends an entire file to a single task.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    size,
    split,
    translate,
    when,
)

from foldwise.layout import Layout
from foldwise.operators.cleaning import sentinel_to_null
from foldwise.operators.repeats import deduplicate

LINE_KEY = ("file_id", "line_no")
# Spaces, carriage returns and byte-order marks, which are stripped from both ends of a field.
PADDING = " \r\N{BYTE ORDER MARK}"
NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"
NULL_TOKENS = ("", "NaN")
# Salt the header-to-lines join to avoid skew: ranges of consecutive lines map to a bounded number of buckets.
LINES_PER_BUCKET = 10_000
MAX_LINE_BUCKETS = 16_384

_PADDING_PATTERN = f"[{PADDING}]*+"


def _line_matches(*field_patterns: str) -> Column:
    """Check that the entire line consists of fields matching the given patterns, ignoring padding."""
    return col("line").rlike(
        r"\A"
        + ",".join(
            f"{_PADDING_PATTERN}(?:{pattern}){_PADDING_PATTERN}"
            for pattern in field_patterns
        )
        + r"\z"
    )


def _column_name_pattern(name: str) -> str:
    """Return a regex that matches the column name, ignoring ASCII case."""
    return f"(?i:{re.escape(name)})"


def _has_content() -> Column:
    return col("line").isNotNull() & ~_line_matches("")


def _is_header() -> Column:
    return (col("line_no") == 1) & _has_content()


def _is_data() -> Column:
    return (col("line_no") != 1) & _has_content()


def _is_expected_header(layout: Layout) -> Column:
    return _is_header() & _line_matches(*map(_column_name_pattern, layout.measured))


def _trim_padding(field: Column) -> Column:
    return btrim(field, lit(PADDING))


def _rejection_reason(layout: Layout) -> Column:
    """Return the first validation error for a data line, or null if the line is valid."""
    feature_patterns = [f"{NUMBER_PATTERN}|NaN|"] * len(layout.features)
    return (
        when(_line_matches(*feature_patterns, "[01]"), lit(None))
        .when(
            size(split("line", ",", len(feature_patterns) + 2))
            != len(feature_patterns) + 1,
            "bad_width",
        )
        .when(~_line_matches(*feature_patterns, "[^,]*+"), "bad_number")
        .otherwise("bad_label")
    )


def _with_line_bucket(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "stretch", expr(f"pmod(line_no div {LINES_PER_BUCKET}, {MAX_LINE_BUCKETS})")
    )


def _header_per_bucket(lines: DataFrame, header_agg: Column) -> DataFrame:
    """Compute a header aggregate per file and replicate it to each of the file's line buckets (``stretch``)."""
    files = (
        _with_line_bucket(lines)
        .groupBy("file_id")
        .agg(header_agg, collect_set("stretch").alias("stretch"))
    )
    return files.withColumn("stretch", explode("stretch"))


def get_data_lines(lines: DataFrame) -> DataFrame:
    """Return deduplicated data lines, excluding header, null and blank lines. Supports streaming DataFrames."""
    return deduplicate(lines.where(_is_data()).select(*LINE_KEY, "line"), LINE_KEY)


def validate_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Validate each data line independently, adding a rejection ``reason`` that is null for valid lines."""
    return get_data_lines(lines).withColumn("reason", _rejection_reason(layout))


def validate_lines_and_headers(lines: DataFrame, layout: Layout) -> DataFrame:
    """Like `validate_lines`, but reject all lines of a file with an invalid or missing header as 'bad_header'."""
    headers = _header_per_bucket(
        lines, bool_or(_is_expected_header(layout)).alias("header_ok")
    )
    validated_df = _with_line_bucket(validate_lines(lines, layout)).join(
        headers, ["file_id", "stretch"]
    )
    return validated_df.selectExpr(
        *LINE_KEY, "line", "if(header_ok, reason, 'bad_header') AS reason"
    )


def with_typed_fields(validated_df: DataFrame, layout: Layout) -> DataFrame:
    """Add typed feature and label columns. Empty fields, NaN, sentinel zeros and fields of rejected lines become null."""
    fields = when(isnull("reason"), split(translate("line", PADDING, ""), ","))
    features = [
        expr(
            f"if(fields[{index}] IN {NULL_TOKENS}, null, double(fields[{index}]))"
        ).alias(name)
        for index, name in enumerate(layout.features)
    ]
    label = expr(f"int(fields[{len(features)}])").alias(layout.label)
    typed_df = validated_df.withColumn("fields", fields).select(
        *validated_df.columns, *features, label
    )
    return sentinel_to_null(typed_df, layout.zero_is_missing)


def get_accepted_rows(validated_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the accepted lines as typed, cleaned rows."""
    return with_typed_fields(validated_df.where("reason IS NULL"), layout).drop(
        "line", "reason"
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their ``reason``."""
    return validated_df.where("reason IS NOT NULL")


def validate_files(lines: DataFrame, layout: Layout) -> DataFrame:
    """Report per file whether the header is valid, whether it has the label, and line counts by validation result."""
    has_label = _is_header() & col("line").rlike(
        rf"(?:\A|,){_PADDING_PATTERN}{_column_name_pattern(layout.label)}{_PADDING_PATTERN}(?:,|\z)"
    )
    validated_df = lines.select(
        *LINE_KEY,
        _is_expected_header(layout).alias("header_ok"),
        has_label.alias("has_label"),
        when(_is_data(), coalesce(_rejection_reason(layout), lit("good"))).alias(
            "verdict"
        ),
    )
    statuses = ("bad_width", "bad_number", "bad_label", "good")
    return (
        validated_df.distinct()
        .groupBy("file_id")
        .agg(
            expr("bool_or(header_ok) AS header_ok"),
            expr("bool_or(has_label) AS has_label"),
            expr("count(verdict) AS n_lines"),
            *(
                expr(f"count_if(verdict = '{status}') AS n_{status}")
                for status in statuses
            ),
        )
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Return the name, inferred type, and present and missing value counts for each column of each file.

    Lines whose field count differs from the header's are ignored. As in pandas, a column of whole numbers is
    inferred as 'integer' only if it has no missing values.
    """
    fields = split("line", ",")
    header_widths = _header_per_bucket(
        lines, F.max(when(_is_header(), size(fields))).alias("width")
    )
    field_values = (
        _with_line_bucket(get_data_lines(lines))
        .withColumn("width", size(fields))
        .join(header_widths, ["file_id", "stretch", "width"])
        .select("file_id", posexplode(fields).alias("position", "text"))
        .withColumn("text", _trim_padding(col("text")))
        .withColumn("is_missing", col("text").isin(*NULL_TOKENS))
    )
    column_stats = field_values.groupBy("file_id", "position").agg(
        expr("count_if(NOT is_missing) AS n_present"),
        expr("count_if(is_missing) AS n_missing"),
        bool_or(
            ~col("is_missing") & ~col("text").rlike(rf"\A{NUMBER_PATTERN}\z")
        ).alias("has_text"),
        expr("bool_or(contains(text, '.')) AS has_point"),
    )
    headers = (
        lines.where(_is_header()).select("file_id", "line").dropDuplicates(["file_id"])
    )
    header_fields = headers.select(
        "file_id", posexplode(fields).alias("position", "name")
    )
    return header_fields.join(column_stats, ["file_id", "position"], "left").select(
        "file_id",
        expr("position + 1 AS field_no"),
        _trim_padding(col("name")).alias("column_name"),
        expr(
            "CASE WHEN has_text THEN 'string' WHEN n_missing = 0 AND NOT has_point THEN 'integer'"
            " ELSE 'double' END AS data_type"
        ),
        expr("coalesce(n_present, 0) AS n_present"),
        expr("coalesce(n_missing, 0) AS n_missing"),
    )
