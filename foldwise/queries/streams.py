"""Queries that backfill the streaming jobs by replaying stored tables in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.layout import COHORT_LAYOUT, EXPORTS_LAYOUT, SCREENINGS_LAYOUT
from foldwise.runtime import scratch_path
from foldwise.sources.tables import read_table
from foldwise.streaming import appends, monitors
from foldwise.streaming.inbox import replay_as_stream


def _backfill(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return replay_as_stream(
        read_table(spark, data_dir, table_name),
        scratch_path(spark, f"{table_name}-inbox"),
    )


def stream_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stream of export lines and append each valid line exactly once."""
    lines_df = _backfill(spark, data_dir, "export_lines")
    return appends.clean_export_stream(
        lines_df, EXPORTS_LAYOUT, scratch_path(spark, "lines")
    )


def stream_score_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream of screenings with a logistic regression fitted once on the cohort."""
    output_dir = scratch_path(spark, "scores")
    appends.save_scoring_model(
        read_table(spark, data_dir, "cohort"), COHORT_LAYOUT, output_dir
    )
    return appends.score_stream(
        _backfill(spark, data_dir, "screenings"),
        SCREENINGS_LAYOUT,
        output_dir,
        keep=("site_id",),
    )


def stream_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each fold's confusion counts and metrics as its scores are logged."""
    return monitors.fold_metrics_stream(
        _backfill(spark, data_dir, "fold_scores"), scratch_path(spark, "fold-metrics")
    )


def stream_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily missing value counts, means and class balance as screenings arrive."""
    screenings_df = _backfill(spark, data_dir, "screenings")
    return monitors.daily_profile_stream(
        screenings_df, SCREENINGS_LAYOUT, scratch_path(spark, "daily-profile")
    )


def upsert_metric_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the saved summaries in micro-batches and return the latest summary for each study and model."""
    summaries_df = _backfill(spark, data_dir, "metric_summaries")
    return monitors.upsert_metric_summaries(
        summaries_df, scratch_path(spark, "current-summaries")
    )
