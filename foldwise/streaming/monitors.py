"""Streaming jobs that upsert into a table with one current row per key."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from foldwise.functions.values import quoted
from foldwise.layout import Layout
from foldwise.operators.cleaning import non_finite_to_null, invalid_to_null
from foldwise.operators.distribution import unpivot_values
from foldwise.operators.metrics import CONFUSION_CELLS, confusion_counts, with_rates
from foldwise.operators.summaries import SUMMARY_STAT_COLUMNS
from foldwise.sources.logs import FOLD_KEY, get_unique_valid_scores
from foldwise.sources.reports import write_table
from foldwise.sources.upserts import UpsertTable
from foldwise.streaming.inbox import run_available_now

MICROSECONDS_PER_DAY = 86_400_000_000
SUMMARY_KEY = ("study_id", "model")
SUMMARY_PRECEDENCE = ("written_at", "summary_id")


def _for_each_batch(
    stream: DataFrame, output: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    run_available_now(
        stream.sparkSession,
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        output,
    )


def _upsert_changes(
    aggregates: DataFrame, key: tuple[str, ...], output: str
) -> DataFrame:
    """Upsert the running aggregates that changed in each micro-batch. Replaying a batch is idempotent."""

    def with_batch_no(rows: DataFrame, batch_no: int) -> DataFrame:
        return rows.withColumn("batch_no", lit(batch_no).cast("bigint"))

    table = UpsertTable(
        aggregates.sparkSession,
        f"{output}/table",
        with_batch_no(aggregates, 0).schema,
        key,
        ("batch_no",),
    )
    _for_each_batch(
        aggregates,
        output,
        lambda batch_df, batch_no: table.merge(with_batch_no(batch_df, batch_no)),
    )
    return table.read().drop("batch_no")


def fold_metrics_stream(score_log: DataFrame, output: str) -> DataFrame:
    """Maintain confusion counts and metrics per fold. Scores are deduplicated regardless of how late they arrive."""
    metrics = with_rates(confusion_counts(get_unique_valid_scores(score_log), FOLD_KEY))
    return _upsert_changes(
        metrics.select(
            *FOLD_KEY, *CONFUSION_CELLS, "accuracy", "precision", "recall", "f1"
        ),
        FOLD_KEY,
        output,
    )


def daily_profile_stream(
    rows: DataFrame, layout: Layout, output: str, time_column: str = "taken_at"
) -> DataFrame:
    """Maintain missing-value counts and statistics per UTC day and column. Late rows update their event-time day."""
    micros_expr = f"unix_micros({quoted(time_column)})"
    day_expr = f"date_from_unix_date(int(({micros_expr} - pmod({micros_expr}, {MICROSECONDS_PER_DAY})) div {MICROSECONDS_PER_DAY}))"
    dated_df = (
        invalid_to_null(rows, layout)
        .withColumn("day", expr(day_expr))
        .filter("day IS NOT NULL")
    )
    profile = (
        unpivot_values(dated_df, layout.measured, ["day"])
        .groupBy("day", "column_name")
        .agg(
            expr("count_if(value IS NULL) AS n_missing"),
            expr("count(value) AS n"),
            expr("avg(value) AS mean"),
            expr("stddev_samp(value) AS std"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
        )
    )
    return _upsert_changes(profile, ("day", "column_name"), output)


def upsert_metric_summaries(summaries: DataFrame, output: str) -> DataFrame:
    """Upsert the latest summary per study and model. A late-arriving older summary never replaces a newer one.

    Summaries with a null model name are quarantined in the ``refused`` directory.
    """
    rows = non_finite_to_null(summaries, SUMMARY_STAT_COLUMNS).select(
        *SUMMARY_KEY, "summary_id", "written_at", *SUMMARY_STAT_COLUMNS
    )
    table = UpsertTable(
        rows.sparkSession,
        f"{output}/table",
        rows.schema,
        SUMMARY_KEY,
        SUMMARY_PRECEDENCE,
    )

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        write_table(
            batch_df.filter("model IS NULL"),
            f"{output}/refused",
            f"batch_no={batch_no}",
        )
        table.merge(batch_df.filter("model IS NOT NULL"))

    _for_each_batch(rows, output, upsert_batch)
    return table.read()
