"""DuckDB batch SQL equivalents of the final output tables of `foldwise.queries.streams`."""

from foldwise.operators.summaries import SUMMARY_STAT_COLUMNS
from foldwise.queries.evaluation_sql import FOLD_METRICS
from foldwise.queries.exports_sql import ACCEPTED_LINES
from foldwise.queries.inputs_sql import (
    cells,
    cleaned_sql,
    expand_template,
    finite_or_null,
)

STREAM_CLEAN_EXPORT = ACCEPTED_LINES

STREAM_FOLD_METRICS = f'SELECT run_id, fold, tp, fp, fn, tn, accuracy, "precision", recall, f1 FROM {FOLD_METRICS}'

STREAM_DAILY_PROFILE = f"""
    SELECT make_timestamp(epoch_us(taken_at))::DATE AS day, column_name, count(*) - count(value) AS n_missing,
           count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
           max(value) AS max_value
    FROM {cells(cleaned_sql("screenings"), "taken_at")} WHERE taken_at IS NOT NULL GROUP BY ALL"""

UPSERT_METRIC_SUMMARIES = f"""
    SELECT study_id, model, summary_id, written_at, {expand_template(finite_or_null("#") + " AS #", SUMMARY_STAT_COLUMNS)}
    FROM metric_summaries WHERE model IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY study_id, model ORDER BY written_at DESC, summary_id DESC) = 1"""
