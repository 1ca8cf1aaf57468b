"""Tests for stream restarts and batch replay. The final tables are compared with SQL in `test_queries_against_sql`."""

from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from foldwise.layout import COHORT_LAYOUT, EXPORTS_LAYOUT, SCREENINGS_LAYOUT
from foldwise.queries import streams_sql
from foldwise.sources import upserts
from foldwise.sources.tables import read_table, create_small_df
from foldwise.sources.upserts import UpsertTable
from foldwise.streaming import appends, monitors
from foldwise.streaming.inbox import read_inbox
from tests import brute_force
from tests.support import assert_tables_equal, to_sorted_pandas, run_sql


def _run_with_restart(source_df, base_dir, job):
    """Write half of the rows to the inbox and run the job, then write the rest and restart it as a new query."""
    arrow_table = source_df.toArrow()
    spark = source_df.sparkSession
    for half in (
        arrow_table.slice(0, arrow_table.num_rows // 2),
        arrow_table.slice(arrow_table.num_rows // 2),
    ):
        spark.createDataFrame(half).coalesce(1).write.mode("append").parquet(
            str(base_dir / "inbox")
        )
        result_df = job(
            read_inbox(spark, str(base_dir / "inbox"), source_df.schema),
            str(base_dir / "out"),
        )
    return result_df


def test_deduplicates_lines_redelivered_after_restart(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "export_lines")
    result_df = _run_with_restart(
        lines_df,
        tmp_path,
        lambda stream_df, output: appends.clean_export_stream(
            stream_df, EXPORTS_LAYOUT, output
        ),
    )
    assert_tables_equal(
        result_df.toArrow(), run_sql(streams_sql.STREAM_CLEAN_EXPORT, odd_dir)
    )
    quarantined_pdf = to_sorted_pandas(
        spark.read.parquet(str(tmp_path / "out/lines")).where("status = 'quarantined'")
    )
    assert (
        set(quarantined_pdf.reason) == {"bad_width", "bad_number", "bad_label"}
        and quarantined_pdf.line.notna().all()
    )


def test_restarted_stream_scores_with_saved_model(spark, odd_dir, tmp_path):
    cohort_df = read_table(spark, odd_dir, "cohort")
    training_dfs = iter([cohort_df, cohort_df.where("subject_id > 0")])

    def run_scoring_job(stream_df, output):
        appends.save_scoring_model(next(training_dfs), COHORT_LAYOUT, output)
        return appends.score_stream(stream_df, SCREENINGS_LAYOUT, output)

    scores = to_sorted_pandas(
        _run_with_restart(
            read_table(spark, odd_dir, "screenings"), tmp_path, run_scoring_job
        ),
        "screening_id",
    ).score
    cohort_pdf, train_features = brute_force.load_cleaned_table(
        odd_dir, "cohort", labeled=True
    )
    scale = brute_force.median_scaler(train_features)
    weights = brute_force.logistic(
        scale(train_features), cohort_pdf.outcome.to_numpy(int), 0.1, "l2"
    )[0]
    margins = (
        scale(brute_force.load_cleaned_table(odd_dir, "screenings")[1]) @ weights[:-1]
        + weights[-1]
    )
    np.testing.assert_allclose(scores, 1 / (1 + np.exp(-margins)), atol=1e-6)


def test_scoring_model_requires_both_classes(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="both classes"):
        appends.save_scoring_model(
            read_table(spark, odd_dir, "cohort").where("outcome = 0"),
            COHORT_LAYOUT,
            str(tmp_path),
        )


@pytest.mark.parametrize(
    ("name", "job", "sql"),
    [
        ("fold_scores", monitors.fold_metrics_stream, streams_sql.STREAM_FOLD_METRICS),
        (
            "screenings",
            partial(monitors.daily_profile_stream, layout=SCREENINGS_LAYOUT),
            streams_sql.STREAM_DAILY_PROFILE,
        ),
        (
            "metric_summaries",
            monitors.upsert_metric_summaries,
            streams_sql.UPSERT_METRIC_SUMMARIES,
        ),
    ],
    ids=["fold metrics", "daily profile", "summaries"],
)
def test_replay_is_idempotent_after_crash_between_merge_and_commit(
    spark, odd_dir, tmp_path, monkeypatch, name, job, sql
):
    original_merge = UpsertTable.merge

    def merge_and_crash(table, batch_df):
        original_merge(table, batch_df)
        raise RuntimeError("simulated crash")

    def crash_and_retry(stream_df, output):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="simulated crash"
        ):
            patch.setattr(UpsertTable, "merge", merge_and_crash)
            job(stream_df, output=output)
        return job(stream_df, output=output)

    assert_tables_equal(
        _run_with_restart(
            read_table(spark, odd_dir, name), tmp_path, crash_and_retry
        ).toArrow(),
        run_sql(sql, odd_dir),
    )


def test_upserts_persist_across_snapshots_and_interrupted_merge(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "CHANGES_PER_SNAPSHOT", 2)

    def make_batch(*rows):
        return create_small_df(spark, rows, "key string, version int")

    table = UpsertTable(
        spark, str(tmp_path), make_batch().schema, ("key",), ("version",)
    )
    assert table.read().count() == 0
    for rows in ([("a", 5), ("b", 1)], [("a", 2)], [("c", 1), ("b", 3)]):
        table.merge(make_batch(*rows))
    # Simulate an interrupted merge, which leaves a corrupt file and no success marker.
    uncommitted_dir = tmp_path / "000000000003-changes"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("cut off")
    assert dict(table.read().collect()) == {"a": 5, "b": 3, "c": 1}
    table.merge(make_batch(("c", 4)))
    assert dict(table.read().collect()) == {"a": 5, "b": 3, "c": 4}
    assert table.expired() == [] and table.expired(1) == [
        f"{tmp_path}/{seq_num:012d}-changes" for seq_num in (1, 0)
    ]
