"""Where intermediate results go, and the shape of the physical plans."""

import re
from types import SimpleNamespace

import numpy as np
import pytest

from foldwise import runtime
from foldwise.queries import evaluation, models, profiling, sampling
from foldwise.runtime import materialize, pinned
from foldwise.sources.reports import write_table
from tests.support import shuffled_bytes


def _explain_plan(result, capsys) -> str:
    result.explain("formatted")
    return capsys.readouterr().out


def test_checkpoints_and_scratch_lie_in_the_configured_folder(spark):
    folder = spark.conf.get(runtime.CHECKPOINT_SETTING)
    assert runtime.materialize(spark.range(5)).count() == 5
    assert folder in spark.sparkContext.getCheckpointDir() and runtime.scratch_path(
        spark, "x"
    ).startswith(folder)


def test_a_cluster_without_a_shared_folder_is_refused():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_a_rerun_leaves_a_folder_with_other_files_alone(spark, tmp_path):
    for _ in range(2):
        assert write_table(spark.range(3), str(tmp_path), "summary").count() == 3
    notes = tmp_path / "summary" / "notes.txt"
    notes.write_text("made up for the test")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(spark.range(3), str(tmp_path), "summary")
    assert notes.exists()


def test_an_oversized_broadcast_is_refused(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1_000)
    with pytest.raises(ValueError, match="too many to broadcast"):
        runtime.broadcast_value(spark, np.zeros(1_000))


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize(
    "query",
    [
        sampling.nested_folds,
        sampling.balanced_weights,
        profiling.describe_by_site,
        evaluation.roc_curve,
        evaluation.site_metrics,
        models.predict_forest,
    ],
)
def test_partitioned_plans_have_no_single_task_step_or_cross_join(
    spark, odd_dir, capsys, query
):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython",
        _explain_plan(query(spark, odd_dir), capsys),
    )


def test_a_split_reads_two_columns_and_pushes_its_filter_down(spark, odd_dir, capsys):
    plan = _explain_plan(sampling.stratified_split(spark, odd_dir), capsys)
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<screening_id:bigint,outcome:int>"
    }
    assert "In(outcome, [0,1])" in plan


def test_a_leaderboard_is_cut_before_its_shuffle(spark, odd_dir, capsys):
    assert "row_number(), 5, Partial" in _explain_plan(
        evaluation.search_leaderboard(spark, odd_dir), capsys
    )


@pytest.mark.parametrize("n_tasks", [1, 2, 5])
def test_a_join_with_pinned_rows_shuffles_only_its_other_side(spark, n_tasks):
    large = materialize(
        spark.range(5_000).selectExpr(
            "int(id % 7) AS key", "sha2(string(id), 256) AS load"
        )
    )
    small = materialize(
        spark.range(7)
        .selectExpr("int(id) AS key")
        .join(large.select("key").distinct(), "key")
    )
    with pinned(large, "key", n_tasks) as placed, shuffled_bytes(spark) as written:
        assert (
            placed.rows.join(placed.beside(small).groupBy("key").count(), "key")
            .toArrow()
            .num_rows
            == 5_000
        )
    assert sum(written) < 2_000
