import numpy as np
import pytest

from foldwise.operators import curves, metrics
from foldwise.operators.summaries import apply_display_names, union_results
from foldwise.sources.tables import create_small_df
from tests import brute_force
from tests.support import to_sorted_pandas, make_rows


def _make_scores_df(spark, pairs, fold: int = 1):
    rows = [(fold, label, score, int(score > 0.5)) for label, score in pairs]
    return create_small_df(
        spark, rows, "fold int, label int, score double, prediction int"
    )


def test_metrics_and_areas_by_hand(spark):
    scored = _make_scores_df(
        spark, [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.4), (0, 0.3), (0, 0.1)]
    )
    result = metrics.binary_metrics(scored).first()
    assert [result[cell] for cell in metrics.CONFUSION_CELLS] == [2, 1, 1, 2]
    assert [result[name] for name in (*metrics.RATES, "roc_auc")] == pytest.approx(
        [2 / 3] * 5 + [5 / 6]
    )
    areas = curves.pr_areas(metrics.ScoreCounts.of(scored)).first()
    assert (
        areas.average_precision,
        areas.pr_auc,
        areas.no_skill_rate,
    ) == pytest.approx((29 / 36, 61 / 72, 0.5))


def test_no_rows_give_zero_rates_and_no_area(spark):
    result = metrics.binary_metrics(_make_scores_df(spark, [])).first()
    assert (result.n, result.f1, result.roc_auc) == (0, 0, None)


def test_fold_mean_and_pooled_percentages_differ_on_unequal_folds(spark):
    scored = _make_scores_df(spark, [(1, 0.9)]).union(
        _make_scores_df(spark, [(1, 0.9), (1, 0.1), (1, 0.2)], fold=2)
    )
    cells = to_sorted_pandas(
        metrics.confusion_across_folds(metrics.confusion_counts(scored, ["fold"])),
        "actual",
        "predicted",
    )
    assert cells.loc[
        3, ["fold_mean_percent", "pooled_percent"]
    ].tolist() == pytest.approx([200 / 3, 50])
    assert cells.pooled_percent[:2].isna().all()


def test_only_points_on_an_even_stretch_are_dropped(spark):
    scored = _make_scores_df(
        spark, [(1, 0.9), (1, 0.8), (1, 0.7), (1, 0.6), (0, 0.5), (0, 0.4), (0, 0.3)]
    )
    counts = metrics.ScoreCounts.of(scored)
    assert to_sorted_pandas(curves.roc_curve(counts), "point_no").threshold[
        1:
    ].tolist() == [0.9, 0.6, 0.3]
    assert curves.roc_curve(counts, drop_intermediate=False).count() == 8


def test_a_grid_point_on_a_vertical_step_takes_its_top(spark):
    scored = _make_scores_df(
        spark, [(1, 0.9), (0, 0.8), (1, 0.7), (1, 0.6), (0, 0.5), (0, 0.4), (1, 0.3)]
    )
    heights = to_sorted_pandas(
        curves.interpolate_roc(metrics.ScoreCounts.of(scored)), "point_no"
    ).tpr
    assert len(heights) == 100 and heights[[0, 32, 33, 98, 99]].tolist() == [
        0.25,
        0.25,
        0.75,
        0.75,
        1,
    ]


def test_sketched_area_keeps_its_bound_however_scores_are_spread(spark):
    random = np.random.default_rng(0)
    labels = (random.random(4_000) < 0.3).astype(int)
    signal = random.normal(labels, 1)
    rare = (np.arange(4_000) < 3).astype(int)
    cases = [
        (labels, 0.5 + 1e-12 * signal),
        (labels, np.exp(40 * signal)),
        (labels, np.where(random.random(4_000) < 0.4, 0.3, signal.round())),
        (rare, signal),
        (np.array([0, 1, 1]), np.array([0.2, 0.2, 0.7])),
        (np.array([1, 1]), np.array([0.2, 0.7])),
    ]
    values = np.concatenate(
        [
            np.c_[np.full(len(scores), no), scores]
            for no, (_, scores) in enumerate(cases)
        ]
    )
    scored = make_rows(
        spark, values, np.concatenate([case[0] for case in cases])
    ).withColumnRenamed("f1", "score")
    result = to_sorted_pandas(metrics.approx_roc_auc(scored, ["f0"]), "f0")
    np.testing.assert_allclose(
        result.roc_auc,
        [*(brute_force.roc_auc(*case) for case in cases[:-1]), np.nan],
        atol=0.002,
    )
    assert result.n_positive.tolist() == [case[0].sum() for case in cases]


def test_tables_are_stacked_by_name_and_relabelled_exactly(spark):
    stacked = union_results(
        [
            spark.sql("SELECT 'SVC' model, 1 f1"),
            spark.sql("SELECT 2 f1, 'SVC ' model, 5 extra"),
        ]
    )
    named = to_sorted_pandas(
        apply_display_names(stacked, {"model": {"SVC": "SVM"}}, {"f1": "F1 Score"}),
        "F1 Score",
    )
    assert named.model.tolist() == ["SVM", "SVC "] and named.extra.isna().tolist() == [
        True,
        False,
    ]
