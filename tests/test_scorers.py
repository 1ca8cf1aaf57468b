"""Metrics of one's own, and the search that is won by each of several."""

import numpy as np
import pandas as pd
import pytest

from foldwise.cli import main
from foldwise.layout import Layout
from foldwise.operators.scorers import (
    CurveScorer,
    Scorer,
    validate_metrics,
    compute_metric_values,
)
from foldwise.plans import grids
from foldwise.plans.scorer_study import AVERAGE_PRECISION, SCORERS, tune_with_scorers
from foldwise.queries import studies
from tests import brute_force
from tests.support import to_sorted_pandas, make_rows, sizes_differ_by_at_most_one

SCORER_NAMES = [str(scorer) for scorer in SCORERS]


def reference_metrics(labels: np.ndarray, scores: np.ndarray) -> dict[str, float]:
    is_positive = labels == 1
    is_flagged = scores > 0.5
    tp = (is_positive & is_flagged).sum()
    n_positive = is_positive.sum()
    n_flagged = is_flagged.sum()
    precisions = [is_positive[scores >= score].mean() for score in scores[is_positive]]
    return {
        "f1": 2 * tp / max(1, n_positive + n_flagged),
        "recall": tp / max(1, n_positive),
        "precision": tp / max(1, n_flagged),
        "roc_auc": (
            brute_force.roc_auc(labels, scores)
            if 0 < n_positive < len(labels)
            else np.nan
        ),
        "specificity": (~is_positive & ~is_flagged).sum()
        / max(1, (~is_positive).sum()),
        "average_precision": np.mean(precisions) if precisions else np.nan,
    }


def ordered_folds(labels: np.ndarray, k: int) -> np.ndarray:
    dealt = np.arange(len(labels)) % k
    folds = np.zeros(len(labels), int)
    for label in (0, 1):
        folds[labels == label] = np.sort(dealt[np.sort(labels) == label])
    return folds


def reference_knn_scores(
    values: np.ndarray, labels: np.ndarray, is_test: np.ndarray, candidate_no: int
) -> np.ndarray:
    vote = grids.SMALL_K_KNN_GRID[candidate_no]
    scaled = brute_force.median_scaler(values[~is_test])(values)
    settings = scaled[~is_test], labels[~is_test], vote.k, vote.metric, vote.weights
    return np.array([brute_force.knn_score(row, *settings) for row in scaled[is_test]])


def reference_inner_means(values: np.ndarray, labels: np.ndarray) -> pd.DataFrame:
    """One line per candidate and one column per scorer."""
    inner = ordered_folds(labels, 3)
    trials = [
        {
            "no": no,
            **reference_metrics(
                labels[inner == fold],
                reference_knn_scores(values, labels, inner == fold, no),
            ),
        }
        for no in range(len(grids.SMALL_K_KNN_GRID))
        for fold in np.unique(inner)
    ]
    return pd.DataFrame(trials).groupby("no").mean().round(9)


def assert_matches_reference_search(
    result: pd.DataFrame, values: np.ndarray, labels: np.ndarray
) -> None:
    by_scorer = dict(list(result.groupby("scorer")))
    assert sorted(by_scorer) == sorted(SCORER_NAMES)
    folds = by_scorer["f1"].fold.to_numpy()
    for fold in np.unique(folds):
        means = reference_inner_means(values[folds != fold], labels[folds != fold])
        for name, rows in by_scorer.items():
            best = means[name].fillna(-1).idxmax()
            tested = rows[folds == fold]
            assert set(zip(tested.fold, tested.candidate_no)) == {(fold, best)}
            np.testing.assert_allclose(tested.inner_mean, means[name][best], atol=2e-9)
            np.testing.assert_allclose(
                tested.score,
                reference_knn_scores(values, labels, folds == fold, best),
                atol=2e-9,
            )
    assert (result.prediction == (result.score > 0.5)).all()


@pytest.mark.usefixtures("both_plans")
def test_metrics_of_tied_scores_and_of_groups_with_one_class(spark):
    random = np.random.default_rng(3)
    scores = random.integers(0, 21, 240) / 20
    group = np.arange(240) % 4
    labels = np.where(group < 2, group, random.random(240) < scores).astype(int)
    rows = make_rows(
        spark,
        scores[:, None],
        labels,
        score=scores,
        prediction=(scores > 0.5).astype(int),
        fold=group,
    )
    values = to_sorted_pandas(compute_metric_values(rows, ["fold"], SCORERS)).pivot(
        index="fold", columns="metric", values="value"
    )
    expected = pd.DataFrame(
        [reference_metrics(labels[group == no], scores[group == no]) for no in range(4)]
    )
    np.testing.assert_allclose(values[SCORER_NAMES], expected[SCORER_NAMES])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_scorers_search_equals_plain_loops(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table, values = brute_force.load_cleaned_table(data_dir, "cohort", labeled=True)
    result = studies.tune_with_scorers(spark, data_dir)
    assert result.schema.simpleString() == (
        "struct<scorer:string,subject_id:bigint,outcome:int,fold:int,candidate_no:int,inner_mean:double,"
        "score:double,prediction:int>"
    )
    result = to_sorted_pandas(result, "subject_id")
    assert sizes_differ_by_at_most_one(result, ["scorer", "outcome"], "fold")
    assert_matches_reference_search(result, values, table.outcome.to_numpy(int))


def test_the_first_candidate_wins_where_a_scorer_is_never_defined(spark, tmp_path):
    values = np.random.default_rng(0).normal(size=(12, 2))
    labels = (np.arange(12) == 4).astype(int)
    result = tune_with_scorers(
        make_rows(spark, values, labels),
        Layout("row_id", ("f0", "f1"), "label"),
        str(tmp_path),
    )
    result = to_sorted_pandas(result, "row_id")
    assert set(result.scorer[result.inner_mean.isna()]) == {
        "roc_auc",
        "average_precision",
    }
    assert_matches_reference_search(result, values, labels)


def test_the_command_takes_folds_and_own_scorers_and_reports_each_under_all(
    small_dir, tmp_path
):
    paths = ["--input", f"{small_dir}/cohort.parquet", "--output", str(tmp_path)]
    own = [
        "brier=-avg(pow(score - label, 2))",
        "curve:youden=max(try_divide(tp, tp + fn) - try_divide(fp, fp + tn))",
    ]
    options = [
        "--seed",
        "7",
        "--outer-folds",
        "3",
        "--inner-folds",
        "2",
        "--scorers",
        "average_precision",
        *own,
    ]
    assert main(["tune_with_scorers", *paths, *options]) == 0
    summary = pd.read_parquet(tmp_path / "summary").set_index(["scorer", "metric"])
    assert (
        len(summary) == 3 * 3
        and len(pd.read_parquet(tmp_path / "inner_means")) == 3 * 3 * 3
    )
    for scorer, rows in pd.read_parquet(tmp_path / "predictions").groupby("scorer"):
        brier = -((rows.score - rows.outcome) ** 2).groupby(rows.fold).mean()
        assert summary.loc[scorer, "brier"].tolist() == pytest.approx(
            [3, brier.mean(), brier.std(ddof=0)]
        )


@pytest.mark.parametrize(
    "metrics, message",
    [
        ([], "at least one"),
        (["f1", Scorer("f1", "avg(label)")], "name of its own"),
        (["luck"], "must be a scorer"),
        ([Scorer("typo", "avg(lable)")], "typo is no valid aggregate"),
        ([Scorer("cut_off", "avg(label")], "cut_off is no valid aggregate"),
        ([Scorer("per_row", "label")], "per_row is no valid aggregate"),
        (
            [AVERAGE_PRECISION, CurveScorer("of_rows", "avg(label)")],
            "of_rows is no valid aggregate",
        ),
    ],
)
def test_faulty_scorers_are_refused_before_any_fit(spark, metrics, message):
    with pytest.raises(ValueError, match=message):
        validate_metrics(spark, metrics)
