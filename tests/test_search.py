import numpy as np
import pandas as pd
import pytest
from foldwise.models.knn import NeighborVote
from foldwise.models.linear import LinearSvm, Logistic
from foldwise.operators.rebalancing import smote
from foldwise.operators.scaling import standardize
from foldwise.operators.scorers import Scorer
from foldwise.operators.splits import FoldDesign
from foldwise.plans import grids
from foldwise.plans.comparison import MAIN_FAMILIES
from foldwise.plans.search import Folds, build_candidate_table, nested_cv
from tests import brute_force
from tests.support import (
    to_sorted_pandas,
    make_rows,
    make_feature_names,
    make_binary_dataset,
)

DESIGN = FoldDesign(outer=3, inner=2)


def test_grids_are_numbered_with_the_last_parameter_fastest(spark):
    assert [len(family.grid) for family in MAIN_FAMILIES.values()] == [30, 5, 52, 54]
    table = to_sorted_pandas(
        build_candidate_table(spark, grids.SMALL_K_KNN_GRID), "candidate_no"
    )
    assert table.loc[[0, 1, 2, 27], ["metric", "k", "weights"]].values.tolist() == [
        ["euclidean", 3, "uniform"],
        ["euclidean", 3, "distance"],
        ["euclidean", 5, "uniform"],
        ["manhattan", 21, "distance"],
    ]


@pytest.mark.usefixtures("both_plans")
def test_nested_search_equals_a_plain_double_loop(spark):
    values, labels = make_binary_dataset(120)
    values *= [1, 30, 0.1]
    grid = NeighborVote.grid(
        metric=["euclidean", "manhattan"], k=[1, 4, 9], weights=["uniform", "distance"]
    )
    folds = Folds.of(
        make_rows(spark, values, labels), make_feature_names(values), DESIGN
    )
    search = nested_cv(folds.prepare(standardize), grid, "roc_auc")
    assigned = to_sorted_pandas(folds.assigned, "row_id")
    result = to_sorted_pandas(search.out_of_fold, "row_id")

    def scores(vote: NeighborVote, train: np.ndarray, test: np.ndarray) -> list[float]:
        scaled = brute_force.median_scaler(values[train])(values)
        settings = scaled[train], labels[train], vote.k, vote.metric, vote.weights
        return [brute_force.knn_score(row, *settings) for row in scaled[test]]

    winners = to_sorted_pandas(search.winner_table()).set_index("fold")
    for fold in DESIGN.test_folds:
        train, inner = (assigned.fold != fold).to_numpy(), np.stack(
            assigned.inner_folds
        )[:, fold - 1]
        splits = [(train & (inner != no), inner == no) for no in (1, 2)]
        means = [
            np.mean(
                [brute_force.roc_auc(labels[b], scores(vote, a, b)) for a, b in splits]
            )
            for vote in grid
        ]
        best = int(np.round(means, 9).argmax())
        assert search.winners[fold] == best and winners.roc_auc_mean[
            fold
        ] == pytest.approx(means[best])
        np.testing.assert_allclose(
            result.score[~train], scores(grid[best], train, ~train), atol=2e-9
        )


def test_synthetic_rows_are_never_scored(spark):
    values, labels = make_binary_dataset(150)
    folds = Folds.of(
        make_rows(spark, values, labels), make_feature_names(values), DESIGN
    ).prepare(smote)
    sizes = to_sorted_pandas(
        nested_cv(folds, [NeighborVote(k=3)], train_scores=True).metrics
    ).groupby("fold")
    assert (
        sizes.n.sum().tolist() == [150] * 3
        and sizes.n_positive.sum().tolist() == [labels.sum()] * 3
    )


def test_a_metric_of_ones_own_picks_the_winner(spark):
    values, labels = make_binary_dataset(300)
    folds = Folds.of(
        make_rows(spark, values, labels), make_feature_names(values), DESIGN
    )
    grid = Logistic.grid(balanced=[True, False])
    few_alarms = Scorer("few_alarms", "-avg(prediction)")
    own_recall = Scorer("own_recall", "sum(label * prediction) / sum(label)")
    for refit, winner in {"recall": 0, "specificity": 1, few_alarms: 1}.items():
        assert set((search := nested_cv(folds, grid, refit)).winners.values()) == {
            winner
        }
    board = to_sorted_pandas(search.leaderboard(own_recall))
    np.testing.assert_allclose(board.own_recall_mean, board.recall_mean)


def test_margins_are_calibrated_on_five_folds_whatever_the_search_uses(spark):
    values, labels = make_binary_dataset(200)
    designs = FoldDesign(outer=2, inner=3), FoldDesign(outer=2, inner=5)
    folds = (
        Folds.of(
            make_rows(spark, values, labels), make_feature_names(values), own
        ).prepare(standardize)
        for own in designs
    )
    three, five = (
        to_sorted_pandas(nested_cv(own, [LinearSvm(0.1)]).out_of_fold, "row_id").score
        for own in folds
    )
    np.testing.assert_allclose(three, five, atol=1e-6)


def test_impossible_searches_are_refused(spark):
    folds = Folds.of(make_rows(spark, *make_binary_dataset(20)), ["f0"], DESIGN)
    with pytest.raises(ValueError, match="one family"):
        nested_cv(folds, [Logistic(), LinearSvm()])
    with pytest.raises(ValueError, match="refit"):
        nested_cv(folds, [Logistic()], "luck")
