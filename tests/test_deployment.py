"""Tests for final model selection, persistence and scoring of new rows with the saved models."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from foldwise.cli import main
from foldwise.layout import COHORT_LAYOUT, FEATURES, Layout
from foldwise.operators.cleaning import get_labeled_rows
from foldwise.operators.splits import stratified_kfold
from foldwise.plans import grids
from foldwise.plans.comparison import MAIN_FAMILIES, Family
from foldwise.sources.tables import read_table
from tests import brute_force
from tests.support import to_sorted_pandas

THREE_FEATURE_LAYOUT = Layout("row_id", ("f0", "f1", "f2"), "label")
KEY = ["model", "referral_id", "feature"]


@pytest.fixture(scope="module")
def output(spark, small_dir, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("deployed")
    input_args = [
        "--input",
        f"{small_dir}/cohort.parquet",
        "--score",
        f"{small_dir}/referrals.parquet",
    ]
    assert main(["deploy_final_models", *input_args, "--output", str(output_dir)]) == 0
    return output_dir


@pytest.fixture(scope="module")
def result(output) -> pd.DataFrame:
    return pd.read_parquet(output / "shapley_values").sort_values(
        KEY, ignore_index=True
    )


def read_saved_table(output: Path, name: str) -> pd.DataFrame:
    return pd.read_parquet(max((output / "models").iterdir()) / name)


def pivot_features(
    result: pd.DataFrame,
    model: str,
    column: str,
    key: str = "referral_id",
    features=FEATURES,
) -> np.ndarray:
    return (
        result[result.model == model]
        .pivot(index=key, columns="feature", values=column)[list(features)]
        .to_numpy()
    )


def reference_preprocess(
    train: np.ndarray, test: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    imputed_train = brute_force.impute_knn(train, train)
    test = brute_force.impute_knn(train, test)
    return tuple(map(brute_force.median_scaler(imputed_train), (imputed_train, test)))


def test_every_row_is_explained_by_every_model(result, output, small_dir):
    referrals = brute_force.load_cleaned_table(small_dir, "referrals")[0]
    assert list(result) == [
        *KEY,
        "candidate_no",
        "cv_recall",
        "value",
        "phi",
        "base_value",
        "output",
        "prediction",
    ]
    assert (
        len(result)
        == len(result.drop_duplicates(KEY).dropna())
        == 4 * len(referrals) * len(FEATURES)
    )
    scores = pd.read_parquet(output / "scores").sort_values(KEY[:2])
    grouped = result.groupby(KEY[:2])
    np.testing.assert_allclose(
        grouped.phi.sum() + grouped.base_value.first(), scores.output, atol=1e-9
    )
    assert (
        scores.prediction
        == (scores.output > 0.5 * scores.model.isin(["KNN", "RandomForest"]))
    ).all()
    for entry in read_saved_table(output, "catalog").itertuples():
        assert (
            entry.params == MAIN_FAMILIES[entry.model].grid[entry.candidate_no].params
        )


def test_logistic_model_matches_reference_grid_search_and_refit(
    spark, result, small_dir
):
    cohort, values = brute_force.load_cleaned_table(small_dir, "cohort", labeled=True)
    labels = cohort.outcome.to_numpy(int)
    grid = grids.FINE_LOGISTIC_GRID
    folds = to_sorted_pandas(
        stratified_kfold(
            get_labeled_rows(read_table(spark, small_dir, "cohort"), COHORT_LAYOUT)
        ),
        "row_id",
    ).fold
    recalls = np.zeros(len(grid))
    for is_test in (folds.to_numpy() == fold for fold in range(1, 6)):
        train, positives = reference_preprocess(
            values[~is_test], values[is_test & (labels == 1)]
        )
        for i, candidate in enumerate(grid):
            theta = brute_force.logistic(
                train, labels[~is_test], candidate.c, candidate.penalty
            )[0]
            recalls[i] += (positives @ theta[:-1] + theta[-1] > 1e-9).mean() / 5
    logistic_rows = result[result.model == "LogisticRegression"]
    best_idx = recalls.round(9).argmax()
    assert set(logistic_rows.candidate_no) == {
        best_idx
    } and logistic_rows.cv_recall.iloc[0] == pytest.approx(recalls[best_idx])

    train, referrals = reference_preprocess(
        values, brute_force.load_cleaned_table(small_dir, "referrals")[1]
    )
    theta = brute_force.logistic(
        train, labels, grid[best_idx].c, grid[best_idx].penalty
    )[0]
    np.testing.assert_allclose(
        pivot_features(result, "LogisticRegression", "value"), referrals, atol=1e-9
    )
    np.testing.assert_allclose(
        pivot_features(result, "LogisticRegression", "phi"),
        theta[:-1] * referrals,
        atol=1e-5,
    )
    np.testing.assert_allclose(logistic_rows.base_value, theta[-1], atol=1e-5)


def test_saved_models_reproduce_results_without_training_input(
    result, output, small_dir, tmp_path
):
    subset = (
        pd.read_parquet(f"{small_dir}/referrals.parquet")
        .drop(columns="outcome")
        .iloc[::3]
    )
    subset.to_parquet(tmp_path / "new.parquet", index=False)
    path_args = [
        "--input",
        str(tmp_path / "new.parquet"),
        "--output",
        str(tmp_path / "out"),
    ]
    assert (
        main(["score_saved_models", *path_args, "--models", str(output / "models")])
        == 0
    )
    rescored = pd.read_parquet(tmp_path / "out/shapley_values").sort_values(
        KEY, ignore_index=True
    )
    pd.testing.assert_frame_equal(
        rescored,
        result[result.referral_id.isin(subset.referral_id)].reset_index(drop=True),
    )
