import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import Imputer

from foldwise import limits
from foldwise.operators.chain import prepare, without_replay
from foldwise.operators.rebalancing import smote, generate_smote_rows
from foldwise.operators.scaling import (
    impute_median,
    impute_median_and_standardize,
    standardize,
)
from foldwise.operators.spark_ml import spark_ml_step
from foldwise.runtime import materialize
from tests import brute_force
from tests.support import (
    to_sorted_pandas,
    make_rows,
    make_feature_names,
    make_binary_dataset,
)


def _make_correlated_with_missing(
    n: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(seed)
    whole = (
        50
        + random.normal(size=(n, 1)) * [9, 20, -5, 1]
        + random.normal(size=(n, 4)) * [3, 4, 2, 1]
    )
    observed = np.where(random.random(whole.shape) < [0.1, 0.4, 0.2, 0], np.nan, whole)
    observed[0, :3] = np.nan
    return whole, observed


def _run_preprocessing(spark, values: np.ndarray, *steps, **columns) -> np.ndarray:
    names = make_feature_names(values)
    return to_sorted_pandas(
        prepare(make_rows(spark, values, **columns), names, *steps).rows, "row_id"
    )[names].to_numpy()


def test_the_single_scan_equals_imputing_and_then_scaling(spark):
    values = np.c_[
        _make_correlated_with_missing(41)[1], np.full(41, 0.1), np.full(41, np.nan)
    ]
    values[3, 4] = np.nan
    expected = brute_force.median_scaler(values)(values)
    np.testing.assert_allclose(
        _run_preprocessing(spark, values, impute_median, standardize),
        expected,
        atol=1e-12,
    )
    np.testing.assert_allclose(
        _run_preprocessing(spark, values, impute_median_and_standardize),
        expected,
        atol=1e-12,
    )


def test_a_spark_ml_stage_is_fitted_separately_for_each_fit(spark):
    values = np.array([[1], [3], [np.nan], [10], [np.nan]])
    fit = np.int32([0, 0, 0, 1, 1])
    step = spark_ml_step(Imputer(inputCols=["f0"], outputCols=["f0"], strategy="mean"))
    assert _run_preprocessing(spark, values, step, fit=fit).ravel().tolist() == [
        1,
        3,
        2,
        10,
        10,
    ]


@pytest.mark.usefixtures("both_plans")
def test_synthetic_rows_lie_between_near_minority_rows(spark):
    values = make_binary_dataset(460)[0].round(1)
    values[:12] = 0.5
    labels = np.repeat([1, 0, 0, 1, 1, 0], [40, 300, 20, 50, 5, 45])
    fit = np.int32([0] * 340 + [1] * 70 + [2] * 50)
    made = to_sorted_pandas(
        generate_smote_rows(
            make_rows(spark, values, labels, fit=fit), make_feature_names(values)
        ),
        "fit",
        "synthetic_no",
    )
    assert (
        made.synthetic_no.tolist() == [*range(1, 261), *range(1, 31)]
        and made.label.tolist() == [1] * 260 + [0] * 30
    )
    choices = set()
    for row in made.itertuples():
        others = (
            (fit == row.fit) & (labels == row.label) & (np.arange(460) != row.base_id)
        )
        choices.add(
            brute_force.nearest(values[row.base_id], values, 5, usable=others).index(
                row.neighbor_id
            )
        )
    between = values[made.base_id] + made.gap.to_numpy()[:, None] * (
        values[made.neighbor_id] - values[made.base_id]
    )
    np.testing.assert_allclose(made[make_feature_names(values)], between)
    assert (
        choices == set(range(5))
        and 0.4 < made.gap.mean() < 0.6
        and made.base_id.nunique() > 50
    )


def test_oversampling_balances_training_rows_only_and_ignores_partitioning(spark):
    values, labels = make_binary_dataset(90)
    chains = [
        prepare(
            make_rows(spark, values, labels, n),
            make_feature_names(values),
            smote,
            standardize,
        )
        for n in (1, 4)
    ]
    first, second = (to_sorted_pandas(chain.rows, "row_id") for chain in chains)
    assert first.label.mean() == 0.5 and (~first.is_synthetic).sum() == 90
    np.testing.assert_allclose(first.f0, second.f0, atol=1e-12)
    assert first.f0.mean() == pytest.approx(0, abs=1e-12)
    assert chains[0].transform(make_rows(spark, values, labels)).count() == 90


def test_synthetic_ids_lie_below_negative_real_ones(spark):
    values, labels = make_binary_dataset(90)
    rows = make_rows(spark, values, labels, row_id=np.arange(90) - 45)
    balanced = to_sorted_pandas(prepare(rows, make_feature_names(values), smote).rows)
    assert (
        balanced.row_id.is_unique
        and balanced.row_id[balanced.is_synthetic].max() == -46
    )
