import numpy as np
import pytest

from foldwise.layout import FEATURES
from foldwise.models import stored
from foldwise.models import newton
from foldwise.models.calibration import platt_calibrate
from foldwise.models.linear import LinearSvm, Logistic
from foldwise.queries import models, models_sql, sampling
from tests import brute_force
from tests.support import (
    assert_tables_equal,
    to_sorted_pandas,
    make_rows,
    make_feature_names,
    run_sql,
    make_binary_dataset,
)


def _make_two_training_sets(spark):
    """Two training sets. f3 is constant, and the second set is small and separable."""
    values, labels = make_binary_dataset(230, 4)
    values[:, 3] = 0
    labels[200:] = values[200:, 0] > 0
    fit = np.int32([0] * 200 + [4] * 30)
    return values, labels, fit, make_rows(spark, values, labels, fit=fit)


def test_logistic_grid_reaches_every_minimum(spark):
    values, labels, fit, rows = _make_two_training_sets(spark)
    grid = [
        *Logistic.grid(c=[0.001, 0.05, 2.0], penalty=["l1", "l2"]),
        Logistic(1.0, "none"),
    ]
    fitted = Logistic.fit_grid(rows, make_feature_names(values), grid)
    for fit_no, candidates in ((0, grid), (4, grid[:-1])):
        for no, candidate in enumerate(candidates):
            weights, objective = brute_force.logistic(
                values[fit == fit_no],
                labels[fit == fit_no],
                candidate.c,
                candidate.penalty,
            )
            np.testing.assert_allclose(fitted.weights[fit_no][no], weights, atol=1e-6)
            assert fitted.objectives[fit_no][no] == pytest.approx(objective, rel=1e-9)
    assert not fitted.weights[0][0, :-1].any()
    separated = to_sorted_pandas(fitted.choose({4: 6}).predict(rows.where("fit = 4")))
    assert separated.prediction.equals(separated.label)


def test_support_vector_machines_reach_the_dual_bound(spark):
    values, labels, fit, rows = _make_two_training_sets(spark)
    grid = LinearSvm.grid(c=[0.01, 1.0, 30.0])
    fitted = LinearSvm.fit_grid(rows, make_feature_names(values), grid)
    for fit_no in (0, 4):
        for no, candidate in enumerate(grid):
            problem = values[fit == fit_no], labels[fit == fit_no], candidate.c
            reached = brute_force.hinge_objective(*problem, fitted.weights[fit_no][no])
            assert fitted.objectives[fit_no][no] == pytest.approx(reached)
            assert reached <= 1.001 * brute_force.hinge_lower_bound(*problem)


def test_support_vector_machines_converge_on_many_tiny_fits(spark):
    values, labels = make_binary_dataset(240, 8)
    fit = np.arange(240, dtype=np.int32) // 20
    fitted = LinearSvm.fit_grid(
        make_rows(spark, values, labels, 1, fit=fit),
        make_feature_names(values),
        [LinearSvm(100.0)],
    )
    for fit_no, (objective,) in fitted.objectives.items():
        assert objective <= 1.001 * brute_force.hinge_lower_bound(
            values[fit == fit_no], labels[fit == fit_no], 100
        )


def test_one_class_gives_a_constant_model_and_no_terms(spark):
    rows = make_rows(spark, make_binary_dataset(9)[0], np.ones(9))
    fitted = Logistic.fit_grid(rows, ["f0"], [Logistic()])
    assert fitted.terms(spark).count() == 0
    assert (
        to_sorted_pandas(fitted.choose({0: 0}).predict(rows)).prediction.tolist()
        == [1] * 9
    )


@pytest.mark.parametrize("settings", [{"c": 0}, {"penalty": "l3"}])
def test_impossible_parameters_are_refused(settings):
    with pytest.raises(ValueError):
        Logistic(**settings)


def test_linear_queries_on_odd_screenings(spark, odd_dir):
    table, values = brute_force.load_cleaned_table(odd_dir, "screenings", labeled=True)
    problem = brute_force.median_scaler(values)(values), table.outcome.to_numpy(int)
    terms = [*FEATURES, "intercept"]
    single = (
        to_sorted_pandas(models.logistic_regression(spark, odd_dir))
        .set_index("term")
        .loc[terms]
    )
    np.testing.assert_allclose(
        single.weight, brute_force.logistic(*problem, 0.1, "l2")[0], atol=1e-7
    )
    assert single.loc["skin_thickness", ["fill", "center", "spread"]].tolist() == [
        0,
        0,
        1,
    ]
    for (c, penalty), model in to_sorted_pandas(
        models.logistic_path(spark, odd_dir)
    ).groupby(["c", "penalty"]):
        np.testing.assert_allclose(
            model.set_index("term").weight[terms],
            brute_force.logistic(*problem, c, penalty)[0],
            atol=1e-5,
        )
    assert models.linear_svm(
        spark, odd_dir
    ).first().objective <= 1.001 * brute_force.hinge_lower_bound(*problem, 1)


def test_cross_validation_matches_a_plain_loop(spark, small_dir):
    table, values = brute_force.load_cleaned_table(
        small_dir, "screenings", labeled=True
    )
    labels = table.outcome.to_numpy(int)
    folds = to_sorted_pandas(
        sampling.ordered_kfold(spark, small_dir), "screening_id"
    ).fold
    result = to_sorted_pandas(models.cross_validate_logistic(spark, small_dir))
    assert len(result) == 10
    for row in result.itertuples():
        train = (folds != row.fold).to_numpy()
        scaled = brute_force.median_scaler(values[train])(values)
        scored = train == (row.split == "train")
        weights = brute_force.logistic(scaled[train], labels[train], 0.1, "l2")[0]
        margins = scaled[scored] @ weights[:-1] + weights[-1]
        expected = (
            scored.sum(),
            ((margins > 0) == labels[scored]).mean(),
            brute_force.roc_auc(labels[scored], margins),
        )
        assert (row.n_rows, row.accuracy, row.roc_auc) == pytest.approx(
            expected, abs=1e-5
        )


@pytest.mark.usefixtures("both_plans")
def test_calibration_minimizes_the_loss_of_every_group(spark):
    values, labels = make_binary_dataset(260)
    group = np.repeat([1, 2, np.nan, 4, 5, 6], [100, 100, 20, 20, 19, 1])
    margins = values[:, 0]
    margins[100:200] = 5e6 + 1e3 * margins[100:200]
    labels[200:220], margins[220:240], labels[240:259] = margins[200:220] > 0, 0.1, 0
    scored = make_rows(spark, np.c_[group, margins], labels).withColumnRenamed(
        "f1", "margin"
    )
    curves = to_sorted_pandas(platt_calibrate(scored, ["f0"]), "f0")
    assert len(curves) == 6 and curves.slope[2:5].tolist() == [0, 0, 0]
    for curve in curves.itertuples():
        own = np.isnan(group) if np.isnan(curve.f0) else group == curve.f0
        targets = np.where(
            labels[own],
            (curve.n_positive + 1) / (curve.n_positive + 2),
            1 / (curve.n_negative + 2),
        )
        logits = curve.slope * margins[own] + curve.intercept
        errors = 1 / (1 + np.exp(-logits)) - targets
        assert (errors.mean(), (errors * logits).mean()) == pytest.approx(
            (0, 0), abs=1e-7
        )
        assert curve.loss == pytest.approx(
            (np.logaddexp(0, logits) - targets * logits).mean()
        )


def test_stored_models_may_take_several_passes(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(stored, "MODELS_PER_PASS", 2)
    assert_tables_equal(
        models.predict_linear(spark, odd_dir).toArrow(),
        run_sql(models_sql.PREDICT_LINEAR, odd_dir),
    )


def test_an_unfinished_fit_is_an_error(spark, monkeypatch):
    monkeypatch.setattr(newton, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        Logistic().fit(make_rows(spark, *make_binary_dataset(50)), ["f0", "f1"])
