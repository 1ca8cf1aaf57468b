import numpy as np
import pytest

from foldwise.models import linear, newton
from foldwise.models.linear import Logistic
from foldwise.operators.blocks import Blocks
from foldwise.operators.scaling import impute_median, standardize
from foldwise.operators.splits import FoldDesign
from foldwise.plans import search
from tests.support import (
    to_sorted_pandas,
    make_rows,
    make_feature_names,
    make_binary_dataset,
)

GRID = Logistic.grid(c=[0.1, 1.0, 10.0], penalty=["l1", "l2"])


def _prepare_folds(spark, design: FoldDesign) -> search.Folds:
    values, labels = make_binary_dataset(300)
    values[::6, 1] = np.nan
    folds = search.Folds.of(
        make_rows(spark, values, labels), make_feature_names(values), design
    )
    return folds.prepare(impute_median, standardize)


@pytest.mark.parametrize(
    "design", [FoldDesign(3), FoldDesign(3, 2, test_size=0.2)], ids=["plain", "nested"]
)
def test_rows_are_packed_once_for_all_linear_fits(spark, monkeypatch, design):
    folds = _prepare_folds(spark, design)
    original_pack = Blocks.pack
    packed_counts = []
    expected = Logistic.fit_grid(
        folds.prepared.train, folds.prepared.features, GRID
    ).weights
    monkeypatch.setattr(
        Blocks,
        "pack",
        lambda df, columns: packed_counts.append(df.count())
        or original_pack(df, columns),
    )
    weights = folds.fit_grid(GRID).weights
    assert packed_counts == [300] and list(weights) == list(expected)
    np.testing.assert_allclose(
        list(weights.values()), list(expected.values()), rtol=0, atol=1e-9
    )


def test_linear_grid_margins_are_not_materialized(spark, monkeypatch):
    folds = _prepare_folds(spark, FoldDesign(3))
    key_cols = ["fit", "row_id", "candidate_no"]
    decisions_df = folds.fit_grid(GRID).decisions(
        folds.prepared.real.where("NOT is_train")
    )
    expected = to_sorted_pandas(
        decisions_df.selectExpr(
            "fit", "row_id", "explode(decisions) AS (candidate_no, score)"
        ),
        *key_cols,
    )
    monkeypatch.setattr(
        search, "materialize", lambda _: pytest.fail("the margins were stored")
    )
    scores = to_sorted_pandas(search.compute_out_of_fold_scores(folds, GRID), *key_cols)
    assert scores[key_cols].equals(expected[key_cols])
    np.testing.assert_allclose(scores.score, expected.score, rtol=0, atol=1e-12)


def test_warm_start_reduces_passes_and_converges_to_same_weights(spark, monkeypatch):
    values, labels = make_binary_dataset(100_000)
    df = make_rows(spark, values, labels)
    original_one_pass = newton._one_pass
    models_per_pass = []
    monkeypatch.setattr(
        newton,
        "_one_pass",
        lambda *args: models_per_pass.append(len(args[2])) or original_one_pass(*args),
    )
    warm_start_weights = Logistic.fit_grid(
        df, make_feature_names(values), GRID
    ).weights[0]
    assert sum(models_per_pass) <= 3 * len(GRID)
    monkeypatch.setattr(linear, "FEWEST_ROWS_FOR_PILOT", np.inf)
    np.testing.assert_allclose(
        warm_start_weights,
        Logistic.fit_grid(df, make_feature_names(values), GRID).weights[0],
        rtol=0,
        atol=1e-6,
    )
