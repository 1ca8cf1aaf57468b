"""Check the invariants of queries whose output is randomly sampled or computed on a grid."""

import numpy as np
import pytest

from foldwise.layout import FEATURES
from foldwise.queries import evaluation, evaluation_sql, sampling
from tests import brute_force
from tests.support import to_sorted_pandas, run_sql


def test_smote_balances_edge_case_cohort(spark, odd_dir):
    cohort, _ = brute_force.load_cleaned_table(odd_dir, "cohort", labeled=True)
    class_counts = cohort.outcome.value_counts()
    synthetic = to_sorted_pandas(sampling.smote(spark, odd_dir), "synthetic_no")
    assert synthetic.synthetic_no.tolist() == list(
        range(1, class_counts.max() - class_counts.min() + 1)
    )
    minority_ids = cohort.subject_id[cohort.outcome == class_counts.idxmin()]
    assert (
        synthetic[["base_id", "neighbor_id"]].isin(minority_ids.tolist()).all(axis=None)
    )
    assert (
        synthetic.notna().all(axis=None)
        and (synthetic.base_id != synthetic.neighbor_id).all()
    )


def test_kmeans_centroids_summarize_edge_case_screenings(spark, odd_dir):
    values = brute_force.load_cleaned_table(odd_dir, "screenings", labeled=True)[1]
    scaled = brute_force.median_scaler(values)(values)
    centroids = to_sorted_pandas(sampling.background_kmeans(spark, odd_dir))
    assert (
        len(centroids) == 30
        and centroids.n_rows.sum() == len(scaled)
        and centroids.weight.sum() == pytest.approx(1)
    )
    offsets = scaled[:, None] - centroids[list(FEATURES)].to_numpy()
    assert np.abs(offsets).min(axis=0).max() < 1e-9
    assert (offsets**2).sum(axis=2).min(axis=1).mean() < 0.2 * scaled.var(axis=0).sum()


def test_approx_roc_auc_counts_each_edge_case_score_once(spark, odd_dir):
    exact = (
        run_sql(evaluation_sql.ROC_AUC, odd_dir)
        .to_pandas()
        .groupby("run_id")[["n_positive", "n_negative"]]
        .sum()
    )
    approx = to_sorted_pandas(evaluation.approx_roc_auc(spark, odd_dir), "run_id")
    np.testing.assert_array_equal(approx[["n_positive", "n_negative"]], exact)
    assert approx.roc_auc.isna().tolist() == (exact.min(axis=1) == 0).tolist()
