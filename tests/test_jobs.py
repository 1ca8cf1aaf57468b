"""The whole jobs: what they return, what they write, and that both agree."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from foldwise import limits
from foldwise.layout import COHORT_LAYOUT, EXPORTS_LAYOUT, FEATURES, SCREENINGS_LAYOUT
from foldwise.models.linear import LinearSvm
from foldwise.operators.splits import FoldDesign
from foldwise.plans import comparison, preparation, studies
from foldwise.queries import studies_sql
from foldwise.sources.tables import read_table
from tests import brute_force
from tests.support import (
    CODEGEN_SETTINGS,
    assert_tables_equal,
    to_sorted_pandas,
    run_cases_concurrently,
    run_sql,
    session_settings,
    sizes_differ_by_at_most_one,
    list_written_tables,
)

STUDY_TABLES = {
    "predictions",
    "winners",
    "fold_metrics",
    "roc_curves",
    "confusion",
    "confusion_by_fold",
    "summary.csv",
}
CURVE_TABLES = {
    "roc/curves",
    "roc/areas",
    "precision_recall/curves",
    "precision_recall/areas",
    "confusion",
}
HOLDOUT_TABLES = {
    "final_forest/first_tree",
    "final_forest/importance",
    "holdout/roc_curve",
    "holdout/summary.csv",
    "holdout/classification_report",
    "holdout/confusion",
}


@pytest.fixture(scope="module")
def finished(request, spark, medium_dir, tmp_path_factory):
    """Every selected ``job``, run on the sample cohort with generated code, as in production."""
    folder = tmp_path_factory.mktemp("jobs")

    def run(job) -> tuple[pd.DataFrame, Path]:
        output = folder / job.__name__
        return (
            to_sorted_pandas(
                job(read_table(spark, medium_dir, "cohort"), COHORT_LAYOUT, str(output))
            ),
            output,
        )

    with session_settings(spark, CODEGEN_SETTINGS):
        return run_cases_concurrently(request, "job", run)


@pytest.fixture
def returned(finished, job) -> pd.DataFrame:
    return finished[job].result()[0]


@pytest.fixture
def output(finished, job) -> Path:
    return finished[job].result()[1]


@pytest.fixture(scope="module")
def cohort(medium_dir) -> tuple[np.ndarray, np.ndarray]:
    table, values = brute_force.load_cleaned_table(medium_dir, "cohort", labeled=True)
    return values, table.outcome.to_numpy(int)


def _read_csv_dir(folder) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, folder.glob("part-*.csv")))


def _reconstruct_outputs(attributions: pd.DataFrame) -> np.ndarray:
    rows = attributions.groupby("subject_id")
    return (rows.phi.sum() + rows.base_value.first()).to_numpy()


@pytest.mark.parametrize("job", [comparison.compare_models])
def test_compare_models(returned, cohort, output):
    summary = returned.set_index(["model", "split", "metric"])
    assert len(summary) == 4 * 2 * 5
    assert list_written_tables(output) == CURVE_TABLES | {
        "summary",
        "winners",
        "out_of_fold_scores",
        "shapley_values",
        "comparison",
    }
    attributions = pd.read_parquet(output / "shapley_values")
    for model, scores in (
        pd.read_parquet(output / "out_of_fold_scores")
        .sort_values("subject_id")
        .groupby("model")
    ):
        assert scores.outcome.tolist() == cohort[1].tolist()
        areas = [
            brute_force.roc_auc(fold.outcome, fold.score)
            for _, fold in scores.groupby("fold")
        ]
        assert summary.loc[model, "test", "roc_auc"].tolist() == pytest.approx(
            [np.mean(areas), np.std(areas)]
        )
        assert np.mean(areas) > 0.72
        scored = scores.margin.fillna(scores.score)
        np.testing.assert_allclose(
            _reconstruct_outputs(attributions[attributions.model == model]),
            scored,
            atol=1e-8,
        )
    assert "K-Nearest Neighbors" in set(pd.read_parquet(output / "comparison").model)


@pytest.mark.parametrize("job", [comparison.compare_models])
def test_compare_models_explains_votes_against_the_whole_test_fold(output):
    scores, attributions = (
        pd.read_parquet(output / name).query("model == 'KNN'")
        for name in ("out_of_fold_scores", "shapley_values")
    )
    np.testing.assert_allclose(
        attributions.base_value,
        attributions.fold.map(scores.groupby("fold").score.mean()),
    )


def test_compare_models_median_on_odd_rows_and_its_rerun(spark, odd_dir, tmp_path):
    table = read_table(spark, odd_dir, "cohort")
    families = comparison.LIGHT_FAMILIES | {
        "SVC": comparison.Family(LinearSvm.grid(c=[0.01, 0.1]))
    }
    first, again = (
        to_sorted_pandas(
            comparison.compare_models_median(
                rows, COHORT_LAYOUT, str(tmp_path), families
            ),
            "model",
            "fold",
        )
        for rows in (table, table.repartition(4))
    )
    pd.testing.assert_frame_equal(first, again)
    totals = first.groupby("model")[["tp", "fp", "fn", "tn"]].sum().sum(axis=1)
    assert (
        len(first) == 20 and (totals == table.where("outcome IN (0, 1)").count()).all()
    )


@pytest.mark.parametrize("job", [comparison.explain_fold_models])
def test_explain_fold_models_ranks_the_strongest_feature_first(returned, cohort):
    assert len(returned) == 4 * cohort[0].size and set(
        returned.feature[returned.feature_rank == 1]
    ) == {"glucose"}


@pytest.mark.parametrize("job", [comparison.pr_curve_study])
def test_pr_curve_study_areas_follow_from_its_curves(returned, cohort, output):
    assert (
        len(returned) == 20
        and (returned.groupby("model").n_test.sum() == len(cohort[1])).all()
    )
    for row in returned.itertuples():
        curve = (
            pd.read_parquet(output / "pr_curves" / row.model)
            .query(f"fold == {row.fold}")
            .sort_values("point_no")
        )
        assert row.pr_auc == pytest.approx(np.trapezoid(curve.precision, curve.recall))


@pytest.mark.parametrize("job", [studies.logistic_study])
def test_logistic_study_scores_come_from_the_exact_winner(returned, cohort, output):
    (values, labels), result = cohort, returned.sort_values("subject_id")
    assert sizes_differ_by_at_most_one(result, ["outcome"], "fold")
    for (fold, c, penalty), tested in result.groupby(["fold", "c", "penalty"]):
        train = (result.fold != fold).to_numpy()
        scaled = brute_force.median_scaler(values[train])(values)
        weights = brute_force.logistic(scaled[train], labels[train], c, penalty)[0]
        np.testing.assert_allclose(
            tested.score,
            1 / (1 + np.exp(-scaled[~train] @ weights[:-1] - weights[-1])),
            atol=1e-6,
        )
    assert list_written_tables(output) == STUDY_TABLES | {
        "roc_on_grid",
        "mean_roc",
        "weights",
        "shapley_values",
        "shapley_importance",
    }
    recalls = result[result.outcome == 1].groupby("fold").prediction.mean()
    assert _read_csv_dir(output / "summary.csv").recall_mean.item() == pytest.approx(
        recalls.mean()
    )


@pytest.mark.parametrize("job", [studies.svm_study])
def test_svm_study_is_calibrated_by_one_curve_per_fold(returned, output):
    assert returned.prediction.tolist() == (returned.margin > 0).tolist()
    assert returned.score.mean() == pytest.approx(returned.outcome.mean(), abs=0.02)
    for _, fold in returned.groupby("fold"):
        assert np.corrcoef(fold.margin, np.log(fold.score / (1 - fold.score)))[
            0, 1
        ] == pytest.approx(1)
    board = pd.read_parquet(output / "leaderboard").sort_values("place")
    assert (
        len(board) == 15
        and board.f1_mean.round(9).groupby(board.fold).is_monotonic_decreasing.all()
    )


@pytest.mark.parametrize("job", [studies.svm_study])
def test_svm_study_margins_are_those_of_the_exact_winner(returned, cohort):
    (values, labels), result = cohort, returned.sort_values("subject_id")
    for (fold, c), tested in result.groupby(["fold", "c"]):
        train = (result.fold != fold).to_numpy()
        scaled = brute_force.median_scaler(values[train])(values)
        weights = brute_force.hinge_solution(scaled[train], labels[train], c)[0]
        assert (
            np.abs(tested.margin - scaled[~train] @ weights[:-1] - weights[-1]).mean()
            < 0.1
        )


@pytest.mark.parametrize("job", [studies.forest_holdout_study])
def test_forest_holdout_study(returned, cohort, output):
    held_out = returned[returned.split == "test"]
    assert len(returned) == len(cohort[1]) and len(
        held_out
    ) == returned.fold.isna().sum() == -(-len(returned) // 5)
    assert brute_force.roc_auc(returned.outcome, returned.score) > 0.74
    assert list_written_tables(output) == STUDY_TABLES | HOLDOUT_TABLES
    summary = _read_csv_dir(output / "holdout/summary.csv").iloc[0]
    assert (summary.roc_auc_mean, summary.roc_auc_std) == pytest.approx(
        (brute_force.roc_auc(held_out.outcome, held_out.score), 0)
    )
    assert pd.read_parquet(
        output / "final_forest/importance"
    ).importance.sum() == pytest.approx(1)
    assert pd.read_parquet(output / "final_forest/first_tree").depth.max() == 3


@pytest.mark.parametrize("job", [studies.forest_shap_study])
def test_forest_shap_study_explains_every_out_of_fold_score(returned, cohort, output):
    scores = (
        pd.read_parquet(output / "predictions")
        .query("fold > 0")
        .sort_values("subject_id")
    )
    assert len(returned) == cohort[0].size and returned.phi.count() == len(
        scores
    ) * len(FEATURES)
    np.testing.assert_allclose(
        _reconstruct_outputs(returned.dropna()), scores.score, atol=1e-9
    )


@pytest.mark.parametrize("job", [studies.knn_smote_study])
def test_knn_smote_study_marks_its_best_fold(returned, cohort, output):
    sums = (
        returned.assign(hits=returned.outcome * returned.prediction)
        .groupby("fold")
        .sum(numeric_only=True)
    )
    f1 = 2 * sums.hits / (sums.outcome + sums.prediction)
    assert len(returned) == len(cohort[1]) and returned.is_best_fold.equals(
        returned.fold == f1.idxmax()
    )
    assert len(pd.read_parquet(output / "final_model/shapley_values")) == -(
        -len(returned) // 5
    ) * len(FEATURES)


@pytest.mark.parametrize("background", studies.BACKGROUND_SAMPLERS)
def test_knn_shap_study_explains_its_own_predictions(
    spark, small_dir, tmp_path, background
):
    table = read_table(spark, small_dir, "cohort")
    design = FoldDesign(outer=2, inner=2)
    result = to_sorted_pandas(
        studies.knn_shap_study(
            table, COHORT_LAYOUT, str(tmp_path), design=design, background=background
        )
    )
    scores = pd.read_parquet(tmp_path / "predictions").sort_values("subject_id").score
    np.testing.assert_allclose(_reconstruct_outputs(result), scores, atol=1e-8)


@pytest.mark.parametrize("job", [studies.knn_auc_study])
def test_knn_auc_study_votes_on_standardized_raw_values(returned, cohort, output):
    values = np.nan_to_num(cohort[0])
    labels = cohort[1]
    result = returned.sort_values("subject_id")
    for (fold, k, metric, weights), tested in result.groupby(
        ["fold", "k", "metric", "weights"]
    ):
        train = (result.fold != fold).to_numpy()
        scaled = brute_force.median_scaler(values[train])(values)
        expected = [
            brute_force.knn_score(row, scaled[train], labels[train], k, metric, weights)
            for row in scaled[~train]
        ]
        np.testing.assert_allclose(tested.score, expected, atol=2e-9)
    assert list(pd.read_parquet(output / "components")) == [
        "subject_id",
        "outcome",
        "pc1",
        "pc2",
        "pc3",
    ]


def test_profile_and_clean_keeps_every_odd_row(spark, odd_dir, tmp_path):
    profile = preparation.profile_and_clean(
        read_table(spark, odd_dir, "cohort"), COHORT_LAYOUT, str(tmp_path)
    )
    assert_tables_equal(
        profile.toArrow(), run_sql(studies_sql.PROFILE_AND_CLEAN, odd_dir)
    )
    written = _read_csv_dir(tmp_path / "cleaned.csv").sort_values("subject_id")
    np.testing.assert_allclose(
        written[list(FEATURES)], brute_force.load_cleaned_table(odd_dir, "cohort")[1]
    )
    compared = pd.read_parquet(tmp_path / "imputers").groupby("imputer")
    assert compared.size().to_dict() == dict.fromkeys(comparison.IMPUTERS, 5)
    np.testing.assert_allclose(compared.roc_auc.mean(), compared.mean_auc.first())


def test_holdout_files_hold_each_row_once_and_a_rerun_replaces_them(
    spark, odd_dir, tmp_path
):
    table = read_table(spark, odd_dir, "screenings")

    def test_ids() -> list[int]:
        preparation.write_holdout_files(table, SCREENINGS_LAYOUT, str(tmp_path))
        return sorted(_read_csv_dir(tmp_path / "test.csv").screening_id)

    first = test_ids()
    (tmp_path / "test.csv" / "part-of-a-stopped-run.csv").write_text(
        "screening_id\n-1\n"
    )
    assert test_ids() == first
    others = [
        *_read_csv_dir(tmp_path / "train.csv").screening_id,
        *pd.read_parquet(tmp_path / "unlabelled").screening_id,
    ]
    assert sorted(first + others) == list(range(150))


def test_refused_export_lines_are_quarantined_whole(spark, odd_dir, tmp_path):
    accepted = to_sorted_pandas(
        preparation.clean_export(
            read_table(spark, odd_dir, "export_lines"), EXPORTS_LAYOUT, str(tmp_path)
        )
    )
    refused = pd.read_parquet(tmp_path / "quarantine")
    assert set(refused.reason) == {"bad_header", "bad_width", "bad_number", "bad_label"}
    assert refused.line.str.len().max() > 100_000
    assert not pd.concat([accepted, refused]).duplicated(["file_id", "line_no"]).any()
