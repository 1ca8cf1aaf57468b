"""Check profiles, metrics and rankings against pandas and hand-computed cases, independently of the reference SQL."""

import numpy as np
import pandas as pd
import pytest

from foldwise.layout import FEATURES
from foldwise.queries import evaluation, exports, profiling, sampling
from tests import brute_force
from tests.support import to_sorted_pandas

COLUMNS = [*FEATURES, "outcome"]


@pytest.fixture(scope="module")
def stored(small_dir):
    return lambda name: pd.read_parquet(f"{small_dir}/{name}.parquet")


@pytest.fixture
def run(spark, small_dir):
    return lambda query, *sort_cols: to_sorted_pandas(
        query(spark, small_dir), *sort_cols
    )


@pytest.fixture(scope="module")
def cleaned(small_dir) -> pd.DataFrame:
    screenings, values = brute_force.load_cleaned_table(small_dir, "screenings")
    screenings[list(FEATURES)] = values
    return screenings.assign(
        outcome=screenings.outcome.where(screenings.outcome.isin([0, 1]))
    )


@pytest.fixture(scope="module")
def counted(stored) -> pd.DataFrame:
    scores = stored("fold_scores").drop_duplicates()
    return scores[
        np.isfinite(scores.score)
        & scores.label.isin([0, 1])
        & scores.prediction.isin([0, 1])
    ]


def test_projections_and_column_overview(run, stored, cleaned):
    raw = stored("screenings")
    assert list(run(profiling.select_numeric)) == list(raw.select_dtypes("number"))
    assert set(run(profiling.drop_missing).screening_id) == set(
        cleaned.dropna(subset=list(FEATURES)).screening_id
    )
    assert (
        run(profiling.preview).screening_id.tolist()
        == raw.screening_id.nsmallest(5).tolist()
    )
    assert (
        run(profiling.column_overview, "column_no").n_present.tolist()
        == raw.count().tolist()
    )


def test_missing_counts_class_distribution_and_balanced_weights(run, cleaned):
    null_counts = cleaned[list(FEATURES)].isna().sum()
    assert (
        run(profiling.missing_counts).set_index("feature").n_missing.to_dict()
        == null_counts[null_counts > 0].to_dict()
    )
    class_shares = cleaned.outcome.value_counts(normalize=True).sort_index()
    np.testing.assert_allclose(
        run(profiling.class_distribution, "outcome").query("scope == 'all'").share,
        class_shares,
    )
    weights = run(sampling.balanced_weights, "screening_id").weight
    np.testing.assert_allclose(
        weights, 0.5 / cleaned.outcome.dropna().map(class_shares)
    )


def test_correlations(run, cleaned):
    matrix = run(profiling.correlation_matrix).pivot(
        index="column_a", columns="column_b", values="r"
    )
    np.testing.assert_allclose(
        matrix.loc[COLUMNS, COLUMNS], cleaned[COLUMNS].corr(), atol=1e-9
    )


def test_histograms_densities_and_outliers(run, cleaned):
    bins = run(profiling.histogram_bins, "bin_no")
    curves = run(profiling.density_curves, "point_no")
    outliers = run(profiling.iqr_outliers)
    for name in COLUMNS:
        values = cleaned[name].dropna().to_numpy()
        edges = np.linspace(values.min(), values.max(), 31) - np.r_[[1e-10] * 30, 0]
        assert (
            bins.n[bins.column_name == name].tolist()
            == np.histogram(values, edges)[0].tolist()
        )

        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        scaled_offsets = (
            np.linspace(values.min(), values.max(), 200)[:, None] - values
        ) / bandwidth
        density = np.exp(-(scaled_offsets**2) / 2).mean(axis=1) / (
            bandwidth * np.sqrt(2 * np.pi)
        )
        np.testing.assert_allclose(
            curves.density[curves.column_name == name], density, atol=1e-9
        )

        q1, q3 = np.quantile(values, [0.25, 0.75])
        is_outlier = (cleaned[name] - (q1 + q3) / 2).abs() > 2 * (q3 - q1) + 1e-9
        assert set(outliers.screening_id[outliers.column_name == name]) == set(
            cleaned.screening_id[is_outlier]
        )


def test_scores_outer_join_and_site_metrics(run, stored, counted):
    merged = (
        stored("fold_scores")
        .drop_duplicates()
        .merge(stored("screenings"), "outer", indicator=True)
    )
    found_in = (
        merged["_merge"]
        .map({"both": "both", "left_only": "scores", "right_only": "screenings"})
        .astype(str)
    )
    assert (
        run(evaluation.scores_with_features).found_in.value_counts().to_dict()
        == found_in.value_counts().to_dict()
    )

    site_scores = counted.merge(stored("screenings"), "left", "screening_id").fillna(
        {"site_id": -1}
    )
    result = (
        run(evaluation.site_metrics)
        .fillna({"site_id": -1})
        .set_index(["run_id", "site_id"])
    )
    assert (
        result.n.to_dict()
        == (groups := site_scores.groupby(["run_id", "site_id"])).size().to_dict()
    )
    for key, actual in result.dropna().nlargest(50, "n").iterrows():
        group = groups.get_group(key)
        expected = group.prediction[group.label == 1].mean(), brute_force.roc_auc(
            group.label, group.score
        )
        assert (actual.recall, actual.roc_auc) == pytest.approx(expected)


def test_classification_report_and_mean_roc_for_largest_run(run, counted):
    run_id = counted.run_id.mode()[0]
    report = run(evaluation.classification_report, "entry").query(f"run_id == {run_id}")
    tprs = []
    for fold, group in counted[counted.run_id == run_id].groupby("fold"):
        confusion = pd.crosstab(group.label, group.prediction).to_numpy()
        precision = np.diag(confusion) / confusion.sum(axis=0)
        recall = np.diag(confusion) / confusion.sum(axis=1)
        by_class = np.c_[precision, recall, 2 / (1 / precision + 1 / recall)]
        expected = [
            *by_class,
            by_class.mean(axis=0),
            np.average(by_class, axis=0, weights=confusion.sum(axis=1)),
        ]
        np.testing.assert_allclose(
            report[report.fold == fold][["precision", "recall", "f1"]], expected
        )
        rates = pd.crosstab(-group.score, group.label, normalize="columns").cumsum()
        tprs.append(
            np.interp(
                np.linspace(0, 1, 100) + 1e-12, np.r_[0, rates[0]], np.r_[0, rates[1]]
            )
        )
    curve = run(evaluation.mean_roc, "point_no").query(f"run_id == {run_id}")
    np.testing.assert_allclose(
        curve[["mean_tpr", "std_tpr"]].T, [np.mean(tprs, 0), np.std(tprs, 0)], atol=1e-8
    )


def test_best_params_and_unpivoted_summaries(run, stored):
    search_keys = ["search_id", "outer_fold"]
    trials = (
        stored("search_trials")
        .drop_duplicates()
        .groupby([*search_keys, "candidate_no"])
        .test_recall
    )
    mean_recalls = (
        trials.mean().where(trials.count() == trials.size()).round(9).fillna(-1)
    )
    best_candidates = run(evaluation.best_params, *search_keys).query(
        "refit == 'recall'"
    )
    assert best_candidates.candidate_no.tolist() == [
        key[-1] for key in mean_recalls.groupby(search_keys).idxmax()
    ]

    unpivoted = run(evaluation.compare_metric_summaries, "summary_id", "metric_no")
    wide = stored("metric_summaries").sort_values("summary_id")
    expected = wide[
        [
            f"{name}_mean"
            for name in ("recall", "precision", "f1", "roc_auc", "accuracy")
        ]
    ]
    np.testing.assert_array_equal(unpivoted["mean"], expected.to_numpy().ravel())


def test_export_validation_and_schema_inference(spark, tmp_path):
    # Synthetic files covering each type of validation error.
    first_file = [
        "﻿" + ",".join(COLUMNS).upper(),
        "1,2,3,4,5,6.5,7,8,1\r",
        "1,,NaN,4,5,6,7,8,0",
        "",
        "1,2",
    ]
    first_file += ["1,2,3,4,five,6,7,8,1", "1,2,3,4,5,6,7,8,2"]
    lines = [(1, line_no, line) for line_no, line in enumerate(first_file, 1)] + [
        (2, 1, "age;outcome"),
        (2, 2, "5;1"),
        (2, 2, "5;1"),
    ]
    export_lines = pd.DataFrame(lines, columns=["file_id", "line_no", "line"])
    export_lines["exported_at"] = pd.Timestamp("2024-01-01", tz="UTC").as_unit("us")
    export_lines.to_parquet(tmp_path / "export_lines.parquet")
    validation_results = to_sorted_pandas(
        exports.validate_export_files(spark, str(tmp_path)), "file_id"
    )
    assert validation_results.values.tolist() == [
        [1, True, True, 5, 1, 1, 1, 2],
        [2, False, False, 1, 1, 0, 0, 0],
    ]
    fields = to_sorted_pandas(
        exports.infer_export_schema(spark, str(tmp_path)), "file_id", "field_no"
    )
    assert (
        " ".join(fields.data_type)
        == "integer double double integer string double integer integer integer string"
    )
    assert fields.n_missing.tolist() == [0, 1, 1, 0, 0, 0, 0, 0, 0, 0]
