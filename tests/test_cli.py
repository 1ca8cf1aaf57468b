from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from foldwise.cli import main
from foldwise.sources.tables import read_csv
from tests import brute_force
from tests.support import make_binary_dataset

pytestmark = pytest.mark.usefixtures("spark")


def test_study_accepts_csv_with_custom_column_names_and_no_key(tmp_path):
    values, labels = make_binary_dataset(200, 2)
    input_pdf = pd.DataFrame(
        {"Blood Sugar": 100 + 10 * values[:, 0], "B.M.I": values[:, 1], "Sick": labels}
    )
    input_pdf.loc[::9, "Blood Sugar"], input_pdf.loc[::11, "B.M.I"] = 0, np.nan
    input_pdf.to_csv(tmp_path / "people.csv", index=False)
    path_args = [
        "--input",
        str(tmp_path / "people.csv"),
        "--output",
        str(tmp_path / "out"),
    ]
    assert (
        main(
            [
                "logistic_study",
                *path_args,
                "--label",
                "Sick",
                "--zero-is-missing",
                "Blood Sugar",
            ]
        )
        == 0
    )
    predictions = pd.read_parquet(tmp_path / "out/predictions").sort_values("row_no")
    assert (
        predictions.Sick.tolist() == labels.tolist()
        and brute_force.roc_auc(labels, predictions.score) > 0.8
    )


def test_refit_metric_changes_best_candidate_and_seed_changes_folds(
    small_dir, tmp_path
):
    def run_study(*options: str) -> pd.DataFrame:
        path_args = [
            "--input",
            f"{small_dir}/cohort.parquet",
            "--output",
            str(tmp_path),
        ]
        assert (
            main(
                [
                    "knn_auc_study",
                    *path_args,
                    "--outer-folds",
                    "3",
                    "--inner-folds",
                    "2",
                    *options,
                ]
            )
            == 0
        )
        return pd.read_parquet(tmp_path / "predictions").sort_values(
            "subject_id", ignore_index=True
        )

    by_specificity = run_study("--refit", "specificity")
    by_spread = run_study("--refit", "spread=stddev(score)", "--seed", "7")
    assert set(by_specificity.fold) == {1, 2, 3} and not by_specificity.fold.equals(
        by_spread.fold
    )
    assert by_specificity.k.min() > by_spread.k.max() == 3


def test_sampled_background_matches_full_background_on_small_table(tmp_path):
    values, labels = make_binary_dataset(80, 2)
    pd.DataFrame({"a": values[:, 0], "b": values[:, 1], "outcome": labels}).to_parquet(
        tmp_path / "people.parquet"
    )

    def run_study(background: str) -> pd.Series:
        path_args = [
            "--input",
            str(tmp_path / "people.parquet"),
            "--output",
            str(tmp_path / "out"),
        ]
        options = [
            "--outer-folds",
            "2",
            "--inner-folds",
            "2",
            "--background",
            background,
            "--probes",
            "400",
        ]
        assert main(["knn_shap_study", *path_args, *options]) == 0
        return (
            pd.read_parquet(tmp_path / "out/shapley_values")
            .sort_values(["row_no", "feature"])
            .phi
        )

    np.testing.assert_allclose(run_study("sample"), run_study("all"), atol=1e-12)


def test_invalid_input_is_reported_without_traceback(odd_dir, tmp_path, capsys):
    output_args = ["--output", str(tmp_path / "out")]
    assert (
        main(["clean_export", "--input", str(tmp_path / "absent"), *output_args]) == 2
    )
    assert (
        main(
            [
                "forest_holdout_study",
                "--input",
                f"{odd_dir}/cohort.parquet",
                "--label",
                "result",
                *output_args,
            ]
        )
        == 2
    )
    stderr = capsys.readouterr().err
    assert "input not found" in stderr
    assert "label column 'result' not found; available columns: subject_id" in stderr


def test_streaming_job_reads_input_with_declared_schema(
    spark, odd_dir, tmp_path, capsys
):
    spark.read.parquet(f"{odd_dir}/metric_summaries.parquet").write.parquet(
        str(tmp_path / "inbox")
    )
    assert (
        main(
            [
                "upsert_metric_summaries",
                "--input",
                str(tmp_path / "inbox"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert (
        "RandomForest_CV" in capsys.readouterr().out
        and pd.read_parquet(tmp_path / "out/refused").model.isna().all()
    )


def test_readme_example_runs(spark, small_dir, capsys):
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    exec(
        readme.split("```python")[1].split("```")[0],
        {"spark": spark, "data_dir": small_dir},
    )
    assert "base_value" in capsys.readouterr().out


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "compare_models" in capsys.readouterr().out


def test_read_csv_infers_types_and_parses_missing_values_as_null(spark, tmp_path):
    (tmp_path / "raw.csv").write_bytes(b"count,size\r\n1,NaN\r\n,2.5")
    df = read_csv(spark, str(tmp_path / "raw.csv"))
    assert df.dtypes == [("count", "int"), ("size", "double")]
    assert [tuple(row) for row in df.collect()] == [(1, None), (None, 2.5)]
