"""The command line: one subcommand per job, each with an input path and an output folder."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foldwise.layout import EXPORTS_LAYOUT, SCREENINGS_LAYOUT, ZERO_IS_MISSING, Layout
from foldwise.operators.cleaning import get_numeric_columns
from foldwise.operators.scorers import BUILT_IN_METRICS, CurveScorer, Metric, Scorer
from foldwise.operators.splits import FoldDesign
from foldwise.plans import (
    comparison,
    deployment,
    evaluation,
    preparation,
    scorer_study,
    studies,
)
from foldwise.runtime import (
    SHUFFLE_SETTING,
    get_parallelism,
    is_single_machine,
    session_builder,
)
from foldwise.sources import schemas
from foldwise.sources.reports import write_table
from foldwise.sources.tables import read_csv, read_parquet, with_row_numbers
from foldwise.streaming import appends, monitors
from foldwise.streaming.inbox import read_inbox

Runner = Callable[[SparkSession, argparse.Namespace], DataFrame]

KEY_HELP = "a unique integer key (default: a first column named *_id, or row order)"
METRIC_HELP = (
    f"{', '.join(BUILT_IN_METRICS)}, NAME=SQL with an aggregate over the rows' label, prediction and score, or "
    "curve:NAME=SQL with one over the thresholds' score, positives, negatives, tp, fp, fn and tn"
)


def _compare_imputers(
    table: DataFrame, layout: Layout, output: str, design: FoldDesign = FoldDesign()
) -> DataFrame:
    """Compare four imputers by the cross-validated ROC AUC of a logistic regression behind each."""
    return write_table(
        comparison.compare_imputers(table, layout, design=design), output, "imputers"
    )


TABLE_JOBS = {
    "profile_and_clean": preparation.profile_and_clean,
    "write_holdout_files": preparation.write_holdout_files,
    "compare_imputers": _compare_imputers,
    "compare_models": comparison.compare_models,
    "compare_models_median": comparison.compare_models_median,
    "explain_fold_models": comparison.explain_fold_models,
    "pr_curve_study": comparison.pr_curve_study,
    "logistic_study": studies.logistic_study,
    "svm_study": studies.svm_study,
    "forest_holdout_study": studies.forest_holdout_study,
    "forest_shap_study": studies.forest_shap_study,
    "knn_smote_study": studies.knn_smote_study,
    "knn_shap_study": studies.knn_shap_study,
    "knn_auc_study": studies.knn_auc_study,
    "knn_permutation_study": studies.knn_permutation_study,
    "tune_with_scorers": scorer_study.tune_with_scorers,
}
LOG_JOBS = {
    "evaluation_report": evaluation.evaluation_report,
    "export_metric_summaries": evaluation.export_metric_summaries,
}


def _read(spark: SparkSession, path: str) -> DataFrame:
    return (
        read_csv(spark, path)
        if path.rstrip("/").lower().endswith(".csv")
        else read_parquet(spark, path)
    )


def _read_keyed_table(
    spark: SparkSession, path: str, id_column: str | None
) -> tuple[DataFrame, str]:
    """A table and its key: the given column, a first column named ``*_id``, or else added row numbers."""
    table = _read(spark, path)
    if id_column or table.columns[0].endswith("_id"):
        return table, id_column or table.columns[0]
    return with_row_numbers(table, "row_no"), "row_no"


def _read_labelled_table(
    spark: SparkSession, path: str, options: argparse.Namespace
) -> tuple[DataFrame, Layout]:
    """A table and its layout. Whatever the options leave open is taken from the column names."""
    table, id_column = _read_keyed_table(spark, path, options.id_column)
    features = options.features or [
        name
        for name in get_numeric_columns(table)
        if name not in (id_column, options.label) and not name.endswith("_id")
    ]
    if unknown := [
        name for name in options.zero_is_missing or () if name not in features
    ]:
        raise ValueError(
            f"--zero-is-missing names columns that are no features: {', '.join(unknown)}"
        )
    zero_is_missing = (
        ZERO_IS_MISSING
        if options.zero_is_missing is None
        else tuple(options.zero_is_missing)
    )
    return table, Layout(id_column, tuple(features), options.label, zero_is_missing)


def _get_study_settings(job: Callable, options: argparse.Namespace) -> dict:
    given = vars(options)
    plain = "refit", "scorers", "background", "probes", "tolerance"
    settings = {name: given[name] for name in plain if name in given}
    if given.get("imputer"):
        settings["imputer"] = comparison.IMPUTERS[options.imputer]
    if given.get("imputers"):
        settings["imputers"] = {
            name: comparison.IMPUTERS[name] for name in options.imputers
        }
    if given.get("family"):
        settings["family"] = comparison.MAIN_FAMILIES[options.family]
    if design := inspect.signature(job).parameters.get("design"):
        changes = {
            name: given[name] for name in ("outer", "inner", "seed") if name in given
        }
        settings["design"] = replace(design.default, **changes)
    return settings


def _run_table_job(
    job: Callable, spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    return job(
        *_read_labelled_table(spark, options.input, options),
        options.output,
        **_get_study_settings(job, options),
    )


def _deploy(
    job: Callable, spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    new = _read_keyed_table(spark, options.score, options.score_id_column)
    return job(
        *_read_labelled_table(spark, options.input, options),
        *new,
        options.output,
        **_get_study_settings(job, options),
    )


def _score_saved(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    new = _read_keyed_table(spark, options.input, options.id_column)
    return deployment.score_saved_models(
        *new, options.models, options.output, options.probes, options.tolerance
    )


def _apply_saved(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    new = _read_keyed_table(spark, options.input, options.id_column)
    return deployment.apply_saved_chains(*new, options.models, options.output)


def _run_log_job(
    job: Callable, spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    return job(_read(spark, options.input), _read(spark, options.runs), options.output)


def _run_stream(
    job: Callable,
    schema: str,
    spark: SparkSession,
    options: argparse.Namespace,
    **settings,
) -> DataFrame:
    return job(
        read_inbox(spark, options.input, schema), output=options.output, **settings
    )


def _clean_export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return preparation.clean_export(
        read_parquet(spark, options.input), EXPORTS_LAYOUT, options.output
    )


def _compare_summaries(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    tables = [_read(spark, path) for path in (options.input, *options.also)]
    return evaluation.compare_metric_summaries(tables, options.output)


def _score_screenings(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    appends.save_scoring_model(
        *_read_labelled_table(spark, options.train, options), options.output
    )
    return _run_stream(
        appends.score_stream,
        schemas.SCREENINGS,
        spark,
        options,
        layout=SCREENINGS_LAYOUT,
        keep=("site_id",),
    )


def _add_layout_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--label",
        default=SCREENINGS_LAYOUT.label,
        help="the 0/1 column (default: %(default)s)",
    )
    parser.add_argument("--id-column", help=KEY_HELP)
    parser.add_argument(
        "--features",
        nargs="+",
        help="default: the numeric columns besides the label and *_id",
    )
    zero_help = f"features in which 0 means 'not measured' (default: {' '.join(ZERO_IS_MISSING)})"
    parser.add_argument("--zero-is-missing", nargs="*", help=zero_help)


def _metric(text: str) -> Metric:
    name, is_own, aggregate = text.partition("=")
    kind = CurveScorer if name.startswith("curve:") else Scorer
    return kind(name.removeprefix("curve:").strip(), aggregate) if is_own else name


def _add_study_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """An option for each setting that the job has, with the job's own default."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }

    def add(flag: str, default: object, meaning: str, **details) -> None:
        parser.add_argument(
            flag, default=default, help=f"{meaning} (default: %(default)s)", **details
        )

    if design := defaults.get("design"):
        add("--seed", design.seed, "the seed of the holdout and the folds", type=int)
        add(
            "--outer-folds",
            design.outer,
            "the folds that models are tested on",
            type=int,
            dest="outer",
        )
        if design.inner:
            add(
                "--inner-folds",
                design.inner,
                "the folds that candidates are chosen on",
                type=int,
                dest="inner",
            )
    if "refit" in defaults:
        add(
            "--refit",
            defaults["refit"],
            f"what the winner is best at: {METRIC_HELP}",
            type=_metric,
        )
    if scorers := defaults.get("scorers"):
        meaning = f"the metrics to tune on: {METRIC_HELP} (default: {' '.join(map(str, scorers))})"
        known = {str(scorer): scorer for scorer in scorers}
        parser.add_argument(
            "--scorers",
            nargs="+",
            default=scorers,
            type=lambda text: known.get(text) or _metric(text),
            help=meaning,
        )
    if "background" in defaults:
        add(
            "--background",
            defaults["background"],
            "what stands for the training rows",
            choices=studies.BACKGROUND_SAMPLERS,
        )
    if "probes" in defaults:
        add(
            "--probes",
            defaults["probes"],
            "scores with which a row's sampled Shapley values start",
            type=int,
        )
        add(
            "--tolerance",
            defaults["tolerance"],
            "their standard error at the end, or 0 for exact ones",
            type=float,
        )
    if "imputer" in defaults:
        parser.add_argument(
            "--imputer",
            choices=comparison.IMPUTERS,
            help="what fills the gaps (default: impute_knn)",
        )
    if "imputers" in defaults:
        parser.add_argument(
            "--imputers",
            nargs="+",
            choices=comparison.IMPUTERS,
            help="one chain each (default: all)",
        )
    if "family" in defaults:
        meaning = (
            "the classifiers to tune (default: a plain logistic regression, untuned)"
        )
        parser.add_argument("--family", choices=comparison.MAIN_FAMILIES, help=meaning)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="foldwise", description="Profile, model and explain labelled tables."
    )
    jobs = parser.add_subparsers(title="jobs", metavar="JOB", required=True)

    def add(
        name: str, job: Callable, run: Runner, reads: str
    ) -> argparse.ArgumentParser:
        command = jobs.add_parser(
            name,
            help=job.__doc__.splitlines()[0].replace("%", "%%"),
            description=job.__doc__,
        )
        command.add_argument("--input", required=True, help=reads)
        command.add_argument(
            "--output", required=True, help="the folder for the job's tables"
        )
        command.set_defaults(run=run)
        return command

    def add_stream(name: str, job: Callable, schema: str, **settings) -> None:
        add(
            name,
            job,
            partial(_run_stream, job, schema, **settings),
            "the folder in which Parquet files arrive",
        )

    for name, job in TABLE_JOBS.items():
        command = add(
            name,
            job,
            partial(_run_table_job, job),
            "a labelled table, as Parquet or *.csv",
        )
        _add_layout_options(command)
        _add_study_options(command, job)
    for job in (deployment.deploy_final_models, deployment.deploy_fitted_chains):
        command = add(
            job.__name__, job, partial(_deploy, job), "the labelled table to learn from"
        )
        command.add_argument(
            "--score", required=True, help="the new rows to apply the saved copies to"
        )
        command.add_argument("--score-id-column", help=f"of the new rows: {KEY_HELP}")
        _add_layout_options(command)
        _add_study_options(command, job)
    for job, run in (
        (deployment.score_saved_models, _score_saved),
        (deployment.apply_saved_chains, _apply_saved),
    ):
        command = add(job.__name__, job, run, "the new rows")
        command.add_argument(
            "--models", required=True, help="the models folder that a deploy job wrote"
        )
        command.add_argument("--id-column", help=KEY_HELP)
        _add_study_options(command, job)
    add(
        "clean_export",
        preparation.clean_export,
        _clean_export,
        "a Parquet table of export lines",
    )
    for name, job in LOG_JOBS.items():
        command = add(
            name, job, partial(_run_log_job, job), "the logged out-of-fold scores"
        )
        command.add_argument(
            "--runs", required=True, help="the table of runs with their model names"
        )
    command = add(
        "compare_metric_summaries",
        evaluation.compare_metric_summaries,
        _compare_summaries,
        "the summaries",
    )
    command.add_argument(
        "--also", nargs="+", default=[], help="further tables of summaries"
    )
    add_stream(
        "upsert_metric_summaries",
        monitors.upsert_metric_summaries,
        schemas.METRIC_SUMMARIES,
    )
    add_stream(
        "stream_clean_export",
        appends.clean_export_stream,
        schemas.EXPORT_LINES,
        layout=EXPORTS_LAYOUT,
    )
    add_stream("stream_fold_metrics", monitors.fold_metrics_stream, schemas.FOLD_SCORES)
    add_stream(
        "stream_daily_profile",
        monitors.daily_profile_stream,
        schemas.SCREENINGS,
        layout=SCREENINGS_LAYOUT,
    )
    command = add(
        "stream_score_screenings",
        appends.score_stream,
        _score_screenings,
        "the folder of arriving files",
    )
    command.add_argument(
        "--train",
        required=True,
        help="the labelled table on which the model is fitted once",
    )
    _add_layout_options(command)
    return parser


def _get_spark_session() -> SparkSession:
    spark = session_builder().getOrCreate()
    if is_single_machine(spark) and spark.conf.get(SHUFFLE_SETTING, None) is None:
        spark.conf.set(SHUFFLE_SETTING, get_parallelism(spark))
    return spark


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job and print the start of its main table. Unusable input gives a message and exit code 2."""
    options = _build_parser().parse_args(arguments)
    try:
        options.run(_get_spark_session(), options).show(40, truncate=60)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"foldwise: {error}", file=sys.stderr)
        return 2
    return 0
