"""Cross-validation, grid search and nested cross-validation.

Each training set in a fold design is identified by a ``fit`` number. Preprocessing is fitted once per training set
and shared by all candidates. Each Spark job processes all fits, so the job count does not grow with the number of
folds or the grid size.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from foldwise.functions.values import sigmoid
from foldwise.models.base import SCORED_KEY, Candidate, FittedGrid, LazyGrid, Model
from foldwise.models.calibration import fit_platt_model
from foldwise.models.linear import LinearGrid, LinearSvm, Logistic
from foldwise.operators.chain import Prepared, Step
from foldwise.operators.fits import build_fit_lookup_sql
from foldwise.operators.fold_blocks import FoldBlocks
from foldwise.operators.metrics import METRICS, binary_metrics, with_best_fold
from foldwise.operators.scaling import Rescaling
from foldwise.operators.scorers import Metric, validate_metrics, compute_metric_values
from foldwise.operators.selection import summarize_candidates, leaderboard
from foldwise.operators.splits import HOLDOUT_FOLD, FoldDesign
from foldwise.operators.summaries import build_wide_summary
from foldwise.runtime import materialize, materialize_compressed, materialize_rebalanced

CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class Folds:
    """Labelled rows assigned to folds and replicated once for each fit that uses them."""

    design: FoldDesign
    assigned: DataFrame
    prepared: Prepared
    steps: tuple[Step, ...] = ()

    @classmethod
    def of(
        cls, rows: DataFrame, features: Sequence[str], design: FoldDesign
    ) -> "Folds":
        return cls._from_assigned(design.assign(rows), rows.count(), features, design)

    @classmethod
    def with_holdout(
        cls, train: DataFrame, test: DataFrame, features: Sequence[str], inner: int = 5
    ) -> "Folds":
        """Create folds with ``test`` as the holdout set and unshuffled inner folds of ``train`` for tuning."""
        design = FoldDesign(outer=0, inner=inner, test_size=0)
        holdout_df = test.withColumn("fold", lit(HOLDOUT_FOLD))
        assigned = design.assign(train).unionByName(
            holdout_df, allowMissingColumns=True
        )
        return cls._from_assigned(
            assigned, train.count() + test.count(), features, design
        )

    @classmethod
    def _from_assigned(
        cls,
        assigned: DataFrame,
        n_rows: int,
        features: Sequence[str],
        design: FoldDesign,
    ) -> "Folds":
        materialized_df = materialize_rebalanced(
            assigned, len(design.test_folds) * max(1, design.inner), n_rows
        )
        return cls(
            design,
            materialized_df,
            Prepared(design.expand(materialized_df), tuple(features)),
        )

    def prepare(self, *steps: Step) -> "Folds":
        """Fit additional preprocessing steps on each fit's training rows and apply them to all of its rows."""
        return replace(
            self, prepared=self.prepared.then(*steps), steps=(*self.steps, *steps)
        )

    def with_inner(self, inner: int) -> "Folds":
        """Return the same outer folds and preprocessing with a different number of inner folds."""
        rows = self.assigned.drop("inner_folds")
        features = self.prepared.features
        if self.design.test_size == 0:
            train, test = (
                rows.filter(f"fold {op} {HOLDOUT_FOLD}").drop("fold")
                for op in ("!=", "=")
            )
            return self.with_holdout(train, test, features, inner).prepare(*self.steps)
        return self.of(
            rows.drop("fold"), features, replace(self.design, inner=inner)
        ).prepare(*self.steps)

    def fit_grid(
        self, grid: Sequence[Candidate], fits: Sequence[int] | None = None
    ) -> FittedGrid:
        """Train every candidate on all training sets, or only on ``fits``. Candidates must share a model family."""
        if len({type(candidate) for candidate in grid}) != 1:
            raise ValueError(
                "a grid needs at least one candidate, and all of one family"
            )
        estimator = grid[0]
        train = self.prepared.train
        features = self.prepared.features
        steps = self.prepared.steps
        is_rescaling_only = all(
            isinstance(step, Rescaling) and step.features == features for step in steps
        )
        if isinstance(estimator, (Logistic, LinearSvm)) and is_rescaling_only:
            blocks = FoldBlocks.pack(self.assigned, features, self.design, steps)
            return estimator.fit_blocks(
                blocks if fits is None else blocks.of_fits(fits), features, grid
            )
        return estimator.fit_grid(
            train if fits is None else train.filter(col("fit").isin(list(fits))),
            features,
            grid,
        )

    @property
    def outer_test(self) -> DataFrame:
        """The preprocessed test rows of each outer fold."""
        return (
            self.design.refits(self.prepared.real)
            .filter("NOT is_train")
            .drop("is_train")
        )

    @property
    def outer_train(self) -> DataFrame:
        """The preprocessed training rows of each outer fold."""
        return self.design.refits(self.prepared.train).drop("is_train")


def build_candidate_table(spark: SparkSession, grid: Sequence[Candidate]) -> DataFrame:
    """Convert the grid to a DataFrame: ``candidate_no``, ``params`` as JSON, and a column per non-null parameter."""
    rows = [
        {"candidate_no": i, "params": candidate.params, **asdict(candidate)}
        for i, candidate in enumerate(grid)
    ]
    inferred_fields = [
        field for field in pa.Table.from_pylist(rows).schema if field.type != pa.null()
    ]
    schema = pa.schema(
        field.with_type(pa.int32()) if field.type == pa.int64() else field
        for field in inferred_fields
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def with_params(table: DataFrame, grid: Sequence[Candidate]) -> DataFrame:
    """Join each candidate's hyperparameters to ``table`` on ``candidate_no``."""
    return table.join(
        broadcast(build_candidate_table(table.sparkSession, grid)), "candidate_no"
    )


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.filter("NOT isnan(score)").withColumn(
        "prediction", expr(f"int(score > {threshold}D)")
    )


def _explode_candidate_scores(decisions: DataFrame, threshold: float) -> DataFrame:
    return _with_prediction(
        decisions.selectExpr(
            *SCORED_KEY, "explode(decisions) AS (candidate_no, score)"
        ),
        threshold,
    )


def _score_candidates(fitted_grid: FittedGrid, rows: DataFrame) -> DataFrame:
    """Return each candidate's ``score`` and ``prediction`` per row. The result is cheap to read repeatedly."""
    if isinstance(fitted_grid, LinearGrid):
        return _with_prediction(fitted_grid.margins(rows), fitted_grid.threshold)
    return _explode_candidate_scores(
        materialize_compressed(fitted_grid.decisions(rows)), fitted_grid.threshold
    )


def predict_grid(
    train: Prepared, grid: Sequence[Candidate], rows: DataFrame
) -> DataFrame:
    """Fit every candidate on one training set and return its decision value (``score``) for each new row."""
    fitted_grid = grid[0].fit_grid(train.train, train.features, grid)
    keyed_df = train.transform(rows).withColumns(
        {"fit": lit(0), "label": lit(0), "is_train": lit(False)}
    )
    return with_params(
        _explode_candidate_scores(
            fitted_grid.decisions(keyed_df), fitted_grid.threshold
        ).drop("fit", "label", "is_train"),
        grid,
    )


def cross_validate(
    folds: Folds, candidate: Candidate, *, train_scores: bool = False
) -> DataFrame:
    """Compute one candidate's metrics per ``fold`` and ``split``: 'test', plus 'train' if ``train_scores`` is set."""
    design = folds.design
    refit_ids = [design.refit_no(fold) for fold in design.test_folds]
    model = folds.fit_grid([candidate], refit_ids).choose(dict.fromkeys(refit_ids, 0))
    rows = design.refits(folds.prepared.real).filter(
        "true" if train_scores else "NOT is_train"
    )
    scored_df = model.predict(rows).withColumn(
        "split", expr("if(is_train, 'train', 'test')")
    )
    return design.with_fold(binary_metrics(scored_df, ["fit", "split"]))


def compute_out_of_fold_scores(folds: Folds, grid: Sequence[Candidate]) -> DataFrame:
    """Return out-of-fold decision values (``score``) and predictions per ``fit`` and ``candidate_no``."""
    return _score_candidates(
        folds.fit_grid(grid), folds.prepared.real.filter("NOT is_train")
    )


def grid_search(folds: Folds, grid: Sequence[Candidate]) -> DataFrame:
    """Return each candidate with the mean and population std of its five metrics across the test folds."""
    fold_metrics = binary_metrics(
        folds.design.refits(compute_out_of_fold_scores(folds, grid)),
        ["candidate_no", "fit"],
    )
    summary_df = build_wide_summary(fold_metrics, ["candidate_no"], METRICS)
    return build_candidate_table(summary_df.sparkSession, grid).join(
        broadcast(summary_df), "candidate_no", "left"
    )


def _summarize_inner_folds(
    scored_df: DataFrame, design: FoldDesign, metrics: Sequence[Metric]
) -> DataFrame:
    """Compute each metric's mean and standard deviation across inner folds, per ``fold`` and ``candidate_no``."""
    trial_key = ["fold", "inner_fold", "candidate_no"]
    metric_names = list(map(str, metrics))
    metric_values = compute_metric_values(
        design.with_fold_numbers(scored_df).filter("inner_fold > 0"), trial_key, metrics
    )
    trials = metric_values.groupBy(*trial_key).agg(
        *(
            expr(f"max(if(metric = '{name}', value, null)) {name}")
            for name in metric_names
        )
    )
    return summarize_candidates(trials, ["fold"], metric_names)


def _map_inner_fits_to_winners(
    design: FoldDesign, winners: Mapping[int, int]
) -> dict[int, int]:
    """Map each inner fit to the best candidate of its outer fold."""
    return {
        design.refit_no(fold) + 1 + inner: candidate_no
        for fold, candidate_no in winners.items()
        for inner in range(design.inner)
    }


def _compute_calibration_margins(
    folds: Folds,
    grid: Sequence[Candidate],
    winners: Mapping[int, int],
    winner_scores: DataFrame,
) -> DataFrame:
    """Return the best candidate's out-of-fold ``margin`` for the training rows of each outer ``fold``.

    Reuses the search's margins if it ran with ``CALIBRATION_FOLDS`` inner folds.
    """
    if folds.design.inner == CALIBRATION_FOLDS:
        return (
            folds.design.with_fold_numbers(winner_scores)
            .filter("inner_fold > 0")
            .withColumnRenamed("score", "margin")
        )
    folds = folds.with_inner(CALIBRATION_FOLDS)
    unique_winners = sorted(set(winners.values()))
    winner_by_fit = _map_inner_fits_to_winners(
        folds.design,
        {
            fold: unique_winners.index(candidate_no)
            for fold, candidate_no in winners.items()
        },
    )
    model = folds.fit_grid(
        [grid[candidate_no] for candidate_no in unique_winners]
    ).choose(winner_by_fit)
    validation_df = folds.prepared.real.filter(
        col("fit").isin(list(winner_by_fit)) & ~col("is_train")
    )
    return folds.design.with_fold_numbers(model.predict(validation_df))


def _compute_refit_predictions(
    folds: Folds,
    grid: Sequence[Candidate],
    winners: Mapping[int, int],
    winner_scores: DataFrame,
) -> DataFrame:
    """Filter the best candidates' decision values to the refitted models and convert them to probabilities.

    SVMs are calibrated on five-fold out-of-fold margins within the outer training set, regardless of how many inner
    folds the search uses. The predicted class still comes from the sign of the margin.
    """
    design, estimator = folds.design, grid[0]
    scored_df = design.refits(winner_scores)
    if isinstance(estimator, (Logistic, LinearSvm)):
        log_odds = "margin"
        if isinstance(estimator, LinearSvm):
            calibration_df = _compute_calibration_margins(
                folds, grid, winners, winner_scores
            )
            margins = calibration_df.selectExpr(
                f"fold * {design.refit_no(1)} AS fit", "margin", "label"
            )
            log_odds = f"coalesce({fit_platt_model(margins).margin}, margin)"
        scored_df = scored_df.withColumnRenamed("score", "margin").withColumn(
            "score", expr(sigmoid(log_odds))
        )
    return (
        design.with_fold(scored_df)
        .withColumn("split", expr("if(is_train, 'train', 'test')"))
        .drop("is_train")
    )


@dataclass(frozen=True)
class NestedSearch:
    """The result of `nested_cv`. Decision values are materialized, except margins, which are cheaper to recompute.

    ``winners`` maps each fold to its best ``candidate_no``. ``predictions`` holds the refitted models' ``score``,
    ``prediction`` and, for linear models, ``margin`` per ``fold``, ``split`` and row; ``metrics`` aggregates them.
    """

    folds: Folds
    grid: tuple[Candidate, ...]
    fitted: FittedGrid
    all_decisions: DataFrame
    winners: dict[int, int]
    winners_decisions: DataFrame
    predictions: DataFrame
    metrics: DataFrame

    def refit(self, folds: Iterable[int] | None = None) -> Model:
        """Return each fold's best candidate fitted on its full training set, optionally limited to ``folds``."""
        selected_folds = self.winners if folds is None else folds
        return self.fitted.choose(
            {
                self.folds.design.refit_no(fold): self.winners[fold]
                for fold in selected_folds
            }
        )

    def leaderboard(
        self, metric: Metric, metrics: Sequence[Metric] = METRICS
    ) -> DataFrame:
        """Rank each fold's candidates by ``metric``, including the inner-fold means of ``metrics``."""
        metrics_by_name = {str(m): m for m in (*metrics, metric)}
        summary_df = _summarize_inner_folds(
            self.all_decisions, self.folds.design, list(metrics_by_name.values())
        )
        return with_params(
            leaderboard(summary_df, ["fold"], str(metric), len(self.grid)), self.grid
        )

    def winner_table(self) -> DataFrame:
        """Return each fold's best hyperparameters with the inner-fold means of the five metrics."""
        return with_params(
            _summarize_inner_folds(self.winners_decisions, self.folds.design, METRICS),
            self.grid,
        )

    @property
    def out_of_fold(self) -> DataFrame:
        """The out-of-fold prediction for each row."""
        return self.predictions.filter("split = 'test'").drop("split")

    @property
    def test_metrics(self) -> DataFrame:
        """The outer test fold metrics, excluding the holdout. ``is_best_fold`` flags the highest F1."""
        return with_best_fold(
            self.metrics.filter(f"split = 'test' AND fold != {HOLDOUT_FOLD}").drop(
                "split"
            )
        )

    def best_fold_candidate(self) -> Candidate:
        """Return the best candidate of the fold with the highest test F1.

        That F1 is optimistically biased because the fold is selected on test data.
        """
        best_fold_rows = self.test_metrics.filter("is_best_fold").collect()
        return self.grid[best_fold_rows[0].candidate_no if best_fold_rows else 0]


def nested_cv(
    folds: Folds,
    grid: Sequence[Candidate],
    refit: Metric = "recall",
    *,
    train_scores: bool = False,
) -> NestedSearch:
    """Tune on the inner folds of each outer training set, then score its test fold with the refitted best candidate.

    The best candidate has the highest inner-fold mean of the ``refit`` metric, with ties broken by grid order.

    For forests, only the best candidates are trained on the outer training sets. Other model families train all
    candidates on them in the same jobs as the inner fits, which costs up to 25% more compute but avoids a second
    series of passes over the data.
    """
    design = folds.design
    if not design.inner:
        raise ValueError("a nested cross-validation needs inner folds")
    validate_metrics(folds.assigned.sparkSession, [refit])
    fitted_grid = folds.fit_grid(grid)
    scoring_filter = (
        f"NOT is_train OR fit % {design.refit_no(1)} = 0"
        if train_scores
        else "NOT is_train"
    )
    rows = folds.prepared.real.filter(scoring_filter)
    is_lazy = isinstance(fitted_grid, LazyGrid)
    winners = dict.fromkeys(design.test_folds, 0)
    tuning_grid = (
        fitted_grid.only(_map_inner_fits_to_winners(design, winners))
        if is_lazy
        else fitted_grid
    )
    decisions = _score_candidates(tuning_grid, rows)

    best_candidates = leaderboard(
        _summarize_inner_folds(decisions, design, [refit]), ["fold"], str(refit), n=1
    )
    winners |= dict(best_candidates.select("fold", "candidate_no").collect())
    winner_by_refit = {
        design.refit_no(fold): candidate_no for fold, candidate_no in winners.items()
    }
    winner_sql = build_fit_lookup_sql(
        _map_inner_fits_to_winners(design, winners) | winner_by_refit
    )
    if isinstance(fitted_grid, LinearGrid):
        winner_scores = _with_prediction(
            fitted_grid.margins(rows, winner_sql), fitted_grid.threshold
        )
    else:
        winner_scores = decisions.filter(f"candidate_no = {winner_sql}")
        if is_lazy:
            winner_scores = winner_scores.unionByName(
                _explode_candidate_scores(
                    fitted_grid.decisions_of(winner_by_refit, rows),
                    fitted_grid.threshold,
                )
            )
        winner_scores = materialize(winner_scores)

    predictions = _compute_refit_predictions(folds, grid, winners, winner_scores)
    metrics = materialize(
        binary_metrics(predictions, ["fold", "split", "candidate_no"])
    )
    return NestedSearch(
        folds,
        tuple(grid),
        fitted_grid,
        decisions,
        winners,
        winner_scores,
        predictions,
        metrics,
    )


def holdout_evaluate(
    folds: Folds, grid: Sequence[Candidate], refit: Metric
) -> DataFrame:
    """Tune on the training set and return one row: the best candidate, its inner ``<refit>_mean`` and holdout metrics."""
    search = nested_cv(folds, grid, refit)
    is_holdout = f"fold = {HOLDOUT_FOLD}"
    report = binary_metrics(search.out_of_fold.filter(is_holdout))
    report = report.withColumn("candidate_no", lit(search.winners[HOLDOUT_FOLD]))
    inner_summary = _summarize_inner_folds(
        search.winners_decisions, folds.design, [refit]
    ).filter(is_holdout)
    return with_params(report, grid).withColumn(
        f"{refit}_mean", inner_summary.agg(F.max(f"{refit}_mean")).scalar()
    )
