"""Logistic regression and linear support vector machines.

Both minimize ``c`` times the summed, optionally class-weighted loss plus a penalty on the feature weights.
Features must have no missing values and should be standardized.
"""

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from foldwise.functions import arrays
from foldwise.functions.values import double_at, quoted, sigmoid
from foldwise.models.base import (
    SCORED_KEY,
    SCORED_KEY_SCHEMA,
    Candidate,
    FittedGrid,
    Model,
)
from foldwise.models.newton import OptimizationProblem, minimize
from foldwise.operators.blocks import Block, Blocks
from foldwise.operators.fits import get_non_feature_columns, build_fit_vector_lookup_sql
from foldwise.operators.fold_blocks import FoldBlocks
from foldwise.operators.rebalancing import compute_class_weights
from foldwise.runtime import map_batches
from foldwise.sources.tables import create_small_df

PENALTIES = ("l2", "l1", "none")
# With this many rows the loss dominates the penalties, so a fit's logistic models can share a warm start.
FEWEST_ROWS_FOR_PILOT = 100_000


def _count_classes(blocks: Blocks | FoldBlocks) -> dict[int, np.ndarray]:
    """Return the class counts for each fit. The last column of each block must be the label."""

    def count_labels(block: Block):
        yield block.fit, np.bincount(block.values[:, -1].astype(int), minlength=2)

    return dict(sorted(blocks.total(count_labels, 1 << 10).items()))


def _get_intercept_only_weights(sizes: np.ndarray, n_features: int) -> np.ndarray:
    """Return zero weights and a smoothed log-odds intercept for single-class data, where the loss has no minimum."""
    return np.r_[np.zeros(n_features), np.log((sizes[1] + 1) / (sizes[0] + 1))]


def _initialize_weights(
    blocks: Blocks | FoldBlocks,
    problems: list[OptimizationProblem],
    sizes: Mapping[int, np.ndarray],
    n_features: int,
) -> np.ndarray:
    """Return initial weights per problem. Large fits are warm-started from a single pilot logistic model."""
    large_problems = [
        problem
        for problem in problems
        if not problem.is_hinge and sizes[problem.fit].sum() >= FEWEST_ROWS_FOR_PILOT
    ]
    pilot_problems = {
        problem.fit: problem._replace(l1=0.0, l2=1.0) for problem in large_problems
    }
    pilot_weights = dict(
        zip(
            pilot_problems,
            minimize(blocks, list(pilot_problems.values()), n_features)[0],
        )
    )
    return np.array(
        [
            pilot_weights.get(problem.fit, np.zeros(n_features + 1))
            for problem in problems
        ]
    )


def with_margin_predictions(
    rows: DataFrame, keep: Sequence[str], margin: str
) -> DataFrame:
    """Select the ``keep`` columns, the ``margin`` SQL expression, its sigmoid ``score`` and a 0/1 ``prediction``."""
    margins_df = rows.selectExpr(*map(quoted, keep), f"{margin} AS margin")
    return margins_df.selectExpr(
        "*", f"{sigmoid('margin')} AS score", "int(margin > 0) AS prediction"
    )


@dataclass(frozen=True)
class LinearModel(Model):
    """A linear model with one weight vector per fit. The intercept is the last element."""

    features: tuple[str, ...]
    weights: dict[int, np.ndarray]

    @property
    def margin(self) -> str:
        """SQL expression for the intercept plus the weighted sum of the features."""
        term_exprs = [*map(quoted, self.features), "1D"]
        return " + ".join(
            f"{build_fit_vector_lookup_sql(self.weights, i)} * {expr}"
            for i, expr in enumerate(term_exprs)
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Score a batch or streaming DataFrame, also adding ``margin``. SVM scores are not calibrated."""
        return with_margin_predictions(
            rows, get_non_feature_columns(rows, self.features), self.margin
        )


@dataclass(frozen=True)
class LinearGrid(FittedGrid):
    """A weight matrix per fit, with one row per candidate. Only fits with both classes have ``objectives``."""

    features: tuple[str, ...]
    weights: dict[int, np.ndarray]
    objectives: dict[int, np.ndarray]

    threshold = 0.0

    def decisions(self, rows: DataFrame) -> DataFrame:
        features, weights = self.features, self.weights

        def compute_margins(batches):
            for table in arrays.coalesce_batches(batches):
                values = arrays.to_matrix(table, features)
                keys = table.select(SCORED_KEY)
                for fit, row_idx in arrays.groups(arrays.column(table, "fit")):
                    if fit in weights:
                        margin = (
                            np.einsum(
                                "ij,kj->ik", values[row_idx], weights[fit][:, :-1]
                            )
                            + weights[fit][:, -1]
                        )
                        decisions_col = arrays.build_map_column(
                            range(margin.shape[1]), margin
                        )
                        yield from keys.take(row_idx).append_column(
                            "decisions", decisions_col
                        ).to_batches()

        input_df = rows.select(*SCORED_KEY, *map(quoted, features))
        return map_batches(
            input_df,
            compute_margins,
            f"{SCORED_KEY_SCHEMA}, decisions map<int, double>",
        )

    def margins(self, rows: DataFrame, candidate_no: str | None = None) -> DataFrame:
        """Return `SCORED_KEY` and the margin as ``score``, for all candidates or the one ``candidate_no`` (SQL) selects.

        The margin is native SQL arithmetic, so it is cheaper to recompute than to persist.
        """
        n_candidates = max(map(len, self.weights.values()), default=1)
        n_terms = len(self.features) + 1
        weight_lookup = np.zeros(
            (max(self.weights, default=0) + 1, n_candidates, n_terms)
        )
        for fit, weights in self.weights.items():
            weight_lookup[fit] = weights
        terms = zip(
            weight_lookup.reshape(-1, n_terms).T, [*map(quoted, self.features), "1D"]
        )
        margin = " + ".join(
            f"{double_at(term_weights, '_model')} * {expr}"
            for term_weights, expr in terms
        )
        candidate_expr = (
            f"int({candidate_no})"
            if candidate_no
            else f"explode(sequence(0, {n_candidates - 1}))"
        )
        candidates_df = rows.filter(col("fit").isin(list(self.weights))).withColumn(
            "candidate_no", F.expr(candidate_expr)
        )
        candidates_df = candidates_df.withColumn(
            "_model", F.expr(f"fit * {n_candidates} + candidate_no")
        )
        # Wrap the margin in explode() so it is evaluated only once, even if a downstream filter references it.
        return candidates_df.selectExpr(
            *SCORED_KEY,
            "candidate_no",
            f"explode(array(nvl({margin}, double('nan')))) AS score",
        )

    def choose(self, winners: Mapping[int, int]) -> LinearModel:
        selected_weights = {
            fit: self.weights[fit][candidate_no]
            for fit, candidate_no in winners.items()
            if fit in self.weights
        }
        return LinearModel(self.features, selected_weights)

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``fit``, ``candidate_no`` and ``term``, with its ``weight`` and the model ``objective``."""
        rows = [
            (fit, candidate_no, term, weight, objective)
            for fit, objectives in self.objectives.items()
            for candidate_no, objective in enumerate(objectives)
            for term, weight in zip(
                (*self.features, "intercept"), self.weights[fit][candidate_no]
            )
        ]
        return create_small_df(
            spark,
            rows,
            "fit int, candidate_no int, term string, weight double, objective double",
        )


class _LinearCandidate(Candidate):
    c: float
    balanced: bool

    def __post_init__(self):
        if not self.c > 0:
            raise ValueError("c must be positive")

    @abstractmethod
    def _problem(self, fit: int, class_weights: np.ndarray) -> OptimizationProblem:
        """Build the optimization problem, with the objective divided by ``c``."""

    @classmethod
    def fit_grid(
        cls,
        train: DataFrame,
        features: Sequence[str],
        grid: Sequence["_LinearCandidate"],
    ) -> LinearGrid:
        return cls.fit_blocks(Blocks.pack(train, [*features, "label"]), features, grid)

    @classmethod
    def fit_blocks(
        cls,
        train: Blocks | FoldBlocks,
        features: Sequence[str],
        grid: Sequence["_LinearCandidate"],
    ) -> LinearGrid:
        """Like `fit_grid`, but for packed blocks containing the features followed by the label."""
        with train.cached() as blocks:
            class_counts = _count_classes(blocks)
            two_class_fits = [fit for fit in class_counts if class_counts[fit].all()]
            problems = [
                candidate._problem(
                    fit,
                    (
                        compute_class_weights(class_counts[fit])
                        if candidate.balanced
                        else np.ones(2)
                    ),
                )
                for fit in two_class_fits
                for candidate in grid
            ]
            initial_weights = (
                _initialize_weights(blocks, problems, class_counts, len(features))
                if len(grid) > 2
                else 0.0
            )
            fitted_weights, objectives = minimize(
                blocks, problems, len(features), initial_weights
            )
        weights = {
            fit: np.tile(
                _get_intercept_only_weights(counts, len(features)), (len(grid), 1)
            )
            for fit, counts in class_counts.items()
        }
        weights.update(
            zip(
                two_class_fits,
                fitted_weights.reshape(
                    len(two_class_fits), len(grid), len(features) + 1
                ),
            )
        )
        objectives = objectives.reshape(len(two_class_fits), len(grid)) * [
            candidate.c for candidate in grid
        ]
        return LinearGrid(
            tuple(features), weights, dict(zip(two_class_fits, objectives))
        )


@dataclass(frozen=True)
class Logistic(_LinearCandidate):
    """Logistic regression. The penalty is half the squared L2 norm ('l2'), the L1 norm ('l1') or 'none'."""

    c: float = 1.0
    penalty: str = "l2"
    balanced: bool = True

    def __post_init__(self):
        super().__post_init__()
        if self.penalty not in PENALTIES:
            raise ValueError(
                f"penalty must be one of {PENALTIES}, not {self.penalty!r}"
            )

    def _problem(self, fit: int, class_weights: np.ndarray) -> OptimizationProblem:
        return OptimizationProblem(
            fit,
            class_weights,
            l1=(self.penalty == "l1") / self.c,
            l2=(self.penalty == "l2") / self.c,
        )


@dataclass(frozen=True)
class LinearSvm(_LinearCandidate):
    """Linear SVM with hinge loss. The penalty is half the squared L2 norm of the weights."""

    c: float = 1.0
    balanced: bool = True

    def _problem(self, fit: int, class_weights: np.ndarray) -> OptimizationProblem:
        return OptimizationProblem(fit, class_weights, l2=1 / self.c, is_hinge=True)
