"""Batched Newton solver for linear classifiers.

A nested grid search trains hundreds of small models on the same data. Instead of running a series of jobs per
model, each pass over the data aggregates the gradients and Hessians of all unconverged models, so the whole
search takes about as many passes as its slowest-converging model.

Each model minimizes its weighted loss plus ``l1 * sum |w| + l2 / 2 * sum w^2``; the intercept is not penalized.
Hinge loss is approximated by a logistic loss shifted to the hinge point. Its smoothing parameter (``softness``)
is reduced gradually until the duality gap shows that the hinge objective is within tolerance.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from foldwise.functions import arrays
from foldwise.operators.blocks import Block, Blocks
from foldwise.operators.fold_blocks import FoldBlocks

MAX_PASSES = 200
# Convergence tolerances: the remaining possible improvement, relative to the objective.
LOGISTIC_TOLERANCE = 1e-8
HINGE_TOLERANCE = 3e-4
INITIAL_SMOOTHING = 0.4
SMOOTHING_DECAY = 0.35
CELLS_PER_BATCH = 1 << 16


class OptimizationProblem(NamedTuple):
    """Specification of one model to fit. ``row_weight`` and ``target`` are indexed by label (0 or 1)."""

    fit: int
    row_weight: tuple[float, float] = (1.0, 1.0)
    target: tuple[float, float] = (0.0, 1.0)
    l1: float = 0.0
    l2: float = 0.0
    is_hinge: bool = False


class _LossStats(NamedTuple):
    """Per-model statistics from one pass. ``drift`` is the derivative of the gradient with respect to ``softness``."""

    loss: np.ndarray
    hinge_loss: np.ndarray
    duality_gap: np.ndarray
    gradient: np.ndarray
    drift: np.ndarray
    hessian: np.ndarray


def _compute_block_stats(
    block: Block,
    problems: OptimizationProblem,
    weights: np.ndarray,
    softness: np.ndarray,
) -> np.ndarray:
    """Compute the flattened `_LossStats` of each model on one block. The block's last column must be the label."""
    triu_rows, triu_cols = np.triu_indices(weights.shape[1])
    stats = 0.0
    for label in (0, 1):
        design_matrix = block.values.T.take(
            np.flatnonzero(block.values[:, -1] == label), axis=1
        )
        design_matrix[-1] = 1.0
        hinge_offset = problems.is_hinge[:, None] * (2.0 * label - 1)
        target = problems.target[:, [label]]
        for chunk in arrays.chunk_slices(
            design_matrix.shape[1],
            max(256, CELLS_PER_BATCH // max(len(weights), len(triu_rows))),
        ):
            x = np.ascontiguousarray(design_matrix[:, chunk])
            logit = (weights @ x - hinge_offset) / softness
            abs_logit = np.abs(logit)
            odds = np.exp(-abs_logit)
            min_prob = odds / (1 + odds)
            curvature = min_prob * (1 - min_prob) / softness
            unsmoothed_loss = (np.maximum(logit, 0) - target * logit).sum(axis=1)
            losses = (
                softness
                * np.c_[
                    unsmoothed_loss + np.log1p(odds).sum(axis=1),
                    unsmoothed_loss,
                    (abs_logit * min_prob).sum(axis=1),
                ]
            )
            gradient = (
                np.where(logit > 0, (1 - target) - min_prob, min_prob - target) @ x.T
            )
            # Computing all pairwise feature products is only worthwhile when several models reuse them.
            if len(weights) == 1:
                hessians = ((curvature * x) @ x.T)[None, triu_rows, triu_cols]
            else:
                hessians = curvature @ (x[triu_rows] * x[triu_cols]).T
            chunk_stats = np.hstack(
                [losses, gradient, -(curvature * logit) @ x.T, hessians]
            )
            stats = stats + problems.row_weight[:, [label]] * chunk_stats
    return stats


def _subset(problems: OptimizationProblem, indices: np.ndarray) -> OptimizationProblem:
    return OptimizationProblem(*(column[indices] for column in problems))


def _one_pass(
    blocks: Blocks | FoldBlocks,
    problems: OptimizationProblem,
    weights: np.ndarray,
    softness: np.ndarray,
) -> _LossStats:
    n_models, n_terms = weights.shape
    triu_rows, triu_cols = np.triu_indices(n_terms)
    models_by_fit = dict(arrays.groups(problems.fit))

    def compute_partial_sums(block: Block):
        model_idx = models_by_fit[block.fit]
        yield block.fit, _compute_block_stats(
            block,
            _subset(problems, model_idx),
            weights[model_idx],
            softness[model_idx, None],
        )

    flat_stats = np.zeros((n_models, 3 + 2 * n_terms + len(triu_rows)))
    for fit, total in (
        blocks.of_fits(models_by_fit)
        .total(compute_partial_sums, flat_stats.size)
        .items()
    ):
        flat_stats[models_by_fit[fit]] = total.reshape(-1, flat_stats.shape[1])
    losses, gradient, drift, upper_triangle = np.split(
        flat_stats, [3, 3 + n_terms, 3 + 2 * n_terms], axis=1
    )
    hessian = np.empty((n_models, n_terms, n_terms))
    hessian[:, triu_rows, triu_cols] = hessian[:, triu_cols, triu_rows] = upper_triangle
    return _LossStats(*losses.T, gradient, drift, hessian)


def _solve(hessian: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return np.linalg.solve(hessian, vector[..., None])[..., 0]


def _lasso_step(
    hessian: np.ndarray, gradient: np.ndarray, weights: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Find the step that minimizes each quadratic approximation plus its L1 penalty, using coordinate descent."""
    new_weights = weights.copy()
    current_gradient = gradient.copy()
    for _ in range(5_000):
        prev_weights = new_weights.copy()
        for term in range(new_weights.shape[1]):
            curvature = hessian[:, term, term]
            unthresholded = new_weights[:, term] * curvature - current_gradient[:, term]
            updated_weight = (
                np.sign(unthresholded)
                * np.maximum(np.abs(unthresholded) - l1[:, term], 0)
                / curvature
            )
            current_gradient += (
                hessian[:, term] * (updated_weight - new_weights[:, term])[:, None]
            )
            new_weights[:, term] = updated_weight
        if np.abs(new_weights - prev_weights).max(initial=0) < 1e-11:
            break
    return new_weights - weights


@dataclass
class _Progress:
    """Per-model solver state: the accepted ``weights`` and ``objective``, and the next ``step`` to try.

    ``gain`` is the step's predicted first-order decrease. ``l1`` and ``l2`` have one entry per term.
    """

    problems: OptimizationProblem
    l1: np.ndarray
    l2: np.ndarray
    weights: np.ndarray
    step: np.ndarray
    objective: np.ndarray
    gain: np.ndarray
    softness: np.ndarray
    is_solved: np.ndarray

    @classmethod
    def start(cls, problems: OptimizationProblem, n_features: int) -> "_Progress":
        is_penalized = np.arange(n_features + 1) < n_features
        n_models = len(problems.fit)
        return cls(
            problems,
            l1=np.outer(problems.l1, is_penalized),
            l2=np.outer(problems.l2, is_penalized),
            weights=np.zeros((n_models, n_features + 1)),
            step=np.zeros((n_models, n_features + 1)),
            objective=np.full(n_models, np.inf),
            gain=np.zeros(n_models),
            softness=np.where(problems.is_hinge, INITIAL_SMOOTHING, 1.0),
            is_solved=np.zeros(n_models, bool),
        )

    def penalty(self, models: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return (
            self.l1[models] * np.abs(weights) + self.l2[models] / 2 * weights**2
        ).sum(axis=1)

    def advance(self, blocks: Blocks | FoldBlocks) -> None:
        """Try each unconverged model's step. Accept it if it meets the Armijo condition, otherwise backtrack."""
        models = np.flatnonzero(~self.is_solved)
        trial_weights = self.weights[models] + self.step[models]
        stats = _one_pass(
            blocks, _subset(self.problems, models), trial_weights, self.softness[models]
        )
        objective = stats.loss + self.penalty(models, trial_weights)
        objective_delta = objective - self.objective[models]
        is_accepted = objective_delta <= 1e-13 * objective - 1e-4 * self.gain[models]

        rejected = models[~is_accepted]
        backtrack_factor = np.nan_to_num(
            self.gain[rejected]
            / (2 * (objective_delta[~is_accepted] + self.gain[rejected]))
        ).clip(0.1, 0.5)
        self.step[rejected] *= backtrack_factor[:, None]
        self.gain[rejected] *= backtrack_factor

        accepted = models[is_accepted]
        self.weights[accepted], self.objective[accepted] = (
            trial_weights[is_accepted],
            objective[is_accepted],
        )
        self._plan_steps(accepted, _LossStats(*(stat[is_accepted] for stat in stats)))

    def _newton_step(
        self, models: np.ndarray, stats: _LossStats
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each model's regularized Hessian, full Newton step and predicted first-order decrease."""
        weights = self.weights[models]
        l1 = self.l1[models]
        l2 = self.l2[models]
        # A small damping term keeps the system nonsingular when features are constant or duplicated.
        damping = (
            1e-12
            * (np.trace(stats.hessian, axis1=1, axis2=2) + self.objective[models])[
                :, None
            ]
        )
        hessian = stats.hessian + (l2 + damping)[:, None] * np.eye(weights.shape[1])
        gradient = stats.gradient + l2 * weights
        step = -_solve(hessian, gradient)
        is_lasso = l1.any(axis=1)
        step[is_lasso] = _lasso_step(
            hessian[is_lasso], gradient[is_lasso], weights[is_lasso], l1[is_lasso]
        )
        return (
            hessian,
            step,
            (l1 * (np.abs(weights) - np.abs(weights + step)) - gradient * step).sum(
                axis=1
            ),
        )

    def _longest_step(self, models: np.ndarray) -> np.ndarray:
        """Return the trust region radius. A smoothed hinge is only quadratic within a few multiples of ``softness``."""
        hinge_radius = np.maximum(
            2 * np.abs(self.step[models]).max(axis=1), 3 * self.softness[models]
        )
        return np.where(
            self.problems.is_hinge[models],
            hinge_radius,
            2 + np.abs(self.weights[models]).max(axis=1),
        )

    def _plan_steps(self, models: np.ndarray, stats: _LossStats) -> None:
        """Mark converged models as solved and compute the next step for the rest."""
        hessian, step, gain = self._newton_step(models, stats)
        is_hinge = self.problems.is_hinge[models]
        objective = self.objective[models]

        hinge_objective = stats.hinge_loss + self.penalty(models, self.weights[models])
        hinge_converged = is_hinge & (
            stats.duality_gap + gain <= HINGE_TOLERANCE * hinge_objective
        )
        self.objective[models[hinge_converged]] = hinge_objective[hinge_converged]

        # Near a smooth minimum, the final step needs no line search. On separable data the loss just tends to 0.
        logistic_converged = ~is_hinge & (
            (gain <= LOGISTIC_TOLERANCE * objective) | (objective < 1e-10)
        )
        self.weights[models[logistic_converged]] += step[logistic_converged]
        self.objective[models[logistic_converged]] -= gain[logistic_converged] / 2
        self.is_solved[models] = logistic_converged | hinge_converged

        # Once smoothing dominates the error, reduce it and extrapolate along the tangent of the solution path.
        reduce_smoothing = is_hinge & ~hinge_converged & (gain <= stats.duality_gap)
        smoothing_delta = (SMOOTHING_DECAY - 1) * self.softness[
            models[reduce_smoothing]
        ]
        step[reduce_smoothing] -= smoothing_delta[:, None] * _solve(
            hessian[reduce_smoothing], stats.drift[reduce_smoothing]
        )
        self.softness[models[reduce_smoothing]] += smoothing_delta
        self.objective[models[reduce_smoothing]] = np.inf

        trust_radius = self._longest_step(models)
        step_scale = trust_radius / np.maximum(np.abs(step).max(axis=1), trust_radius)
        self.step[models], self.gain[models] = (
            step * step_scale[:, None],
            gain * step_scale,
        )


def minimize(
    blocks: Blocks | FoldBlocks,
    problems: list[OptimizationProblem],
    n_features: int,
    start: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each problem's fitted weights (intercept last) and objective. Blocks hold the features, then the label.

    A warm ``start`` near the minimum saves passes; it does not change the convergence tolerances.
    """
    if not problems:
        return np.empty((0, n_features + 1)), np.empty(0)
    state = _Progress.start(
        OptimizationProblem(*map(np.array, zip(*problems))), n_features
    )
    state.weights += start
    for _ in range(MAX_PASSES):
        state.advance(blocks)
        if state.is_solved.all():
            return state.weights, state.objective
    raise RuntimeError(
        f"{(~state.is_solved).sum()} models did not converge in {MAX_PASSES} passes"
    )
