"""Leaky noisy-OR model over the sentences of labelled documents, trained with gradients aggregated on the executors.

A hazard is the negative log-probability of being non-toxic. A sentence's hazard is ``softplus(bias + evidence)`` minus
``softplus(bias)``, where the evidence is the sum of its cue (feature) weights. A document's hazard is the leak plus
the sum of its sentence hazards.
"""

from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.llm.hashing import sizes_to_offsets
from foldwise.llm.joins import materialize_with_aggregates
from foldwise.runtime import map_batches, get_shuffle_partitions

# Regularization coefficients, relative to the summed (not averaged) log loss.
L1_PENALTY = 0.2
L2_PENALTY = 0.002
# Training has converged once the relative loss improvement over the last PATIENCE steps is at most TOLERANCE.
PATIENCE = 5
TOLERANCE = 1e-4
MAX_STEPS = 1_000
LBFGS_HISTORY_SIZE = 20
ACTIVE_BOUND_TOLERANCE = 0.01
MAX_STEP_SIZE = 4.0
OCCURRENCES_PER_TASK = 1 << 21

BAGS_SCHEMA = "n_sentences long, is_toxic array<boolean>, bag array<long>, sentence array<long>, cue array<long>"


class Bags(NamedTuple):
    """A batch of labelled documents, each represented as a bag of sentences.

    ``bag`` holds the document index of each sentence that contains a cue. ``sentence`` and ``cue`` hold the sentence
    index and cue index of each cue occurrence.
    """

    n_sentences: int
    is_toxic: np.ndarray
    bag: np.ndarray
    sentence: np.ndarray
    cue: np.ndarray

    @classmethod
    def of(
        cls, text_idx: np.ndarray, sentence_idx: np.ndarray, cue: np.ndarray, label: int
    ) -> "Bags":
        """Build bags from each sentence's text index and each occurrence's sentence index, dropping texts without sentences."""
        (texts, bag), (cue_sentences, sentence) = (
            np.unique(idx, return_inverse=True) for idx in (text_idx, sentence_idx)
        )
        return cls(
            len(text_idx),
            np.full(len(texts), label == 1),
            bag[cue_sentences],
            sentence,
            cue,
        )

    @classmethod
    def joined(cls, batch: pa.RecordBatch) -> "Bags":
        """Concatenate all rows of a ``BAGS_SCHEMA`` batch into a single instance."""
        is_toxic, bag, sentence, cue = (
            col.flatten().to_numpy(zero_copy_only=False) for col in batch.columns[1:]
        )
        n_bags, n_cue_sentences, n_occurrences = (
            col.value_lengths().to_numpy() for col in batch.columns[1:4]
        )
        bag = bag + sizes_to_offsets(n_bags)[:-1].repeat(n_cue_sentences)
        sentence = sentence + sizes_to_offsets(n_cue_sentences)[:-1].repeat(
            n_occurrences
        )
        return cls(batch["n_sentences"].sum().as_py(), is_toxic, bag, sentence, cue)

    def packed(self) -> pa.RecordBatch:
        return pa.record_batch(
            {name: [value] for name, value in self._asdict().items()}
        )


class NoisyOr(NamedTuple):
    """Model parameters: non-negative cue ``weights``, a sentence-level ``bias`` and a document-level ``leak``."""

    weights: np.ndarray
    bias: float
    leak: float

    def hazards(
        self, sentence: np.ndarray, cue: np.ndarray, n_sentences: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each sentence's hazard and its derivative with respect to the evidence."""
        softplus = np.logaddexp(
            0, self.bias + np.bincount(sentence, self.weights[cue], n_sentences)
        )
        return softplus - np.logaddexp(0, self.bias), -np.expm1(-softplus)

    def loss_terms(self, bags: Bags) -> np.ndarray:
        """Return the summed log loss, followed by its gradient with respect to the weights and ``log(leak)``."""
        hazards, hazard_grads = self.hazards(bags.sentence, bags.cue, len(bags.bag))
        doc_hazards = self.leak + np.bincount(bags.bag, hazards, len(bags.is_toxic))
        losses = np.where(bags.is_toxic, -np.log(-np.expm1(-doc_hazards)), doc_hazards)
        loss_grads = np.where(
            bags.is_toxic, np.exp(-doc_hazards) / np.expm1(-doc_hazards), 1.0
        )
        weight_grads = np.bincount(
            bags.cue,
            (loss_grads[bags.bag] * hazard_grads)[bags.sentence],
            len(self.weights),
        )
        return np.r_[losses.sum(), weight_grads, self.leak * loss_grads.sum()]

    def prior_terms(self) -> np.ndarray:
        """Return the regularization loss and its gradient, in the same layout as ``loss_terms``.

        Includes the weight penalties, plus pseudo-counts of half a toxic and half a non-toxic document to bound the leak.
        """
        pseudo_bags = Bags(2, np.array([True, False]), *np.zeros((3, 0), int))
        penalty = (L1_PENALTY + L2_PENALTY * self.weights) @ self.weights
        return (
            self.loss_terms(pseudo_bags) / 2
            + np.r_[penalty, L1_PENALTY + 2 * L2_PENALTY * self.weights, 0]
        )


def fit_noisy_or(bags_df: DataFrame, n_cues: int) -> NoisyOr:
    """Fit the model to ``BAGS_SCHEMA`` rows. The bias is fixed at the log-odds of one toxic sentence per toxic document.

    Each step scans the rows, and each task returns one value per cue regardless of text length.
    """
    count_exprs = (
        "n_sentences",
        "size(is_toxic)",
        "size(filter(is_toxic, own -> own))",
        "size(cue)",
    )
    bags_df, (n_sentences, n_bags, n_toxic, n_occurrences) = (
        materialize_with_aggregates(
            bags_df, *(f"nvl(sum({expr}), 0)" for expr in count_exprs)
        )
    )
    bags_df = bags_df.coalesce(
        min(
            get_shuffle_partitions(bags_df.sparkSession),
            1 + n_occurrences // OCCURRENCES_PER_TASK,
        )
    ).persist()
    bias = float(np.log((n_toxic + 0.5) / (n_sentences + 1)))

    def objective(parameters: np.ndarray) -> np.ndarray:
        model = NoisyOr(parameters[:-1], bias, np.exp(parameters[-1]))

        def sum_loss_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            terms = sum(
                (model.loss_terms(Bags.joined(batch)) for batch in batches),
                np.zeros(n_cues + 2),
            )
            yield pa.record_batch({"terms": [terms.tobytes()]})

        partial_sums = map_batches(bags_df, sum_loss_terms, "terms binary").collect()
        return sum(
            (np.frombuffer(terms) for (terms,) in partial_sums), model.prior_terms()
        )

    try:
        initial_params = np.r_[np.ones(n_cues), np.log((n_toxic + 0.5) / (n_bags + 1))]
        best_params = minimize(
            objective, initial_params, lowest=np.r_[np.zeros(n_cues), -np.inf]
        )
    finally:
        bags_df.unpersist()
    return NoisyOr(best_params[:-1], bias, float(np.exp(best_params[-1])))


def minimize(
    objective: Callable[[np.ndarray], np.ndarray], point: np.ndarray, lowest: np.ndarray
) -> np.ndarray:
    """Run projected L-BFGS with lower bounds ``lowest``. ``objective`` returns the value followed by the gradient."""
    terms = objective(point)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    recent_values = deque(maxlen=PATIENCE + 1)
    for _ in range(MAX_STEPS):
        value, gradient = terms[0], terms[1:]
        recent_values.append(value)
        if (
            len(recent_values) > PATIENCE
            and recent_values[0] - value <= TOLERANCE * value
        ):
            return point
        # Variables with an active bound move directly to it; free variables follow the quasi-Newton direction.
        is_free = (point > lowest + ACTIVE_BOUND_TOLERANCE) | (gradient < 0)
        scaled_grad = _apply_inverse_hessian(
            gradient * is_free,
            [(step * is_free, grad_diff * is_free) for step, grad_diff in history],
        )
        direction = np.where(
            is_free,
            -scaled_grad / max(1, np.abs(scaled_grad).max() / MAX_STEP_SIZE),
            -ACTIVE_BOUND_TOLERANCE,
        )
        for backtrack_factor in 4.0 ** np.arange(12):
            step = np.maximum(point + direction / backtrack_factor, lowest) - point
            if (
                gradient @ step < 0
                and (trial_terms := objective(point + step))[0]
                <= value + 1e-4 * gradient @ step
            ):
                point, terms = point + step, trial_terms
                history.append((step, terms[1:] - gradient))
                break
        else:
            if not history:
                return point
            history.clear()
    raise RuntimeError(f"the fit has not converged within {MAX_STEPS} steps")


def _apply_inverse_hessian(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (two-loop recursion over steps and gradient differences)."""
    history, alphas = [
        (step, grad_diff) for step, grad_diff in history if step @ grad_diff > 1e-12
    ], []
    for step, grad_diff in reversed(history):
        alphas.append(step @ gradient / (step @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    for step, grad_diff in history[-1:]:
        gradient = gradient * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        gradient = gradient + (alpha - grad_diff @ gradient / (step @ grad_diff)) * step
    return gradient
