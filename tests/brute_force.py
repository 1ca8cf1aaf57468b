"""Brute-force NumPy reference implementations that follow the algorithms' definitions."""

import math
from collections.abc import Callable
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pandas as pd

from foldwise.layout import FEATURES, ZERO_IS_MISSING


def load_cleaned_table(
    data_dir: str, name: str, *, labeled: bool = False
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the table sorted by id and its feature matrix, with NaN for missing values."""
    table = pd.read_parquet(f"{data_dir}/{name}.parquet")
    table = table[table.outcome.isin([0, 1])] if labeled else table
    table = table.sort_values(table.columns[0], ignore_index=True)
    values = table[list(FEATURES)].to_numpy(float)
    values[
        ~np.isfinite(values) | ((values == 0) & np.isin(FEATURES, ZERO_IS_MISSING))
    ] = np.nan
    return table, values


def median_scaler(train: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    medians = pd.DataFrame(train).median().fillna(0).to_numpy()
    imputed = np.where(np.isnan(train), medians, train)
    std = np.where(np.ptp(imputed, axis=0) > 0, imputed.std(axis=0), 1)
    return (
        lambda values: (
            np.where(np.isnan(values), medians, values) - imputed.mean(axis=0)
        )
        / std
    )


def distances(query: np.ndarray, train: np.ndarray, metric: str) -> np.ndarray:
    if metric == "manhattan":
        return np.abs(train - query).sum(axis=1)
    n_shared = (~np.isnan(train - query)).sum(axis=1)
    return np.sqrt(
        np.nansum((train - query) ** 2, axis=1)
        * len(query)
        / np.where(n_shared, n_shared, np.nan)
    )


def nearest(
    query: np.ndarray, train: np.ndarray, k: int, metric: str = "euclidean", usable=True
) -> list[int]:
    """Return the indices of the k nearest rows, breaking ties by row order."""
    dists = np.where(usable, distances(query, train, metric).round(9), np.nan)
    return [
        int(idx)
        for idx in np.argsort(dists, kind="stable")[:k]
        if not np.isnan(dists[idx])
    ]


def knn_score(
    query, train, labels, k: int, metric: str = "euclidean", weights: str = "uniform"
) -> float:
    neighbors = nearest(query, train, k, metric)
    dists = distances(query, train[neighbors], metric).round(9)
    vote_weights = (
        None
        if weights == "uniform"
        else (dists == 0) if (dists == 0).any() else 1 / dists
    )
    return round(float(np.average(labels[neighbors], weights=vote_weights)), 9)


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def balanced(labels: np.ndarray) -> np.ndarray:
    return (len(labels) / (2 * np.bincount(labels)))[labels]


def logistic(
    values: np.ndarray,
    labels: np.ndarray,
    c: float,
    penalty: str,
    *,
    weighted: bool = True,
) -> tuple[np.ndarray, float]:
    """Fit optionally class-weighted logistic regression by proximal gradient descent.

    Return the coefficients (intercept last) and the objective value.
    """
    x = np.c_[values, np.ones(len(values))]
    w = c * (balanced(labels) if weighted else np.ones(len(labels)))
    l1, l2 = (
        np.r_[np.full(values.shape[1], float(penalty == kind)), 0]
        for kind in ("l1", "l2")
    )
    step_size = 1 / (np.linalg.norm((x.T * w) @ x, 2) / 4 + 1)
    theta = np.zeros(x.shape[1])
    for _ in range(100_000):
        updated = theta - step_size * (
            x.T @ (w * (1 / (1 + np.exp(-x @ theta)) - labels)) + l2 * theta
        )
        prev_theta = theta
        theta = np.sign(updated) * np.maximum(np.abs(updated) - step_size * l1, 0)
        if np.abs(theta - prev_theta).max() < 1e-12:
            break
    loss = w @ (np.logaddexp(0, x @ theta) - labels * (x @ theta))
    return theta, loss + l1 @ np.abs(theta) + l2 @ theta**2 / 2


def hinge_objective(
    values: np.ndarray, labels: np.ndarray, c: float, theta: np.ndarray
) -> float:
    slack = np.maximum(0, 1 - (2 * labels - 1) * (values @ theta[:-1] + theta[-1]))
    return c * balanced(labels) @ slack + theta[:-1] @ theta[:-1] / 2


def hinge_solution(
    values: np.ndarray, labels: np.ndarray, c: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by sequential minimal optimization.

    Return the weights (intercept last) and the dual objective, a lower bound on the primal objective.
    """
    signs = 2 * labels - 1
    limit = c * balanced(labels)
    lower = np.minimum(0, signs * limit)
    upper = np.maximum(0, signs * limit)
    dual = np.zeros(len(labels))
    weights = np.zeros(values.shape[1])
    for _ in range(200_000):
        grad = signs - values @ weights
        i = np.where(dual < upper, grad, -np.inf).argmax()
        j = np.where(dual > lower, grad, np.inf).argmin()
        if grad[i] - grad[j] < 1e-5:
            break
        direction = values[i] - values[j]
        step = min(
            upper[i] - dual[i],
            dual[j] - lower[j],
            (grad[i] - grad[j]) / max(direction @ direction, 1e-12),
        )
        dual[[i, j]] += step, -step
        weights += step * direction
    return np.r_[weights, (grad[i] + grad[j]) / 2], dual @ signs - weights @ weights / 2


def hinge_lower_bound(values: np.ndarray, labels: np.ndarray, c: float) -> float:
    return hinge_solution(values, labels, c)[1]


def impute_knn(train: np.ndarray, values: np.ndarray) -> np.ndarray:
    imputed = values.copy()
    for row, feature in zip(*np.nonzero(np.isnan(values))):
        donors = nearest(
            values[row], train, 5, "nan_euclidean", ~np.isnan(train[:, feature])
        )
        imputed[row, feature] = np.nanmean(train[donors or slice(None), feature])
    return imputed


def exact_shapley_values(
    value_fn: Callable[[frozenset], float], n_features: int
) -> np.ndarray:
    subsets = [
        frozenset(subset)
        for size in range(n_features + 1)
        for subset in combinations(range(n_features), size)
    ]
    payoffs = {subset: value_fn(subset) for subset in subsets}
    phi = np.zeros(n_features)
    for subset in subsets:
        for feature in set(range(n_features)) - subset:
            phi[feature] += (payoffs[subset | {feature}] - payoffs[subset]) / math.comb(
                n_features - 1, len(subset)
            )
    return phi / n_features


def forest_value_function(
    nodes: pd.DataFrame, features: list[str]
) -> Callable[[np.ndarray, frozenset], float]:
    """Return a function that computes the forest's expected output for a row, given a subset of its features."""
    lookup = {(node.tree_no, node.node_no): node for node in nodes.itertuples()}

    def traverse(node, row: np.ndarray, subset: frozenset) -> float:
        weight = node.weight_0 + node.weight_1
        if node.left_no == -1:
            return node.weight_1 / weight
        left = lookup[node.tree_no, node.left_no]
        right = lookup[node.tree_no, node.right_no]
        feature_idx = features.index(node.feature)
        if feature_idx in subset:
            goes_left = (
                node.missing_left
                if np.isnan(row[feature_idx])
                else row[feature_idx] <= node.threshold
            )
            return traverse(left if goes_left else right, row, subset)
        return (
            sum(
                (child.weight_0 + child.weight_1) * traverse(child, row, subset)
                for child in (left, right)
            )
            / weight
        )

    roots = [node for node in lookup.values() if node.node_no == 0]
    return lambda row, subset: float(
        np.mean([traverse(root, row, subset) for root in roots])
    )


def _bayesian_ridge(x: np.ndarray, y: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    xc, yc = x - x.mean(axis=0), y - y.mean()
    noise_precision = 1 / (y.var() + 1e-16)
    prior_precision = 1.0
    for _ in range(500):
        posterior_cov = np.linalg.inv(
            prior_precision * np.eye(x.shape[1]) + noise_precision * xc.T @ xc
        )
        weights = noise_precision * posterior_cov @ xc.T @ yc
        effective_dof = x.shape[1] - prior_precision * np.trace(posterior_cov)
        prior_precision = (effective_dof + 2e-6) / (weights @ weights + 2e-6)
        noise_precision = (len(y) - effective_dof + 2e-6) / (
            ((yc - xc @ weights) ** 2).sum() + 2e-6
        )
    return lambda rows: (rows - x.mean(axis=0)) @ weights + y.mean()


def iterative_ridge(observed: np.ndarray) -> np.ndarray:
    missing = np.isnan(observed)
    values = np.where(
        missing, pd.DataFrame(observed).mean().fillna(0).to_numpy(), observed
    )
    for _ in range(10):
        prev_values = values.copy()
        for feature in np.argsort(missing.sum(axis=0), kind="stable"):
            if not missing[:, feature].all():
                predictors = np.delete(values, feature, axis=1)
                predict = _bayesian_ridge(
                    predictors[~missing[:, feature]],
                    values[~missing[:, feature], feature],
                )
                values[missing[:, feature], feature] = predict(
                    predictors[missing[:, feature]]
                )
        if np.abs(values - prev_values).sum(axis=1).max() < 1e-3 * np.nanmax(
            np.abs(observed)
        ):
            break
    return values


def shapiro_w(values: np.ndarray) -> float:
    n = len(values)
    m = np.array(
        [NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    )
    corrections = [
        np.polyval([-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0], n**-0.5),
        np.polyval([-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], n**-0.5),
    ][: 2 if n > 5 else 1]
    tails = m[: len(corrections)] / np.linalg.norm(m) - corrections
    inner = m[len(tails) : -len(tails)]
    a = (
        np.r_[
            tails,
            inner * np.sqrt((1 - 2 * tails @ tails) / (inner @ inner)),
            -tails[::-1],
        ]
        if n > 3
        else m
    )
    return float(np.corrcoef(a, np.sort(values))[0, 1] ** 2)
