"""Statistics and models computed the slow, direct way on in-memory data, to check the jobs against."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(1500)


def _integrate(function, low: float, high: float) -> float:
    return _WEIGHTS @ function(low + (_NODES + 1) * (high - low) / 2) * (high - low) / 2


def chi_square_sf(statistic: float, dof: int) -> float:
    scale = math.lgamma(dof / 2) + (dof / 2 - 1) * math.log(2)
    root = math.sqrt(statistic)
    return _integrate(
        lambda x: np.exp((dof - 1) * np.log(x) - x * x / 2 - scale), root, root + 40
    )


def f_sf(statistic: float, dof: int, residual_dof: int) -> float:
    scale = (
        math.lgamma(dof / 2)
        + math.lgamma(residual_dof / 2)
        - math.lgamma((dof + residual_dof) / 2)
    )

    def density(angle):
        return 2 * np.exp(
            (dof - 1) * np.log(np.sin(angle))
            + (residual_dof - 1) * np.log(np.cos(angle))
            - scale
        )

    return _integrate(
        density,
        math.atan(math.sqrt(max(statistic, 0) * dof / residual_dof)),
        math.pi / 2,
    )


def correlation(x, y) -> tuple:
    """Pearson's r and its p-value."""
    if len(x) < 3 or not (
        np.ptp(np.asarray(x, float)) > 0 and np.ptp(np.asarray(y, float)) > 0
    ):
        return None, None
    r = np.corrcoef(x, y)[0, 1]
    return r, (
        0.0
        if abs(r) > 1 - 1e-14
        else f_sf(r * r * (len(x) - 2) / (1 - r * r), 1, len(x) - 2)
    )


def chi_square_test(a: pd.Series, b: pd.Series) -> tuple:
    """The row count, degrees of freedom, statistic and p-value."""
    observed = pd.crosstab(a, b).to_numpy()
    if min(observed.shape) < 2:
        return int(observed.sum()), 0, 0.0, 1.0
    dof = (observed.shape[0] - 1) * (observed.shape[1] - 1)
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    statistic = (
        np.maximum(abs(observed - expected) - 0.5 * (dof == 1), 0) ** 2 / expected
    ).sum()
    return observed.sum(), dof, statistic, chi_square_sf(statistic, dof)


def _compute_rss_and_rank(y: pd.Series, factors: list[pd.Series]) -> tuple[float, int]:
    design = np.column_stack(
        [
            np.ones(len(y)),
            *[pd.get_dummies(factor).to_numpy(float) for factor in factors],
        ]
    )
    weights, _, rank, _ = np.linalg.lstsq(design, y)
    return ((y - design @ weights) ** 2).sum(), rank


def nested_f_test(y: pd.Series, before: list, after: list, full: list) -> tuple:
    """The F test for growing a linear model of some factors: both degrees of freedom, F and p."""
    (without, rank_before), (with_term, rank_after), (within, rank) = (
        _compute_rss_and_rank(y, f) for f in (before, after, full)
    )
    dof = rank_after - rank_before
    residual_dof = len(y) - rank
    if not dof or not residual_dof or within < 1e-18:
        return dof, residual_dof, None, None
    statistic = (without - with_term) / dof / (within / residual_dof)
    return dof, residual_dof, statistic, f_sf(statistic, dof, residual_dof)


def roc_auc_score(labels, scores) -> float:
    labels = np.asarray(labels)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def balanced_accuracy_score(labels, predictions) -> float:
    labels, predictions = np.asarray(labels), np.asarray(predictions)
    return np.mean([(predictions[labels == label] == label).mean() for label in (0, 1)])


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def fit_ridge_logistic(
    x: np.ndarray, y: np.ndarray, strength: float = 1.0
) -> np.ndarray:
    """The intercept and weights that minimise summed log loss plus half the squared weights."""
    design = np.column_stack([np.ones(len(x)), x])
    penalty = np.diag([0] + [strength] * x.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        p = sigmoid(design @ weights)
        weights -= np.linalg.solve(
            (design.T * p * (1 - p)) @ design + penalty,
            design.T @ (p - y) + penalty @ weights,
        )
    return weights


def fit_lasso_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The weights that minimise summed log loss plus their absolute values, by accelerated proximal steps."""
    step = 4 / np.linalg.norm(x, 2) ** 2
    weights = ahead = np.zeros(x.shape[1])
    for count in range(3000):
        moved = ahead - step * (x.T @ (sigmoid(x @ ahead) - y))
        shrunk = np.sign(moved) * np.maximum(abs(moved) - step, 0)
        weights, ahead = shrunk, shrunk + count / (count + 3) * (shrunk - weights)
    return weights


def gaussian_log_odds(x: np.ndarray, y: np.ndarray, rows: np.ndarray) -> np.ndarray:
    def log_likelihood(own):
        variance = own.var(axis=0) + 1e-9 * x.var(axis=0).max()
        return (
            -(
                np.log(2 * np.pi * variance) + (rows - own.mean(axis=0)) ** 2 / variance
            ).sum(axis=1)
            / 2
        )

    return log_likelihood(x[y == 1]) - log_likelihood(x[y == 0])


def kmeans_cost(x: np.ndarray, k: int, seed: int) -> float:
    """The cost of one converged run from a k-means++ start."""
    generator = np.random.default_rng(seed)

    def distances(centres):
        return np.maximum(
            (x**2).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres**2).sum(axis=1),
            0,
        )

    centres = x[[generator.integers(len(x))]]
    while len(centres) < k:
        gaps = distances(centres).min(axis=1)
        centres = np.vstack([centres, x[generator.choice(len(x), p=gaps / gaps.sum())]])
    while True:
        moved = (
            pd.DataFrame(x).groupby(distances(centres).argmin(axis=1)).mean().to_numpy()
        )
        if np.array_equal(moved, centres):
            return distances(centres).min(axis=1).sum()
        centres = moved


def minmax(values):
    spread = values.max() - values.min()
    return (values - values.min()) / (spread + (spread == 0))


def hash_keys(keys: pd.Series, seed: int) -> pd.Series:
    return keys.map(lambda key: hashlib.md5(f"{seed}:{key}".encode()).hexdigest())
