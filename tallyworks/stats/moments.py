"""Single-pass computation of feature means and covariances."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyworks.functions.sqltext import array_of
from tallyworks.operators.blocks import fold_blocks
from tallyworks.operators.reshape import Expressions


class Moments(NamedTuple):
    """Row count, mean vector and scatter matrix (sums of products of deviations from the mean).

    The scatter is exactly 0 for a constant feature and NaN for a feature with nulls.
    """

    n: float
    mean: np.ndarray
    scatter: np.ndarray

    def covariance(self) -> np.ndarray:
        """Return the population covariance matrix."""
        return self.scatter / max(self.n, 1)

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN for constant features."""
        norms = np.sqrt(np.diag(self.scatter))
        norms = np.where(norms > 0, norms, np.nan)
        return np.clip(self.scatter / np.outer(norms, norms), -1, 1)

    def gram(self) -> np.ndarray:
        """Return the Gram matrix (sums of products of the uncentred values)."""
        return self.scatter + self.n * np.outer(self.mean, self.mean)


def feature_array(features: Expressions) -> Column:
    """Combine the feature expressions into an array column named ``features``."""
    return expr(array_of(features.values())).alias("features")


def compute_block_moments(
    matrix: np.ndarray, weights: np.ndarray | None = None, diagonal: bool = False
) -> tuple:
    """Return ``(n, mean, scatter)`` for one block. If ``diagonal`` is set, compute only the scatter diagonal."""
    if weights is None:
        weights = np.ones(len(matrix))
    else:
        matrix = matrix[weights > 0]
        weights = weights[weights > 0].astype(float)
    n = weights.sum()
    origin = matrix[0] if len(matrix) else np.zeros(matrix.shape[1])
    deviations = matrix - origin
    mean_offset = weights @ deviations / (n or 1)
    deviations -= mean_offset
    scatter = (
        weights @ deviations**2 if diagonal else (deviations.T * weights) @ deviations
    )
    return n, origin + mean_offset, scatter


def merge_moments(first: tuple, second: tuple) -> tuple:
    """Merge two blocks' moments using the numerically stable update of Chan, Golub and LeVeque (1979)."""
    (n_first, mean, scatter), (n_second, other_mean, other_scatter) = first, second
    if not n_first or not n_second:
        return first if n_first else second
    n, delta = n_first + n_second, other_mean - mean
    delta_products = delta**2 if scatter.ndim == 1 else np.outer(delta, delta)
    return (
        n,
        mean + delta * n_second / n,
        scatter + other_scatter + delta_products * n_first * n_second / n,
    )


def merge_each(first: list[tuple], second: list[tuple]) -> list[tuple]:
    """Apply ``merge_moments`` element-wise to two lists of moments."""
    return list(map(merge_moments, first, second))


def moments(
    df: DataFrame,
    features: Expressions,
    expand: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> Moments:
    """Compute the feature moments, optionally transforming each block with ``expand`` first."""
    stats = fold_blocks(
        df.select(feature_array(features)),
        lambda block: compute_block_moments(expand(block)),
        merge_moments,
    )
    return Moments(
        *(stats or compute_block_moments(expand(np.zeros((0, len(features))))))
    )


def compute_class_moments(
    df: DataFrame, features: Expressions, label: str
) -> list[Moments]:
    """Compute the feature moments separately for labels 0 and 1, in that order."""

    def summarize_block(matrix: np.ndarray, labels: np.ndarray) -> list[tuple]:
        return [compute_block_moments(matrix[labels == value]) for value in (0, 1)]

    class_stats = fold_blocks(
        df.select(feature_array(features), label), summarize_block, merge_each
    )
    return [
        Moments(*stats)
        for stats in class_stats
        or summarize_block(np.zeros((0, len(features))), np.zeros(0))
    ]
