"""Pearson and Spearman correlation and variance inflation factors (VIF). Missing values must be imputed first."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyworks.functions.distributions import correlation_p_value
from tallyworks.functions.sqltext import ident, literal
from tallyworks.operators.joins import Lookup
from tallyworks.operators.ordering import running_totals
from tallyworks.operators.profiling import number_counts
from tallyworks.operators.reshape import Expressions, as_expressions, melt
from tallyworks.runtime import small_frame
from tallyworks.stats.moments import moments

# A VIF above this threshold is treated as perfect collinearity.
PERFECT_FIT_VIF = 1e9


def pearson_pairs(df: DataFrame, columns: Expressions | Sequence[str]) -> DataFrame:
    """Return ``n``, Pearson's ``r`` and a two-sided ``p_value`` for each column pair.

    ``r`` and ``p_value`` are null if either column is constant or n < 3.
    """
    features = dict(sorted(as_expressions(columns).items()))
    stats = moments(df, features)
    corr_matrix = stats.correlation()
    rows = [
        (col_a, col_b, int(stats.n), corr_matrix[i, j] if stats.n >= 3 else None)
        for (i, col_a), (j, col_b) in combinations(enumerate(features), 2)
    ]
    pairs_df = small_frame(
        df.sparkSession, rows, "column_a string, column_b string, n bigint, r double"
    )
    return pairs_df.withColumn("p_value", correlation_p_value(col("r"), col("n")))


def compute_midranks(
    df: DataFrame, key: str, columns: Expressions | Sequence[str]
) -> DataFrame:
    """Return ``key`` and each column's exact global rank, assigning tied values their average rank.

    Only distinct values are sorted; their ranks are then joined back to the rows.
    """
    cumulative_df = running_totals(
        number_counts(df, columns), ["value"], {"upto": "n_rows"}, ["feature"]
    )
    ranks_df = cumulative_df.selectExpr(
        "feature", "value", "n_rows", "upto - (n_rows - 1) / 2 AS rank"
    )
    joined_df = Lookup(ranks_df, ["feature", "value"], "n_rows").attach(
        melt(df, columns, [key])
    )
    pivot_exprs = [
        expr(f"max(if(feature = {literal(name)}, rank, NULL)) AS {ident(name)}")
        for name in columns
    ]
    return joined_df.groupBy(key).agg(*pivot_exprs)


def spearman_pairs(
    df: DataFrame, key: str, columns: Expressions | Sequence[str]
) -> DataFrame:
    """Compute Spearman correlations by applying ``pearson_pairs`` to the columns' ranks. ``key`` must be unique."""
    return pearson_pairs(compute_midranks(df, key, columns), list(columns))


def compute_vif_from_gram(gram: np.ndarray) -> np.ndarray:
    """Compute each feature's VIF from a Gram matrix.

    The VIF is the ratio of total to residual sum of squares when regressing on the other features without an
    intercept. It is NaN for perfect collinearity, an all-zero feature or missing values.
    """
    vifs = np.full(len(gram), np.nan)
    if np.isnan(gram).any():
        return vifs
    nonzero = np.flatnonzero(np.diag(gram))
    norms = np.sqrt(np.diag(gram)[nonzero])
    cosines = gram[np.ix_(nonzero, nonzero)] / np.outer(norms, norms)
    for i, feature_index in enumerate(nonzero):
        predictors = np.arange(len(nonzero)) != i
        target = cosines[predictors, i]
        residual_ratio = (
            1
            - target
            @ np.linalg.lstsq(
                cosines[np.ix_(predictors, predictors)], target, rcond=1e-13
            )[0]
        )
        if residual_ratio * PERFECT_FIT_VIF >= 1:
            vifs[feature_index] = max(1 / residual_ratio, 1.0)
    return vifs


def compute_vif(
    df: DataFrame, columns: Expressions | Sequence[str], fit_intercept: bool = False
) -> DataFrame:
    """Compute the ``vif`` of each ``feature`` in a single pass. With ``fit_intercept``, features are centred first."""
    stats = moments(df, as_expressions(columns))
    vifs = compute_vif_from_gram(stats.scatter if fit_intercept else stats.gram())
    return small_frame(
        df.sparkSession, zip(columns, vifs), "feature string, vif double"
    )
