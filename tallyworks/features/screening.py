"""Feature selection using statistical tests, without fitting a model."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from tallyworks.functions.distributions import SIGNIFICANCE
from tallyworks.functions.sqltext import ident, weighted_sum
from tallyworks.operators.reshape import Expressions, as_expressions, melt
from tallyworks.operators.scaling import (
    NumberSummary,
    minmax_expressions,
    summarize_numbers,
)
from tallyworks.runtime import run_concurrently, small_frame
from tallyworks.stats.contingency import chi_square_against, chi_square_pairs
from tallyworks.stats.correlation import compute_vif_from_gram
from tallyworks.stats.moments import moments

# Number of equal-width bins used to discretize numeric features.
BINS = 5


def discretize_features(
    summaries: Mapping[str, NumberSummary], categorical: Iterable[str]
) -> dict[str, str]:
    """Return expressions that bin numeric features and pass categorical features through unchanged."""
    return {
        **{column: summary.bin(BINS) for column, summary in summaries.items()},
        **as_expressions(list(categorical)),
    }


def chi_square_selection(
    df: DataFrame, features: Expressions, label: str, alpha: float = SIGNIFICANCE
) -> DataFrame:
    """Run a chi-square test of each categorical feature against the label, setting ``keep`` where significant."""
    return chi_square_against(df, features, label).withColumn(
        "keep", col("p_value") < alpha
    )


def dependence_weights(
    test_results: Iterable[Row], features: Iterable[str]
) -> dict[str, float]:
    """Min-max scale the test statistics of the features selected by ``chi_square_selection`` to [0, 1]."""
    selected = {row.feature: row.statistic for row in test_results if row.keep}
    statistics = {
        feature: selected[feature] for feature in features if feature in selected
    }
    low = min(statistics.values(), default=0)
    high = max(statistics.values(), default=0)
    has_range = high - low > 1e-12 * high
    return {
        feature: (value - low) / (high - low) if has_range else 0.0
        for feature, value in statistics.items()
    }


def weighted_scores(
    df: DataFrame,
    blocks: Mapping[str, Expressions],
    test_results: Sequence[Row],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Compute a ``score`` per row and ``block``: features summed using ``dependence_weights``, scaled to [0, 1]."""
    sum_exprs = []
    for block, expressions in blocks.items():
        weights = dependence_weights(test_results, expressions)
        sum_exprs.append(
            f"{weighted_sum(map(expressions.get, weights), weights.values())} AS {ident(block)}"
        )
    sums_df = df.selectExpr(*keep_cols, *sum_exprs)
    return melt(
        sums_df,
        minmax_expressions(summarize_numbers(sums_df, blocks)),
        keep_cols,
        "block",
        "score",
    )


def prune_collinear(
    df: DataFrame,
    numeric: Expressions,
    categorical: Sequence[str],
    label: str,
    max_vif: float = 5.0,
    min_statistic: float = 1000.0,
) -> DataFrame:
    """Iteratively drop collinear features, scanning the input once per feature type.

    The numeric feature with the highest variance inflation factor (VIF) is dropped until none exceeds ``max_vif``.
    For each categorical pair whose chi-square reaches ``min_statistic``, the feature less associated with the label
    is dropped. Returns a ``keep`` flag per ``feature``, plus ``drop_step`` and ``drop_statistic`` if it was dropped.
    """
    pairs_df = chi_square_pairs(df, [*categorical, label])
    stats, pairs = run_concurrently(
        df.sparkSession, partial(moments, df, numeric), pairs_df.collect
    )
    outcomes = {feature: (True, None, None) for feature in (*numeric, *categorical)}
    for dropped in (
        _find_high_vif_features(stats.gram(), list(numeric), max_vif),
        _find_redundant_features(pairs, label, min_statistic),
    ):
        outcomes.update(
            {
                name: (False, step, stat)
                for step, (name, stat) in enumerate(dropped.items(), start=1)
            }
        )
    rows = [(feature, *outcome) for feature, outcome in outcomes.items()]
    return small_frame(
        df.sparkSession,
        rows,
        "feature string, keep boolean, drop_step int, drop_statistic double",
    )


def _find_high_vif_features(
    gram: np.ndarray, names: Sequence[str], max_vif: float
) -> dict[str, float]:
    dropped, remaining = {}, list(range(len(names)))
    while len(remaining) > 1:
        vifs = dict(
            zip(remaining, compute_vif_from_gram(gram[np.ix_(remaining, remaining)]))
        )
        max_index = max(
            remaining,
            key=lambda i: (
                np.inf if np.isnan(vifs[i]) else float(f"{vifs[i]:.9g}"),
                names[i],
            ),
        )
        if vifs[max_index] <= max_vif:
            break
        dropped[names[max_index]] = vifs[max_index]
        remaining.remove(max_index)
    return dropped


def _find_redundant_features(
    pairs: Sequence[Row], label: str, min_statistic: float
) -> dict[str, float]:
    # Round so that floating-point differences from summation order do not affect tie-breaking.
    statistics = {
        (row.column_a, row.column_b): float(f"{row.statistic:.12g}") for row in pairs
    }
    dependent = [
        row[:2]
        for row in pairs
        if row.p_value < SIGNIFICANCE and statistics[row[:2]] >= min_statistic
    ]
    dropped = {}
    for pair in sorted(dependent, key=lambda pair: (-statistics[pair], pair)):
        if label not in pair and not dropped.keys() & pair:
            dropped[
                min(
                    reversed(pair),
                    key=lambda name: statistics[tuple(sorted((name, label)))],
                )
            ] = statistics[pair]
    return dropped
