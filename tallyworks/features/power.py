"""The Yeo-Johnson power transform (Yeo and Johnson, 2000), which makes skewed features more Gaussian."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tallyworks.functions.sqltext import lookup
from tallyworks.operators.profiling import number_counts
from tallyworks.operators.reshape import Expressions, melt
from tallyworks.runtime import cached, get_compute_partitions, small_frame

LAMBDA_LIMIT = 20.0

# Number of steps on each side of the search grid's centre.
_STEPS = 20


def yeo_johnson_sql(value: str, power: str) -> str:
    """Build SQL for the Yeo-Johnson transform of ``value`` with lambda ``power``."""

    def box_cox(magnitude: str, exponent: str) -> str:
        return f"if({exponent} = 0, log1p({magnitude}), expm1({exponent} * log1p({magnitude})) / {exponent})"

    return f"if({value} >= 0, {box_cox(value, power)}, -{box_cox(f'-{value}', f'(2 - {power})')})"


@dataclass(frozen=True)
class PowerTransform:
    """A fitted Yeo-Johnson transform, storing each feature's per-pass lambdas and final output range."""

    features: Expressions
    lambdas: Sequence[Mapping[str, float]]
    ranges: Sequence[tuple[str, float, float]]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Expressions, passes: int = 1
    ) -> PowerTransform:
        """Estimate lambdas by maximum likelihood, fitting each pass on the output of the previous one.

        The input is scanned once. The grid searches then run on distinct value counts for all features together.
        """
        lambdas = []
        with cached(
            number_counts(df, features).repartition(
                get_compute_partitions(df.sparkSession)
            )
        ) as counts:
            for _ in range(passes):
                lambdas.append(_estimate_lambdas(_apply_transforms(counts, lambdas)))
            ranges_df = (
                _apply_transforms(counts, lambdas)
                .groupBy("feature")
                .agg(F.min("value"), F.max("value"))
            )
            return cls(features, lambdas, ranges_df.collect())

    def apply(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return the lambdas and ``transformed`` value, scaled to [0, 1], for each input row and ``feature``."""
        transformed_df = _apply_transforms(
            melt(df, self.features, keep_cols), self.lambdas
        )
        ranges_df = small_frame(
            df.sparkSession, self.ranges, "feature string, low double, high double"
        )
        return transformed_df.join(broadcast(ranges_df), "feature", "left").selectExpr(
            *keep_cols,
            "feature",
            *[f"lambda_{i + 1}" for i in range(len(self.lambdas))],
            "(value - low) / if(high > low, high - low, 1) AS transformed",
        )


def _apply_transforms(
    df: DataFrame, lambdas: Sequence[Mapping[str, float]]
) -> DataFrame:
    for pass_number, lambda_by_feature in enumerate(lambdas, start=1):
        df = df.withColumn(
            f"lambda_{pass_number}", expr(lookup(lambda_by_feature, "feature"))
        )
        df = df.withColumn(
            "value", expr(yeo_johnson_sql("value", f"lambda_{pass_number}"))
        )
    return df


def _estimate_lambdas(counts: DataFrame) -> dict[str, float]:
    """Estimate each feature's lambda with a coarse-to-fine grid search. Constant features get 1."""
    agg_exprs = expr("sum(n_rows * value) / sum(n_rows) AS mean"), expr(
        "min(value) < max(value) AS varies"
    )
    summaries = counts.groupBy("feature").agg(*agg_exprs).collect()
    means = {row.feature: row.mean for row in summaries if row.varies}
    best = dict.fromkeys(means, 0.0)
    for radius in (LAMBDA_LIMIT, LAMBDA_LIMIT / _STEPS):
        offsets = np.linspace(-radius, radius, 2 * _STEPS + 1)
        grids = {
            name: np.unique(np.clip(best[name] + offsets, -LAMBDA_LIMIT, LAMBDA_LIMIT))
            for name in best
        }
        candidates = [
            (name, means[name], power) for name, grid in grids.items() for power in grid
        ]
        curves = (
            _log_likelihoods(counts, candidates)
            .toArrow()
            .to_pandas()
            .sort_values("power")
        )
        for name, curve in curves.groupby("feature"):
            best[name] = _interpolate_peak(
                curve.power.to_numpy(), curve.likelihood.to_numpy()
            )
    return {row.feature: best.get(row.feature, 1.0) for row in summaries}


def _log_likelihoods(
    counts: DataFrame, candidates: Sequence[tuple[str, float, float]]
) -> DataFrame:
    """Compute the average Gaussian log ``likelihood`` for each (feature, mean, lambda) candidate."""
    # Centre outputs on the transformed mean to avoid catastrophic cancellation in the variance.
    grid_df = small_frame(
        counts.sparkSession, candidates, "feature string, mean double, power double"
    )
    grid_df = grid_df.withColumn("origin", expr(yeo_johnson_sql("mean", "power")))
    variance = "sum(n_rows * deviation * deviation) / sum(n_rows) - pow(sum(n_rows * deviation) / sum(n_rows), 2)"
    log_jacobian = (
        "(power - 1) * sum(n_rows * sign(value) * log1p(abs(value))) / sum(n_rows)"
    )
    return (
        counts.join(broadcast(grid_df), "feature")
        .withColumn("deviation", expr(f"{yeo_johnson_sql('value', 'power')} - origin"))
        .groupBy("feature", "power")
        .agg(expr(f"{log_jacobian} - ln({variance}) / 2 AS likelihood"))
        .dropna()
    )


def _interpolate_peak(x: np.ndarray, y: np.ndarray) -> float:
    """Locate the maximum by three-point parabolic interpolation. A maximum at an endpoint is returned as is."""
    peak = y.argmax()
    if peak in (0, len(x) - 1):
        return float(x[peak])
    quadratic_coef, linear_coef, _ = np.polyfit(
        x[peak - 1 : peak + 2] - x[peak], y[peak - 1 : peak + 2], 2
    )
    return float(x[peak] - linear_coef / (2 * quadratic_coef))
