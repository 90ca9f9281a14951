"""Numeric imputation, scaling and binning, fitted on one DataFrame and applicable to any other."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from tallyworks.functions.sqltext import ident, literal
from tallyworks.operators.reshape import melt

# Table schema matching the fields of ``NumberSummary``.
NUMBER_SUMMARY_SCHEMA = "column string, n_rows bigint, n_values bigint, total double, variance double, minimum double, maximum double"


@dataclass(frozen=True)
class NumberSummary:
    """Summary statistics for a numeric column, with methods that build SQL expressions to transform it.

    Missing values must be null. If the column had no non-null values, every expression evaluates to null.
    """

    column: str
    n_rows: int
    n_values: int
    total: float | None
    variance: float | None
    minimum: float | None
    maximum: float | None

    @property
    def mean(self) -> float | None:
        return (
            min(max(self.total / self.n_values, self.minimum), self.maximum)
            if self.n_values
            else None
        )

    @property
    def varies(self) -> bool:
        return self.minimum != self.maximum

    def filled(self) -> str:
        """Return SQL that imputes nulls with the mean."""
        return (
            f"coalesce(double({ident(self.column)}), {literal(self.mean)})"
            if self.n_values
            else "double(NULL)"
        )

    def minmax(self) -> str:
        """Return SQL that scales the imputed value from the fitted range to [0, 1]; 0 for a constant column."""
        return (
            self._scaled(self.minimum, self.maximum - self.minimum)
            if self.varies
            else self._constant(0.0)
        )

    def z_score(self) -> str:
        """Return SQL for the imputed value's z-score, using the imputed column's population standard deviation."""
        if not self.varies:
            return self._constant(0.0)
        return self._scaled(
            self.mean, math.sqrt(self.variance * self.n_values / self.n_rows)
        )

    def bin(self, bins: int) -> str:
        """Return SQL for the imputed value's 1-based equal-width bin. Interior edges belong to the higher bin."""
        if not self.varies:
            return f"int({self._constant(1)})"
        # Multiply before dividing, and use exact fractions for the mean, to avoid rounding errors at bin edges.
        lower = Fraction(self.minimum)
        span = Fraction(self.maximum) - Fraction(self.minimum)
        mean_bin = math.floor(
            (Fraction(self.total) / self.n_values - lower) * bins / span
        )
        bin_sql = f"floor(({ident(self.column)} - {literal(self.minimum)}) * {bins} / {literal(float(span))})"
        return (
            f"int(greatest(0, least(coalesce({bin_sql}, {mean_bin}), {bins - 1})) + 1)"
        )

    def _scaled(self, offset: float, scale: float) -> str:
        return f"(({self.filled()} - {literal(offset)}) / {literal(scale)})"

    def _constant(self, value: float) -> str:
        return f"double({literal(value if self.n_values else None)})"


def summarize_numbers(
    df: DataFrame, columns: Iterable[str]
) -> dict[str, NumberSummary]:
    """Compute summary statistics for all ``columns`` in a single pass."""
    agg_funcs = ("count", "sum", "var_pop", "min", "max")
    agg_exprs = {
        column: ", ".join(
            ["count(*)", *[f"{func}(double({ident(column)}))" for func in agg_funcs]]
        )
        for column in columns
    }
    if not agg_exprs:
        return {}
    row = df.selectExpr(
        *[
            f"struct({fields}) AS {ident(column)}"
            for column, fields in agg_exprs.items()
        ]
    ).first()
    return {column: NumberSummary(column, *row[column]) for column in agg_exprs}


def minmax_expressions(summaries: Mapping[str, NumberSummary]) -> dict[str, str]:
    """Map each column name to SQL that imputes it and min-max scales it to [0, 1]."""
    return {column: summary.minmax() for column, summary in summaries.items()}


def scaled_values(
    df: DataFrame, columns: Iterable[str], id_cols: Sequence[str], bins: int = 5
) -> DataFrame:
    """Return one row per input row and ``feature``, with its ``filled``, ``minmax``, ``z_score`` and ``bin``."""
    struct_exprs = {
        column: f"struct({summary.filled()}, {summary.minmax()}, {summary.z_score()}, {summary.bin(bins)})"
        for column, summary in summarize_numbers(df, columns).items()
    }
    struct_type = "struct<filled: double, minmax: double, z_score: double, bin: int>"
    return melt(df, struct_exprs, id_cols, value_type=struct_type).select(
        *id_cols, "feature", "value.*"
    )
