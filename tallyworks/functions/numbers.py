"""Percentage expressions that guard against division by zero and overflow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide


def percent(numerator: str, denominator: str) -> Column:
    """Return the ratio of two counts as a percentage with two decimals (HALF_UP rounding), or null if undefined."""
    unrounded = try_divide(
        col(numerator).cast("decimal(19,0)") * 100,
        col(denominator).cast("decimal(19,0)"),
    )
    return unrounded.try_cast("decimal(9,2)")


def percent_unrounded(numerator: str, denominator: str) -> Column:
    """Return ``100 * numerator / denominator`` without rounding, or null if ``denominator`` is 0."""
    return try_divide(col(numerator) * 100.0, col(denominator))
