"""Ranking and top-k selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, rank, row_number


def rank_by(value: Column | str, by: Sequence[str] = ()) -> Column:
    """Rank rows within each group by descending ``value``, nulls last. Ties share a rank and leave gaps.

    Each group is ranked in a single task, so use this on aggregated rows and ``top_k_with_ties`` on raw data.
    """
    return rank().over(Window.partitionBy(*by).orderBy(desc(value)))


def top_k_with_ties(
    df: DataFrame, value: Column | str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return rows whose rank ``rk`` by descending ``value`` is at most ``k``, including ties.

    Spark applies the limit within each task first, so only candidate rows are shuffled.
    """
    return df.withColumn("rk", rank_by(value, by)).filter(col("rk") <= k)


def top_rows_per_group(
    df: DataFrame, value: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Return all rows with the maximum ``value`` in their group."""
    return top_k_with_ties(df, value, 1, by).drop("rk")


def top_k_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows with a 1-based row number ``place``. ``order_by`` should end in a tiebreaker."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order_by)).alias("place"), "*")
    )
