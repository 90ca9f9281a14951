"""Duplicate detection, row numbering and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallyworks.functions.sqltext import ident
from tallyworks.operators.joins import (
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    join_null_safe,
    prefilter_by_keys,
)
from tallyworks.operators.ordering import with_row_index
from tallyworks.runtime import materialize


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows per key as ``n_rows``."""
    return df.groupBy(*keys).agg(count("*").alias("n_rows"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``n_rows``."""
    return key_counts(df, keys).filter("n_rows > 1")


def singleton_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs exactly once."""
    return join_null_safe(
        df, key_counts(df, keys).filter("n_rows = 1"), keys, "left_semi"
    )


def keep_greatest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by the ``order`` columns (compared left to right, nulls lowest).

    Partial aggregation leaves one row per key per task before the shuffle, so hot keys add no extra cost.
    """
    other_columns = [column for column in df.columns if column not in (*keys, *order)]
    max_df = df.groupBy(_key_hash(keys), *keys).agg(
        F.max(struct(*order, *other_columns)).alias("_best")
    )
    return max_df.selectExpr(
        *[
            ident(column) if column in keys else f"_best.{ident(column)}"
            for column in df.columns
        ]
    )


def keep_greatest_stored(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``keep_greatest``, for wide rows that are cheap to scan three times.

    All keys are shuffled, but full rows are shuffled only if their key may be duplicated.
    """
    candidates_df, unique_df = prefilter_by_keys(df, duplicate_keys(df, keys), keys)
    return unique_df.union(keep_greatest(candidates_df, keys, order))


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys into a leading sort key that resolves most comparisons without reading the full row."""
    return xxhash64(*keys)


def keep_latest(df: DataFrame, key: str, version: str) -> DataFrame:
    """Return the row with the highest ``version`` for each key. Versions must be unique across all rows.

    Only those two columns are aggregated, and the join back uses the unique version, so it cannot be skewed.
    """
    return df.join(
        df.groupBy(key).agg(F.max(version).alias(version)).select(version),
        version,
        "left_semi",
    )


def row_number_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add a 1-based row number within each key, sorted by ``order`` descending to match ``keep_greatest``.

    Regular keys use a window. Hot keys, with more than ``hot_rows`` rows, are range-partitioned, with
    the source partition ID as a tiebreaker between exact duplicates.
    """
    descending = [desc(column) for column in order]
    row_number = (
        F.row_number()
        .over(Window.partitionBy(_key_hash(keys), *keys).orderBy(*descending))
        .cast("bigint")
    )
    hot_keys = materialize(
        key_counts(df, keys).filter(col("n_rows") > hot_rows).select(*keys)
    )
    n_hot_keys = hot_keys.count()
    if not n_hot_keys:
        return df.withColumn(output_col, row_number)

    hot_keys = broadcast(hot_keys) if n_hot_keys <= BROADCAST_ROWS else hot_keys
    regular_df = join_null_safe(df, hot_keys, keys, "left_anti").withColumn(
        output_col, row_number
    )
    hot_df = join_null_safe(
        df.withColumn("_source", spark_partition_id()), hot_keys, keys, "left_semi"
    )
    return regular_df.unionByName(
        with_row_index(hot_df, output_col, [*descending, "_source"], keys, 1).drop(
            "_source"
        )
    )
