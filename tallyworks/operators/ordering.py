"""Running totals and row numbers over groups that are too large for one task.

A window function processes a whole group in one task. Here each group is split into contiguous slices of
the sort order: each slice is summed independently and then offset by the totals of the preceding slices.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    substring,
)

from tallyworks.functions.sqltext import ident
from tallyworks.operators.joins import Lookup
from tallyworks.runtime import materialize

_SLICES_PER_PARTITION = 8


def _range_partition(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str]
) -> DataFrame:
    """Range partition and sort rows, adding the partition ID ``_number`` and a ``_place`` sequential within it.

    The result is checkpointed because sampled range boundaries could differ between evaluations.
    """
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    id_columns = {
        "_number": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_columns))


def _with_slice(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the ``_slice`` struct, used as both a window partition key and a null-safe join key."""
    return df.withColumn("_slice", struct(*by, "_number")).drop("_number")


def _slices_of_group(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*[col("_slice")[column] for column in by])


def _sum_of_earlier_slices(total_col: str, by: Sequence[str]) -> Column:
    preceding_window = (
        _slices_of_group(by)
        .orderBy("_slice._number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(total_col).over(preceding_window), lit(0))


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column | str],
    by: Sequence[str] = (),
    slice_id: Column | None = None,
) -> DataFrame:
    """For each name in ``totals``, add a running total, plus the group total as ``<name>_all``.

    Ties in ``order_by`` are accumulated row by row in arbitrary order. Rows are range partitioned unless
    ``slice_id`` is given: an expression that is non-decreasing in the sort order and distributes rows evenly.
    """
    tagged = (
        _range_partition(df, order_by, by).drop("_place")
        if slice_id is None
        else df.withColumn("_number", slice_id)
    )
    sliced = _with_slice(tagged, by)
    offsets = (
        sliced.groupBy("_slice")
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(
            "_slice",
            *[
                _sum_of_earlier_slices(name, by).alias(f"_before_{name}")
                for name in totals
            ],
            *[
                F.sum(name).over(_slices_of_group(by)).alias(f"{name}_all")
                for name in totals
            ],
        )
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.withColumns(
            {name: F.sum(value).over(running_window) for name, value in totals.items()}
        )
        .join(offsets, "_slice")
        .withColumns({name: col(name) + col(f"_before_{name}") for name in totals})
        .drop("_slice", *[f"_before_{name}" for name in totals])
    )


def with_row_index(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add a consecutive row index beginning at ``start``, per group or across the whole table."""
    sliced = _with_slice(_range_partition(df, order_by, by), by)
    slice_stats = sliced.groupBy("_slice").agg(
        count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    offsets = slice_stats.withColumn(
        "_shift", _sum_of_earlier_slices("_rows", by) - col("_first")
    )
    # Without groups there is one offset per partition, so broadcast them to avoid reshuffling the sorted rows.
    joined = (
        Lookup(offsets, ["_slice"], "_rows").attach(sliced)
        if by
        else sliced.join(broadcast(offsets), "_slice")
    )
    return joined.selectExpr(
        *map(ident, df.columns), f"_place + _shift + {start} AS {ident(name)}"
    )


def with_digest_index(
    df: DataFrame, name: str, digest: Column, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 0-based row index ordered by a hex ``digest``, then ``key``, plus the group size as ``<name>_all``.

    Digest prefixes are uniformly distributed, so they give balanced slices without sampling or checkpointing.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prefix_len = math.ceil(math.log(n_partitions * _SLICES_PER_PARTITION, 16))
    hashed = df.withColumn("_digest", digest)
    indexed = running_totals(
        hashed,
        ["_digest", key],
        {name: lit(1)},
        by,
        substring("_digest", 1, prefix_len),
    )
    return indexed.withColumn(name, col(name) - 1).drop("_digest")
