"""Reshaping DataFrames between wide and long formats."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyworks.functions.sqltext import ident, named
from tallyworks.runtime import get_compute_partitions, small_frame

# Maps each derived column name to its Spark SQL expression.
Expressions = Mapping[str, str]

_COPIES_PER_CHUNK = 10_000


def as_expressions(columns: Expressions | Iterable[str]) -> dict[str, str]:
    """Normalize column names or named expressions to a mapping from name to SQL expression."""
    return (
        dict(columns)
        if isinstance(columns, Mapping)
        else {name: ident(name) for name in columns}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack(dfs: Mapping[str | int, DataFrame], source_col: str) -> DataFrame:
    """Apply ``union_all``, adding a leading ``source_col`` that identifies each row's source DataFrame."""
    return union_all(
        df.select(lit(label).alias(source_col), "*") for label, df in dfs.items()
    )


def expand_rows(
    df: DataFrame, row_exprs: Sequence[Expressions], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode each input row into one row per entry of ``row_exprs``. All entries must define the same columns.

    Prefer ``melt`` for dozens of long expressions: codegen here emits a single method too large to compile.
    """
    structs = [
        ", ".join(f"{sql} AS {ident(name)}" for name, sql in exprs.items())
        for exprs in row_exprs
    ]
    generator = (
        "inline(array(" + ", ".join(f"struct({fields})" for fields in structs) + "))"
    )
    return df.selectExpr(*map(ident, id_cols), generator)


def melt(
    df: DataFrame,
    columns: Expressions | Iterable[str],
    id_cols: Sequence[str] = (),
    var_name: str = "feature",
    value: str = "value",
    value_type: str = "double",
) -> DataFrame:
    """Unpivot to one row per input row and column, so that a single aggregation covers all columns."""
    value_cols = [
        named(f"cast({sql} AS {value_type})", column)
        for column, sql in as_expressions(columns).items()
    ]
    return df.unpivot(list(map(ident, id_cols)), value_cols, var_name, value)


def melt_levels(
    df: DataFrame,
    columns: Expressions | Iterable[str],
    id_cols: Sequence[str] = (),
    var_name: str = "feature",
) -> DataFrame:
    """Unpivot categorical columns into the string column ``level``."""
    return melt(df, columns, id_cols, var_name, "level", "string")


def complete(
    df: DataFrame,
    key_schema: str,
    expected_keys: Iterable[Sequence],
    fill_values: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Reindex a small aggregate to one row per entry of ``expected_keys``, whose columns ``key_schema`` defines.

    For keys missing from ``df``, the other columns are null or take their default from ``fill_values``.
    """
    keys_df = small_frame(df.sparkSession, expected_keys, key_schema)
    joined = keys_df.join(df, keys_df.columns, "left")
    return joined.fillna(dict(fill_values)) if fill_values else joined


def repeat_rows(
    df: DataFrame, key: str, count_col: str, most: float = math.inf
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, adding a 0-based ``copy`` index.

    Unless the maximum count, ``most``, is known to be small, the copies are split into chunks and
    repartitioned before exploding, so that a large count does not skew a single task.
    """
    count_sql = f"bigint({ident(count_col)})"
    chunk_starts = expr(f"explode(sequence(0L, {count_sql} - 1, {_COPIES_PER_CHUNK}L))")
    chunks = df.filter(f"{count_sql} > 0").withColumn("copy", chunk_starts)
    if most > _COPIES_PER_CHUNK:
        chunks = chunks.repartition(
            get_compute_partitions(df.sparkSession), key, "copy"
        )
    copy_indices = expr(
        f"explode(sequence(copy, least(copy + {_COPIES_PER_CHUNK}, {count_sql}) - 1))"
    )
    return chunks.withColumn("copy", copy_indices).drop(count_col)
