"""Column expressions and transformations shared by the document operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    row_number,
    struct,
    translate,
    when,
    xxhash64,
)

from tallyworks.functions.sqltext import ident


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # ``lower`` is many times faster than ``translate`` and is equivalent for pure ASCII.
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def columns_except(df: DataFrame, *exclude: str) -> list[Column]:
    """Return the columns of ``df`` whose lowercased names are not in ``exclude``."""
    return [col(ident(name)) for name in df.columns if name.lower() not in exclude]


def pack_row(df: DataFrame, *exclude: str) -> Column:
    """Pack the columns not in ``exclude`` into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct(*columns_except(df, *exclude)).alias("row")


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance narrow results, since partitions sized for the full texts would each produce a tiny file."""
    return df.hint("rebalance")


def row_key() -> Column:
    """Build a key that distinguishes rows even with a null or duplicate ``doc_id``, provided their texts differ."""
    return concat_ws(":", "doc_id", xxhash64(text_or_empty())).alias("row_key")


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` per ``row_key`` in ``keys``, breaking ties by a hash of the non-text columns."""
    tiebreaker = xxhash64(pack_row(docs, "text").cast("string")).alias("rest")
    ranked = docs.select(pack_row(docs), row_key(), tiebreaker).withColumn(
        "number", row_number().over(Window.partitionBy("row_key").orderBy("rest"))
    )
    return ranked.filter("number = 1").join(keys, "row_key", "semi").select("row.*")
