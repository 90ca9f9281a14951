"""Joins that stay balanced when the join key is heavily skewed."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyworks.runtime import materialize, stored

# Broadcast limits for a narrow table (a key and a few numeric columns): the maximum row count and
# the maximum average key size in bytes.
BROADCAST_ROWS = 1_000_000
KEY_BYTES = 100

# A key with more rows than this is split across several tasks.
HOT_KEY_ROWS = 100_000

# Maximum number of 64-bit words in a key bitmap. A million keys set about 3% of its bits.
BITMAP_WORDS = 1 << 19


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def prefilter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``other_df`` in ``join_null_safe`` and rows that definitely do not.

    Broadcasts a bitmap of the hashed keys of ``other_df`` (a single-hash Bloom filter), so a join with too many keys
    to broadcast shuffles only the possible matches. Its size is bounded: more keys only mean more false positives.
    """

    def get_word_and_mask(columns: Sequence[Column | str]) -> tuple[Column, Column]:
        bit_index = pmod(xxhash64(*columns), lit(64 * BITMAP_WORDS)).cast("int")
        return shiftright(bit_index, 6), call_function(
            "shiftleft", lit(1).cast("long"), bit_index % 64
        )

    # Equal values have equal hashes only if they have the same type.
    word, mask = get_word_and_mask(
        [col(key).try_cast(df.schema[key].dataType) for key in keys]
    )
    bitmap = broadcast(
        other_df.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    word, mask = get_word_and_mask(keys)
    is_set = (word == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def _rows_per_side(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    tagged = left.selectExpr(*keys, "true AS is_left").unionByName(
        right.selectExpr(*keys, "false AS is_left")
    )
    return tagged.groupBy(*keys).agg(
        F.expr("count_if(is_left) AS n_left"),
        F.expr("count_if(NOT is_left) AS n_right"),
    )


def unmatched_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys present in only one DataFrame, with their ``side`` (left or right) and ``n_rows``."""
    unmatched_df = _rows_per_side(left, right, keys).filter("n_left = 0 OR n_right = 0")
    return unmatched_df.selectExpr(
        *keys, "if(n_left > 0, 'left', 'right') AS side", "n_left + n_right AS n_rows"
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Inner-join on a key that may have any number of duplicates on both sides. Each side is scanned twice.

    Spark's built-in skew handling is based on input size, so a key with modest input but huge output would run
    in one task. Here, keys that produce more than ``hot_rows`` rows are salted on both sides: each side's rows
    are hashed into salt buckets, and each bucket is replicated to every bucket of the other side.
    """
    bucket_rows = math.isqrt(hot_rows)
    bucket_counts = (
        _rows_per_side(left, right, [key])
        .withColumn("_n_joined", F.expr("double(n_left) * n_right"))
        .filter(isnotnull(key) & (col("_n_joined") > hot_rows))
        .selectExpr(
            key,
            "_n_joined",
            f"ceil(n_left * least(n_right, {bucket_rows}) / {hot_rows}) AS _left_slices",
            f"ceil(n_right * least(n_left, {bucket_rows}) / {hot_rows}) AS _right_slices",
        )
    )
    hot_keys = Lookup(bucket_counts, [key], "_n_joined")
    if not hot_keys.size:
        return left.join(right, key)

    def add_salts(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        # The partition ID spreads exact duplicates across buckets and is stable across task retries.
        row_hash = xxhash64(spark_partition_id(), *df.columns)
        return (
            hot_keys.attach(df)
            .drop("_n_joined")
            .withColumn(salt_col, pmod(row_hash, coalesce(salt_col, lit(1))))
            .withColumn(
                other_salt_col,
                F.expr(f"explode(sequence(0, coalesce({other_salt_col}, 1) - 1))"),
            )
        )

    salts = ["_left_slices", "_right_slices"]
    # Salting spreads work across tasks only in a shuffle join, so stop Spark from broadcasting a small side.
    return (
        add_salts(left, *salts)
        .hint("merge")
        .join(add_salts(right, *reversed(salts)), [key, *salts])
        .drop(*salts)
    )


class Lookup:
    """A narrow lookup table with one row per key, materialised and sized once to choose a join strategy.

    ``frequency_col`` names a positive column that increases with the number of rows expected to join on the key.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        frequency_col: str,
        limit: int = BROADCAST_ROWS,
    ):
        self.table = materialize(table)
        self._keys = list(keys)
        key_bytes = octet_length(
            concat_ws("", *[col(key).cast("string") for key in keys])
        )
        self.size, sum_bytes, sum_freq = self.table.agg(
            count("*"), F.sum(key_bytes), F.sum(frequency_col)
        ).first()
        self._fits = self.size <= limit and (sum_bytes or 0) <= limit * KEY_BYTES
        # Fewer than ``limit`` keys can each exceed 1 / ``limit`` of the total frequency.
        self._is_frequent = (col(frequency_col) > (sum_freq or 0) / limit) & (
            key_bytes <= KEY_BYTES
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Left-join the table's non-key columns onto ``df``. They are null for null or unmatched keys.

        Up to ``limit`` keys are broadcast. For larger tables, only the most frequent keys are broadcast,
        and the rest, which are too rare to cause skew, use a shuffle join.
        """
        if self._fits:
            return df.join(broadcast(self.table), self._keys, "left")

        values = struct(
            *[column for column in self.table.columns if column not in self._keys]
        )
        hot_df = self.table.filter(self._is_frequent)
        hot_joined_df = df.join(
            broadcast(hot_df.select(*self._keys, values.alias("_frequent"))),
            self._keys,
            "left",
        )

        # Salt already-matched and null-key rows so they spread across partitions and match nothing in the shuffle join.
        is_resolved = isnotnull("_frequent")
        for key in self._keys:
            is_resolved |= isnull(key)
        salted_df = hot_joined_df.withColumn(
            "_salt", when(is_resolved, spark_partition_id()).otherwise(-1)
        )
        # Generate the table's salt with explode, because Spark would optimise a constant out of the join key.
        lookup_df = self.table.select(
            *self._keys, explode(lit([-1])).alias("_salt"), values.alias("_rest")
        )
        joined_df = salted_df.join(lookup_df, [*self._keys, "_salt"], "left")
        return joined_df.withColumn("_found", coalesce("_frequent", "_rest")).select(
            *df.columns, "_found.*"
        )


def group_sizes(df: DataFrame, keys: Sequence[str], name: str) -> Lookup:
    """Return a ``Lookup`` of row counts per group. Unlike a window, this never shuffles a whole group to one task."""
    return Lookup(df.groupBy(*keys).agg(count("*").alias(name)), keys, name)


def with_group_totals(
    df: DataFrame, *groupings: tuple[Sequence[str], Mapping[str, Column]]
) -> DataFrame:
    """For each set of grouping keys, add the group's named aggregates to every row.

    A window would shuffle a whole group to one task, so this uses partial aggregation and joins the result back. The
    input is stored first, so it is computed once and Spark knows whether the aggregates are small enough to broadcast.
    """
    joined_df = df = stored(df, "groups")
    for keys, aggregates in groupings:
        aggregated_df = df.groupBy(*keys).agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )
        joined_df = join_null_safe(joined_df, aggregated_df, keys, "inner")
    return joined_df
