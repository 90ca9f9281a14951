"""Size-balanced sharding with a k-d tree, so each shard covers a compact metadata range. Uses no Python UDFs."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    split,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from tallyworks.functions.sqltext import ident
from tallyworks.llm.documents import pack_row, text_or_empty
from tallyworks.operators.ordering import with_row_index
from tallyworks.runtime import stored

RECORD_OVERHEAD_BYTES = 16

# A row's coordinate on an axis is its scaled value in the high bits and a tie-breaker hash in the low bits.
_VALUE_BITS = 30
_TIE_BITS = 32
_COORDINATE_UPPER_BOUND = 1 << (_VALUE_BITS + _TIE_BITS)
# Histogram bins per pass, divided among the nodes of a level, with a minimum per node.
_BINS = 8192
_MIN_BINS = 8


def record_size() -> Column:
    """Return a document's size in bytes, including the per-record overhead."""
    return octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    size: Column,
    n_shards: int | None = None,
    target_bytes: int = 256 << 20,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based index within the shard ordered by ``doc_id``.

    The shard count is ``n_shards`` if given, and is otherwise derived from ``target_bytes``. See ``KdTree.fit`` for
    the splitting rules and edge cases. Existing columns with the same names are replaced.
    """
    tree = KdTree.fit(df, dimensions, size, n_shards, target_bytes)
    sharded = tree.locate(df, pack_row(df, "shard", "slot"))
    return with_row_index(sharded, "slot", ["row.doc_id", "tie"], by=["shard"]).select(
        "row.*", "shard", "slot"
    )


def write_shards(
    docs: DataFrame, path: str, dimensions: Sequence[str], target_bytes: int = 256 << 20
) -> None:
    """Write documents to a new Parquet directory partitioned by ``shard``, with one file per shard."""
    tree = KdTree.fit(docs, dimensions, record_size(), target_bytes=target_bytes)
    sharded = (
        tree.locate(docs, pack_row(docs, "shard"))
        .repartition("shard")
        .sortWithinPartitions("shard", "row.doc_id")
    )
    sharded.select("row.*", "shard").write.partitionBy("shard").parquet(path)


class _Split(NamedTuple):
    """A node split: rows whose coordinate on ``axis`` exceeds ``cut`` go right. The default sends all rows left."""

    axis: int = 0
    cut: int = _COORDINATE_UPPER_BOUND


@dataclass(frozen=True)
class KdTree:
    """A k-d tree stored as splits per level and a shard per leaf. Node ``n`` has children ``2n`` and ``2n + 1``."""

    scaled_values: list[Column]
    tie: Column
    levels: list[list[_Split]]
    shards: list[int]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        dimensions: Sequence[str],
        size: Column,
        n_shards: int | None = None,
        target_bytes: int = 256 << 20,
    ) -> KdTree:
        """Split every node along its widest dimension, at the exact median weighted by ``size``.

        A node with an odd shard count is split in proportion to its children's counts. Width is the fraction of a
        dimension's full range that the node covers. Numeric and temporal values keep their order, with null, NaN
        and infinite values treated as the minimum. Other types are ordered by a hash of their value.

        Ties are broken by a hash of ``doc_id``, size and dimensions, so skewed values can still be split, and only
        rows that match on all of those are inseparable. A null or negative size counts as 0. With too few rows,
        or a row larger than a shard, some shards stay empty.

        Rows are never shuffled: each level runs a few aggregations on a narrow projection, for all its nodes at once.
        """
        if (
            not dimensions
            or target_bytes < 1
            or (n_shards is not None and n_shards < 1)
        ):
            raise ValueError(
                "sharding needs a dimension, and a positive number of shards and bytes"
            )
        values = [_as_number(df, name) for name in dimensions]
        tie_breaker = shiftrightunsigned(
            xxhash64("doc_id", size, *map(ident, dimensions)), 64 - _TIE_BITS
        )
        metadata = df.select(
            greatest(size.cast("long"), lit(0)).alias("size"),
            tie_breaker.alias("tie"),
            *[value.alias(f"value_{axis}") for axis, value in enumerate(values)],
        )
        metadata = stored(metadata, "shard-metadata")
        columns = [F.col(f"value_{axis}") for axis in range(len(values))]
        total_bytes, *ranges = metadata.agg(
            F.sum("size"), *[array(F.min(col), F.max(col)) for col in columns]
        ).first()
        points = metadata.select(
            "size", _point(map(_scaled, columns, ranges), F.col("tie"))
        )

        shard_counts, levels = [
            n_shards or max(math.ceil((total_bytes or 0) / target_bytes), 1)
        ], []
        while max(shard_counts) > 1:
            levels.append(
                _split_nodes(_assign_nodes(points, levels), shard_counts, len(values))
            )
            shard_counts = [
                child_count
                for count in shard_counts
                for child_count in (count - count // 2, count // 2)
            ]
        return cls(
            [*map(_scaled, values, ranges)],
            tie_breaker,
            levels,
            [0, *accumulate(shard_counts[:-1])],
        )

    def locate(self, df: DataFrame, payload: Column) -> DataFrame:
        """Return each row's ``payload`` column with its ``tie`` hash and assigned ``shard``."""
        points = df.select(
            payload, self.tie.alias("tie"), _point(self.scaled_values, self.tie)
        )
        leaves = _assign_nodes(points, self.levels)
        return leaves.withColumn(
            "shard", _lookup_by_node(self.shards).cast("int")
        ).drop("point", "node")


def _as_number(df: DataFrame, name: str) -> Column:
    column = F.col(ident(name))
    data_type = df.select(column).schema[0].dataType
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return column.cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        return when(F.abs(column.cast("double")) < math.inf, column.cast("double"))
    return xxhash64(column).cast("double")


def _scaled(value: Column, extremes: Sequence[float | None]) -> Column:
    low, high = (bound or 0.0 for bound in extremes)
    fraction = try_divide(value / 2 - low / 2, lit(high / 2 - low / 2))
    return (
        least(greatest(fraction, lit(0.0)), lit(1.0)) * (2**_VALUE_BITS - 1)
    ).cast("long")


def _point(scaled_values: Iterable[Column], tie_breaker: Column) -> Column:
    return array(
        *[shiftleft(value, _TIE_BITS) + tie_breaker for value in scaled_values]
    ).alias("point")


def _lookup_by_node(values: Iterable[int], node: Column | None = None) -> Column:
    """Index ``values`` by ``node`` (default: the row's node). Spark constant-folds the string at any length."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")[
        F.col("node") if node is None else node
    ]


def _coordinate(axes: Iterable[int], node: Column | None = None) -> Column:
    return F.col("point")[_lookup_by_node(axes, node).cast("int")]


def _assign_nodes(points: DataFrame, levels: Sequence[Sequence[_Split]]) -> DataFrame:
    """Add the ``node`` that each point reaches after traversing the given levels."""
    # With 1-based level-order numbering across the whole tree, node n still has children 2n and 2n + 1.
    axes, thresholds = zip(_Split(), *chain.from_iterable(levels))
    leaf_index = aggregate(
        array_repeat(lit(0), len(levels)),
        lit(1),
        lambda node, _: 2 * node
        + (_coordinate(axes, node) > _lookup_by_node(thresholds, node)).cast("int"),
    )
    # Using explode makes Spark evaluate the expression once instead of inlining it into every filter that uses it.
    return points.withColumn("node", explode(array(leaf_index - 2 ** len(levels))))


class _SplitSearch(NamedTuple):
    """Search state: the split point lies ``wanted`` bytes into the ``weight`` bytes between ``low`` and ``high``."""

    low: int = _COORDINATE_UPPER_BOUND
    high: int = _COORDINATE_UPPER_BOUND
    wanted: int = 0
    weight: int = 0


def _split_nodes(
    points: DataFrame, shard_counts: Sequence[int], n_axes: int
) -> list[_Split]:
    """Compute the split for each node of a level, given the number of shards allocated to it."""
    coordinates = [F.col("point")[axis] for axis in range(n_axes)]
    bound_exprs = [array(*map(agg_func, coordinates)) for agg_func in (F.min, F.max)]
    node_stats = points.groupBy("node").agg(F.sum("size"), *bound_exprs)
    axes, searches = [0] * len(shard_counts), [_SplitSearch()] * len(shard_counts)
    for node, weight, lows, highs in node_stats.collect():
        if shard_counts[node] > 1:
            widths = [high - low for low, high in zip(lows, highs)]
            axis = axes[node] = widths.index(max(widths))
            searches[node] = _SplitSearch(
                lows[axis],
                highs[axis],
                weight - weight * (shard_counts[node] // 2) // shard_counts[node],
                weight,
            )

    keyed_points = points.select("node", "size", _coordinate(axes).alias("key"))
    while any(search.low < search.high for search in searches):
        searches = _narrow_searches(keyed_points, searches)
    return [
        _Split(axis, search.low - (2 * search.wanted < search.weight))
        for axis, search in zip(axes, searches)
    ]


def _narrow_searches(
    keyed_points: DataFrame, searches: Sequence[_SplitSearch]
) -> list[_SplitSearch]:
    """Build a size-weighted, equal-width histogram per node and narrow its search to the bin with the split point."""
    low = _lookup_by_node(search.low for search in searches)
    high = _lookup_by_node(search.high for search in searches)
    bins = (
        keyed_points.filter(F.col("key").between(low, high))
        .withColumns({"offset": F.col("key") - low, "width": high - low})
        .groupBy(
            "node",
            expr(
                f"offset div (width div {max(_BINS // len(searches), _MIN_BINS)} + 1)"
            ),
        )
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("weight"),
        )
    )
    narrowed = list(searches)
    for node, node_bins in groupby(
        sorted(bins.collect()), key=lambda bin_row: bin_row.node
    ):
        remaining_bytes = searches[node].wanted
        for bin_row in node_bins:
            if remaining_bytes <= bin_row.weight:
                narrowed[node] = _SplitSearch(
                    bin_row.low, bin_row.high, remaining_bytes, bin_row.weight
                )
                break
            remaining_bytes -= bin_row.weight
    return narrowed
