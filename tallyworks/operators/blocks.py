"""Linear algebra over a DataFrame, one Arrow batch at a time.

Tasks process their rows as NumPy blocks and emit only summaries whose size depends on the number of
features. Intended for matrix products, which are far more expensive as hundreds of SQL aggregates.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyworks.runtime import get_shared_dir

Merge = Callable[[Any, Any], Any]

# Maximum number and total size of the partial summaries merged on one machine.
FAN_IN = 64
FAN_IN_BYTES = 256 << 20
# Above this total size, partial summaries are merged on the executors, since a fit takes many passes.
COLLECTED_BYTES = 1 << 20


def to_numpy(column: pa.Array) -> np.ndarray:
    """Convert a numeric column to a vector, or a column of equal-length arrays to a matrix. Nulls become NaN."""
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // len(column))


def dense_block(*columns: pa.Array) -> tuple[np.ndarray, ...]:
    return tuple(map(to_numpy, columns))


def add(first: Any, second: Any) -> Any:
    """Add two summaries element-wise. Each is a number, an array, or nested lists or tuples of them."""
    if isinstance(first, (list, tuple)):
        return [add(left, right) for left, right in zip(first, second)]
    return first + second


def _merge_optional(merge: Merge, first: Any, second: Any) -> Any:
    if first is None or second is None:
        return second if first is None else first
    return merge(first, second)


def _fold_partition(
    summarize: Callable[..., Any], merge: Merge, blocks: Iterable[tuple]
) -> bytes:
    return pickle.dumps(
        reduce(
            partial(_merge_optional, merge),
            (summarize(*block) for block in blocks),
            None,
        )
    )


def _merge_pickled(merge: Merge, rows: Iterable[tuple[bytes]]) -> Any:
    return reduce(
        partial(_merge_optional, merge), (pickle.loads(row[0]) for row in rows), None
    )


def _merge_adjacent_partitions(summaries: RDD, merge: Merge, fan_in: int) -> RDD:
    """Merge every ``fan_in`` partitions into one summary, in order, so floating-point rounding is deterministic."""

    def merge_in_order(
        indexed_rows: Iterable[tuple[int, tuple[bytes]]],
    ) -> list[tuple[bytes]]:
        return [
            (
                pickle.dumps(
                    _merge_pickled(merge, (row for _, row in sorted(indexed_rows)))
                ),
            )
        ]

    indexed = summaries.mapPartitionsWithIndex(
        lambda partition_id, rows: ((partition_id, tuple(row)) for row in rows)
    )
    n_groups = math.ceil(summaries.getNumPartitions() / fan_in)
    return indexed.partitionBy(
        n_groups, lambda partition_id: partition_id // fan_in
    ).mapPartitions(merge_in_order)


def _tree_reduce_summaries(summaries: RDD, merge: Merge, summary_bytes: int = 1) -> Any:
    """Tree-reduce one pickled summary per partition. Uses an RDD because DataFrames have no tree reduction."""
    fan_in = min(max(FAN_IN_BYTES // summary_bytes, 2), FAN_IN)
    max_collected = min(max(COLLECTED_BYTES // summary_bytes, 1), FAN_IN)
    while summaries.getNumPartitions() > max_collected:
        summaries = _merge_adjacent_partitions(summaries, merge, fan_in)
    return _merge_pickled(merge, summaries.collect())


def _map_to_bytes(
    df: DataFrame,
    prepare: Callable[..., tuple],
    encode: Callable[[Iterable], Iterable[bytes]],
) -> RDD:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for value in encode(
            prepare(*batch.columns) for batch in batches if batch.num_rows
        ):
            yield pa.record_batch({"value": [value]})

    return (
        df.toDF(*[f"_{i}" for i in range(len(df.columns))])
        .mapInArrow(encode_batches, "value binary")
        .rdd
    )


def fold_blocks(
    df: DataFrame, summarize: Callable[..., Any], merge: Merge = add
) -> Any:
    """Aggregate all rows of ``df`` in one pass. Return ``None`` if it is empty.

    ``summarize`` receives each column of a block, converted by ``to_numpy``. With more than ``FAN_IN``
    partitions, summaries are tree-reduced on the executors.
    """
    summaries = _map_to_bytes(
        df, dense_block, lambda blocks: [_fold_partition(summarize, merge, blocks)]
    )
    return _tree_reduce_summaries(summaries, merge)


class Blocks:
    """Rows cached on the executors as precomputed blocks; see ``cached_blocks``."""

    def __init__(
        self, pickled: RDD, deserialize: Callable[[bytes], tuple] = pickle.loads
    ):
        self._pickled = pickled
        self._unpack = deserialize

    def derived(self, transform: Callable[[np.ndarray], np.ndarray]) -> Blocks:
        """Apply ``transform`` to each block's first array. The result is recomputed on every pass, not cached."""
        deserialize = self._unpack

        def deserialize_and_transform(block: bytes) -> tuple:
            first, *rest = deserialize(block)
            return transform(first), *rest

        return Blocks(self._pickled, deserialize_and_transform)

    def fold(
        self,
        summarize: Callable[..., Any],
        merge: Merge = add,
        summary_bytes: int = 1,
        rebatch: Callable[[Iterable[tuple]], Iterable[tuple]] = iter,
    ) -> Any:
        """Aggregate like ``fold_blocks``. If ``summary_bytes`` is large, only the merged summary is collected.

        ``rebatch`` receives each partition's blocks in order and returns the blocks to summarise instead.
        """
        deserialize = self._unpack

        def fold_partition(rows: Iterator) -> list[tuple[bytes]]:
            return [
                (
                    _fold_partition(
                        summarize, merge, rebatch(deserialize(row[0]) for row in rows)
                    ),
                )
            ]

        return _tree_reduce_summaries(
            self._pickled.mapPartitions(fold_partition), merge, summary_bytes
        )


@contextmanager
def cached_blocks(
    df: DataFrame, prepare: Callable[..., tuple] = dense_block
) -> Iterator[Blocks]:
    """Apply ``prepare`` to each Arrow batch's columns and cache the resulting blocks until the context exits.

    Converting rows to blocks costs more than most passes over them, so an iterative fit does it once.
    If an executor is lost, its blocks are recomputed from ``df``.
    """
    pickled = _map_to_bytes(df, prepare, partial(map, pickle.dumps)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        yield Blocks(pickled)
    finally:
        pickled.unpersist()


class PartitionedArrays:
    """Explicitly partitioned arrays, for a fit whose state stays on the executors.

    Datasets with the same partition count are co-partitioned, so each pass shuffles only the messages it sends.
    """

    def __init__(self, spark: SparkSession, items: RDD):
        self._spark = spark
        self._items = items

    @classmethod
    def blocks(
        cls, df: DataFrame, prepare: Callable[..., tuple], n_partitions: int
    ) -> PartitionedArrays:
        """Apply ``prepare`` to each Arrow batch's columns, assigning the partitions of ``df`` round-robin."""

        def route(partition_id: int, rows: Iterator) -> Iterator[tuple[int, tuple]]:
            return ((partition_id % n_partitions, pickle.loads(row[0])) for row in rows)

        return cls(
            df.sparkSession, _map_to_bytes(df, prepare, partial(map, pickle.dumps))
        ).send(route, n_partitions)

    def followed_by(self, *others: PartitionedArrays) -> PartitionedArrays:
        """Concatenate partition-wise: this dataset's items first, then those of ``others``."""
        return PartitionedArrays(
            self._spark,
            self._items.context.union([arrays._items for arrays in (self, *others)]),
        )

    def map(self, func: Callable[[int, Iterator], Iterable]) -> PartitionedArrays:
        """Apply ``func`` to each partition's ID and items, preserving the partitioning."""
        return PartitionedArrays(
            self._spark,
            self._items.mapPartitionsWithIndex(func, preservesPartitioning=True),
        )

    def send(
        self,
        func: Callable[[int, Iterator], Iterable[tuple[int, Any]]],
        n_partitions: int,
    ) -> PartitionedArrays:
        """Map and shuffle: ``func`` yields (target partition ID, item) pairs. Arrival order is not guaranteed."""
        shuffled = self._items.mapPartitionsWithIndex(func).partitionBy(
            n_partitions, int
        )
        return PartitionedArrays(self._spark, shuffled).map(
            lambda _, pairs: (item for _, item in pairs)
        )

    def keep(self) -> PartitionedArrays:
        """Cache and checkpoint the items on first read, so they survive executor loss."""
        get_shared_dir(self._spark)
        self._items.persist(StorageLevel.MEMORY_AND_DISK_DESER).checkpoint()
        return self

    def release(self) -> None:
        self._items.unpersist()

    def fold(self, summarize: Callable[[Any], Any]) -> Any:
        """Return the sum of all items' summaries, or ``None`` if there are no items."""
        summaries = self._items.mapPartitions(
            lambda items: [(_fold_partition(summarize, add, zip(items)),)]
        )
        return _tree_reduce_summaries(summaries, add)

    def to_frame(self, schema: str) -> DataFrame:
        """Return a DataFrame with one row per item."""
        return self._spark.createDataFrame(self._items, schema)


def map_blocks(
    transform: Callable[..., np.ndarray],
    *columns: Column | str,
    prepare: Callable[..., tuple] = dense_block,
) -> Column:
    """Build an array column by applying ``prepare`` and then ``transform`` to each Arrow batch.

    ``transform`` must return one row per input row. NaN in the result becomes null.
    """

    @arrow_udf("array<double>")
    def transform_block(*arrays: pa.Array) -> pa.Array:
        if not len(arrays[0]):
            return pa.array([], pa.list_(pa.float64()))
        result = np.asarray(transform(*prepare(*arrays)), dtype=np.float64)
        offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
        return pa.ListArray.from_arrays(
            offsets, pa.array(result.ravel(), from_pandas=True)
        )

    return transform_block(*columns)


def column_ranges(
    df: DataFrame, transform: Callable[..., np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and range of each column of ``transform``'s output. A range of 0 is replaced with 1."""

    def compute_extrema(*blocks: np.ndarray) -> np.ndarray:
        matrix = transform(*blocks)
        return np.stack([-matrix.min(axis=0), matrix.max(axis=0)])

    negated_minima, maxima = fold_blocks(df, compute_extrema, np.maximum)
    ranges = maxima + negated_minima
    return -negated_minima, np.where(ranges > 0, ranges, 1.0)
