"""Corpus-wide aggregation over high-cardinality keys, such as n-grams.

Documents are partitioned into blocks. Each block pre-aggregates its keys, so it emits a hot key only once. The partial
aggregates are shuffled by key range and merged, and each block receives the totals for its keys in the order sent.
Keys are delta-encoded in requests and omitted from responses, which makes both shuffles several times smaller than
those of a join. All steps form one Spark plan, in which the texts are shuffled once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod

from tallyworks.llm.arrays import (
    binary_column,
    flat_bytes,
    lengths_to_offsets,
    release_memory,
    runs,
)
from tallyworks.llm.documents import text_or_empty
from tallyworks.runtime import get_shuffle_partitions

Columns = Sequence[np.ndarray]

_BYTES_PER_ROW = 32
_MIN_BLOCK_BYTES = 256 << 10
# Blocks are compute-heavy for their size, so they get more tasks than an ordinary shuffle.
_TASKS_PER_PARTITION = 4


class Blocks:
    """Partitions ``docs`` into blocks of about ``block_bytes`` of text. Rows with equal ``draw`` share a block.

    Functions applied to a block always receive its rows in the same order, so row positions are stable across steps.
    """

    def __init__(self, docs: DataFrame, draw: Column, block_bytes: int):
        total_bytes = (
            docs.agg(F.sum(octet_length(text_or_empty()) + _BYTES_PER_ROW)).first()[0]
            or 1
        )
        min_blocks = min(
            get_shuffle_partitions(docs.sparkSession), total_bytes // _MIN_BLOCK_BYTES
        )
        self.count = max(math.ceil(total_bytes / block_bytes), min_blocks)
        self._order = [(name, "ascending") for name in docs.columns]
        self._rows = docs.withColumn("block", pmod(draw, lit(self.count)))

    def _grouped(self) -> GroupedData:
        return group_round_robin(self._rows, "block", self.count)

    def apply(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the rows with ``messages`` by ``block`` and apply ``func`` to each pair of groups."""
        sort_keys = self._order
        cogrouped = self._grouped().cogroup(
            group_round_robin(messages, "block", self.count)
        )
        return cogrouped.applyInArrow(
            lambda rows, received: func(_sort_rows(rows, sort_keys), received), schema
        )

    def totals(
        self,
        aggregate_block: Callable[[pa.Table], Columns],
        key_bits: int,
        reducers: Sequence[np.ufunc],
        finalize: Callable[..., Columns] = lambda *totals: totals,
    ) -> DataFrame:
        """Compute per-key totals across blocks as messages for ``apply``. Decode them with ``read_totals``.

        ``aggregate_block`` returns a block's distinct ``range_keys`` in ascending order, then one column of
        non-negative integers per reducer. ``finalize`` is applied to the merged columns before they are sent back.
        """
        sort_keys = self._order

        def build_requests(rows: pa.Table) -> pa.Table:
            keys, *values = aggregate_block(_sort_rows(rows, sort_keys))
            starts, lengths = runs(keys >> key_bits)
            deltas = np.diff(keys, prepend=np.uint64(0))
            deltas[starts] = keys[starts] & np.uint64(2**key_bits - 1)
            return pa.table(
                {
                    "block": np.full(len(starts), rows["block"][0].as_py()),
                    "key_range": (keys[starts] >> key_bits).astype(np.int64),
                    "keys": _encode_varints([deltas], lengths),
                    "values": _encode_varints(values, lengths),
                }
            )

        def build_responses(requests: pa.Table) -> pa.Table:
            (deltas,), lengths = _unpack(requests["keys"], 1)
            prefix_sums = deltas.cumsum()
            keys = prefix_sums - (prefix_sums - deltas)[
                lengths_to_offsets(lengths)[:-1]
            ].repeat(lengths)
            key_order = keys.argsort()
            starts, blocks_per_key = runs(keys[key_order])
            values, _ = _unpack(requests["values"], len(reducers))
            totals = finalize(
                *(
                    ufunc.reduceat(column[key_order], starts)
                    for ufunc, column in zip(reducers, values)
                )
            )
            group_indices = np.empty(len(keys), np.int64)
            group_indices[key_order] = np.arange(len(starts)).repeat(blocks_per_key)
            responses = _encode_varints(
                [column[group_indices] for column in totals], lengths
            )
            return requests.select(["block", "key_range"]).append_column(
                "values", responses
            )

        requests = self._grouped().applyInArrow(
            build_requests, "block long, key_range long, keys binary, values binary"
        )
        by_range = group_round_robin(requests, "key_range", self.count)
        return by_range.applyInArrow(
            build_responses, "block long, key_range int, values binary"
        )


def _sort_rows(rows: pa.Table, sort_keys: Sequence[tuple[str, str]]) -> pa.Table:
    sorted_rows = rows.sort_by(sort_keys)
    release_memory()
    return sorted_rows


def partition_round_robin(df: DataFrame, group_col: str, n_groups: int) -> DataFrame:
    """Repartition round-robin by ``group_col``, an ID below ``n_groups``, to avoid the skew of hash partitioning."""
    n_tasks = min(
        n_groups, _TASKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    return df.withColumn(group_col, col(group_col).cast("int")).repartitionById(
        n_tasks, group_col
    )


def group_round_robin(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Repartition with ``partition_round_robin`` and group by ``group_col``."""
    return partition_round_robin(df, group_col, n_groups).groupBy(group_col)


def range_keys(hashes: np.ndarray, n_blocks: int, key_bits: int) -> np.ndarray:
    """Map hashes into one ``key_bits``-bit range per block, keeping the collision rate independent of corpus size."""
    return hashes % np.uint64(min(n_blocks << key_bits, 2**64 - 1))


def read_totals(messages: pa.Table, n_columns: int) -> Columns:
    """Decode the totals returned to a block into columns aligned with the keys it sent."""
    return _unpack(messages.sort_by("key_range")["values"], n_columns)[0]


def _encode_varints(columns: Columns, lengths: np.ndarray) -> pa.Array:
    """Encode rows of non-negative integers as LEB128 varints, with ``lengths[i]`` rows in the i-th binary value."""
    values = np.stack(columns, axis=1, dtype=np.uint64, casting="unsafe").ravel()
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    offsets = lengths_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        (pending,) = has_more.nonzero()
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return binary_column(data, offsets[lengths_to_offsets(lengths) * len(columns)])


def _unpack(encoded: pa.ChunkedArray, n_columns: int) -> tuple[Columns, np.ndarray]:
    """Decode the output of ``_encode_varints`` into its columns and the row count of each binary value."""
    data, offsets = flat_bytes(encoded)
    (last_positions,) = (data < 0x80).nonzero()
    widths = np.diff(last_positions, prepend=-1)
    values = data[last_positions].astype(np.uint64)
    (pending,) = (widths > 1).nonzero()
    for lookback in range(1, widths.max(initial=0)):
        pending = pending[widths[pending] > lookback]
        values[pending] = (
            values[pending] << 7 | data[last_positions[pending] - lookback] & 0x7F
        )
    return (
        values.reshape(-1, n_columns).T,
        np.diff(last_positions.searchsorted(offsets)) // n_columns,
    )
