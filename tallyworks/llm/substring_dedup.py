"""Exact substring deduplication: remove passages that occur in an earlier document, using a sharded suffix array.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* (minimizer) is the minimum hash of its shorter
substrings, so identical windows have the same anchor.

1. Count anchors across the corpus. An anchor found in only one document cannot be part of a duplicate.
2. Assign each remaining anchor to a *bucket* (the ``home`` column), keyed by a text region that contains it. Adjacent
   anchors usually share a bucket, so text is shuffled in long passages and identical windows are co-located.
3. Sort the suffixes of each bucket's passages. Identical windows are then adjacent, and are compared byte by byte.
4. Salt hot anchors across several buckets, and split buckets too large to sort at once. Each part's earliest
   occurrences of a window, its *leaders*, are merged afterwards.

Hashes are only used for partitioning, so collisions affect performance but never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, isnull, when, xxhash64

from tallyworks.functions.hashing import splitmix64
from tallyworks.llm.arrays import (
    binary_column,
    flat_bytes,
    list_column,
    lengths_to_offsets,
    find_segment_indices,
    iter_chunk_slices,
    release_memory,
    runs,
)
from tallyworks.llm.blocks import (
    Blocks,
    Columns,
    partition_round_robin,
    range_keys,
    read_totals,
)
from tallyworks.llm.documents import text_or_empty
from tallyworks.llm.suffix_array import suffix_arrays

_KEY_BITS = 32
_HOME_BITS = 20
_REGION_BYTES = 4096
_BLOCKS_PER_SHARD = 3
# Chunk sizes: windows hashed or compared at once (sized to fit the CPU cache), and bytes suffix-sorted at once.
_SCAN_STEP = 1 << 15
_SORT_STEP = 1 << 20
# A task buffers this many sort chunks of passages at a time, regardless of its partition size.
_STEPS_PER_LOAD = 6

_PASSAGES = "shard long, home long, is_split boolean, block long, doc_id long, start long, bytes binary"
_MARKS = "block long, doc_id long, spans array<struct<start: long, end: long>>, leader binary"
_RESULT = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 4 << 20,
    hot_copies: int = 512,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as half-open byte offsets,
    and the ``kept`` bytes. ``kept`` is binary because a span boundary may fall inside a UTF-8 character. Substrings
    are matched against the original input and never cross documents. Repetition within a document is not a match.

    Null text is treated as empty. Rows with the same ``doc_id`` are not deduplicated against each other, and rows
    with a null id are excluded from matching. Other columns are ignored. An anchor that occurs more than
    ``hot_copies`` times is salted across tasks; neither that nor ``block_bytes`` changes the result.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    blocks = Blocks(df, xxhash64("doc_id", "text"), block_bytes)
    router = _WindowRouter(min_bytes, blocks.count, hot_copies)

    buckets = blocks.totals(
        router.tally_anchors,
        _KEY_BITS,
        [np.minimum, np.add, np.add],
        router.choose_homes,
    )
    passages = blocks.apply(buckets, router.cut_passages, _PASSAGES)
    sorted_passages = partition_round_robin(
        passages, "shard", router.n_shards
    ).sortWithinPartitions("home")
    spans = sorted_passages.mapInArrow(
        partial(_find_removal_spans, min_bytes=min_bytes, sort_step=_SORT_STEP), _MARKS
    )
    return blocks.apply(_merge_leaders(spans), _remove_spans, _RESULT)


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows in a block that share an anchor."""

    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    rows: np.ndarray
    regions: np.ndarray


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first ^ first >> 29) * np.uint64(0xBF58476D1CE4E5B9) + second


@dataclass(frozen=True)
class _WindowRouter:
    """Assigns windows to buckets so that identical windows are co-located."""

    min_bytes: int
    n_blocks: int
    hot_copies: int

    @property
    def n_shards(self) -> int:
        return math.ceil(self.n_blocks / _BLOCKS_PER_SHARD)

    @property
    def _anchor_bytes(self) -> int:
        """Anchor length in bytes. Longer gives fewer chance matches; shorter gives fewer anchors."""
        return self.min_bytes * 3 // 5

    def _stretches(self, block: pa.Table) -> _AnchorRuns:
        data, offsets = flat_bytes(block["text"])
        sizes = np.diff(offsets)
        n_windows = (
            np.maximum(sizes - self.min_bytes + 1, 0)
            * block["doc_id"].is_valid().to_numpy()
        )
        is_window = np.tile([True, False], len(sizes)).repeat(
            np.column_stack([n_windows, sizes - n_windows]).ravel()
        )
        byte_hashes = splitmix64(np.arange(256))

        run_chunks = [
            (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
        ]
        for chunk_start in range(0, len(data) - self.min_bytes + 1, _SCAN_STEP):
            hashes = byte_hashes.take(
                data[chunk_start : chunk_start + _SCAN_STEP + self.min_bytes - 1]
            )
            hashes = _rolling_reduce(hashes, self._anchor_bytes, _combine_hashes)
            minimizers = _rolling_reduce(
                hashes, self.min_bytes - self._anchor_bytes + 1, np.minimum
            )
            starts, lengths = runs(
                minimizers, is_window[chunk_start : chunk_start + len(minimizers)]
            )
            is_valid = is_window[chunk_start + starts]
            run_chunks.append(
                (
                    chunk_start + starts[is_valid],
                    lengths[is_valid],
                    minimizers[starts[is_valid]],
                )
            )
        starts, lengths, anchors = map(np.concatenate, zip(*run_chunks))

        rows = np.arange(len(sizes)).repeat(np.diff(starts.searchsorted(offsets)))
        doc_keys = range_keys(
            splitmix64(block["doc_id"].fill_null(0).to_numpy()),
            self.n_blocks,
            _HOME_BITS,
        )
        regions = (
            1
            + doc_keys.astype(np.int64)[rows]
            + (starts - offsets[rows]) // _REGION_BYTES
        )
        return _AnchorRuns(
            starts,
            lengths,
            range_keys(splitmix64(anchors), self.n_blocks, _KEY_BITS),
            rows,
            regions,
        )

    def tally_anchors(self, block: pa.Table) -> Columns:
        """Return each anchor with its minimum region, document count (capped at 2) and occurrence count."""
        anchor_runs = self._stretches(block)
        order = anchor_runs.anchors.argsort()
        anchors = anchor_runs.anchors[order]
        rows = anchor_runs.rows[order]
        starts, _ = runs(anchors)
        doc_counts = 1 + (
            np.minimum.reduceat(rows, starts) != np.maximum.reduceat(rows, starts)
        )
        copies = np.add.reduceat(
            (1 + anchor_runs.n_windows // self.min_bytes)[order], starts
        )
        return (
            anchors[starts],
            np.minimum.reduceat(anchor_runs.regions[order], starts),
            doc_counts,
            copies,
        )

    def choose_homes(
        self, regions: np.ndarray, doc_counts: np.ndarray, copies: np.ndarray
    ) -> Columns:
        """Return each anchor's bucket (0 if it occurs in only one document) and its number of salt bits."""
        return regions * (doc_counts > 1), np.ceil(
            np.log2(np.maximum(copies / self.hot_copies, 1))
        ).astype(np.uint8)

    def cut_passages(self, block: pa.Table, messages: pa.Table) -> pa.Table:
        """Extract the maximal passages whose windows all map to the same bucket."""
        anchor_runs = self._stretches(block)
        _, anchor_indices = np.unique(anchor_runs.anchors, return_inverse=True)
        buckets, salt_bits = read_totals(messages, 2)
        (shared_runs,) = (buckets > 0)[anchor_indices].nonzero()
        buckets = buckets[anchor_indices[shared_runs]]
        salt_bits = salt_bits[anchor_indices[shared_runs]]
        starts = anchor_runs.starts[shared_runs]
        n_windows = anchor_runs.n_windows[shared_runs]

        salts = splitmix64(anchor_runs.regions[shared_runs]) & (
            (np.uint64(1) << salt_bits) - np.uint64(1)
        )
        buckets = splitmix64(splitmix64(buckets) + salts).view(np.int64)
        first_runs, _ = runs(
            buckets, salt_bits > 0, starts - lengths_to_offsets(n_windows)[:-1]
        )
        sizes = np.add.reduceat(n_windows, first_runs) + self.min_bytes - 1
        # Copy to bytes: ``pa.array`` never releases a memoryview, so slicing one would leak every block's text.
        data = flat_bytes(block["text"])[0].tobytes()
        passages = [
            data[start : start + size]
            for start, size in zip(starts[first_runs].tolist(), sizes.tolist())
        ]
        return pa.table(
            {
                "shard": buckets[first_runs] % self.n_shards,
                "home": buckets[first_runs],
                "is_split": salt_bits[first_runs] > 0,
                "block": np.full(len(first_runs), block["block"][0].as_py()),
                "doc_id": block["doc_id"].take(
                    anchor_runs.rows[shared_runs[first_runs]]
                ),
                "start": starts[first_runs],
                "bytes": pa.array(passages, pa.binary()),
            }
        )


def _span_lists(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return list_column(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), offsets
    )


def _build_removal_spans(
    passages: pa.Table, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    """Build removal spans for the given rows of ``passages``. ``starts`` are byte offsets within each block."""
    return pa.table(
        {
            "block": passages["block"].take(rows),
            "doc_id": passages["doc_id"].take(rows),
            "spans": _span_lists(starts, starts + sizes, np.arange(len(rows) + 1)),
            "leader": pa.nulls(len(rows), pa.binary()),
        }
    )


def _build_leader_spans(
    passages: pa.Table, rows: np.ndarray, starts: np.ndarray, windows: np.ndarray
) -> pa.Table:
    """Build spans like ``_build_removal_spans``, for sorted leader windows that still need merging.

    Identical windows in a document are kept or removed together, so they share a row. Overlapping ones share a span.
    """
    window_bytes = windows.itemsize
    blocks, doc_ids = (passages[name].to_numpy()[rows] for name in ("block", "doc_id"))
    group_starts, group_sizes = runs(windows, blocks, doc_ids)
    group_ids = group_starts.repeat(group_sizes)
    starts = starts[np.lexsort([starts, group_ids])]
    # Don't merge adjacent windows that don't overlap, since they may come from two texts with the same id.
    run_starts, n_windows = runs(
        group_ids, np.cumsum(np.diff(starts, prepend=0) >= window_bytes)
    )
    ends = starts[run_starts + n_windows - 1] + window_bytes
    return pa.table(
        {
            "block": blocks[group_starts],
            "doc_id": doc_ids[group_starts],
            "spans": _span_lists(
                starts[run_starts],
                ends,
                run_starts.searchsorted(lengths_to_offsets(group_sizes)),
            ),
            "leader": binary_column(
                windows[group_starts].view(np.uint8),
                np.arange(len(group_starts) + 1) * window_bytes,
            ),
        }
    )


def _find_removal_spans(
    by_home: Iterable[pa.RecordBatch], min_bytes: int, sort_step: int
) -> Iterator[pa.RecordBatch]:
    """Stream the removal and leader spans for passages sorted by bucket."""
    for passages in _batch_buckets(by_home, _STEPS_PER_LOAD * sort_step):
        for spans in _find_batch_duplicates(passages, min_bytes, sort_step):
            yield from spans.to_batches()


def _batch_buckets(
    by_home: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Batch whole buckets into tables of about ``target_bytes``. Oversized buckets are split and flagged as such."""
    buffer: list[pa.RecordBatch] = []
    split_buckets: list[int] = []

    def flag_splits(table: pa.Table) -> pa.Table:
        return _flag_split_passages(
            table, np.isin(table["home"].to_numpy(), split_buckets)
        )

    for batch in filter(len, by_home):
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= target_bytes:
            table = pa.Table.from_batches(buffer)
            buckets = table["home"].to_numpy()
            last_bucket_start = int(buckets.searchsorted(buckets[-1]))
            if not last_bucket_start:
                split_buckets.append(buckets[0])
            buffer = (
                table.slice(last_bucket_start).to_batches() if last_bucket_start else []
            )
            yield flag_splits(table.slice(0, last_bucket_start or len(table)))
    if buffer:
        yield flag_splits(pa.Table.from_batches(buffer))


def _flag_split_passages(passages: pa.Table, split_mask: np.ndarray) -> pa.Table:
    is_split = pa.array(passages["is_split"].to_numpy() | split_mask)
    return passages.set_column(
        passages.column_names.index("is_split"), "is_split", is_split
    )


def _find_batch_duplicates(
    passages: pa.Table, min_bytes: int, sort_step: int
) -> Iterator[pa.Table]:
    """Yield the duplicate spans in a batch of buckets. Later copies of an entire passage skip suffix sorting."""
    doc_ids = passages["doc_id"].to_numpy()
    sizes = np.diff(flat_bytes(passages["bytes"])[1])
    content_ids = (
        passages["bytes"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    min_doc_ids = np.full(len(content_ids), doc_ids.max())
    np.minimum.at(min_doc_ids, content_ids, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[content_ids]
    yield _build_removal_spans(
        passages,
        np.flatnonzero(is_duplicate),
        passages["start"].to_numpy()[is_duplicate],
        sizes[is_duplicate],
    )

    # A batch of suffix arrays takes as many steps as its largest input, so batch buckets of similar size together.
    (originals,) = (~is_duplicate).nonzero()
    _, buckets = np.unique(passages["home"].to_numpy()[originals], return_inverse=True)
    bucket_sizes = np.bincount(buckets, sizes[originals])[buckets]
    order = np.lexsort([buckets, bucket_sizes])
    originals = originals[order]
    buckets = buckets[order]
    is_oversized = bucket_sizes[order] > sort_step
    run_starts, n_passages = runs(
        buckets, is_oversized * (lengths_to_offsets(sizes[originals])[:-1] // sort_step)
    )
    for batch in iter_chunk_slices(
        np.add.reduceat(sizes[originals], run_starts), sort_step
    ):
        bounds = lengths_to_offsets(n_passages[batch])
        rows = slice(run_starts[batch.start], run_starts[batch.start] + bounds[-1])
        release_memory()
        yield from _find_bucket_duplicates(
            _flag_split_passages(passages.take(originals[rows]), is_oversized[rows]),
            bounds,
            min_bytes,
        )


def _find_bucket_duplicates(
    passages: pa.Table, bucket_bounds: np.ndarray, min_bytes: int
) -> Iterator[pa.Table]:
    """Yield spans for windows with an earlier duplicate in their bucket, then the leaders of split buckets."""
    data, offsets = flat_bytes(passages["bytes"])
    rows = np.arange(len(passages), dtype=np.int32).repeat(np.diff(offsets))
    suffixes = suffix_arrays(data, offsets[bucket_bounds])
    suffixes = suffixes[suffixes + min_bytes <= offsets[1:][rows[suffixes]]]

    windows = sliding_window_view(data, min_bytes).view(f"S{min_bytes}")[:, 0]
    is_duplicate = _has_earlier_duplicate(
        windows, suffixes, passages["doc_id"].to_numpy()[rows[suffixes]]
    )

    duplicates = np.sort(suffixes[is_duplicate])
    run_starts, n_windows = runs(duplicates - np.arange(len(duplicates)))
    duplicates = duplicates[run_starts]
    leaders = suffixes[~is_duplicate & passages["is_split"].to_numpy()[rows[suffixes]]]
    shifts = passages["start"].to_numpy() - offsets[:-1]
    yield _build_removal_spans(
        passages,
        rows[duplicates],
        duplicates + shifts[rows[duplicates]],
        n_windows + min_bytes - 1,
    )
    for chunk_start in range(0, len(leaders), _SCAN_STEP):
        chunk = leaders[chunk_start : chunk_start + _SCAN_STEP]
        yield _build_leader_spans(
            passages, rows[chunk], chunk + shifts[rows[chunk]], windows[chunk]
        )


def _has_earlier_duplicate(
    windows: np.ndarray, suffixes: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Flag each sorted suffix whose window also occurs under a smaller id. Compares in chunks to limit memory use."""
    is_run_start = np.ones(len(suffixes), bool)
    for chunk_start in range(1, len(suffixes), _SCAN_STEP):
        chunk = windows[suffixes[chunk_start - 1 : chunk_start + _SCAN_STEP]]
        is_run_start[chunk_start : chunk_start + _SCAN_STEP] = chunk[1:] != chunk[:-1]
    (starts,) = is_run_start.nonzero()
    return doc_ids > np.minimum.reduceat(doc_ids, starts).repeat(
        np.diff(starts, append=len(suffixes))
    )


def _merge_leaders(marks: DataFrame) -> DataFrame:
    """Return all removal spans, including leaders with an earlier duplicate in another part of a split bucket."""
    is_confirmed = isnull("leader")
    window_spec = Window.partitionBy(
        "leader", when(is_confirmed, xxhash64("block", "spans"))
    )
    candidates = marks.withColumn("earliest", F.min("doc_id").over(window_spec))
    removals = candidates.filter(is_confirmed | (col("doc_id") > col("earliest")))
    return removals.select("block", inline("spans"))


def _remove_spans(block: pa.Table, marks: pa.Table) -> pa.Table:
    data, offsets = flat_bytes(block["text"])
    marks = marks.sort_by("start")
    starts = marks["start"].to_numpy()
    max_ends = np.maximum.accumulate(marks["end"].to_numpy())
    rows = find_segment_indices(offsets, starts)
    run_starts, n_spans = runs(rows, np.cumsum(starts > np.roll(max_ends, 1)))
    rows = rows[run_starts]
    starts = starts[run_starts]
    ends = max_ends[run_starts + n_spans - 1]

    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    keep_mask = (np.arange(len(bounds) - 1) % 2 == 0).repeat(np.diff(bounds))
    span_offsets = rows.searchsorted(np.arange(len(offsets)))
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": _span_lists(
                starts - offsets[rows], ends - offsets[rows], span_offsets
            ),
            "kept": binary_column(
                data[keep_mask],
                offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )
