"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi, Punjani and Fleet, 2012)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    greatest,
    isnull,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyworks.llm.arrays import (
    list_column,
    lengths_to_offsets,
    iter_chunk_slices,
    runs,
    spans,
)
from tallyworks.llm.components import (
    EDGE_SCHEMA,
    contract_to_stars,
    connected_components,
)
from tallyworks.llm.documents import (
    ascii_lower,
    compact_partitions,
    select_rows_by_key,
    pack_row,
    row_key,
    text_or_empty,
)
from tallyworks.operators.joins import Lookup
from tallyworks.runtime import stored

_WORD = r"[^\x20\x09-\x0D]+"
_BITS = 64
# Approximate cost of one table lookup, which requires a shuffle, measured in fingerprint comparisons.
_LOOKUP_COST = 100
_COMPARISON_BATCH_SIZE = 1 << 20

_CELL_SCHEMA = (
    "segment int, value long, members array<long>, all_set long, any_set long"
)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, cell_size: int = 256
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words`` words (or all words of a
    shorter text) is joined with spaces and hashed with XXH64 (seed 42). A fingerprint bit is set if it is set in more
    than half of those hashes, counting duplicates. Null or blank text has fingerprint 0, which is matched as usual.

    Returns every row without its text, adding its 64-bit ``fingerprint``, the group's minimum ``doc_id`` as
    ``component_id``, and the group's minimum fingerprint as ``group_fingerprint``. These replace input columns with
    the same names. Rows with null or duplicate ids are matched on text alone, and a group whose ids are all null has
    a null ``component_id``.
    """
    if shingle_words < 1 or not 0 <= max_distance < _BITS:
        raise ValueError(
            f"shingles need a word, and the distance must be from 0 to {_BITS - 1}"
        )
    words = regexp_extract_all(ascii_lower(text_or_empty()), lit(_WORD), 0).alias(
        "words"
    )
    df = docs.select(
        pack_row(docs, "text", "fingerprint", "component_id", "group_fingerprint"),
        words,
    )
    fingerprint = arrow_udf(_majority_bits, "long")(
        _shingle_hashes(col("words"), shingle_words)
    )
    df = stored(
        compact_partitions(df.select("row", fingerprint.alias("node"))), "fingerprints"
    )

    nodes = df.groupBy("node").agg(
        F.min("row.doc_id").alias("first_id"), count("*").alias("n_rows")
    )
    nodes = stored(nodes, "distinct-fingerprints")
    roots = connected_components(
        find_near_duplicate_edges(nodes.select("node"), max_distance, cell_size)
    )
    nodes = nodes.join(roots, "node", "left").withColumn(
        "parent", coalesce("parent", "node")
    )
    groups = nodes.groupBy("parent").agg(
        F.min("first_id").alias("component_id"), F.sum("n_rows").alias("size")
    )
    duplicate_nodes = (
        Lookup(groups.filter("size > 1"), ["parent"], "size")
        .attach(nodes)
        .filter("size > 1")
    )
    return (
        Lookup(duplicate_nodes.drop("first_id", "size"), ["node"], "n_rows")
        .attach(df)
        .select(
            "row.*",
            col("node").alias("fingerprint"),
            coalesce("component_id", "row.doc_id").alias("component_id"),
            coalesce("parent", "node").alias("group_fingerprint"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the full row with the smallest ``doc_id`` (nulls last) from each ``find_near_duplicates`` group."""
    groups = find_near_duplicates(
        docs.select("doc_id", "text", row_key()), shingle_words, max_distance
    )
    first_row_key = min_by(
        "row_key", struct(isnull("doc_id"), "doc_id", "row_key")
    ).alias("row_key")
    return select_rows_by_key(
        docs, groups.groupBy("group_fingerprint").agg(first_row_key)
    )


def _shingle_hashes(words: Column, length: int) -> Column:
    starts = sequence(lit(1), greatest(size(words) - length + 1, lit(1)))
    hashes = transform(
        starts, lambda start: xxhash64(array_join(F.slice(words, start, length), " "))
    )
    return when(size(words) > 0, hashes).otherwise(array(lit(0).cast("long")))


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Return the bits set in more than half of each array's hashes. Arrays must be non-empty."""
    lengths = hashes.value_lengths().to_numpy().astype(np.uint64)
    fingerprints = np.zeros(len(hashes), np.uint64)
    for chunk in iter_chunk_slices(lengths.astype(np.int64), 1 << 16):
        values = hashes[chunk].flatten().to_numpy().view(np.uint64)
        starts = lengths_to_offsets(lengths[chunk].astype(np.int64))[:-1]
        # Count two bit positions per sum, using the low and high halves of a 64-bit word.
        for bit in range(32):
            bit_counts = np.add.reduceat(values >> bit & 0x1_0000_0001, starts)
            low = 2 * (bit_counts & 0xFFFFFFFF) > lengths[chunk]
            high = 2 * (bit_counts >> 32) > lengths[chunk]
            fingerprints[chunk] |= (
                low.astype(np.uint64) | high.astype(np.uint64) << 32
            ) << bit
    return pa.array(fingerprints.view(np.int64))


class Segment(NamedTuple):
    """A range of fingerprint bits and the Hamming radius to search within it."""

    bits: range
    radius: int

    def ball_size(self) -> int:
        return sum(
            math.comb(len(self.bits), n_flips) for n_flips in range(self.radius + 1)
        )

    def flips(self) -> list[int]:
        bit_subsets = (
            bits
            for n_flips in range(self.radius + 1)
            for bits in combinations(self.bits, n_flips)
        )
        return [_mask(bits) for bits in bit_subsets]


def _mask(bits: range | tuple[int, ...]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in bits)


def build_segments(n_segments: int, max_distance: int) -> list[Segment]:
    """Build segments so that any two fingerprints within ``max_distance`` are within at least one segment's radius.

    Exceeding every radius requires at least ``max_distance + 1`` differing bits.
    """
    bounds = [_BITS * index // n_segments for index in range(n_segments + 1)]
    return [
        Segment(range(low, high), (max_distance + 1 + index) // n_segments - 1)
        for index, (low, high) in enumerate(pairwise(bounds))
    ]


def choose_segments(n_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the segmentation with the lowest estimated cost.

    Larger inputs favor fewer, wider segments, which need more lookups but produce fewer false positives.
    """

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            seg.ball_size() * (_LOOKUP_COST + n_fingerprints / 2 ** len(seg.bits))
            for seg in segments
        )

    # Near duplicates cluster, so segments narrower than those of radius 1 would produce heavily skewed keys.
    return min(
        (build_segments(n, max_distance) for n in range(1, max_distance // 2 + 2)),
        key=estimate_cost,
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    cell_size: int = 256,
    segments: list[Segment] | None = None,
) -> DataFrame:
    """Return ``EDGE_SCHEMA`` edges connecting all pairs of the distinct ``node`` fingerprints within ``max_distance``.

    Each segment's table indexes fingerprints by segment value, in cells of at most ``cell_size``, so a hot key is
    spread across tasks. Each cell probes the values in its Hamming ball. Tasks verify full distances between matched
    cells and emit star graphs instead of all pairs. The search is exact with any ``segments``.
    """
    segments = segments or choose_segments(fingerprints.count(), max_distance)
    values = array(
        *[col("node").bitwiseAND(_mask(segment.bits)) for segment in segments]
    )
    entries = fingerprints.select(posexplode(values).alias("segment", "value"), "node")
    sorted_entries = entries.repartitionByRange(*entries.columns).sortWithinPartitions(
        *entries.columns
    )
    cells = sorted_entries.mapInArrow(
        lambda batches: (_split_into_cells(batch, cell_size) for batch in batches),
        _CELL_SCHEMA,
    )
    cells = stored(cells, "segment-tables")

    flip_masks = from_json(
        lit(str([segment.flips() for segment in segments])), "array<array<long>>"
    )
    # Distance is symmetric, so a cell only probes values, and then cells, that sort at or before its own.
    probes = (
        cells.select(
            "segment",
            struct("*").alias("asker"),
            explode(flip_masks[col("segment")]).alias("flip"),
        )
        .withColumn("value", col("asker.value").bitwiseXOR(col("flip")))
        .filter("value <= asker.value")
    )
    distance_lower_bound = expr(
        "bit_count((asker.all_set & ~any_set) | (all_set & ~asker.any_set))"
    )
    is_ordered = expr("flip != 0 OR members[0] < element_at(asker.members, -1)")
    candidates = probes.join(cells, ["segment", "value"]).filter(
        (distance_lower_bound <= max_distance) & is_ordered
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_to_stars(
            edges
            for batch in batches
            for edges in _near_pairs(*batch.columns, max_distance)
        )

    pairs = candidates.select(col("asker.members").alias("askers"), "members")
    partitioned_pairs = pairs.repartition(col("askers")[0], col("members")[0])
    # Star contraction depends on input order. Sort so that a retried task writes the same shuffle output.
    return partitioned_pairs.sortWithinPartitions("askers", "members").mapInArrow(
        verify_candidates, EDGE_SCHEMA
    )


def _split_into_cells(entries: pa.RecordBatch, cell_size: int) -> pa.RecordBatch:
    segments, values, nodes = (column.to_numpy() for column in entries.columns)
    starts, sizes = runs(segments, values, np.arange(len(nodes)) // cell_size)
    return pa.record_batch(
        {
            "segment": segments[starts],
            "value": values[starts],
            "members": list_column(nodes, lengths_to_offsets(sizes)),
            "all_set": np.bitwise_and.reduceat(nodes, starts),
            "any_set": np.bitwise_or.reduceat(nodes, starts),
        }
    )


def _near_pairs(
    probes: pa.Array, members: pa.Array, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the fingerprint pairs from matched cells that are within ``max_distance``, as arrays of shape (2, n)."""
    n_probes = probes.value_lengths().to_numpy()
    n_members = members.value_lengths().to_numpy()
    probe_values = probes.flatten().to_numpy()
    member_values = members.flatten().to_numpy()
    starts = lengths_to_offsets(n_members)[:-1].repeat(n_probes)
    n_pairs = n_members.repeat(n_probes)
    for chunk in iter_chunk_slices(n_pairs, _COMPARISON_BATCH_SIZE):
        left = probe_values[chunk].repeat(n_pairs[chunk])
        right = member_values[spans(starts[chunk], n_pairs[chunk])]
        is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        yield np.stack([left[is_match], right[is_match]])
