"""Sort-based exact deduplication that compares texts byte for byte instead of relying on a digest."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc_nulls_last,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    substring,
    xxhash64,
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

_SPLITTER_BYTES = 32
_KEEP_ORDERINGS = {"smallest": asc_nulls_last, "largest": desc_nulls_last}


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    normalize: Callable[[Column], Column] = ascii_lower,
) -> DataFrame:
    """Group rows whose full texts are equal after ``normalize``, marking the ``smallest`` or ``largest`` ID as kept.

    Returns every row without its text, adding ``keep_id``, ``group_size`` and ``kept``, which replace input columns
    of the same names. Null text is treated as empty. Exactly one row per group is kept, even if its ID is
    duplicated, and null IDs sort last.

    The normalized texts are range-partitioned on sampled boundaries, sorted with spilling and scanned once, comparing
    each text in full with the previous one. A boundary consists of a text prefix, a hash and an ID. This keeps the
    sample small and lets a common prefix or a very large duplicate group span many partitions.
    """
    if keep not in _KEEP_ORDERINGS:
        raise ValueError(f"keep must be one of {sorted(_KEEP_ORDERINGS)}")
    content = normalize(text_or_empty()).cast("binary").alias("content")
    rows = docs.select(pack_row(docs, "text", "keep_id", "group_size", "kept"), content)
    keyed = rows.withColumns(
        {"head": substring("content", 1, _SPLITTER_BYTES), "tie": xxhash64("content")}
    )
    id_order = _KEEP_ORDERINGS[keep]("row.doc_id")
    sorted_rows = (
        keyed.repartitionByRange("head", "tie", id_order)
        .sortWithinPartitions(
            "head", "tie", "content", id_order, xxhash64(col("row").cast("string"))
        )
        .select("row", monotonically_increasing_id().alias("place"), "content")
    )
    schema = (
        sorted_rows.drop("content")
        .schema.add("run", "long")
        .add("edge", "binary")
        .toNullable()
    )
    labeled = _merge_boundary_runs(
        stored(
            compact_partitions(sorted_rows.mapInArrow(_label_duplicate_runs, schema)),
            "sorted-copies",
        )
    )

    groups = labeled.groupBy("group").agg(
        min_by("row.doc_id", "place").alias("keep_id"), count("*").alias("size")
    )
    return (
        Lookup(groups.filter("size > 1"), ["group"], "size")
        .attach(labeled)
        .select(
            "row.*",
            coalesce("keep_id", "row.doc_id").alias("keep_id"),
            coalesce("size", lit(1)).alias("group_size"),
            (col("place") == col("group")).alias("kept"),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    normalize: Callable[[Column], Column] = ascii_lower,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    return select_rows_by_key(
        docs,
        find_exact_duplicates(
            docs.select("doc_id", "text", row_key()), keep, normalize
        ).filter("kept"),
    )


def _label_duplicate_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each row with the first position (``place``) in its run of equal texts.

    A partition's first and last runs may continue in other partitions, so two extra rows carry their texts in ``edge``.
    """
    first_run = last_run = None
    for batch in filter(len, batches):
        rows = batch["row"]
        positions = batch["place"].to_numpy()
        texts = batch["content"]
        if first_run is None:
            first_run = last_run = (positions[0], texts[0].as_py())
        text_changed = pc.not_equal(texts[1:], texts[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.concatenate([[texts[0].as_py() != last_run[1]], text_changed])
        run_ids = np.maximum.accumulate(np.where(is_run_start, positions, last_run[0]))
        last_run = (run_ids[-1], texts[-1].as_py())
        yield pa.record_batch(
            {
                "row": rows,
                "place": positions,
                "run": run_ids,
                "edge": pa.nulls(len(run_ids), texts.type),
            }
        )
    if first_run is not None:
        run_ids, boundary_texts = zip(first_run, last_run)
        yield pa.record_batch(
            {
                "row": rows.take([0, 0]),
                "place": pa.nulls(2, pa.int64()),
                "run": pa.array(run_ids, pa.int64()),
                "edge": pa.array(boundary_texts, texts.type),
            }
        )


def _merge_boundary_runs(labeled: DataFrame) -> DataFrame:
    """Merge runs across partitions, setting each row's ``group`` to the first global position of its text."""
    # Each partition has two boundary rows, so this table is bounded by the number of partitions.
    run_to_group = (
        labeled.filter("edge IS NOT NULL")
        .groupBy("edge")
        .agg(collect_set("run").alias("runs"))
        .select(explode("runs").alias("run"), array_min("runs").alias("group"))
    )
    rows = labeled.filter("place IS NOT NULL").join(
        broadcast(run_to_group), "run", "left"
    )
    return rows.select("row", "place", coalesce("group", "run").alias("group"))
