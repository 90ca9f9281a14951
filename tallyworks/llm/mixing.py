"""Mix sources to target weights using Poisson resampling. No Python code runs on executors."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    log,
    map_from_arrays,
    octet_length,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tallyworks.functions.hashing import uniform_sql
from tallyworks.functions.sqltext import ident
from tallyworks.llm.documents import text_or_empty
from tallyworks.operators.joins import Lookup
from tallyworks.runtime import get_shuffle_partitions, stored

# Truncate the distribution at this many standard deviations, plus as many copies, from the mean. Counts beyond that
# are too improbable for any uniform draw to select.
_DEVIATIONS = 10
# Each source row holds a CDF table, so the broadcast threshold is lower than for plain lookup rows.
_BROADCAST_SOURCES = 50_000
_ADDED_COLUMNS = ("rate", "n_copies", "copy", "shuffle_key")


def source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 1.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return each ``source`` with its ``size``, its ``target_share`` of the mix and the sampling ``rate`` to reach it.

    Shares are ``weights`` normalized to sum to 1 over the sources present; unlisted sources get 0. Without weights,
    shares are proportional to ``size ** (1 / temperature)``, so a temperature above 1 upsamples small sources. The mix
    is ``epochs`` times the input size. Null is treated as its own source. ``size`` defaults to the text's length in
    UTF-8 bytes (0 for null) plus one for end-of-text. A source with zero or null size gets a share of 0.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and epochs and weights finite and not negative"
        )
    size = octet_length(text_or_empty()) + 1 if size is None else size
    by_source = docs.select(
        col("source").cast("string").alias("source"), size.alias("size")
    ).groupBy("source")
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    weighted = by_source.agg(F.sum("size").alias("size")).withColumn(
        "weight", when(col("size") > 0, weight)
    )
    weighted = stored(weighted, "source-sizes")
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = coalesce(col("weight") / (total_weight or 1.0), lit(0.0))
    rate = when(
        share > 0, share * epochs * float(total_size or 0) / col("size")
    ).otherwise(0.0)
    return weighted.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, copies_per_task: int = 1000
) -> DataFrame:
    """Replicate each document Poisson(rate) times using its source's rate, and randomize the global row order.

    ``rates`` is the output of ``source_rates``. Rows keep their columns and gain ``rate``, ``n_copies``, ``copy``
    (zero-based) and ``shuffle_key``, which orders rows across and within partitions. These replace any columns with
    the same names. Random draws are hashes of the seed, ``doc_id`` and text (nulls allowed), so results are
    deterministic across reruns and task retries, and duplicate rows get the same count. If a source's rate exceeds
    ``copies_per_task``, replication is spread across multiple tasks without changing the result.
    """
    rates = rates.filter("rate > 0")
    input_cols = [name for name in docs.columns if name.lower() not in _ADDED_COLUMNS]
    # Use temporary positional aliases rather than a struct: Spark can't prune struct fields through two generators.
    keyed_docs = docs.select(
        *[col(ident(name)).alias(f"_{i}") for i, name in enumerate(input_cols)],
        _source_key(),
        xxhash64(lit(seed), "doc_id", text_or_empty()).alias("identity"),
    )
    with_copy_counts = (
        Lookup(_poisson_tables(rates), ["source_key"], "size", _BROADCAST_SOURCES)
        .attach(keyed_docs)
        .withColumn("draw", expr(uniform_sql("identity")))
        .withColumn(
            "n_copies", expr("fewest + size(filter(cumulative, p -> p < draw))")
        )
    )
    batches = with_copy_counts.withColumn(
        "first",
        expr(
            f"explode(if(n_copies > 0, sequence(0, n_copies - 1, {copies_per_task}), NULL))"
        ),
    )
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    if not rates.filter(col("rate") > copies_per_task).isEmpty():
        batches = batches.repartition(n_partitions, "identity", "first")
    copies = batches.withColumn(
        "copy",
        expr(
            f"explode(sequence(first, least(first + {copies_per_task}, n_copies) - 1))"
        ),
    ).withColumn("shuffle_key", expr(uniform_sql("identity", "copy")))

    # Keys are uniformly distributed, so equal-width ranges give balanced partitions without a sampling pass.
    partitioned = copies.repartitionById(
        n_partitions, (col("shuffle_key") * n_partitions).cast("int")
    )
    restored_cols = [col(f"_{i}").alias(name) for i, name in enumerate(input_cols)]
    return partitioned.sortWithinPartitions("shuffle_key").select(
        *restored_cols, *_ADDED_COLUMNS
    )


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    lookup = map_from_arrays(
        lit([*named]).cast("array<string>"),
        lit([*named.values()]).cast("array<double>"),
    )
    return when(isnull("source"), float(weights.get(None, 0))).otherwise(
        try_element_at(lookup, "source")
    )


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("source_key")


def _poisson_tables(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF table, ``cumulative``, for counts starting at ``fewest``.

    Probabilities are computed from the ratios of consecutive terms and then normalized, so large rates don't overflow.
    """
    margin = _DEVIATIONS * (sqrt("rate") + 1)
    counts = sequence(
        greatest(floor(col("rate") - margin), lit(0)), ceil(col("rate") + margin)
    )
    source_window = Window.partitionBy("source_key")
    cumulative_window = source_window.orderBy("count")
    log_ratio = when(col("count") > 0, log(col("rate") / col("count"))).otherwise(0.0)
    return (
        rates.select(_source_key(), "size", "rate", explode(counts).alias("count"))
        .withColumn("mass", exp(F.sum(log_ratio).over(cumulative_window)))
        .withColumn(
            "cumulative",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source_key", "size", "rate")
        .agg(
            F.min("count").alias("fewest"),
            sort_array(collect_list("cumulative")).alias("cumulative"),
        )
    )
