"""Fold assignment, class balancing and bootstrapping. All sampling hashes a key, so results are deterministic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, isnull, lit, md5

from tallyworks.functions.hashing import (
    poisson_sql,
    seeded_digest,
    uniform_draws,
    uniform_sql,
)
from tallyworks.functions.sqltext import array_of, ident
from tallyworks.operators.ordering import with_digest_index
from tallyworks.operators.reshape import repeat_rows, expand_rows
from tallyworks.runtime import collect_bounded


def assign_stratified_folds(
    df: DataFrame, key: str, n_folds: int, seed: int, strata: Sequence[str] = ()
) -> DataFrame:
    """Add ``fold``, assigning each stratum's randomly ordered rows round-robin to folds 1 to ``n_folds``."""
    indexed = with_digest_index(df, "fold", seeded_digest(key, seed), key, strata)
    return indexed.withColumn("fold", expr(f"int(fold % {n_folds} + 1)")).drop(
        "fold_all"
    )


def assign_block_folds(df: DataFrame, key: str, n_folds: int, seed: int) -> DataFrame:
    """Add ``fold``, splitting the randomly ordered rows into equal blocks. The last block takes the remainder."""
    indexed = with_digest_index(df, "fold", seeded_digest(key, seed), key)
    fold_sql = f"least(fold DIV nullif(fold_all DIV {n_folds}, 0) + 1, {n_folds})"
    return indexed.withColumn("fold", expr(f"int({fold_sql})")).drop("fold_all")


def oversample_size(size: int) -> int:
    """Return an expected sample size large enough that getting fewer than ``size`` rows is extremely unlikely."""
    return 2 * size + 50


def uniform_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer."""
    rand_sql = uniform_sql(ident(key), str(seed))
    # Prefilter so that each partition does not send its own top ``size`` rows to the task applying the limit.
    return (
        df.filter(f"{rand_sql} * {df.count()} < {oversample_size(size)}")
        .orderBy(expr(rand_sql), key)
        .limit(size)
    )


def weighted_sample(
    size: int,
    rows: np.ndarray,
    weights: np.ndarray,
    key_hashes: np.ndarray,
    draw_id: int,
) -> tuple:
    """Sample up to ``size`` rows of a block by weight, without replacement (Efraimidis and Spirakis, 2006).

    Each row with a positive weight gets a random sort key that tends to be smaller for larger weights. Returns the
    smallest keys and their rows, so ``merge_weighted_samples`` gives the same sample for any split into blocks.
    """
    has_weight = weights > 0
    sort_keys = np.log(
        -np.log(uniform_draws(key_hashes[has_weight], draw_id))
    ) - np.log(weights[has_weight])
    return merge_weighted_samples(size, (sort_keys, rows[has_weight]))


def merge_weighted_samples(size: int, *samples: tuple) -> tuple:
    """Merge per-block ``weighted_sample`` results into one sample of up to ``size`` rows."""
    sort_keys, rows = map(np.concatenate, zip(*samples))
    selected_indices = sort_keys.argsort()[:size]
    return sort_keys[selected_indices], rows[selected_indices]


def bootstrap_counts(
    df: DataFrame, key: str, factors: Sequence[int], seed: int
) -> DataFrame:
    """Return each row's count in each bootstrap sample, whose expected size is ``factor`` times the table's.

    Uses the Poisson bootstrap: independent Poisson counts approximate sampling with replacement on large
    tables, and need neither a row count nor a shuffle.
    """
    sample_exprs = [
        {
            "sample_no": str(index),
            "factor": str(factor),
            "draw": uniform_sql(ident(key), str(seed), str(index)),
        }
        for index, factor in enumerate(factors, start=1)
    ]
    when_clauses = " ".join(
        f"WHEN {factor} THEN {poisson_sql(factor, 'draw')}"
        for factor in sorted(set(factors))
    )
    draws = expand_rows(df, sample_exprs, [key])
    return draws.selectExpr(
        "sample_no", ident(key), "factor", f"CASE factor {when_clauses} END AS copies"
    )


def class_sizes(df: DataFrame) -> Counter[tuple[int, int]]:
    """Count rows by ``label`` and ``fold``."""
    counts = collect_bounded(
        df.groupBy("label", "fold").count(), "pairs of label and fold"
    )
    return Counter({(label, fold): n for label, fold, n in counts})


class _UpsamplingPlan(NamedTuple):
    """Upsampling parameters for one training split: ``n_draws`` from the ``n_rows`` of the minority ``label``.

    Rows in a class are indexed in fold order, so the held-out fold is one contiguous gap in the index.
    """

    held_out: int
    label: int
    n_rows: int
    n_draws: int
    gap_start: int
    gap: int


def _fold_starts(
    sizes: Counter[tuple[int, int]], label: int, n_folds: int
) -> list[int]:
    """Return a class's start offset for each fold from 0 to ``n_folds``, followed by the class size."""
    return list(
        accumulate((sizes[label, fold] for fold in range(n_folds + 1)), initial=0)
    )


def _plan_upsampling(
    sizes: Counter[tuple[int, int]], n_folds: int, held_out: int
) -> _UpsamplingPlan:
    offsets = [_fold_starts(sizes, label, n_folds) for label in (0, 1)]
    gaps = [sizes[label, held_out] if held_out else 0 for label in (0, 1)]
    counts = [offsets[label][-1] - gaps[label] for label in (0, 1)]
    minority = int(counts[1] <= counts[0])
    n_draws = max(counts) if counts[minority] else 0
    return _UpsamplingPlan(
        held_out,
        minority,
        counts[minority],
        n_draws,
        offsets[minority][held_out],
        gaps[minority],
    )


def _draw_counts(
    spark: SparkSession, plans: Sequence[_UpsamplingPlan], seed: int
) -> DataFrame:
    """Count how often each ``label`` and row ``number`` is sampled under each plan, omitting unsampled rows."""
    plan_exprs = [
        {name: f"{value}L" for name, value in plan._asdict().items()} for plan in plans
    ]
    counts_sql = array_of(
        (f"count_if(held_out = {plan.held_out})" for plan in plans), "bigint"
    )
    return (
        expand_rows(
            spark.range(max(plan.n_draws for plan in plans)), plan_exprs, ["id"]
        )
        .filter("id < n_draws")
        .withColumn(
            "number",
            expr(
                f"try_mod(shiftrightunsigned(xxhash64(id, held_out, {seed}), 1), n_rows)"
            ),
        )
        .groupBy("label", expr("number + if(number >= gap_start, gap, 0) AS number"))
        .agg(expr(counts_sql).alias("_drawn"))
    )


def with_balanced_copies(
    df: DataFrame, key: str, sizes: Counter[tuple[int, int]], n_folds: int, seed: int
) -> DataFrame:
    """Add ``copies``, an array of per-row repeat counts that balance the classes of the 0/1 ``label``.

    Majority rows appear once, and the minority class is sampled with replacement to exactly the same size.
    Element 0 balances all rows; element f balances those outside ``fold`` f and is 0 for rows inside it.
    ``sizes`` comes from ``class_sizes``. Draws are aggregated before the join, so even a single-row
    class causes no skew, and a class that is never sampled is not shuffled.
    """
    plans = [
        _plan_upsampling(sizes, n_folds, held_out) for held_out in range(n_folds + 1)
    ]
    offsets_0, offsets_1 = (
        array_of(map(str, _fold_starts(sizes, label, n_folds)), "bigint")
        for label in (0, 1)
    )
    is_candidate = col("label").isin({plan.label for plan in plans})
    candidates = df.select(key, "label", "fold").filter(is_candidate)
    sampled = (
        with_digest_index(
            candidates, "number", seeded_digest(key, seed), key, ["label", "fold"]
        )
        .withColumn(
            "number", expr(f"number + if(label = 0, {offsets_0}, {offsets_1})[fold]")
        )
        .join(_draw_counts(df.sparkSession, plans, seed), ["label", "number"])
    )
    count_exprs = [
        f"""CASE WHEN fold = nullif({plan.held_out}, 0) THEN 0
                 WHEN label = {plan.label} THEN coalesce(_drawn[{plan.held_out}], 0) ELSE 1 END"""
        for plan in plans
    ]
    with_counts = df.filter(is_candidate).join(
        sampled.select(key, "_drawn"), key, "left"
    )
    with_counts = with_counts.unionByName(
        df.filter(~is_candidate | isnull("label")), allowMissingColumns=True
    )
    return with_counts.withColumn("copies", expr(array_of(count_exprs, "bigint"))).drop(
        "_drawn"
    )


def upsample_minority(df: DataFrame, key: str, seed: int) -> DataFrame:
    """Upsample the minority class to balance the 0/1 ``label``, adding a randomly ordered index ``position``."""
    single_fold = df.withColumn("fold", lit(0))
    with_counts = with_balanced_copies(
        single_fold, key, class_sizes(single_fold), 0, seed
    )
    upsampled = repeat_rows(
        with_counts.withColumn("copies", col("copies")[0]), key, "copies"
    )
    indexed = with_digest_index(
        upsampled, "position", md5(concat_ws(":", lit(seed), key, "copy")), key
    )
    return indexed.select("position", *df.columns)
