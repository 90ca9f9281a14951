"""Training data that is materialized once and reused across model fits.

Folds, class balancing and bootstrap samples are represented as sample weights rather than copies of the data,
so one materialized table serves every model in a cross-validation or hyperparameter search. Bootstrap weights
are derived from the row key at read time.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from threading import Lock, Semaphore
from typing import Any, Protocol

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tallyworks.functions.hashing import normal_sql, poisson_sql, uniform_sql
from tallyworks.functions.sqltext import array_of, ident
from tallyworks.models.base import FitSpec, Model, with_vector
from tallyworks.operators.blocks import Blocks, cached_blocks, map_blocks
from tallyworks.operators.sampling import class_sizes, with_balanced_copies
from tallyworks.runtime import (
    run_concurrently,
    materialize,
    get_max_concurrent_jobs,
    new_scratch_path,
    get_compute_partitions,
)

# Above this many copies, a row's bootstrap count uses the normal approximation to the Poisson distribution.
_MOST_EXACT_COPIES = 1000

# Bounds on rows per task: smaller tasks are dominated by startup overhead, and larger ones cache too much data.
_FEWEST_TASK_ROWS = 6_000
_MOST_TASK_ROWS = 250_000
# Beyond this count, prefer larger tasks to more tasks, since each returns a fixed-size partial aggregate per pass.
_ENOUGH_TASKS = 48

_BESIDE_FEATURES = ("label", "weights", "fold")


class FeatureSet(Protocol):
    """Fitted features that can be computed for any DataFrame with the required input columns."""

    @property
    def names(self) -> Sequence[str]: ...

    def column(self) -> Column:
        """Return the ``features`` array column, in the order of ``names`` and with no nulls."""


@dataclass(frozen=True)
class TrainingSet:
    """Materialized training data created by ``training_set``.

    ``frame`` contains the key, ``features``, a 0/1 ``label``, ``weights`` and ``fold``; ``blocks`` contains the
    last four. ``selections`` optionally holds the default feature indices for each held-out fold, indexed from 0,
    for fits that do not specify their own. ``memo`` caches fitted models and statistics reused across fits.
    ``turns`` is a semaphore held by each fit while it caches its own copy of the data; larger datasets get
    fewer permits.
    """

    frame: DataFrame
    blocks: Blocks
    key: str
    names: Sequence[str]
    n_folds: int
    n_bags: int
    seed: int
    highest_weights: np.ndarray
    turns: Semaphore
    selections: Sequence[tuple[int, ...]] = ()
    memo: dict[Any, Any] = field(default_factory=dict)
    _storing: Lock = field(default_factory=Lock)

    @property
    def folds(self) -> range:
        return range(1, self.n_folds + 1)

    def slot(self, fit: FitSpec) -> int:
        """Return the index in the ``weights`` array of the sample weight for ``fit``."""
        if fit.held_out > self.n_folds or fit.bag > self.n_bags:
            raise ValueError(
                f"the training set has only {self.n_folds} folds and {self.n_bags} bags"
            )
        return fit.held_out * (self.n_bags + 1) + fit.bag

    def weight(self, fit: FitSpec) -> Column:
        """Return the sample weight column for ``fit`` without computing the full ``weights`` array."""
        copies = f"copies[{fit.held_out}]"
        return expr(
            _bootstrap_count(copies, self.key, fit.held_out, fit.bag, self.seed)
            if fit.bag
            else copies
        )

    def columns(self, fit: FitSpec) -> tuple[int, ...]:
        if fit.columns is not None:
            return fit.columns
        return (
            self.selections[fit.held_out]
            if self.selections
            else tuple(range(len(self.names)))
        )

    @property
    def by_fold(self) -> DataFrame:
        """The rows without weights, written on first use and partitioned by ``fold`` for partition pruning."""
        with self._storing:
            return self._stored_folds

    @cached_property
    def _stored_folds(self) -> DataFrame:
        df = self.frame.select(self.key, "features", "label", "fold")
        path = new_scratch_path(df.sparkSession, "folds")
        df.write.partitionBy("fold").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def vectors(self, fit: FitSpec) -> DataFrame:
        """Return the rows with the features for ``fit`` in ``_vector``, preserving row order and partitioning.

        MLlib converts and validates each stored vector element three times per fit. To reduce this cost,
        cross-validation fits that use all features share vectors that are materialized on first use, in sparse
        format where that is smaller.
        """
        if not self.n_folds or self.columns(fit) != tuple(range(len(self.names))):
            return with_vector(self.frame, self.columns(fit))
        with self._storing:
            return self._stored_vectors

    @cached_property
    def _stored_vectors(self) -> DataFrame:
        dense_df = with_vector(self.frame, range(len(self.names))).withColumnRenamed(
            "_vector", "_dense"
        )
        compressed_df = VectorAssembler(
            inputCols=["_dense"], outputCol="_vector"
        ).transform(dense_df)
        return materialize(
            compressed_df.select(self.key, "label", "copies", "_vector").withMetadata(
                "_vector", {}
            )
        )

    def heaviest(self, fit: FitSpec) -> np.ndarray:
        """Return the maximum sample weight per class for ``fit``, with 0 for an absent class."""
        return self.highest_weights[self.slot(fit)]

    def fit(self, *fits: FitSpec) -> list[Model]:
        """Return one model per spec, fitting different learner types concurrently and reusing cached models."""
        pending = defaultdict(list)
        for fit in dict.fromkeys(fits):
            n_features = len(self.columns(fit))
            classes = np.flatnonzero(self.heaviest(fit)).tolist()
            if not n_features or len(classes) < 2:
                self.memo[fit] = fit.learner.stand_in(n_features, classes)
            elif fit not in self.memo:
                pending[type(fit.learner)].append(fit)
        jobs = [
            partial(learner_cls.fit_many, self, batch)
            for learner_cls, batch in pending.items()
        ]
        for batch, models in zip(
            pending.values(), run_concurrently(self.frame.sparkSession, *jobs)
        ):
            self.memo.update(zip(batch, models))
        return [self.memo[fit] for fit in fits]

    def with_columns(self, feature_indices: Sequence[int]) -> TrainingSet:
        """Return a training set with a subset of the features, sharing the same rows, weights and cache."""
        df = self.frame.withColumn(
            "features", expr(array_of(f"features[{i}]" for i in feature_indices))
        )
        blocks = self.blocks.derived(
            partial(np.take, indices=list(feature_indices), axis=1)
        )
        names = [self.names[i] for i in feature_indices]
        return replace(
            self, frame=df, blocks=blocks, names=names, selections=(), memo={}
        )

    @contextmanager
    def with_features(
        self,
        names: Sequence[str],
        transform: Callable[[np.ndarray], np.ndarray],
        source: str = "features",
    ) -> Iterator[TrainingSet]:
        """Yield a training set whose features are computed by applying ``transform`` to the SQL expression ``source``.

        Rows and weights are unchanged. Only the source is cached, regardless of the number of derived features.
        """
        df = self.frame.withColumn("features", map_blocks(transform, expr(source)))
        with cached_blocks(self.frame.selectExpr(source, *_BESIDE_FEATURES)) as blocks:
            yield replace(
                self,
                frame=df,
                blocks=blocks.derived(transform),
                names=names,
                selections=(),
                memo={},
            )


@contextmanager
def training_set(
    rows: DataFrame,
    key: str,
    features: FeatureSet,
    n_folds: int = 0,
    balanced: bool = False,
    n_bags: int = 0,
    seed: int = 0,
) -> Iterator[TrainingSet]:
    """Checkpoint and cache training data for the duration of a ``with`` block.

    ``rows`` must have a unique ``key``, a 0/1 ``label`` and, if ``n_folds`` is set, a 1-based ``fold``. If
    ``balanced``, the minority class is upsampled separately for each held-out fold, so duplicates never leak
    between training and validation. ``n_bags`` bootstrap samples are drawn from each training split. Rows are
    partitioned and sorted by key, with a partition count independent of cluster size, so MLlib's seeded
    sampling is also reproducible.
    """
    rows = materialize(rows) if n_folds else rows.withColumn("fold", lit(0))
    class_counts = class_sizes(rows)
    if balanced:
        rows = with_balanced_copies(rows, key, class_counts, n_folds, seed)
    else:
        train_indicators = [
            "1",
            *[f"int(fold != {fold})" for fold in range(1, n_folds + 1)],
        ]
        rows = rows.withColumn("copies", expr(array_of(train_indicators, "bigint")))

    n_tasks = _n_tasks(class_counts.total(), n_folds * n_bags or 1)
    n_cores = get_compute_partitions(rows.sparkSession)
    base_df = materialize(
        _repartition_and_sort(rows, key, n_tasks).select(
            key, features.column(), "label", "copies", "fold"
        )
    )
    weights = expr(_all_weights(key, n_bags, seed) if n_bags else "copies")
    weighted_df = block_df = base_df.withColumn("weights", weights)
    if n_folds and n_bags and 2 * n_tasks < n_cores:
        # Every fit waits on the bootstrap weights for all folds, so repartition to compute them on all cores.
        block_df = _repartition_and_sort(
            base_df.repartition(n_cores, key).withColumn("weights", weights),
            key,
            n_tasks,
        )

    semaphore = Semaphore(
        get_max_concurrent_jobs(rows.sparkSession, class_counts.total())
    )
    with cached_blocks(block_df.selectExpr("features", *_BESIDE_FEATURES)) as blocks:
        max_weights = np.zeros(((n_folds + 1) * (n_bags + 1), 2))
        if n_bags and class_counts:
            # Bootstrap sampling costs more than caching the blocks, so read the weights from the cached blocks.
            max_weights[:] = blocks.fold(_max_class_weights, np.maximum)
        else:
            grouped = weighted_df.selectExpr(
                "posexplode_outer(weights) AS (slot, weight)", "label"
            ).groupBy("slot", "label")
            for weight_idx, label, weight in grouped.max("weight").collect():
                max_weights[weight_idx, label] = weight
        yield TrainingSet(
            weighted_df,
            blocks,
            key,
            list(features.names),
            n_folds,
            n_bags,
            seed,
            max_weights,
            semaphore,
        )


def _repartition_and_sort(rows: DataFrame, key: str, n_partitions: int) -> DataFrame:
    return rows.repartition(n_partitions, key).sortWithinPartitions(key)


def _n_tasks(n_rows: int, n_fits: int) -> int:
    """Return the task count per fit. Concurrent fits share the cores, so each needs fewer tasks to saturate them."""
    target_tasks = min(math.ceil(n_rows / (_FEWEST_TASK_ROWS * n_fits)), _ENOUGH_TASKS)
    return max(target_tasks, math.ceil(n_rows / _MOST_TASK_ROWS), 1)


def _max_class_weights(
    matrix: np.ndarray, labels: np.ndarray, weights: np.ndarray, *_
) -> np.ndarray:
    return np.column_stack(
        [weights[labels == label].max(axis=0, initial=0) for label in (0, 1)]
    )


def _all_weights(key: str, n_bags: int, seed: int) -> str:
    """Build SQL for the ``weights`` array: each element of ``copies``, then its count in each bootstrap sample."""
    weight_sql = (
        f"if(bag = 0, n, {_bootstrap_count('n', key, 'held_out', 'bag', seed)})"
    )
    return f"flatten(transform(copies, (n, held_out) -> transform(sequence(0, {n_bags}), bag -> {weight_sql})))"


def _bootstrap_count(
    copies: str, key: str, held_out: int | str, bag: int | str, seed: int
) -> str:
    """Build SQL for a row's count in a bootstrap sample, summing one Poisson(1) draw per copy."""
    hash_inputs = (ident(key), str(held_out), str(bag), str(seed))
    poisson_draw = poisson_sql(1, "draw")
    uniform_draws = (
        f"transform(sequence(1, {copies}), copy -> {uniform_sql(*hash_inputs, 'copy')})"
    )
    return f"""CASE WHEN {copies} = 0 THEN 0L
        WHEN {copies} > {_MOST_EXACT_COPIES} THEN bigint(rint({copies} + sqrt({copies}) * {normal_sql(*hash_inputs)}))
        ELSE aggregate({uniform_draws}, 0L, (drawn, draw) -> drawn + {poisson_draw}) END"""
