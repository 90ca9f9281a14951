"""Logistic regression on document token counts. See ``models.text`` for the document schema.

Every training token gets its own weights, with no cap on vocabulary size. MLlib's solver holds all weights on one
machine and needs about 200 passes when most words are rare. Here each term has a state row with its recent weights
and gradients, and vector-free L-BFGS uses only their inner products (Chen, Wang and Zhou, 2014). It converges in
about 30 passes.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, exp, expr, lit

from tallyworks.errors import ConvergenceError
from tallyworks.functions.sqltext import array_of
from tallyworks.models.text import class_documents, with_best_class
from tallyworks.operators.blocks import (
    COLLECTED_BYTES,
    PartitionedArrays,
    cached_blocks,
)
from tallyworks.operators.joins import Lookup
from tallyworks.runtime import (
    run_concurrently,
    materialize,
    get_compute_partitions,
    small_frame,
)

# A document's terms are the 64-bit hashes of its tokens, plus the hash of null for the intercept.
_TERMS = "sort_array(transform(array_append(tokens, string(NULL)), token -> xxhash64(token)))"
_IS_PENALISED = "term != xxhash64(string(NULL))"

# L-BFGS history size. A term's state holds its step scale, this many recent iterates, and the gradient at each.
_SLOTS = 12

# Target task sizes: terms per state shard, and tokens per document partition once all cores are in use.
_SHARD_TERMS = 20_000
_PART_TOKENS = 10_000_000

Evaluate = Callable[[int, np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class WordLogistic:
    """A logistic regression model stored as a lookup table of per-class ``weights`` for each ``term``."""

    classes: Sequence[int]
    weights: Lookup

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        tolerance: float = 1e-4,
        max_passes: int = 1000,
        broadcast_terms: int = 100_000,
    ) -> WordLogistic:
        """Minimise the total log loss plus half the sum of squared weights. Intercepts are not penalised.

        The model is broadcast if it has at most ``broadcast_terms`` terms and its gradient is small enough to collect
        on every pass. Otherwise it is sharded across the executors. Both strategies take the same optimisation steps.
        Raises ``ConvergenceError`` if the fit has not converged after ``max_passes`` passes.
        """
        spark = training_df.sparkSession
        counts = (
            training_df.selectExpr(f"explode_outer({_TERMS}) AS term")
            .groupBy("term")
            .count()
        )
        documents, terms = run_concurrently(
            spark, partial(class_documents, training_df), partial(materialize, counts)
        )
        classes = list(documents)
        # A binary model has one weight vector, the difference of the two class vectors. Double the penalty to match it.
        terms = terms.withColumn(
            "penalty",
            expr(f"double({_IS_PENALISED}) * {2 if len(classes) == 2 else 1}"),
        )
        minimize = partial(_minimize, tolerance=tolerance, max_passes=max_passes)
        to_lookup = partial(_weight_lookup, limit=broadcast_terms)
        if len(classes) < 2:
            return cls(
                classes,
                to_lookup(
                    terms.withColumn("weights", array_repeat(lit(0.0), len(classes)))
                ),
            )
        if terms.count() <= min(
            broadcast_terms, COLLECTED_BYTES // (8 * (1 + len(classes)))
        ):
            return cls(
                classes,
                to_lookup(_fit_by_broadcast(training_df, terms, classes, minimize)),
            )
        return cls(
            classes, _fit_in_shards(training_df, terms, classes, minimize, to_lookup)
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``prediction`` and ``probability``. A model fitted on no data returns no rows."""
        cells = documents.selectExpr(
            "doc_id", "label", "copies", f"explode_outer({_TERMS}) AS term", "1 AS n"
        )
        scored = _with_log_probabilities(self.weights.attach(cells), len(self.classes))
        predictions = with_best_class(
            scored, "log_chances", self.classes, "probability"
        ).dropna(subset="prediction")
        return predictions.withColumn("probability", exp("probability"))


def _weight_lookup(terms: DataFrame, limit: int) -> Lookup:
    return Lookup(terms.select("term", "count", "weights"), ["term"], "count", limit)


def _with_log_probabilities(cells: DataFrame, n_classes: int) -> DataFrame:
    """Aggregate weighted document-term matrix entries into per-document log probabilities (``log_chances``)."""
    margins = array_of(f"sum(n * weights[{i}])" for i in range(n_classes))
    return (
        cells.groupBy("doc_id", "label", "copies")
        .agg(expr(margins).alias("margins"))
        .withColumn(
            "margins", expr("transform(margins, margin -> margin - array_max(margins))")
        )
        .withColumn(
            "log_total",
            expr("ln(aggregate(margins, 0D, (total, margin) -> total + exp(margin)))"),
        )
        .withColumn(
            "log_chances", expr("transform(margins, margin -> margin - log_total)")
        )
        .drop("margins", "log_total")
    )


def _fit_by_broadcast(
    df: DataFrame, terms: DataFrame, classes: Sequence[int], minimize: Callable
) -> DataFrame:
    hashes, counts, penalties = (
        column.to_numpy() for column in terms.toArrow().sort_by("term").columns
    )
    states = np.zeros((len(hashes), 1 + 2 * _SLOTS * len(classes)))
    count_terms = partial(_count_terms, classes, hashes)
    with cached_blocks(df.selectExpr(_TERMS, "label", "copies"), count_terms) as blocks:

        def evaluate(slot: int, coeffs: np.ndarray) -> tuple[float, np.ndarray]:
            weights = _combine_vectors(coeffs, states)
            loss, derivatives = blocks.fold(
                partial(_derivatives, weights), summary_bytes=2 * weights.nbytes
            )
            _update_history(slot, states, weights, derivatives, penalties)
            penalty, gram = _penalty_and_inner_products(states, weights, penalties)
            return loss + penalty, gram

        weights = _combine_vectors(minimize(evaluate), states)
    rows = zip(hashes.tolist(), counts.tolist(), weights.tolist())
    return small_frame(
        df.sparkSession, rows, "term bigint, count bigint, weights array<double>"
    )


def _count_terms(
    classes: Sequence[int],
    hashes: np.ndarray,
    documents: pa.Array,
    labels: pa.Array,
    copies: pa.Array,
) -> tuple:
    """Build a block: a COO document-term matrix over the sorted ``hashes``, then each row's class index and copies."""
    rows = documents.value_parent_indices().to_numpy()
    columns = hashes.searchsorted(documents.flatten())
    flat_indices, counts = np.unique(rows * len(hashes) + columns, return_counts=True)
    matrix = [
        array.astype(np.int32)
        for array in (*np.divmod(flat_indices, len(hashes)), counts)
    ]
    return *matrix, np.searchsorted(classes, labels.to_numpy()), copies.to_numpy()


def _derivatives(weights: np.ndarray, *block: np.ndarray) -> tuple[float, np.ndarray]:
    """Compute a block's contribution to the log loss and to each term's mean curvature and gradient."""
    rows, columns, counts, targets, copies = block
    margins = np.stack(
        [
            np.bincount(rows, counts * class_weights[columns])
            for class_weights in weights.T
        ]
    )
    log_probs = margins - np.logaddexp.reduce(margins)
    probs = np.exp(log_probs)
    is_target = np.arange(len(margins))[:, None] == targets

    def sum_by_term(row_values: np.ndarray, factor: np.ndarray) -> np.ndarray:
        return np.bincount(columns, factor * (copies * row_values)[rows], len(weights))

    curvature = sum_by_term(
        (probs * (1 - probs)).mean(axis=0), counts.astype(float) ** 2
    )
    gradients = [sum_by_term(residuals, counts) for residuals in probs - is_target]
    return -(copies * log_probs * is_target).sum(), np.column_stack(
        [curvature, *gradients]
    )


class _PassResult(NamedTuple):
    """The result of one pass for a shard. ``share`` is its contribution to the objective and the Gram matrix."""

    slot: int
    weights: np.ndarray
    derivatives: np.ndarray
    share: tuple[float, np.ndarray]


class _Shard(NamedTuple):
    """The terms in one hash range. ``routes`` maps each document partition to the indices of the terms it uses."""

    hashes: np.ndarray
    penalties: np.ndarray
    routes: dict[int, np.ndarray]
    n_classes: int

    def states(self, passes: Iterable[_PassResult]) -> np.ndarray:
        states = np.zeros((len(self.hashes), 1 + 2 * _SLOTS * self.n_classes))
        for slot, weights, derivatives, _ in passes:
            _update_history(slot, states, weights, derivatives, self.penalties)
        return states

    def next_pass(
        self,
        slot: int,
        coeffs: np.ndarray,
        states: np.ndarray,
        partials: Iterable[tuple],
    ) -> _PassResult:
        """Sum the partial losses and derivatives in partition order, so floating-point rounding is deterministic."""
        weights = _combine_vectors(coeffs, states)
        loss = 0.0
        derivatives = np.zeros((len(states), 1 + self.n_classes))
        for partition_id, partial_loss, partial_derivatives in sorted(partials):
            loss += partial_loss
            derivatives[self.routes[partition_id]] += partial_derivatives
        _update_history(slot, states, weights, derivatives, self.penalties)
        penalty, gram = _penalty_and_inner_products(states, weights, self.penalties)
        return _PassResult(slot, weights, derivatives, (loss + penalty, gram))


def _split_by_shard(
    hashes: np.ndarray, values: np.ndarray, n_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Split ``values``, which must be aligned with the sorted ``hashes``, into (shard ID, slice) pairs."""
    bounds = np.array(
        [2**64 * shard_id // n_shards - 2**63 for shard_id in range(1, n_shards)],
        np.int64,
    )
    return enumerate(np.split(values, hashes.searchsorted(bounds)))


def _fit_in_shards(
    df: DataFrame,
    terms: DataFrame,
    classes: Sequence[int],
    minimize: Callable,
    to_lookup: Callable,
) -> Lookup:
    """Fit a model sharded by term. Each pass shuffles weights to the document partitions and derivatives back."""
    totals = terms.selectExpr(
        "count(*)", "sum(count)", "max(penalty)", "min_by(term, penalty)"
    ).first()
    n_terms, n_tokens, penalty, intercept_hash = totals
    n_shards = math.ceil(n_terms / _SHARD_TERMS)
    n_partitions = max(
        math.ceil(n_tokens / _PART_TOKENS), get_compute_partitions(df.sparkSession)
    )

    def build_block(documents: pa.Array, *other_columns: pa.Array) -> tuple:
        hashes = np.sort(documents.flatten().unique())
        return hashes, _count_terms(classes, hashes, documents, *other_columns)

    def request_terms(partition_id: int, blocks: Iterator[tuple]) -> Iterator[tuple]:
        hashes = reduce(
            np.union1d,
            (block_hashes for block_hashes, _ in blocks),
            np.zeros(0, np.int64),
        )
        return (
            (i, (partition_id, chunk))
            for i, chunk in _split_by_shard(hashes, hashes, n_shards)
            if len(hashes)
        )

    def build_shard(_: int, requests: Iterator[tuple]) -> Iterator[_Shard]:
        if hashes_by_partition := dict(requests):
            hashes = np.unique(np.concatenate(list(hashes_by_partition.values())))
            routes = {
                partition_id: hashes.searchsorted(chunk)
                for partition_id, chunk in hashes_by_partition.items()
            }
            yield _Shard(
                hashes, penalty * (hashes != intercept_hash), routes, len(classes)
            )

    def compute_derivatives(
        partition_id: int, items: Iterator[tuple]
    ) -> Iterator[tuple]:
        if messages := sorted(islice(items, n_shards)):
            _, hashes, weights = zip(*messages)
            hashes = np.concatenate(hashes)
            weights = np.concatenate(weights)
            loss = 0.0
            derivatives = np.zeros((len(hashes), 1 + len(classes)))
            for block_hashes, block in items:
                indices = hashes.searchsorted(block_hashes)
                block_loss, block_derivatives = _derivatives(weights[indices], *block)
                loss += block_loss
                derivatives[indices] += block_derivatives
            for shard_id, shard_derivatives in _split_by_shard(
                hashes, derivatives, n_shards
            ):
                yield shard_id, (
                    partition_id,
                    0.0 if shard_id else loss,
                    shard_derivatives,
                )

    doc_blocks = PartitionedArrays.blocks(
        df.selectExpr(_TERMS, "label", "copies"), build_block, n_partitions
    ).keep()
    shards = doc_blocks.send(request_terms, n_shards).map(build_shard).keep()
    # Each pass stores only the history slot it fills. The latest pass must come last because it sets the step scale.
    passes: dict[int, PartitionedArrays] = {}

    def evaluate(slot: int, coeffs: np.ndarray) -> tuple[float, np.ndarray]:
        n_passes = len(passes)

        def scatter_weights(shard_id: int, items: Iterator) -> Iterator[tuple]:
            if shard := next(items, None):
                weights = _combine_vectors(coeffs, shard.states(items))
                for partition_id, indices in shard.routes.items():
                    yield partition_id, (
                        shard_id,
                        shard.hashes[indices],
                        weights[indices],
                    )

        def aggregate_partials(_: int, items: Iterator) -> Iterator[_PassResult]:
            if shard := next(items, None):
                yield shard.next_pass(
                    slot, coeffs, shard.states(islice(items, n_passes)), items
                )

        weights = shards.followed_by(*passes.values()).send(
            scatter_weights, n_partitions
        )
        partials = weights.followed_by(doc_blocks).send(compute_derivatives, n_shards)
        latest_pass = (
            shards.followed_by(*passes.values(), partials)
            .map(aggregate_partials)
            .keep()
        )
        objective, gram = latest_pass.fold(lambda result: result.share)
        if slot in passes:
            passes.pop(slot).release()
        passes[slot] = latest_pass
        return objective, gram

    def to_weight_rows(coeffs: np.ndarray, _: int, items: Iterator) -> Iterator[tuple]:
        if shard := next(items, None):
            yield from zip(
                shard.hashes.tolist(),
                _combine_vectors(coeffs, shard.states(items)).tolist(),
            )

    try:
        # A job checkpoints only the last marked RDD in its lineage, so materialise each one separately first.
        for dataset in (doc_blocks, shards):
            dataset.fold(len)
        to_fitted_rows = partial(to_weight_rows, minimize(evaluate))
        fitted = (
            shards.followed_by(*passes.values())
            .map(to_fitted_rows)
            .to_frame("term bigint, weights array<double>")
        )
        return to_lookup(terms.join(fitted.hint("merge"), "term"))
    finally:
        for dataset in (doc_blocks, shards, *passes.values()):
            dataset.release()


def _history_view(states: np.ndarray) -> np.ndarray:
    """Return a view of each term's iterates followed by its gradients, with classes on the last axis."""
    return states[:, 1:].reshape(
        len(states), 2 * _SLOTS, states.shape[1] // (2 * _SLOTS)
    )


def _vectors(states: np.ndarray) -> np.ndarray:
    """Return the basis vectors (iterates, gradients and scaled gradients), each indexed by term and class."""
    history = _history_view(states).swapaxes(0, 1)
    return np.concatenate([history, history[_SLOTS:] * states[:, :1]])


def _combine_vectors(coeffs: np.ndarray, states: np.ndarray) -> np.ndarray:
    return np.einsum("v,vtc->tc", coeffs, _vectors(states))


def _update_history(
    slot: int,
    states: np.ndarray,
    weights: np.ndarray,
    derivatives: np.ndarray,
    penalties: np.ndarray,
) -> None:
    history = _history_view(states)
    history[:, slot], history[:, _SLOTS + slot] = (
        weights,
        derivatives[:, 1:] + penalties[:, None] * weights,
    )
    # Co-occurring terms share curvature, so damp each term's step by only a fraction of its own curvature.
    states[:, 0] = 1 / (1 + derivatives[:, 0] / 10)


def _penalty_and_inner_products(
    states: np.ndarray, weights: np.ndarray, penalties: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute these terms' contribution to the L2 penalty and to the Gram matrix of the basis vectors."""
    vectors = _vectors(states).reshape(3 * _SLOTS, -1)
    return (penalties[:, None] * weights**2).sum() / 2, vectors @ vectors.T


def _minimize(evaluate: Evaluate, tolerance: float, max_passes: int) -> np.ndarray:
    """Run L-BFGS (Nocedal, 1980), representing each vector by its coefficients over the ``_vectors`` basis.

    ``evaluate`` stores an iterate in a history slot and returns its objective value and the Gram matrix of the basis.
    The search stops once the next step's predicted decrease, relative to the objective, is within ``tolerance``.
    """
    iterates, gradients, _ = np.eye(3 * _SLOTS).reshape(3, _SLOTS, -1)
    precondition = partial(np.roll, shift=_SLOTS)
    accepted: deque[int] = deque(maxlen=_SLOTS - 1)
    slot = 0
    coeffs = np.zeros(3 * _SLOTS)
    best_objective = np.inf
    for _ in range(max_passes):
        objective, gram = evaluate(slot, coeffs)
        if objective > best_objective:
            coeffs = (2 * iterates[accepted[-1]] + iterates[slot]) / 3
            continue
        accepted.append(slot)
        history = [
            (iterates[new] - iterates[old], gradients[new] - gradients[old])
            for old, new in pairwise(accepted)
        ]

        direction, alphas = gradients[slot], []
        for s, y in reversed(history):
            alphas.append(s @ gram @ direction / (s @ gram @ y))
            direction = direction - alphas[-1] * y
        if history:
            s, y = history[-1]
            direction = (
                precondition(direction) * (s @ gram @ y) / (y @ gram @ precondition(y))
            )
        else:
            direction = precondition(direction) / max(
                np.sqrt(direction @ gram @ precondition(direction)), 1
            )
        for (s, y), alpha in zip(history, reversed(alphas)):
            direction = direction + s * (alpha - y @ gram @ direction / (s @ gram @ y))

        # Rely on the predicted decrease only once the history is full, unless the decrease is negligible.
        if gradients[slot] @ gram @ direction <= objective * (
            tolerance if len(accepted) == accepted.maxlen else 1e-10
        ):
            return iterates[slot]
        slot, coeffs, best_objective = (
            (slot + 1) % _SLOTS,
            iterates[slot] - direction,
            objective,
        )
    raise ConvergenceError(f"the word model did not settle within {max_passes} passes")
