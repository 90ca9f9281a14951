"""Language identification with a byte-level recurrent network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from tallyworks.functions.hashing import uniform_sql
from tallyworks.llm.arrays import flat_bytes, lengths_to_offsets, runs, spans
from tallyworks.llm.documents import pack_row
from tallyworks.llm.gru import PADDING, BidirectionalGRU, train
from tallyworks.operators.joins import group_sizes

UNDETERMINED = "und"

# Texts are split into consecutive sequences of this many bytes. Batch sizes are measured in sequences.
_SEQUENCE_BYTES = 96
_INFERENCE_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 48
_EXCERPT_BYTES = 1024


def has_letter() -> Column:
    """Return whether the text is non-null and contains a letter in any script."""
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier. ``languages`` lists the labels in the order of the network's classes."""

    languages: list[str]
    network: BidirectionalGRU | None

    @classmethod
    def fit(
        cls,
        labeled_docs: DataFrame,
        max_examples: int = 8192,
        n_units: int = 16,
        n_steps: int = 300,
        seed: int = 0,
    ) -> LanguageIdentifier:
        """Train a model to predict ``lang`` from ``text``, skipping rows with a null label or no letters.

        Training uses a random 1 KB excerpt from each of at most ``max_examples`` rows, balanced across languages as
        far as their row counts allow. Sampling depends only on row content, never on row order.
        If there are no usable rows, no language is learned and every prediction is ``und``.
        """
        examples = _sample_examples(labeled_docs, max_examples, seed)
        if not len(examples):
            return cls([], None)
        labels = examples["lang"].combine_chunks().dictionary_encode()
        rng = np.random.default_rng(seed)
        network = BidirectionalGRU.random(n_units, len(labels.dictionary), rng)
        batches = _training_batches(
            *flat_bytes(examples["excerpt"]), labels.indices.to_numpy(), rng
        )
        train(network, batches, np.linspace(0.04, 0.002, n_steps))
        return cls(labels.dictionary.to_pylist(), network)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its ``score`` to every row, replacing any existing columns with those names.

        Only the text is used. Per-byte language probabilities are averaged over the document and the highest mean is
        the score, so mixed-language texts score low. Ties go to the first language in code point order.
        Texts that are null or have no letters are labeled ``und`` with score 0. No shuffle is required.
        """
        languages, network = self.languages, self.network

        @arrow_udf("lang_pred string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            # Class 0 is "undetermined". It is selected only when every other class has zero probability.
            pooled = np.zeros((len(texts), 1 + len(languages)))
            if network is not None:
                pooled[:, 1:] = pooled_probabilities(network, *flat_bytes(texts))
            labels = pa.array([UNDETERMINED, *languages]).take(pooled.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [labels, pooled.max(axis=1).clip(0, 1)], ["lang_pred", "score"]
            )

        prediction = identify_language(when(has_letter(), col("text"))).alias("found")
        return docs.select(pack_row(docs, "lang_pred", "score"), prediction).select(
            "row.*", "found.*"
        )

    def accept(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``min_score`` for a learned language, leaving their columns unchanged.

        Texts without letters are always rejected. If no language was learned, all other rows are accepted.
        """
        if self.network is None:
            return docs.filter(has_letter())
        predictions = self.predict(
            docs.select(pack_row(docs).alias("document"), "text")
        )
        return predictions.filter(has_letter() & (col("score") >= min_score)).select(
            "document.*"
        )


def pooled_probabilities(
    network: BidirectionalGRU, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each text's class probabilities averaged over its bytes, or zeros for an empty text."""
    sizes = np.diff(offsets)
    n_sequences = -(-sizes // _SEQUENCE_BYTES)
    text_ids = np.arange(len(sizes)).repeat(n_sequences)
    starts = offsets[text_ids] + _SEQUENCE_BYTES * spans(
        np.zeros_like(sizes), n_sequences
    )
    sums = np.zeros((len(sizes), len(network.biases)))
    for batch_start in range(0, len(starts), _INFERENCE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
        probabilities = network.probabilities(
            _encode_sequences(data, starts[batch], offsets[text_ids[batch] + 1])
        )
        np.add.at(sums, text_ids[batch], probabilities.sum(axis=0, dtype=np.float64).T)
    return sums / np.maximum(sizes, 1)[:, None]


def _encode_sequences(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Encode one sequence per start offset as a column, lowercasing A-Z and padding past the end of its text."""
    positions = starts + np.arange(_SEQUENCE_BYTES)[:, None]
    symbols = data.take(positions, mode="clip").astype(np.int16)
    symbols[(symbols >= ord("A")) & (symbols <= ord("Z"))] += ord("a") - ord("A")
    symbols[positions >= ends] = PADDING
    return symbols


def _sample_examples(labeled_docs: DataFrame, max_examples: int, seed: int) -> pa.Table:
    """Sample at most ``max_examples`` rows of ``lang`` and ``excerpt``, stratified and sorted by language."""
    rows = labeled_docs.filter(isnotnull("lang") & has_letter()).select(
        col("lang").cast("string").alias("lang"),
        col("text").cast("binary").alias("text"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    )
    start = pmod("draw", greatest(length("text") - _EXCERPT_BYTES + 1, lit(1))) + 1
    lang_counts = group_sizes(rows, ["lang"], "n_rows")
    # A uniform value scaled by the language's row count estimates the row's rank within that language.
    ranked = lang_counts.attach(rows).select(
        (expr(uniform_sql("draw")) * col("n_rows")).alias("rank"),
        "lang",
        substring("text", start.cast("int"), lit(_EXCERPT_BYTES)).alias("excerpt"),
    )
    quota = _per_language_quota(
        np.sort(lang_counts.table.select("n_rows").toArrow()["n_rows"]), max_examples
    )
    sampled = (
        ranked.filter(col("rank") <= quota).orderBy(*ranked.columns).limit(max_examples)
    )
    return sampled.toArrow().sort_by([("lang", "ascending"), ("rank", "ascending")])


def _per_language_quota(sorted_sizes: np.ndarray, total: int) -> float:
    """Compute the per-language cap that yields ``total`` rows when languages below the cap contribute all rows."""
    quotas = (total - lengths_to_offsets(sorted_sizes)[:-1]) / np.arange(
        len(sorted_sizes), 0, -1
    )
    return float(quotas.max(initial=0))


def _training_batches(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield class-balanced batches of random sequences from texts sorted by label.

    Some sequences are truncated to simulate short texts.
    """
    class_starts, class_sizes = runs(labels)
    while True:
        batch_labels = rng.integers(len(class_starts), size=_TRAINING_BATCH_SIZE)
        text_ids = class_starts[batch_labels] + rng.integers(class_sizes[batch_labels])
        ends = offsets[text_ids + 1]
        starts = rng.integers(
            offsets[text_ids],
            np.maximum(ends - _SEQUENCE_BYTES, offsets[text_ids]),
            endpoint=True,
        )
        lengths = rng.integers(4, 4 * _SEQUENCE_BYTES, size=len(text_ids))
        yield _encode_sequences(
            data, starts, np.minimum(ends, starts + lengths)
        ), batch_labels
