"""Cross-entropy difference scoring (Moore and Lewis, 2010) with n-gram models trained on the full corpus."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, make_valid_utf8, when, xxhash64
from xxhash import xxh64_intdigest

from tallyworks.functions.hashing import splitmix64
from tallyworks.llm.arrays import (
    flat_bytes,
    lengths_to_offsets,
    iter_chunk_slices,
    runs,
)
from tallyworks.llm.blocks import Blocks, Columns, range_keys, read_totals
from tallyworks.llm.documents import text_or_empty

# N-grams are counted by hash. At this key width, about one in a million collides with another and shares its count.
_KEY_BITS = 41
_END_OF_TEXT = 0
_CHUNK_BYTES = 8 << 20

_RESULT_SCHEMA = "doc_id long, is_target boolean, n_tokens long, target_loss double, background_loss double, score double"


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    weights: Sequence[float] = (0.95, 0.3),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Score how much better a target model predicts each document than a background model does.

    The background model is trained on all of ``docs``, and the target model on those whose ``doc_id`` is in
    ``target_ids``. To target another corpus, add it to ``docs``. Tokens are lowercased words split on ASCII
    whitespace, plus an end-of-text token. Both models use the same vocabulary (every token in ``docs``), order and
    smoothing. ``weights[n]`` is the interpolation weight of the relative frequency given ``n`` words of context; the
    remainder goes to the lower-order estimate, or to the uniform distribution for unigrams. Scoring is leave-one-out:
    a document's own counts are excluded, so being in the target set gives it no advantage.

    Returns one row per input row: ``doc_id``, ``is_target``, ``n_tokens``, ``target_loss`` and ``background_loss``
    in bits per token, and their difference as ``score``. Lower scores are more similar to the target. A null or empty
    text has only the end-of-text token. Duplicate rows are each counted, target IDs are deduplicated, and a null ID
    is never in the target set. A model with no training documents is uniform. Other columns are ignored.

    Counts are never pruned, collected or broadcast. ``block_bytes`` only controls how much text a task holds at once.
    """
    if not weights or not all(0 <= weight < 1 for weight in weights):
        raise ValueError("each order needs a weight that is at least 0 and below 1")
    doc_id = col("doc_id").cast("long").alias("doc_id")
    texts = docs.select(doc_id, make_valid_utf8(text_or_empty()).alias("text"))
    # Route each target ID to its document's block as a marker row with null text, to avoid joining the texts.
    markers = (
        target_ids.select(doc_id, lit(None).cast("string").alias("text"))
        .dropna(subset="doc_id")
        .distinct()
    )
    blocks = Blocks(
        texts.union(markers),
        xxhash64("doc_id", when(isnull("doc_id"), col("text"))),
        block_bytes,
    )

    n_words = (
        texts.select("text").mapInArrow(_distinct_words, "word long").distinct().count()
    )
    models = _NgramModels(tuple(weights), n_words + 1, blocks.count)
    return blocks.apply(
        blocks.totals(models.tally, _KEY_BITS, [np.add, np.add]),
        models.score,
        _RESULT_SCHEMA,
    )


def _tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, each word's index into those hashes, and each text's word offset."""
    tokens = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxh64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
    indices = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    (empty,) = (~is_word[indices]).nonzero()
    return (
        hashes[is_word],
        (is_word.cumsum() - 1)[np.delete(indices, empty)],
        offsets - empty.searchsorted(offsets),
    )


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(
            np.diff(flat_bytes(batch["text"])[1]), _CHUNK_BYTES
        ):
            yield pa.record_batch(
                {"word": _tokenize_and_hash(batch["text"][chunk])[0].view(np.int64)}
            )


class _BlockNgrams(NamedTuple):
    """A block's documents and, for each order, the key of the n-gram ending at each token."""

    doc_ids: pa.ChunkedArray
    is_target: np.ndarray
    n_tokens: np.ndarray
    keys: np.ndarray


@dataclass(frozen=True)
class _NgramModels:
    """Counts n-grams and scores documents for both models. N-gram keys are odd; key 0 holds the total token count."""

    weights: tuple[float, ...]
    vocabulary_size: int
    n_blocks: int

    def _grams(self, block: pa.Table) -> _BlockNgrams:
        docs = block.filter(block["text"].is_valid())
        target_ids = block["doc_id"].filter(block["text"].is_null()).combine_chunks()
        hashes, indices, offsets = _tokenize_and_hash(docs["text"].combine_chunks())
        tokens = np.insert(hashes[indices], offsets[1:], _END_OF_TEXT)
        n_tokens = np.diff(offsets) + 1

        keys = np.empty((len(self.weights), len(tokens)), np.uint64)
        ngram_hashes = tokens
        for order in range(len(self.weights)):
            if order:
                history = np.roll(ngram_hashes, 1)
                history[lengths_to_offsets(n_tokens)[:-1]] = _END_OF_TEXT
                ngram_hashes = splitmix64(history + np.uint64(order)) ^ tokens
            keys[order] = range_keys(ngram_hashes, self.n_blocks, _KEY_BITS) | 1
        return _BlockNgrams(
            docs["doc_id"],
            pc.is_in(docs["doc_id"], target_ids).to_numpy(),
            n_tokens,
            keys,
        )

    def tally(self, block: pa.Table) -> Columns:
        """Return the block's n-gram keys with their counts in its target documents and in all its documents."""
        ngrams = self._grams(block)
        in_target = ngrams.is_target.repeat(ngrams.n_tokens)
        # Pack the target flag into the unused low bit so it stays with its key through the sort.
        flagged_keys = np.sort((ngrams.keys ^ ~in_target).ravel())
        starts, counts = runs(flagged_keys | 1)
        columns = (
            flagged_keys[starts] | 1,
            np.add.reduceat(flagged_keys & 1, starts),
            counts,
        )
        return [
            np.insert(column, 0, first)
            for column, first in zip(columns, (0, in_target.sum(), len(in_target)))
        ]

    def score(self, block: pa.Table, messages: pa.Table) -> pa.Table:
        doc_ids, is_target, n_tokens, keys = self._grams(block)
        indices, own_counts = _ngram_indices_and_doc_counts(keys, n_tokens)
        target_counts, background_counts = read_totals(messages, 2)
        target_loss = self._losses(
            target_counts, indices, own_counts, n_tokens, is_target
        )
        background_loss = self._losses(
            background_counts, indices, own_counts, n_tokens, np.ones_like(is_target)
        )
        return pa.table(
            {
                "doc_id": doc_ids,
                "is_target": is_target,
                "n_tokens": n_tokens,
                "target_loss": target_loss,
                "background_loss": background_loss,
                "score": target_loss - background_loss,
            }
        )

    def _losses(
        self,
        counts: np.ndarray,
        indices: np.ndarray,
        own_counts: np.ndarray,
        n_tokens: np.ndarray,
        is_train: np.ndarray,
    ) -> np.ndarray:
        """Compute each document's leave-one-out loss in bits per token. ``is_train`` marks the training documents."""
        counts = counts.astype(np.float64)
        offsets = lengths_to_offsets(n_tokens)
        is_train_token = is_train.repeat(n_tokens)
        n_other_docs = counts[indices[0, offsets[1:] - 1]] - is_train
        history_counts = (counts[0] - n_tokens * is_train).repeat(n_tokens)
        probs = np.full(offsets[-1], 1 / self.vocabulary_size)
        for weight, order_indices, order_own_counts in zip(
            self.weights, indices, own_counts
        ):
            ngram_counts = (
                counts.take(order_indices) - order_own_counts * is_train_token
            )
            probs += (
                weight
                * (history_counts > 0)
                * (ngram_counts / np.maximum(history_counts, 1) - probs)
            )
            history_counts = np.roll(ngram_counts, 1)
            history_counts[offsets[:-1]] = n_other_docs
        return -np.add.reduceat(np.log2(probs), offsets[:-1]) / n_tokens


def _ngram_indices_and_doc_counts(
    keys: np.ndarray, n_tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's index in the block's count table and its count within its own document."""
    sort_idx = keys.ravel().argsort()
    _, counts = runs(keys.ravel()[sort_idx])
    indices, own_counts = np.empty((2, *keys.shape), np.int32)
    indices.ravel()[sort_idx] = np.arange(1, len(counts) + 1, dtype=np.int32).repeat(
        counts
    )
    doc_idx = np.arange(len(n_tokens), dtype=np.int32).repeat(n_tokens)
    for order_indices, order_own_counts in zip(indices, own_counts):
        packed_keys = np.sort(
            order_indices.astype(np.int64) << 32 | np.arange(len(order_indices))
        )
        token_idx = packed_keys & 0xFFFFFFFF
        _, counts = runs(packed_keys >> 32, doc_idx[token_idx])
        order_own_counts[token_idx] = counts.repeat(counts)
    return indices, own_counts
