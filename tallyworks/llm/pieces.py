"""SentencePiece encoding with sampled segmentations, and decoding."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from tallyworks.llm.arrays import (
    iter_byte_chunks,
    flat_bytes,
    list_column,
    lengths_to_offsets,
    iter_chunk_slices,
    spans,
)
from tallyworks.llm.documents import pack_row
from tallyworks.llm.lattice import Lattice, PieceTrie, Sample, sample_paths

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
# Small chunks keep the lattice in the CPU cache.
_CHUNK_BYTES = 1 << 18
_ID_BATCH_SIZE = 1 << 17
_SAMPLE_SCHEMA = "sample int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. It is serialized with each task, so executors don't need the model file."""

    # The surface form of every ID, and the IDs of normal pieces (not byte, control, unknown or unused).
    surfaces: list[bytes]
    ordinary_ids: list[int]
    byte_ids: np.ndarray
    unknown_id: int
    log_probs: np.ndarray
    leading_space: bool

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model with byte fallback. Defaults to ``DEFAULT_MODEL_FILE`` in the ``$TOKENIZER_DIR`` directory.

        Unigram model scores are log-probabilities. BPE model scores are merge ranks, which are converted to
        probabilities inversely proportional to rank (Zipf's law).
        """
        model = SentencePieceProcessor(
            model_file=path
            or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        )
        ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                "the model has no byte fallback, so it can't encode every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ordinary_ids = [
            piece
            for piece in ids
            if not any(is_special(piece) for is_special in special_checks)
        ]

        surfaces = {
            piece: model.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            for piece in ordinary_ids
        }
        surfaces |= {piece: bytes([byte]) for byte, piece in enumerate(byte_ids)}
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()

        scores = np.array([model.get_score(piece) for piece in ordinary_ids])
        if np.array_equal(scores, scores.round()):
            weights = 1 / np.sort(-scores).searchsorted(-scores, "right")
            scores = np.log(weights / weights.sum())
        log_probs = np.full(len(ids), scores.min())
        log_probs[ordinary_ids] = scores
        return cls(
            [surfaces.get(piece, b"") for piece in ids],
            ordinary_ids,
            np.array(byte_ids, np.int32),
            model.unk_id(),
            log_probs,
            model.normalize("a").startswith(_SPACE_MARK),
        )

    def trie(self, alpha: float) -> PieceTrie:
        """Build a trie for matching pieces, with their probabilities raised to the power ``alpha``."""
        pieces = {self.surfaces[piece]: piece for piece in self.ordinary_ids}
        return PieceTrie(pieces, self.byte_ids, alpha * self.log_probs)

    def decoder(self) -> Decoder:
        return Decoder(
            pa.array(self.surfaces, pa.large_binary()),
            self.unknown_id,
            " " * self.leading_space,
        )


@dataclass(frozen=True)
class Decoder:
    """Decodes piece IDs back into text."""

    surfaces: pa.Array
    unknown_id: int
    added_space: str

    def decode(self, arrays: pa.Array) -> pa.Array:
        lengths = arrays.value_lengths().fill_null(0).to_numpy()
        texts = [
            text
            for chunk in iter_chunk_slices(lengths, _ID_BATCH_SIZE)
            for text in self._spell(arrays[chunk], lengths[chunk])
        ]
        return pa.array(
            texts, pa.string(), mask=arrays.is_null().to_numpy(zero_copy_only=False)
        )

    def _spell(self, arrays: pa.Array, lengths: np.ndarray) -> list[str]:
        ids = arrays.flatten().fill_null(self.unknown_id).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id
        )
        data, offsets = flat_bytes(self.surfaces.take(valid_ids))
        texts = np.split(data, offsets[lengths_to_offsets(lengths)[1:-1]])
        return [
            str(text, "utf-8", "replace").removeprefix(self.added_space)
            for text in texts
        ]


def sample_segmentations(
    docs: DataFrame,
    model: PieceModel,
    n_samples: int = 3,
    alpha: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample ``n_samples`` segmentations of each full text without replacement, or all of them if fewer exist.

    A segmentation's probability is proportional to the product of its piece probabilities raised to ``alpha``. Texts
    are not normalized, and out-of-vocabulary characters use byte fallback, so ``decode`` restores every text exactly.

    Returns one row per sample with all input columns except ``text``, followed by ``sample`` (zero-based draw order),
    ``ids``, ``log_prob``, ``log_inclusion`` and ``round_trip``. These replace input columns with the same names.
    Weighting samples by ``exp(log_prob - log_inclusion)`` gives an unbiased estimate of a mean over all segmentations.
    ``round_trip`` indicates whether the sample decodes back to the original text. A null or empty text produces one
    sample with empty ``ids``.

    Random draws depend only on ``seed`` and ``doc_id`` (which may be null), so duplicate rows and retried tasks get
    the same samples. No shuffle is required.
    """
    if n_samples < 1:
        raise ValueError("n_samples must be positive")
    new_fields = StructType.fromDDL(_SAMPLE_SCHEMA)
    packed = docs.select(
        pack_row(docs, "text", *new_fields.names), "text", xxhash64(lit(seed), "doc_id")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, decoder = None, model.decoder()
        for batch in batches:
            trie = trie or model.trie(alpha)
            passthrough, texts, seeds = batch.columns
            for chunk, data, offsets in iter_byte_chunks(texts, _CHUNK_BYTES):
                if model.leading_space:
                    has_text = np.diff(offsets) > 0
                    data = np.insert(data, offsets[:-1][has_text], ord(" "))
                    offsets = offsets + lengths_to_offsets(has_text)
                doc_samples = sample_paths(
                    Lattice(trie, data, offsets), seeds[chunk].to_pylist(), n_samples
                )
                yield _build_sample_batch(
                    passthrough[chunk], texts[chunk], doc_samples, decoder
                )

    return packed.mapInArrow(
        encode, StructType([packed.schema["row"], *new_fields])
    ).select("row.*", *new_fields.names)


def _build_sample_batch(
    passthrough: pa.Array,
    texts: pa.Array,
    doc_samples: list[list[Sample]],
    decoder: Decoder,
) -> pa.RecordBatch:
    counts = np.array([len(samples) for samples in doc_samples])
    row_idx = np.arange(len(doc_samples)).repeat(counts)
    paths, log_probs, log_inclusions = zip(
        *(sample for samples in doc_samples for sample in samples)
    )
    ids = list_column(
        np.concatenate(paths), lengths_to_offsets([len(path) for path in paths])
    )
    return pa.record_batch(
        {
            "row": passthrough.take(row_idx),
            "sample": spans(np.zeros_like(counts), counts).astype(np.int32),
            "ids": ids,
            "log_prob": np.array(log_probs),
            "log_inclusion": np.array(log_inclusions),
            "round_trip": pc.equal(
                decoder.decode(ids), texts.fill_null("").take(row_idx)
            ),
        }
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of piece IDs to text. Returns null for a null array.

    Control IDs decode to an empty string, and null or out-of-range IDs are treated as the unknown piece. Invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    decoder = model.decoder()

    @arrow_udf("string")
    def decode_ids(arrays: pa.Array) -> pa.Array:
        return decoder.decode(arrays)

    return decode_ids(ids)
