"""Detect license notices in documents using MinHash LSH for candidate retrieval and exact containment to verify."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, arrow_udf, col, sort_array
from pyspark.sql.pandas.types import from_arrow_type

from tallyworks.errors import SizeLimitError
from tallyworks.functions.hashing import splitmix64
from tallyworks.llm.arrays import (
    binary_column,
    iter_byte_chunks,
    flat_bytes,
    lengths_to_offsets,
    find_segment_indices,
    iter_chunk_slices,
    runs,
    spans,
)
from tallyworks.llm.license_notices import NOTICES

# Templates are shipped to every task. At this limit, three word IDs still fit in one 64-bit shingle code.
MAX_TEMPLATE_WORDS = 1 << 21

_SHINGLE_WORDS = 3
_ROWS_PER_BAND = 2
_CHUNK_BYTES = 2 << 20
_HASH_BATCH_SIZE = 1 << 18

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = NOTICES,
    min_containment: float = 0.8,
    recall: float = 0.9999,
) -> DataFrame:
    """Add ``matches`` and their sorted, distinct ``licenses`` to each row, replacing any columns with those names.

    ``templates`` maps each license to its texts, which must have at least three words. Texts are compared as
    three-word shingles, ignoring punctuation, whitespace and ASCII case. A template matches a document window that
    contains at least ``min_containment`` of its shingles. Windows are two to four times the template length and
    overlap by half, so every notice fits entirely in one window, which is retrieved with probability at least
    ``recall``. Each match has the ``license``, the exact ``containment`` and the byte offsets ``start`` and ``end``.
    When matches mostly overlap, the one with the highest count of matched minus missing shingles is kept, with ties
    broken by license name.

    Texts are scanned in full, row by row, without a shuffle. Null or empty texts have no matches.
    """
    if not 0 < min_containment <= 1 or not 0 < recall < 1:
        raise ValueError(
            "containment must be above 0 and at most 1, and recall between 0 and 1"
        )
    index = TemplateIndex(templates, min_containment, recall)

    @arrow_udf(from_arrow_type(pa.list_(_MATCH_TYPE)))
    def scan(texts: pa.Array) -> pa.Array:
        chunk_results = [
            index.scan(data, offsets)
            for _, data, offsets in iter_byte_chunks(texts, _CHUNK_BYTES)
        ]
        return pa.array(
            [matches for chunk in chunk_results for matches in chunk],
            pa.list_(_MATCH_TYPE),
        )

    scanned = docs.withColumn("matches", scan("text"))
    return scanned.withColumn(
        "licenses", sort_array(array_distinct(col("matches")["license"]))
    )


def bands_needed(similarity: float, recall: float) -> int:
    """Return the minimum LSH band count for sets of this Jaccard similarity to collide with probability ``recall``."""
    return math.ceil(math.log1p(-recall) / math.log1p(-(similarity**_ROWS_PER_BAND)))


class _Shingles(NamedTuple):
    """Parallel arrays of shingles in text order: exact code, text index, first word position and byte span."""

    codes: np.ndarray
    texts: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class _Template(NamedTuple):
    license: str
    shingles: frozenset[int]
    n_needed: int


class _Match(NamedTuple):
    """A verified match, with fields ordered so that the best match sorts first."""

    missed_less_found: int
    license: str
    start: int
    end: int
    containment: float


def _tokenize(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercased words of all texts, with their start and end byte offsets.

    Word characters are ASCII letters and digits, plus all non-ASCII characters except the punctuation and symbols in
    U+0080 to U+00BF and U+2000 to U+2FFF (UTF-8 lead bytes 0xC2 and 0xE2).
    """
    lowered = np.frombuffer(data.tobytes().lower(), np.uint8)
    in_word = (
        (lowered - np.uint8(ord("a")) < 26)
        | (lowered - np.uint8(ord("0")) < 10)
        | (lowered >= 0x80)
    )
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        in_word.put(
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(width),
            False,
            mode="clip",
        )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return (
        binary_column(lowered[in_word], lengths_to_offsets(ends - starts)),
        starts,
        ends,
    )


class TemplateIndex:
    """LSH index of license templates, with one band table per window length."""

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]],
        min_containment: float,
        recall: float,
    ):
        names = [name for name, texts in templates.items() for _ in texts]
        data, offsets = flat_bytes(
            pa.array(
                [text for texts in templates.values() for text in texts], pa.string()
            )
        )
        words = _tokenize(data, offsets)[0]
        if len(words) > MAX_TEMPLATE_WORDS:
            raise SizeLimitError(
                f"more than {MAX_TEMPLATE_WORDS:,} words in the licence templates"
            )
        self._vocabulary = words.unique()

        shingles = self._shingles(data, offsets)
        by_stride = defaultdict(list)
        for name, codes in zip(
            names,
            np.split(
                shingles.codes, shingles.texts.searchsorted(np.arange(1, len(names)))
            ),
        ):
            if not len(codes):
                raise ValueError(
                    f"a template of {name} has fewer than {_SHINGLE_WORDS} words"
                )
            distinct_codes = frozenset(codes.tolist())
            min_overlap = math.ceil(round(min_containment * len(distinct_codes), 9))
            by_stride[1 << (len(codes) - 1).bit_length()].append(
                _Template(name, distinct_codes, min_overlap)
            )
        self._tables = [
            _BandTable(stride, group, recall) for stride, group in by_stride.items()
        ]

    def _shingles(self, data: np.ndarray, offsets: np.ndarray) -> _Shingles:
        """Extract in-vocabulary shingles. Dropping the rest can only increase a window's similarity to a template."""
        words, starts, ends = _tokenize(data, offsets)
        word_ids = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        (in_vocab_idx,) = (word_ids >= 0).nonzero()
        first_idx = in_vocab_idx[: 1 - _SHINGLE_WORDS]
        last_idx = in_vocab_idx[_SHINGLE_WORDS - 1 :]
        first_idx = first_idx[last_idx - first_idx < _SHINGLE_WORDS]
        word_offsets = starts.searchsorted(offsets)
        text_idx = find_segment_indices(word_offsets, first_idx)
        in_same_text = first_idx + _SHINGLE_WORDS <= word_offsets[text_idx + 1]
        first_idx = first_idx[in_same_text]
        text_idx = text_idx[in_same_text]

        codes = np.zeros(len(first_idx), np.int64)
        for i in range(_SHINGLE_WORDS):
            codes = codes * MAX_TEMPLATE_WORDS + word_ids[first_idx + i]
        starts = starts[first_idx] - offsets[text_idx]
        ends = ends[first_idx + _SHINGLE_WORDS - 1] - offsets[text_idx]
        return _Shingles(
            codes, text_idx, first_idx - word_offsets[text_idx], starts, ends
        )

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> list[list[dict]]:
        """Return the matches for each text, sorted by start offset."""
        shingles = self._shingles(data, offsets)
        matches_by_text = [set() for _ in offsets[1:]]
        for table in self._tables:
            for window, template in table.candidates(shingles):
                if match := _verify_candidate(shingles, window, template):
                    matches_by_text[shingles.texts[window.start]].add(match)
        return [_best_matches(matches) for matches in matches_by_text]


class _BandTable:
    """MinHash LSH table for the templates that are matched against windows of ``2 * stride`` shingles."""

    def __init__(self, stride: int, templates: list[_Template], recall: float):
        self._stride, self._templates = stride, templates
        min_similarity = min(
            t.n_needed / (2 * stride + len(t.shingles) - t.n_needed) for t in templates
        )
        self._multipliers = (
            splitmix64(np.arange(bands_needed(min_similarity, recall) * _ROWS_PER_BAND))
            | 1
        )
        bands = np.concatenate(
            [self._bands(np.array([*t.shingles]), [len(t.shingles)]) for t in templates]
        )
        sort_idx = bands.ravel().argsort()
        self._keys = bands.ravel()[sort_idx]
        self._owners = sort_idx // bands.shape[1]

    def _bands(self, codes: np.ndarray, set_sizes: Sequence[int]) -> np.ndarray:
        """Compute one bucket key per set and band by summing the band's MinHash values."""
        hashes = self._multipliers[:, None] * splitmix64(codes)
        min_hashes = np.minimum.reduceat(
            hashes, lengths_to_offsets(set_sizes)[:-1], axis=1
        )
        return min_hashes.reshape(_ROWS_PER_BAND, -1, len(set_sizes)).sum(axis=0).T

    def _windows(self, shingles: _Shingles) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and size of each window with enough shingles to match a template."""
        half_window_ids = shingles.texts << 32 | shingles.places // self._stride
        starts, _ = runs(half_window_ids)
        sizes = half_window_ids.searchsorted(half_window_ids[starts] + 2) - starts
        large_enough = sizes >= min(template.n_needed for template in self._templates)
        return starts[large_enough], sizes[large_enough]

    def candidates(self, shingles: _Shingles) -> Iterator[tuple[slice, _Template]]:
        """Yield the (window, template) pairs that collide in at least one band."""
        all_starts, all_sizes = self._windows(shingles)
        for chunk in iter_chunk_slices(
            all_sizes * len(self._multipliers), _HASH_BATCH_SIZE
        ):
            starts = all_starts[chunk]
            sizes = all_sizes[chunk]
            bands = self._bands(shingles.codes[spans(starts, sizes)], sizes)
            key_idx = self._keys.searchsorted(bands)
            hits = self._keys.take(key_idx, mode="clip") == bands
            counts = self._keys.searchsorted(bands[hits], "right") - key_idx[hits]
            window_ids = hits.nonzero()[0].repeat(counts)
            template_ids = self._owners[spans(key_idx[hits], counts)]
            for pair_key in np.unique(
                window_ids * len(self._templates) + template_ids
            ).tolist():
                window_id, template_id = divmod(pair_key, len(self._templates))
                yield slice(
                    starts[window_id], starts[window_id] + sizes[window_id]
                ), self._templates[template_id]


def _verify_candidate(
    shingles: _Shingles, window: slice, template: _Template
) -> _Match | None:
    codes = shingles.codes[window].tolist()
    shared = template.shingles.intersection(codes)
    if len(shared) < template.n_needed:
        return None
    matched_idx = [i for i, code in enumerate(codes, window.start) if code in shared]
    start = int(shingles.starts[matched_idx[0]])
    end = int(shingles.ends[matched_idx[-1]])
    n_shingles = len(template.shingles)
    return _Match(
        n_shingles - 2 * len(shared),
        template.license,
        start,
        end,
        len(shared) / n_shingles,
    )


def _best_matches(matches: set[_Match]) -> list[dict]:
    """Drop matches that are at least half covered by better ones, and return the rest sorted by start offset."""
    if not matches:
        return []
    covered = bytearray(max(match.end for match in matches))
    selected = []
    for match in sorted(matches):
        if 2 * covered.count(1, match.start, match.end) < match.end - match.start:
            covered[match.start : match.end] = b"\1" * (match.end - match.start)
            selected.append(match)
    return [
        match._asdict() for match in sorted(selected, key=lambda match: match.start)
    ]
