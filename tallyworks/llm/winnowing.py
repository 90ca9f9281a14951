"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), as column expressions.

Requires no shuffles or Python UDFs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    array_repeat,
    array_union,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    sequence,
    shiftleft,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

WORDS = r"\S+"
CHARACTERS = r"\S"


def winnow(
    text: Column, k: int = 5, window: int = 8, token_pattern: str = WORDS
) -> Column:
    """Return a text's fingerprints as an array of (``hash``, ``position``) structs, ordered by position.

    The text is lowercased and tokenized with ``token_pattern``; use ``CHARACTERS`` for scripts without spaces. Each
    k-gram is hashed, and the minimum of every ``window`` consecutive hashes is kept (the rightmost on ties), with
    the zero-based position of its first token. Two texts that share ``window + k - 1`` consecutive tokens are
    guaranteed to share a fingerprint, and matches shorter than ``k`` are not detected.

    A text too short for one k-gram or one window gets a single fingerprint. A null or blank text gets none.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window must be positive")
    hashes = transform(
        regexp_extract_all(lower(text), lit(token_pattern), 0),
        lambda token: xxhash64(token),
    )

    def compute_fingerprints(token_hashes: Column) -> Column:
        minima = _let(
            _kgram_hashes(token_hashes, k),
            lambda kgram_hashes: select_minima(kgram_hashes, window),
        )
        return when(size(token_hashes) > 0, minima).otherwise(array())

    return _let(hashes, compute_fingerprints)


def with_fingerprints(
    docs: DataFrame, k: int = 5, window: int = 8, token_pattern: str = WORDS
) -> DataFrame:
    """Add or replace the ``fingerprints`` column by applying ``winnow`` to ``text``."""
    return docs.withColumn(
        "fingerprints", winnow(col("text"), k, window, token_pattern)
    )


def resemblance(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' fingerprint hashes, or 1 if both are empty."""
    n_shared = size(array_intersect(left["hash"], right["hash"]))
    return coalesce(
        try_divide(n_shared, size(array_union(left["hash"], right["hash"]))), lit(1.0)
    )


def select_minima(hashes: Column, window: int) -> Column:
    """Return each window's rightmost minimum ``hash`` and ``position``, deduplicated. ``hashes`` must be non-empty."""

    # Slice windows from the reversed array, so the first match of the minimum is the rightmost in the original.
    def find_min_positions(reversed_hashes: Column) -> Column:
        def find_window_argmin(start: Column) -> Column:
            values = F.slice(reversed_hashes, start, window)
            return (
                size(reversed_hashes)
                + 1
                - start
                - array_position(values, array_min(values)).cast("int")
            )

        last_start = greatest(size(reversed_hashes) - window + 1, lit(1))
        return array_distinct(
            transform(sequence(last_start, lit(1), lit(-1)), find_window_argmin)
        )

    positions = _let(reverse(hashes), find_min_positions)
    return transform(
        positions, lambda pos: struct(hashes[pos].alias("hash"), pos.alias("position"))
    )


def _kgram_hashes(token_hashes: Column, k: int) -> Column:
    """Compute each k-gram's shift-and-XOR rolling hash, shifting the token ``j`` places from the end by ``j`` bits.

    Spark SQL has no array scan, so the recurrence is unrolled over the k tokens, which gives the same values.
    """

    def hash_all_kgrams(padded: Column) -> Column:
        def hash_kgram(start: Column) -> Column:
            rolling_hash = padded[start]
            for offset in range(1, k):
                rolling_hash = shiftleft(rolling_hash, 1).bitwiseXOR(
                    padded[start + offset]
                )
            return rolling_hash

        return transform(sequence(lit(0), size(padded) - k), hash_kgram)

    return _let(
        concat(array_repeat(lit(0).cast("long"), k - size(token_hashes)), token_hashes),
        hash_all_kgrams,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it for each array element."""
    return transform(array(value), body)[0]
