"""Repeatable randomness. Draws depend on a row's key, never on partitioning, so retried tasks agree."""

from __future__ import annotations

import math
from bisect import bisect_left
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, col, concat, lit, md5, to_json

from tallyworks.functions.sqltext import literal


def seeded_digest(key: str, seed: int) -> Column:
    """The hex MD5 of ``seed:key``, which any other system can compute too."""
    return md5(concat(lit(f"{seed}:"), col(key).cast("string")))


def in_holdout(key: str, fraction: float, seed: int) -> Column:
    """True for about ``fraction`` of the keys. Adding rows never moves an existing one."""
    if not 0 <= fraction < 1:
        raise ValueError("the holdout fraction must be at least 0 and below 1")
    return seeded_digest(key, seed) < f"{int(fraction * 16**4):04x}"


def surrogate_key(*columns: str) -> Column:
    """An id that is the same on every run and differs whenever one of ``columns`` does, nulls included."""
    return md5(to_json(array(*[col(column).cast("string") for column in columns])))


def uniform_sql(*inputs: str) -> str:
    """SQL for a uniform number strictly between 0 and 1, drawn from a hash of the SQL ``inputs``."""
    return f"((shiftrightunsigned(xxhash64({', '.join(inputs)}), 12) + 0.5D) / {literal(2.0**52)})"


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers: the SplitMix64 step."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def uniform_draws(key_hashes: np.ndarray, draw: int) -> np.ndarray:
    """Inside a task: each key's uniform number strictly between 0 and 1, a new one for every number of ``draw``."""
    return (
        (splitmix64(key_hashes.astype(np.uint64) ^ splitmix64(np.array([draw]))) >> 12)
        + 0.5
    ) / 2.0**52


def normal_sql(*inputs: str) -> str:
    """SQL for a standard normal number, by the Box-Muller transform."""
    return f"(sqrt(-2 * ln({uniform_sql(*inputs, '1')})) * cos(2 * pi() * {uniform_sql(*inputs, '2')}))"


def poisson_sql(rate: float, draw: str) -> str:
    """SQL for a Poisson count, found by looking the uniform number ``draw`` up in the cumulative distribution."""
    counts = range(int(rate + 10 * math.sqrt(rate)) + 10)
    cumulative = list(
        accumulate(
            math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in counts
        )
    )
    steps = cumulative[: bisect_left(cumulative, 1 - 1e-12) + 1]
    cases = " ".join(
        f"WHEN {draw} < {literal(bound)} THEN {k}" for k, bound in enumerate(steps)
    )
    return f"(CASE {cases} ELSE {len(steps)} END)"
