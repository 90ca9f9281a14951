import random

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from tallyworks.llm.winnowing import (
    CHARACTERS,
    resemblance,
    select_minima,
    winnow,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_extra_columns,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import get_executed_plan


def brute_force(tokens, k, window):
    """Compute reference fingerprints by updating a rolling hash per token and scanning every window."""
    hashes = [xxh64_intdigest(token.encode(), 42) for token in tokens]
    kgram_hashes, rolling_hash = [], 0
    for end, token_hash in enumerate(hashes):
        rolling_hash = (
            rolling_hash << 1 ^ token_hash ^ (hashes[end - k] << k if end >= k else 0)
        ) % 2**64
        if end >= min(k, len(hashes)) - 1:
            kgram_hashes.append(rolling_hash - (rolling_hash >> 63 << 64))
    starts = range(max(len(kgram_hashes) - window + 1, 1) if kgram_hashes else 0)
    positions = {
        min(
            range(len(kgram_hashes))[start : start + window],
            key=lambda i: (kgram_hashes[i], -i),
        )
        for start in starts
    }
    return [{"hash": kgram_hashes[i], "position": i} for i in sorted(positions)]


def test_selects_rightmost_minimum_per_window_without_duplicates(frame):
    hashes = frame([([5, 3, 3, 9, 8, 7, 7, 1],)], "hashes array<long>")
    (minima,) = hashes.select(select_minima(col("hashes"), 3)).first()
    assert [tuple(minimum) for minimum in minima] == [(3, 2), (7, 5), (7, 6), (1, 7)]


@pytest.mark.parametrize("k, window", [(5, 8), (1, 1), (2, 4)])
def test_fingerprints_match_brute_force_including_edge_case_rows(documents, k, window):
    rows = [
        *EDGE_CASE_ROWS,
        (7, "same " * 40),
        *[(n_words, generate_text(n_words, n_words)) for n_words in range(1, 16)],
    ]
    result = with_fingerprints(
        with_conflicting_columns(documents(rows), "fingerprints"), k, window
    )
    actual = records(result)
    assert len(actual) == len(rows) and preserves_extra_columns(result)
    for row in actual:
        assert row["fingerprints"] == brute_force(
            (row["text"] or "").lower().split(), k, window
        )


def test_supports_character_tokenization(documents):
    text = "天地 玄黃宇宙洪荒 日月盈昃😀"
    (row,) = records(with_fingerprints(documents([text]), 3, 2, CHARACTERS))
    assert row["fingerprints"] == brute_force(list(text.replace(" ", "")), 3, 2)


def test_detects_overlap_at_guarantee_threshold_but_not_below_noise_threshold(frame):
    def embed_in_filler(shared_text, seed):
        filler = [f"own{seed}x{i}" for i in range(40)]
        insert_at = random.Random(seed).randrange(41)
        return " ".join([*filler[:insert_at], shared_text, *filler[insert_at:]])

    rows = [
        (
            n,
            embed_in_filler(generate_text(n, seed), seed),
            embed_in_filler(generate_text(n, seed), -seed),
        )
        for n in (4, 12)
        for seed in range(1, 200)
    ]
    pairs = frame([*rows, (0, None, " ")], "n_shared int, a string, b string")
    similarities = pairs.select(
        "n_shared", resemblance(winnow(col("a")), winnow(col("b")))
    ).collect()
    assert all(
        (similarity > 0) == (n_shared != 4) for n_shared, similarity in similarities
    )


def test_plan_has_no_python_udfs_or_shuffle(spark, small_sample):
    plan = get_executed_plan(
        with_fingerprints(spark.read.parquet(f"{small_sample}/documents.parquet"))
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))


def test_empty_input_returns_no_rows(documents):
    assert with_fingerprints(documents([])).isEmpty()
