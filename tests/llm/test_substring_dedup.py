import gc
import tracemalloc
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import blocks, substring_dedup
from tallyworks.llm.arrays import flat_bytes
from tallyworks.llm.queries import substring_removals
from tallyworks.llm.sql import SUBSTRING_REMOVALS
from tallyworks.llm.substring_dedup import remove_repeated_substrings
from tallyworks.llm.suffix_array import suffix_arrays
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    records,
    with_conflicting_columns,
    apply_random_edits,
)
from tests.support import assert_matches_sql


def brute_force(rows, min_bytes):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - min_bytes + 1):
            first_doc_by_window.setdefault(text[start : start + min_bytes], doc_id)
    for doc_id, text in texts:
        removal_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_bytes + 1 if doc_id is not None else 0):
            if first_doc_by_window[text[start : start + min_bytes]] < doc_id:
                removal_mask[start : start + min_bytes] = True
        spans = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(text)), removal_mask.__getitem__
            )
            if is_removed
        ]
        yield {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "removed": [
                {"start": offsets[0], "end": offsets[-1] + 1} for offsets in spans
            ],
            "kept": np.frombuffer(text, np.uint8)[~removal_mask].tobytes(),
        }


def assert_matches_brute_force(docs, rows, min_bytes=50, **options):
    actual = records(remove_repeated_substrings(docs, min_bytes, **options))
    assert sorted(actual, key=str) == sorted(brute_force(rows, min_bytes), key=str)


def make_overlapping_rows():
    passage = generate_text(25, 1)
    article = generate_text(1500, 2, "south")
    texts = [
        f"{generate_text(6, seed)} {passage[seed % 9 :]} {generate_text(6, -seed % 7)}"
        for seed in range(80)
    ]
    texts += [
        article,
        apply_random_edits(article, 40, 3),
        article[3000:7000],
        article,
        "ab" * 300,
        "ba" * 40,
        "a" * 5000,
    ]
    texts += [
        "a" * 49,
        "a" * 50,
        "\x00" * 70,
        "\x00" * 60 + "x",
        generate_text(9, 900) * 3,
    ]
    return [(doc_id * 37 % 101, text) for doc_id, text in enumerate(texts)]


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text("ab\x00é", max_size=40), max_size=5))
def test_suffix_arrays_match_sorted_suffixes(texts):
    encoded = [text.encode() for text in texts]
    data, offsets = flat_bytes(pa.array(encoded, pa.binary()))
    expected = [
        sorted(range(len(text)), key=lambda start: text[start:]) for text in encoded
    ]
    assert suffix_arrays(data, offsets).tolist() == [
        offset + i for offset, indices in zip(offsets, expected) for i in indices
    ]


def test_removes_duplicate_substring_from_later_document_only(documents):
    actual = records(
        remove_repeated_substrings(
            documents([(7, "xxabcdefyy abcde"), (3, "abcdef abcdef")]), 5
        )
    )
    assert sorted(
        (row["doc_id"], row["kept"], [tuple(span.values()) for span in row["removed"]])
        for row in actual
    ) == [
        (3, b"abcdef abcdef", []),
        (7, b"xxyy", [(2, 8), (10, 16)]),
    ]


def test_matches_and_spans_never_cross_document_boundaries(documents):
    rows = [(0, "abc"), (1, "def"), (2, "abcdef"), (3, "abcdef"), (4, "abcdef")]
    assert_matches_brute_force(documents(rows), rows, min_bytes=4)


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 4000, "hot_copies": 2},
        {"min_bytes": 2, "hot_copies": 300},
        {"min_bytes": 13},
    ],
    ids=["defaults", "split homes", "shortest strings", "short strings"],
)
def test_overlapping_repeats_match_brute_force(documents, options):
    assert_matches_brute_force(
        documents(make_overlapping_rows()), make_overlapping_rows(), **options
    )


def test_anchor_hash_collisions_do_not_affect_results(documents, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_KEY_BITS", 6)
    assert_matches_brute_force(
        documents(make_overlapping_rows()), make_overlapping_rows()
    )


def test_processing_buckets_in_chunks_does_not_affect_results(
    spark, documents, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "_SORT_STEP", 300)
    batch_size_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(batch_size_key, "7")
    try:
        assert_matches_brute_force(
            documents(make_overlapping_rows()), make_overlapping_rows()
        )
    finally:
        spark.conf.unset(batch_size_key)


def test_span_count_does_not_scale_with_phrase_repetitions(documents, monkeypatch):
    merged_dfs = []
    original_merge = substring_dedup._merge_leaders
    monkeypatch.setattr(
        substring_dedup,
        "_merge_leaders",
        lambda spans: merged_dfs.append(original_merge(spans)) or merged_dfs[-1],
    )

    def count_spans(n_repeats):
        # Synthetic data: each text repeats the same phrase.
        rows = [(doc_id, "and so on " * (n_repeats + doc_id)) for doc_id in range(12)]
        assert_matches_brute_force(documents(rows), rows, hot_copies=2)
        return merged_dfs[-1].count()

    assert count_spans(300) < 2 * count_spans(30)


def test_identical_windows_are_not_merged_across_gaps_or_documents(documents):
    texts = ["a" * 60, "a" * 70, "a" * 55 + "{}" + "a" * 55]
    rows = [(doc_id, text.format(doc_id)) for doc_id in range(8) for text in texts]
    assert_matches_brute_force(documents(rows), rows, hot_copies=1)


def test_peak_memory_does_not_scale_with_bucket_size():
    def generate_batches(n_batches):
        # Synthetic data: passages of random bytes, all in the same bucket (the "home" column).
        rng = np.random.default_rng(0)
        for doc_id in range(n_batches):
            passage = {
                "home": 1,
                "is_split": False,
                "block": 0,
                "doc_id": doc_id,
                "start": 0,
            }
            yield pa.RecordBatch.from_pylist([{**passage, "bytes": rng.bytes(200)}])

    def measure_peak_memory(n_batches):
        tracemalloc.start()
        try:
            n_spans = sum(
                map(
                    len,
                    substring_dedup._find_removal_spans(
                        generate_batches(n_batches), 50, sort_step=400
                    ),
                )
            )
            assert n_spans == n_batches * 151
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    measure_peak_memory(4)
    assert measure_peak_memory(40) < 2 * measure_peak_memory(4)


def test_cut_passages_does_not_leak_arrow_memory():
    router = substring_dedup._WindowRouter(min_bytes=50, n_blocks=1, hot_copies=512)

    def measure_retained_bytes(seed):
        block = pa.table(
            {"doc_id": [1, 2], "text": [generate_text(2000, seed)] * 2, "block": [0, 0]}
        )
        anchors, *totals = router.tally_anchors(block)
        buckets = blocks._encode_varints(
            router.choose_homes(*totals), np.array([len(anchors)])
        )
        assert (
            len(
                router.cut_passages(
                    block, pa.table({"key_range": [0], "values": buckets})
                )
            )
            >= 2
        )
        del block, buckets
        gc.collect()
        return pa.total_allocated_bytes()

    baseline = measure_retained_bytes(0)
    assert max(measure_retained_bytes(seed) for seed in range(1, 4)) <= baseline


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:2], []], ids=["odd", "no text", "no rows"]
)
def test_edge_case_inputs_match_brute_force(documents, rows):
    assert_matches_brute_force(
        with_conflicting_columns(documents(rows), "kept", "removed"), rows
    )


def test_substring_removals_query_matches_reference_sql(spark, small_sample):
    assert_matches_sql(
        substring_removals(spark, small_sample), SUBSTRING_REMOVALS, small_sample
    )
