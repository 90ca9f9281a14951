import pyarrow as pa
import pytest

from tallyworks.llm.exact_dedup import (
    _label_duplicate_runs,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tallyworks.llm.queries import exact_copy_groups
from tallyworks.llm.sql import EXACT_COPY_GROUPS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_extra_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same


def get_dedup_results(docs, **options):
    return find_exact_duplicates(docs, **options).select(
        "doc_id", "keep_id", "group_size", "kept"
    )


def test_ignores_only_ascii_case_and_treats_null_as_empty(documents):
    docs = documents(["Été A", "Été a", "été a", None, "", " "])
    assert_same(
        get_dedup_results(docs),
        [
            (0, 0, 2, True),
            (1, 0, 2, False),
            (2, 2, 1, True),
            (3, 3, 2, True),
            (4, 3, 2, False),
            (5, 5, 1, True),
        ],
    )


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_merges_duplicate_groups_across_range_partitions(
    documents, many_partitions, keep, choose
):
    prefix = generate_text(40, 1)
    texts = [
        prefix if doc_id % 2 else f"{prefix} {doc_id % 50}" for doc_id in range(600)
    ]
    groups = {
        text: [doc_id for doc_id, other in enumerate(texts) if other == text]
        for text in texts
    }
    expected = [
        (doc_id, choose(ids), len(ids), doc_id == choose(ids))
        for ids in groups.values()
        for doc_id in ids
    ]
    assert_same(get_dedup_results(documents(texts), keep=keep), expected)


def test_duplicate_runs_span_batch_boundaries():
    batches = [
        pa.record_batch({"row": positions, "place": positions, "content": texts})
        for positions, texts in [
            ([0, 1], [b"a", b"b"]),
            ([2], [b"b"]),
            ([3, 4], [b"c", b"c"]),
        ]
    ]
    actual = pa.Table.from_batches(_label_duplicate_runs(iter(batches)))
    assert actual["run"].to_pylist() == [0, 1, 1, 3, 3, 0, 3]
    assert actual["edge"].to_pylist() == [None] * 5 + [b"a", b"c"]


def test_deduplicates_edge_case_rows(documents):
    docs = with_conflicting_columns(documents(EDGE_CASE_ROWS), "kept", "KEEP_ID")
    assert preserves_extra_columns(find_exact_duplicates(docs))
    unique_rows = [
        (doc_id, doc_id, 1, True) for doc_id in (3, 4, None, -(2**63), 2**63 - 1)
    ]
    empty_text_rows = [(1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, False)]
    assert_same(
        get_dedup_results(docs),
        [
            *unique_rows,
            *empty_text_rows,
            (4, 4, 3, True),
            (4, 4, 3, False),
            (None, 4, 3, False),
        ],
    )

    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same(
        deduped_df.select(docs.columns[:5]),
        [EDGE_CASE_ROWS[i] for i in (0, 2, 3, 5, 7, 9, 10)],
    )


def test_empty_input_returns_no_rows(documents):
    assert (
        find_exact_duplicates(documents([])).isEmpty()
        and drop_exact_duplicates(documents([])).isEmpty()
    )


def test_query_matches_reference_sql(spark, sample):
    assert_matches_sql(exact_copy_groups(spark, sample), EXACT_COPY_GROUPS, sample)
