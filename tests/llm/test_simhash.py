import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyworks.llm.components import EDGE_SCHEMA, connected_components
from tallyworks.llm.queries import near_copy_groups
from tallyworks.llm.simhash import (
    choose_segments,
    build_segments,
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_extra_columns,
    with_conflicting_columns,
)
from tests.support import assert_same, read_pandas


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def simhash(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[start : start + 4]), 42) for start in starts],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_groups(fingerprints, max_distance):
    pairs = combinations(fingerprints.items(), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def test_connected_components_of_path_and_star_graphs_with_small_edge_batches(frame):
    path = random.Random(1).sample(range(-100, 100), 120)
    edges = [
        *zip(path, path[1:]),
        *[(500, leaf) for leaf in range(300, 400)],
        (900, 900),
        (701, 700),
        (700, 701),
    ]
    random.Random(2).shuffle(edges)
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(frame(edges, EDGE_SCHEMA), links_at_once=3)
    assert_same(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )


@pytest.mark.parametrize(
    "max_distance, n_segments, cell_size",
    [(4, 3, 256), (4, 2, 2), (4, 5, 3), (7, 4, 5), (0, 1, 9)],
)
def test_edges_produce_same_components_as_brute_force(
    frame, many_partitions, max_distance, n_segments, cell_size
):
    rng, nodes = random.Random(3), set()
    for n_members, n_mutable_bits in [(2, 64)] * 300 + [(150, 20)]:
        center, mutable_bits = rng.getrandbits(64), rng.sample(
            range(64), n_mutable_bits
        )
        n_flips = [
            0,
            *(
                rng.randint(max_distance, max_distance + 1)
                for _ in range(n_members - 1)
            ),
        ]
        nodes |= {
            to_signed_int64(
                center ^ sum(1 << bit for bit in rng.sample(mutable_bits, n))
            )
            for n in n_flips
        }
    fingerprints = frame([(node,) for node in nodes], "node long")
    edges = find_near_duplicate_edges(
        fingerprints, max_distance, cell_size, build_segments(n_segments, max_distance)
    ).collect()
    assert find_connected_components(nodes, edges) == find_near_duplicate_groups(
        {node: node for node in nodes}, max_distance
    )


def test_segment_width_increases_with_corpus_size():
    assert [segment.radius for segment in choose_segments(10**6, 4)] == [0, 1, 1]
    assert [segment.radius for segment in choose_segments(10**11, 4)] == [1, 2]


def test_groups_and_deduplicates_edge_case_rows_by_text(documents):
    docs = with_conflicting_columns(
        documents(EDGE_CASE_ROWS), "fingerprint", "component_id"
    )
    result = find_near_duplicates(docs)
    components = [1, 1, 1, 4, 4, 4, 4, None, 1, -(2**63), 2**63 - 1]
    assert_same(
        result.select("doc_id", "fingerprint", "component_id"),
        [
            (row[0], to_signed_int64(simhash(row[1])), component)
            for row, component in zip(EDGE_CASE_ROWS, components)
        ],
    )
    assert preserves_extra_columns(result)

    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_same(
        deduped.select(docs.columns[:5]),
        [EDGE_CASE_ROWS[i] for i in (0, 3, 5, 7, 9, 10)],
    )


def test_empty_input_returns_no_rows(documents):
    assert drop_near_duplicates(documents([])).isEmpty()


def test_near_copy_groups_query_matches_brute_force(spark, sample):
    docs = read_pandas(sample, "documents")
    fingerprints = {
        doc_id: simhash(text) for doc_id, text in zip(docs.doc_id, docs.text)
    }
    groups = find_near_duplicate_groups(fingerprints, 4)
    assert any(
        fingerprints[doc_id] != fingerprints[root_id]
        for doc_id, root_id in groups.items()
    )
    assert_same(
        near_copy_groups(spark, sample),
        [(doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id]) for doc_id in groups],
    )
