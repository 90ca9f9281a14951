"""Connected components of a graph whose edges may not fit on one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyworks.operators.joins import Lookup
from tallyworks.runtime import stored

EDGE_SCHEMA = "node long, parent long"
EDGE_BATCH_SIZE = 1 << 20


def connected_components(
    edges: DataFrame, links_at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Return each ``node`` with its component's root (the smallest node) as ``parent``. Roots get no row.

    ``edges`` follows ``EDGE_SCHEMA`` and is undirected. In each iteration, tasks contract their edges to stars in
    batches of ``links_at_once``. Every node is then attached to its grandparent, and its other edges move to its
    parent. This halves paths, so the iteration count is logarithmic in path length. The edges of a high-degree node
    never have to be collected in one task.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return contract_to_stars(
            (np.stack([batch["node"], batch["parent"]]) for batch in batches),
            links_at_once,
        )

    while True:
        edges = stored(
            edges.hint("rebalance", "parent").mapInArrow(contract, EDGE_SCHEMA), "links"
        )
        endpoints = edges.union(edges.selectExpr("parent", "NULL"))
        nodes = endpoints.groupBy("node").agg(
            F.min("parent").alias("least"), count("*").alias("degree")
        )
        parents = Lookup(nodes.filter("least IS NOT NULL"), ["node"], "degree")
        if parents.table.filter("degree > 1").isEmpty():
            return edges
        rewired_edges = (
            parents.attach(edges)
            .filter("parent != least")
            .selectExpr("least AS other", "parent AS node")
        )
        pending_edges = parents.table.selectExpr(
            "node AS other", "least AS node"
        ).union(rewired_edges)
        edges = parents.attach(pending_edges).selectExpr(
            "other AS node", "coalesce(least, node) AS parent"
        )


def contract_to_stars(
    edges: Iterable[np.ndarray], links_at_once: int = EDGE_BATCH_SIZE
) -> Iterator[pa.RecordBatch]:
    """Contract edge arrays of shape (2, n) into ``EDGE_SCHEMA`` batches of star edges, preserving connectivity."""
    buffer, n_buffered = [], 0
    for endpoints in edges:
        for start in range(0, endpoints.shape[1], links_at_once):
            buffer.append(endpoints[:, start : start + links_at_once])
            n_buffered += buffer[-1].shape[1]
            if n_buffered >= links_at_once:
                yield _build_star_edges(np.hstack(buffer))
                buffer, n_buffered = [], 0
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parents != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_child], "parent": nodes[parents[is_child]]}
    )
