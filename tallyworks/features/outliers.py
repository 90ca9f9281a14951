"""Isolation forest outlier detection (Liu, Ting and Zhou, 2008). Outliers are isolated in fewer random splits."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyworks.functions.hashing import uniform_sql
from tallyworks.functions.sqltext import ident
from tallyworks.operators.blocks import map_blocks, to_numpy
from tallyworks.operators.reshape import Expressions
from tallyworks.operators.sampling import oversample_size
from tallyworks.runtime import get_compute_partitions
from tallyworks.stats.moments import feature_array


def expected_path_length(n: int) -> float:
    """Return the average path length in a fully grown isolation tree built on ``n`` rows."""
    return (
        float(max(n - 1, 0))
        if n <= 2
        else 2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    )


def _build_tree(
    sample: np.ndarray, depth: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Build a complete binary tree in heap order. Unsplit nodes route all rows left, so all paths have equal depth."""
    columns = np.zeros(2**depth, dtype=np.int64)
    thresholds = np.full(2**depth, np.inf)
    lengths = np.zeros(2**depth)
    stack = [(1, 0, sample)]
    while stack:
        node, level, rows = stack.pop()
        splittable_cols = (
            np.flatnonzero(np.ptp(rows, axis=0))
            if level < depth and len(rows) > 1
            else ()
        )
        if not len(splittable_cols):
            lengths[(node << (depth - level)) - 2**depth] = (
                level + expected_path_length(len(rows))
            )
            continue
        columns[node] = splittable_cols[rng.integers(len(splittable_cols))]
        values = rows[:, columns[node]]
        thresholds[node] = rng.uniform(values.min(), values.max())
        right_mask = values > thresholds[node]
        stack += [
            (2 * node, level + 1, rows[~right_mask]),
            (2 * node + 1, level + 1, rows[right_mask]),
        ]
    return {"columns": columns, "cuts": thresholds, "lengths": lengths}


@dataclass(frozen=True)
class IsolationForest:
    """A fitted isolation forest. Each tree is a tuple of split columns, split thresholds and leaf path lengths."""

    features: Expressions
    trees: list[tuple[np.ndarray, ...]]
    depth: int
    sample_size: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        features: Expressions,
        n_trees: int = 100,
        sample_size: int = 256,
        seed: int = 0,
    ) -> IsolationForest:
        """Fit the trees on the executors, each on ``sample_size`` rows sampled from the full table."""
        n_rows = max(df.count(), 1)
        sample_size = min(sample_size, n_rows)
        depth = math.ceil(math.log2(max(sample_size, 2)))

        # Downsample to a candidate pool before replicating rows per tree. Each tree is oversampled,
        # then keeps the rows with the lowest random draws.
        candidates_per_tree = oversample_size(sample_size)
        pool_size = min(n_trees * candidates_per_tree, n_rows)
        candidates = (
            df.filter(f"{uniform_sql(ident(key), str(seed))} < {pool_size} / {n_rows}")
            .withColumn("tree", expr(f"explode(sequence(1, {n_trees}))"))
            .withColumn("draw", expr(uniform_sql(ident(key), "tree", str(seed))))
            .filter(f"draw < {candidates_per_tree} / {pool_size}")
            .select("tree", "draw", feature_array(features))
        )

        def fit_tree(table: pa.Table) -> pa.Table:
            tree_id = table["tree"][0].as_py()
            sample = to_numpy(table.sort_by("draw")["features"].combine_chunks())[
                :sample_size
            ]
            tree = _build_tree(sample, depth, np.random.default_rng([seed, tree_id]))
            return pa.table(
                {"tree": [tree_id], **{name: [array] for name, array in tree.items()}}
            )

        by_tree = candidates.repartition(
            min(n_trees, get_compute_partitions(df.sparkSession)), "tree"
        ).groupBy("tree")
        schema = "tree bigint, columns array<bigint>, cuts array<double>, lengths array<double>"
        trees = [
            tuple(map(np.array, row[1:]))
            for row in sorted(by_tree.applyInArrow(fit_tree, schema).collect())
        ]
        return cls(features, trees, depth, sample_size)

    def score(self, df: DataFrame) -> DataFrame:
        """Add an anomaly ``score`` in (0, 1] and a ``flag`` that is -1 for outliers (score > 0.5) and 1 otherwise."""
        scored_df = df.withColumn(
            "score", map_blocks(self._score_block, feature_array(self.features))[0]
        )
        return scored_df.withColumn("flag", expr("if(score > 0.5, -1, 1)"))

    def _score_block(self, matrix: np.ndarray) -> np.ndarray:
        values = matrix.ravel()
        row_offsets = np.arange(len(matrix)) * matrix.shape[1]
        total_lengths = np.zeros(len(matrix))
        for columns, thresholds, lengths in self.trees:
            nodes = np.ones(len(matrix), dtype=np.int64)
            for _ in range(self.depth):
                nodes = 2 * nodes + (
                    values[row_offsets + columns[nodes]] > thresholds[nodes]
                )
            total_lengths += lengths[nodes - 2**self.depth]
        expected_total = len(self.trees) * expected_path_length(self.sample_size)
        return (
            2 ** -(total_lengths / expected_total)
            if expected_total
            else np.full(len(matrix), 0.5)
        )[:, None]
