"""Test helpers for building small tables and comparing results regardless of row order."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return ``result`` as sorted tuples. Float columns are compared last so rounding errors can't reorder rows."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    records = [
        tuple(value.item() if hasattr(value, "item") else value for value in row)
        for row in result
    ]
    float_indices = {
        i for row in records for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        exact = [value for i, value in enumerate(row) if i not in float_indices]
        rounded = [
            value and float(f"{value:.6g}")
            for i, value in enumerate(row)
            if i in float_indices
        ]
        return [(value is not None, value) for value in (*exact, *rounded)]

    return sorted(records, key=sort_key)


def assert_same(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, with floats equal within a relative or absolute ``tolerance``."""
    actual, expected = rows(actual), rows(expected)
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(a, float)
                and b is not None
                and math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            )
            assert a == b or is_close, f"got {actual_row}, wanted {expected_row}"


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    expected = run_sql(query, data_dir)
    assert result.columns == expected.column_names, result.columns
    assert_same(result, expected)


def read_pandas(data_dir: str, table_name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()


def to_pandas(result: DataFrame) -> pd.DataFrame:
    return result.toArrow().to_pandas()


def write_tables(
    output_dir: Path,
    schema_dir: str,
    tables: Mapping[str, Sequence[Mapping] | pd.DataFrame],
) -> str:
    """Write Parquet tables using the schemas of the matching tables in ``schema_dir``. Omitted fields are null."""
    for name, data in tables.items():
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        if isinstance(data, pd.DataFrame):
            table = pa.Table.from_pandas(data, schema, preserve_index=False)
        else:
            table = pa.Table.from_pylist(list(data), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with the block's ``tasks``, ``result_bytes`` and ``shuffled_bytes`` metrics."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        # Spark evicts skipped stages from the status store early, so their info may be missing.
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                tasks=stage.numCompleteTasks(), result_bytes=stage.resultSize()
            )
            metrics.update(shuffled_bytes=stage.shuffleWriteBytes())
