"""Read raw input tables, each stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.runtime import get_compute_partitions
from tallyworks.sources.filesystem import Location

_BYTES_PER_CORE = 16 << 20


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition the table stored at ``path`` if it is too small to give every core an input split.

    Use this to parallelize expensive per-row work. Larger tables are never shuffled.
    """
    spark = df.sparkSession
    is_small = (
        Location(spark, path).size() < get_compute_partitions(spark) * _BYTES_PER_CORE
    )
    return df.repartition(get_compute_partitions(spark)) if is_small else df


def read_table(
    spark: SparkSession, folder: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a Parquet table, applying ``repartition_if_small`` if ``spread`` is true."""
    path = f"{folder}/{name}.parquet"
    df = spark.read.parquet(path)
    return repartition_if_small(df, path) if spread else df


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Read a table as a streaming DataFrame that ingests new Parquet files as they arrive."""
    # Braces turn the path into a glob, which the file stream source accepts for both a file and a directory.
    pattern = f"{folder}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(pattern)
    )
