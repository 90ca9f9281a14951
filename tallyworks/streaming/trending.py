"""Streaming job that upserts chart entries from landed files into the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.videos.curate import COLUMNS, curate_batch, get_final_table
from tallyworks.plans.videos.ingest import read_categories
from tallyworks.sources.landing import TableLanding
from tallyworks.sources.tables import stream_table
from tallyworks.sources.warehouse import Warehouse
from tallyworks.streaming.sink import merge_stream

LANDED_FILES_SCHEMA = "file_path string, body string"


def merge_landed_file_stream(
    files: DataFrame,
    categories: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> DataFrame:
    """Merge a stream of landed files into the final table and return the table when the query terminates.

    The target table is the only state. There is no watermark, so late-arriving records are never dropped.
    """

    def transform_batch(batch: DataFrame) -> DataFrame:
        return curate_batch(TableLanding(batch), categories)

    return merge_stream(files, get_final_table(warehouse), transform_batch, every)


def trending_stream_curate(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Process all available landed files and return the final table."""
    files = stream_table(spark, sf_dir, "landed_files", LANDED_FILES_SCHEMA)
    final_df = merge_landed_file_stream(
        files, read_categories(spark, sf_dir), Warehouse(spark, output)
    )
    return final_df.select(*COLUMNS)
