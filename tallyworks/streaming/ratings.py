"""Streaming aggregation of review count and mean rating per business."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, pmod, xxhash64

from tallyworks.operators.merge import KeyedTable
from tallyworks.sources.tables import stream_table
from tallyworks.sources.warehouse import Warehouse
from tallyworks.streaming.sink import merge_stream

REVIEW_SCHEMA = "review_id bigint, business_id string, review_date date, stars int"

_N_PARTITIONS = 16


def get_ratings_table(warehouse: Warehouse) -> KeyedTable:
    """Return the ``business_ratings`` table. ``n_reviews`` only increases, so it serves as the version column."""
    partition_expr = pmod(xxhash64("business_id"), lit(_N_PARTITIONS)).cast("string")
    return KeyedTable(
        warehouse, "business_ratings", ["business_id"], ["n_reviews"], partition_expr
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.to_batches()


def business_ratings(reviews: DataFrame) -> DataFrame:
    """Deduplicate streaming or batch reviews on ``review_id`` and aggregate ratings per business.

    Duplicates can arrive arbitrarily late, so a stream keeps every id in state and has no watermark.
    """
    projected_df = reviews.filter("business_id IS NOT NULL").select(
        "review_id", "business_id", "review_date", "stars"
    )
    # Streaming deduplication has no map-side step, so a heavily duplicated review would overload a single task.
    locally_deduped_df = projected_df.mapInArrow(
        _deduplicate_within_batches, REVIEW_SCHEMA
    )
    return (
        locally_deduped_df.dropDuplicates(["review_id"])
        .groupBy("business_id")
        .agg(
            count("*").alias("n_reviews"),
            avg("stars").alias("mean_stars"),
            F.max("review_date").alias("last_review_date"),
        )
    )


def merge_review_stream(
    reviews: DataFrame, warehouse: Warehouse, every: str | None = None
) -> DataFrame:
    """Upsert ratings from a review stream and return the ratings table when the query terminates."""
    return merge_stream(
        business_ratings(reviews), get_ratings_table(warehouse), every=every
    )


def business_rating_stream(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Process all available reviews, counting each once, and return the ratings table."""
    return merge_review_stream(
        stream_table(spark, sf_dir, "business_reviews", REVIEW_SCHEMA),
        Warehouse(spark, output),
    )
