"""Streaming sink that upserts micro-batches into a warehouse table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.merge import KeyedTable
from tallyworks.runtime import small_frame

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is already configured."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def merge_stream(
    stream: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    every: str | None = None,
) -> DataFrame:
    """Apply ``transform`` to each micro-batch of new or changed rows, upsert it, and return the table.

    If ``every`` is a trigger interval, such as ``"5 minutes"``, this blocks until the query is stopped. Otherwise it
    returns once all available data is processed. Both modes resume from the checkpoint stored alongside the table.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(lambda batch, _: table.merge(transform(batch)))
        .option("checkpointLocation", f"{table.warehouse.folder}/{table.name}/progress")
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        query = writer.start()
    query.awaitTermination()
    if not table.warehouse.exists(table.name):
        table.merge(
            transform(
                small_frame(stream.sparkSession, [], stream.schema.toNullable().toDDL())
            )
        )
    return table.read()
