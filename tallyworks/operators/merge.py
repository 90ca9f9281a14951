"""Upserts into a warehouse table, with conflicts resolved by row content rather than arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tallyworks.operators.joins import join_null_safe, prefilter_by_keys
from tallyworks.runtime import cached, collect_bounded
from tallyworks.sources.warehouse import Warehouse


@dataclass(frozen=True)
class KeyedTable:
    """A partitioned table with one row per key. Merges read only affected partitions and write only changed rows.

    When two rows share a key, the one with the greater ``order`` values is kept, with nulls sorting lowest.
    Merges are therefore idempotent and order-independent, so a stream can safely restart. The partition
    expression ``part`` must be derived from the key and yield strings of letters, digits and hyphens.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    order: Sequence[str]
    part: Column

    def read(self) -> DataFrame:
        return self.warehouse.read(self.name)

    def merge(self, source_df: DataFrame) -> DataFrame:
        """Upsert ``source_df``, which must already be deduplicated by key.

        Returns the changed keys, with ``merge_result`` set to ``inserted`` or ``updated``.
        """
        if not self.warehouse.exists(self.name):
            target_df = self.warehouse.replace(self.name, source_df, self.part)
            return target_df.select(*self.keys, lit("inserted").alias("merge_result"))

        # Caching gives Spark size statistics, so it broadcasts a small batch and shuffles only for
        # a large one. Even then, only the target rows that the batch may update are shuffled.
        with cached(source_df), cached(self._changes(source_df)) as changes_df:
            if changes_df.isEmpty():
                upserted_df = changes_df.limit(0)
            else:
                upserted_df = self.warehouse.append_changes(
                    self.name, changes_df, self.keys, self.part
                )
        return upserted_df.select(*self.keys, "merge_result")

    def compact(self) -> None:
        """Compact the data files to one row per key, for tools that read them directly."""
        self.warehouse.compact(self.name, self.part)

    def _changes(self, source_df: DataFrame) -> DataFrame:
        target_df, _ = prefilter_by_keys(
            self.warehouse.read(self.name, self._parts(source_df)), source_df, self.keys
        )
        matched_df = join_null_safe(
            target_df, source_df.select(*self.keys), self.keys, "left_semi"
        )
        matched_df = matched_df.select(*self.keys, struct(*self.order).alias("_stored"))
        is_new = col("_stored").isNull()
        return (
            join_null_safe(source_df, matched_df, self.keys, "left")
            .filter(is_new | (struct(*self.order) > col("_stored")))
            .select(
                *source_df.columns,
                when(is_new, "inserted").otherwise("updated").alias("merge_result"),
            )
        )

    def _parts(self, df: DataFrame) -> set[str]:
        return {
            row[0]
            for row in collect_bounded(
                df.select(self.part).distinct(), f"parts of {self.name}"
            )
        }
