"""End-to-end pipeline from landed files to the final table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tallyworks.operators.reshape import stack
from tallyworks.plans.videos import curate, ingest
from tallyworks.runtime import run_concurrently
from tallyworks.sources.landing import Landing
from tallyworks.sources.warehouse import Warehouse


def build_lakehouse(
    chart_landing: Landing, category_landing: Landing, warehouse: Warehouse
) -> DataFrame:
    """Ingest, audit and curate the chart and category files, and return the final table.

    Each table is fully overwritten, so the job is safe to rerun after an interruption:

    * ``trending`` and ``categories``: typed source data;
    * ``rejected_records`` and ``rejected_documents``: input that failed to parse;
    * ``file_inventory``, ``category_audit``, ``entry_audit`` and ``missing_channels``: reports;
    * ``trending_duplicates`` and ``trending_final``: dropped duplicates and curated rows.
    """
    spark = warehouse.spark

    def write_inventory() -> None:
        listings = {
            "charts": ingest.describe_files(
                chart_landing, "trending", ingest.TRENDING_SUFFIX
            ),
            "lookups": ingest.describe_files(
                category_landing, "category", ingest.CATEGORY_SUFFIX
            ),
        }
        warehouse.replace(
            "file_inventory", stack(listings, "landing").hint("rebalance")
        )

    entries, categories, _ = run_concurrently(
        spark,
        partial(ingest.load_entries, chart_landing, warehouse),
        partial(ingest.load_categories, category_landing, warehouse),
        write_inventory,
    )
    reports = {
        "category_audit": ingest.audit_categories(categories),
        "entry_audit": curate.audit_entries(entries, categories),
        "missing_channels": entries.filter("channel_title IS NULL").hint("rebalance"),
    }
    final_df, _, _ = run_concurrently(
        spark,
        partial(curate.publish_final, entries, categories, warehouse),
        partial(warehouse.replace_all, reports),
        lambda: warehouse.replace(
            "trending_duplicates", curate.get_removed_duplicates(entries, categories)
        ),
    )
    return final_df
