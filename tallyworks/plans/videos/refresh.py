"""Report refresh pipeline: upsert a batch into the final table and publish all reports from the same snapshot."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.functions.sqltext import literal
from tallyworks.operators.reshape import stack
from tallyworks.plans.videos import analytics, ingest
from tallyworks.plans.videos.curate import curate, get_final_table, read_entries
from tallyworks.runtime import cached
from tallyworks.sources.landing import Landing
from tallyworks.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Questions:
    """Filters and top-k limit for the reports."""

    category: str = "Sports"
    day: datetime.date = datetime.date(2021, 10, 17)
    keyword: str = "BTS"
    exclude: Sequence[str] = analytics.DOMINANT_CATEGORIES
    k: int = 3


def refresh_reports(
    landing: Landing,
    categories: DataFrame,
    warehouse: Warehouse,
    params: Questions = Questions(),
) -> dict[str, DataFrame]:
    """Upsert landed chart files into ``trending_final``, then overwrite and return the eight report tables.

    Malformed records go to ``rejected_records``. Every step is idempotent, so an interrupted run is safe to retry.
    """
    table = get_final_table(warehouse)
    with cached(ingest.read_chart_records(landing)) as records:
        ingest.write_rejected_records(records, warehouse)
        table.merge(curate(ingest.filter_valid_records(records), categories))

    final_df = table.read()
    country_ratios_df = analytics.compute_channel_ratios(
        final_df, params.exclude, by=["country"]
    )
    return warehouse.replace_all(
        {
            "top_videos_by_country": analytics.get_most_viewed(
                final_df, params.category, params.day, params.k
            ),
            "keyword_videos_by_country": analytics.count_keyword_videos(
                final_df, params.keyword
            ),
            "monthly_top_video": analytics.get_monthly_top_videos(final_df),
            "top_category_share": analytics.compute_top_category_share(final_df),
            "top_channel": analytics.get_top_channels(final_df),
            "category_ranking": analytics.rank_categories(final_df, params.exclude),
            "category_channel_ratio": analytics.compute_channel_ratios(
                final_df, params.exclude
            ),
            "country_category_leaders": country_ratios_df.filter(col("rk") <= params.k),
        }
    )


def summarize_reports(reports: Mapping[str, DataFrame], keyword: str) -> DataFrame:
    """Union all reports into ``report``, ``subject`` and ``measure`` columns, plus country, detail and rank if present."""
    video_exprs = ["video_id AS subject", "view_count AS measure"]
    category_exprs = ["category_title AS subject", "n_videos AS measure"]
    exprs_by_report = {
        "top_videos_by_country": ["country", *video_exprs, "rk"],
        "keyword_videos_by_country": [
            "country",
            f"{literal(keyword)} AS subject",
            "n_videos AS measure",
        ],
        "monthly_top_video": ["country", "year_month AS detail", *video_exprs],
        "top_category_share": [
            "country",
            "scope AS detail",
            "category_title AS subject",
            "category_videos AS measure",
        ],
        "top_channel": ["channel_title AS subject", "n_videos AS measure"],
        "category_ranking": [*category_exprs, "rank_by_videos AS rk"],
        "category_channel_ratio": [*category_exprs, "rk"],
        "country_category_leaders": ["country", *category_exprs, "rk"],
    }
    summary_df = stack(
        {
            name: reports[name].selectExpr(*exprs)
            for name, exprs in exprs_by_report.items()
        },
        "report",
    )
    return summary_df.select("report", "country", "detail", "subject", "measure", "rk")


def trending_reports_refresh(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    params: Questions = Questions(),
) -> DataFrame:
    """Upsert the landed files and summarize all reports. A missing final table is seeded from the loaded entries."""
    warehouse = Warehouse(spark, output)
    categories = ingest.read_categories(spark, sf_dir)
    table = get_final_table(warehouse)
    if not warehouse.exists(table.name):
        table.merge(curate(read_entries(spark, sf_dir), categories, stored=True))
    reports = refresh_reports(
        ingest.get_chart_landing(spark, sf_dir), categories, warehouse, params
    )
    return summarize_reports(reports, params.keyword)
