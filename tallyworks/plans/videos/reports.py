"""Run the ``analytics`` queries on the loaded entries, curating only the columns each query needs."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.operators.profiling import approximate_quartiles
from tallyworks.plans.videos import analytics
from tallyworks.plans.videos.analytics import DOMINANT_CATEGORIES
from tallyworks.plans.videos.curate import (
    curate,
    read_entries,
    deduplicate_entries,
    with_category_titles,
)
from tallyworks.plans.videos.ingest import read_categories
from tallyworks.runtime import stored

METRIC_COLUMNS = ("view_count", "likes", "dislikes", "comment_count")


def _read_deduplicated_entries(
    spark: SparkSession, sf_dir: str, *fields: str
) -> DataFrame:
    return deduplicate_entries(read_entries(spark, sf_dir), fields)


def _read_entries_with_categories(
    spark: SparkSession, sf_dir: str, *fields: str
) -> DataFrame:
    return with_category_titles(
        _read_deduplicated_entries(spark, sf_dir, "category_id", *fields),
        read_categories(spark, sf_dir),
    )


def top_videos_by_country(
    spark: SparkSession,
    sf_dir: str,
    category: str = "Sports",
    day: datetime.date = datetime.date(2021, 10, 17),
    k: int = 3,
) -> DataFrame:
    """Return each country's ``k`` most viewed videos for a category and day, including ties."""
    return analytics.get_most_viewed(
        curate(read_entries(spark, sf_dir), read_categories(spark, sf_dir)),
        category,
        day,
        k,
    )


def keyword_videos_by_country(
    spark: SparkSession, sf_dir: str, keyword: str = "BTS"
) -> DataFrame:
    """Count distinct videos per country with a title containing ``keyword`` (case-sensitive)."""
    entries = read_entries(spark, sf_dir)
    # Only videos with a match need deduplication. Writing out their ids gives Spark size statistics for a broadcast join.
    matching_ids_df = stored(
        entries.filter(col("title").contains(keyword)).select("video_id").distinct(),
        "matching-videos",
    )
    return analytics.count_keyword_videos(
        deduplicate_entries(
            entries.join(matching_ids_df, "video_id", "semi"), ["title"]
        ),
        keyword,
    )


def monthly_top_video(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most viewed entries per country and month, with likes as a percentage of views."""
    return analytics.get_monthly_top_videos(
        _read_entries_with_categories(
            spark, sf_dir, "title", "channel_title", "view_count", "likes"
        )
    )


def top_category_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of each country's videos in the top category overall and in that country's top category."""
    return analytics.compute_top_category_share(
        _read_entries_with_categories(spark, sf_dir)
    )


def top_channel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the channel titles with the most distinct videos, including ties."""
    return analytics.get_top_channels(
        _read_deduplicated_entries(spark, sf_dir, "channel_title")
    )


def category_ranking(
    spark: SparkSession, sf_dir: str, exclude: Sequence[str] = DOMINANT_CATEGORIES
) -> DataFrame:
    """Rank categories by entry count and by distinct video count, excluding Music and Entertainment by default."""
    return analytics.rank_categories(
        _read_entries_with_categories(spark, sf_dir), exclude
    )


def category_channel_ratio(
    spark: SparkSession, sf_dir: str, exclude: Sequence[str] = DOMINANT_CATEGORIES
) -> DataFrame:
    """Compute channels per 100 videos for each category. A low ratio means a few channels dominate it."""
    return analytics.compute_channel_ratios(
        _read_entries_with_categories(spark, sf_dir, "channel_title"), exclude
    )


def country_category_leaders(
    spark: SparkSession,
    sf_dir: str,
    exclude: Sequence[str] = DOMINANT_CATEGORIES,
    k: int = 3,
) -> DataFrame:
    """Return each country's top ``k`` categories by distinct video count, with channels per 100 videos."""
    ranked_df = analytics.compute_channel_ratios(
        _read_entries_with_categories(spark, sf_dir, "channel_title"),
        exclude,
        by=["country"],
    )
    return ranked_df.filter(col("rk") <= k)


def category_reach_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return entry counts and approximate distinct video and channel counts per country and category."""
    return analytics.estimate_reach(
        _read_entries_with_categories(spark, sf_dir, "channel_title")
    )


def trending_quartiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the range and approximate quartiles of each metric per country, before curation."""
    quartiles_df = approximate_quartiles(
        read_entries(spark, sf_dir), METRIC_COLUMNS, by=["country"]
    )
    return quartiles_df.withColumnRenamed("feature", "measure")
