"""Trending video analytics by video, channel, category and country. Each function takes the final table as input."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, expr, grouping

from tallyworks.functions.dates import month_start
from tallyworks.functions.numbers import percent_unrounded, percent
from tallyworks.operators.profiling import approximate_distinct
from tallyworks.operators.ranking import top_rows_per_group, rank_by, top_k_with_ties

# Excluded by default because they dominate every chart and obscure the other categories.
DOMINANT_CATEGORIES = ("Music", "Entertainment")


def _count_distinct_videos() -> Column:
    return count_distinct("video_id").alias("n_videos")


def _exclude_categories(df: DataFrame, exclude: Sequence[str]) -> DataFrame:
    title = col("category_title")
    return df.filter(title.isNotNull() & ~title.isin(*exclude))


def get_most_viewed(
    df: DataFrame, category: str, day: datetime.date, k: int = 3
) -> DataFrame:
    """Return each country's top ``k`` rows by views for a category and day, including ties, with rank ``rk``."""
    filtered_df = df.filter(
        (col("category_title") == category) & (col("trending_date") == day)
    )
    return top_k_with_ties(filtered_df, "view_count", k, by=["country"])


def count_keyword_videos(df: DataFrame, keyword: str) -> DataFrame:
    """Count distinct videos per country with a title containing ``keyword`` (case-sensitive)."""
    return (
        df.filter(col("title").contains(keyword))
        .groupBy("country")
        .agg(_count_distinct_videos())
    )


def get_monthly_top_videos(df: DataFrame) -> DataFrame:
    """Return the most viewed rows per country and month, including ties, with likes as a percentage of views."""
    valid_df = df.filter("trending_date IS NOT NULL AND view_count IS NOT NULL")
    with_month_df = valid_df.withColumn("year_month", month_start("trending_date"))
    return top_rows_per_group(
        with_month_df, "view_count", by=["country", "year_month"]
    ).select(
        "country",
        "year_month",
        "video_id",
        "trending_date",
        "title",
        "channel_title",
        "category_title",
        "view_count",
        percent("likes", "view_count").alias("likes_ratio"),
    )


def compute_top_category_share(df: DataFrame) -> DataFrame:
    """Compute the top categories' share of each country's distinct videos.

    Categories are ranked by video count across all countries when ``scope`` is ``overall``, and within
    the country when it is ``country``. Ties are included, and null category titles are not ranked.
    """
    # Count videos per country, per title and per both in one pass; later steps use only these aggregates.
    counts_df = (
        df.select("country", "category_title", "video_id")
        .distinct()
        .groupingSets(
            [["country", "category_title"], ["country"], ["category_title"]],
            "country",
            "category_title",
        )
        .agg(
            _count_distinct_videos(),
            grouping("country").alias("any_country"),
            grouping("category_title").alias("any_title"),
        )
        .filter("any_title = 1 OR category_title IS NOT NULL")
    )
    country_window = Window.partitionBy("country", "any_country")
    country_videos = F.max(expr("if(any_title = 1, n_videos, 0)")).over(country_window)
    is_top = col("n_videos") == F.max(expr("if(any_title = 0, n_videos, 0)")).over(
        country_window
    )
    is_top_overall = F.max(expr("any_country = 1 AND leads")).over(
        Window.partitionBy("category_title")
    )
    scopes = expr(
        "array_compact(array(if(leads_overall, 'overall', NULL), if(leads, 'country', NULL)))"
    )
    return (
        counts_df.withColumns({"country_videos": country_videos, "leads": is_top})
        .withColumn("leads_overall", is_top_overall)
        .filter("any_country = 0 AND any_title = 0")
        .select(
            explode(scopes).alias("scope"),
            "country",
            "category_title",
            col("n_videos").alias("category_videos"),
            "country_videos",
            percent("n_videos", "country_videos").alias("percentage"),
        )
    )


def get_top_channels(df: DataFrame) -> DataFrame:
    """Return the channel titles with the most distinct videos. Null titles are grouped as one channel."""
    return top_rows_per_group(
        df.groupBy("channel_title").agg(_count_distinct_videos()), "n_videos"
    )


def rank_categories(
    df: DataFrame, exclude: Sequence[str] = DOMINANT_CATEGORIES
) -> DataFrame:
    """Rank the categories not in ``exclude`` by row count and by distinct video count."""
    counts_df = (
        _exclude_categories(df, exclude)
        .groupBy("category_title")
        .agg(count("*").alias("n_rows"), _count_distinct_videos())
    )
    return counts_df.select(
        "category_title",
        "n_rows",
        rank_by("n_rows").alias("rank_by_rows"),
        "n_videos",
        rank_by("n_videos").alias("rank_by_videos"),
    )


def compute_channel_ratios(
    df: DataFrame, exclude: Sequence[str] = DOMINANT_CATEGORIES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute channels per 100 videos for categories not in ``exclude``; ``rk`` ranks by video count per ``by`` group."""
    grouped = _exclude_categories(df, exclude).groupBy(*by, "category_title")
    counts_df = grouped.agg(
        _count_distinct_videos(), count_distinct("channel_title").alias("n_channels")
    )
    ratios_df = counts_df.withColumn(
        "channels_per_100", percent_unrounded("n_channels", "n_videos")
    )
    return ratios_df.withColumn("rk", rank_by("n_videos", by))


def estimate_reach(df: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct video and channel counts per country and category."""
    return df.groupBy("country", "category_title").agg(
        count("*").alias("n_rows"),
        approximate_distinct("video_id").alias("approx_videos"),
        approximate_distinct("channel_title").alias("approx_channels"),
    )
