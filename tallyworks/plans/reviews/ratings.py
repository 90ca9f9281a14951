"""Rating and reader vote statistics by business, user and date. Input rows are not deduplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping,
    length,
)

from tallyworks.functions.dates import month_name
from tallyworks.operators.joins import group_sizes
from tallyworks.operators.profiling import describe_numeric, linear_trends
from tallyworks.operators.ranking import rank_by, top_k_rows
from tallyworks.operators.reshape import stack
from tallyworks.sources.tables import read_table

VOTE_COLUMNS = ("cool", "useful", "funny")

# Reviews with at least this many votes of any one type are treated as unreliable outliers.
VOTE_LIMIT = 10


def has_votes_below_limit(limit: int = VOTE_LIMIT) -> Column:
    """Return a predicate that checks every vote count is non-null and below ``limit``."""
    return expr(" AND ".join(f"{column} < {limit}" for column in VOTE_COLUMNS))


def read_reviews(spark: SparkSession, sf_dir: str, spread: bool = False) -> DataFrame:
    """Read the raw business reviews."""
    return read_table(spark, sf_dir, "business_reviews", spread)


def _mean_stars_by(spark: SparkSession, sf_dir: str, period: Column | str) -> DataFrame:
    rated_reviews = read_reviews(spark, sf_dir).filter(
        "review_date IS NOT NULL AND stars IS NOT NULL"
    )
    return rated_reviews.groupBy(period).agg(
        count("*").alias("n_reviews"), avg("stars").alias("mean_stars")
    )


def review_numeric_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for stars and each vote type."""
    return describe_numeric(read_reviews(spark, sf_dir), ["stars", *VOTE_COLUMNS])


def review_star_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count reviews and distinct businesses per star rating and compare them with the overall totals."""
    counts = (
        read_reviews(spark, sf_dir)
        .rollup("stars")
        .agg(
            grouping("stars").alias("is_total"),
            count("*").alias("n_reviews"),
            count_distinct("business_id").alias("n_businesses"),
        )
    )
    window = Window.partitionBy()
    totals = {
        "all_reviews": F.max("n_reviews").over(window),
        "all_businesses": F.max("n_businesses").over(window),
    }
    return (
        counts.withColumns(totals)
        .filter("is_total = 0")
        .selectExpr(
            "stars",
            "n_reviews",
            "n_reviews / all_reviews AS share",
            "n_businesses",
            "all_businesses",
        )
    )


def top_rated_businesses(
    spark: SparkSession, sf_dir: str, more_than: Sequence[int] = (0, 10), k: int = 10
) -> DataFrame:
    """Return the top ``k`` businesses by mean rating above each review count threshold in ``more_than``."""
    businesses = (
        read_reviews(spark, sf_dir)
        .filter("business_id IS NOT NULL")
        .groupBy("business_id")
        .agg(avg("stars").alias("mean_stars"), count("*").alias("n_reviews"))
        .filter("mean_stars IS NOT NULL")
    )
    order = [desc("mean_stars"), "business_id"]
    return stack(
        {
            n: top_k_rows(businesses.filter(col("n_reviews") > n), order, k)
            for n in more_than
        },
        "more_than",
    )


def most_useful_users(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` users by total ``useful`` votes on their reviews."""
    by_user = (
        read_reviews(spark, sf_dir).filter("user_id IS NOT NULL").groupBy("user_id")
    )
    vote_totals = by_user.agg(expr("coalesce(sum(useful), 0) AS useful_votes"))
    return top_k_rows(vote_totals, [desc("useful_votes"), "user_id"], k)


def rating_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank calendar months by mean star rating across all years."""
    monthly_ratings = _mean_stars_by(
        spark, sf_dir, month_name("review_date").alias("month_name")
    )
    return monthly_ratings.withColumn("rk", rank_by("mean_stars"))


def rating_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean star rating for each day that has reviews."""
    return _mean_stars_by(spark, sf_dir, "review_date")


def reliable_reviews(
    spark: SparkSession, sf_dir: str, limit: int = VOTE_LIMIT
) -> DataFrame:
    """Return reviews with all vote counts below ``limit``, adding text length and the business's review count."""
    reviews = read_reviews(spark, sf_dir)
    filtered = reviews.filter(has_votes_below_limit(limit)).select(
        "review_id",
        "business_id",
        "stars",
        length("review_text").alias("review_length"),
    )
    review_counts = group_sizes(reviews, ["business_id"], "business_review_count")
    return review_counts.attach(filtered).select(
        *filtered.columns, "business_review_count"
    )


def review_length_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a linear regression of each vote type on review length."""
    with_length = read_reviews(spark, sf_dir).withColumn(
        "length", length("review_text")
    )
    return linear_trends(with_length, "length", VOTE_COLUMNS).withColumnRenamed(
        "feature", "vote_type"
    )
