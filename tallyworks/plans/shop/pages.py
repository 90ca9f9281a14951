"""Build the review page manifest, validate stored pages and extract their reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    btrim,
    col,
    expr,
    lit,
    posexplode,
    size,
    split,
    try_element_at,
)

from tallyworks.functions.parsing import parse_grouped_number
from tallyworks.operators.dedup import keep_latest
from tallyworks.operators.ordering import with_row_index
from tallyworks.operators.reshape import repeat_rows
from tallyworks.runtime import cached, run_concurrently
from tallyworks.sources.html import explode_element_texts, select_texts
from tallyworks.sources.tables import read_table
from tallyworks.sources.warehouse import Warehouse

# CSS selectors for each review field and for the product's total review count.
REVIEW_FIELD_SELECTORS = {
    "customer_name": "span.a-profile-name",
    "review_title": "a.review-title-content",
    "rating": "i.review-rating",
    "review_body": "span[data-hook=review-body]",
}
REVIEW_COUNT_SELECTOR = "#filter-info-section"

# Number of featured reviews at the top of each page. They match only the name and rating selectors.
N_FEATURED_REVIEWS = 2
REVIEWS_PER_PAGE = 10
FIRST_PAGE_PARAM = "pageNumber=1"

DEFAULT_SELECTORS = ("title", "div.ad", "nav a", "html[lang=es] h1")


def extract_review_fields(pages: DataFrame) -> DataFrame:
    """Extract one array per review field for each page, setting ``aligned`` if all arrays have the same length."""
    field_arrays = select_texts(pages.select("page_id", "html"), REVIEW_FIELD_SELECTORS)
    without_featured = {
        field: F.slice(field, N_FEATURED_REVIEWS + 1, size(field))
        for field in ("customer_name", "rating")
    }
    distinct_lengths = array_distinct(array(*map(size, REVIEW_FIELD_SELECTORS)))
    return field_arrays.withColumns(without_featured).withColumn(
        "aligned", size(distinct_lengths) == 1
    )


def count_review_fields(field_arrays: DataFrame) -> DataFrame:
    """Return the per-page length of each array produced by ``extract_review_fields``."""
    lengths = field_arrays.select(
        "page_id", *map(size, REVIEW_FIELD_SELECTORS), "aligned"
    )
    return lengths.toDF(
        "page_id", "n_names", "n_titles", "n_ratings", "n_bodies", "aligned"
    )


def explode_reviews(field_arrays: DataFrame) -> DataFrame:
    """Return one row per review, skipping misaligned pages where zipping would mix fields of different reviews."""
    return (
        field_arrays.filter("aligned")
        .select(
            "page_id",
            posexplode(arrays_zip(*REVIEW_FIELD_SELECTORS)).alias("position", "review"),
        )
        .selectExpr("page_id", "position + 1 AS position", "review.*")
        .withColumns(
            {
                field: btrim(field, lit("\n"))
                for field in ("review_title", "review_body")
            }
        )
    )


def export_reviews(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the reviews from each page's latest fetch, with a row index, to the ``product_reviews`` CSV table.

    Pages with mismatched field counts are skipped and recorded in ``misaligned_pages``.
    """
    with cached(
        extract_review_fields(keep_latest(pages, "url", "page_id"))
    ) as field_arrays:
        reviews = with_row_index(
            explode_reviews(field_arrays), "row_index", ["page_id", "position"]
        )
        exported, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.export_csv(
                "product_reviews", reviews.select("row_index", *reviews.columns[:-1])
            ),
            lambda: warehouse.replace(
                "misaligned_pages",
                count_review_fields(field_arrays)
                .filter("NOT aligned")
                .hint("rebalance"),
            ),
        )
    return exported


def build_page_manifest(
    pages: DataFrame, page_size: int = REVIEWS_PER_PAGE
) -> DataFrame:
    """Generate the expected page URLs from each product's review count, with an ``is_stored`` flag."""
    first_pages = keep_latest(
        pages.filter(col("url").endswith(FIRST_PAGE_PARAM)), "url", "page_id"
    )
    tokens = split(try_element_at("texts", lit(-1)), r"(?U)\s+")
    numeric_tokens = F.filter(
        tokens, lambda token: token.rlike(r"\A[0-9]([0-9,]*[0-9])?\z")
    )
    products = (
        select_texts(
            first_pages.select("url", "html"), {"texts": REVIEW_COUNT_SELECTOR}
        )
        .select(
            "url",
            parse_grouped_number(try_element_at(numeric_tokens, lit(-1))).alias(
                "review_count"
            ),
        )
        .dropna()
        .withColumn(
            "n_pages", expr(f"greatest(review_count - 1, 0) DIV {page_size} + 1")
        )
    )
    expected_urls = repeat_rows(products, "url", "n_pages").selectExpr(
        "left(url, length(url) - 1) || (copy + 1) AS url",
        "int(copy + 1) AS page_number",
        "review_count",
    )
    stored_urls = pages.select("url").distinct().withColumn("is_stored", lit(True))
    return expected_urls.join(stored_urls, "url", "left").fillna({"is_stored": False})


def _read_product_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "product_pages", spread=True)


def product_page_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List all review page URLs for each product so that missing pages can be fetched."""
    return build_page_manifest(_read_product_pages(spark, sf_dir))


def product_page_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the values of each review field per stored page and flag whether the counts match."""
    return count_review_fields(
        extract_review_fields(_read_product_pages(spark, sf_dir))
    )


def product_reviews_export(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Export all reviews to CSV with a row index and read the export back."""
    return export_reviews(_read_product_pages(spark, sf_dir), Warehouse(spark, output))


def html_select_text(
    spark: SparkSession, sf_dir: str, selectors: Sequence[str] = DEFAULT_SELECTORS
) -> DataFrame:
    """Extract the text of every element that matches any of the CSS selectors in the stored web pages."""
    return explode_element_texts(
        read_table(spark, sf_dir, "pages", spread=True).select("page_id", "html"),
        selectors,
    )
