"""Parse stored election result pages into county-level vote counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, lower, transform

from tallyworks.functions.parsing import parse_grouped_number
from tallyworks.functions.strings import before_first, recode, remove_first, slug_url
from tallyworks.operators.dedup import keep_latest
from tallyworks.operators.ordering import with_row_index
from tallyworks.runtime import cached
from tallyworks.sources.html import select_texts
from tallyworks.sources.tables import read_table
from tallyworks.sources.warehouse import Warehouse

STATE_URL_TEMPLATE = "https://results.example/2020-elections/{}-president-results"

# CSS selectors for the county names, vote cells and candidate labels on a result page.
RESULT_SELECTORS = {
    "names": "div.jsx-1858457747 .jsx-1505179373 div.publico-txt",
    "cells": "div.jsx-1858457747 div.jsx-3437879980",
    "labels": "div.jsx-1858457747 span.jsx-4189516194",
}
FULLY_COUNTED = "100% in"

# Number of districts for states whose pages have a district table after the county table.
DISTRICTS = {"maine": 2, "nebraska": 3}


def parse_county_votes(pages: DataFrame) -> DataFrame:
    """Parse county votes for the first, second and all other candidates from the latest page per URL.

    Each candidate label appears twice per table. Cells are grouped by candidate: a header, then one
    count per county. Missing or non-numeric counts become null, and nulls propagate to sums.
    """
    latest_pages = keep_latest(pages, "url", "page_id").select(
        "page_id", "state_name", "html"
    )
    tables = select_texts(latest_pages, RESULT_SELECTORS).withColumns(
        {
            "districts": coalesce(recode(col("state_name"), DISTRICTS), lit(0)),
            "counts": transform("cells", parse_grouped_number),
        }
    )
    with_dimensions = tables.selectExpr(
        "*",
        "greatest(size(names) - districts, 0) AS n",
        "int(size(labels) / if(districts > 0, 4, 2)) AS candidates",
    )
    # Build each county's struct before the explode, which would otherwise copy the whole page per county.
    counties_expr = """posexplode(transform(slice(names, 1, n), (name, row) -> struct(
        name,
        get(counts, row + 1) AS first_votes,
        get(counts, (n + 1) + row + 1) AS second_votes,
        if(candidates <= 2, 0, aggregate(
            sequence(2, candidates - 1), 0L, (votes, block) -> try_add(votes, get(counts, block * (n + 1) + row + 1))
        )) AS other_votes))) AS (row, county)"""
    county_name = lower(remove_first(col("county.name"), FULLY_COUNTED))
    return with_dimensions.selectExpr("page_id", "state_name", counties_expr).select(
        "page_id",
        (col("row") + 1).alias("position"),
        concat_ws(",", "state_name", county_name).alias("state_county"),
        "county.first_votes",
        "county.second_votes",
        "county.other_votes",
    )


def export_results(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write all states' votes with a row index to the ``county_results`` CSV table and read it back."""
    with cached(parse_county_votes(pages)) as votes:
        indexed = with_row_index(votes, "row_index", ["page_id", "position"], start=1)
    return warehouse.export_csv(
        "county_results", indexed.select("row_index", *votes.columns)
    )


def read_result_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the stored result pages."""
    return read_table(spark, sf_dir, "result_pages", spread=True)


def state_page_urls(
    spark: SparkSession, sf_dir: str, template: str = STATE_URL_TEMPLATE
) -> DataFrame:
    """Return the result page URL and stored page count for each state in ``county_vertices``."""
    states = (
        read_table(spark, sf_dir, "county_vertices").select("state_name").distinct()
    )
    urls = read_table(spark, sf_dir, "result_pages").select("url").distinct()
    counts = urls.groupBy(before_first("url", "?").alias("url")).agg(
        count("*").alias("n_pages")
    )
    state_urls = states.withColumn("url", slug_url("state_name", template))
    return state_urls.join(counts, "url", "left").selectExpr(
        "state_name", "url", "coalesce(n_pages, 0) AS n_pages"
    )


def election_results_export(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Export county votes to CSV with a row index and read the export back."""
    return export_results(read_result_pages(spark, sf_dir), Warehouse(spark, output))
