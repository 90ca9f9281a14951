"""Ingest landed chart and category files into typed tables and quarantine malformed input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    lit,
    split,
    try_parse_json,
    try_variant_get,
    when,
)

from tallyworks.errors import require
from tallyworks.functions.strings import before_first, file_name
from tallyworks.operators.dedup import duplicate_keys, key_counts, singleton_rows
from tallyworks.operators.reshape import stack
from tallyworks.runtime import cached
from tallyworks.sources.csv_files import cast_records
from tallyworks.sources.landing import Landing, TableLanding
from tallyworks.sources.tables import read_table
from tallyworks.sources.warehouse import Warehouse

# File name suffixes for chart and category files. Both file names start with a country code.
TRENDING_SUFFIX = "_trending_data.csv"
CATEGORY_SUFFIX = "_category_id.json"

# Strings that represent null in chart files.
NULL_TOKENS = ("\\N", "NULL", "NUL", "")

# Chart record schema, in CSV column order.
ENTRY_TYPES = {
    "video_id": "string",
    "title": "string",
    "published_at": "date",
    "channel_id": "string",
    "channel_title": "string",
    "category_id": "int",
    "trending_date": "date",
    "view_count": "bigint",
    "likes": "bigint",
    "dislikes": "bigint",
    "comment_count": "bigint",
    "comment_disabled": "boolean",
}

# Entries are parsed as maps because the nested object containing the title can have any key.
CATEGORY_DOCUMENT_SCHEMA = "struct<items: array<map<string, variant>>>"


def _extract_country() -> Column:
    return before_first(file_name("file_path"), "_").alias("country")


def describe_files(landing: Landing, kind: str, suffix: str) -> DataFrame:
    """List the files in a landing zone, labeling those ending in ``suffix`` as ``kind`` and the rest as ``other``."""
    has_suffix = col("file_path").endswith(suffix)
    return landing.listing().select(
        "file_path",
        file_name("file_path").alias("file_name"),
        when(has_suffix, kind).otherwise("other").alias("kind"),
        when(has_suffix, _extract_country()).alias("country"),
        "size_bytes",
    )


def read_chart_records(landing: Landing) -> DataFrame:
    """Read and cast all chart records, including their ``country``, ``file_path`` and ``bad_fields``."""
    records = landing.csv_records(f"*{TRENDING_SUFFIX}", list(ENTRY_TYPES))
    return cast_records(
        records.select(*ENTRY_TYPES, _extract_country(), "file_path"),
        ENTRY_TYPES,
        NULL_TOKENS,
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the chart records whose fields all parsed successfully."""
    return records.filter("bad_fields IS NULL").drop("bad_fields", "raw_record")


def write_rejected_records(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``rejected_records`` with the chart records that have a malformed field."""
    rejected_df = records.filter("bad_fields IS NOT NULL").select(
        "file_path", "bad_fields", "raw_record"
    )
    return warehouse.replace("rejected_records", rejected_df.hint("rebalance"))


def load_entries(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Write the ``trending`` and ``rejected_records`` tables, reconciling their row counts with the input."""
    with cached(read_chart_records(landing)) as records:
        n_read = records.count()
        n_rejected = write_rejected_records(records, warehouse).count()

        def validate_row_counts(entries: DataFrame) -> None:
            n_accepted = entries.count()
            message = f"read {n_read} records, but accepted {n_accepted} and rejected {n_rejected}"
            require(n_accepted + n_rejected == n_read, message)

        return warehouse.replace(
            "trending", filter_valid_records(records), check=validate_row_counts
        )


def read_category_documents(landing: Landing) -> DataFrame:
    """Parse each category file into ``document``, which is null unless the file is a single JSON object."""
    # The parser stops after the first JSON value, so wrap the body in an array to detect trailing content.
    parsed_json = try_parse_json(concat(lit("["), "body", lit("]")))
    documents = try_variant_get(parsed_json, "$", f"array<{CATEGORY_DOCUMENT_SCHEMA}>")
    return (
        landing.documents(f"*{CATEGORY_SUFFIX}")
        .withColumn("document", documents)
        .withColumn("document", expr("if(size(document) = 1, document[0], NULL)"))
    )


def flatten_categories(documents: DataFrame) -> DataFrame:
    """Flatten documents to one ``(country, category_id, category_title)`` row per entry child that has a title."""
    return (
        documents.select(_extract_country(), explode("document.items").alias("entry"))
        .selectExpr(
            "country",
            "try_cast(entry['id'] AS string) AS id",
            "explode(map_values(entry)) AS child",
        )
        .selectExpr(
            "country",
            r"if(id RLIKE r'\A-?[0-9]+\z', try_cast(id AS int), NULL) AS category_id",
            "try_variant_get(child, '$.title', 'string') AS category_title",
        )
        .dropna()
    )


def load_categories(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Write the ``categories`` and ``rejected_documents`` tables."""
    documents = read_category_documents(landing)
    tables = {
        "categories": flatten_categories(documents),
        "rejected_documents": documents.filter("document IS NULL").drop("document"),
    }
    return warehouse.replace_all(tables)["categories"]


def audit_categories(categories: DataFrame) -> DataFrame:
    """Find duplicate entries, duplicate titles within a country, and titles that occur once across all countries."""
    findings = {
        "repeated_entry": duplicate_keys(
            categories, ["country", "category_id", "category_title"]
        ),
        "repeated_title": duplicate_keys(categories, ["country", "category_title"]),
        "single_title": singleton_rows(categories, ["category_title"]).withColumn(
            "n_rows", lit(1)
        ),
    }
    return stack(findings, "finding")


def get_chart_landing(spark: SparkSession, sf_dir: str) -> TableLanding:
    """Return the landing zone for chart files."""
    return TableLanding(read_table(spark, sf_dir, "landed_files", spread=True))


def get_category_landing(spark: SparkSession, sf_dir: str) -> TableLanding:
    """Return the landing zone for category files."""
    return TableLanding(read_table(spark, sf_dir, "category_files"))


def read_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read categories directly from the landed JSON documents."""
    return flatten_categories(
        read_category_documents(get_category_landing(spark, sf_dir))
    )


def landed_file_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every landed file with its size, its kind and the country parsed from its name."""
    chart_landing = TableLanding(read_table(spark, sf_dir, "landed_files"))
    listings = {
        "landed_files": describe_files(chart_landing, "trending", TRENDING_SUFFIX),
        "category_files": describe_files(
            get_category_landing(spark, sf_dir), "category", CATEGORY_SUFFIX
        ),
    }
    return stack(listings, "source_table")


def trending_csv_ingest(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Load the landed chart files into a typed table and quarantine malformed records."""
    return load_entries(get_chart_landing(spark, sf_dir), Warehouse(spark, output))


def trending_rejected_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rejected records per chart file and malformed field."""
    rejected_df = read_chart_records(get_chart_landing(spark, sf_dir)).filter(
        "bad_fields IS NOT NULL"
    )
    bad_fields_df = rejected_df.select(
        "country", "file_path", explode(split("bad_fields", ",")).alias("field")
    )
    return key_counts(bad_fields_df, bad_fields_df.columns)


def category_json_flatten(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Load the category table from the landed JSON documents."""
    return load_categories(
        get_category_landing(spark, sf_dir), Warehouse(spark, output)
    )


def category_title_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the category table for duplicate titles and titles that occur only once."""
    return audit_categories(read_categories(spark, sf_dir))
