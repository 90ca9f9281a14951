"""Build the final table: drop invalid ids, deduplicate by video, day and country, and add category titles."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnull,
    lit,
    sort_array,
    when,
)

from tallyworks.errors import require
from tallyworks.functions.dates import month_start
from tallyworks.functions.hashing import surrogate_key
from tallyworks.operators.dedup import (
    duplicate_keys,
    keep_greatest,
    keep_greatest_stored,
    row_number_by_key,
)
from tallyworks.operators.joins import join_null_safe, prefilter_by_keys
from tallyworks.operators.merge import KeyedTable
from tallyworks.operators.reshape import union_all
from tallyworks.plans.videos.ingest import (
    ENTRY_TYPES,
    filter_valid_records,
    read_chart_records,
    get_chart_landing,
    read_categories,
)
from tallyworks.runtime import run_concurrently, materialize
from tallyworks.sources.landing import Landing
from tallyworks.sources.tables import read_table
from tallyworks.sources.warehouse import Warehouse, make_unique_key_check

KEY = ["video_id", "trending_date", "country"]

# Deduplication keeps the most viewed entry per key. The other fields break ties, so the
# result is deterministic regardless of input order.
PREFERENCE = [
    "view_count",
    *[field for field in ENTRY_TYPES if field not in (*KEY, "view_count")],
]

COLUMNS = [
    "video_id",
    "title",
    "published_at",
    "channel_id",
    "channel_title",
    "category_id",
    "category_title",
    "trending_date",
    "view_count",
    "likes",
    "dislikes",
    "comment_count",
    "comment_disabled",
    "country",
]

# '#NAME?' comes from a spreadsheet misreading an id as a formula. This predicate also filters out null ids.
HAS_USABLE_ID = "video_id != '#NAME?'"


def _titles(categories: DataFrame) -> DataFrame:
    return categories.groupBy("country", "category_id").agg(
        F.min("category_title").alias("category_title")
    )


def with_category_titles(entries: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category_title``: the minimum title for the country and category id, falling back to the id as a string."""
    # Broadcast explicitly: there are only dozens of categories per country, but Spark can't estimate that from the JSON.
    joined_df = entries.join(
        broadcast(_titles(categories)), ["country", "category_id"], "left"
    )
    return joined_df.withColumn(
        "category_title", expr("coalesce(category_title, string(category_id))")
    )


def deduplicate_entries(
    entries: DataFrame, fields: Collection[str] = PREFERENCE, stored: bool = False
) -> DataFrame:
    """Deduplicate entries with valid ids by video, day and country, returning the key columns and ``fields``.

    Tie-breakers after the last requested field can't affect the result, so they are pruned.
    Set ``stored`` for table-backed input, which is scanned more than once to reduce the rows shuffled.
    """
    order_cols = PREFERENCE[: max(map(PREFERENCE.index, fields)) + 1]
    dedup_fn = keep_greatest_stored if stored else keep_greatest
    return dedup_fn(
        entries.filter(HAS_USABLE_ID).select(*KEY, *order_cols), KEY, order_cols
    ).select(*KEY, *fields)


def curate(
    entries: DataFrame, categories: DataFrame, stored: bool = False
) -> DataFrame:
    """Build the final table's rows. ``id`` is a stable surrogate key derived from the key columns."""
    enriched_df = with_category_titles(
        deduplicate_entries(entries, stored=stored), categories
    )
    return enriched_df.select(surrogate_key(*KEY).alias("id"), *COLUMNS)


def get_removed_duplicates(entries: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the entries dropped by deduplication; ``dup_number`` is the row number per key, starting at 2."""
    valid_df = entries.filter(HAS_USABLE_ID).select(*KEY, *PREFERENCE)
    duplicates_df = row_number_by_key(valid_df, KEY, PREFERENCE, "dup_number").filter(
        "dup_number > 1"
    )
    return with_category_titles(duplicates_df, categories).select(
        *COLUMNS, col("dup_number").cast("int")
    )


def audit_entries(entries: DataFrame, categories: DataFrame) -> DataFrame:
    """Reconcile loaded and final row counts per country, and count rows missing a channel or category title."""
    category_counts_df = entries.groupBy("country", "category_id").agg(
        count("*").alias("n_loaded"),
        count_if(expr(HAS_USABLE_ID)).alias("n_usable"),
        count_if(isnull("channel_title")).alias("n_no_channel"),
    )
    is_title_missing = isnull("category_title")
    loaded_counts_df = (
        category_counts_df.join(_titles(categories), ["country", "category_id"], "left")
        .groupBy("country")
        .agg(
            *[
                F.sum(col_name).alias(col_name)
                for col_name in ("n_loaded", "n_usable", "n_no_channel")
            ],
            F.sum(when(is_title_missing, col("n_loaded")).otherwise(0)).alias(
                "n_untitled"
            ),
            sort_array(collect_list(when(is_title_missing, col("category_id")))).alias(
                "ids"
            ),
        )
    )
    final_counts_df = (
        entries.filter(HAS_USABLE_ID).select(*KEY).distinct().groupBy("country").count()
    )
    return loaded_counts_df.join(final_counts_df, "country", "left").selectExpr(
        "country",
        "n_loaded",
        "n_loaded - n_usable AS n_bad_id",
        "n_usable - coalesce(count, 0) AS n_duplicate",
        "coalesce(count, 0) AS n_final",
        "n_no_channel",
        "n_untitled",
        "array_join(cast(ids AS array<string>), ',') AS untitled_ids",
    )


def get_final_table(warehouse: Warehouse) -> KeyedTable:
    """Return the ``trending_final`` table, partitioned by trending month."""
    month = coalesce(month_start("trending_date"), lit("undated"))
    return KeyedTable(warehouse, "trending_final", KEY, PREFERENCE, month)


def publish_final(
    entries: DataFrame, categories: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the final table after validating that ids are unique and the title join preserved the row count.

    ``entries`` may be the final table itself.
    """

    def validate_output(written_df: DataFrame) -> None:
        keys_df = entries.filter(HAS_USABLE_ID).select(*KEY).distinct()
        n_keys, n_rows, _ = run_concurrently(
            warehouse.spark,
            keys_df.count,
            written_df.count,
            lambda: make_unique_key_check("id")(written_df),
        )
        require(
            n_rows == n_keys,
            f"adding category titles turned {n_keys} rows into {n_rows}",
        )

    table = get_final_table(warehouse)
    return warehouse.replace(
        table.name,
        curate(entries, categories, stored=True),
        table.part,
        validate_output,
    )


def curate_batch(landing: Landing, categories: DataFrame) -> DataFrame:
    """Curate the valid records in a batch of landed chart files using the final table's rules."""
    return curate(filter_valid_records(read_chart_records(landing)), categories)


def merge_landed_files(
    landing: Landing, categories: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert newly landed chart files into the final table and return the changed keys."""
    return get_final_table(warehouse).merge(curate_batch(landing, categories))


def read_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the loaded chart entries, which are typed but not yet curated."""
    return read_table(spark, sf_dir, "trending_videos")


def trending_curate(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Curate the loaded entries, then validate and publish the final table."""
    warehouse = Warehouse(spark, output)
    return publish_final(
        read_entries(spark, sf_dir), read_categories(spark, sf_dir), warehouse
    )


def trending_duplicates(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the table of entries dropped by deduplication."""
    duplicates_df = get_removed_duplicates(
        read_entries(spark, sf_dir), read_categories(spark, sf_dir)
    )
    return Warehouse(spark, output).replace("trending_duplicates", duplicates_df)


def trending_quality_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report missing titles and row counts before and after curation, per country."""
    return audit_entries(read_entries(spark, sf_dir), read_categories(spark, sf_dir))


def trending_missing_channels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return curated rows with a null channel title, for manual correction."""
    return curate(read_entries(spark, sf_dir), read_categories(spark, sf_dir)).filter(
        "channel_title IS NULL"
    )


def trending_superseded_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct superseded versions of each entry, excluding exact duplicates of the retained row."""
    valid_df = read_entries(spark, sf_dir).filter(HAS_USABLE_ID)
    versions_df = materialize(
        join_null_safe(
            valid_df, duplicate_keys(valid_df, KEY), KEY, "left_semi"
        ).distinct()
    )
    return versions_df.subtract(keep_greatest(versions_df, KEY, PREFERENCE))


def trending_upsert(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the final table, upsert the landed files, and return every row with its ``merge_result``."""
    warehouse = Warehouse(spark, output)
    categories = read_categories(spark, sf_dir)
    table = get_final_table(warehouse)
    warehouse.replace(
        table.name,
        curate(read_entries(spark, sf_dir), categories, stored=True),
        table.part,
    )
    changes_df = merge_landed_files(
        get_chart_landing(spark, sf_dir), categories, warehouse
    )
    candidates_df, unchanged_df = prefilter_by_keys(table.read(), changes_df, KEY)
    merged_df = union_all(
        [join_null_safe(candidates_df, changes_df, KEY, "left"), unchanged_df]
    )
    return merged_df.select(
        *COLUMNS, coalesce("merge_result", lit("unchanged")).alias("merge_result")
    )
