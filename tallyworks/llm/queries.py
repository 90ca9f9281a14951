"""Queries that run each corpus operator with production settings on a folder's full ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from tallyworks.llm.documents import ascii_lower, compact_partitions, text_or_empty
from tallyworks.llm.exact_dedup import find_exact_duplicates
from tallyworks.llm.language import LanguageIdentifier
from tallyworks.llm.licenses import scan_licenses
from tallyworks.llm.lm_scoring import cross_entropy_difference
from tallyworks.llm.mixing import mix_sources, source_rates
from tallyworks.llm.pieces import PieceModel, sample_segmentations
from tallyworks.llm.sharding import assign_shards, record_size
from tallyworks.llm.simhash import find_near_duplicates
from tallyworks.llm.substring_dedup import remove_repeated_substrings
from tallyworks.runtime import stored
from tallyworks.sources.tables import read_table

# Each source's share of the mix is proportional to the square root of its size.
MIXING_TEMPERATURE = 2.0


def substring_removals(
    spark: SparkSession, folder: str, min_bytes: int = 50
) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with the SHA-256 of the remaining text."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, folder, "documents"), min_bytes
    )
    digests = deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    return compact_partitions(digests)


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the latest document in each group as kept."""
    digest = sha2(ascii_lower(text_or_empty()), 256).alias("text_sha256")
    groups = find_exact_duplicates(
        read_table(spark, folder, "documents").select("doc_id", "text", digest),
        keep="largest",
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def metadata_shards(spark: SparkSession, folder: str, n_shards: int = 40) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, clustered by language, source and length."""
    dimensions = ["lang", "source", "n_chars"]
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    docs = read_table(spark, folder, "documents")
    records = docs.select("doc_id", record_size().alias("size"), checksum, *dimensions)
    return assign_shards(
        stored(records, "records"), dimensions, col("size"), n_shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(
    spark: SparkSession, folder: str, temperature: float = MIXING_TEMPERATURE
) -> DataFrame:
    """Build one shuffled epoch of documents, upsampling small sources and downsampling large ones."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, source_rates(docs, temperature=temperature))


def quality_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by cross-entropy difference, using those labeled high-quality and non-toxic as the target."""
    target_ids = read_table(spark, folder, "labels").filter("quality = 1 AND toxic = 0")
    return compact_partitions(
        cross_entropy_difference(read_table(spark, folder, "documents"), target_ids)
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses that each document names or quotes, with the match offsets."""
    return compact_partitions(
        scan_licenses(read_table(spark, folder, "documents")).select(
            "doc_id", "licenses", "matches"
        )
    )


def piece_samples(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Sample up to three segmentations per document and check that each decodes back to the original text."""
    docs = read_table(spark, folder, "documents", spread=True).select("doc_id", "text")
    return sample_segmentations(docs, PieceModel.load(model_path)).withColumn(
        "n_pieces", size("ids")
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its connected component at Hamming distance <= 4."""
    groups = find_near_duplicates(
        read_table(spark, folder, "documents", spread=True).select("doc_id", "text")
    )
    return groups.select(
        "doc_id", hex_digits(col("fingerprint")).alias("fingerprint"), "component_id"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    held_out = coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(True)
    )
    identifier = LanguageIdentifier.fit(
        read_table(spark, folder, "documents").filter(~held_out)
    )
    predictions = identifier.predict(
        read_table(spark, folder, "documents", spread=True).select("doc_id", "text")
    )
    return compact_partitions(
        predictions.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
    )


def hex_digits(value: Column) -> Column:
    """Format a 64-bit integer as 16 lowercase hex digits."""
    return lpad(lower(F.hex(value)), 16, "0")
