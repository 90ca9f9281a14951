"""Corpus preprocessing pipeline: language filtering, deduplication, source mixing and tokenization.

Each stage takes the session, the previous stage's output and the raw table directory. All stages except the last
preserve the input columns. Edge cases are documented on each stage's operator, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm.documents import pack_row
from tallyworks.llm.exact_dedup import drop_exact_duplicates
from tallyworks.llm.language import LanguageIdentifier
from tallyworks.llm.mixing import mix_sources, source_rates
from tallyworks.llm.pieces import PieceModel, sample_segmentations
from tallyworks.llm.queries import MIXING_TEMPERATURE
from tallyworks.llm.simhash import drop_near_duplicates
from tallyworks.runtime import stored
from tallyworks.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier and drop texts that are null, lack letters or are not mostly in a labelled language."""
    return LanguageIdentifier.fit(docs).accept(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per SimHash cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share, then shuffle. Null is treated as a separate source."""
    packed_df = docs.select(
        pack_row(docs).alias("document"), "doc_id", "text", "source"
    )
    return mix_sources(
        packed_df, source_rates(docs, temperature=MIXING_TEMPERATURE)
    ).select("document.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample three SentencePiece encodings per text (one if null or empty), each with a round-trip check."""
    return sample_segmentations(docs, PieceModel.load())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", balance_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
