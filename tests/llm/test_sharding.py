import math
import zlib

from pyspark.sql.functions import col, lit, when

from tallyworks.llm.queries import metadata_shards
from tallyworks.llm.sharding import assign_shards, record_size, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_extra_columns,
    with_conflicting_columns,
)
from tests.support import assert_same, get_executed_plan, read_pandas, to_pandas


def has_contiguous_slots(assignments):
    return all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_splits_at_weighted_median(frame):
    df = frame(
        [(x, x, size) for x, size in enumerate([1, 1, 1, 1, 2, 6])],
        "doc_id long, x int, size int",
    )
    assert_same(
        assign_shards(df, ["x"], col("size"), 2).select("doc_id", "shard", "slot"),
        [(0, 0, 0), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 0, 4), (5, 1, 0)],
    )


def test_splits_widest_dimension_until_shards_reach_target_size(frame):
    grid = frame(
        [(8 * x + y, x, y / 1000) for x in range(8) for y in range(8)],
        "doc_id long, x int, y double",
    )
    assignments = to_pandas(assign_shards(grid, ["x", "y"], lit(10), target_bytes=160))
    assert (
        assignments.shard == 2 * (assignments.x >= 4) + (assignments.y >= 0.004)
    ).all()


def test_skewed_key_is_split_evenly(documents):
    docs = documents(
        [
            (doc_id, "x" * 84, "north", "web" if doc_id % 10 else "books")
            for doc_id in range(900)
        ]
    )
    assignments = to_pandas(assign_shards(docs, ["source", "lang"], record_size(), 3))
    assert assignments.shard.value_counts().to_dict() == {0: 300, 1: 300, 2: 300}


def test_assigns_shard_and_slot_to_every_edge_case_row(documents):
    docs = with_conflicting_columns(
        documents(EDGE_CASE_ROWS), "shard", "slot"
    ).withColumn(
        "odd", when(col("doc_id") > 3, math.inf).when(col("doc_id") > 1, math.nan)
    )
    result = assign_shards(
        docs, ["lang", "n_chars", "odd", "a.b `c`"], record_size(), 4
    )
    assignments = to_pandas(result.select("shard", "slot"))
    assert (
        len(assignments) == len(EDGE_CASE_ROWS)
        and assignments.shard.between(0, 3).all()
        and has_contiguous_slots(assignments)
    )
    assert preserves_extra_columns(result)


def test_empty_input_returns_no_rows(documents):
    assert assign_shards(documents([]), ["lang"], record_size(), 3).isEmpty()


def test_write_shards_writes_each_document_once(spark, documents, tmp_path):
    docs = documents([(doc_id, "x" * 84, None, None, doc_id) for doc_id in range(40)])
    write_shards(docs, str(tmp_path / "shards"), ["n_chars"], target_bytes=2000)
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 2
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same(
        written_df.select("doc_id", "shard"),
        [(doc_id, doc_id // 20) for doc_id in range(40)],
    )


def test_metadata_shards_query_balances_forty_shards_within_one_document(spark, sample):
    result = metadata_shards(spark, sample)
    assert "Arrow" not in get_executed_plan(
        result
    ) and "Python" not in get_executed_plan(result)
    assignments = to_pandas(result).set_index("doc_id").sort_index()
    texts = (
        read_pandas(sample, "documents")
        .set_index("doc_id")
        .sort_index()
        .text.str.encode("utf-8")
    )
    assert (assignments["size"] == texts.map(len) + 16).all() and (
        assignments.text_crc32 == texts.map(zlib.crc32)
    ).all()
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(40)) and has_contiguous_slots(
        assignments
    )
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= assignments["size"].max()
