import random
from collections import Counter
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    spark_partition_id,
)

from tallyworks.errors import SizeLimitError
from tallyworks.operators import (
    blocks,
    dedup,
    encoding,
    joins,
    ordering,
    profiling,
    ranking,
    reshape,
    sampling,
    scaling,
)
from tallyworks.operators.merge import KeyedTable
from tallyworks.runtime import get_shared_dir
from tallyworks.sources.filesystem import Location
from tests.support import assert_same, measured, get_executed_plan, rows


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so that small test inputs still span multiple tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def get_max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_running_totals_span_partitions(frame):
    rng = random.Random(1)
    groups = {
        group: [rng.randrange(9) for _ in range(size)]
        for group, size in (("a", 300), (None, 40), ("b", 1))
    }
    df = frame(
        [(g, i, n) for g in groups for i, n in enumerate(groups[g])],
        "g string, i int, n int",
    ).repartition(5)
    expected = [
        (group, i, n, running_total, sum(values))
        for group, values in groups.items()
        for (i, n), running_total in zip(enumerate(values), accumulate(values))
    ]
    assert_same(ordering.running_totals(df, ["i"], {"upto": "n"}, ["g"]), expected)


def test_row_index_has_no_gaps(spark):
    indexed_df = ordering.with_row_index(
        spark.range(500).repartition(7), "i", [desc("id")], start=1
    )
    assert rows(indexed_df) == [(n, 500 - n) for n in range(500)]
    assert ordering.with_row_index(spark.range(0), "i", ["id"]).count() == 0


def test_results_are_stable_after_losing_cached_blocks_and_shuffle_files(spark):
    def simulate_executor_loss():
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    indexed_df = ordering.with_row_index(spark.range(2000).repartition(7), "i", ["id"])
    with blocks.cached_blocks(indexed_df.repartition(3, "id")) as cached:
        for _ in range(2):
            assert cached.fold(lambda ids, indexes: (ids == indexes).sum()) == 2000
            simulate_executor_loss()


def test_uniform_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    sample = rows(sampling.uniform_sample(spark.range(5000), "id", 100, seed=1))
    assert sample == rows(
        sampling.uniform_sample(spark.range(5000).repartition(3), "id", 100, seed=1)
    )
    assert len(set(sample)) == 100 and 2000 < np.mean(sample) < 3000
    assert sampling.uniform_sample(spark.range(7), "id", 100, seed=1).count() == 7


def test_ranking_keeps_ties_and_sorts_nulls_last(frame):
    df = frame(
        [("a", 5), ("a", 3), ("a", 3), ("a", 1), ("a", None), ("b", None)],
        "g string, v int",
    )
    assert rows(ranking.top_k_with_ties(df, "v", 2, ["g"])) == [
        ("a", 3, 2),
        ("a", 3, 2),
        ("a", 5, 1),
        ("b", None, 1),
    ]
    assert rows(ranking.top_rows_per_group(df, "v")) == [("a", 5)]


@pytest.mark.parametrize("hot_rows", [3, 10_000])
def test_row_numbers_match_with_and_without_skew_handling(frame, hot_rows):
    values = {
        "hot": [7] * 120 + list(range(60)) + [None],
        None: [2, 1, 1, 1, 5],
        "cold": [4, 9],
    }
    df = frame(
        [(k, v) for k in values for v in values[k]], "k string, v int"
    ).repartition(6)
    ordered = {
        k: sorted(group, key=lambda v: -1 if v is None else v, reverse=True)
        for k, group in values.items()
    }
    expected = [
        (k, v, row_number)
        for k in ordered
        for row_number, v in enumerate(ordered[k], start=1)
    ]
    assert_same(dedup.row_number_by_key(df, ["k"], ["v"], "place", hot_rows), expected)


def test_duplicate_rows_of_skewed_key_are_spread_across_partitions(spark):
    df = spark.range(0, 6000, numPartitions=12).selectExpr(
        "if(id % 3 > 0, -1, id) AS k", "1 AS v"
    )
    assert (
        get_max_partition_fraction(
            dedup.row_number_by_key(df, ["k"], ["v"], "place", 100).filter("place > 0")
        )
        < 0.4
    )


def test_keep_greatest_uses_partial_aggregation_before_shuffle(frame):
    df = frame(
        [(1, None, 9), (1, 0, None), (1, 0, 1), (None, None, None), (None, None, None)],
        "k int, a int, b int",
    )
    deduplicated_df = dedup.keep_greatest(df, ["k"], ["a", "b"])
    assert (
        "partial" in get_executed_plan(deduplicated_df).partition("Exchange")[2].lower()
    )
    assert rows(deduplicated_df) == [(None, None, None), (1, 0, 1)]


def test_key_audits(frame):
    df = frame([("a", 1), ("a", 2), (None, 3), ("b", 4)], "k string, version int")
    assert rows(dedup.duplicate_keys(df, ["k"])) == [("a", 2)]
    assert rows(dedup.singleton_rows(df, ["k"])) == [(None, 3), ("b", 4)]
    assert rows(dedup.keep_latest(df, "k", "version").select("k", "version")) == [
        (None, 3),
        ("a", 2),
        ("b", 4),
    ]
    right_df = frame([("b",), ("c",), (None,)], "k string")
    assert rows(joins.unmatched_keys(df, right_df, ["k"])) == [
        ("a", "left", 2),
        ("c", "right", 1),
    ]


@pytest.mark.parametrize("limit", [2, 1000])
def test_lookup_results_match_with_and_without_full_broadcast(frame, limit):
    keys = ["hot"] * 50 + ["warm"] * 5 + list("abcdef") + [None] * 3
    counts_df = frame(Counter(keys).items(), "k string, n int")
    input_df = frame([(k,) for k in [*keys, "unknown"]], "k string")
    expected = [(k, keys.count(k) if k else None) for k in keys] + [("unknown", None)]
    assert_same(joins.Lookup(counts_df, ["k"], "n", limit).attach(input_df), expected)


def test_lookup_above_broadcast_limit_spreads_skewed_and_null_keys(spark):
    df = spark.range(0, 9000, numPartitions=30).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS k"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined_df = joins.Lookup(
            df.groupBy("k").count(), ["k"], "count", limit=10
        ).attach(df)
        assert "SortMergeJoin" in get_executed_plan(joined_df)
        assert get_max_partition_fraction(joined_df) < 0.3
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("hot_rows", [16, 10_000])
def test_skewed_many_to_many_join_returns_each_pair_once(frame, hot_rows):
    sizes = {
        "both": (30, 20),
        "left": (60, 1),
        "right": (2, 45),
        "cold": (2, 2),
        "alone": (40, 0),
        None: (9, 9),
    }
    left, right = (
        [(k, i % 7) for k in sizes for i in range(sizes[k][side])] for side in (0, 1)
    )
    joined_df = joins.join_many_to_many(
        frame(left, "k string, a int"), frame(right, "k string, b int"), "k", hot_rows
    )
    assert_same(
        joined_df,
        [(k, a, b) for k, a in left for right_key, b in right if k and k == right_key],
    )


def test_merge_is_idempotent_and_writes_only_changed_partitions(frame, warehouse):
    table = KeyedTable(warehouse, "t", ["part", "k"], ["v"], col("part"))
    schema = "part string, k int, v int"
    table.merge(frame([("a", 1, 5), ("b", None, None), ("b", 3, 5)], schema))
    unchanged_paths = [path for path in warehouse.paths("t") if path.endswith("=a")]
    updates_df = frame([("a", 1, 4), ("b", None, 0), ("c", 4, 1)], schema)

    assert rows(table.merge(updates_df)) == [
        ("b", None, "updated"),
        ("c", 4, "inserted"),
    ]
    merged_paths = warehouse.paths("t")
    assert rows(table.merge(updates_df)) == []
    assert warehouse.paths("t") == merged_paths and unchanged_paths[0] in merged_paths
    assert rows(table.read()) == [("a", 1, 5), ("b", None, 0), ("b", 3, 5), ("c", 4, 1)]


def test_small_merges_write_few_rows_leave_no_scratch_data_and_are_compacted(
    spark, warehouse
):
    def count_written_rows():
        return sum(
            pq.read_metadata(path).num_rows
            for path in Path(warehouse.folder).rglob("*.parquet")
        )

    def make_versioned_rows(ids_df, version):
        return ids_df.selectExpr(
            "id AS k", f"{version} AS v", "md5(string(id)) AS payload"
        )

    table = KeyedTable(warehouse, "t", ["k"], ["v"], expr("string(k % 2)"))
    table.merge(make_versioned_rows(spark.range(20_000), 0))
    scratch = Location(spark, f"{get_shared_dir(spark)}/tallyworks")
    scratch_before = scratch.names()
    for batch in range(1, 7):
        table.merge(
            make_versioned_rows(spark.range(10 * batch, 10 * batch + 20), batch)
        )
    assert (
        count_written_rows() < 20_000 + 500
        and len(warehouse.paths("t")) <= 2 * 3
        and scratch.names() == scratch_before
    )
    expected = [(0, 19_930), *[(batch, 10) for batch in range(1, 6)], (6, 20)]
    assert rows(table.read().groupBy("v").count()) == expected

    table.compact()
    assert (
        rows(spark.read.parquet(*warehouse.paths("t")).groupBy("v").count()) == expected
    )


def make_wide_rows(ids_df, version):
    payload_expr = "concat_ws('', transform(sequence(1, 8), i -> sha2(id || '-' || i, 256))) AS payload"
    return ids_df.selectExpr("nullif(id, 0) AS k", f"{version} AS v", payload_expr)


@pytest.mark.parametrize("words", [1, joins.BITMAP_WORDS])
def test_prefilter_preserves_all_rows_and_has_no_false_negatives(
    spark, frame, monkeypatch, words
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    df = spark.range(-100, 100).selectExpr("nullif(id, 0) AS k")
    keys = [(None,), (-7,), (-7,), (99,)]
    candidates, non_matches = map(
        rows, joins.prefilter_by_keys(df, frame(keys, "k int"), ["k"])
    )
    assert rows(candidates + non_matches) == rows(df)
    assert set(keys) <= set(candidates) and len(candidates) < 30


def test_dedup_and_merge_shuffle_full_rows_only_for_duplicate_keys(
    spark, warehouse, no_small_tables
):
    table = KeyedTable(warehouse, "t", ["k"], ["v", "payload"], lit("all"))
    table.merge(make_wide_rows(spark.range(5000), 0))
    updates_df = make_wide_rows(spark.range(50), 1)
    table_bytes = 5000 * 512
    with measured(spark) as metrics:
        deduplicated_rows = rows(
            dedup.keep_greatest_stored(
                table.read().union(updates_df), table.keys, table.order
            )
        )
        table.merge(updates_df)
    assert 0 < metrics["shuffled_bytes"] < table_bytes / 4
    assert (
        deduplicated_rows
        == rows(table.read())
        == rows(updates_df.union(make_wide_rows(spark.range(50, 5000), 0)))
    )


def test_reading_merged_table_does_not_shuffle_unchanged_rows(
    spark, warehouse, no_small_tables
):
    warehouse.replace("t", make_wide_rows(spark.range(5000), 0), lit("all"))
    warehouse.append_changes("t", make_wide_rows(spark.range(50), 1), ["k"], lit("all"))
    with measured(spark) as metrics:
        actual = rows(warehouse.read("t"))
    assert Counter(version for _, version, _ in actual) == {0: 4950, 1: 50}
    assert 0 < metrics["shuffled_bytes"] < 5000 * 512 / 4


def test_repeat_rows_spreads_large_counts_across_partitions(frame):
    repeated_df = reshape.repeat_rows(
        frame([(1, 100_001), (2, 0), (3, 2)], "k int, n int"), "k", "n"
    )
    summary_df = repeated_df.groupBy("k").agg(
        count("*"), count_distinct("copy"), F.max("copy")
    )
    assert rows(summary_df) == [(1, 100_001, 100_001, 100_000), (3, 2, 2, 1)]
    assert get_max_partition_fraction(repeated_df) < 0.9


@pytest.mark.parametrize("partitions", [3, blocks.FAN_IN + 6])
def test_block_aggregation_includes_all_rows(spark, partitions):
    df = spark.range(0, 50, numPartitions=partitions).selectExpr(
        "array(double(id), 1D)", "id"
    )
    with blocks.cached_blocks(df) as cached:
        for fold in (partial(blocks.fold_blocks, df), cached.fold):
            sums, n = fold(lambda matrix, ids: (matrix.sum(axis=0), len(ids)))
            assert (list(sums), n) == ([1225, 50], 50)
    assert blocks.fold_blocks(df.filter("id < 0"), lambda *_: 1) is None


@pytest.mark.parametrize("fan_in", [3, blocks.FAN_IN])
def test_large_partial_aggregates_are_merged_in_order_before_collect(
    spark, monkeypatch, fan_in
):
    monkeypatch.setattr(blocks, "FAN_IN", fan_in)
    with blocks.cached_blocks(spark.range(0, 8, numPartitions=8)) as cached, measured(
        spark
    ) as metrics:
        total, order = cached.fold(
            lambda ids: (np.full(100_000, ids.sum()), ids.tolist()),
            lambda left, right: (left[0] + right[0], left[1] + right[1]),
            summary_bytes=800_000,
        )
    assert (total == 28).all() and order == list(range(8))
    assert 800_000 < metrics["result_bytes"] < 2 * 800_000


def test_scaling_handles_boundary_values_constants_and_nulls(frame):
    df = frame(
        [(i, x, 0.1, None) for i, x in enumerate([0, 0, 3, 3, 6, None])],
        "i int, x int, same double, gone int",
    )
    scaled_df = scaling.scaled_values(df, ["x", "same", "gone"], ["i"])
    assert [row[-1] for row in rows(scaled_df.filter("feature = 'x'"))] == [
        1,
        1,
        3,
        3,
        5,
        3,
    ]
    assert rows(scaled_df.filter("i = 5")) == [
        (5, "gone", None, None, None, None),
        (5, "same", 0.1, 0.0, 0.0, 1),
        (5, "x", 2.4, 2.4 / 6, 0.0, 3),
    ]


def test_fitted_levels_sort_by_native_type_and_apply_to_new_data(frame):
    schema = "grade int, name string"
    levels = encoding.fit_levels(
        frame([(10, "b"), (9, "B"), (None, "it's"), (2, None)], schema),
        ["grade", "name"],
    )
    assert (levels["grade"].values, levels["name"].values) == (
        (2, 9, 10),
        ("B", "b", "it's"),
    )
    assert list(levels["grade"].indicators(drop=9)) == ["grade_2", "grade_10"]
    assert list(levels["grade"].indicators(drop_last=True)) == ["grade_2", "grade_9"]

    new_df = frame([(1, None), (2, "new"), (3, "it's")], schema)
    encoded_df = new_df.selectExpr(
        "grade", *levels["name"].with_mode_fill().indicators().values()
    )
    assert rows(encoded_df) == [(1, 1, 0, 0), (2, 0, 0, 0), (3, 0, 0, 1)]
    with pytest.raises(SizeLimitError):
        encoding.fit_levels(new_df, ["grade"], limit=2)


@pytest.mark.parametrize("limit", [1, 100])
def test_label_encoding_is_independent_of_cardinality_limit(frame, limit):
    df = frame([("é",), ("z",), ("Z",), ("z",), (None,)], "x string")
    assert rows(encoding.label_encode(df, ["x"], limit)) == [
        (None, None),
        ("Z", 0),
        ("z", 1),
        ("z", 1),
        ("é", 2),
    ]


def test_level_table_sorts_imputes_and_drops_like_fitted_levels(frame):
    schema = "k int, grade int, name string"
    table = encoding.LevelTable.fit(
        frame([(0, 10, "b"), (0, 9, "B"), (0, 10, None)], schema), ["grade", "name"]
    )
    new_df = frame([(1, 9, "b"), (2, None, None), (3, 10, "new")], schema)
    imputed_df = table.indicator_rows(new_df, ["k"], fill=True).drop("column_name")
    assert rows(imputed_df) == [
        (1, "grade_9"),
        (1, "name_b"),
        (2, "grade_10"),
        (2, "name_B"),
        (3, "grade_10"),
    ]
    assert rows(table.indicator_rows(new_df, ["k"], drop_last=True)) == [
        (1, "grade", "grade_9")
    ]


@pytest.mark.parametrize("size", [1, 2, 7, 400])
def test_exact_quartiles(frame, size):
    values = np.random.default_rng(size).geometric(0.1, size) + 10**9
    df = frame(
        [(int(value), None) for value in values] + [(None, None)], "x bigint, gone int"
    )
    stddev = values.std(ddof=1) if size > 1 else None
    expected = (
        "x",
        size,
        values.mean(),
        stddev,
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).astype(float),
    )
    assert_same(
        profiling.describe_numeric(df, ["x", "gone"]),
        [expected, ("gone", 0, *[None] * 7)],
        1e-12,
    )


def test_approximate_distinct_counts_empty_strings_but_not_nulls(frame):
    df = frame([(1, ""), (1, "a"), (1, "a"), (2, None)], "g int, x string")
    assert rows(df.groupBy("g").agg(profiling.approximate_distinct("x"))) == [
        (1, 2),
        (2, 0),
    ]


def test_fold_sizes(spark):
    df = spark.range(47).selectExpr("id", "int(id < 12) AS label")
    fold_sizes = sampling.class_sizes(
        sampling.assign_stratified_folds(df, "id", 5, 1, ["label"])
    )
    assert [fold_sizes[1, fold] for fold in range(1, 6)] == [3, 3, 2, 2, 2]
    assert [fold_sizes[0, fold] for fold in range(1, 6)] == [7] * 5
    assert rows(
        sampling.assign_block_folds(df, "id", 4, 1).groupBy("fold").count()
    ) == [(1, 11), (2, 11), (3, 11), (4, 14)]
    assert rows(
        sampling.assign_block_folds(df.filter("id < 3"), "id", 4, 1)
        .groupBy("fold")
        .count()
    ) == [(4, 3)]


def test_classes_are_balanced_in_each_training_split(spark):
    # Class 1 is the minority overall and with fold 1 held out, but the majority with fold 2 held out.
    df = spark.range(90).selectExpr(
        "id", "int(id < 25 OR id >= 72) AS label", "int(id DIV 30 + 1) AS fold"
    )
    balanced_rows = sampling.with_balanced_copies(
        df, "id", sampling.class_sizes(df), 3, seed=5
    ).collect()
    for held_out in range(4):
        train_rows = [row for row in balanced_rows if row.fold != held_out]
        majority_count = max(Counter(row.label for row in train_rows).values())
        assert [
            sum(row.copies[held_out] for row in train_rows if row.label == label)
            for label in (0, 1)
        ] == [majority_count] * 2
        assert not any(
            row.copies[held_out] for row in balanced_rows if row.fold == held_out
        )


@pytest.mark.parametrize(
    ("positives", "expected"),
    [(0, {0: 20}), (1, {0: 19, 1: 19}), (10, {0: 10, 1: 10}), (20, {1: 20})],
)
def test_upsampling_handles_class_distribution_edge_cases(spark, positives, expected):
    df = spark.range(20).selectExpr("id", f"int(id < {positives}) AS label")
    upsampled_rows = rows(sampling.upsample_minority(df, "id", 3))
    assert Counter(label for _, _, label in upsampled_rows) == expected
    assert [position for position, _, _ in upsampled_rows] == list(
        range(len(upsampled_rows))
    )
    assert upsampled_rows == rows(
        sampling.upsample_minority(df.orderBy(desc("id")).repartition(3), "id", 3)
    )
