import math

import pytest
from pyspark.sql.functions import col, lit, when

from tallyworks.llm.mixing import mix_sources, source_rates
from tallyworks.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_extra_columns,
    with_conflicting_columns,
)
from tests.support import assert_same, get_executed_plan, to_pandas


@pytest.fixture(scope="module")
def corpus(spark):
    source = when(col("id") < 16_000, "web").when(col("id") < 19_000, "books")
    return spark.range(20_000).select(
        col("id").alias("doc_id"), lit("text").alias("text"), source.alias("source")
    )


def test_sampling_rates_scale_sources_to_target_weights(documents):
    docs = documents(
        [
            (0, "x" * 899, None, "web"),
            (1, "x" * 99, None, "books"),
            (2, None, None, "spam"),
        ]
    )
    rates = source_rates(docs, {"web": 1, "books": 3, "absent": 9}, epochs=2)
    assert_same(
        rates,
        [
            ("web", 900, 0.25, 500.5 / 900),
            ("books", 100, 0.75, 15.015),
            ("spam", 1, 0.0, 0.0),
        ],
    )
    shares = source_rates(docs, temperature=2).select("source", "target_share")
    assert_same(shares, [("web", 30 / 41), ("books", 10 / 41), ("spam", 1 / 41)])


def test_copy_counts_are_poisson_and_rows_are_globally_shuffled(corpus):
    mixed = to_pandas(
        mix_sources(
            corpus, source_rates(corpus, {"web": 0.4, "books": 0.45, None: 0.15})
        )
    )
    shares = mixed.source.fillna("none").value_counts(normalize=True).to_dict()
    assert shares == pytest.approx({"web": 0.4, "books": 0.45, "none": 0.15}, abs=0.015)

    frequencies = (
        mixed[mixed.source == "books"].doc_id.value_counts().value_counts() / 3000
    )
    for count in range(1, 8):
        assert frequencies[count] == pytest.approx(
            math.exp(-3) * 3**count / math.factorial(count), abs=0.025
        )
    assert (
        not mixed.duplicated(["doc_id", "copy"]).any()
        and (mixed["copy"] < mixed.n_copies).all()
    )
    assert (
        mixed.shuffle_key.is_monotonic_increasing
        and abs(mixed.doc_id.corr(mixed.index.to_series())) < 0.03
    )


def test_mix_depends_on_seed_but_not_partitioning(corpus):
    rates = source_rates(corpus, temperature=2)
    baseline = to_pandas(mix_sources(corpus, rates))
    assert baseline.equals(
        to_pandas(mix_sources(corpus.repartition(3), rates, copies_per_task=2))
    )
    assert not baseline.doc_id.equals(
        to_pandas(mix_sources(corpus, rates, seed=1)).doc_id
    )


def test_large_sampling_rate_has_expected_mean_and_stddev(documents):
    docs = documents([(doc_id, "x", None, "tiny") for doc_id in range(60)])
    counts = to_pandas(
        mix_sources(docs, source_rates(docs, epochs=2500)).groupBy("doc_id").count()
    )["count"]
    assert counts.mean() == pytest.approx(
        2500, abs=25
    ) and counts.std() == pytest.approx(50, rel=0.3)


def test_mix_preserves_edge_case_rows(documents):
    docs = with_conflicting_columns(documents(EDGE_CASE_ROWS), "rate", "copy")
    mixed = mix_sources(docs, source_rates(docs, epochs=30))
    assert_same(mixed.select(docs.columns[:5]).distinct(), set(EDGE_CASE_ROWS))
    assert preserves_extra_columns(mixed.drop("text"))


def test_empty_input_or_empty_weights_return_no_rows(documents):
    assert mix_sources(documents([]), source_rates(documents([]))).isEmpty()
    assert mix_sources(
        documents(EDGE_CASE_ROWS), source_rates(documents(EDGE_CASE_ROWS), {})
    ).isEmpty()


def test_source_mix_query_returns_about_one_epoch_without_python_udfs(spark, sample):
    mixed = source_mix(spark, sample)
    assert "Arrow" not in get_executed_plan(
        mixed
    ) and "Python" not in get_executed_plan(mixed)
    assert mixed.count() == pytest.approx(
        spark.read.parquet(f"{sample}/documents.parquet").count(), rel=0.15
    )
