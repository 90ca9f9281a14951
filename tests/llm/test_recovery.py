from concurrent.futures import ThreadPoolExecutor
from functools import partial
from threading import Event

from pyspark.sql import functions as F
from pyspark.sql.functions import count

import corpus_pipeline
from tallyworks.llm import queries
from tallyworks.runtime import run_concurrently, stored

QUERIES = (
    queries.substring_removals,
    queries.exact_copy_groups,
    queries.metadata_shards,
    queries.source_mix,
    queries.quality_likeness,
    queries.license_findings,
    queries.piece_samples,
    queries.near_copy_groups,
    queries.language_predictions,
    corpus_pipeline.run,
)


def compute_query_digests(spark, folder):
    def digest(query):
        result = stored(query(spark, folder), "result")
        return (
            query.__name__,
            result.agg(count("*"), F.sum(F.hash(*result.columns))).first(),
        )

    return dict(run_concurrently(spark, *[partial(digest, query) for query in QUERIES]))


def lose_shuffle_output(spark, done, n_losses=40):
    """Report the only host as lost, again and again. Returns the stages that were seen to run a second time."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    stages = set()
    for _ in range(n_losses):
        if done.wait(0.3):
            break
        stages.update(tracker.getActiveStageIds())
        context.dagScheduler().workerRemoved("worker", host, "lost for the test")
    done.wait()
    return [
        info
        for info in map(tracker.getStageInfo, stages)
        if info and info.currentAttemptId > 0
    ]


def test_results_stay_the_same_when_shuffle_output_is_lost(
    spark, small_sample, many_partitions
):
    expected = compute_query_digests(spark, small_sample)
    done = Event()
    with ThreadPoolExecutor(1) as pool:
        retried = pool.submit(lose_shuffle_output, spark, done)
        try:
            assert compute_query_digests(spark, small_sample) == expected
        finally:
            done.set()
    assert retried.result()
