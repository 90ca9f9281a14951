from types import SimpleNamespace

import pytest

from tallyworks import runtime
from tallyworks.errors import SizeLimitError


def session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_uses_configured_checkpoint_dir():
    cluster_session = session("yarn", "hdfs:///shared/")
    assert runtime.new_scratch_path(cluster_session, "job").startswith(
        "hdfs:///shared/tallyworks/job-"
    )
    assert cluster_session.sparkContext.folder == "hdfs:///shared/"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(session(master, None))


def test_local_session_reuses_shared_dir():
    local_session = session("local[2]", None)
    assert runtime.get_shared_dir(local_session) == runtime.get_shared_dir(
        local_session
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(5), "rows", limit=5)) == 5
    with pytest.raises(SizeLimitError, match="more than 5 rows"):
        runtime.collect_bounded(spark.range(6), "rows", limit=5)


def test_cached_unpersists_on_error(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), runtime.cached(df):
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    spark.sparkContext.setLocalProperty("origin", "caller")
    steps = [
        lambda n=n: (
            spark.range(n).count(),
            spark.sparkContext.getLocalProperty("origin"),
        )
        for n in range(4)
    ]
    assert runtime.run_concurrently(spark, *steps) == [(n, "caller") for n in range(4)]
