import os
from functools import partial

import pytest

from tallyworks.runtime import small_frame
from tallyworks.session import build_session
from tallyworks.sources.warehouse import Warehouse
from tests.support import write_tables

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # Recovery tests inject more stage failures than a real cluster would see.
    "spark.stage.maxConsecutiveAttempts": "100",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("tests", "local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample():
    """Path to sample data with a few thousand rows per raw table."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_sample():
    """Path to sample data with a few hundred rows per raw table."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def tables(tmp_path_factory, small_sample):
    """Factory that writes raw tables, given as keyword arguments, to a new temporary directory and returns its path."""
    return lambda **table_data: write_tables(
        tmp_path_factory.mktemp("tables"), small_sample, table_data
    )


@pytest.fixture(scope="session")
def frame(spark):
    """Factory that builds a DataFrame from rows and a schema."""
    return partial(small_frame, spark)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span tasks, as they do on large inputs."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def no_small_tables(spark):
    """Disable automatic broadcast joins to simulate joining two large tables."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(conf_key, "-1")
    yield
    spark.conf.unset(conf_key)
