import os
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderflow.operators.skew import MIN_HOT_ROWS_SETTING
from orderflow.workspace import session_conf
from tests import awkward, samples
from tests.scenario import Scenario


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        # Allow one retry per task so that tests can inject failures.
        SparkSession.builder.master("local[*, 2]")
        .appName("orderflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        # Test inputs are too small to justify the optimising JIT compiler or recompiling generated code.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.shuffle.partitions", "8")
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
    )
    # Start outside the repository so tasks cannot import the package, simulating executors without it installed.
    with chdir(tmp_path_factory.mktemp("session")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Root directory of the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Directory of sample tables large enough for model training."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables with ties, nulls, duplicates and a hot key."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory containing an empty version of every table."""
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def as_if_large(spark):
    """Force large-data code paths on small inputs: skew handling, no partition coalescing and no auto-broadcast."""
    conf = {
        MIN_HOT_ROWS_SETTING: "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_conf(spark, conf):
        yield


@pytest.fixture
def scenario(spark, tmp_path):
    yield Scenario(spark, tmp_path)
    assert not spark.streams.active
