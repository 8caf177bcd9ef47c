import os
import uuid
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from jobtide.runtime import temporary_settings
from tests.support.awkward import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Retry failed tasks once, to mimic a cluster.
        SparkSession.builder.master("local[4,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Test jobs are too short to benefit from the optimising JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a time zone where DST used to skip midnight, to check that results are time zone independent.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return write_dataset(spark, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def database() -> str:
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def setting(spark):
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            temporary_settings(spark, {key: value})
        )
