import os
import threading
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from placefill.session import build_session, configured
from tests import odd_tables
from tests.helpers import LARGE_DATA_CONF

# The tests run thousands of tiny jobs that finish too quickly to benefit from the optimizing JIT compiler.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn768m"
)

INJECTED_FAILURES = 25
SECONDS_BETWEEN_FAILURES = 0.3


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "placefill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Disable broadcasting and partition coalescing so small inputs exercise the large-data code paths."""
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def losing_shuffles(spark, as_if_large):
    """Simulate shuffle data loss by repeatedly unregistering all map outputs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        for _ in range(INJECTED_FAILURES):
            if stop_event.wait(SECONDS_BETWEEN_FAILURES):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


def _data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
