import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from chartverse.session import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS, build_session
from tests.awkward_tables import edge_case_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        # Use all cores and retry a failed task once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            # Tests run many tiny jobs, which benefit from C1-only JIT compilation and a small young generation.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -Xmn600m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest generated dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Return the directory of a generated dataset large enough for training."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a complete set of small edge-case tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **edge_case_tables())


@pytest.fixture
def at_scale(spark) -> Iterator[None]:
    """Lower the size thresholds so every table is treated as too large to broadcast or process in one task."""
    thresholds = {
        MAX_BROADCAST_BYTES: "0",
        MIN_SLICE_ROWS: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, thresholds):
        yield
