import os
from pathlib import Path

import pytest

from daybook.operators.skew import MAX_GROUP_ROWS_SETTING
from daybook.session import build_session
from daybook.sinks.folder import OutputFolder
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimising (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def out(spark, tmp_path):
    return OutputFolder(spark, tmp_path / "out")


@pytest.fixture
def small_tasks(spark):
    """Treat any group of more than 16 rows as too large for one task."""
    with settings(spark, {MAX_GROUP_ROWS_SETTING: "16"}):
        yield
