import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cleanlens-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cleanlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd():
    return f"{data_root()}/odd"


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="cleanlens-case-")


def plan_nodes(node):
    """The steps of a logical plan from the top, without those behind kept tables and subqueries."""
    below = node.children()
    return [node, *(n for i in range(below.size()) for n in plan_nodes(below.apply(i)))]
