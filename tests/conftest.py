import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="crease-test-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("crease-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


def data_dir(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} does not exist")
    return path


# Scales to compare against the model; TEST_SCALES widens it (e.g. "sf0.01,odd,sf0.1").
SCALES = os.environ.get("TEST_SCALES", "sf0.01,odd").split(",")


@pytest.fixture(scope="session", params=SCALES)
def tables_dir(request):
    return data_dir(request.param)


@pytest.fixture(scope="session")
def large_tables_dir():
    """Enough matches to learn from."""
    return data_dir("sf0.1")
