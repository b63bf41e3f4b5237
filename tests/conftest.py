import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables; the parent comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rota-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("rota-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="rota-run-")


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return data_root("odd")
