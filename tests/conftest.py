import os
import tempfile

import pytest

from relgraph.session import build_session


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.driver.memory": "4g", "spark.checkpoint.dir": tempfile.mkdtemp(prefix="relgraph-tests-")}
    session = build_session(master="local[4]", app_name="relgraph-tests", shuffle_partitions=8, extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")
