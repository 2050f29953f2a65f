import os
import tempfile

import pytest

from mercato.session import build_session, use_work_dir


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.driver.memory": "8g", "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8"}
    s = build_session("mercato-tests", master="local[8]", shuffle_partitions=8, extra=extra)
    if not s.conf.get("spark.checkpoint.dir", None):
        use_work_dir(s, tempfile.mkdtemp(prefix="mercato-tests-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
