import os
import tempfile

import pytest

from tessera.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.checkpoint.dir": tempfile.mkdtemp(prefix="tessera-test-ckpt-"), "spark.driver.memory": "8g"}
    session = build_session("local[8]", "tessera-tests", 8, extra)
    session.sparkContext.setCheckpointDir(extra["spark.checkpoint.dir"])
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck(sf001):
    from tests.oracle import duck_connection
    return duck_connection(sf001)
