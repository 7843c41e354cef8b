import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from tidewater.session import build_session

    extra = {"spark.sql.shuffle.partitions": "8"}
    session = build_session(app="tidewater-tests", master="local[8]", **extra)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        # Tests run on one machine, so a scratch folder stands in for the shared one.
        folder = tempfile.mkdtemp(prefix="tidewater-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def con(sf001):
    from tests.oracle import duck

    return duck(sf001)
