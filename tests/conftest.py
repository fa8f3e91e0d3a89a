import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from tidewater.session import get_session
    session = get_session("tidewater-tests", master="local[4]",
                          conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tidewater-test-")
