import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from shopscope.session import build_session

    ckpt = tempfile.mkdtemp(prefix="shopscope-test-ckpt-")
    session = build_session("shopscope-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": ckpt})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")
