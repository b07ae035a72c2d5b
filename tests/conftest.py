import os
import tempfile

import pytest

from feedscope.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys (beside the scales)."""
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    extra = {}
    try:
        from pyspark import SparkConf
        if not SparkConf().get("spark.checkpoint.dir", None):
            extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="feedscope-test-")
    except Exception:
        pass
    session = build_session("local[4]", app_name="feedscope-tests", shuffle_partitions=8, extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
