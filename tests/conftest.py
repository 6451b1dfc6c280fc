import os
import tempfile

import pytest

from casascope.session import build_session, shared_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="casascope-tests", shuffle_partitions=8)
    if not shared_dir(session, required=False):
        folder = tempfile.mkdtemp(prefix="casascope-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
