import os
import tempfile

import pytest

from tessera.session import local_session


def _has_checkpoint_dir(session) -> bool:
    try:
        if session.sparkContext.getCheckpointDir():
            return True
    except Exception:
        pass
    return bool(session.conf.get("spark.checkpoint.dir", None))


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="tessera-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not _has_checkpoint_dir(session):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
