import os
import sys
import tempfile
import time

import pytest

from ledgerline.session import STORAGE_CONF, build_session

# Spark hands timestamps to Python in the process time zone; compare in UTC.
os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    storage = tempfile.mkdtemp(prefix="ledgerline-tests-")
    session = build_session("local[4]", shuffle_partitions=8, **{STORAGE_CONF: storage})
    session.sparkContext.setCheckpointDir(storage + "/checkpoints")
    yield session
    session.stop()
