import os
import tempfile

import pytest

from pregao.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="pregao-test-")
    session = build_session(
        "local[4]",
        "pregao-tests",
        {"spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": checkpoints},
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")
