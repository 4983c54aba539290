import os
import tempfile

import pytest

from courtlens.session import build_session


def data_root(scale: str) -> str:
    """Folder of stored tables at a scale (``sf0.001``, ``sf0.01``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]",
        app_name="courtlens-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="courtlens-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture
def tmp_root():
    return tempfile.mkdtemp(prefix="courtlens-test-")
