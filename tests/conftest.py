import tempfile

import pytest

from roadlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="roadlens-test-ckpt-")
    session = build_session("local[*]", app_name="roadlens-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": ckpt})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="roadlens-test-")
