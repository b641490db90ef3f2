import os
import tempfile

import pytest

from tickloom.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 (and odd), from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tickloom-tests-")
    session = build_session(
        "local[4]",
        app_name="tickloom-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")},
    )
    # Use the session's shared checkpoint folder; only a session without
    # one gets a scratch folder of its own.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tables():
    """Factory: path of a scale folder (``sf0.01``, ``odd``, ...)."""
    root = data_root()

    def path(name: str) -> str:
        full = os.path.join(root, name)
        if not os.path.isdir(full):
            pytest.skip(f"{full} is missing")
        return full

    return path
