import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
HERE = os.path.dirname(os.path.abspath(__file__))
if HERE not in sys.path:
    sys.path.insert(0, HERE)


@pytest.fixture(scope="session")
def spark():
    from tributary.session import build_session

    session = build_session(
        "local[*]",
        app_name="tributary-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tributary-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding the sf0.001, sf0.01 and sf0.1 tables."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir):
    return os.path.join(data_dir, "sf0.01")
