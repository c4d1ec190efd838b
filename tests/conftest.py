import tempfile

import pytest

from helpers import tables_root
from tessera.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("tessera-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return tables_root("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return tables_root("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return tables_root("odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tessera-case-")
