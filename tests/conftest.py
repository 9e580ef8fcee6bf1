import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from tablero.session import local_session

    session = local_session(app="tablero-tests", cores="*", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding the sample table sets (sf0.001, sf0.01, sf0.1, odd)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
