import os
import tempfile
import warnings

import pytest

from vatio.session import local_session

warnings.filterwarnings("ignore", category=FutureWarning)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session("*", shuffle_partitions=8, app="vatio-tests")
    yield session


@pytest.fixture(scope="session")
def small_root():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return root if os.path.isdir(root) else data_dir("sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="vatio-test-")


@pytest.fixture(scope="session")
def mid_root():
    return data_dir("sf0.01")
