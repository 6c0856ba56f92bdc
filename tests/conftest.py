import os

import pytest

from termdesk.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session("local[*]")


@pytest.fixture(scope="session")
def data_root():
    """The folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]
