import os

import pytest

from doorplate.session import build_local_session
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_local_session(
        "6g", shuffle_partitions=8, scratch=str(tmp_path_factory.mktemp("shared"))
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the shared sample tables (about 11,000 sales)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small generated tables with many ties, key collisions, nulls and unusual characters."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())
