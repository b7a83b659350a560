import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from fleetlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="fleetlake-tests", shuffle_partitions=4,
                      extra={"spark.driver.memory": "4g"})
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path)
