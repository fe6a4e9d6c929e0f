import os
import tempfile

import pytest

from stratum.session import build_session


def data_dir(sf: str) -> str:
    """Folder of one scale of the delivered tables (TEST_DATA_DIR holds them)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="stratum-tests-")
    session = build_session(
        master="local[4]", shuffle_partitions=8, app_name="stratum-tests",
        extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.driver.memory": "4g"})
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
