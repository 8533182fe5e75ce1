import os

import pytest

from tests.messy_shop import write_messy_shop
from tests.support import start_spark
from tillbook.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    return start_spark()


@pytest.fixture(scope="session")
def sample_data():
    """Return a function that maps a scale factor to its sample data directory: ``sample_data("sf0.001")``."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return lambda scale: os.path.join(root, scale)


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory):
    return write_messy_shop(tmp_path_factory.mktemp("messy_shop"), seed=1)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "warehouse"))
