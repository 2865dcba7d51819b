import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="fleetlens-ckpt-")
    session = (SparkSession.builder.master("local[8]").appName("fleetlens-tests")
               .config("spark.checkpoint.dir", folder)
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.ansi.enabled", "true")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    yield session
    session.stop()


def pytest_collection_modifyitems(config, items):
    if os.environ.get("TEST_DATA_DIR"):
        return
    skip = pytest.mark.skip(reason="TEST_DATA_DIR is not set")
    for item in items:
        if "data" in item.keywords:
            item.add_marker(skip)


def pytest_configure(config):
    config.addinivalue_line("markers", "data: reads the supplied test tables")
