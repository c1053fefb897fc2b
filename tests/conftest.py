import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def every_hour(data_dir):
    """The odd tables with whole price tables, so that every hour of the ledger has a price."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(os.path.join(data_dir, "odd")):
        source = "sf0.01" if name in ("daily_prices.parquet", "price_pages.parquet") else "odd"
        os.symlink(os.path.join(data_dir, source, name), os.path.join(folder, name))
    return folder


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = (
        SparkSession.builder.master("local[8]")
        .appName("chaintally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
