import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .appName("spokewise-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spokewise-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def lake_root(spark, tmp_path):
    """A fresh lake root for one test."""
    spark.conf.set("spokewise.lake.root", str(tmp_path / "lake"))
    yield str(tmp_path / "lake")
    spark.conf.unset("spokewise.lake.root")


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
