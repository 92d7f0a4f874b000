import os
import tempfile

import pytest

from reviewlens.session import build_session


@pytest.fixture(scope="session")
def data_root():
    """Folder that holds the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]",
        app_name="reviewlens-tests",
        shuffle_partitions=8,
        conf={"spark.driver.memory": "4g", "spark.sql.execution.arrow.pyspark.enabled": "true"},
    )
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reviewlens-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A new scratch folder for one test."""
    return tempfile.mkdtemp(prefix="reviewlens-test-")
