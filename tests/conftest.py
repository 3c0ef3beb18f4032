import os
import tempfile

import pytest

from roadlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "roadlake-tests", master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8",
              "spark.checkpoint.dir": tempfile.mkdtemp(prefix="roadlake-tests-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
