import os
import tempfile

import pytest

from mercata.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Python workers import the package from the repository root.
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (root, os.environ.get("PYTHONPATH", "")) if p)
    session = build_session(
        app_name="mercata-tests",
        master="local[4]",
        shuffle_partitions=8,
        conf={
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="mercata-test-ckpt-"),
            "spark.driver.memory": "4g",
            "spark.sql.ansi.enabled": "true",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()

