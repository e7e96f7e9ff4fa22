import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from holofoil.session import build_session

    scratch = tempfile.mkdtemp(prefix="holofoil-tests-", dir="/tmp")
    session = build_session(
        "local[4]",
        "holofoil-tests",
        {
            "spark.ui.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": f"{scratch}/checkpoint",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="holofoil-case-", dir="/tmp")
