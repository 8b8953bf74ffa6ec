import os
import sys
import tempfile
import time
from pathlib import Path

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def _data_dir() -> Path:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return Path(value)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return _data_dir()


@pytest.fixture(scope="session")
def sf_dir(data_dir) -> str:
    return str(data_dir / os.environ.get("TEST_SF", "sf0.01"))


@pytest.fixture(scope="session")
def spark():
    from costlens.session import build_session
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[8]", app_name="costlens-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                                        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
                                        "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck_con(sf_dir):
    from tests.compare import duck
    return duck(sf_dir)


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
