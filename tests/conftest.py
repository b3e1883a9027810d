import os
import tempfile
import time

os.environ["TZ"] = "UTC"
time.tzset()

import pytest

from orderlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="orderlake-tests-")
    session = build_session("local[4]", 4, extra={
        "spark.driver.memory": "4g", "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": f"{scratch}/checkpoints", "spark.local.dir": f"{scratch}/local"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def broadcast_sources():
    """What a plan sends to every task: for each broadcast, whether an ``Aggregate`` or a whole ``FileScan`` comes first below it."""
    def found(df):
        lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
        starts = [i for i, line in enumerate(lines) if "BroadcastExchange" in line]
        return [next(kind for line in lines[i:] for kind in ("Aggregate", "FileScan") if kind in line) for i in starts]

    return found
