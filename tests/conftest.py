import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_dir(name: str) -> str:
    """A folder of test tables below ``$TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from tallyrank.session import build_session
    s = build_session("tallyrank-tests", master="local[*]", shuffle_partitions=8,
                      extra_conf={"spark.ui.showConsoleProgress": "false"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
