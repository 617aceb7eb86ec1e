import os
import tempfile

import pytest

from basalt.session import build_session


def data_root(sf: str = "sf0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="basalt-test-")
    s = build_session("local[8]", "basalt-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "8g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")
