import os

import pytest


@pytest.fixture(scope="session", params=["odd", "sf0.01"])
def tables(request):
    """A folder of input tables: one with nulls and repeats, one without."""
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture
def folder(spark, tmp_path):
    return str(tmp_path / "work")
