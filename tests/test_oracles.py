"""Every job with reference SQL must return the same rows as DuckDB over the same tables."""

import importlib
import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same

MODULES = ["retail", "corpus", "baskets", "readings", "calls", "food", "trips", "shapes", "cards", "ticks",
           "trip_models"]


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"basalt.plans.{m}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[: -len("_SQL")].lower()
                if hasattr(mod, job):
                    yield pytest.param(mod, job, attr, id=f"{m}.{job}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,job,sql", list(_cases()))
def test_matches_reference_sql(spark, mod, job, sql, folder):
    root = data_root(folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    assert_same(getattr(mod, job)(spark, root), root, getattr(mod, sql))
