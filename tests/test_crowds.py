"""Overlapping boxes in crowded places: results equal all pairs, and no cell holds too many boxes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basalt.functions.crowds import _cells, overlapping_boxes

BOX = "id long, min_x double, min_y double, max_x double, max_y double, note string"


def made(kind, n=400):
    rng = np.random.default_rng(8)
    if kind == "cluster and giant":  # all but a few boxes lie in a small corner of the plane
        low = np.where(rng.random((n, 1)) < 0.95, rng.integers(0, 60, (n, 2)), rng.integers(-10 ** 6, 10 ** 6, (n, 2)))
        boxes = np.hstack((low, low + rng.integers(0, 4, (n, 2))))
        boxes[0] = (-10 ** 7, -10 ** 7, 10 ** 7, 10 ** 7)
    elif kind == "stack":  # a third are copies of one box
        low = rng.integers(-50, 50, (n, 2))
        boxes = np.hstack((low, low + rng.integers(1, 9, (n, 2))))
        boxes[:n // 3] = (-3, -3, 9, 9)
    else:
        low = rng.normal(size=(n, 2)) * 20
        boxes = np.hstack((low, low + rng.random((n, 2))))
    return boxes.astype(float)


@pytest.mark.parametrize("crowd,block", [(4, 16), (128, 1024)])
@pytest.mark.parametrize("kind", ["cluster and giant", "stack", "fractions"])
def test_pairs_equal_all_pairs(spark, kind, crowd, block):
    boxes = made(kind)
    rows = [(i, *b, f"n{i}") for i, b in enumerate(boxes.tolist())] + [(999, None, 0.0, 5.0, 5.0, "no left side")]
    found = overlapping_boxes(spark.createDataFrame(rows, BOX), "id", ["note"], crowd=crowd, block=block).collect()
    low, high = boxes[:, :2], boxes[:, 2:]
    a, b = np.nonzero(((low[:, None] < high) & (low < high[:, None])).all(2))
    assert sorted((r.a_id, r.b_id) for r in found) == sorted((i, j) for i, j in zip(a.tolist(), b.tolist()) if i < j)
    assert all((r.a_note, r.b_note) == (f"n{r.a_id}", f"n{r.b_id}") for r in found)


def test_crowded_places_are_split(spark):
    rows = [(i, *b, "") for i, b in enumerate(made("cluster and giant", 3000).tolist())]
    cells = _cells(spark.createDataFrame(rows, BOX), 40).cache()
    assert cells.agg(F.max("boxes")).first()[0] <= 120
    assert cells.count() <= 3 * len(rows)
    assert cells.where("id = 0").count() == cells.select("depth", "gx", "gy").distinct().count()


def test_no_boxes(spark):
    assert overlapping_boxes(spark.createDataFrame([], BOX), "id", []).collect() == []
