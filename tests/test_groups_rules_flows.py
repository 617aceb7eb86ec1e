"""Overlap groups, association rules and zone flows on small tables built here."""

import os
from itertools import combinations

import numpy as np
import pytest

from basalt.operators.components import connected_components
from basalt.operators.itemsets import association_rules, frequent_itemsets
from basalt.operators.shapes import overlap_groups
from basalt.operators.zones import zone_flows
from basalt.plans import shapes
from basalt.sources.tables import TAXI_TRIPS, ZONES
from tests.conftest import data_root
from tests.oracle import duck


def groups(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


ORDER = np.random.default_rng(1).permutation(50).tolist()
GRAPHS = {
    "none": [(3, 3)],
    "chain": list(zip(ORDER, ORDER[1:])),
    "hubs": [(0, i) for i in range(1, 40)] + [(99, i) for i in range(30, 60)],
    "random": [(a, b) for a, b in np.random.default_rng(2).integers(0, 90, (80, 2)).tolist()],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_connected_components(spark, name):
    edges = [(f"n{a:02d}", f"n{b:02d}") for a, b in GRAPHS[name]]
    found = connected_components(spark.createDataFrame(edges, "a string, b string"), "a", "b").collect()
    edges = [e for e in edges if e[0] != e[1]]
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == groups({n for e in edges for n in e}, edges)


def test_groups_of_random_shapes(spark):
    random = np.random.default_rng(3)
    boxes = {f"Shape_{i}": [*random.integers(-60, 60, 2).tolist(), *random.integers(1, 12, 2).tolist()] for i in range(150)}
    boxes |= {"Shape_900": [500, 0, 10, 10], "Shape_901": [510, 0, 10, 10]}  # they only touch
    rows = [(k, [[x, y], [x + w, y], [x, y + h], [x + w, y + h]]) for k, (x, y, w, h) in boxes.items()] + [("Shape_999", None)]
    overlap = lambda a, b: a[0] < b[0] + b[2] and b[0] < a[0] + a[2] and a[1] < b[1] + b[3] and b[1] < a[1] + a[3]
    expected = groups(boxes, [(a, b) for a, b in combinations(boxes, 2) if overlap(boxes[a], boxes[b])])
    sizes = list(expected.values())
    found = overlap_groups(spark.createDataFrame(rows, "shape_id string, vertices array<array<bigint>>")).collect()
    assert sorted(map(tuple, found)) == sorted((k, g, sizes.count(g)) for k, g in expected.items())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_groups_follow_the_overlap_pairs(spark, folder):
    root = data_root(folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    found = {r.shape_id: (r.group_id, r.group_size) for r in shapes.shape_overlap_groups(spark, root).collect()}
    pairs = [(f"Shape_{a}", f"Shape_{b}") for a, b in duck(root, shapes.SHAPE_OVERLAP_PAIRS_SQL)]
    expected = groups(found, pairs)
    sizes = list(expected.values())
    assert found == {k: (g, sizes.count(g)) for k, g in expected.items()}


def test_rules_count_what_baskets_hold(spark):
    baskets = [["a", "b", "c"], ["a", "b"], ["a", "B"], ["b", "c"], ["a", "b", "c"], [], ["c"], ["a", "b", "c", "d"]]
    itemsets = frequent_itemsets(spark.createDataFrame([(b,) for b in baskets], "items array<string>"), "items", 0.25)
    found = {(tuple(r.antecedent), r.consequent): (r.support_count, r.confidence, r.lift) for r in association_rules(itemsets, len(baskets)).collect()}
    count = lambda items: sum(set(items) <= set(b) for b in baskets)
    expected = {}
    for size in (2, 3, 4):
        for items in combinations("abcd", size):
            if count(items) >= 2:
                for c in items:
                    rest = tuple(i for i in items if i != c)
                    confidence = count(items) / count(rest)
                    expected[rest, c] = (count(items), pytest.approx(confidence), pytest.approx(confidence * len(baskets) / count([c])))
    assert found == expected
    assert all(found[(a,), c][2] == found[(c,), a][2] for (a, *more), c in found if not more)


def test_flows_between_overlapping_and_divided_zones(spark):
    square = lambda x, y, size: [[[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]]
    zones = [(1, "one", 0, square(0.0, 0.0, 10.0)), (2, "two", 0, square(5.0, 5.0, 10.0)), (2, "two", 1, square(6.0, 6.0, 2.0)), (3, "far", 0, square(100.0, 100.0, 1.0))]
    ends = {"one": (1.0, 1.0), "both": (7.0, 7.0), "out": (50.0, 50.0), "gone": (None, 7.0), "edge": (0.0, 3.0)}
    trips = [("one", "both", 10), ("one", "both", 20), ("one", "out", 7), ("one", "gone", 8), ("one", "edge", 100), ("both", "both", 5), ("out", "one", 1), ("one", "both", 20)]
    rows = [(str(i), 1, None, None, 1, *ends[a], *ends[b], "N", d) for i, (a, b, d) in enumerate(trips)]
    found = zone_flows(spark.createDataFrame(rows, TAXI_TRIPS), spark.createDataFrame(zones, ZONES)).collect()
    assert {(r.pickup_zone_id, r.dropoff_zone_id): (r.trips, r.median_duration) for r in found} == {
        (1, 1): (4, 15.0), (1, 2): (4, 15.0), (2, 1): (1, 5.0), (2, 2): (1, 5.0), (1, None): (3, 8.0), (None, 1): (1, 1.0)}
