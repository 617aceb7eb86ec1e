import numpy as np
import pyarrow as pa
import pytest

from basalt.llm import components


def brute_force(edges):
    low = {n: n for e in edges if None not in e for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if None not in (a, b) and low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return {n: c for n, c in low.items() if n != c}


def random_edges(seed, nodes, count):
    return np.random.default_rng(seed).integers(-nodes, nodes, (count, 2)).tolist()


SHUFFLED = np.random.default_rng(1).permutation(60).tolist()
GRAPHS = {
    "none": [],
    "loops and nulls": [(1, 1), (None, 2), (3, None), (5, 4), (5, 4)],
    "chain": [(i, i + 1) for i in range(60)],
    "shuffled chain": list(zip(SHUFFLED, SHUFFLED[1:])),
    "hubs": [(0, i) for i in range(1, 50)] + [(100, i) for i in range(40, 90)],
    "random": random_edges(2, 100, 110),
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components(spark, folder, name):
    found = components.connected_components(spark.createDataFrame(GRAPHS[name], "a long, b long"), folder).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == brute_force(GRAPHS[name])


def test_smallest_reached():
    edges = random_edges(3, 500, 600)
    nodes, low = components.smallest_reached(*np.array(edges).T)
    assert {n: c for n, c in zip(nodes.tolist(), low.tolist()) if n != c} == brute_force(edges)


def test_chunks_hold_all_edges_of_a_node(monkeypatch):
    monkeypatch.setattr(components, "CHUNK", 5)
    edges = sorted((max(e), min(e)) for e in random_edges(4, 20, 80) if e[0] != e[1])
    near, far = np.array(edges).T
    batches = [pa.RecordBatch.from_arrays([pa.array(near[i:i + 3]), pa.array(far[i:i + 3])], ["near", "far"]) for i in range(0, len(edges), 3)]
    found = [r for batch in components._stars(batches) for r in batch.to_pylist()]
    assert sorted(r["near"] for r in found if r["own"]) == sorted(set(near.tolist()))
    assert brute_force([(r["near"], r["far"]) for r in found]) == brute_force(edges)
