"""Exact search by inner product: large components, ties, copies, and searches that end early."""

import numpy as np
import pytest

from basalt.llm import top_k


def best(vectors, every, k):
    """(query_id, rank, vec_id, score) by scoring all pairs with Python's integers."""
    found = []
    for query, q in vectors:
        if query % every == 0:
            scores = sorted((-max(min(sum(a * b for a, b in zip(q, v)), 2 ** 63 - 1), -2 ** 63), i) for i, v in vectors if i != query and len(v) == len(q))
            found += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def made(kind):
    rng = np.random.default_rng(5)
    if kind == "large":
        return rng.integers(-10, 10, (120, 6)) * 1e6 + rng.integers(0, 3, (120, 6))
    if kind == "beyond 53 bits":
        return rng.integers(-2 ** 28, 2 ** 28, (120, 5)).astype(float)
    if kind == "beyond 64 bits":
        return rng.choice([-1e300, -1e12, 0.5, 1e12, 1e300], (60, 3))
    if kind == "ties":
        return rng.integers(0, 2, (150, 4)) / 256
    return np.repeat(rng.normal(size=(3, 8)), 50, axis=0)


@pytest.mark.parametrize("kind", ["large", "beyond 53 bits", "beyond 64 bits", "ties", "copies"])
def test_top_k_equals_all_pairs(spark, kind):
    rows = made(kind)
    whole = [(i, [int(min(max(np.floor(x * 256), -2 ** 63), 2 ** 63 - 1)) for x in v]) for i, v in enumerate(rows.tolist())]
    frame = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    assert sorted(map(tuple, top_k.top_k(frame, every=10, k=5).collect())) == best(whole, 10, 5)


def test_search_ends_before_the_last_segment():
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(top_k.BLOCK, 64))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.int64)
    ids = np.arange(len(vectors))
    query, vector, score, read = top_k.best_of_block(ids, top_k._segments(vectors), ids[:40], vectors[:40], 5)
    assert read < np.count_nonzero(vectors)
    for q in range(40):
        every = np.delete(vectors @ vectors[q], q)
        assert np.sort(score[query == q])[-5:].tolist() == np.sort(every)[-5:].tolist()
    assert (score == (vectors[query] * vectors[vector]).sum(1)).all()
