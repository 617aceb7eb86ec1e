"""SimHash groups against pairwise comparison."""

import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from basalt.llm import jobs, simhash
from basalt.sources.tables import load


def fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def groups(prints):
    """The smallest place that each fingerprint is linked with."""
    prints = np.array(prints, np.uint64)
    low = np.arange(len(prints))
    near = [np.flatnonzero(np.bitwise_count(prints ^ p) <= 4) for p in prints]
    changed = True
    while changed:
        changed = False
        for i, others in enumerate(near):
            least = low[others].min()
            if least < low[i]:
                low[i], changed = least, True
    return low.tolist()


def expected(rows):
    prints = [fingerprint(text) for _, text in rows]
    named = sorted((doc_id, p) for (doc_id, _), p in zip(rows, prints) if doc_id is not None)
    first = {}
    for (_, p), low in zip(named, groups([p for _, p in named])):
        first[p] = named[low][0]
    return sorted(((doc_id, f"{p:016x}", first.get(p)) for (doc_id, _), p in zip(rows, prints)), key=repr)


def test_whole_table(spark, tables):
    rows = [tuple(r) for r in load(spark, tables, "documents").select("doc_id", "text").collect()]
    assert sorted(map(tuple, jobs.document_simhash_groups(spark, tables).collect()), key=repr) == expected(rows)


# Made up for this test: repeated rows, missing ids and texts, one very long text, and a clashing column name.
ODD = [(5, "a b c d e"), (5, "a b c d e"), (3, "A b\tc d\ne"), (None, "a b c d e"), (None, "only here without an id"), (9, None), (8, ""), (7, " \n"), (2, "one"), (1, "word " * 300_000), (4, "é ü 漢字 ß É")]


def test_odd_rows(spark, folder):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in ODD], "doc_id long, text string, component_id string, print int")
    assert sorted(map(tuple, simhash.near_duplicates(docs, folder).collect()), key=repr) == expected(ODD)


def test_empty_table(spark, folder):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string"), folder).columns == ["doc_id", "fingerprint", "component_id"]


def clustered(count, flips, seed=0):
    """Distinct fingerprints: some at random, most within a few bits of one of three."""
    random = np.random.default_rng(seed)
    prints = random.integers(0, 1 << 64, count, np.uint64)
    for i in range(count // 4, count):
        prints[i] = prints[i % 3] ^ np.bitwise_or.reduce(np.uint64(1) << random.integers(0, 64, flips).astype(np.uint64))
    return np.unique(prints)


@pytest.mark.parametrize("flips", [1, 4, 7])
def test_index_finds_all_groups(monkeypatch, flips):
    monkeypatch.setattr(simhash, "STEPS", 500)
    parts = [clustered(700, flips, seed) for seed in range(3)] + [np.array([7], np.uint64)]
    parts = [p[np.argsort(simhash.gray_rank(p))] for p in parts]
    prints, buckets = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    nodes, low = simhash.smallest_reached(*simhash.group_links(prints, buckets))
    found = np.arange(len(prints))
    found[nodes] = low
    at = 0
    for p in parts:
        assert (found[at:at + len(p)] - at).tolist() == groups(p)
        at += len(p)


def test_large_buckets_are_dealt_again(spark, folder, monkeypatch):
    monkeypatch.setattr(simhash, "MOST", 40)
    monkeypatch.setattr(simhash, "CHUNK", 100)
    prints = clustered(900, 5)
    rows = list(zip(range(len(prints)), prints.view(np.int64).tolist(), simhash.gray_rank(prints).view(np.int64).tolist()))
    dealt = simhash._dealt(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, print long, rank long, fixed long"), folder).select("fixed", "key", "rank", "doc_id")
    assert dealt.groupBy("fixed", "key").count().agg({"count": "max"}).first()[0] <= 40
    a, b = np.array(dealt.repartition(4, "fixed", "key").sortWithinPartitions("fixed", "key", "rank").mapInArrow(simhash._bucket_links, "a long, b long").collect()).T
    found = np.arange(len(prints))
    nodes, low = simhash.smallest_reached(a, b)
    found[nodes] = low
    assert found.tolist() == groups(prints)


def test_fingerprints_of_slices():
    texts = ["a b c d", None, "x", "a b c d e f a b c d e f"]
    assert simhash.fingerprints(pa.array(texts), 4).tolist() == [fingerprint(t) for t in texts]
