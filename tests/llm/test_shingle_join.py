"""Near duplicates in families of many blocks, and what is sent to find them."""

import numpy as np
import pytest

from basalt.llm import shingle_join
from basalt.session import work_folder


def texts(count: int) -> list[str]:
    """Made-up texts of 40 to 120 words that share passages; some are near copies."""
    rng = np.random.default_rng(5)
    passages = [" ".join(f"w{x}" for x in rng.integers(0, 10_000, 20)) for _ in range(12)]
    found = []
    for i in range(count):
        if i % 3 == 2:
            words = found[rng.integers(0, len(found))].split()
            words[rng.integers(0, len(words))] = f"new{i}"
            found.append(" ".join(words[:len(words) - int(rng.integers(0, 4))]))
        else:
            found.append(" ".join(passages[k] for k in rng.integers(0, 12, rng.integers(2, 7))))
    return found


def expected(found: list[str], percent: int = 80) -> dict[int, int]:
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in (t.split() for t in found)]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return dict(enumerate(group))


@pytest.mark.parametrize("block_sets", [5, 2048])
def test_families_of_many_blocks(spark, monkeypatch, block_sets):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", block_sets)
    found = texts(150)
    docs = spark.createDataFrame(list(enumerate(found)), "doc_id long, text string")
    groups = shingle_join.near_duplicates(docs, work_folder(spark, "shingles-test"))
    assert {r.doc_id: r.component_id for r in groups.collect()} == expected(found)


def test_more_buckets_hardly_take_more_bytes(spark):
    """Finer buckets hold fewer keys of each set, whose name is then repeated more often."""
    docs = spark.createDataFrame([(t,) for t in texts(60)], "text string").coalesce(1)

    def read(batch):
        count, hashes = shingle_join.shingle_sets(batch.column(0), 5)
        yield count, hashes, shingle_join._nodes(count, hashes)

    rows = shingle_join._keys(docs, read, 80, 5000, False).collect()
    keys = sum(len(r["keys"]) for r in rows)
    assert keys and sum(len(r["keys"]) + len(r["nodes"]) for r in rows) <= 2 * keys
    assert keys == 4 * sum(np.frombuffer(r["counts"], np.uint32).sum() for r in rows)


def test_rows_per_set_do_not_follow_the_shuffle_partitions(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(texts(60))), "doc_id long, text string").coalesce(1)
    met, rows = shingle_join._met, []

    def counted(keys, edges):
        found = met(keys, edges)
        rows.append(found.count())
        return found

    monkeypatch.setattr(shingle_join, "_met", counted)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (2, 64):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            shingle_join.near_duplicates(docs, work_folder(spark, "shingles-test"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert min(rows) > 0 and rows[:2] == rows[2:]
