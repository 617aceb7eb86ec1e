"""Periodic runs against their definition."""

import hashlib
import re

import numpy as np
import pytest

from basalt.llm import periodic_runs


def all_runs(words, least=12):
    """Each stretch that repeats with a period and can't be extended; the smallest period of each."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end), period)
            start = max(end - period, start) + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def report(doc_id, text, least=12):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = all_runs(words, least)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return (doc_id, len(runs), start, length, period, length and 1000 * length // period, digest("".join(f"{a},{b},{c}\n" for a, b, c in runs)), digest(" ".join(w for i, w in enumerate(words) if i not in dropped)))


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs(letters, least):
    random = np.random.default_rng(letters)
    for n in range(0, 90, 3):
        words = random.integers(0, letters, n).tolist()
        assert periodic_runs.runs(words, least) == all_runs(words, least)
        period = int(random.integers(1, 9))
        words = words[:n // 3] + (words[:period] * n)[:n // 2] + words[n // 3:]
        assert periodic_runs.runs(words, least) == all_runs(words, least)


def test_fibonacci_words():
    a, b = [0], [0, 1]
    for _ in range(10):
        a, b = b, b + a
    assert periodic_runs.runs(b, 2) == all_runs(b, 2)


# Made up for this test: repetitions of all kinds, repeated rows, missing ids and texts.
TEXTS = ["a b " * 6, "a b " * 6, "A b a b a b a b a b a b a", "x " + "one two three four five six seven " * 2 + "y", "1 2 3 4 5 6 1 2 3 4 5 6 1 2 3 4 5 7 " * 3,
         None, "", " \n\t", "word", "no repetition in here at all", "é ü ß\t" * 9 + "é ü", "la\n" * 11, "la\r\n" * 12, "a " * 11 + "b " * 12 + "c d " * 20]


def test_reports(spark):
    random = np.random.default_rng(5)
    texts = TEXTS + [" ".join(random.choice(["a", "b", "cc"], 200)) for _ in range(30)]
    rows = [(None if i == 3 else i // 2, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, start int, runs string")
    found = periodic_runs.run_report(docs)
    assert found.columns == ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted((report(i, t) for i, t in rows), key=repr)


def test_very_long_text(spark):
    docs = spark.createDataFrame([(1, "so on and " * 100_000 + "on")], "doc_id long, text string")
    row = periodic_runs.find_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(0, 300_000, 3)] and row.collapsed == "so on and on"


def test_empty_table(spark):
    assert periodic_runs.run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
