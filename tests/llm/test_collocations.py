"""Collocations against counting in plain Python."""

import re
from collections import Counter, defaultdict

import pytest

from basalt.llm import collocations, jobs
from basalt.sources.tables import load


def expected(rows, least=10, share=50, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = Counter()
        for p, a in often.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    inner[part] = max(inner[part], a)
        best = []
        for p, a in often.items():
            if not (len(p) == 2 and p in inner and 100 * inner[p] >= share * a):
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, phrase.decode(), -a, l, r, totals[lang], -score) for i, (score, a, phrase, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(found)


def test_whole_table(spark, tables):
    rows = [tuple(r) for r in load(spark, tables, "documents").select("lang", "text").collect()]
    found = jobs.document_collocations(spark, tables)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows)


# Made up for this test.
ODD = [("en", "New York, new york. New\tYORK! in New York City"), (None, "so it goes so it goes"), (None, None), ("", "a a a a"), ("de", ""), ("de", " .,; \n"), ("x", "é É ß 漢字\x85a é É ß"), ("en", "new york city is new york city")] * 3


@pytest.mark.parametrize("small", [False, True])
def test_odd_rows(spark, folder, monkeypatch, small):
    if small:
        monkeypatch.setattr(collocations, "RANGE", 30)
        monkeypatch.setattr(collocations, "SHARE", 40)
    docs = spark.createDataFrame([(i, *r, 0) for i, r in enumerate(ODD)], "doc_id long, lang string, text string, weight int")
    for least, top in ((1, 2000), (3, 4)):
        found = collocations.collocations(docs, f"{folder}/{least}", least=least, top=top)
        assert sorted(map(tuple, found.collect())) == expected(ODD, least, top=top)


def test_very_long_text(spark, folder):
    rows = [("en", "to be or not to be " * 100_000)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, collocations.collocations(docs, folder).collect())) == expected(rows)


def test_empty_table(spark, folder):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string"), folder).collect() == []
