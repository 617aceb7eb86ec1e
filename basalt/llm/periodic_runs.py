"""Repetition in texts: stretches of words that repeat with a period, at least twice over.

A suffix automaton of the words has a tree of suffix links, in which the path from the root
to the state of position i holds every stretch of words that ends at i.  Each state is
coloured with the last position at which its words ended.  Going on by one word recolours
one path, as the access operation of a link-cut tree does, and the path falls into few
pieces of one old colour each.  A piece with the colour j and a longest stretch of L words
says that the L words up to i are also the L words up to j.  With L >= i - j, they
overlap or touch, so the L + i - j words up to i have the period i - j.

Only passages whose words repeat within the text can hold such a stretch.  They are
found by hashes of a few words, and just they go through the automaton.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import WHITE, flat, gram_hashes, mix, respaced, rows_of, slices, span_hashes, spans

#: Fewest words of a stretch.
LEAST = 12


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Every state's suffix link and longest length, and each position's state."""
    follow, link, length, ends = [{}], [-1], [0], []
    last = 0
    for word in words:
        state = len(link)
        follow.append({})
        length.append(length[last] + 1)
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = state
            at = link[at]
        if at < 0:
            link.append(0)
        else:
            known = follow[at][word]
            if length[known] == length[at] + 1:
                link.append(known)
            else:
                copy = state + 1
                link += [copy, link[known]]
                follow.append(follow[known].copy())
                length.append(length[at] + 1)
                link[known] = copy
                while at >= 0 and follow[at].get(word) == known:
                    follow[at][word] = copy
                    at = link[at]
        ends.append(state)
        last = state
    return link, length, ends


def _paths(link: list[int], length: list[int]) -> list[int]:
    """For every state the top one of its path, where each state's path goes on to the child with the most states below."""
    order = np.argsort(length, kind="stable")[1:].tolist()
    below = [1] * len(link)
    for state in reversed(order):
        below[link[state]] += below[state]
    heavy = [-1] * len(link)
    for state in order:
        up = link[state]
        if heavy[up] < 0 or below[state] > below[heavy[up]]:
            heavy[up] = state
    top = list(range(len(link)))
    for state in order:
        if link[state] and heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def runs(words: list, least: int = LEAST) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every stretch of at least ``least`` words and two periods that can't be extended."""
    link, length, ends = suffix_automaton(words)
    top = _paths(link, length)
    # For every path the pieces of one colour, the deepest first: longest length and colour.
    colours: dict[int, list[tuple[int, int]]] = {}
    found = []
    for i, state in enumerate(ends):
        seen = -1
        while state:
            path, longest = top[state], length[state]
            pieces = colours.setdefault(path, [])
            latest = pieces[-1][1] if pieces else seen
            reach = 0
            while pieces and reach < longest:
                reach, j = pieces[-1]
                if j != seen:
                    stretch, period = min(reach, longest), i - j
                    if stretch >= period and stretch + period >= least and (i + 1 == len(words) or words[i + 1] != words[i + 1 - period]):
                        found.append((i + 1 - stretch - period, stretch + period, period))
                if reach <= longest:
                    pieces.pop()
            pieces.append((longest, i))
            seen = latest
            state = link[path]
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repeated(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of the passages in which every word belongs to ``size`` words that their row repeats."""
    grams, at = gram_hashes(hashes, rows, size)
    _, which, count = np.unique(grams ^ mix(rows[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    at = at[count[which] > 1]
    covered = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + size, -1)
    starts, ends = spans(np.cumsum(covered[:-1]) > 0, np.searchsorted(rows, np.arange(rows[-1] + 2)))
    return starts, ends


def _text_runs(texts: pa.Array, least: int) -> tuple[pa.Array, pa.Array]:
    """Every text's runs, and its words without the repetitions."""
    raw, offsets = flat(texts)
    inside = ~WHITE[raw]
    starts, ends = spans(inside, offsets)
    rows = rows_of(starts, offsets)
    first = np.searchsorted(rows, np.arange(len(texts) + 1))
    keep = np.ones(len(starts), bool)
    found = []
    if len(starts):
        data = raw.tobytes()
        for a, b in zip(*(x.tolist() for x in _repeated(span_hashes(raw, starts, ends), rows, (least + 1) // 2))):
            row = int(rows[a])
            for start, length, period in runs([data[s:e] for s, e in zip(starts[a:b].tolist(), ends[a:b].tolist())], least):
                found.append((row, a + start - int(first[row]), length, period))
                keep[a + start + period:a + start + length] = False
    found = np.array(found, np.int64).reshape(-1, 4)
    at = pa.array(np.searchsorted(found[:, 0], np.arange(len(texts) + 1)), pa.int32())
    listed = pa.ListArray.from_arrays(at, pa.StructArray.from_arrays([pa.array(found[:, k]) for k in (1, 2, 3)], ["start", "length", "period"]))
    lengths, rows = (ends - starts)[keep], rows[keep]
    letters = raw[inside][np.repeat(keep, ends - starts)]
    words, after = respaced(letters, lengths, np.append(rows[1:] == rows[:-1], False)[:len(rows)])
    at = np.append(0, after)[np.searchsorted(rows, np.arange(len(texts) + 1))].astype(np.int32)
    return listed, pa.StringArray.from_buffers(len(texts), pa.py_buffer(at), pa.py_buffer(words))


def find_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Every document's periodic runs, and its words without what they repeat.

    Words are separated by white space and compared as they are written.  A run is a stretch of at least
    ``least`` words and two periods that no neighbouring word extends; its words after the
    first period are left out of ``collapsed``, which has single spaces.  Texts that are null
    or hold no word have no run and an empty ``collapsed``.  Repeated rows and rows without a
    doc_id are all returned; other columns are ignored.

    Returns doc_id, runs (start as word number, length and period, by start and then period) and collapsed.
    """

    def search(batches):
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), *_text_runs(texts, least)], ["doc_id", "runs", "collapsed"])
                done += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (then the first, then that of the smallest period), and digests of all runs and of the text without repetitions."""
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    found = find_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
    start, length, period = (-F.col("longest.start")).alias("start"), F.col("longest.length"), (-F.col("longest.period")).alias("period")
    exponent = F.expr("1000 * longest.length div -longest.period").alias("exponent_milli")
    return found.select("doc_id", "n_runs", start, length, period, exponent, "runs_sha256", "collapsed_sha256")
