"""Collocations: phrases whose words occur together more often than their parts would suggest.

Phrase counts are held as weighted automata.  A state stands for one or two words read so
far; its weight is their count, and an arc to each word that follows holds that phrase's
count.  Every task sorts the n-grams of its share of the texts and builds an automaton from
them, state by state.  Its states are cut into ranges of prefixes, ordered by their hashes so
that common words don't crowd one range.  For each range one task unites the states of all
shares and adds up the weights.  The parts of a phrase are looked up by composing the
united automaton with itself: joins on the words that remain after a cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .arrays import LOWER, flat, mix, ranges, rows_of, slices, span_hashes, spans

#: Bytes of text that a task counts before it writes its automaton.
SHARE = 6 << 20
#: Bytes of text for each range of prefixes.
RANGE = 1 << 23

_BREAK, _GAP = np.zeros(256, bool), np.zeros(256, bool)
_BREAK[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
_GAP[[9, 32]] = True

#: Part of an automaton: its words, states (places of two words, weight, number of arcs) and their arcs (place of a word, weight).
PART = "lang string, part int, names array<string>, first array<int>, second array<int>, weight array<long>, arcs array<int>, next array<int>, next_weight array<long>"
STATE = "lang string, first string, second string, weight long, arcs array<struct<next: string, weight: long>>"


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in lower case, and for each whether it continues the piece of the one before."""
    raw, offsets = flat(texts)
    end = _BREAK[raw]
    inside = ~(end | _GAP[raw])
    starts, ends = spans(inside, offsets)
    breaks = np.append(0, np.cumsum(end))[starts]
    rows = rows_of(starts, offsets)
    joined = np.append(False, (breaks[1:] == breaks[:-1]) & (rows[1:] == rows[:-1]))[:len(starts)]
    at = np.append(0, np.cumsum(ends - starts))
    letters = LOWER[raw[inside]]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(at), pa.py_buffer(letters)), joined


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_counts=True)


def _automaton(lang: str, shares: list[pa.Array], parts: int) -> Iterator[pa.RecordBatch]:
    """The states for all n-grams of up to three words, a row for each range of prefixes."""
    found = [_words(texts) for texts in shares]
    words = pa.chunked_array([w for w, _ in found], pa.large_string()).combine_chunks().dictionary_encode()
    joined = np.concatenate([j for _, j in found])
    # No word comes first: the prefix of all, and the second word of those that have only one.
    names = pa.concat_arrays([pa.array([""], pa.large_string()), words.dictionary])
    code = words.indices.to_numpy().astype(np.int64) + 1
    size = len(names)
    single, single_count = _counted(code)
    pairs, place, pair_count = np.unique((code[:-1] * size + code[1:])[joined[1:]], return_inverse=True, return_counts=True)
    state = np.full(len(code), -1)
    state[np.flatnonzero(joined[1:])] = place
    # A phrase of three: the state that its first two words lead to, and the last word.
    third = np.flatnonzero(joined[1:-1] & joined[2:])
    arcs, arc_count = _counted(state[third] * size + code[third + 2])
    fan = np.bincount(arcs // size, minlength=len(pairs))

    raw, offsets = flat(names)
    hashes = span_hashes(raw, offsets[:-1], offsets[1:])
    prefixes = np.concatenate(([0], single * size, pairs))
    weight = np.concatenate(([len(code)], single_count, pair_count))
    fan = np.concatenate((np.zeros(1 + len(single), np.int64), fan))
    part = (mix(hashes[prefixes // size] * np.uint64(3) + hashes[prefixes % size]) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    order = np.argsort(part, kind="stable")
    low = (np.cumsum(fan) - fan)[order]
    prefixes, weight, fan, part = prefixes[order], weight[order], fan[order], part[order]
    moved = ranges(low, fan)
    arcs, arc_count, ends = arcs[moved] % size, arc_count[moved], np.append(0, np.cumsum(fan))
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(part)]):
        used, which = np.unique(np.concatenate((prefixes[a:b] // size, prefixes[a:b] % size, arcs[ends[a]:ends[b]])), return_inverse=True)
        lists = [names.take(pa.array(used)).cast(pa.string()), *(x.astype(np.int32) for x in (which[:b - a], which[b - a:2 * (b - a)])), weight[a:b], fan[a:b].astype(np.int32), which[2 * (b - a):].astype(np.int32), arc_count[ends[a]:ends[b]]]
        yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([part[a]], pa.int32()), *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x if isinstance(x, pa.Array) else pa.array(x)) for x in lists)],
                                         ["lang", "part", "names", "first", "second", "weight", "arcs", "next", "next_weight"])


def _unite(table: pa.Table, least: int) -> pa.Table:
    """The states of one range of prefixes with the weights of all shares added, as far as they reach ``least``."""
    lists = {name: table.column(name).combine_chunks() for name in table.column_names[2:]}
    values = {name: x.flatten() for name, x in lists.items()}
    length = {name: pc.list_value_length(x).to_numpy() for name, x in lists.items()}
    words = values["names"].dictionary_encode()
    size, code = len(words.dictionary), words.indices.to_numpy().astype(np.int64)
    base = np.cumsum(length["names"]) - length["names"]
    coded = lambda name: code[values[name].to_numpy() + np.repeat(base, length[name])]
    states, which = np.unique(coded("first") * size + coded("second"), return_inverse=True)
    weight = np.zeros(len(states), np.int64)
    np.add.at(weight, which, values["weight"].to_numpy())
    arcs, place = np.unique(np.repeat(which, values["arcs"].to_numpy()) * size + coded("next"), return_inverse=True)
    arc_weight = np.zeros(len(arcs), np.int64)
    np.add.at(arc_weight, place, values["next_weight"].to_numpy())
    arcs, arc_weight = arcs[arc_weight >= least], arc_weight[arc_weight >= least]
    first, second = (words.dictionary.take(pa.array(x)) for x in (states // size, states % size))
    keep = (weight >= least) | (pc.equal(first, "").to_numpy(zero_copy_only=False))
    # Arcs of a state that goes have gone, as a phrase is no more frequent than its beginning.
    at = pa.array(np.append(0, np.cumsum(np.bincount(arcs // size, minlength=len(states))[keep])).astype(np.int32))
    kept = pa.array(keep)
    arcs = pa.StructArray.from_arrays([words.dictionary.take(pa.array(arcs % size)), pa.array(arc_weight)], ["next", "weight"])
    return pa.table({"lang": pa.array([table.column("lang")[0].as_py()] * int(keep.sum()), pa.string()), "first": first.filter(kept), "second": second.filter(kept), "weight": weight[keep], "arcs": pa.ListArray.from_arrays(at, arcs)})


def phrase_counts(docs: DataFrame, least: int = 1) -> DataFrame:
    """The united automaton of all texts: per language and prefix of one or two words its count, and the counts with each next word.

    Counts below ``least`` are left out once all are added up.  The prefix of no word has the number of all words.
    """
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // RANGE + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                for piece in slices(batch.column(1).filter(pc.equal(langs.indices, k)), SHARE // 4):
                    texts = held.setdefault(lang, [])
                    texts.append(piece)
                    if sum(t.nbytes for t in texts) >= SHARE:
                        yield from _automaton(lang, held.pop(lang), parts)
        for lang, texts in held.items():
            yield from _automaton(lang, texts, parts)

    shares = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").mapInArrow(count, PART).repartition(parts, "lang", "part")
    return shares.groupBy("lang", "part").applyInArrow(lambda table: _unite(table, least), STATE)


def collocations(docs: DataFrame, folder: str, least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, by how much they exceed their parts.

    Pieces end at any of .,;:!? and at line breaks, words at spaces and tabs, and A-Z count as a-z.
    A phrase needs ``least`` occurrences (a).  Cut in two parts that occur l and r times, it scores
    a * a / (l * r) millionths, rounded down; its lowest-scoring cut counts, then the first.  A phrase goes
    if a longer one of at least ``least`` occurrences holds it and has ``share`` percent of its count.
    Ties go to the higher count, then to the phrase that comes first in byte order.

    Rows without a language belong to ``und``; texts that are null or hold no word add nothing.
    Repeated rows count each time, and other columns are ignored.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.
    Tables go to new folders under ``folder``, which executors must share.
    """
    spark = docs.sparkSession

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    # A part occurs at least as often as the phrase, so no part of a candidate is left out here.
    often = kept(phrase_counts(docs, least), "often")
    totals = often.where("first = ''").select("lang", F.col("weight").alias("n"))
    words = often.where("first != '' and second = ''").select("lang", F.col("first").alias("word"), F.col("weight").alias("count"))
    pairs = often.where("second != ''").select("lang", "first", "second", F.col("weight").alias("a"), "arcs")
    triples = pairs.select("lang", "first", "second", F.col("a").alias("begin"), F.explode("arcs").alias("arc")).select(
        "lang", "first", "second", F.col("arc.next").alias("third"), F.col("arc.weight").alias("a"), "begin")

    def score(l: str, r: str):
        exact = lambda c: f"cast({c} as decimal(19, 0))"
        return F.expr(f"(1000000 * ({exact('a')} * {exact('a')})) div ({exact(l)} * {exact(r)})")

    def with_count(rows: DataFrame, column: str, name: str) -> DataFrame:
        known = words.select(F.col("lang").alias("_lang"), F.col("word").alias("_word"), F.col("count").alias(name))
        return rows.join(known, (rows["lang"] == known["_lang"]) & (rows[column] == known["_word"])).drop("_lang", "_word")

    rest = pairs.select(F.col("lang").alias("_lang"), F.col("first").alias("_second"), F.col("second").alias("_third"), F.col("a").alias("end"))
    triples = triples.join(rest, (triples["lang"] == rest["_lang"]) & (triples["second"] == rest["_second"]) & (triples["third"] == rest["_third"])).drop("_lang", "_second", "_third")
    triples = kept(with_count(with_count(triples, "first", "head"), "third", "tail").withColumns({"early": score("head", "end"), "late": score("begin", "tail")}), "triples")
    within = lambda a, b: triples.select("lang", F.col(a).alias("first"), F.col(b).alias("second"), "a")
    longer = within("first", "second").union(within("second", "third")).groupBy("lang", "first", "second").agg(F.max("a").alias("longer"))
    pairs = pairs.drop("arcs").join(longer, ["lang", "first", "second"], "left").where(f"longer is null or 100 * longer < {int(share)} * a")
    pairs = with_count(with_count(pairs, "first", "l"), "second", "r").select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a", "l", "r", score("l", "r").alias("score"))
    first_cut = F.col("early") <= F.col("late")
    triples = triples.select("lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), "a", F.when(first_cut, F.col("head")).otherwise(F.col("begin")).alias("l"),
                             F.when(first_cut, F.col("end")).otherwise(F.col("tail")).alias("r"), F.least("early", "late").alias("score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = pairs.union(triples).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
