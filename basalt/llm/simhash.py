"""Near duplicates by SimHash: fingerprints within a few bits of each other, linked into groups.

Distinct fingerprints are dealt into buckets: their 64 bits are cut into six parts, and
two fingerprints that differ in at most four bits agree in two parts at least, so each
goes to one bucket per pair of parts.  Within a bucket an index in Gray order finds
the links:

* Sorted by Gray rank, neighbours differ in few bits.  Runs of neighbours form the lowest
  nodes, runs of nodes the next ones.
* A node holds the bits that all its fingerprints share, without those that its parent
  holds already.
* A search adds up the differences on its way down and leaves a node, with all below it,
  once there are too many.

Only groups are wanted, not pairs, so a search also leaves nodes whose fingerprints are
all in the searched one's group.  That keeps a crowd of similar fingerprints from
being compared pair by pair.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import LOWER, WHITE, flat, ranges, respaced, rows_of, slices, spans
from .components import connected_components, smallest_reached

SEED = 42
PARTS, RADIUS = 6, 4
#: Larger buckets are dealt again by bits that they don't agree in yet.
MOST = 1 << 20
#: Fingerprints that a task searches at a time, unless a bucket holds more.
CHUNK = 1 << 18
#: Nodes that a node has below it, and steps of a search taken at once.
FANOUT, STEPS = 8, 1 << 20


def fingerprints(texts: pa.Array, size: int) -> np.ndarray:
    """The SimHash of each text's runs of ``size`` words, repeats included; 0 without words."""
    raw, offsets = flat(texts)
    inside = ~WHITE[raw]
    starts, ends = spans(inside, offsets)
    prints = np.zeros(len(texts), np.uint64)
    if not len(starts):
        return prints
    words, after = respaced(LOWER[raw[inside]], ends - starts, np.ones(len(starts), np.int64))
    first = after - (ends - starts + 1)
    words, rows = words.tobytes(), rows_of(starts, offsets)
    count = np.bincount(rows, minlength=len(texts))
    at = np.cumsum(count) - count
    shingles = np.where(count, np.maximum(count - size + 1, 1), 0)
    begin = ranges(at, shingles)
    end = np.minimum(begin + size, np.repeat(at + count, shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(words[s:e], SEED) for s, e in zip(first[begin].tolist(), (after[end] - 1).tolist())), "<u8", len(begin))
    filled = np.flatnonzero(count)
    low = (np.cumsum(shingles) - shingles)[filled]
    bits = np.zeros((len(filled), 64), bool)
    for k in range(64):
        bits[:, k] = 2 * np.add.reduceat((hashes >> np.uint64(k)) & np.uint64(1), low).astype(np.int64) > shingles[filled]
    prints[filled] = np.packbits(bits, axis=1, bitorder="little").view("<u8")[:, 0]
    return prints


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Each fingerprint's place in the order in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        prints = prints ^ (prints >> np.uint64(shift))
    return prints


def _levels(prints: np.ndarray, buckets: np.ndarray) -> list[tuple]:
    """Nodes from the fingerprints up to one root a bucket: shared bits not held by the parent, their values, first and last fingerprint."""
    every = np.full(len(prints), ~np.uint64(0))
    place = np.arange(len(prints))
    levels = [[every, prints, place, place, buckets]]
    while True:
        shared, value, first, last, bucket = levels[-1]
        start = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        if len(start) == len(bucket):
            return levels
        within = np.arange(len(bucket)) - np.repeat(start, np.diff(np.append(start, len(bucket))))
        low = np.flatnonzero(within % FANOUT == 0)
        both, some = np.bitwise_and.reduceat(value, low), np.bitwise_or.reduceat(value, low)
        same = ~(both ^ some) & np.bitwise_and.reduceat(shared, low)
        levels[-1][0] = shared & ~np.repeat(same, np.diff(np.append(low, len(bucket))))
        levels.append([same, both, first[low], last[np.append(low[1:], len(bucket)) - 1], bucket[low]])


def group_links(prints: np.ndarray, buckets: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) between places of ``prints`` that connect all fingerprints of a bucket within ``radius`` bits.

    ``prints`` are distinct within a bucket and sorted by bucket and Gray rank.
    """
    levels = _levels(prints, buckets)
    label = np.arange(len(prints))
    near = np.flatnonzero((buckets[1:] == buckets[:-1]) & (np.bitwise_count(prints[1:] ^ prints[:-1]) <= radius))
    links = (near + 1, near)

    def regroup():
        """Shorten the links to stars and tell which nodes lie within one group."""
        nodes, low = smallest_reached(*links)
        label[nodes] = low
        one = [label]
        for _, _, first, _, _ in levels[1:]:
            below = np.searchsorted(levels[len(one) - 1][2], first)
            one.append(np.where(np.minimum.reduceat(one[-1], below) == np.maximum.reduceat(one[-1], below), one[-1][below], -1))
        return (nodes[nodes != low], low[nodes != low]), one

    links, group = regroup()
    top = len(levels) - 1
    roots = np.searchsorted(levels[top][4], buckets)
    waiting = [(top, np.arange(len(prints)), roots, np.zeros(len(prints), np.int64))]
    while waiting:
        level, which, node, differences = waiting.pop()
        if len(which) > STEPS:
            half = len(which) // 2
            waiting += [(level, which[:half], node[:half], differences[:half]), (level, which[half:], node[half:], differences[half:])]
            continue
        shared, value, _, last, _ = levels[level]
        differences = differences + np.bitwise_count((prints[which] ^ value[node]) & shared[node])
        keep = (differences <= radius) & (last[node] > which) & (group[level][node] != label[which])
        which, node, differences = which[keep], node[keep], differences[keep]
        if level:
            low = np.searchsorted(levels[level - 1][2], levels[level][2][node])
            count = np.searchsorted(levels[level - 1][2], last[node], "right") - low
            waiting.append((level - 1, np.repeat(which, count), ranges(low, count), np.repeat(differences, count)))
        elif len(which):
            links = np.concatenate((links[0], node)), np.concatenate((links[1], which))
            links, group = regroup()
    return links


def _bucket_links(batches):
    """Links between the fingerprints' documents, from rows sorted by bucket and Gray rank."""

    def found(fixed, key, rank, doc_id):
        new = np.append(True, (fixed[1:] != fixed[:-1]) | (key[1:] != key[:-1]))
        bucket = np.cumsum(new)
        alone = new & np.append(new[1:], True)
        rank, doc_id, bucket = rank[~alone].view(np.uint64), doc_id[~alone], bucket[~alone]
        a, b = group_links(rank ^ (rank >> np.uint64(1)), bucket) if len(rank) else (np.zeros(0, int),) * 2
        return pa.RecordBatch.from_arrays([pa.array(doc_id[a]), pa.array(doc_id[b])], ["a", "b"])

    held, waiting = [], 0
    for batch in batches:
        held.append([c.to_numpy() for c in batch.columns])
        waiting += batch.num_rows
        if waiting >= CHUNK:
            columns = [np.concatenate(c) for c in zip(*held)]
            fixed, key = columns[:2]
            other = np.flatnonzero((fixed != fixed[-1]) | (key != key[-1]))
            if len(other):
                yield found(*(c[:other[-1] + 1] for c in columns))
                columns = [c[other[-1] + 1:] for c in columns]
            held, waiting = [columns], len(columns[0])
    if held:
        yield found(*(np.concatenate(c) for c in zip(*held)))


def finer_masks(fixed: int) -> list[int]:
    """``fixed`` with two of six parts of the other bits added, for every two parts."""
    free = [1 << k for k in range(64) if not fixed >> k & 1]
    cuts = [len(free) * k // PARTS for k in range(PARTS + 1)]
    parts = [sum(free[a:b]) for a, b in zip(cuts, cuts[1:])]
    return [fixed | a | b for a, b in combinations(parts, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _dealt(prints: DataFrame, folder: str) -> DataFrame:
    """Fingerprints, of which no bit is fixed yet, in buckets: rows of fixed (the bits that decide), key (their values), rank and doc_id."""
    spark = prints.sparkSession
    masks, done, depth = [0], None, 0
    rows = prints
    while True:
        finer = spark.createDataFrame([(_signed(m), _signed(f)) for m in masks for f in finer_masks(m)], "fixed long, finer long")
        rows = rows.join(F.broadcast(finer), "fixed").select(F.col("finer").alias("fixed"), F.col("print").bitwiseAND(F.col("finer")).alias("key"), "print", "rank", "doc_id")
        rows.write.parquet(f"{folder}/{depth}")
        rows = spark.read.schema(rows.schema).parquet(f"{folder}/{depth}")
        large = rows.groupBy("fixed", "key").count().where(F.col("count") > MOST).select("fixed", "key")
        large.write.parquet(f"{folder}/{depth}-large")
        large = spark.read.schema(large.schema).parquet(f"{folder}/{depth}-large")
        if large.isEmpty():
            return rows if done is None else done.unionByName(rows)
        small = rows.join(large, ["fixed", "key"], "left_anti")
        done = small if done is None else done.unionByName(small)
        rows = rows.join(large, ["fixed", "key"], "left_semi")
        masks, depth = sorted({f for m in masks for f in finer_masks(m)}), depth + 1


def near_duplicates(docs: DataFrame, folder: str, size: int = 4) -> DataFrame:
    """Fingerprint and group of every document.

    Words are separated by white space, and A-Z count as a-z.  Documents whose
    fingerprints differ in at most four bits are linked; component_id is the smallest
    doc_id that links lead to, and the own one without links.  Texts that are null or
    hold no word have the fingerprint 0, and texts of fewer than ``size`` words count as
    one shingle.  Repeated rows are all returned.  Rows without a doc_id get the group of
    their fingerprint, but link no others; where all rows of a fingerprint lack one,
    component_id is null.  Other columns are ignored.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id.
    Tables go to new folders under ``folder``, which executors must share.
    """
    spark = docs.sparkSession

    def hashed(batches):
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1)):
                prints = fingerprints(texts, size)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), pa.array(prints.view(np.int64)), pa.array(gray_rank(prints).view(np.int64))], ["doc_id", "print", "rank"])
                done += len(texts)

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, print long, rank long")
    found.write.parquet(f"{folder}/prints")
    found = spark.read.schema(found.schema).parquet(f"{folder}/prints")
    found.groupBy("print", "rank").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").withColumn("fixed", F.lit(0).cast("long")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    dealt = _dealt(distinct, f"{folder}/buckets").select("fixed", "key", "rank", "doc_id")
    links = dealt.repartition("fixed", "key").sortWithinPartitions("fixed", "key", "rank").mapInArrow(_bucket_links, "a long, b long")
    groups = connected_components(links, f"{folder}/groups")
    named = distinct.join(groups, distinct["doc_id"] == groups["node"], "left").select(F.col("print").alias("known"), F.coalesce("component", "doc_id").alias("component_id"))
    named.write.parquet(f"{folder}/named")
    named = spark.read.schema(named.schema).parquet(f"{folder}/named")
    return found.join(named, found["print"] == named["known"], "left").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
