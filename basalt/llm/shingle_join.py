"""Near-duplicate documents: an exact Jaccard join of word shingles.

Shingles have one global order, that of their hashes, which is cut into fragments.

1. If two sets are similar enough, at least one of their fragments is the same
   when the order is cut into more fragments than they may have differences.
   Equal fragments give candidate edges, one per set and fragment and never all
   pairs of a group.
   Sets that share too few fragments with all others together are left out first.
2. Within each connected group of candidates, overlaps are counted fragment by
   fragment for a block of sets at a time, and summed per pair.
3. Pairs over the threshold are links; their connected components are the groups
   of near duplicates.

Sets with equal shingles are one node throughout, however many documents hold them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shuffles_removed
from .arrays import LOWER, WHITE, flat, gram_hashes, mix, rows_of, slices, span_hashes, spans
from .components import connected_components, smallest_reached

BITS = 52
#: Shingles and sets of a block, on average.
BLOCK, BLOCK_SETS = 1 << 20, 2048
LOCAL_KEYS = 1 << 21
#: How often the sets are sent at once, on average, to be compared with other blocks.
COPIES = 2
#: Nodes and keys are counted by so many of their bits.
SHORT = 32
#: Fragment keys are dealt to so many buckets at least.  Each bucket tells of a set once, so their number must
#: not follow that of the shuffle partitions: more of these for more documents would mean more rows for each set.
BUCKETS = 256


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct shingles of each of up to 4096 texts, and their 52-bit hashes in order, text by text.

    A text of fewer than ``size`` words has one shingle, the whole sequence.
    """
    raw, offsets = flat(texts)
    raw = LOWER[raw]
    starts, ends = spans(~WHITE[raw], offsets)
    rows, words = rows_of(starts, offsets), span_hashes(raw, starts, ends)
    count = np.bincount(rows, minlength=len(texts))
    codes = []
    for k in range(1, size + 1):
        hashes, at = gram_hashes(words, rows, k)
        keep = slice(None) if k == size else count[rows[at]] == k
        codes.append(rows[at][keep].astype(np.uint64) << np.uint64(BITS) | hashes[keep] >> np.uint64(64 - BITS))
    codes = np.unique(np.concatenate(codes))
    return np.bincount((codes >> np.uint64(BITS)).astype(np.int64), minlength=len(texts)), codes & np.uint64((1 << BITS) - 1)


class Cuts:
    """How finely sets of each size are cut.

    Similar sets lie in the same size class or in neighbouring ones, and are
    compared by the cut of the larger's class.
    """

    def __init__(self, percent: int, largest: int):
        bounds = [1, 2]
        while bounds[-1] <= largest * 2:
            bounds.append(bounds[-1] * 100 // percent + 1)
        self.bounds = np.array(bounds)
        top = np.append(self.bounds[1:], self.bounds[-1] * 100 // percent + 1) - 1
        self.differences = 2 * top * (100 - percent) // (100 + percent)
        # Some more fragments than differences, as a few may hold no shingle at all.
        self.fragments = self.differences + 3 + self.differences // 7

    def keys(self, count: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and hash of every fragment by which a similar set can be found."""
        size_class = np.searchsorted(self.bounds, count, "right") - 1
        row = np.repeat(np.arange(len(count)), count)
        rows, keys = [], []
        for above in (0, 1):
            cut = np.maximum(size_class, 0) + above
            live = self.differences[cut] > 0
            use = live[row]
            own, values = row[use], hashes[use]
            if not len(own):
                continue
            part = (values >> np.uint64(BITS - 32)) * self.fragments[cut[own]].astype(np.uint64) >> np.uint64(32)
            first = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (part[1:] != part[:-1])))
            own, part = own[first], part[first]
            rows.append(own)
            keys.append(self._key(np.add.reduceat(mix(values), first), part, cut[own]))
            # All fragments with shingles may differ where there are too few of them.  A
            # similar set is then empty in the same place, and has too few as well.
            filled = np.bincount(own, minlength=len(count))
            for i in np.flatnonzero(live & (count > 0) & (filled <= self.differences[cut])):
                empty = np.setdiff1d(np.arange(self.fragments[cut[i]], dtype=np.uint64), part[own == i])
                rows.append(np.full(len(empty), i))
                keys.append(self._key(np.zeros(len(empty), np.uint64), empty, np.full(len(empty), cut[i])))
        return (np.concatenate(rows), np.concatenate(keys)) if rows else (np.zeros(0, np.int64), np.zeros(0, np.uint64))

    def need(self, count: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """How many fragments of each set, at least, a similar one has as well."""
        size_class = np.maximum(np.searchsorted(self.bounds, count, "right") - 1, 0)
        row, least = np.repeat(np.arange(len(count)), count), np.full(len(count), np.iinfo(np.int32).max)
        for cut in (size_class, size_class + 1):
            part = (hashes >> np.uint64(BITS - 32)) * self.fragments[cut[row]].astype(np.uint64) >> np.uint64(32)
            new = np.append(True, (row[1:] != row[:-1]) | (part[1:] != part[:-1]))[:len(row)]
            least = np.minimum(least, np.bincount(row[new], minlength=len(count)) - self.differences[cut])
        return np.maximum(least, 1).astype(np.int32)

    @staticmethod
    def _key(content: np.ndarray, part: np.ndarray, cut: np.ndarray) -> np.ndarray:
        return mix(content + mix(part * np.uint64(1 << 20) + cut.astype(np.uint64)))


DOCUMENTS = "doc_id long, text_key long, n_shingles long, node long, need int"
KEYS = "bucket int, keys binary, nodes binary, counts binary, found binary"


def _nodes(count: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One hash for each set of shingles, 0 for none."""
    full = np.flatnonzero(count)
    node = np.zeros(len(count), np.int64)
    if len(full):
        sums = np.add.reduceat(mix(hashes), (np.cumsum(count) - count)[full])
        node[full] = mix(sums + count[full].astype(np.uint64)).view(np.int64)
    return node


def _documents(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The node of every document, null without shingles, and the fragments that a similar set has to share with it.

    text_key is xxhash64 of the text.
    """

    def scan(batches):
        for batch in batches:
            for texts in slices(batch.column(2)):
                at = texts.offset - batch.column(2).offset
                count, hashes = shingle_sets(texts, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), batch.column(1).slice(at, len(texts)), pa.array(count.astype(np.int64)), pa.array(_nodes(count, hashes), mask=count == 0),
                     pa.array(Cuts(percent, int(count.max(initial=1))).need(count, hashes))], ["doc_id", "text_key", "n_shingles", "node", "need"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(scan, DOCUMENTS)


def _equal(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows sorted by key, then node: the first row of each key, and edges from it to the key's other nodes."""
    new = np.append(True, keys[1:] != keys[:-1]) if len(keys) else np.zeros(0, bool)
    low = nodes[np.flatnonzero(new)][np.cumsum(new) - 1] if len(keys) else nodes
    edges = np.unique(np.stack([low, nodes], 1)[low != nodes], axis=0)
    return np.flatnonzero(new), edges[:, 0], edges[:, 1]


def _shared(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by key, then node: the nodes that share a key with another one, and how many keys."""
    if not len(keys):
        return nodes, nodes
    new = np.append(True, keys[1:] != keys[:-1])
    group, distinct = np.cumsum(new) - 1, np.append(True, new[1:] | (nodes[1:] != nodes[:-1]))
    return np.unique(nodes[distinct & (np.bincount(group, distinct)[group] > 1)], return_counts=True)


def _keys(sets: DataFrame, read, percent: int, buckets: int, edges: bool) -> DataFrame:
    """Fragment keys by bucket, with what a task finds among its own sets: edges, or keys that nodes share.

    ``read`` turns a batch of ``sets`` into (count, hashes, node) parts.  Keys leave a
    task once each, however many of its sets share them.  In each bucket they are ordered
    by node, which is stored once with the number of its keys.  Without ``edges``, where
    all sets' keys are sent, both have 32 bits: a key may then count as shared by chance.
    """

    def release(held) -> pa.RecordBatch:
        keys, nodes = (np.concatenate(x) for x in zip(*held))
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        first, *pairs = _equal(keys, nodes)
        found = np.stack(pairs if edges else _shared(keys, nodes))
        keys, nodes = keys[first], nodes[first]
        bucket = keys % np.uint64(buckets)
        if not edges:
            found[0] &= (1 << SHORT) - 1
            keys, nodes = (keys >> np.uint64(64 - SHORT)).astype(np.uint32), nodes.astype(np.uint32)
        order = np.lexsort((nodes, bucket))
        parts = np.split(order, np.searchsorted(bucket[order], np.arange(1, buckets)))
        owners = [np.unique(nodes[part], return_counts=True) for part in parts]
        binary = lambda items: pa.array([x.tobytes() for x in items], pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(np.arange(buckets, dtype=np.int32)), binary(keys[part] for part in parts), binary(n for n, _ in owners), binary(c.astype(np.uint32) for _, c in owners),
             binary(found[:, k::buckets] for k in range(buckets))], ["bucket", "keys", "nodes", "counts", "found"])

    def scan(batches):
        held, waiting, seen = [], 0, set()
        for batch in batches:
            for count, hashes, node in read(batch):
                new = np.array([n not in seen for n in node.tolist()], bool)
                new[np.setdiff1d(np.arange(len(node)), np.unique(node, return_index=True)[1])] = False
                row, keys = Cuts(percent, int(count.max(initial=1))).keys(np.where(new, count, 0), hashes[np.repeat(new, count)])
                seen.update(node[new].tolist())
                held.append((keys, node[row]))
                waiting += len(keys)
                if waiting > LOCAL_KEYS:
                    yield release(held)
                    held, waiting, seen = [], 0, set()
        if held:
            yield release(held)

    return sets.mapInArrow(scan, KEYS)


def _met(keys: DataFrame, edges: bool) -> DataFrame:
    """What nodes have in common over all tasks.

    With ``edges``, pairs (a, b) of connected nodes, one for each node of a bucket; else
    each node's last 32 bits (a) and how many of its keys another node has (b), in parts to be summed.
    """
    key, node = (np.uint64, np.int64) if edges else (np.uint32, np.uint32)

    def match(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x, key) for x in table["keys"].to_pylist()])
        nodes = np.concatenate([np.repeat(np.frombuffer(x, node), np.frombuffer(n, np.uint32)) for x, n in zip(table["nodes"].to_pylist(), table["counts"].to_pylist())])
        order = np.lexsort((nodes, keys))
        a, b = _equal(keys[order], nodes[order])[1:] if edges else _shared(keys[order], nodes[order])
        known = np.concatenate([np.frombuffer(x, np.int64).reshape(2, -1) for x in table["found"].to_pylist()], 1)
        a, b = np.append(a.astype(np.int64), known[0]), np.append(b, known[1])
        return pa.table(dict(zip("ab", smallest_reached(a, b) if edges else (a, b))))

    return keys.groupBy("bucket").applyInArrow(match, "a long, b long")


def overlaps(left: list[np.ndarray], right: list[np.ndarray], fragment: int = 2048) -> np.ndarray:
    """Sizes of all intersections: each fragment of the shingles' order is counted on its own, then summed per pair.

    Shingles that the same sets hold, as most of those in near copies, are counted as one with their number as weight.
    """
    _, place, times = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    order = np.argsort(place, kind="stable")
    first = np.cumsum(times) - times
    sorted_owner = owner[order]
    # Counted from 1, as mix(0) is 0 and would hide the first owner.
    holders = np.add.reduceat(mix(sorted_owner.astype(np.uint64) + np.uint64(1)), first) if len(first) else np.zeros(0, np.uint64)
    # Owners are in order, so a shingle of both sides has its first on the left and its last on the right.
    both = np.flatnonzero((sorted_owner[first] < len(left)) & (sorted_owner[first + times - 1] >= len(left)))
    _, one, weight = np.unique(holders[both], return_index=True, return_counts=True)
    kind = np.float32 if len(both) < 1 << 24 else np.float64  # exact for whole numbers up to there
    total = np.zeros((len(left), len(right)), kind)
    rank = np.full(len(times), -1)
    rank[both[one]] = np.arange(len(one))
    column = rank[place[order]]
    owner, column = sorted_owner[column >= 0], column[column >= 0]
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    for low in range(0, len(one), fragment):
        a, b = np.searchsorted(column, (low, low + fragment))
        part = np.zeros((len(left) + len(right), min(fragment, len(one) - low)), kind)
        part[owner[a:b], column[a:b] - low] = 1
        total += (part[:len(left)] * weight[low:low + fragment].astype(kind)) @ part[len(left):].T
    return total


def similar(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of two lists have a Jaccard similarity of ``percent`` / 100 or more."""
    both = overlaps(left, right)
    a, b = (np.array([len(s) for s in sets], np.int64) for sets in (left, right))
    # 100 * both >= percent * (a + b - both), row by row to stay small
    return np.array([(100 + percent) * row.astype(np.int64) >= percent * (n + b) for n, row in zip(a, both)])


def _groups(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row that each row and each column of a matrix of links is connected with; -1 for columns without links."""
    rows, columns = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    for i in range(len(rows)):
        front = np.array([i]) if rows[i] < 0 else rows[:0]
        rows[front] = i
        while len(front):
            reached = np.flatnonzero(linked[front].any(0) & (columns < 0))
            columns[reached] = i
            front = np.flatnonzero(linked[:, reached].any(1) & (rows < 0))
            rows[front] = i
    return rows, columns


def _links(blocks: DataFrame, percent: int) -> DataFrame:
    """Per node and comparison of two blocks: a node of its group (``other``), and the links it has there."""

    def compare(table: pa.Table) -> pa.Table:
        keys = [table[c].to_numpy() for c in ("family", "low", "high", "block", "node")]
        order = np.lexsort(keys[::-1])
        # Rows that repeat doc_id and text bring the same set more than once.
        order = order[np.append(True, np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0))]
        family, low, high, block, node = (k[order] for k in keys)
        data = table["shingles"].combine_chunks()
        data = data.chunk(0) if isinstance(data, pa.ChunkedArray) else data
        ends = np.append(np.flatnonzero(np.append(True, (family[1:] != family[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1]))), len(order))
        out = []
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
            sets = [np.frombuffer(data[int(i)].as_buffer(), np.uint64) for i in order[a:b]]
            alone = low[a] == high[a]
            cut = b - a if alone else int(np.searchsorted(block[a:b], high[a]))
            left, right = node[a:a + cut], node[a:b] if alone else node[a + cut:b]
            linked = similar(sets[:cut], sets if alone else sets[cut:], percent)
            if not linked.size:
                continue
            rows, columns = _groups(linked)
            out.append((left, left[rows], linked.sum(1) - alone))  # a set is no link of its own
            if not alone:
                out.append((right, np.where(columns < 0, right, left[columns]), linked.sum(0)))
        nodes, others, links = (np.concatenate(x) for x in zip(*out)) if out else [np.zeros(0, np.int64)] * 3
        reached, low = smallest_reached(nodes, others)
        return pa.table({"node": nodes, "other": low[np.searchsorted(reached, nodes)], "links": links.astype(np.int64)})

    return blocks.groupBy("bin").applyInArrow(compare, "node long, other long, links long")


def near_duplicates(docs: DataFrame, folder: str, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of ``size``-word shingles reach a Jaccard similarity of ``percent`` / 100.

    Words are separated by ASCII white space; A-Z count as a-z.  One row for each
    input row: doc_id, n_shingles, component_id (the smallest doc_id reachable by
    links, its own included) and n_links (other distinct sets that this one is linked
    with).  Null and empty texts have no shingles and no links.  Repeated rows are
    linked like any copies; rows without a doc_id take part, but can't name a group.
    Other columns are not read.  Intermediate tables go to ``folder``, which must be
    new and shared by all executors.
    """
    with shuffles_removed(docs.sparkSession):
        return _near_duplicates(docs, folder, size, percent)


def _near_duplicates(docs: DataFrame, folder: str, size: int, percent: int) -> DataFrame:
    spark = docs.sparkSession
    partitions = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    buckets = max(BUCKETS, partitions)
    _documents(docs, size, percent).write.parquet(f"{folder}/documents")
    rows = spark.read.schema(DOCUMENTS).parquet(f"{folder}/documents")

    def from_texts(batch):
        for texts in slices(batch.column(0)):
            count, hashes = shingle_sets(texts, size)
            yield count, hashes, _nodes(count, hashes)

    def from_sets(batch):
        data = [np.frombuffer(x, np.uint64) for x in batch.column(1).to_pylist()]
        yield np.array([len(x) for x in data]), np.concatenate(data), batch.column(0).to_numpy()

    # A set that shares too few fragments with all others together has no link.  This
    # leaves out documents that only have passages in common.  One document stands for
    # each set that is left.
    met = _met(_keys(docs.select("text"), from_texts, percent, buckets, False), False).groupBy(F.col("a").alias("short")).agg(F.sum("b").alias("met"))
    chosen = rows.where("node is not null").groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("row"), F.max("n_shingles").alias("n"), F.min("need").alias("need"))
    # Nodes that agree in the bits they were counted by may have hidden each other, so they all stay.
    chosen = chosen.withColumn("short", F.col("node").bitwiseAND((1 << SHORT) - 1)).withColumn("alike", F.count("*").over(Window.partitionBy("short")))
    chosen.join(met, "short", "left").where("met >= need or alike > 1").select("node", "n", "row.*").write.parquet(f"{folder}/chosen")
    chosen = spark.read.schema("node long, n long, doc_id long, text_key long").parquet(f"{folder}/chosen")

    def read_sets(batches):
        for batch in batches:
            for texts in slices(batch.column(1)):
                count, hashes = shingle_sets(texts, size)
                nodes = batch.column(0).slice(texts.offset - batch.column(1).offset, len(texts))
                yield pa.RecordBatch.from_arrays([nodes, pa.array([x.tobytes() for x in np.split(hashes, np.cumsum(count)[:-1])], pa.binary())], ["node", "shingles"])

    texts = docs.select(F.col("doc_id").alias("id"), "text").withColumn("key", F.xxhash64("text"))
    # Sorting both sides at every size keeps the need for disk in proportion.
    found = texts.join(chosen.hint("merge"), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")))
    found.select("node", "text").mapInArrow(read_sets, "node long, shingles binary").write.parquet(f"{folder}/sets")
    sets = spark.read.schema("node long, shingles binary").parquet(f"{folder}/sets")

    # A hash deals the sets of a family to as many blocks as their total size asks for,
    # so no family is ordered in one task.  Similar sets are in the same size class or in
    # neighbouring ones, so a family of several blocks is cut into these first, and only
    # their blocks are compared.
    # Most buckets find the same edges.
    edges = _met(_keys(sets, from_sets, percent, buckets, True), True).distinct()
    families = connected_components(edges, f"{folder}/candidates")
    families = families.union(families.select(F.col("component").alias("node"), "component").distinct())
    members = chosen.join(families, "node").select("node", "n", F.col("component").alias("family"))
    load = F.ceil(F.greatest(F.sum("n") / BLOCK, F.count("*") / BLOCK_SETS))
    large = members.groupBy("family").agg((load > 1).alias("large"))
    members = members.join(large, "family").withColumn("class", F.when(F.col("large"), F.floor(F.log("n") / math.log(101 / percent))).otherwise(0)).drop("large")
    beside = lambda k: F.coalesce(F.max("blocks").over(Window.partitionBy("family").orderBy("class").rangeBetween(k, k)), F.lit(0))
    blocks = members.groupBy("family", "class").agg(load.alias("blocks")).select("*", beside(-1).alias("below"), beside(1).alias("above"))
    members.join(blocks, ["family", "class"]).write.parquet(f"{folder}/members")
    members = spark.read.schema("family long, class long, node long, n long, blocks long, below long, above long").parquet(f"{folder}/members")

    # A set goes to every block that it is compared with.  Where these are many, it takes
    # turns, and no more than a few copies are on disk at a time.
    copies = members.agg(F.sum(F.col("n") * (F.col("below") + F.col("blocks") + F.col("above"))) / F.sum("n")).first()[0]
    turns = math.ceil((copies or 1) / COPIES)
    number = lambda step, k: (F.col("class") + step) * (1 << 32) + k
    at = F.col("at")
    other = F.when(at < F.col("below"), number(-1, at)).when(at < F.col("below") + F.col("blocks"), number(0, at - F.col("below"))).otherwise(number(1, at - F.col("below") - F.col("blocks")))
    pairs = members.withColumn("block", number(0, F.pmod(F.xxhash64("node"), F.col("blocks")))).withColumn("at", F.explode(F.sequence(F.lit(0).cast("long"), F.expr("below + blocks + above - 1"))))
    pairs = pairs.withColumn("with", other).select("family", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "node")
    for turn in range(turns):
        now = pairs.where(F.pmod(F.hash("family", "low", "high"), F.lit(turns)) == turn)
        now = sets.join(now, "node").withColumn("bin", F.pmod(F.xxhash64("family", "low", "high"), F.lit(4 * partitions)))
        _links(now, percent).write.parquet(f"{folder}/links/turn={turn}")
    links = spark.read.schema("node long, other long, links long").parquet(*(f"{folder}/links/turn={turn}" for turn in range(turns)))

    groups = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")), f"{folder}/groups")
    nodes = links.groupBy("node").agg(F.sum("links").alias("n_links")).join(groups, "node", "left")
    nodes.select("node", "n_links", F.coalesce("component", "node").alias("component")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.schema("node long, n_links long, component long").parquet(f"{folder}/nodes")
    named = rows.join(nodes, "node", "left").select("doc_id", "n_shingles", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "node").alias("component"))
    named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id")).write.parquet(f"{folder}/names")
    names = spark.read.schema("component long, component_id long").parquet(f"{folder}/names")
    alone = named.where("component is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "n_links")
    return named.join(names, "component").select("doc_id", "n_shingles", "component_id", "n_links").union(alone)
