"""Line deduplication by aligning pairs of documents.

A repeated passage is something that an earlier document (by doc_id) holds as well:
a run of lines with ``min_words`` words or more, a whole text with fewer, or a line of
``min_line`` words or more that at most ``few`` documents hold, with all equal lines
around it.  Stock lines don't link documents: many hold them, and together with their
neighbours they only count when these are equal too.  For each run or line a document
is paired with the first document that has it, so pairs grow with the number of lines
and not with the square of a group.
Each pair is aligned by a patience diff, and aligned passages leave the later one.
The first copy of every passage stays.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import WHITE, flat, rows_of, run_hashes, slices, span_hashes, spans
from .tables import unused

SCAN = "doc_id long, text_key long, lines binary, runs binary, ends binary, keys array<long>"


def _runs(lines: np.ndarray, words: np.ndarray, rows: np.ndarray, min_words: int):
    """For each line the shortest run of enough words that starts at it, and that which ends with it.

    A row that has fewer words is one run, unless it has none.
    Gives the runs' ends and hashes, and whether there is such a run in the row.
    """
    total = np.append(0, np.cumsum(words))
    at = np.arange(len(lines))
    first, last = np.searchsorted(rows, rows), np.searchsorted(rows, rows, "right")
    ends = np.searchsorted(total, total[:-1] + min_words)
    starts = np.searchsorted(total, total[1:] - min_words, "right") - 1
    size = total[last] - total[first]
    ends = np.where((at == first) & (size > 0) & (size < min_words), last, ends)
    down, up = ends <= last, (starts >= first) & (total[1:] - min_words >= 0)
    hashes = run_hashes(lines, np.append(at[down], starts[up]), np.append(ends[down], at[up] + 1)) & ~np.uint64(1)
    forward = np.zeros(len(lines), np.uint64)
    forward[down] = hashes[:down.sum()]
    return np.where(down, ends - first, 0), forward, down, rows[up], hashes[down.sum():]


def _scan(docs: DataFrame, min_words: int, min_line: int) -> DataFrame:
    """Per document its lines' hashes, the run that starts at each line, and all keys to find other documents by.

    Hashes of single lines are odd, those of runs even.
    """

    def scan(batches):
        for batch in batches:
            for texts in slices(batch.column(2)):
                at = texts.offset - batch.column(2).offset
                raw, offsets = flat(texts)
                edge = np.zeros(len(raw) + 1, bool)
                edge[offsets] = True
                breaks = np.flatnonzero(raw == 10)
                full = np.diff(offsets) > 0
                starts = np.sort(np.append(offsets[:-1][full], breaks + 1))
                ends = np.sort(np.append(offsets[1:][full], breaks))
                # A text that ends with a line break has an empty last line, at the next row's start.
                rows = np.sort(np.append(np.flatnonzero(full), np.searchsorted(offsets, breaks, "right") - 1))
                word = spans(~WHITE[raw], offsets)[0]
                words = np.searchsorted(word, ends) - np.searchsorted(word, starts)
                lines = span_hashes(raw, starts, ends) | np.uint64(1)
                end, forward, down, up_rows, backward = _runs(lines, words, rows, min_words)
                counts = np.bincount(rows, minlength=len(texts))
                cut = np.cumsum(counts)[:-1]
                single = words >= min_line
                keys_row = np.concatenate([rows[down], up_rows, rows[single]])
                keys = np.concatenate([forward[down], backward, lines[single]]).view(np.int64)
                keys = np.unique(np.stack([keys_row, keys], 1), axis=0)
                keys_at = np.searchsorted(keys[:, 0], np.arange(len(texts) + 1))
                binary = lambda x, kind: pa.array([p.astype(kind).tobytes() for p in np.split(x, cut)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), batch.column(1).slice(at, len(texts)), binary(lines, np.uint64), binary(forward, np.uint64), binary(end, np.int32),
                     pa.ListArray.from_arrays(pa.array(keys_at, pa.int32()), pa.array(keys[:, 1]))], ["doc_id", "text_key", "lines", "runs", "ends", "keys"])

    rows = docs.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(scan, SCAN)


def _rising(places: list[int]) -> list[int]:
    """Positions of a longest rising subsequence, by patience sorting."""
    tops, piles, before = [], [], []
    for i, place in enumerate(places):
        pile = bisect_left(tops, place)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [place]
        piles[pile:pile + 1] = [i]
    chain, i = [], piles[-1] if piles else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def repeated_lines(old: list[int], old_runs: list[int], new: list[int], new_runs: list[int], new_ends: list[int], rare: set[int] = frozenset()) -> list[int]:
    """Lines of ``new`` that lie in a passage which ``old`` holds too.

    Runs of equal lines, and single lines where they are ``rare``, are matched, the k-th occurrence with the k-th, and the
    longest series in the same order in both is aligned; each match then grows over
    all equal lines around it.  This is repeated for what was left out, so that
    passages in another order are found as well.
    """
    places: dict[int, list[int]] = {}
    for i, run in enumerate(old_runs):
        if run:
            places.setdefault(run, []).append(i)
    for i, line in enumerate(old if rare else ()):
        if line in rare:
            places.setdefault(line, []).append(i)
    gone = [False] * len(new)
    # A line that starts no common run stands for itself.
    keys = [run if run in places else line for run, line in zip(new_runs, new)]
    ends = [end if run in places else j + 1 for j, (run, end) in enumerate(zip(new_runs, new_ends))]
    left = [j for j, key in enumerate(keys) if key in places]
    while left:
        seen: Counter[int] = Counter()
        match = []
        for j in left:
            own = places[keys[j]]
            match.append(own[min(seen[keys[j]], len(own) - 1)])
            seen[keys[j]] += 1
        covered = 0
        for k in _rising(match):
            i, j = match[k], left[k]
            if ends[j] <= covered:
                continue
            low, shift = j, i - j
            while low > 0 and low + shift > 0 and new[low - 1] == old[low - 1 + shift]:
                low -= 1
            covered = j
            while covered < len(new) and covered + shift < len(old) and new[covered] == old[covered + shift]:
                covered += 1
            gone[low:covered] = [True] * (covered - low)
        left = [j for j in left if not all(gone[j:ends[j]])]
    return [j for j, x in enumerate(gone) if x]


def find_repeats(docs: DataFrame, folder: str, min_words: int = 50, min_line: int = 10, few: int = 5) -> DataFrame:
    """Line numbers (from 0) that repeat an earlier document's passages: doc_id, text_key, removed.

    Only documents with such lines are returned; text_key is xxhash64 of the text.
    Rows without doc_id or text take no part.  Rows that share a doc_id are ordered by
    text_key, and rows that repeat both count as one.  Intermediate tables go to
    ``folder``, which must be new and shared by all executors.
    """
    spark = docs.sparkSession
    _scan(docs, min_words, min_line).dropDuplicates(["doc_id", "text_key"]).write.parquet(f"{folder}/scan")
    scanned = spark.read.schema(SCAN).parquet(f"{folder}/scan")
    row = F.struct("doc_id", "text_key")
    keys = scanned.select(F.explode("keys").alias("key"), row.alias("row"))
    holders = keys.groupBy("key").agg(F.min("row").alias("first"), F.count("*").alias("holders"))
    holders.where((F.col("holders") > 1) & ((F.expr("key & 1") == 0) | (F.col("holders") <= few))).drop("holders").write.parquet(f"{folder}/first")
    first = spark.read.schema("key long, first struct<doc_id:long,text_key:long>").parquet(f"{folder}/first")
    rare = F.collect_set(F.when(F.expr("key & 1") == 1, F.col("key")))
    keys.join(first, "key").where("row != first").groupBy("row", "first").agg(rare.alias("rare")).write.parquet(f"{folder}/pairs")
    pairs = spark.read.schema("row struct<doc_id:long,text_key:long>, first struct<doc_id:long,text_key:long>, rare array<long>").parquet(f"{folder}/pairs")

    def align(batches):
        numbers = lambda data, kind: np.frombuffer(data, kind).tolist()
        for batch in batches:
            found = [repeated_lines(numbers(r["old"], np.uint64), numbers(r["old_runs"], np.uint64), numbers(r["lines"], np.uint64), numbers(r["runs"], np.uint64), numbers(r["ends"], np.int32), {key % (1 << 64) for key in r["rare"]}) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "text_key", "removed"])

    lines = scanned.select(row.alias("row"), "lines", "runs", "ends")
    old = lines.select(F.col("row").alias("first"), F.col("lines").alias("old"), F.col("runs").alias("old_runs"))
    both = pairs.join(old, "first").join(lines, "row").select("row.doc_id", "row.text_key", "lines", "runs", "ends", "old", "old_runs", "rare")
    aligned = both.mapInArrow(align, "doc_id long, text_key long, removed array<int>")
    return aligned.groupBy("doc_id", "text_key").agg(F.array_distinct(F.flatten(F.collect_list("removed"))).alias("removed"))


def remove_repeats(docs: DataFrame, folder: str, min_words: int = 50, min_line: int = 10, few: int = 5) -> tuple[DataFrame, str, str]:
    """The input rows with repeated passages cut out of ``text``, and the names of two added columns.

    The first holds the number of lines before, the second of lines removed.  All other
    columns stay as they are.  See ``find_repeats`` for what counts as repeated.
    """
    found = find_repeats(docs, folder, min_words, min_line, few)
    found.write.parquet(f"{folder}/found")
    found = docs.sparkSession.read.schema("doc_id long, text_key long, removed array<int>").parquet(f"{folder}/found")
    id_, key, gone, total = (unused(docs, n) for n in ("found_id", "found_key", "n_removed", "n_lines"))
    found = found.toDF(id_, key, gone)
    # Sorting both sides at every size keeps the need for disk in proportion.
    joined = docs.join(found.hint("merge"), (docs["doc_id"] == found[id_]) & (F.xxhash64(docs["text"]) == found[key]), "left")
    lines = F.split("text", "\n")
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(F.col(gone), i)), "\n"))
    columns = [text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return joined.select(*columns, F.coalesce(F.size(lines), F.lit(0)).alias(total), F.when(F.col(gone).isNull(), 0).otherwise(F.size(gone)).alias(gone)), total, gone
