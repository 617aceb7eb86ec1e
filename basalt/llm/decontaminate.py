"""Benchmark decontamination by winnowing.

Of every ``SPAN - GRAM + 1`` consecutive word 5-grams the one with the smallest
hash is kept as a fingerprint.  Two texts that share ``SPAN`` consecutive words
therefore share a fingerprint inside them.  Fingerprints of documents and of
benchmark items are joined, and each hit is extended word by word to both sides.
An item shorter than ``SPAN`` words has one fingerprint and has to occur whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import LOWER, flat, gram_hashes, rows_of, slices, span_hashes, spans

SPAN, GRAM = 13, 5
REACH = SPAN - GRAM
MASK_BITS = 24
# Words are runs of digits, letters and everything beyond ASCII.
WORD = np.zeros(256, bool)
WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

FINGERPRINT = "print long, size int, at int, words int, left array<string>, middle array<string>, right array<string>"


def winnow(hashes: np.ndarray, rows: np.ndarray, window: int) -> np.ndarray:
    """Positions of each window's smallest hash; windows stay within a row, equal hashes go to the last."""
    n = len(hashes) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    best, at = hashes[:n].copy(), np.arange(n)
    for k in range(1, window):
        lower = hashes[k:k + n] <= best
        best[lower] = hashes[k:k + n][lower]
        at[lower] = np.flatnonzero(lower) + k
    return np.unique(at[rows[:n] == rows[window - 1:]])


class _Words:
    """The words of a batch of texts."""

    def __init__(self, texts: pa.Array):
        raw, self.offsets = flat(texts)
        raw = LOWER[raw]
        self.starts, self.ends = spans(WORD[raw], self.offsets)
        self.rows = rows_of(self.starts, self.offsets)
        self.count = np.bincount(self.rows, minlength=len(texts))
        self.first = np.cumsum(self.count) - self.count
        self.hashes = span_hashes(raw, self.starts, self.ends)
        self.data = raw.tobytes()

    def text(self, low: int, high: int) -> list[str]:
        return [self.data[a:b].decode("utf-8", "replace") for a, b in zip(self.starts[low:high].tolist(), self.ends[low:high].tolist())]

    def prints(self, hashes: np.ndarray, places: np.ndarray, size: int) -> list[tuple]:
        """Fingerprints with the words around them, those on the left in reverse order."""
        found = []
        for h, at in zip(hashes.view(np.int64).tolist(), places.tolist()):
            row = self.rows[at]
            low, high = int(self.first[row]), int(self.first[row] + self.count[row])
            found.append((int(row), (h, size, at - low, high - low, self.text(max(low, at - REACH), at)[::-1], self.text(at, at + size), self.text(at + size, min(high, at + size + REACH)))))
        return found


def _item_prints(items: DataFrame) -> DataFrame:
    """Fingerprints of benchmark items: item_id and the fields of FINGERPRINT."""

    def found(batches):
        for batch in batches:
            for texts in slices(batch.column(1)):
                ids = batch.column(0).slice(texts.offset - batch.column(1).offset, len(texts)).to_pylist()
                words, rows = _Words(texts), []
                hashes, at = gram_hashes(words.hashes, words.rows, GRAM)
                long = winnow(hashes, words.rows[at], REACH + 1)
                rows += words.prints(hashes[long], at[long], GRAM)
                for size in range(1, GRAM + 1):
                    hashes, at = gram_hashes(words.hashes, words.rows, size)
                    count = words.count[words.rows[at]]
                    short = (count == size) if size < GRAM else (count >= GRAM) & (count < SPAN)
                    hashes, at = hashes[short], at[short]
                    order = np.lexsort((hashes, words.rows[at]))
                    order = order[np.unique(words.rows[at][order], return_index=True)[1]]
                    rows += words.prints(hashes[order], at[order], size)
                yield pa.RecordBatch.from_pylist([{"item_id": ids[row], **dict(zip(("print", "size", "at", "words", "left", "middle", "right"), p))} for row, p in rows], schema)

    texts, numbers = pa.list_(pa.string()), pa.int32()
    schema = pa.schema([("item_id", pa.int64()), ("print", pa.int64()), ("size", numbers), ("at", numbers), ("words", numbers), ("left", texts), ("middle", texts), ("right", texts)])
    return items.select("item_id", "text").mapInArrow(found, f"item_id long, {FINGERPRINT}")


def _masks(prints: DataFrame) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Which hash values occur among long and among short items, and the short items' gram sizes.

    Each mask has 2**MASK_BITS bits, whatever the number of items.  It only spares
    the join documents' fingerprints that can't match.
    """
    short = F.col("words") < SPAN
    slot = F.col("print").bitwiseAND((1 << MASK_BITS) - 1)
    rows = prints.groupBy(short.alias("short"), F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(print & 63 as int))")).alias("bits"), F.bit_or(F.expr("1 << size")).alias("sizes")).collect()
    masks, sizes = np.zeros((2, 1 << (MASK_BITS - 6)), np.int64), 0
    for r in rows:
        masks[int(r.short), r.word] = r.bits
        sizes |= r.sizes if r.short else 0
    return masks[0].view(np.uint64), masks[1].view(np.uint64), [k for k in range(1, GRAM + 1) if sizes >> k & 1]


def _document_prints(docs: DataFrame, masks) -> DataFrame:
    """doc_id, text_key (a hash of the text), n_words, and the fingerprints that items may share."""

    def maybe(hashes: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return (mask[(hashes & np.uint64((1 << MASK_BITS) - 1)) >> np.uint64(6)] >> (hashes & np.uint64(63)) & np.uint64(1)) > 0

    def found(batches):
        long_mask, short_mask, sizes = masks.value
        for batch in batches:
            for texts in slices(batch.column(2)):
                at_row = texts.offset - batch.column(2).offset
                words = _Words(texts)
                held = [[] for _ in range(len(texts))]
                hashes, at = gram_hashes(words.hashes, words.rows, GRAM)
                take = np.zeros(len(hashes), bool)
                take[winnow(hashes, words.rows[at], REACH + 1)] = True
                take &= maybe(hashes, long_mask)
                for size in sizes:
                    if size < GRAM:
                        other, place = gram_hashes(words.hashes, words.rows, size)
                        hit = maybe(other, short_mask)
                        for row, p in words.prints(other[hit], place[hit], size):
                            held[row].append(p)
                    else:
                        take |= maybe(hashes, short_mask)
                for row, p in words.prints(hashes[take], at[take], GRAM):
                    held[row].append(p)
                names = ("print", "size", "at", "words", "left", "middle", "right")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at_row, len(texts)), batch.column(1).slice(at_row, len(texts)), pa.array(words.count.astype(np.int64)),
                     pa.array([[dict(zip(names, p)) for p in row] for row in held], prints)], ["doc_id", "text_key", "n_words", "prints"])

    texts, numbers = pa.list_(pa.string()), pa.int32()
    prints = pa.list_(pa.struct([("print", pa.int64()), ("size", numbers), ("at", numbers), ("words", numbers), ("left", texts), ("middle", texts), ("right", texts)]))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(found, f"doc_id long, text_key long, n_words long, prints array<struct<{FINGERPRINT.replace(' ', ':', 1).replace(', ', ',').replace(' ', ':')}>>")


def _agreeing(a: str, b: str) -> Column:
    """How many words two lists share from their start on."""
    total, same = F.lit(0), F.lit(True)
    for k in range(REACH):
        same = same & F.coalesce(F.get(a, F.lit(k)) == F.get(b, F.lit(k)), F.lit(False))
        total = total + same.cast("int")
    return total


def contamination(docs: DataFrame, items: DataFrame, share: int = 20) -> DataFrame:
    """How much of every document occurs in benchmark items.

    A document word is hit if it lies in an occurrence of 13 consecutive words of an
    item, or of a whole shorter item.  One row per input row: doc_id, text_key
    (xxhash64 of the text), n_words, n_hit, n_items, item_ids (sorted as strings),
    contaminated (any hit, and ``share`` * n_hit >= n_words).  Null and empty texts
    have no words and aren't contaminated; rows that repeat both doc_id and text are all
    returned; items without words or id match nothing; other columns are not read.
    """
    items = _item_prints(items.where(F.col("item_id").isNotNull()))
    masks = docs.sparkSession.sparkContext.broadcast(_masks(items))
    rows = _document_prints(docs, masks).withColumn("row", F.monotonically_increasing_id()).select("doc_id", "text_key", "row", "n_words", F.explode_outer("prints").alias("p"))
    # A document without candidates still needs its row.  Its size of 0 matches no
    # item, and its own hash spreads such rows over all tasks.
    rows = rows.select("doc_id", "text_key", "row", "n_words", F.coalesce("p.print", "text_key").alias("print"), F.coalesce("p.size", F.lit(0)).alias("size"),
                       F.col("p.at").alias("at"), *(F.col(f"p.{c}").alias(c) for c in ("left", "middle", "right")))
    other = items.select("item_id", "print", "size", F.col("at").alias("item_at"), F.col("words").alias("item_words"), *(F.col(c).alias(f"item_{c}") for c in ("left", "middle", "right")))
    both = rows.join(other, ["print", "size"], "left").withColumns({"before": _agreeing("left", "item_left"), "after": _agreeing("right", "item_right")})
    length = F.col("before") + F.col("size") + F.col("after")
    hit = (F.col("middle") == F.col("item_middle")) & (length >= F.least(F.lit(SPAN), F.col("item_words")))
    both = both.select("doc_id", "text_key", "row", "n_words", F.when(hit, F.struct((F.col("at") - F.col("before")).alias("low"), (F.col("at") + F.col("size") + F.col("after")).alias("high"))).alias("run"),
                       F.when(hit, F.col("item_id").cast("string")).alias("item"))
    grouped = both.groupBy("doc_id", "text_key", "row").agg(F.max("n_words").alias("n_words"), F.array_sort(F.collect_set("run")).alias("runs"), F.array_sort(F.collect_set("item")).alias("item_ids"))
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    covered = F.aggregate("runs", zero, lambda done, run: F.struct(
        F.greatest(done["end"], run["high"]).alias("end"), (done["n"] + F.greatest(F.lit(0), run["high"] - F.greatest(done["end"], run["low"]))).alias("n")))
    return grouped.withColumn("n_hit", covered["n"].cast("long")).select(
        "doc_id", "text_key", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), "item_ids",
        ((F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))
