"""Token-id files: a corpus as ORC, ordered by document id.

ORC stores the ids run-length encoded, in stripes that are read in parallel.
Row indexes and Bloom filters on doc_id let a lookup skip stripes and row groups
without reading ids.  Files follow each other in doc_id order, and each row holds
its position in its file, so a document's place in the whole id stream needs only
the files' totals.
"""

from __future__ import annotations

import functools
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .arrays import LOWER, WHITE, SpanCodes, flat, ranges, rows_of, slices

ORC_OPTIONS = {
    "orc.create.index": "true", "orc.row.index.stride": "1000", "orc.stripe.size": str(64 << 20),
    "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "compression": "zstd",
}
COLUMNS = "doc_id long, part int, start long, size long, ids array<int>"
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_LETTER[65:91] = True
# ASCII punctuation at which a word's letters end, whatever stands beside it.  The
# apostrophe may start a contraction; <, | and > may belong to a special token.
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"]] = True


@functools.cache
def _coder(tokenizer_path: str) -> SpanCodes:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode(pieces: list[bytes]) -> list[list[int]]:
        found = []
        for at in range(0, len(pieces), 2000):
            texts = [p.decode() for p in pieces[at:at + 2000]]
            found += [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return found

    return SpanCodes(encode)


def encode_texts(texts: pa.Array, tokenizer_path: str, end_id: int) -> pa.ListArray:
    """Token ids of each text, closed by ``end_id``.

    The tokenizer must lower-case, drop white space and split letters from
    punctuation; a text is then the sum of its pieces, and each distinct piece is
    encoded once.
    """
    coder, out = _coder(tokenizer_path), []
    for part in slices(texts):
        raw, offsets = flat(part)
        if b"<|" not in raw.tobytes():  # the names of special tokens are told apart by case
            raw = LOWER[raw]
        letter, stop = _LETTER[raw], _STOP[raw]
        edge = np.zeros(len(raw) + 1, bool)
        edge[offsets] = True
        edge[1:-1] |= (letter[:-1] & stop[1:]) | (stop[:-1] & letter[1:])
        inside = ~WHITE[raw]
        before, after = np.concatenate(([False], inside)), np.concatenate((inside, [False]))
        starts, ends = np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))
        counts = np.ones(len(part), np.int64)
        ids = np.zeros(0, np.int32)
        if len(starts):
            entries = coder.entries(raw, starts, ends)
            sizes = coder.count[entries]
            ids = coder.codes[ranges(coder.first[entries].astype(np.int64), sizes)]
            counts += np.bincount(rows_of(starts, offsets), sizes, len(part)).astype(np.int64)
        stops = np.cumsum(counts)
        whole = np.full(stops[-1], end_id, np.int32)
        own = np.ones(len(whole), bool)
        own[stops - 1] = False
        whole[own] = ids
        out.append(pa.ListArray.from_arrays(pa.array(np.concatenate(([0], stops)), pa.int32()), pa.array(whole)))
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Write every document's token ids to ORC files under ``path``, in ascending doc_id order.

    Columns: doc_id, part (the file's place in the order), start (ids before the
    document in its file), size (its number of ids), ids.  Null texts hold ``end_id``
    alone.  Rows without a doc_id come first; rows that share one are ordered by a hash
    of their text, so that many of them are spread over several files.  Other columns
    are not read; an empty table gives an empty data set.
    """

    def encoded(batches):
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch.column(1), 2 << 20):
                ids = encode_texts(rows, tokenizer_path, end_id)
                ends = at + ids.offsets.to_numpy().astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(rows.offset - batch.column(1).offset, len(rows)), pa.array(np.full(len(rows), part, np.int32)), pa.array(ends[:-1]), pa.array(np.diff(ends)), ids],
                    ["doc_id", "part", "start", "size", "ids"])
                at = int(ends[-1])

    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order, "text")
    ordered.mapInArrow(encoded, COLUMNS).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a set of token files: doc_id, part, start (in the file), size, ids."""
    return spark.read.schema(COLUMNS).orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the id stream of all files, with a checksum of its ids.

    One row per document: doc_id, start (ids of all documents before it), n_tokens,
    ids_crc32 (of the ids as little-endian 32-bit integers).
    """

    def summed(batches):
        for batch in batches:
            ids = batch.column(4)
            ends = ids.offsets.to_numpy() - ids.offsets[0].as_py()
            data = memoryview(np.ascontiguousarray(ids.flatten().to_numpy(), "<i4")).cast("B")
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(sums, pa.int64())],
                ["doc_id", "part", "start", "n_tokens", "ids_crc32"])

    rows = read_token_files(spark, path).mapInArrow(summed, "doc_id long, part int, start long, n_tokens long, ids_crc32 long")
    # One row per file, so the running sum over all of them stays small.
    totals = read_token_files(spark, path).groupBy("part").agg(F.max(F.col("start") + F.col("size")).alias("size"))
    before = totals.select("part", F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return rows.join(before, "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
