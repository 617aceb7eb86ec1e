"""Exact top-k search by inner product over an impact-ordered index.

Each block of vectors is stored as posting segments, one for each range of
component sizes, the largest first.  A search adds up segment after segment for all
queries of a block.  What is missing from a score is at most the length of the vector's
remaining components times the length of the query's components in the same places, so
a search ends as soon as that proves which few vectors can still be among the best; only
these are scored in full.  Integers keep scores exact and ties real.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK, QUERIES = 2048, 512
#: Index blocks that share one copy of the queries.
SHARED = 8
#: A search ends once at most this share of all pairs is left to be scored in full, this many at a time.
WORTH, PAIRS = 1 / 16, 1 << 16
#: Smallest component size of each segment.
IMPACTS = (96, 64, 40, 24, 12, 0)
ENTRY = np.dtype([("vector", "<u2"), ("dimension", "<u4"), ("value", "<i8")])


def quantise(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and the components floor(scale * x) of every usable vector.

    Rows without an id, without a vector, or with a null or non-finite component are left out.
    """
    fine = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fine).select("vec_id", values.alias("vector"))


def _blocks(batches, size: int, make):
    """Cut rows of (vec_id, vector) into blocks of equal dimension: (dimension, ids, data of ``make``)."""
    held: dict[int, list] = {}

    def row(dimension, parts):
        ids = np.concatenate([i for i, _ in parts])
        return pa.RecordBatch.from_arrays(
            [pa.array([dimension], pa.int32()), pa.array([ids.tobytes()], pa.binary()), pa.array([make(np.concatenate([v for _, v in parts]))], pa.binary())], ["dimension", "ids", "data"])

    for batch in batches:
        ids, vectors = batch.column(0).to_numpy(), batch.column(1)
        lengths = np.diff(vectors.offsets.to_numpy())
        for dimension in np.unique(lengths).tolist():
            of = np.flatnonzero(lengths == dimension)
            values = vectors.take(pa.array(of)).flatten().to_numpy().reshape(len(of), dimension)
            for at in range(0, len(of), size):
                parts = held.setdefault(dimension, [])
                parts.append((ids[of[at:at + size]], values[at:at + size]))
                if sum(len(i) for i, _ in parts) >= size:
                    yield row(dimension, held.pop(dimension))
    for dimension, parts in held.items():
        yield row(dimension, parts)


def _segments(vectors: np.ndarray) -> bytes:
    """The postings of a block, the largest components first, behind the segments' lengths."""
    vector, dimension = np.nonzero(vectors)
    values = vectors[vector, dimension]
    segment = (np.abs(values.astype(np.float64))[:, None] < np.array(IMPACTS)).sum(1)
    order = np.lexsort((dimension, segment))
    postings = np.zeros(len(order), ENTRY)
    postings["vector"], postings["dimension"], postings["value"] = vector[order], dimension[order], values[order]
    return np.bincount(segment, minlength=len(IMPACTS)).astype("<i8").tobytes() + postings.tobytes()


def best_of_block(ids: np.ndarray, data: bytes, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """For each query its ``k`` best vectors of a block, all ties included: query position, vector position, score.

    The last value returned is the number of postings that the search has added up.
    """
    sizes = np.frombuffer(data, "<i8", len(IMPACTS))
    postings = np.frombuffer(data, ENTRY, offset=8 * len(IMPACTS))
    n, dimension = len(ids), queries.shape[1]
    asked = queries.astype(np.float64)
    squares = postings["value"].astype(np.float64) ** 2
    # What sums of doubles may be off by, for queries and vectors of these lengths.
    error = np.sqrt(np.outer((asked ** 2).sum(1), np.bincount(postings["vector"], squares, n))) * (dimension + 8) * 2.0 ** -52
    scores = np.zeros((len(queries), n))
    own = query_ids[:, None] == ids
    scores[own] = -np.inf
    at = 0
    for size in sizes.tolist():
        scores += asked @ _dense(postings[at:at + size], n, dimension).T
        at += size
        if 2 * at < len(postings):
            continue  # too little is known for a proof
        left = postings[at:]
        open_places = np.zeros((n, dimension))
        open_places[left["vector"], left["dimension"]] = 1
        slack = np.sqrt(asked ** 2 @ open_places.T * np.bincount(left["vector"], squares[at:], n)) * (1 + 1e-9) + error
        low = scores - slack
        bar = np.partition(low, n - k, 1)[:, n - k] if n > k else np.full(len(queries), -np.inf)
        # Scores beyond 64 bits are equal.
        bar = np.where(bar <= -2.0 ** 63, -np.inf, np.minimum(bar, 2.0 ** 63))
        possible = (scores + slack >= bar[:, None]) & ~own
        if possible.sum() <= possible.size * WORTH or at == len(postings):
            break
    query, vector = np.nonzero(possible)
    return query, vector, _exact_scores(postings, queries, query, vector, scores[query, vector], n), at


def _dense(postings: np.ndarray, n: int, dimension: int) -> np.ndarray:
    part = np.zeros((n, dimension))
    part[postings["vector"], postings["dimension"]] = postings["value"]
    return part


def _exact_scores(postings: np.ndarray, queries: np.ndarray, query: np.ndarray, vector: np.ndarray, near: np.ndarray, n: int) -> np.ndarray:
    """Integer scores of the given pairs; one beyond 64 bits becomes the largest or smallest integer."""
    wanted = np.zeros(n, bool)
    wanted[vector] = True
    part = postings[wanted[postings["vector"]]]
    place = np.cumsum(wanted) - 1
    rows = np.zeros((int(wanted.sum()), queries.shape[1]), np.int64)
    rows[place[part["vector"]], part["dimension"]] = part["value"]
    scores = np.empty(len(query), np.int64)
    for start in range(0, len(query), PAIRS):
        some = slice(start, start + PAIRS)
        # Sums that pass 64 bits on the way wrap around and come back, if the result fits.
        scores[some] = np.einsum("ij,ij->i", queries[query[some]], rows[place[vector[some]]])
    for i in np.flatnonzero(np.abs(near) > 2.0 ** 62).tolist():
        total = sum(x * y for x, y in zip(queries[query[i]].tolist(), rows[place[vector[i]]].tolist()))
        scores[i] = min(max(total, -2 ** 63), 2 ** 63 - 1)
    return scores


def top_k(vectors: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    ``vectors`` has vec_id and embedding; queries are the rows whose vec_id is divisible
    by ``every``, candidates all rows with another vec_id and as many components.
    Components count as floor(scale * x).  Returns query_id, rank (from 1), vec_id and
    score; equal scores go to the smaller vec_id, then both rows of a repeated vec_id
    are candidates of their own.  Scores beyond 64 bits count as the largest or smallest
    integer.  Unusable vectors take no part (see ``quantise``).
    """
    groups = max(1, -(-vectors.count() // (BLOCK * SHARED)))
    rows = quantise(vectors, scale)
    schema = "dimension int, ids binary, data binary"
    index = rows.mapInArrow(lambda batches: _blocks(batches, BLOCK, _segments), schema)
    asked = rows.where(F.col("vec_id") % every == 0).mapInArrow(lambda batches: _blocks(batches, QUERIES, lambda v: v.astype("<i8").tobytes()), schema)
    # Index blocks are dealt to groups, and each group gets every block of queries.
    index = index.withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)))
    asked = asked.toDF("dimension", "query_ids", "queries").withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))

    def search(batches):
        for batch in batches:
            for r in range(len(batch)):
                ids, data, query_ids, queries = (batch.column(c)[r].as_buffer() for c in range(4))
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                query, vector, score, _ = best_of_block(ids, data.to_pybytes(), query_ids, np.frombuffer(queries, "<i8").reshape(len(query_ids), -1), k)
                order = np.lexsort((ids[vector], ~score, query))
                query, vector, score = query[order], vector[order], score[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                query, vector, score = query[place < k], vector[place < k], score[place < k]
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(ids[vector]), pa.array(score)], ["query_id", "vec_id", "score"])

    found = index.join(asked, ["group", "dimension"]).select("ids", "data", "query_ids", "queries").mapInArrow(search, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
