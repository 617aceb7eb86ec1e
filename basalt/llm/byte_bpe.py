"""Byte-level BPE: texts to token ids and back, by a vocabulary's ranks.

Texts are split without a regular expression.  Every character gets a class, and
each class is a transition function of a small automaton that knows which kind of
piece is open.  Function composition is associative, so the automaton's state at
every character follows from a scan over the whole batch: short runs are composed
side by side, then the runs' totals.  Distinct pieces are merged together, all in
one array, and remembered by the worker.
"""

from __future__ import annotations

import base64
import functools
import heapq
import sys
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import SpanCodes, flat, ranges, rows_of, slices

# Unicode's White_Space characters.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# What is open before a character: a run of letters, numbers or other signs, a run
# of white space, nothing, a space that joins the next piece, or a contraction that
# takes one or two more characters.
LETTERS, NUMBERS, SIGNS, BLANK, NOTHING, JOIN, ONE_MORE, TWO_MORE = range(8)
# Character classes.  An apostrophe is told apart by the contraction it could start;
# the last white space before something else is one of its own, a plain space joins.
LETTER, NUMBER, SIGN, SHORT, LONG, WHITE, LAST_WHITE, LAST_SPACE = range(8)


def _step(kind: int, state: int) -> tuple[int, bool]:
    """The state after a character of a class, and whether a piece starts at it."""
    if state == TWO_MORE:
        return ONE_MORE, False
    if state == ONE_MORE:
        return NOTHING, False
    if kind == WHITE:
        return BLANK, state != BLANK
    if kind == LAST_WHITE:
        return NOTHING, True
    if kind == LAST_SPACE:
        return JOIN, True
    if kind in (SHORT, LONG) and state not in (SIGNS, JOIN):
        return (ONE_MORE if kind == SHORT else TWO_MORE), True
    run = {LETTER: LETTERS, NUMBER: NUMBERS}.get(kind, SIGNS)
    return run, state not in (run, JOIN)


@functools.cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All transition functions: their compositions, the states they give, and where pieces start.

    Functions 0 to 7 are the classes' own, 8 to 15 those of a text's first
    character, which forget what came before.  ``compose[f, g]`` is f, then g;
    ``starts`` is by function (of these sixteen) and state.
    """
    steps = [[_step(kind, s) for s in range(8)] for kind in range(8)]
    steps += [[_step(kind, NOTHING)] * 8 for kind in range(8)]
    first = [tuple(state for state, _ in row) for row in steps]
    functions, known = list(first), {}
    for i, f in enumerate(functions):
        known.setdefault(f, i)
    for f in functions:  # grows while it is read, until nothing new comes up
        for g in first:
            both = tuple(g[s] for s in f)
            if both not in known:
                known[both] = len(functions)
                functions.append(both)
    compose = np.array([[known[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint16)
    return compose, np.array(functions, np.uint8), np.array([[start for _, start in row] for row in steps])


def _scan(items: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """The composition of each function with all before it."""
    if len(items) < 64:
        out = items.copy()
        for i in range(1, len(out)):
            out[i] = compose[out[i - 1], out[i]]
        return out
    width = max(8, int(len(items) ** 0.5) // 4)
    padded = np.zeros(-(-len(items) // width) * width, np.uint16)
    padded[:len(items)] = items
    grid = np.ascontiguousarray(padded.reshape(-1, width).T)  # each column is a run of the text
    for i in range(1, width):
        grid[i] = compose[grid[i - 1], grid[i]]
    grid[:, 1:] = compose[_scan(grid[-1], compose)[:-1], grid[:, 1:]]
    return grid.T.reshape(-1)[:len(items)]


@functools.cache
def _classes() -> np.ndarray:
    """LETTER, NUMBER, SIGN or WHITE for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    table[WHITE_SPACE] = WHITE
    return table


def piece_starts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which the pieces of a batch of texts start."""
    at = np.flatnonzero((raw & 0xC0) != 0x80)
    points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
    first = np.searchsorted(at, offsets[:-1][np.diff(offsets) > 0])
    # The next two characters of the same text, 0 where it has ended.
    one = np.append(points[1:], 0)
    one[first[1:] - 1] = 0
    two = np.append(one[1:], 0)
    two[one == 0] = 0
    kind = _classes()[points]
    white = kind == WHITE
    last = white & (_classes()[one] != WHITE)
    last[np.append(first[1:], len(at)) - 1] = False
    kind[last] = LAST_WHITE
    kind[last & (points == 32)] = LAST_SPACE
    quote = np.flatnonzero(points == 39)
    a, b = one[quote], two[quote]
    kind[quote[np.isin(a, [ord(c) for c in "stmd"])]] = SHORT
    kind[quote[np.isin(a, [ord(c) for c in "rv"]) & (b == ord("e")) | (a == ord("l")) & (b == ord("l"))]] = LONG
    kind[first] += 8
    compose, states, starts = _automaton()
    before = np.append(np.uint8(NOTHING), states[_scan(kind.astype(np.uint16), compose)[:-1], NOTHING])
    return at[starts[kind, before]]


class Vocabulary:
    """Ranks of a byte-level vocabulary file (a token in base64 and its rank on each line)."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())}
        self.size = max(self.ranks.values()) + 1
        tokens = [b""] * self.size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.length = np.fromiter(map(len, tokens), np.int64, self.size)
        self.begin = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {self.ranks[t[:k]] * self.size + self.ranks[t[k:]]: r
                 for t, r in self.ranks.items() for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks}
        self.pair = np.array(sorted(pairs), np.int64)
        self.joined = np.array([pairs[p] for p in self.pair.tolist()] + [self.size], np.int64)
        self.pieces = SpanCodes(self.merge)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that two neighbours form, or ``size`` where they form none."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair, wanted), len(self.pair) - 1)
        return np.where((self.pair[at] == wanted) & (left >= 0) & (right >= 0), self.joined[at], self.size)

    def merge(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of each piece: the piece itself if it is a token, else its lowest-ranked pair joined again and again."""
        found = [[rank] if (rank := self.ranks.get(p)) is not None else None for p in pieces]
        open_ = sorted((i for i, x in enumerate(found) if x is None), key=lambda i: len(pieces[i]))
        for at in range(0, len(open_), 20_000):
            group = open_[at:at + 20_000]
            while group and len(pieces[group[-1]]) > 64:
                i = group.pop()
                found[i] = self._merge_long(pieces[i])
            if group:
                for i, ids in zip(group, self._merge_together([pieces[i] for i in group])):
                    found[i] = ids
        return found

    def _merge_together(self, pieces: list[bytes]) -> list[list[int]]:
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(length.max())
        ids = np.full((len(pieces), width + 1), -1, np.int64)
        ids[np.arange(width + 1) < length[:, None]] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        next_ = np.full_like(ids, self.size)
        next_[:, :-1] = self.join(ids[:, :-1], ids[:, 1:])
        rows, column = np.arange(len(pieces)), np.arange(width + 1)
        while len(rows):
            work, joins = ids[rows], next_[rows]
            best = joins.argmin(1)
            token = joins[np.arange(len(rows)), best]
            more = token < self.size
            rows, work, joins, best, token = rows[more], work[more], joins[more], best[more], token[more]
            n = np.arange(len(rows))
            from_ = np.minimum(column + (column > best[:, None]), width)
            work, joins = np.take_along_axis(work, from_, 1), np.take_along_axis(joins, from_, 1)
            work[n, best] = token
            joins[n, best] = self.join(token, work[n, np.minimum(best + 1, width)])
            left = best > 0
            joins[n[left], best[left] - 1] = self.join(work[n[left], best[left] - 1], token[left])
            ids[rows], next_[rows] = work, joins
        return [row[:k] for row, k in zip(ids.tolist(), (ids >= 0).sum(1).tolist())]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same for one long piece, with a heap instead of a search for the lowest pair."""
        parts = [(i, i + 1) for i in range(len(piece))]
        before, after = list(range(-1, len(piece) - 1)), [*range(1, len(piece)), -1]
        heap = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0 and (rank := self.ranks.get(piece[parts[i][0]:parts[after[i]][1]])) is not None:
                heapq.heappush(heap, (rank, i, parts[i][1], parts[after[i]][1]))

        for i in range(len(piece)):
            offer(i)
        while heap:
            _, i, middle, end = heapq.heappop(heap)
            if parts[i] is None or parts[i][1] != middle or after[i] < 0 or parts[after[i]][1] != end:
                continue  # one of the two has been joined to another since
            gone = after[i]
            parts[i], parts[gone], after[i] = (parts[i][0], end), None, after[gone]
            if after[i] >= 0:
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return [self.ranks[piece[p[0]:p[1]]] for p in parts if p]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text of an Arrow column; null counts as empty."""
        out = []
        for part in slices(texts):
            raw, offsets = flat(part)
            counts, ids = np.zeros(len(part), np.int64), np.zeros(0, np.int32)
            if len(raw):
                starts = piece_starts(raw, offsets)
                entries = self.pieces.entries(raw, starts, np.append(starts[1:], len(raw)))
                sizes = self.pieces.count[entries]
                ids = self.pieces.codes[ranges(self.pieces.first[entries].astype(np.int64), sizes)]
                counts = np.bincount(rows_of(starts, offsets), sizes, len(part)).astype(np.int64)
            out.append(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids)))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    def offsets(self, ids: pa.ListArray) -> np.ndarray:
        """Where each token's bytes begin in the joined text of the whole column, and where the last ends."""
        return np.append(0, np.cumsum(self.length[ids.flatten().to_numpy()]))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of token ids, placed by the tokens' offsets."""
        tokens = ids.flatten().to_numpy()
        offsets = self.offsets(ids)
        rows = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        data = self.bytes[ranges(self.begin[tokens], self.length[tokens])]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets[rows]), pa.py_buffer(data)]).cast(pa.binary())


@functools.cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, loaded once per worker."""
    return Vocabulary(path)


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every document's whole text, then decode the ids.

    One row for each input row: doc_id, ids (array of int), decoded (binary, the
    text's UTF-8 bytes).  A null text counts as empty: no ids, no bytes.  Repeated
    rows stay repeated; other columns are not read.
    """

    def both(batches):
        words = vocabulary(ranks_path)
        for batch in batches:
            for texts in slices(batch.column(1), 2 << 20):
                keys = batch.column(0).slice(texts.offset - batch.column(1).offset, len(texts))
                ids = words.encode(texts)
                yield pa.RecordBatch.from_arrays([keys, ids, words.decode(ids)], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(both, "doc_id long, ids array<int>, decoded binary")


def digests(trips: DataFrame, *others: str) -> DataFrame:
    """Per document of a round trip: doc_id, n_tokens, and SHA-256 of its ids (decimal, comma-joined) and decoded bytes.

    ``others`` names columns of the round trip to keep behind these.
    """
    return trips.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), *others)
