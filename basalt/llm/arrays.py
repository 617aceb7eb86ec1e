"""Batches of texts as flat byte arrays.

Tasks that look at every word of a corpus work on whole Arrow batches: the text
column's UTF-8 buffer is one byte array, words are (start, end) spans in it, and
span hashes come from one running sum, so no Python code runs per word.

Hashes have 64 bits.  Equal spans always agree; different spans agree with
probability about 2**-64, which the callers that cannot accept it rule out with
an exact comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls up to a few slices' size."""
    have = _powers[base]
    if len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if len(have) <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 4096) -> Iterator[pa.Array]:
    """Cut a text column into runs of rows of about ``max_bytes``; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        stop = int(np.searchsorted(ends, before + max_bytes, "right"))
        stop = min(max(stop, at + 1), at + max_rows, len(texts))
        yield texts.slice(at, stop - at)
        at = stop


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the row offsets in them; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of marked bytes; a run ends with its row."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends


def rows_of(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The row in which each span starts."""
    bounds = np.searchsorted(starts, offsets)
    return np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``values``, whatever its position."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(_INVERSE, len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes."""
    return run_hashes(_BYTE_VALUE[raw], starts, ends)


def gram_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive words of a row, and the first word's position."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = (total + words[k:k + n]) * np.uint64(_BASE)
        total ^= total >> np.uint64(29)
    at = np.flatnonzero(rows[:n] == rows[size - 1:])
    return mix(total[at]), at


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start+1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def respaced(letters: np.ndarray, lengths: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words one after the other, each with a space behind it where ``gaps`` says so, and where the next one starts."""
    after = np.cumsum(lengths + gaps)
    out = np.full(after[-1] if len(after) else 0, 32, np.uint8)
    out[ranges(after - lengths - gaps, lengths)] = letters
    return out, after


class SpanCodes:
    """Integer codes of text pieces, worked out once per distinct piece and kept between batches.

    ``encode`` maps a list of byte strings to a list of integer sequences.  At
    most ``limit`` distinct pieces are kept; when there are more, all are
    dropped and the next batch fills the table again.
    """

    def __init__(self, encode, limit: int = 1_500_000):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.entry = np.zeros(0, np.int32)
        self.first = np.zeros(0, np.int32)
        self.count = np.zeros(0, np.int32)
        self.codes = np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        found = self.encode(pieces)
        count = np.fromiter(map(len, found), np.int32, len(found))
        codes = np.concatenate([np.asarray(x, np.int32) for x in found]) if len(found) < 64 else \
            np.fromiter((c for x in found for c in x), np.int32, int(count.sum()))
        order = np.searchsorted(self.keys, keys)
        self.entry = np.insert(self.entry, order, np.arange(len(self.count), len(self.count) + len(keys), dtype=np.int32))
        self.keys = np.insert(self.keys, order, keys)
        self.first = np.concatenate((self.first, len(self.codes) + np.cumsum(count, dtype=np.int32) - count))
        self.count = np.concatenate((self.count, count))
        self.codes = np.concatenate((self.codes, codes))

    def entries(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The table entry of each span; ``first``, ``count`` and ``codes`` hold what it stands for."""
        if len(self.keys) > self.limit:
            self.clear()
        keys, at, inverse = np.unique(span_hashes(raw, starts, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, keys)
        known = place < len(self.keys)
        known[known] = self.keys[place[known]] == keys[known]
        if not known.all():
            new, data = at[~known], raw.tobytes()
            self._learn(keys[~known], [data[s:e] for s, e in zip(starts[new].tolist(), ends[new].tolist())])
            place = np.searchsorted(self.keys, keys)
        return self.entry[place][inverse]

    def count_of(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The first code of each span, for tables whose pieces have one code each."""
        entries = self.entries(raw, starts, ends)
        return self.codes[self.first[entries]]
