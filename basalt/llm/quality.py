"""Quality grades from an ordinal regression on hashed text.

A document gets one score, a weighted sum of the faults among its words and signs and of
a few measures of its form.  A fault counts once, however long the text is.  Ordered
thresholds cut the score into grades: P(grade > k) = sigmoid(score - threshold[k]),
with the same weights for every k.  From these tail probabilities follow the
expected grade and the selection of documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import LOWER, WHITE, flat, rows_of, slices, span_hashes, spans
from .tables import unused

TRIPLED = np.uint64(0)
#: Bytes of a word's beginning, which inflected forms share.
STEM = 6
_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def features(texts: pa.Array, tripled_from: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words, beginnings of longer words and runs of signs, as (row, feature) pairs.

    A word that repeats the two before it adds the feature ``TRIPLED`` if at least
    ``tripled_from`` of the text's words do so; a long text has a few by chance.
    """
    raw, offsets = flat(texts)
    raw = LOWER[raw]
    word = _WORD[raw]
    rows, found = [], []
    for kind in (word, ~word & ~WHITE[raw]):
        starts, ends = spans(kind, offsets)
        rows.append(rows_of(starts, offsets))
        found.append(span_hashes(raw, starts, ends))
        if kind is word:
            longer = ends - starts > STEM
            stems = rows[0][longer], ~span_hashes(raw, starts[longer], starts[longer] + STEM)
    row, word = rows[0], found[0]
    again = (word[2:] == word[1:-1]) & (word[2:] == word[:-2]) & (row[2:] == row[:-2])
    times = np.bincount(row[2:][again], minlength=len(texts))
    tripled = np.flatnonzero((times > 0) & (times >= tripled_from * np.bincount(row, minlength=len(texts))))
    tripled = np.repeat(tripled, times[tripled])
    return np.concatenate([*rows, stems[0], tripled]), np.concatenate([*found, stems[1], np.full(len(tripled), TRIPLED)])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


def form(texts: pa.Array) -> np.ndarray:
    """What a text looks like, a row each: logarithm of its number of words, bytes a word, and signs and lines for each word."""
    raw, offsets = flat(texts)
    word = _WORD[LOWER[raw]]
    within = lambda marked: np.diff(np.append(0, np.cumsum(marked))[offsets])
    starts, _ = spans(word, offsets)
    words = np.diff(np.searchsorted(starts, offsets))
    each = np.maximum(words, 1)
    return np.stack([np.log1p(words), within(word) / each, np.log1p(within(~word & ~WHITE[raw]) / each), np.log1p(within(raw == 10) / each)], axis=1)


@dataclass(frozen=True)
class OrdinalModel:
    """Sorted fault features and the measures of form, with their weights, and the grades' thresholds."""

    features: np.ndarray
    weights: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    slopes: np.ndarray
    thresholds: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        out = []
        for part in slices(texts):
            row, feature = features(part)
            place = np.searchsorted(self.features, feature)
            known = np.searchsorted(self.features, feature, "right") > place
            once = np.unique(np.stack([row[known], place[known]]), axis=1)
            out.append(np.bincount(once[0], self.weights[once[1]], len(part)) + scaled(form(part), self.centre, self.spread) @ self.slopes)
        return np.concatenate(out) if out else np.zeros(0)

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (row) and k (column)."""
        return sigmoid(scores[:, None] - self.thresholds)


def scaled(measures: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Measures in deviations from good texts' mean, without a further effect beyond three."""
    return np.clip((measures - centre) / spread, -3, 3)


def faults(row: np.ndarray, feature: np.ndarray, grades: np.ndarray, levels: int, risk: float = 0.01, share_from: float = 0.9) -> np.ndarray:
    """Features of which ``share_from`` or more occur in low grades, and more than chance allows for any of them.

    By Chernoff's bound, chance alone marks any feature at all with a probability of at most ``risk``
    for each grade.  So rare words can't be learnt by heart, and more labels teach more features.
    A long text is then no worse than a short one for having more words.
    """
    times = np.bincount(feature)
    found = np.zeros(len(times), bool)
    for k in range(levels - 1):
        low = (grades <= k).astype(float)
        expected = min(max(low.mean(), 1e-9), 1 - 1e-9)
        share = np.bincount(feature, low[row], len(times)) / np.maximum(times, 1)
        distance = share * np.log(np.maximum(share, 1e-300) / expected) + (1 - share) * np.log(np.maximum(1 - share, 1e-300) / (1 - expected))
        found |= (share >= max(share_from, expected)) & (times * distance > np.log(max(len(times), 1) / risk))
    return found


def fit(row: np.ndarray, feature: np.ndarray, measures: np.ndarray, grades: np.ndarray, levels: int,
        penalty: float = 1e-4, caution: float = 30, steps: int = 200, rate: float = 0.1) -> OrdinalModel:
    """Fit weights and thresholds to the distinct features of graded texts, by Adam on all of them at once.

    Grades run from 0 to ``levels`` - 1.  Thresholds are a first one and positive
    gaps, so they stay in order.  Each grade has the same total influence.  ``measures``
    are the texts' measures of form; their weights are held back by ``caution``, the more the
    fewer texts there are.
    """
    n, cuts = len(grades), levels - 1
    names, feature = np.unique(feature, return_inverse=True)
    used = faults(row, feature, grades, levels)
    row, feature = row[used[feature]], (np.cumsum(used) - 1)[feature[used[feature]]]
    good = measures[grades == levels - 1] if np.any(grades == levels - 1) else measures
    centre, spread = good.mean(0), np.maximum(good.std(0), 1e-3)
    measures = scaled(measures, centre, spread)
    words = int(used.sum())
    size = words + measures.shape[1]
    above = 1 / np.maximum(np.bincount(grades, minlength=levels), 1)[grades]
    influence = above / above.sum()
    theta = np.zeros(size + cuts)
    held = np.append(np.full(words, penalty), np.full(size - words, caution / n))
    theta[size] = -(cuts - 1) / 2
    mean, square, at = np.zeros_like(theta), np.zeros_like(theta), np.arange(n)
    for step in range(1, steps + 1):
        gaps = np.exp(theta[size + 1:])
        thresholds = theta[size] + np.append(0, np.cumsum(gaps))
        scores = np.bincount(row, theta[feature], n) + measures @ theta[words:size]
        # P(grade = k) is the difference of two neighbouring tails.
        tail = np.hstack([np.ones((n, 1)), sigmoid(scores[:, None] - thresholds), np.zeros((n, 1))])
        upper, lower = tail[at, grades], tail[at, grades + 1]
        share = influence / np.maximum(upper - lower, 1e-12)
        up, down = share * upper * (1 - upper), share * lower * (1 - lower)
        slope = np.zeros(cuts)
        np.add.at(slope, grades[grades > 0] - 1, up[grades > 0])
        np.add.at(slope, grades[grades < cuts], -down[grades < cuts])
        gradient = np.concatenate([np.append(np.bincount(feature, (down - up)[row], words), (down - up) @ measures) + held * theta[:size], [slope.sum()], np.cumsum(slope[::-1])[::-1][1:] * gaps])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        theta -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return OrdinalModel(names[used], theta[:words], centre, spread, theta[words:size], theta[size] + np.append(0, np.cumsum(np.exp(theta[size + 1:]))))


def graded(labels: DataFrame) -> DataFrame:
    """Grades from two labels: 0 toxic, 1 of low quality, 2 good; doc_id, grade.

    A missing label leaves the row out, unless the other one decides alone.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return labels.select("doc_id", grade.alias("grade")).where("grade is not null and doc_id is not null")


def train(docs: DataFrame, grades: DataFrame, levels: int = 3, max_rows: int = 12_000) -> OrdinalModel:
    """Fit the model to at most ``max_rows`` graded documents, chosen by a hash of their ids.

    Only their hashed features reach the Spark driver.  Faults are learnt from about
    ten texts each; with fewer, only the texts' form tells grades apart.  Without any graded
    text there is no evidence for a document, so all get the lowest grade and none is selected.
    """
    count = grades.count()
    share = min(1.0, max_rows / max(count, 1))
    chosen = grades.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) < int(share * (1 << 30)))
    chosen = chosen.groupBy(F.col("doc_id").alias("graded_id")).agg(F.min("grade").alias("grade"))

    def encode(batches):
        for batch in batches:
            for texts in slices(batch.column(1)):
                row, feature = features(texts)
                order = np.argsort(row, kind="stable")
                parts = [np.unique(p) for p in np.split(feature[order], np.searchsorted(row[order], np.arange(1, len(texts))))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.offset - batch.column(1).offset, len(texts)), pa.array(form(texts).tolist(), pa.list_(pa.float64())), pa.array([p.tobytes() for p in parts], pa.binary())], ["grade", "form", "features"])

    texts = docs.select("doc_id", "text").where("text is not null")
    found = texts.join(chosen, texts["doc_id"] == chosen["graded_id"]).select("grade", "text").mapInArrow(encode, "grade int, form array<double>, features binary").toArrow()
    grade = found["grade"].to_numpy().astype(np.int64)
    if not len(grade):
        return OrdinalModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(4), np.ones(4), np.zeros(4), np.full(levels - 1, np.inf))
    parts = [np.frombuffer(x, np.uint64) for x in found["features"].to_pylist()]
    return fit(np.repeat(np.arange(len(parts)), [len(p) for p in parts]), np.concatenate(parts), np.array(found["form"].to_pylist()), grade, levels)


def grade_documents(docs: DataFrame, model: OrdinalModel, selected_from: float = 0.3) -> DataFrame:
    """The input rows with a struct column of their grade; returns all columns and it, called ``grade``.

    Its fields: expected (the expected grade), good (probability of the highest grade),
    selected (good >= ``selected_from``).  If the table has a column of that name, the
    new one gets an underscore in front.  Null and empty texts show no fault; they are graded
    by their form alone, that of a text without words.
    """
    name, shared = unused(docs, "grade"), docs.sparkSession.sparkContext.broadcast(model)  # a few kB, whatever the input

    @F.pandas_udf("struct<expected:double,good:double>")
    def judge(texts):
        import pandas as pd

        tails = shared.value.tails(shared.value.score(pa.array(texts, pa.string(), from_pandas=True)))
        return pd.DataFrame({"expected": tails.sum(1), "good": tails[:, -1]})

    judged = docs.withColumn(name, judge("text"))
    return judged.withColumn(name, F.struct(F.col(f"{name}.expected"), F.col(f"{name}.good"), (F.col(f"{name}.good") >= selected_from).alias("selected")))
