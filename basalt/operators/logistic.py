"""Logistic-regression trainers and scoring.

The descent trainers keep the data on the executors: every step is one
aggregation over a cached frame whose features are plain double columns, the
current weights enter as literals, and only the gradient sums (one number per
feature) come back.  Samples are chosen by hashing a row key with the step's
seed, so they need no sort; mini-batches of an exact size are cut out once, in a
random order that follows from the seed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basalt.functions.prefix import running_totals
from basalt.session import adaptive_off, materialize, stored

ROW_KEY = "_row_key"
BATCH_TABLE_ROWS_PER_PARTITION = 2_000_000


def with_row_key(df: DataFrame, cols: list[str]) -> DataFrame:
    """Adds a deterministic 64-bit key hashed from the row's contents."""
    return df.withColumn(ROW_KEY, F.xxhash64(*[F.col(c) for c in cols]))


def margin(weights: list[float], features: list[str], intercept: float = 0.0) -> Column:
    z = F.lit(float(intercept))
    for w, f in zip(weights, features):
        if w:
            z = z + F.lit(float(w)) * F.col(f)
    return z


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def _norm(v: list[float]) -> float:
    return math.sqrt(sum(x * x for x in v))


def _margin_sql(weights: list[float], features: list[str]) -> str:
    terms = [f"{float(w)!r}D * {f}" for w, f in zip(weights, features) if w]
    return " + ".join(terms) if terms else "0.0D"


def _error_sql(weights: list[float], features: list[str], label: str) -> str:
    """``sigmoid(w . x) - y`` as one SQL expression (built without a JVM call per term)."""
    return f"1.0D / (1.0D + exp(-({_margin_sql(weights, features)}))) - {label}"


def batch_table(train: DataFrame, features: list[str], label: str, steps: int, batch: int,
                seed: int) -> DataFrame:
    """Rows of every mini-batch of the first ``steps`` steps, tagged with their step ``_t``.

    Each epoch puts the rows in a random order, which follows from the seed, and cuts it into
    batches of exactly ``batch`` rows; what is left over at the end waits for the next epoch.
    With fewer rows than that, every batch holds them all.  The table has ``steps * batch`` rows
    however large the training set is, and the descent never rescans the full data.
    It is checkpointed sorted by step, so each step's scan skips the other steps' cached batches.
    """
    rows = stored(train.select(*features, label).withColumn("_id", F.monotonically_increasing_id()), "training")
    n = rows.count()
    each = max(1, n // batch)
    epochs = math.ceil(steps / each)
    # Only the rows that come first in an epoch are ranked: those needed, and ten deviations more.
    needed = min(n, min(each, steps) * batch)
    share = min(1.0, (needed + 10 * math.sqrt(needed) + 10) / max(n, 1))
    place = F.xxhash64(F.lit(seed) + F.col("_epoch"), "_id")
    shuffled = rows.withColumn("_epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))).withColumn("_place", F.struct(place.alias("h"), "_id"))
    if share < 1:
        shuffled = shuffled.where(F.col("_place.h") < int((2 * share - 1) * (1 << 63)))
    step = F.col("_epoch") * each + F.floor(F.col("rank") / batch)
    ranked = running_totals(shuffled, ["_epoch"], "_place", []).where(F.col("rank") < each * batch).select(*features, label, step.cast("int").alias("_t"))
    # The table's size is bounded by steps * batch rows, so its partition count
    # is sized from that bound (one task per step's scan at typical sizes).
    parts = max(1, math.ceil(steps * batch / BATCH_TABLE_ROWS_PER_PARTITION))
    return materialize(ranked.where(F.col("_t") < steps).repartitionByRange(parts, "_t").sortWithinPartitions("_t"))


def fit_minibatch_gd(train: DataFrame, features: list[str], label: str, rate: float = 0.001,
                     steps: int = 200, batch: int = 2048, tol: float = 1e-6, seed: int = 42) -> tuple[list[float], int]:
    """Mini-batch descent from zero: ``w -= rate / batch * sum((sigmoid(w.x) - y) x)``.

    ``batch_table`` cuts the batches out of the training rows once.  Stops after ``steps``
    steps or when the weights move (L2) less than ``tol``.  Returns the weights and the
    number of steps run.
    """
    data = batch_table(train, features, label, steps, batch, seed)
    try:
        with adaptive_off(train.sparkSession):
            w = [0.0] * len(features)
            ran = 0
            for t in range(steps):
                ran = t + 1
                err = data.filter(F.col("_t") == t).selectExpr(f"{_error_sql(w, features, label)} AS _err", *features)
                g = err.agg(*[F.expr(f"sum(_err * {f})") for f in features]).first()
                new = [wi - rate / batch * (gi or 0.0) for wi, gi in zip(w, g)]
                moved = _norm([a - b for a, b in zip(new, w)])
                w = new
                if moved < tol:
                    break
        return w, ran
    finally:
        data.unpersist()


def prepare_training(train: DataFrame, features: list[str], label: str) -> DataFrame:
    """The training columns plus a content-hash row key, checkpointed and cached for many passes."""
    return materialize(with_row_key(train, features + [label]).select(*features, label, ROW_KEY))


def fit_sgd_paths(train: DataFrame, features: list[str], label: str, step_sizes: list[float],
                  iterations: int, snapshots: list[int], fraction: float = 0.5, reg: float = 0.01,
                  tol: float = 0.001, seed: int = 42) -> dict[tuple[float, int], list[float]]:
    """Sampled gradient descent with L2 and a ``step / sqrt(t)`` rate, no intercept, for several step sizes at once.

    Each iteration samples about ``fraction`` of the rows (hash of row key and iteration);
    one pass over the sample sums the logistic gradients of all step sizes.  A path applies
    ``w = w (1 - eta reg) - eta g`` with the mean gradient g, and stops once
    ``|w_t - w_t-1| < tol * max(|w_t|, 1)``.  Returns ``{(step, iterations): weights}``
    for the iteration counts in ``snapshots``.
    """
    data = prepare_training(train, features, label)
    cut = f"pmod(xxhash64({{s}}L, {ROW_KEY}), {1 << 53}L) / {float(1 << 53)!r}D < {float(fraction)!r}D"
    weights = {s: [0.0] * len(features) for s in step_sizes}
    active, out = set(step_sizes), {}
    try:
        with adaptive_off(train.sparkSession):
            for t in range(1, iterations + 1):
                paths = [s for s in step_sizes if s in active]
                if paths:
                    picked = data.filter(cut.format(s=seed + t)).selectExpr(
                        *[f"{_error_sql(weights[s], features, label)} AS _e{i}" for i, s in enumerate(paths)], *features)
                    row = picked.agg(F.count("*").alias("m"), *[F.expr(f"sum(_e{i} * {f})").alias(f"g{i}_{j}")
                                                                for i in range(len(paths)) for j, f in enumerate(features)]).first()
                for i, s in enumerate(paths if row["m"] else []):
                    eta, w = s / math.sqrt(t), weights[s]
                    new = [wj * (1 - eta * reg) - eta * (row[f"g{i}_{j}"] or 0.0) / row["m"] for j, wj in enumerate(w)]
                    weights[s] = new
                    if t > 1 and _norm([a - b for a, b in zip(new, w)]) < tol * max(_norm(new), 1.0):
                        active.discard(s)
                if t in snapshots:
                    out |= {(s, t): list(w) for s, w in weights.items()}
        return out
    finally:
        data.unpersist()


def fit_lbfgs(train: DataFrame, features: list[str], label: str, max_iter: int,
              intercept: bool = False, reg: float = 0.0):
    """spark.ml's L-BFGS logistic regression; returns ``(weights, intercept)``."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    vec = VectorAssembler(inputCols=features, outputCol="_features").transform(train)
    model = LogisticRegression(featuresCol="_features", labelCol=label, maxIter=max_iter, regParam=reg,
                               fitIntercept=intercept, standardization=False).fit(vec)
    return [float(x) for x in model.coefficients], float(model.intercept)


def score(df: DataFrame, weights: list[float], features: list[str], intercept: float = 0.0,
          threshold: float = 0.5, inclusive: bool = False) -> DataFrame:
    """Adds ``probability`` and ``prediction`` (``> threshold``, or ``>=`` when inclusive)."""
    p = sigmoid(margin(weights, features, intercept))
    out = df.withColumn("probability", p)
    hit = F.col("probability") >= threshold if inclusive else F.col("probability") > threshold
    return out.withColumn("prediction", hit.cast("int"))
