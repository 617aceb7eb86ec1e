"""Exact and approximate quantiles that scale past one task's memory.

Spark's exact ``percentile`` aggregate keeps every distinct value of the
column in one buffer on one task.  ``exact_quantiles`` reads its input three
times instead, however many columns and quantiles are asked for:

1. ``percentile_approx`` gives a narrow value bracket around each target rank,
2. the values below and inside each bracket are counted,
3. the values inside all brackets, tagged by bracket, are ranked with
   distributed running totals to read off the exact order statistics.

Only scalars reach the driver.  A bracket that misses its target (possible when
the data are tiny or heavily tied) becomes the whole column before the last step.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basalt.functions.prefix import running_totals

APPROX_ACCURACY = 10_000


def _inside(value: Column, low: float | None, high: float | None) -> Column:
    condition = value.isNotNull()
    if low is not None:
        condition = condition & (value >= F.lit(low))
    if high is not None:
        condition = condition & (value <= F.lit(high))
    return condition


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> dict[tuple[str, float], float | None]:
    """Quantiles interpolated linearly at position ``(n - 1) p`` of the ascending non-null values.

    Returns ``{(col, p): value}``; ``None`` for a column with no values.
    """
    values = df.select(*[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(cols)])
    margin = 3.0 / APPROX_ACCURACY
    fractions = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-margin, margin)})
    sketch = values.agg(*[F.count(v).alias(f"n_{v}") for v in values.columns],
                        *[F.percentile_approx(v, fractions, APPROX_ACCURACY).alias(f"a_{v}") for v in values.columns]).first()
    result: dict[tuple[str, float], float | None] = {(c, p): None for c in cols for p in probs}
    targets = []
    for c, v in zip(cols, values.columns):
        if not sketch[f"n_{v}"]:
            continue
        near = dict(zip(fractions, sketch[f"a_{v}"]))
        for p in probs:
            low = near[p - margin] if p > margin else None
            high = near[p + margin] if p + margin < 1 else None
            targets.append((c, p, F.col(v), (sketch[f"n_{v}"] - 1) * p, low, high))
    if not targets:
        return result

    counts = values.agg(*[F.count_if(v < F.lit(low) if low is not None else F.lit(False)).alias(f"below{k}")
                          for k, (_, _, v, _, low, _) in enumerate(targets)],
                        *[F.count_if(_inside(v, low, high)).alias(f"inside{k}")
                          for k, (_, _, v, _, low, high) in enumerate(targets)]).first()
    brackets, wanted = [], F.lit(False)
    for k, (_, _, v, position, low, high) in enumerate(targets):
        below = counts[f"below{k}"]
        if not below <= math.floor(position) <= math.ceil(position) < below + counts[f"inside{k}"]:
            below, low, high = 0, None, None
        brackets.append((below, _inside(v, low, high)))
        first, last = math.floor(position) - below, math.ceil(position) - below
        wanted = wanted | ((F.col("bracket") == k) & (F.col("cum_c") > first) & (F.col("cum_c") - F.col("c") <= last))

    tagged = F.array(*[F.when(inside, F.struct(F.lit(k).alias("bracket"), target[2].alias("v")))
                       for k, (target, (_, inside)) in enumerate(zip(targets, brackets))])
    distinct = (values.select(F.explode(tagged).alias("x")).where("x is not null")
                .groupBy("x.bracket", "x.v").agg(F.count("*").alias("c")))
    ranked = running_totals(distinct, ["bracket"], "v", ["c"]).where(wanted).select("bracket", "v", "cum_c").collect()
    for k, (c, p, _, position, _, _) in enumerate(targets):
        # At most two values: those at the ranks next to the position.
        found = sorted((row["cum_c"], row["v"]) for row in ranked if row["bracket"] == k)
        result[(c, p)] = found[0][1] + (found[-1][1] - found[0][1]) * (position - math.floor(position))
    return result


def approx_quantiles(df: DataFrame, cols: list[str], probs: list[float],
                     accuracy: int = APPROX_ACCURACY) -> dict[tuple[str, float], float | None]:
    """``percentile_approx`` for every column and probability in one pass."""
    row = df.agg(*[F.percentile_approx(c, probs, accuracy).alias(f"a{i}") for i, c in enumerate(cols)]).first()
    out = {}
    for i, c in enumerate(cols):
        vals = row[f"a{i}"]
        for j, p in enumerate(probs):
            out[(c, p)] = None if vals is None else float(vals[j])
    return out


def exact_median(df: DataFrame, col: str) -> float | None:
    return exact_quantiles(df, [col], [0.5])[(col, 0.5)]
