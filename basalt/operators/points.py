"""Operators over named integer points: group centres, 1-D k-means, distances, histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from basalt.functions.prefix import running_totals
from basalt.session import materialize


def round_half_up_mean(total: str, n: str) -> Column:
    """``total / n`` (bigint columns) rounded half away from zero to two places, as decimal(18,2).

    Integer arithmetic only: ``(200|s| + n) div 2n`` is the rounded value in
    hundredths, so no binary fraction or intermediate decimal rounding can
    push a ``.xx5`` tie the wrong way.
    """
    hundredths = F.expr(f"(200 * abs({total}) + {n}) div (2 * {n})")
    return ((F.signum(total).cast("bigint") * hundredths).cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def upper_median(values: DataFrame, key: str, value: str) -> DataFrame:
    """Per group, the value at zero-based position ``floor(n / 2)`` of the ascending values.

    Values are first counted per ``(group, value)``; cumulative counts come
    from range-partitioned running totals, so a group holding a third of the
    rows is still ordered across many tasks.
    """
    counted = values.groupBy(key, value).agg(F.count("*").alias("c"))
    sizes = counted.groupBy(key).agg(F.sum("c").alias("n"))
    ranked = running_totals(counted, [key], value, ["c"]).join(sizes, key)
    half = F.floor(F.col("n") / 2)
    return (ranked.filter((F.col("cum_c") > half) & (F.col("cum_c") - F.col("c") <= half))
            .select(key, F.col(value).alias("upper_median")))


def nearest_centre(x: Column, centres: list[float]) -> Column:
    """The nearest of ``centres``; a tie goes to the smaller centre."""
    ordered = sorted(centres)
    best = F.lit(ordered[0])
    best_d = F.abs(x - F.lit(ordered[0]))
    for c in ordered[1:]:
        d = F.abs(x - F.lit(c))
        best = F.when(d < best_d, F.lit(c)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def kmeans_step(points: DataFrame, name: str, value: str, centres: list[float]) -> DataFrame:
    """One 1-D k-means step: each centre that receives points, its new mean and member names."""
    assigned = points.withColumn("centre", nearest_centre(F.col(value), centres))
    return assigned.groupBy("centre").agg(
        F.avg(F.col(value).cast("double")).alias("new_centre"),
        F.sort_array(F.collect_list(F.col(name))).alias("members"))


def kmeans_until_stable(points: DataFrame, value: str, centres: list[float],
                        tol: float = 1e-9, max_steps: int = 100) -> DataFrame:
    """Repeat the 1-D step until no centre moves more than ``tol`` (or ``max_steps``).

    Each step is one aggregation over the cached values; only the (at most
    ``len(centres)``) centre values return to the driver between steps.  The
    result is the last step's aggregation: ``centre`` (final value),
    ``points`` (members in that step) and ``steps``.
    """
    xs = materialize(points.select(F.col(value).cast("double").alias("x")))
    try:
        current = sorted(float(c) for c in centres)
        steps = 0
        while True:
            steps += 1
            stats = (xs.groupBy(nearest_centre(F.col("x"), current).alias("old"))
                     .agg(F.avg("x").alias("new"), F.count("*").alias("n")).collect())
            moved = {r["old"]: r["new"] for r in stats}
            changed = (len(moved) != len(current)) or any(abs(moved[c] - c) > tol for c in current)
            previous, current = current, sorted(moved.values())
            if not changed or steps >= max_steps:
                break
    finally:
        xs.unpersist()
    last = (points.select(F.col(value).cast("double").alias("x"))
            .groupBy(nearest_centre(F.col("x"), previous).alias("old"))
            .agg(F.avg("x").alias("centre"), F.count("*").alias("points")))
    return last.select("centre", "points", F.lit(steps).alias("steps"))


def group_by_distance(points: DataFrame, name: str, value: str, query: int) -> DataFrame:
    """Point names grouped by ``abs(query - x)``, nearest first."""
    return (points.groupBy(F.abs(F.lit(query) - F.col(value)).alias("distance"))
            .agg(F.sort_array(F.collect_list(F.col(name))).alias("names"))
            .orderBy("distance"))


def dense_histogram(values: DataFrame, value: str) -> DataFrame:
    """Count of every value, plus zero rows for missing values in ``0..max``.

    The maximum is one scalar; the gap-filling range is generated by
    ``spark.range`` on the executors and outer-joined to the counts.
    """
    counts = values.groupBy(F.col(value).alias("value")).agg(F.count("*").alias("n"))
    top = values.agg(F.max(value)).first()[0]
    if top is None or top < 0:
        return counts.orderBy("value")
    spark = values.sparkSession
    dense = spark.range(0, int(top) + 1).select(F.col("id").cast("int").alias("value"))
    return (dense.join(counts, "value", "full")
            .select("value", F.coalesce("n", F.lit(0)).alias("n"))
            .orderBy("value"))
