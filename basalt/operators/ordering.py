"""Ordering, sampling and set helpers shared by the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basalt.operators.trips import key_uniform


def order_by_list(df: DataFrame, col: str, order: list) -> DataFrame:
    """Sort rows by the position of ``col`` in ``order``; values not in the list go last."""
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(col))
    return df.orderBy(F.when(pos == 0, F.lit(len(order) + 1)).otherwise(pos))


def sample_rows(df: DataFrame, key: str, fraction: float, seed: int, limit: int | None = None) -> DataFrame:
    """Bernoulli sample by a hash of ``key``; ``limit`` optionally caps the sample (a display helper)."""
    out = df.filter(key_uniform(F.col(key), seed) < fraction)
    return out.limit(limit) if limit is not None else out


def stack(frames: list[DataFrame]) -> DataFrame:
    """Bag union of frames with the same columns, matched by name."""
    return reduce(DataFrame.unionByName, frames)


def table_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows in exactly one of ``a`` and ``b`` (set semantics), with the side they come from."""
    a_d, b_d = a.distinct(), b.distinct()
    return (a_d.exceptAll(b_d).withColumn("side", F.lit("left"))
            .unionByName(b_d.exceptAll(a_d).withColumn("side", F.lit("right"))))
