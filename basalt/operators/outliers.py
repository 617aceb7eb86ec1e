"""Outlier fences: interquartile range, median absolute deviation, and its log form.

Fence statistics are scalars computed in a few passes (see
``basalt.functions.quantiles``) and applied as literal bounds, so the
filtering pass itself is a plain, pushed-down predicate with no join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basalt.functions.quantiles import approx_quantiles, exact_quantiles


def _number(x: float | None) -> float:
    """NaN for the missing quantile of an empty table: no value lies within it."""
    return float("nan") if x is None else x


def _medians(df: DataFrame, cols: list[str], exact: bool) -> dict[str, float]:
    q = exact_quantiles(df, cols, [0.5]) if exact else approx_quantiles(df, cols, [0.5])
    return {c: _number(q[(c, 0.5)]) for c in cols}


def iqr_fences(df: DataFrame, cols: list[str], k: float = 1.5) -> dict[str, tuple[float, float]]:
    """``{col: (Q1 - k IQR, Q3 + k IQR)}`` with exact interpolated quartiles."""
    q = exact_quantiles(df, cols, [0.25, 0.75])
    out = {}
    for c in cols:
        q1, q3 = _number(q[(c, 0.25)]), _number(q[(c, 0.75)])
        iqr = q3 - q1
        out[c] = (q1 - k * iqr, q3 + k * iqr)
    return out


def within(fences: dict[str, tuple[float, float]]) -> Column:
    cond = F.lit(True)
    for c, (lo, hi) in fences.items():
        cond = cond & (F.col(c) >= F.lit(lo)) & (F.col(c) <= F.lit(hi))
    return cond


def filter_iqr(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """Rows inside the IQR fences on every column; fences come from the unfiltered input."""
    return df.filter(within(iqr_fences(df, cols, k)))


def mad_stats(df: DataFrame, cols: list[str], exact: bool = True) -> dict[str, tuple[float, float]]:
    """``{col: (median, MAD)}``; MAD is the median of ``|x - median|`` with no scale factor."""
    med = _medians(df, cols, exact)
    dev = df.select(*[F.abs(F.col(c) - F.lit(med[c])).alias(c) for c in cols])
    mad = _medians(dev, cols, exact)
    return {c: (med[c], mad[c]) for c in cols}


def mad_condition(stats: dict[str, tuple[float, float]], k: float, exprs: dict[str, Column] | None = None) -> Column:
    cond = F.lit(True)
    for c, (med, mad) in stats.items():
        x = exprs[c] if exprs else F.col(c)
        cond = cond & (F.abs(x - F.lit(med)) <= F.lit(k * mad))
    return cond


def filter_mad(df: DataFrame, cols: list[str], k: float = 3.0, exact: bool = True) -> DataFrame:
    """Rows within ``k`` MADs of the median on every column (all statistics from the input)."""
    return df.filter(mad_condition(mad_stats(df, cols, exact), k))


def log_mad_stage(df: DataFrame, col: str, k: float = 3.0, exact: bool = True):
    """One stage of the log fence on ``ln(x + 1)``.

    Returns ``(kept, bounds)`` where bounds are ``exp(med -/+ k MAD) - 1`` in
    the column's own units.
    """
    logged = df.withColumn("_log", F.log1p(F.col(col).cast("double")))
    stats = mad_stats(logged.select("_log"), ["_log"], exact)
    med, mad = stats["_log"]
    kept = logged.filter(mad_condition(stats, k)).drop("_log")
    return kept, (math.expm1(med - k * mad), math.expm1(med + k * mad))


def filter_log_mad(trips: DataFrame, k: float = 3.0, exact: bool = True):
    """Two-stage fence: log duration on all trips, then log distance on the survivors.

    Returns ``(kept, report)`` where ``report`` maps each stage to its bounds in
    seconds and metres.
    """
    stage1, b1 = log_mad_stage(trips, "trip_duration", k, exact)
    with_dist = stage1.filter(F.col("distance_m").isNotNull())
    stage2, b2 = log_mad_stage(with_dist, "distance_m", k, exact)
    return stage2, {"trip_duration_seconds": b1, "distance_metres": b2}
