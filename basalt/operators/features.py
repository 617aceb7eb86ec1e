"""Typing of raw columns and assembly of model features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basalt.functions.prefix import running_totals
from basalt.session import stored


def coerce_rows(df: DataFrame, types: dict[str, T.DataType], date_formats: dict[str, list[str]] | None = None,
                on_bad: str = "drop") -> DataFrame:
    """Type raw text columns; a present value that does not convert makes the row bad.

    ``types`` maps column -> type (``try_cast``); ``date_formats`` maps a
    column -> formats tried in order.  ``on_bad="drop"`` removes bad rows,
    ``"flag"`` keeps them with a boolean ``_bad`` column.
    """
    date_formats = date_formats or {}
    typed: dict[str, Column] = {}
    for c, fmts in date_formats.items():
        typed[c] = F.coalesce(*[F.try_to_date(F.col(c), f) for f in fmts])
    for c, t in types.items():
        typed[c] = F.col(c).try_cast(t)
    bad: Column = F.lit(False)
    for c, expr in typed.items():
        bad = bad | (F.col(c).isNotNull() & expr.isNull())
    cols = [typed[c].alias(c) if c in typed else F.col(c) for c in df.columns]
    out = df.select(*cols, bad.alias("_bad"))
    if on_bad == "flag":
        return out
    if on_bad == "drop":
        return out.filter(~F.col("_bad")).drop("_bad")
    raise ValueError(on_bad)


def assemble_features(df: DataFrame, cols: list[str], bias: bool = False, output: str = "features") -> DataFrame:
    """A spark.ml vector of ``cols`` (and a trailing constant 1 with ``bias``)."""
    from pyspark.ml.feature import VectorAssembler
    src = df.withColumn("_bias", F.lit(1.0)) if bias else df
    inputs = cols + (["_bias"] if bias else [])
    out = VectorAssembler(inputCols=inputs, outputCol=output, handleInvalid="keep").transform(src)
    return out.drop("_bias") if bias else out


def feature_drift(known: DataFrame, new: DataFrame, features: list[str]) -> DataFrame:
    """How far each feature's distribution in ``new`` differs from that in ``known``.

    Output per feature: ``known`` and ``new`` (values that are not null), ``drift`` (the
    largest difference between the shares of values up to any x, as in the two-sample
    Kolmogorov-Smirnov test) and ``outside_range`` (new values beyond the known smallest or
    largest).  The last two are null if either side has no value.  Equal values are counted
    first; running totals then go over distinct values, spread over tasks by value.
    """
    def values(rows, side):
        pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features]))
        return rows.select(pairs.alias("v")).select("v.*", *(F.lit(int(side == s)).cast("long").alias(s) for s in ("known", "new")))

    counts = values(known, "known").unionByName(values(new, "new")).where("x is not null")
    counts = stored(counts.groupBy("feature", "x").agg(F.sum("known").alias("known"), F.sum("new").alias("new")), "feature-values")
    totals = counts.groupBy("feature").agg(
        F.sum("known").alias("all_known"), F.sum("new").alias("all_new"), *(f(F.when(F.col("known") > 0, F.col("x"))).alias(n) for n, f in (("low", F.min), ("high", F.max))))
    ranked = running_totals(counts, ["feature"], "x", ["known", "new"]).join(F.broadcast(totals), "feature")
    gap = F.abs(F.try_divide("cum_known", "all_known") - F.try_divide("cum_new", "all_new"))
    outside = F.sum(F.when((F.col("x") < F.col("low")) | (F.col("x") > F.col("high")), F.col("new")).otherwise(0))
    drift = ranked.groupBy("feature").agg(F.max("all_known").alias("known"), F.max("all_new").alias("new"), F.max(gap).alias("drift"), outside.alias("outside_range"))
    names = known.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    none = F.lit(0).cast("long")
    return names.join(drift, "feature", "left").select(
        "feature", F.coalesce("known", none).alias("known"), F.coalesce("new", none).alias("new"), "drift", F.when(F.col("drift").isNotNull(), F.col("outside_range")).alias("outside_range"))
